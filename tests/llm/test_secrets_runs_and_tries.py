"""Secrets, periodic runs and conversation tries against brute force and held-out strings, odd rows included."""

from __future__ import annotations

import base64
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from seqlake.llm import periodic_runs, prefix_trie, secret_scan, toxicity
from seqlake.llm.common import cut_by_bytes
from seqlake.llm.wordhash import hash_words

DOCS = "doc_id long, text string"


def test_batches_and_long_texts_are_cut_but_kept_whole(spark):
    import pyarrow as pa
    batch = pa.table({"doc_id": list(range(6)), "text": ["a" * 10, None, "b" * 500, "", "c" * 40, "d" * 40]}).to_batches()[0]
    parts = list(cut_by_bytes(batch, 60))
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
    assert [p.num_rows for p in parts] == [2, 1, 2, 1]
    text = " ".join(f"w{k % 700}" for k in range(4000)).encode()
    whole, cut = ([h for _, h, _ in hash_words([text, b"x Y"], block=size)] for size in (1 << 20, 300))
    assert (np.concatenate(whole) == np.concatenate(cut)).all()


def identifiers(rng: random.Random, n: int) -> list[str]:
    parts = "user account order total index table read write cache buffer socket stream parse value config local".split()
    return [rng.choice(["_", "-", ""]).join(p.capitalize() if k % 2 else p for p in rng.choices(parts, k=4)) for k in range(n)]


def random_strings(rng: random.Random, n: int) -> list[str]:
    # Made-up credentials: random bytes written in base 64.
    return [base64.b64encode(rng.randbytes(24)).decode() for _ in range(n)]


def test_held_out_strings_are_told_apart(spark):
    rng = random.Random(4)
    rows = [(s, False) for s in identifiers(rng, 600)] + [(s, True) for s in random_strings(rng, 60)] + [(None, True), ("x", None)]
    model = secret_scan.learn_secrets(spark.createDataFrame(rows, "string string, secret boolean"))
    assert (model.odds(identifiers(rng, 500)) < 0).mean() > 0.99
    assert (model.odds(random_strings(rng, 500)) > 0).mean() > 0.99


def test_rules_find_what_plain_searches_find(spark):
    # Made-up credentials in known and unknown forms.
    key, other = random_strings(random.Random(1), 2)
    texts = ['Password: "hunter2hunter2" é api-key=x', "token = " + "ab12" * 10, "AKIA" + "Z9" * 8 + "x AKIAshort", None, "",
             f"la clé {key} et {other}", "deadbeef" * 3 + "g" + "0" * 15, "Key secſet=" + "a" * 20, "secret=tokentokentoken=abcdefghijkl",
             "token" * 3 + " " * 50 + "= '" + "q" * 12]
    names = " ".join(identifiers(random.Random(2), 300))
    samples = spark.createDataFrame([(s, False) for s in names.split()] + [(s, True) for s in random_strings(random.Random(3), 50)],
                                    "string string, secret boolean")
    rows = [*enumerate(texts), (0, texts[0]), (99, names)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, DOCS), samples).collect()
    assert len(found) == len(rows)
    rules = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 12, 2),
             ("access", re.compile("AKIA[A-Z0-9]+"), 18, 0), ("hex", re.compile("[0-9a-f]+"), 16, 0)]
    for r in found:
        text = dict(rows)[r.doc_id] or ""
        want = {(name, m.start(), m.end()) for name, rule, least, group in rules for m in rule.finditer(text) if len(m[group]) >= least}
        assert {tuple(s) for s in r.spans if s.kind != "random"} == want
        assert [text[s.start:s.end] for s in r.spans if s.kind == "random"] == ([key, other] if r.doc_id == 5 else [])


def test_no_documents_no_labels(spark):
    none = spark.createDataFrame([], DOCS)
    assert secret_scan.scan_secrets(none).count() == periodic_runs.collapse_runs(none).count() == 0
    plain = spark.createDataFrame([(1, "nothing_to_see_here at all")], DOCS)
    assert secret_scan.scan_secrets(plain).first().spans == []


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing all words at all distances."""
    best = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(12, 2 * period):
                best.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in best.items())


def test_runs_equal_brute_force(spark, monkeypatch):
    rng, rows = random.Random(3), []
    for k in range(250):
        words = [rng.choice("abcdefghijklmnopqrst"[:rng.choice([1, 2, 3, 20])]) for _ in range(rng.randrange(160))]
        for _ in range(rng.randrange(4)):
            at, size = rng.randrange(len(words) + 1), rng.randrange(1, 40)
            words[at:at] = words[at:at + size] * rng.randrange(2, 6)
        rows.append((k, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(0, rows[0][1]), (1, "same id other text " * 9), (300, None), (301, ""), (302, " \n "), (303, "A a " * 5 + "  b"), (304, "é " * 400)]
    monkeypatch.setattr(periodic_runs, "TILE_BLOCKS", 3)
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    want = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        cut = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in cut)))
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in found) == sorted(want)


def trie_of(talks: dict[int, list[tuple[str, str]]]) -> dict:
    members, below = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    sums, out = {}, {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        leaves = sum(sums[p][0] for p in below[path]) or 1
        sums[path] = leaves, own + sum(sums[p][1] for p in below[path])
        if path:
            below[path[:-1]].append(path)
        out[min(members[path]), len(path)] = (min(members[path[:-1]]) if path else None, len(members[path]), len(below[path]), *sums[path])
    return out


@pytest.mark.parametrize("cells", [1 << 24, 1 << 10])
def test_trie_equals_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", cells)
    rng = random.Random(8)
    # Made-up turns: many short talks, copies, a talk with most rows and its copy, and one that leaves it late.
    talks = {k: [("user" if d % 2 else "", rng.choice(["oui", "non", "où?"])) for d in range(rng.randrange(1, 7))] for k in range(120)}
    long = [("user", f"step {k % 50}") for k in range(2500)]
    talks |= {500: long, 501: list(long), 502: long[:2000] + [("user", "enough")], 503: talks[3], 504: []}
    rows = [(conv, turn or None, role or None, text) for conv, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
                                          spark.createDataFrame([(504,), (3,)], "conv_id long"))
    got = nodes.collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == trie_of(talks) and len(got) == len(trie_of(talks))
    owner = {tuple(turns): min(c for c in talks if talks[c][:len(turns)] == turns) for turns in talks.values()}
    assert {r.member: (r.conv_id, r.depth) for r in ends.collect()} == {
        c: (owner[tuple(turns)], len(turns)) for c, turns in talks.items()}


def test_no_conversations_no_root(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == ends.count() == 0


def test_pipeline_runs_all_stages(spark, sf_dir, tmp_path):
    import corpus_pipeline
    # A column that the last stage adds itself must not stop it.
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        (table.selectExpr("*", "'x' as mix") if name == "documents" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == docs.columns and 0 < mixed.count() < docs.count()
    assert mixed.join(docs.drop("mix"), docs.drop("mix").columns, "left_anti").isEmpty()
    toxic = toxicity.document_toxicity(spark, str(tmp_path)).filter("predicted = 1")
    assert not toxic.isEmpty() and mixed.join(toxic, "doc_id", "left_semi").isEmpty()
