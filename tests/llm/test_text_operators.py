"""The text operators against brute force, exact round trips and held-out labels, odd rows included."""

from __future__ import annotations

import gzip
import hashlib
import json
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqlake.llm import (decontamination, jaccard_join, license_scan, mixing, quality_rules, quotations,
                         token_counts, toxicity, warc)

WORDS = "the of and river stone light cloud ñandú élan walks sings under over quiet".split()
DOCS = "doc_id long, text string, lang string, source string, n_words string"


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(60)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Small rows with a null, an empty and a wordless text, a repeated row and a column named like a result."""
    long = prose(300, 1)
    rows = [(1, long), (2, long + " extra"), (3, long), (4, None), (5, ""), (6, " \n\t "), (7, "short text"),
            (8, prose(120, 2)), (9, prose(120, 3)), (9, prose(120, 3)), (10, "short text")]
    return spark.createDataFrame([(i, t, "en", "web", "x") for i, t in rows], DOCS)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_spliced_counts_equal_those_of_the_whole_text(spark):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(5)
    parts = ["a", " word", "  ", "\n", "\n ", " \t", "'ll", "don't", "<|endoftext|>", "12345", "é", "\x1c", "!?", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(60)] + ["x" * 900, None, "", "  "]
    frame = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    got = token_counts.count_tokens(frame, tokenizer_file(), limit=10, chunk=100, overlap=24).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.n_tokens == len(whole.encode(text, add_special_tokens=False)), repr(text)
        assert r.n_bytes == len(text.encode()) and r.over_limit == (r.n_tokens > 10)


def test_repeated_words_and_hard_limits(spark, docs):
    texts = {1: "a b c x a b c", 2: "a a a a", 3: "a b", 4: None, 5: "one\ntwo\none\n \n\none", 6: prose(200, 4)}
    got = by_id(quality_rules.measure_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        hit = {k + d for k, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for d in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words, got[i].word_chars) == (len(words), len(hit), sum(map(len, words)))
    assert got[5].n_dup_lines == 2 and got[1].base_failed
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} <= {1, 2, 3, 8, 9}


def test_rule_estimates_find_labelled_quality(spark, sf_dir):
    scored = quality_rules.document_quality(spark, sf_dir).drop("quality").join(
        spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").filter("not base_failed and quality is not null")
    right = scored.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_join_equals_brute_force(spark):
    rng, texts = random.Random(2), []
    for group in range(12):
        words = prose(rng.randrange(20, 200), group).split()
        for _ in range(rng.randrange(1, 9)):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += ["same tiny", "Same, tiny!", None, "", "!!"]
    rows = list(enumerate(texts))
    got = by_id(jaccard_join.link_texts(spark.createDataFrame(rows, "doc_id long, text string")))
    runs = [set(r.tolist()) for r in jaccard_join.text_runs(texts)]
    linked = {i: {j for j, b in enumerate(runs) if i != j and a and b and 5 * len(a & b) >= 4 * len(a | b)}
              for i, a in enumerate(runs)}
    for i, near in linked.items():
        assert got[i].n_links == len(near)
        seen, todo = {i}, [i]
        while todo:
            for j in linked[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        assert got[i].class_id == min(seen)


def test_isolated_pairs_are_found_after_all_splits(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL_NODE", 1)
    rows = []
    for i in range(400):
        # 90 runs of five words each, of which 80 are shared by both texts: a similarity of exactly 0.8.
        words = [f"w{i}x{k}" for k in range(94)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:84], *(f"v{i}x{k}" for k in range(10))]))]
    got = jaccard_join.link_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.filter("n_links = 1 and class_id = doc_id - doc_id % 2").count() == 800


def test_groups_over_one_block_are_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 5)
    base = prose(100, 8)
    frame = spark.createDataFrame([(i, f"{base} end{i}") for i in range(23)], "doc_id long, text string")
    assert {(r.class_id, r.n_links) for r in jaccard_join.link_texts(frame).collect()} == {(0, 22)}


def test_copies_leave_one_document(docs):
    kept = jaccard_join.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9, 9]


def test_windows_are_found_as_by_search_for_one_benchmark_after_another(spark):
    items = [(1, prose(30, 11)), (2, "Tiny item."), (3, None), (4, "--"), (5, prose(13, 12)),
             (6, "Voilà"), (7, "prix\u00a0fixe à " + prose(14, 14))]
    texts = [f"Intro. {items[0][1].upper()} outro", "a TINY, item b", prose(40, 13), None, "tiny itemised",
             " ".join(items[4][1].split()[:12]), f"{items[4][1]} " + "pad " * 300,
             "Et voilà!", f"Le {items[6][1]}, х"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda t: word.findall((t or "").encode().lower())
    for asked in (items, items[1:5], items):
        benchmark = spark.createDataFrame(asked, "item_id long, text string")
        got = by_id(decontamination.find_contamination(frame, benchmark))
        for i, text in enumerate(texts):
            words, hit, found = cut(text), set(), set()
            for item, said in asked:
                own = cut(said)
                for k in range(max(1, len(own) - 12) if own else 0):
                    window = own[k:k + 13]
                    for at in range(len(words) - len(window) + 1):
                        if words[at:at + len(window)] == window:
                            hit |= set(range(at, at + len(window)))
                            found.add(str(item))
            r = got[i]
            assert (r.n_words, r.n_hit, r.n_items) == (len(words), len(hit), len(found))
            assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
            assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
        assert texts[1][got[1].spans[0].start:got[1].spans[0].end] == "TINY, item"


def test_quotes_rebuild_conversations(spark):
    # Invented mail: 3 quotes 2, which quotes 1; 4 quotes one paragraph of 1; 5 quotes a message that is not there.
    mail = [(1, "First point.\n\nSecond point."), (2, "I agree.\n\nAnn wrote:\n> First point.\n>\n> Second point."),
            (3, "So do I.\n\nBob wrote:\n> I agree.\n>\n> Ann wrote:\n>> First point.\n>>\n>> Second point."),
            (4, "> Second point.\nWhy?"), (5, "> Lost words.\nIndeed."), (6, None), (7, "> First point.\n>\n> Second point."),
            (7, "> First point.\n>\n> Second point.")]
    got = {r.message_id: r for r in quotations.link_quotes(spark.createDataFrame(mail, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.parent_id, r.depth) for i, r in got.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, None, 0), 6: (6, None, 0), 7: (1, 1, 1)}
    assert (got[3].text, got[4].text, got[7].text) == ("So do I.", "Why?", "")


def test_long_reply_chains_reach_their_first_message(spark):
    chain = [(1, "Point 1.")] + [(i, f"Point {i}.\n> Point {i - 1}.") for i in range(2, 39)]
    got = {r.message_id: r for r in quotations.link_quotes(spark.createDataFrame(chain, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.depth) for i, r in got.items()} == {i: (1, i - 1) for i in range(1, 39)}


def test_mix_meets_all_margins(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng.randrange(20, 60), i) + (" | a | b" * 20 if rng.random() < 0.3 else ""),
             rng.choice(["en", "en", "en", "de"]), rng.choice("aaaabc"), None) for i in range(3000)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, DOCS), {"lang": {"en": 0.5, "de": 0.5},
                                                                     "topic": {"prose": 0.6, "table": 0.4}}, 0.5)
    weight = F.sum(F.col("mix.tokens") * F.col("mix.copies"))
    for column, wanted in (("lang", {"en": 0.5, "de": 0.5}), ("mix.topic", {"prose": 0.6, "table": 0.4})):
        sums = {r[0]: r[1] for r in mixed.groupBy(column).agg(weight).collect()}
        for k, share in wanted.items():
            assert abs(sums[k] / sum(sums.values()) - share) < 0.05


def test_toxic_labels_are_met_on_held_out_rows(spark, sf_dir):
    root = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    scored = toxicity.document_toxicity(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    table = {(r.toxic, r.predicted): r["count"] for r in
             scored.filter("held_out and toxic is not null").groupBy("toxic", "predicted").count().collect()}
    assert table[1, 1] / (table[1, 1] + table.get((1, 0), 0)) > 0.8
    assert table.get((0, 1), 0) < 0.01 * table[0, 0]


def test_toxic_last_word_after_a_no_break_space(spark):
    # Invented texts, in which "dégoûtà" stands for an insult.
    rows = [(i, prose(30, i) + (" dégoûtà" if i % 2 else "")) for i in range(120)] + [(900, "a\u00a0b dégoûtà"), (901, "à\u00a0b")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, toxic int")
    got = by_id(toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels))
    assert [(s.start, s.end) for s in got[900].spans] == [(4, 11)] and got[901].spans == []
    assert (got[900].predicted, got[901].predicted) == (1, 0)


def test_marginals_equal_those_over_all_labellings():
    rng = np.random.default_rng(1)
    emission, moves = rng.normal(size=7), rng.normal(size=(2, 2))
    got, at = toxicity.marginals(emission, np.array([4, 0, 3]), moves), 0
    for n in (4, 3):
        total, toxic = 0.0, np.zeros(n)
        for code in range(2 ** n):
            y = [(code >> k) & 1 for k in range(n)]
            weight = math.exp(sum(emission[at + k] * y[k] for k in range(n)) + sum(moves[a, b] for a, b in zip(y, y[1:])))
            total += weight
            toxic += weight * np.array(y)
        assert np.allclose(got[at:at + n], toxic / total)
        at += n


def test_archives_round_trip_and_salvage(spark, tmp_path):
    pages = [(3, "http://a/", "<p>é</p>"), (1, "http://b/\r\nx", "<p>é</p>"), (2, None, None), (5, "http://c/", ""),
             (7, "http://d/", "WARC/1.1\r\n\r\n" * 3), (8, "http://e/", "z" * 70_000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/w")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 7: ("response", None),
        8: ("response", None)}
    for i, _, html in pages:
        body = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), warc.payload_digest(body))
        assert got[i].record_type == "revisit" or got[i].payload == body


def test_reader_reports_damaged_bytes_and_goes_on():
    # Deliberately damaged archive: one flipped byte, one record cut short, junk between plain records.
    plain = [warc.page_record(i, None, f"page {i}".encode() * 9, None) for i in range(5)]
    members = [bytearray(gzip.compress(p)) for p in plain[:3]]
    members[1][40] ^= 255
    data = b"".join([*members[:2], members[2][:30], plain[3], b"junk", plain[4]])
    records = list(warc.read_records(data))
    assert [r.headers["warc-record-id"] for r in records if r.gap is None] == [f"<urn:page:{i}>" for i in (0, 3, 4)]
    gaps = [(r.position, r.position + r.length) for r in records if r.gap is not None]
    first, last = len(members[0]), data.index(b"junk")
    assert gaps == [(first, data.index(plain[3])), (last, last + 4)]


@pytest.mark.parametrize("level", [0, 6])
def test_valid_records_of_a_damaged_member_are_kept(level):
    # Deliberately damaged archives of one gzip member: a record with a wrong digest, a wrong checksum, a cut-off end.
    plain = [warc.page_record(i, None, prose(4000, i).encode(), None) for i in range(6)]
    ids = lambda data: [r.headers["warc-record-id"][10:-1] for r in warc.read_records(data) if r.gap is None]
    wrong = gzip.compress(b"".join([*plain[:2], plain[2].replace(b"river", b"rover", 1), *plain[3:]]), level)
    assert ids(wrong + gzip.compress(plain[0])) == ["0", "1", "3", "4", "5", "0"]
    assert [r.gap for r in warc.read_records(wrong)][-1] == "the digest is wrong"
    whole = gzip.compress(b"".join(plain), level)
    assert ids(whole[:-8] + b"\0" * 8) == ["0", "1", "2", "3", "4", "5"]
    assert ids(whole[:-40]) == ["0", "1", "2", "3", "4"]


def test_templates_accept_exact_mandatory_wording(spark):
    mit = license_scan.TEMPLATES["mit-text"]
    full = re.sub(r"<<var[^>]*original=\"([^\"]*)\"[^>]*>>", r"\1", mit)
    full = re.sub(r"<<(begin|end)Optional>>", "", full)
    texts = {1: f"Header\n{full}\nfooter", 2: full.replace("without restriction", "with restriction"),
             3: re.sub(r"<<beginOptional>>.*?<<endOptional>>", "", mit.replace('">><<', '" ><<')).split("IN NO EVENT")[0],
             4: "MIT license mit LICENSE", 5: None, 6: "Licensed under the Apache License, Version 2.0",
             7: f"à\u00a0b {full}"}
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert "mit-text" in got[1].labels and "mit-text" not in got[2].labels and "mit-text" not in got[3].labels
    assert (got[4].n_base, got[4].first_word, got[4].last_word, got[4].base_labels) == (2, 0, 2, "mit")
    assert (got[5].n_words, got[5].labels, got[5].score, got[5].first_word) == (0, "", 0.0, None)
    assert got[6].labels == "apache,apache-2.0-notice" and got[6].score == 1.0
    assert json.dumps(got[6].base_labels) == '"apache"'
    assert [m.first_word for m in got[7].matches if m.label == "mit-text"] == [1]


@pytest.mark.parametrize("label", ["mit-text", "isc-text", "bsd-2-clause-text", "bsd-3-clause-text", "apache-2.0-header",
                                   "gpl-2.0-header", "gpl-3.0-header"])
def test_a_changed_last_sentence_is_refused(label):
    full = re.sub(r"<<var[^>]*original=\"([^\"]*)\"[^>]*>>", r"\1", license_scan.TEMPLATES[label])
    full = re.sub(r"<<(begin|end)Optional>>", "", full)
    words = full.split()
    labels = lambda text: license_scan.scan_text(text)[5].split(",")
    assert label in labels(f"Header\n{full}\nfooter")
    assert label not in labels(" ".join([*words[:-1], "changed"])) and label not in labels(" ".join(words[:-6]))


def test_the_liability_sentence_of_isc_is_mandatory():
    text = re.sub(r"<<var[^>]*>>", "Ann", license_scan.TEMPLATES["isc-text"])
    text = " ".join(re.sub(r"<<(begin|end)Optional>>", "", text).split())
    assert "IN NO EVENT" in text
    assert license_scan.scan_text(text)[6] == 1.0
    assert license_scan.scan_text(text.split("IN NO EVENT")[0])[6] == 0.0


def test_filters_keep_all_columns(spark, docs):
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, "short text")], "item_id long, text string")
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 4, 5, 6, 8, 9, 9]
