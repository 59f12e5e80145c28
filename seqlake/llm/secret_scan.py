"""Find secrets in texts: by known forms, and by how random a string looks.

Three forms are found by rule: a value given to a name such as ``password`` or
``api_key``, an access key id, and a long run of hexadecimal digits.  Other
secrets have no fixed form, so every long string that no rule covers is read by
two character Markov models, one of random strings and one of ordinary
identifiers.  It is a secret when the likelihood ratio of the two outweighs how
much more often ordinary strings occur.

The models learn from strings labelled as secret or not.  A corpus labels its
own: what the rules find is random, and what is built of letters, with joints
and digits where names have them, is ordinary.  Each distinct string counts
once, so copied documents do not weigh more.  Both models keep a share for
characters never seen, and without any labelled string nothing is added to what
the rules find.

Null and empty texts hold no secrets.  Repeated rows are each scanned and give
equal results.  Spans count characters, with the end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.llm.common import cut_by_bytes, map_batches, read_table
from seqlake.session import ship_package

_ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                       re.IGNORECASE | re.ASCII)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Strings long enough to judge.  Every access key id and run of hexadecimal digits lies inside one.
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_ORDINARY = re.compile(r"[A-Z]*[a-z]+(?:[+/_=-]?[A-Z]?[a-z]+)*[0-9]{0,4}|[A-Z]+(?:[+/_=-][A-Z]+)*[0-9]{0,4}")
LEAST_ASSIGNED = 12
LEAST_ACCESS = 18
KINDS = ("assign", "access", "hex", "random")

_ALPHABET = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-."
# State 0 stands before the first character.
_STATES = len(_ALPHABET) + 1
_CODES = np.zeros(256, np.int64)
_CODES[list(_ALPHABET)] = np.arange(1, _STATES)

SPAN = "struct<kind: string, start: int, end: int>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def rule_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """(start, kind, end) of what the rules find, in order, and the long strings that overlap none of it."""
    found, strings = [], [m.span() for m in _STRING.finditer(text)]
    for a, b in strings:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text, a, b) if m.end() - m.start() >= LEAST_ACCESS]
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text, a, b)]
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found.sort()
    if found:
        starts, ends = np.array([f[0] for f in found]), np.maximum.accumulate([f[2] for f in found])
        # A string is free if all spans that begin before its end are over at its start.
        before = np.searchsorted(starts, [b for _, b in strings])
        strings = [s for s, k in zip(strings, before) if not k or ends[k - 1] <= s[0]]
    return found, strings


def transitions(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the character pairs of all strings laid end to end, and where each string begins among them."""
    data = np.frombuffer("".join(strings).encode("ascii"), np.uint8)
    begins = np.cumsum([0, *map(len, strings)])[:-1]
    now = _CODES[data]
    last = np.concatenate([[0], now[:-1]])
    last[begins] = 0
    return last * _STATES + now, begins


@dataclass
class SecretModel:
    """Log-likelihood ratio of each character pair, and the log odds of a secret among long strings."""

    ratio: np.ndarray
    prior: float

    def odds(self, strings: list[str]) -> np.ndarray:
        """Log odds of each string to be a secret."""
        if not strings:
            return np.zeros(0)
        pairs, begins = transitions(strings)
        return np.add.reduceat(self.ratio[pairs], begins) + self.prior


def _backed_off(counts: np.ndarray, wider: np.ndarray) -> np.ndarray:
    """Shares of ``counts`` along the last axis; the more kinds they show, the more is kept for ``wider``."""
    total, kinds = counts.sum(-1, keepdims=True), np.maximum(1, (counts > 0).sum(-1, keepdims=True))
    return (counts + kinds * wider) / (total + kinds)


def _log_chances(counts: np.ndarray) -> np.ndarray:
    """Log chance of each character after each other: from the pairs seen, then from single characters, then equal."""
    counts = counts.reshape(_STATES, _STATES)
    single = _backed_off(counts.sum(0), np.full(_STATES, 1 / (_STATES - 1)))
    return np.log(_backed_off(counts, single)).ravel()


def learn_secrets(samples: DataFrame) -> SecretModel:
    """Fit both models to ``samples`` (string, secret).

    Other characters than letters, digits and ``+/_=-.`` are left out.  Null strings and labels teach nothing.
    """
    ship_package(samples.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((2, _STATES * _STATES), np.int64)
        for whole in batches:
            for batch in cut_by_bytes(whole):
                strings, secret = batch.column(0).to_pylist(), np.array(batch.column(1))
                for label in (0, 1):
                    if chosen := [s for s, x in zip(strings, secret) if x == label]:
                        pairs[label] += np.bincount(transitions(chosen)[0], minlength=_STATES * _STATES)
        label, pair = np.nonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(pair), pa.array(pairs[label, pair])],
                                         names=["label", "pair", "n"])

    plain = samples.select(F.regexp_replace("string", r"[^A-Za-z0-9+/_=.-]", "").alias("string"), "secret").filter(
        "secret is not null and string != ''")
    # At most two square tables of character pairs reach the driver.
    sums = plain.mapInArrow(count, "label long, pair long, n long").groupBy("label", "pair").agg(F.sum("n").alias("n"))
    pairs = np.zeros((2, _STATES * _STATES))
    for label, pair, n in sums.collect():
        pairs[label, pair] = n
    ordinary, random = pairs[:, :_STATES].sum(1)
    if not ordinary or not random:
        return SecretModel(np.zeros(_STATES * _STATES), -np.inf)
    return SecretModel(_log_chances(pairs[1]) - _log_chances(pairs[0]), float(np.log(random / ordinary)))


def label_strings(docs: DataFrame) -> DataFrame:
    """Distinct (string, secret) of ``docs`` as their form tells; strings that could be either are left out.

    Secrets are given in both cases, as the same digits are written either way.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        secret, plain = set(), set()
        for text in batch.column(0).to_pylist():
            found, strings = rule_spans(text)
            for start, kind, end in found:
                value = _ASSIGNED.match(text, start)[2] if kind == 0 else text[start:end]
                secret |= {value, value.upper()}
            plain |= {s for a, b in strings if _ORDINARY.fullmatch(s := text[a:b])}
        return pa.RecordBatch.from_arrays([pa.array([*secret, *plain], pa.string()),
                                           pa.array([True] * len(secret) + [False] * len(plain), pa.bool_())],
                                          names=["string", "secret"])

    found = map_batches(docs.select("text").filter("text is not null"), work, "string string, secret boolean")
    return found.groupBy("string").agg(F.max("secret").alias("secret"))


def scan_secrets(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end) of every document; ``samples`` replace the strings of ``docs`` as teachers."""
    model = docs.sparkSession.sparkContext.broadcast(learn_secrets(label_strings(docs) if samples is None else samples))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, strings, places = [], [], []
        for i, text in enumerate(batch.column(1).to_pylist()):
            found, free = rule_spans(text or "")
            rows.append(found)
            strings += [text[a:b] for a, b in free]
            places += [(i, a, b) for a, b in free]
        for k in np.flatnonzero(model.value.odds(strings) > 0):
            i, a, b = places[k]
            rows[i].append((a, 3, b))
        spans = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in sorted(row)] for row in rows]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPAN_TYPE)], names=["doc_id", "spans"])

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), work,
                       f"doc_id long, spans array<{SPAN}>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of ``folder``: number by rule, a digest of the rules' spans, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_rule = F.filter("spans", lambda s: s["kind"] != "random")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *[number(kind) for kind in KINDS[:3]], F.sha2(listed(by_rule), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
