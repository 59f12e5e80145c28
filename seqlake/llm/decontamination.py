"""Benchmark decontamination: find test questions and answers inside documents.

The words of every benchmark item are cut into windows of 13; an item of fewer
words is one window.  All windows go into one Aho-Corasick automaton, which
reads each document once.  A worker builds it for its first batch and keeps it.
The benchmark's text must fit in the memory of the driver and of every worker.  A document is contaminated when at least one word in
twenty lies inside a window.  Hits are also given as character offsets of the
original text, so that passages can be cut out instead of whole documents.

Null and empty texts have no words and are never contaminated.  Items without
words match nothing, items without an id share the id "", and rows that repeat
an id count as one item.
"""

from __future__ import annotations

import hashlib
import uuid

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seqlake.llm.common import filter_rows, map_batches, read_table
from seqlake.llm.wordhash import spaced_words, split_words, word_spans

WINDOW_WORDS = 13
# A document is contaminated when this many times its hit words reach its words.
HIT_FACTOR = 20

RESULT = ("doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
          "spans array<struct<start: int, end: int>>")


# The automaton that this worker used last, by its scanner's key.
_kept: dict[str, ahocorasick.Automaton] = {}


def item_words(benchmark: DataFrame) -> list[tuple[str, str]]:
    """(item id, words) of the benchmark's items with words, fetched partition by partition."""
    rows = ((row.item_id, spaced_words(row.text)) for row in benchmark.select("item_id", "text").toLocalIterator())
    return [("" if item is None else str(item), words) for item, words in rows if len(words) > 1]


def build_automaton(items: list[tuple[str, str]], window: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """Automaton over the windows of ``items``; a match gives (characters, words, item ids)."""
    owners: dict[str, set[str]] = {}
    for item, text in items:
        words = split_words(text)
        for i in range(max(1, len(words) - window + 1)):
            owners.setdefault(" ".join(["", *words[i:i + window], ""]), set()).add(item)
    automaton = ahocorasick.Automaton()
    for key, found in owners.items():
        automaton.add_word(key, (len(key), key.count(" ") - 1, found))
    if owners:
        automaton.make_automaton()
    return automaton


class Scanner:
    """Scans texts with the automaton of a benchmark, whose items are broadcast."""

    def __init__(self, benchmark: DataFrame, window: int):
        self.items, self.window = benchmark.sparkSession.sparkContext.broadcast(item_words(benchmark)), window
        self.key = uuid.uuid4().hex

    def automaton(self) -> ahocorasick.Automaton:
        if self.key not in _kept:
            _kept.clear()
            _kept[self.key] = build_automaton(self.items.value, self.window)
        return _kept[self.key]

    def scan(self, texts: list[str | None]) -> list[tuple[int, np.ndarray, set[str]]]:
        """For each text: number of words, mask of hit words (empty without hits), ids of the items found."""
        normal = [spaced_words(t) for t in texts]
        hits: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        automaton = self.automaton()
        for i, text in enumerate(normal if len(automaton) else []):
            for end, (chars, words, found) in automaton.iter(text):
                hits.setdefault(i, []).append((end - chars + 1, words))
                items.setdefault(i, set()).update(found)
        out = []
        for i, text in enumerate(normal):
            n = text.count(" ") - 1
            if i not in hits:
                out.append((n, np.zeros(0, bool), set()))
                continue
            spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
            starts, lengths = np.array(hits[i]).T
            first = np.searchsorted(spaces, starts)
            edge = np.bincount(first, minlength=n + 1) - np.bincount(first + lengths, minlength=n + 1)
            out.append((n, np.cumsum(edge)[:n] > 0, items[i]))
        return out


def is_contaminated(n_words: int, n_hit: int) -> bool:
    return n_hit > 0 and HIT_FACTOR * n_hit >= n_words


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its words, hit words, items found and the hit character ranges."""
    scanner = Scanner(benchmark, window)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, rows = batch.column(1).to_pylist(), []
        for text, (n, hit, items) in zip(texts, scanner.scan(texts)):
            n_hit = int(hit.sum())
            rows.append((n, n_hit, len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                         is_contaminated(n, n_hit), word_spans(text, hit) if n_hit else []))
        n, n_hit, n_items, digest, bad, spans = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(n_items, pa.int64()),
             pa.array(digest), pa.array(bad),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"])

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), work, RESULT)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    scanner = Scanner(benchmark, window)
    return filter_rows(docs, "text", lambda texts: [
        not is_contaminated(n, int(hit.sum())) for n, hit, _ in scanner.scan(texts)])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document of ``folder`` by its benchmark table."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
