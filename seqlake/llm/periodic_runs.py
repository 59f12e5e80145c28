"""Find passages that repeat over and over, and cut them to their first round.

A run is a stretch of words that repeats itself after every so many words, its
period, at least twice over, and that no neighbouring word continues.  Logs,
menus and texts of a generator caught in a loop are full of them.

Periods are searched by octave.  Of each octave, a document gives overlapping
tiles a few periods long.  A tile has boundaries closer than the shortest
repetition, so every run holds a whole block that begins at one.  Z-functions
forward and backward from a boundary then tell, for all periods of the octave at
once, how far the text agrees with itself one period on.  Tiles know nothing of
each other, so those of one long document are solved all over the cluster; what
they find is gathered by document and period, and touching parts are joined.
Before tiles are made, rolling hashes of the blocks drop boundaries whose block
does not occur again within the octave, which cannot be part of a run.

Null, empty and wordless texts have no runs and an empty text.  Rows that repeat
an id are told apart by their text, and equal rows get equal results.  Words are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlake.llm.common import map_batches
from seqlake.llm.wordhash import hash_words

LEAST_WORDS = 12
# Blocks of one tile.
TILE_BLOCKS = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)

TILE = "doc_id long, text_key long, low int, high int, block int, begin long, boundaries binary, words binary"
PART = "doc_id long, text_key long, period long, first long, last long"
RUNS = "array<struct<start: long, length: long, period: long>>"


def octaves(n_words: int) -> Iterator[tuple[int, int, int]]:
    """(lowest period, highest + 1, block length) of each octave that a text of ``n_words`` has room for.

    Words of a run agree with those a period on over at least two blocks less one word, so one block lies within.
    """
    if n_words >= LEAST_WORDS:
        yield 1, 8, 3
    low = 8
    while 2 * low <= n_words:
        yield low, 2 * low, low // 2
        low *= 2


def _ahead(words: np.ndarray, n: int) -> np.ndarray:
    """``words`` moved up by ``n`` places."""
    return np.concatenate([words[n:], np.zeros(min(n, len(words)), words.dtype)])


def boundaries(words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Octaves of many texts with the boundaries whose block occurs again within the octave.

    ``words`` are those of all texts end to end and ``at`` says where texts begin.  Of each boundary come its text and
    its place there.  Now and then one is named in vain, none that matters is left out.
    """
    text, length, rolling, size = np.arange(len(at) - 1), np.diff(at), words, 1
    for low, high, block in octaves(int(length.max(initial=0))):
        roomy = length >= max(2 * low, LEAST_WORDS)
        if not roomy.all():
            held = np.repeat(roomy, length)
            text, length, rolling, words = text[roomy], length[roomy], rolling[held], words[held]
        if block == 3:
            hashes = (words * _BASE + _ahead(words, 1)) * _BASE + _ahead(words, 2)
        else:
            while size < block:
                rolling = rolling * np.uint64(pow(int(_BASE), size, 1 << 64)) + _ahead(rolling, size)
                size *= 2
            hashes = rolling
        own = hashes[::block]
        if low < 64:
            again = np.zeros(len(own), bool)
            for period in range(low, high):
                again[:len(hashes[period::block])] |= hashes[period::block] == own[:len(hashes[period::block])]
        else:
            later = np.lib.stride_tricks.sliding_window_view(_ahead(np.pad(hashes, (0, high)), low), low)[::block][:len(own)]
            again = (later == own[:, None]).any(1)
        found, begins = np.flatnonzero(again) * block, np.cumsum([0, *length])
        owner = np.searchsorted(begins, found, side="right") - 1
        fits = found + low + block <= begins[owner + 1]
        if fits.any():
            yield low, high, block, text[owner[fits]], (found - begins[owner])[fits]


def z_function(s: list[int]) -> list[int]:
    """How far ``s`` agrees with itself from each place on."""
    n = len(s)
    z, left, right = [0] * n, 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    z[:1] = [n]
    return z


def agreements(words: list[int], at: int, low: int, high: int, block: int) -> Iterator[tuple[int, int, int]]:
    """(period, first, last + 1) of the stretches around boundary ``at`` where words equal those a period on.

    Periods made up of a shorter one are left out.
    """
    ahead = z_function(words[at:at + 2 * block + high])
    periods = [q for q in range(low, min(high, len(ahead))) if ahead[q] >= block]
    if not periods:
        return
    composed = {q for d in range(1, periods[-1] // 2 + 1) if ahead[d] >= d
                for q in range(2 * d, min(periods[-1], d + ahead[d]) + 1, d)}
    periods = [q for q in periods if q not in composed]
    if not periods:
        return
    left = words[max(0, at - block):at][::-1]
    behind = z_function([*left, -1, *words[max(0, at - block):at + high - 1][::-1]])
    end = len(behind) - len(left)
    for q in periods:
        yield q, at - behind[end - q], at + ahead[q]


def _tiles(docs: DataFrame) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        ids, keys = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        rows = []
        for first, hashes, at in hash_words([t.encode("utf-8", "surrogatepass") for t in batch.column(2).to_pylist()],
                                            fold=False):
            for low, high, block, text, place in boundaries(hashes, at):
                tile = place // (block * TILE_BLOCKS)
                for part in np.split(np.arange(len(text)), np.flatnonzero((np.diff(text) != 0) | (np.diff(tile) != 0)) + 1):
                    i, found = int(text[part[0]]), place[part]
                    begin = max(0, int(found[0]) - block)
                    held = hashes[at[i] + begin:min(at[i + 1], at[i] + int(found[-1]) + 2 * block + high)]
                    rows.append((ids[first + i], keys[first + i], low, high, block, begin,
                                 (found - begin).astype(np.int32).tobytes(),
                                 np.unique(held, return_inverse=True)[1].astype(np.int32).tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), *[pa.int32()] * 3, pa.int64(),
                                                         pa.binary(), pa.binary()])],
            names=["doc_id", "text_key", "low", "high", "block", "begin", "boundaries", "words"]) if rows else None

    return map_batches(docs, work, TILE)


def _solve(tiles: DataFrame) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        rows = []
        for tile in batch.to_pylist():
            words, open_ = np.frombuffer(tile["words"], np.int32).tolist(), {}
            for at in np.frombuffer(tile["boundaries"], np.int32).tolist():
                for q, first, last in agreements(words, at, tile["low"], tile["high"], tile["block"]):
                    parts = open_.setdefault(q, [])
                    if parts and first <= parts[-1][1]:
                        parts[-1][1] = max(last, parts[-1][1])
                    else:
                        parts.append([first, last])
            begin = tile["begin"]
            rows += [(tile["doc_id"], tile["text_key"], q, begin + a, begin + b)
                     for q, parts in open_.items() for a, b in parts]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                          names=["doc_id", "text_key", "period", "first", "last"]) if rows else None

    return map_batches(tiles, work, PART)


def _stitch(parts: DataFrame) -> DataFrame:
    """Runs (doc_id, text_key, start, length, period) from the parts of tiles."""
    ordered = Window.partitionBy("doc_id", "text_key", "period").orderBy("first", "last")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opened = parts.withColumn("opens", F.coalesce((F.col("first") > reached).cast("long"), F.lit(1)))
    whole = opened.withColumn("run", F.sum("opens").over(ordered)).groupBy("doc_id", "text_key", "period", "run").agg(
        F.min("first").alias("start"), (F.max("last") - F.min("first") + F.col("period")).alias("length"))
    return whole.filter((F.col("length") >= 2 * F.col("period")) & (F.col("length") >= LEAST_WORDS)).select(
        "doc_id", "text_key", "start", "length", "period")


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, text_key (a hash of the text) and ``runs``, by start and period, of the documents that have any."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    tiles = _tiles(keyed.filter("text is not null")).repartition("doc_id", "text_key", "low", "begin")
    return _stitch(_solve(tiles)).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")).select(
        "doc_id", "text_key", F.expr("transform(runs, r -> struct(r.start, r.length, r.period))").cast(RUNS).alias("runs"))


def _collapse(text: str | None, runs: list[dict]) -> tuple[int, str]:
    # bytes.split() parts words at the ASCII white space only.
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if runs:
        start, length, period = (np.array([r[k] for r in runs]) for k in ("start", "length", "period"))
        edge = (np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1))
        return len(words), b" ".join(w for w, cut in zip(words, np.cumsum(edge)) if not cut).decode("utf-8", "surrogatepass")
    return len(words), b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, ``runs`` and ``text`` of every document, with only the first round of each run left in its text."""
    runs = find_runs(docs).select(F.col("doc_id").alias("_id"), "text_key", "runs")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("key", F.xxhash64("text"))
    joined = keyed.join(runs, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("text_key")), "left").select(
        "doc_id", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), "text")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, text = zip(*map(_collapse, batch.column(2).to_pylist(), batch.column(1).to_pylist()))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), batch.column(1), pa.array(text, pa.string())],
                                          names=["doc_id", "n_words", "runs", "text"])

    return map_batches(joined, work, f"doc_id long, n_words long, runs {RUNS}, text string")
