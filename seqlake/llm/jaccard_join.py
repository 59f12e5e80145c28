"""N-gram Jaccard join: links texts whose five-word runs agree by 80 percent or more.

Candidates come from chosen paths.  A text is sketched by 64 of its runs, each
the least under a hash of its own.  A node of texts picks a few of the 64 at
random and splits its texts by them, so that texts which share a picked run
stay together; nodes are split again until they are small, and small nodes are
compared pair by pair.  Independent repetitions from the top bring the chance
to meet to the target recall.

Candidates that hang together form a cluster.  Within it, the runs themselves
are compared exactly, in blocks, so links are exact and those that no path met
are found as well.  Texts with equal runs are compared once, and links are
counted, never listed, so large groups of copies stay cheap.

A text of fewer than five words has one run, of all its words.  Null and
wordless texts have no links and each is a group of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.llm.common import map_batches, read_table
from seqlake.llm.components import connected_components, local_roots
from seqlake.llm.wordhash import ASCII_PUNCTUATION, hash_words, mix, shingle_hashes
from seqlake.sources.sinks import materialize

RUN_WORDS = 5
# Similarity at which texts are linked, as a fraction.
LINK_OF = (4, 5)
TARGET_RECALL = 0.9999
SKETCH = 64
SMALL_NODE = 500
MOST_SPLITS = 3
BLOCK_TEXTS = 500
_COLUMNS = 8192
# Chance of a run of the sketch to be picked at a split: texts just similar enough share one picked run on average.
PICK_RATE = LINK_OF[1] / LINK_OF[0] / SKETCH

PATH = "path long, content long"


def text_runs(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the word runs of each text."""
    for _, h, at in hash_words([(t or "").encode("utf-8", "surrogatepass") for t in texts], ASCII_PUNCTUATION):
        for a, b in zip(at[:-1], at[1:]):
            yield np.unique(shingle_hashes(h[a:b], min(RUN_WORDS, b - a))) if b > a else h[:0]


def content_key(runs: np.ndarray) -> int:
    """One signed 64-bit number for a set of runs."""
    both = np.array([runs.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(runs)), len(runs)], np.uint64)
    return int(mix(both[:1] * np.uint64(0x9E3779B97F4A7C15) + mix(both[1:2]) + both[2:]).view(np.int64)[0])


def sketch_runs(runs: np.ndarray) -> np.ndarray:
    """The least run in each of SKETCH hash ranges; an empty range borrows from another, chosen by hash."""
    mixed = np.sort(mix(runs + np.uint64(1)))
    slot = (mixed >> np.uint64(58)).astype(np.int64)
    firsts = np.searchsorted(slot, np.arange(SKETCH))
    full = np.zeros(SKETCH, bool)
    full[slot] = True
    out = np.zeros(SKETCH, np.uint32)
    out[full] = (mixed[firsts[full]] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    empty, tries, filled = np.flatnonzero(~full), 0, out.copy()
    while len(empty):
        tries += 1
        lender = (mix(np.uint64(tries * SKETCH) + empty.astype(np.uint64)) >> np.uint64(58)).astype(np.int64)
        found = full[lender]
        filled[empty[found]] = out[lender[found]] + np.uint32(tries)
        empty = empty[~found]
    return filled


def _sketched(docs: DataFrame) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = list(text_runs(batch.column(1).to_pylist()))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([content_key(r) if len(r) else None for r in runs], pa.int64()),
             pa.array([len(r) for r in runs], pa.int32()),
             pa.array([sketch_runs(r).tobytes() if len(r) else None for r in runs], pa.binary())],
            names=["doc_id", "content", "size", "sketch"])

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), work,
                       "doc_id long, content long, size int, sketch binary")


def _shares(n: int) -> np.ndarray:
    """Chances that 0, 1, ... ``n`` of n runs are shared by texts just similar enough to be linked."""
    part, whole = LINK_OF
    return np.array([math.comb(n, k) * part**k * (whole - part)**(n - k) / whole**n for k in range(n + 1)])


def repetitions(recall: float) -> int:
    """Runs from the top until texts just similar enough to be linked meet in a leaf with the wanted chance.

    Two texts stay together at a split if they share a picked run that stays shared at all further splits; frequent
    runs make nodes that are split as often as allowed.  All repetitions use one sketch, so the chance is taken over
    the number of runs that two sketches share.
    """
    shared, meet = np.arange(SKETCH + 1), np.ones(SKETCH + 1)
    for _ in range(MOST_SPLITS + 1):
        meet = 1 - (1 - PICK_RATE * meet) ** shared
    n = 1
    while _shares(SKETCH) @ (1 - meet) ** n > 1 - recall:
        n += 1
    return n


def least_shares(recall: float) -> np.ndarray:
    """For sketches that rest on 0, 1, ... SKETCH runs, the shared part below which texts are not candidates."""
    least = [max(1, int(np.searchsorted(np.cumsum(_shares(n)), 1 - recall, side="right"))) / max(1, n)
             for n in range(SKETCH + 1)]
    return np.array(least)


def _split(rows: DataFrame, starts: int) -> DataFrame:
    """Children of nodes: rows (path, content, sketch) to (path, content).  With ``starts``, of so many roots."""
    slots = np.arange(SKETCH, dtype=np.uint64)

    def children(paths: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chance = mix(paths[:, None] * np.uint64(0xD6E8FEB86659FD93) + slots)
        row, slot = np.nonzero(chance < np.uint64(int(PICK_RATE * 2**64)))
        return row, mix(chance[row, slot] + sketches[row, slot].astype(np.uint64))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        content = np.array(batch.column(1))
        sketches = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, SKETCH)
        if starts:
            parts = [children(np.full(len(content), mix(np.array([k + 1], np.uint64))[0]), sketches)
                     for k in range(starts)]
            row, path = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        else:
            row, path = children(np.array(batch.column(0)).view(np.uint64), sketches)
        return pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), pa.array(content[row])],
                                          names=["path", "content"])

    return map_batches(rows.select("path", "content", "sketch"), work, PATH)


def in_blocks(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Rows whose ``key`` has ``n`` rows, copied to every pair of blocks of about ``size`` that they belong to.

    ``block`` is the row's own block, ``pair`` the two that meet.  Groups of up to
    ``size`` rows are one block.
    """
    blocks = F.ceil(F.col("n") / size).cast("int")
    own = F.pmod(F.xxhash64("content", F.lit(3)), blocks).cast("int")
    rows = rows.withColumns({"blocks": blocks, "block": own})
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return rows.withColumn("other", other).withColumn(
        "pair", F.struct(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))).drop(
        "other", "blocks")


def _meet(blocks: np.ndarray) -> np.ndarray:
    """Which pairs of rows a pair of blocks compares: those across, or all of a single block."""
    across = blocks[:, None] != blocks[None, :]
    return across if across.any() else ~np.eye(len(blocks), dtype=bool)


def _candidates(table: pa.Table, least: np.ndarray) -> pa.Table:
    """Links (a, b) that hold together what looks similar in one node."""
    content, first = np.unique(np.array(table.column("content")), return_index=True)
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint32).reshape(-1, SKETCH)[first]
    size, same = np.array(table.column("size"))[first], np.zeros((len(first), len(first)), np.int16)
    for column in sketch.T:
        same += column[:, None] == column[None, :]
    # Short texts have few runs to judge by.
    judged = np.minimum(SKETCH, np.minimum(size[:, None], size[None, :]))
    similar = same / SKETCH >= least[judged]
    roots = local_roots(similar & _meet(np.array(table.column("block"))[first]))
    linked = roots != np.arange(len(roots))
    return pa.table({"a": content[linked], "b": content[roots[linked]]})


def candidate_links(sets: DataFrame, recall: float) -> DataFrame:
    """Links (a, b) between contents that chosen paths bring together."""
    # Half of the links that may be missed are left to the paths, half to the comparison of sketches.
    each = (1 + recall) / 2
    least = least_shares(each)
    rows, leaves = _split(sets.withColumn("path", F.lit(0).cast("long")), repetitions(each)), None
    for depth in range(MOST_SPLITS + 1):
        sizes = rows.groupBy("path").agg(F.count("*").alias("n")).filter("n > 1")
        rows = materialize(rows.join(sizes, "path"))
        small = rows if depth == MOST_SPLITS else rows.filter(F.col("n") <= SMALL_NODE)
        leaves = small if leaves is None else leaves.unionByName(small)
        large = rows.filter(F.col("n") > SMALL_NODE)
        if depth == MOST_SPLITS or large.isEmpty():
            break
        rows = _split(large.select("path", "content").join(sets, "content"), 0)
    members = in_blocks(leaves, "path", SMALL_NODE).join(sets, "content")
    return members.groupBy("path", "pair").applyInArrow(
        lambda table: _candidates(table, least), "a long, b long")


def shared_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Number of runs that each two of the texts share."""
    every, place = np.unique(np.concatenate(runs), return_inverse=True)
    row = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    often = np.bincount(place) > 1
    column = (np.cumsum(often) - 1)[place]
    row, column = row[often[place]], column[often[place]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(runs), len(runs)), np.float32)
    for k in range(0, int(often.sum()), _COLUMNS):
        a, b = np.searchsorted(column, (k, k + _COLUMNS))
        held = np.zeros((len(runs), _COLUMNS), np.float32)
        held[row[a:b], column[a:b] - k] = 1
        total += held @ held.T
    return total


def _exact_links(table: pa.Table) -> pa.Table:
    """For each text its linked documents in this pair of blocks, and a text it hangs together with."""
    content, first = np.unique(np.array(table.column("content")), return_index=True)
    packed = table.column("runs").to_pylist()
    runs = [np.frombuffer(packed[i], np.uint64) for i in first]
    copies, size = np.array(table.column("copies"))[first], np.array([len(r) for r in runs])
    part, whole = LINK_OF
    both = size[:, None] + size[None, :]
    linked = (part + whole) * shared_runs(runs).astype(np.int64) >= part * both
    linked &= _meet(np.array(table.column("block"))[first])
    return pa.table({"content": content, "links": linked @ copies, "root": content[local_roots(linked)]})


def link_texts(docs: DataFrame, recall: float = TARGET_RECALL) -> DataFrame:
    """doc_id, class_id (least doc_id of the documents it hangs together with) and n_links of every document."""
    sketched = materialize(_sketched(docs))
    sets = materialize(sketched.filter("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("sketch").alias("sketch")))
    found = candidate_links(sets.select("content", "size", "sketch"), recall)
    clusters = connected_components(found).withColumnRenamed("member", "content")
    sizes = clusters.groupBy("root").agg(F.count("*").alias("n"))
    clustered = materialize(clusters.join(sizes, "root").join(sets.select("content", "doc_id", "copies"), "content"))

    def runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = list(text_runs(batch.column(batch.schema.names.index("text")).to_pylist()))
        own = [len(r) > 0 and content_key(r) == c for r, c in zip(found, batch.column(0).to_pylist())]
        packed = pa.array([r.tobytes() for r in found], pa.binary())
        return pa.RecordBatch.from_arrays([*batch.columns[:4], packed],
                                          names=["content", "root", "n", "copies", "runs"]).filter(pa.array(own))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(clustered, "doc_id")
    members = map_batches(texts.select("content", "root", "n", "copies", "text"), runs,
                          "content long, root long, n long, copies long, runs binary")
    exact = materialize(in_blocks(members, "root", BLOCK_TEXTS).groupBy("root", "pair").applyInArrow(
        _exact_links, "content long, links long, root long"))
    links = exact.groupBy("content").agg(F.sum("links").alias("links"))
    groups = connected_components(exact.select(F.col("content").alias("a"), F.col("root").alias("b")))
    merged = (sets.select("content", "doc_id", "copies").join(links, "content", "left")
              .join(groups.withColumnRenamed("member", "content"), "content", "left")
              .withColumn("root", F.coalesce("root", "content")))
    least = merged.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    known = merged.join(least, "root").select(
        "content", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketched.select("doc_id", "content").join(known, "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_copies(docs: DataFrame, recall: float = TARGET_RECALL) -> DataFrame:
    """One document of each group of near copies, that of the least id, with all its columns.

    Rows that repeat an id are one document and stay together.
    """
    copies = link_texts(docs, recall).filter("class_id < doc_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy class and number of links of every document of ``folder``."""
    return link_texts(read_table(spark, folder, "documents"))
