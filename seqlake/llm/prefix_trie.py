"""Trie of conversations by the turns they begin with, and what sharing them would save.

Every conversation starts at the root and goes one node deeper with each turn, so
conversations that begin with the same turns share the nodes of these.  Models
that keep their state for a prefix need to read it only once.

Most prefixes occur once, and a count-min sketch finds out which: it never counts
too little, so an estimate of one proves a prefix unique.  All that follows it is
unique as well, and these tails become nodes where they lie.  Only prefixes that
may be shared are shuffled, by a 128-bit digest, and counted exactly.  The sketch
has at most ``MOST_CELLS`` cells a row; fuller sketches send more prefixes to the
exact count and change no result.

A prefix's digest grows turn by turn.  Turns are sorted by range, so a very long
conversation spreads over many tasks, and each part continues from the digest at
which the one before it ended.

Turns without a number come first, and of equal numbers the order is that of a
hash.  Null roles and texts count as empty.  Null conversations are one
conversation, -1.  Without conversations there is no root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlake.llm.common import map_batches
from seqlake.llm.wordhash import mix
from seqlake.session import ship_package
from seqlake.sources.sinks import materialize

MOST_CELLS = 1 << 24
SKETCH_ROWS = 3
# Cells that travel together when partial sketches are added up.
SEGMENT = 1 << 12
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

STEPS = ("conv_id long, depth long, a long, b long, above_a long, above_b long, size long, last boolean, part int, "
         "head boolean, tail boolean")


def grow(hashes: np.ndarray, starts: np.ndarray, before: int, base: np.uint64) -> np.ndarray:
    """Digest after each turn; ``starts`` marks first turns, and the first conversation goes on from ``before``."""
    n = len(hashes)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    up = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base)]))
    down = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, inverse)]))[:n]
    total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * down, dtype=np.uint64)])
    first = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    out = (total[1:] - total[first]) * up[:n]
    going_on = np.cumsum(starts) == 0
    out[going_on] += np.uint64(before) * up[1:][going_on]
    return out


def _steps(turns: DataFrame) -> DataFrame:
    """Digest before and after every turn, counted from where the conversation begins in its partition."""
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(-1)).alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
        F.octet_length("text").cast("long").alias("size")).orderBy("conv_id", F.asc_nulls_first("turn"), "a", "b")
    ship_package(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, conv, depth, held, waiting = TaskContext.get().partitionId(), None, 0, [0, 0], None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, n = np.array(batch.column(0)), batch.num_rows
            starts = np.concatenate([[conv is None or ids[0] != conv], ids[1:] != ids[:-1]])
            if waiting:
                yield _table(waiting, bool(starts[0]), False)
            place = np.arange(n)
            first = np.maximum.accumulate(np.where(starts, place, 0))
            depths = place - first + 1 + np.where(np.cumsum(starts) == 0, depth, 0)
            columns = []
            for k in (0, 1):
                after = grow(np.array(batch.column(2 + k)).view(np.uint64), starts, held[k], BASES[k])
                above = np.concatenate([[np.uint64(held[k])], after[:-1]])
                above[starts] = 0
                columns.append((after, above))
                held[k] = int(after[-1])
            head = np.full(n, False)
            head[0] = conv is None
            waiting = (ids, depths, columns, np.array(batch.column(4)), starts, part, head)
            conv, depth = ids[-1], int(depths[-1])
        if waiting:
            yield _table(waiting, True, True)

    return rows.select("conv_id", "turn", "a", "b", "size").mapInArrow(run, STEPS)


def _table(held: tuple, next_starts: bool, is_tail: bool) -> pa.RecordBatch:
    ids, depths, columns, size, starts, part, head = held
    tail = np.full(len(ids), False)
    tail[-1] = is_tail
    (a, above_a), (b, above_b) = columns
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in (ids, depths, a.view(np.int64), b.view(np.int64), above_a.view(np.int64),
                               above_b.view(np.int64), size, np.append(starts[1:], next_starts),
                               np.full(len(ids), part, np.int32), head, tail)],
        names=["conv_id", "depth", "a", "b", "above_a", "above_b", "size", "last", "part", "head", "tail"])


def _joined(steps: DataFrame) -> DataFrame:
    """Steps counted from the start of the whole conversation: what went on from another partition is moved on."""
    # One row for each end of a partition.
    ends = steps.filter("head or tail").select("part", "conv_id", "depth", "a", "b", "head", "tail").collect()
    heads = {r.part: r.conv_id for r in ends if r["head"]}
    carried, unfinished, before = {}, set(), None
    for r in sorted((r for r in ends if r.tail), key=lambda r: r.part):
        if before and heads[r.part] == before[1]:
            carried[r.part] = before[1:]
            unfinished.add(before[0])
        depth, a, b = r.depth, r.a % (1 << 64), r.b % (1 << 64)
        if r.part in carried and r.conv_id == heads[r.part]:
            _, more, *digest = carried[r.part]
            a, b = ((d + c * pow(int(base), depth, 1 << 64)) % (1 << 64) for d, c, base in zip((a, b), digest, BASES))
            depth += more
        before = r.part, r.conv_id, depth, a, b

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        table = {name: np.array(column) for name, column in zip(batch.schema.names, batch.columns)}
        last = table["last"] & ~(table["tail"] & np.isin(table["part"], list(unfinished)))
        for part in set(np.unique(table["part"]).tolist()) & set(carried):
            conv, more, *digest = carried[part]
            rows = (table["part"] == part) & (table["conv_id"] == conv)
            depth = table["depth"][rows]
            if not len(depth):
                continue
            for name, before, base in zip("ab", digest, BASES):
                up = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(int(depth.max()), base)]))
                for column, steps_on in ((name, depth), (f"above_{name}", depth - 1)):
                    table[column][rows] += (np.uint64(before) * up[steps_on]).view(np.int64)
            table["depth"][rows] += more
        names = ["conv_id", "depth", "a", "b", "above_a", "above_b", "size"]
        return pa.RecordBatch.from_arrays([*(pa.array(table[name]) for name in names), pa.array(last)],
                                          names=[*names, "last"])

    return map_batches(steps, work, STEPS.split(", part")[0])


def _cells(a: np.ndarray, b: np.ndarray, width: int) -> Iterator[np.ndarray]:
    for k in range(SKETCH_ROWS):
        yield k * width + (mix(a.view(np.uint64) + np.uint64(k) * b.view(np.uint64)) & np.uint64(width - 1)).astype(np.int64)


def count_min(steps: DataFrame, width: int) -> np.ndarray:
    """Whether each cell of the sketch counts two prefixes or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_ROWS * width, np.uint8)
        for batch in batches:
            for cells in _cells(np.array(batch.column(0)), np.array(batch.column(1)), width):
                cell, n = np.unique(cells, return_counts=True)
                counts[cell] = np.minimum(2, counts[cell] + np.minimum(n, 2))
        segments = counts.reshape(-1, min(SEGMENT, width))
        used = np.flatnonzero(segments.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([segments[k].tobytes() for k in used], pa.binary())],
                                         names=["segment", "counts"])

    def add(table: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(c, np.uint8).astype(np.int64) for c in table.column("counts").to_pylist())
        return pa.table({"segment": table.column("segment")[:1], "many": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())})

    found = np.zeros((SKETCH_ROWS * width // min(SEGMENT, width), min(SEGMENT, width) // 8), np.uint8)
    partial = steps.select("a", "b").mapInArrow(run, "segment long, counts binary")
    for segment, many in partial.groupBy("segment").applyInArrow(add, "segment long, many binary").collect():
        found[segment] = np.frombuffer(many, np.uint8)
    return found.ravel()


def _screened(steps: DataFrame) -> DataFrame:
    """Steps with whether their prefix, and the one above, may be shared."""
    width = 1 << max(10, min(MOST_CELLS.bit_length() - 1, (4 * steps.count()).bit_length()))
    many = steps.sparkSession.sparkContext.broadcast(count_min(steps, width))

    def maybe(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = np.ones(len(a), bool)
        for cells in _cells(a, b, width):
            out &= (many.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
        return out

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        depth, a, b, above_a, above_b = (np.array(batch.column(k)) for k in range(1, 6))
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(maybe(a, b)), pa.array((depth == 1) | maybe(above_a, above_b))],
            names=[*batch.schema.names, "shared", "above_shared"])

    return map_batches(steps, work, STEPS.split(", part")[0] + ", shared boolean, above_shared boolean")


def _summed(nodes: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of nodes (node, above) summed over all below them.

    Each round adds what lies up to twice as deep, so there are few rounds even for very long prefixes.
    """
    nodes = materialize(nodes)
    while not nodes.filter("above is not null").isEmpty():
        below = nodes.filter("above is not null").groupBy(F.col("above").alias("node")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = nodes.select(F.col("node").alias("above"), F.col("above").alias("next"))
        nodes = materialize(nodes.join(below, "node", "left").join(further, "above", "left").select(
            "node", F.col("next").alias("above"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")))
    return nodes.select("node", "leaves", "saved")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where conversations end.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name more conv_id, of conversations without turns.

    A node is known by its smallest conversation, conv_id, and its depth.  It has parent_conv_id (null for the root),
    n_convs, n_children, n_leaves below it, and saved_bytes: the text that its subtree's conversations repeat.
    Ends are (member, conv_id, depth): the node at which the conversation ``member`` ends.
    """
    steps = materialize(_screened(materialize(_joined(materialize(_steps(turns))))))
    node = lambda up="": F.struct(F.col("depth") - 1 if up else F.col("depth"), *(F.col(up + k).alias(k) for k in "ab"))
    everyone = steps.filter("depth = 1").select("conv_id", F.lit(True).alias("spoke"))
    if conversations is not None:
        named = conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(-1)).alias("conv_id"), F.lit(False).alias("spoke"))
        everyone = everyone.union(named).groupBy("conv_id").agg(F.max("spoke").alias("spoke"))
    everyone = materialize(everyone)
    root = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    top = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("struct<depth: long, a: long, b: long>").alias("above"), "conv_id", "n_convs",
        F.lit(0).cast("long").alias("size"), F.lit(True).alias("last"))

    counted = materialize(steps.filter("shared").groupBy(node().alias("node"), node("above_").alias("above")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
        F.max("last").alias("last")))
    inner = materialize(counted.filter("n_convs > 1").union(top))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    alone = lambda df, parent: df.select(
        "conv_id", F.col("node.depth").alias("depth"), parent.alias("parent_conv_id"), F.lit(1).alias("n_convs"),
        F.when(F.col("last"), 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_bytes"))

    tails = steps.filter("not shared").withColumn("node", node())
    heads = tails.filter("above_shared").withColumn("above", node("above_")).select("node", "above", "conv_id", "last").union(
        counted.filter("n_convs = 1").select("node", "above", "conv_id", "last"))
    owners = inner.select(F.col("node").alias("above"), F.col("conv_id").alias("owner"))
    heads = materialize(heads.join(owners, "above", "left"))

    below = heads.filter("owner is not null").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("single"))
    forks = inner.filter("above is not null").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("forks"))
    inner = materialize(inner.join(below, "node", "left").join(forks, "node", "left").fillna(0, ["single", "forks"]))
    sums = _summed(inner.select(
        "node", "above", F.when(F.col("single") + F.col("forks") == 0, 1).otherwise(F.col("single")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved")))
    whole = inner.join(sums, "node").join(owners, "above", "left").select(
        "conv_id", F.col("node.depth").alias("depth"), F.col("owner").alias("parent_conv_id"), "n_convs",
        (F.col("single") + F.col("forks")).alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"))
    nodes = (whole.union(alone(heads, F.coalesce("owner", "conv_id")))
             .union(alone(tails.filter("not above_shared"), F.col("conv_id"))).select(*columns))

    last = steps.filter("last").select(F.col("conv_id").alias("member"), "shared", node().alias("node")).union(
        everyone.filter("not spoke").select("conv_id", F.lit(True), root))
    named = inner.select("node", F.col("conv_id").alias("owner"))
    ends = last.filter("not shared").select("member", F.col("member").alias("conv_id"), "node.depth").union(
        last.filter("shared").join(named, "node", "left").select("member", F.coalesce("owner", "member"), "node.depth"))
    return nodes, ends
