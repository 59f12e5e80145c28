"""Row numbers over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlake.sources.sinks import materialize

# Bits of monotonically_increasing_id() that number the rows within a partition.
_ROW_BITS = 33


def with_position(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """``df`` with each row's place, from 0, in ``order``.

    Rows are sorted by range, so every partition holds one stretch of the order.  A row's place is that within its
    partition plus the rows of all partitions before; only these sums, one for each partition, are broadcast.  Rows
    equal in ``order`` get places in any order.
    """
    rows = materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", _ROW_BITS)
    counts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    offsets, before = [], 0
    for part_id, n in counts:
        offsets.append((part_id, before))
        before += n
    table = df.sparkSession.createDataFrame(offsets, "_part long, _before long")
    return rows.join(F.broadcast(table), part == F.col("_part")).withColumn(
        name, F.col("_before") + F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)).drop("_id", "_part", "_before")
