"""Partitioning for stages whose cost is CPU in Python workers, not bytes.

Packed per-gene rows (a gene's values across all samples) are small on disk
but each one drives an iterative fit.  Adaptive execution sizes shuffle
partitions by bytes and would merge such a table into one or two tasks,
leaving most cores idle.  A repartition with an explicit task count is never
merged, so these stages spread their keys over every core of the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def python_tasks(df: DataFrame, per_core: int = 2) -> int:
    """Task count for a Python-heavy stage: a few tasks per core of the cluster."""
    return max(1, df.sparkSession.sparkContext.defaultParallelism * per_core)


def spread_for_python(df: DataFrame, key: str, per_core: int = 2) -> DataFrame:
    """Hash ``df`` by ``key`` over ``python_tasks`` tasks ahead of a mapInPandas."""
    return df.repartition(python_tasks(df, per_core), key)


# Rows that meet in one task: grouping so many takes a few hundred MB, however large the table is.
ROWS_PER_TASK = 250_000


def spread_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Hash ``df`` by ``keys`` over tasks whose number grows with its rows.

    Shuffles are sized by packed bytes, and rows that pack well can take many times that space when they are grouped.
    """
    rows = 0 if df.isStreaming else df.count()
    if rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(max(python_tasks(df, 1), math.ceil(rows / ROWS_PER_TASK)), *keys)


def dense_array(cells: str, n: int) -> Column:
    """The values of ``cells``, structs (idx, v) with distinct idx, as an array of n; places without one hold 0.

    Looking up each place in a map would take time that grows with the square of n.
    """
    gaps = F.expr(f"transform(array_except(sequence(0, {n - 1}), {cells}.idx), i -> struct(i as idx, cast(null as double) as v))")
    return F.transform(F.sort_array(F.concat(cells, gaps)), lambda c: F.coalesce(c["v"], F.lit(0.0)))
