"""Writers for stage outputs and result files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet in place of all that ``path`` held, and return the written table.

    Reading the written files back cuts the lineage, so later stages restart
    from the shared folder instead of recomputing after a lost executor.  A
    partitioned write is first rebalanced on its keys: each key's rows meet in
    few tasks (few files per folder), while adaptive execution still splits a
    key that holds an outsized share of the rows.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tsv_per_key(df: DataFrame, path: str, keys) -> None:
    """Tab-separated result files, one folder per key combination, with header."""
    (df.hint("rebalance", *keys).write.mode("overwrite").partitionBy(*keys)
     .option("header", True).option("sep", "\t").csv(path))


def write_bed(df: DataFrame, path: str, sort_cols) -> None:
    """Headerless, tab-separated, globally sorted BED text."""
    (df.orderBy(*sort_cols).write.mode("overwrite")
     .option("header", False).option("sep", "\t").csv(path))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and cut its lineage.

    Used where one intermediate feeds several branches of a plan, so it is
    computed once and survives lost executors.
    """
    from seqlake.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
