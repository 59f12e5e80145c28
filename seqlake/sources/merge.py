"""Keyed upsert of count batches into a persistent, sample-partitioned table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.sources import tables as tb

KEY = ["sample_id", "gene"]
COUNT_SCHEMA = "sample_id string, gene string, count bigint"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def merge_count_batch(batch: DataFrame, sheet: DataFrame, target: str, staging_root: str) -> None:
    """Upsert one batch of count rows into ``target`` keyed by (sample_id, gene).

    The batch is cleaned like the loader (repeats once, counter rows and
    samples missing from the sheet dropped).  Each touched sample partition is
    rebuilt as batch rows plus the earlier rows whose key the batch does not
    carry, staged, then swapped in with dynamic partition overwrite, so
    merging a batch again changes nothing and a stop before the swap leaves
    the target as it was.
    """
    spark = batch.sparkSession
    clean = tb.load_gene_counts(batch, sheet)
    stage = os.path.join(staging_root, f"merge-{uuid.uuid4().hex[:12]}")
    if _exists(spark, target):
        current = spark.read.schema(COUNT_SCHEMA).parquet(target).select(*KEY, "count")
        touched = clean.select("sample_id").distinct()
        kept = (current.join(touched, "sample_id", "left_semi")
                .join(clean.select(*KEY), KEY, "left_anti"))
        merged = clean.unionByName(kept)
    else:
        merged = clean
    merged.hint("rebalance", "sample_id").write.mode("overwrite").partitionBy("sample_id").parquet(stage)
    staged = spark.read.schema(COUNT_SCHEMA).parquet(stage).select(*KEY, "count")
    (staged.hint("rebalance", "sample_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("sample_id").parquet(target))
    _remove_own(spark, stage)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    return (spark.read.schema(COUNT_SCHEMA).parquet(target)
            .select("sample_id", "gene", F.col("count").cast("bigint").alias("count")))
