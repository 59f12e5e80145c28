"""Streaming read QC and streaming gene counting.

Both jobs read their table as a file stream and keep their state under a
checkpoint folder, so a stopped job resumes where it stopped:

* read QC is a streaming aggregation (state in the state store); each
  trigger rewrites the complete per-sample totals;
* gene counting classifies each micro-batch's read pairs (a batch never
  splits one pair's records) and writes that batch's partial counts under its
  batch id.  A replayed batch overwrites its own partial, so nothing is
  counted twice; the final table sums the partials and fills zeros.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.functions import sequence as sq
from seqlake.operators import counting as ct
from seqlake.sources import tables as tb


# Files of about this many bytes together make a batch.  Each batch reports on all its tasks, so many small ones would
# send the more to the driver.
BATCH_BYTES = 512 << 20


def _stream(spark: SparkSession, path: str) -> DataFrame:
    """File stream over a table folder, or over one file through its folder and a name filter."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jvm_path).isFile():
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def read_qc_totals(reads: DataFrame) -> DataFrame:
    """Running per-sample totals (works on streaming and static frames)."""
    s1, s2 = F.col("seq1"), F.col("seq2")
    return reads.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(s2.isNull(), 1)).alias("orphans"),
        F.sum(F.coalesce(F.length(s1), F.lit(0))).cast("bigint").alias("bases1"),
        F.sum(F.coalesce(F.length(s2), F.lit(0))).cast("bigint").alias("bases2"),
        F.sum(F.coalesce(sq.count_chars(s1, "GC"), F.lit(0))).cast("bigint").alias("gc_bases"),
        F.sum(F.coalesce(sq.count_chars(s1, "ACGT"), F.lit(0))).cast("bigint").alias("acgt_bases"))


def run_read_qc_stream(spark: SparkSession, reads_path: str, out_dir: str) -> DataFrame:
    """Stream the read table to completion and return per-sample totals."""
    totals_path = os.path.join(out_dir, "totals")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    query = (read_qc_totals(_stream(spark, reads_path)).writeStream.outputMode("complete")
             .foreachBatch(publish)
             .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return (spark.read.parquet(totals_path)
            .select("sample_id", "pairs", "orphans", "bases1", "bases2",
                    F.try_divide("gc_bases", "acgt_bases").alias("gc1")))


def run_gene_count_stream(spark: SparkSession, alignments_path: str, exons: DataFrame,
                          out_dir: str) -> DataFrame:
    """Stream alignment records, count pairs per batch, and return the dense totals."""
    partial_path = os.path.join(out_dir, "partials")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        rows = tb.load_alignments(batch)
        counted = ct.count_pairs(rows, exons).withColumn("batch_id", F.lit(batch_id))
        (counted.write.mode("overwrite").partitionBy("batch_id")
         .option("partitionOverwriteMode", "dynamic").parquet(partial_path))

    query = (_stream(spark, alignments_path).writeStream.foreachBatch(count_batch)
             .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    partials = spark.read.parquet(partial_path)
    totals = partials.groupBy("sample_id", "gene").agg(F.sum("count").alias("count"))
    return ct.dense_counts(totals, exons)
