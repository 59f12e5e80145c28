"""Streaming intake and incremental count-merge jobs over a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.session import stage_dir
from seqlake.sources import merge as mg
from seqlake.sources import tables as tb
from seqlake.streaming import intake


def stream_read_qc(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    tb.Tables(spark, root)
    out_dir = out_dir or stage_dir(spark, "stream_read_qc")
    return intake.run_read_qc_stream(spark, os.path.join(root, "read_pairs.parquet"), out_dir)


def stream_gene_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = tb.Tables(spark, root)
    out_dir = out_dir or stage_dir(spark, "stream_gene_counts")
    exons = tb.load_features(t.features)
    return intake.run_gene_count_stream(spark, os.path.join(root, "alignments.parquet"), exons, out_dir)


def merge_gene_counts(spark: SparkSession, root: str, out_dir: str | None = None, deliveries: int = 2) -> DataFrame:
    """Merge every sample's count batch into a persistent table.

    Batches come in deliveries, each of which brings those of before again, as a
    sequencing run that is still going on does: later ones merge into the table
    that is there and replace its rows.  A sample's batch touches that sample's
    partition alone, so the batches of a delivery are merged by one job.  The
    job can be run again over the same ``out_dir``, also after a stop: a batch
    merged twice changes nothing.
    """
    t = tb.Tables(spark, root)
    out_dir = out_dir or stage_dir(spark, "merge_gene_counts")
    target = os.path.join(out_dir, "gene_counts")
    for delivery in range(deliveries):
        arrived = F.pmod(F.xxhash64("sample_id"), F.lit(deliveries)) <= delivery
        mg.merge_count_batch(t.gene_counts.filter(arrived), t.sample_sheet, target, os.path.join(out_dir, "staging"))
    return mg.read_merged(spark, target)
