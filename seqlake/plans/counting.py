"""Alignment intake and gene counting jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seqlake.operators import counting as ct
from seqlake.operators import reads as rd
from seqlake.session import stage_dir
from seqlake.sources import tables as tb
from seqlake.sources.sinks import write_parquet


def _inputs(spark: SparkSession, root: str):
    t = tb.Tables(spark, root)
    return tb.load_alignments(t.alignments), tb.load_features(t.features)


def count_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Gene counts for every sample; one count set per sample is written."""
    rows, exons = _inputs(spark, root)
    out_dir = out_dir or stage_dir(spark, "count_features")
    return write_parquet(ct.count_features(rows, exons), os.path.join(out_dir, "gene_counts"),
                         partition_by=["sample_id"]).select("sample_id", "gene", "count")


def alignment_stats(spark: SparkSession, root: str) -> DataFrame:
    return ct.alignment_stats(tb.load_alignments(tb.Tables(spark, root).alignments))


def approx_gene_coverage(spark: SparkSession, root: str) -> DataFrame:
    rows, exons = _inputs(spark, root)
    return ct.approx_gene_coverage(rows, exons)


def reads_to_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole reads-to-counts job.

    Raw-read QC, trimming, trimmed-read QC, alignment intake with its summary,
    and stranded gene counting, each written under ``out_dir``.  Returns the
    gene counts.
    """
    out_dir = out_dir or stage_dir(spark, "reads_to_counts")
    t = tb.Tables(spark, root)
    raw = t.read_pairs
    qc_raw = rd.qc_summary(raw, "raw")
    write_parquet(rd.read_stats(raw), os.path.join(out_dir, "qc", "raw_read_stats"))
    write_parquet(rd.position_profile(raw), os.path.join(out_dir, "qc", "raw_position_profile"))
    trimmed = write_parquet(rd.trim_reads(rd.valid_pairs(raw)), os.path.join(out_dir, "trimmed"),
                            partition_by=["sample_id"])
    qc_trim = rd.qc_summary(trimmed, "trimmed")
    write_parquet(qc_raw.unionByName(qc_trim), os.path.join(out_dir, "qc", "summary"))
    write_parquet(rd.read_stats(trimmed), os.path.join(out_dir, "qc", "trimmed_read_stats"))
    rows = write_parquet(tb.load_alignments(t.alignments), os.path.join(out_dir, "alignments"))
    write_parquet(ct.alignment_stats(rows), os.path.join(out_dir, "qc", "alignment_stats"))
    exons = tb.load_features(t.features)
    return write_parquet(ct.count_features(rows, exons), os.path.join(out_dir, "gene_counts"),
                         partition_by=["sample_id"]).select("sample_id", "gene", "count")


# Reference SQL (DuckDB dialect) for the per-sample alignment summary.
ALIGNMENT_SUMMARY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM alignments),
typed AS (
  SELECT *, ((flag & 4) = 0 AND chrom IS NOT NULL AND start IS NOT NULL) AS mapped,
         (flag & 256) <> 0 AS secondary FROM rows),
pairs AS (
  SELECT sample_id, read_id, bool_or(mapped) AS any_mapped,
         max(nh) FILTER (WHERE mapped) AS max_nh,
         count(*) FILTER (WHERE mapped AND NOT secondary AND contains(cigar, 'N')) AS spliced,
         count(*) FILTER (WHERE mapped AND NOT secondary AND chrom = 'chrM') AS chrm
  FROM typed GROUP BY 1, 2)
SELECT sample_id, count(*) AS pairs,
       count(*) FILTER (WHERE NOT any_mapped) AS unaligned,
       count(*) FILTER (WHERE any_mapped AND max_nh = 1) AS "unique",
       count(*) FILTER (WHERE max_nh > 1) AS multi,
       sum(spliced) AS spliced_rows, sum(chrm) AS chrM_rows
FROM pairs GROUP BY 1
"""
