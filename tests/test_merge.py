"""Keyed count merges: order and repeats of batches do not change the table."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from seqlake.plans import streams
from seqlake.sources import merge as mg
from seqlake.sources import tables as tb


def test_merges_in_any_order_equal_the_loader(spark, small_dir):
    t = tb.Tables(spark, small_dir)
    counts, sheet = t.gene_counts, t.sample_sheet
    samples = [r[0] for r in counts.select("sample_id").distinct().collect()]
    order = samples + samples[:3]
    random.Random(5).shuffle(order)
    out = tempfile.mkdtemp(prefix="seqlake-merge-")
    target = os.path.join(out, "table")
    for s in order[:12]:
        mg.merge_count_batch(counts.filter(F.col("sample_id") == s), sheet, target, os.path.join(out, "stage"))
    rest = [s for s in samples if s not in order[:12]]
    mg.merge_count_batch(counts.filter(F.col("sample_id").isin(rest)), sheet, target, os.path.join(out, "stage"))
    got = sorted(tuple(r) for r in mg.read_merged(spark, target).select("sample_id", "gene", "count").collect())
    want = sorted(tuple(r) for r in tb.load_gene_counts(counts, sheet).collect())
    assert got == want


def test_merge_job_can_run_again(spark, small_dir):
    out = tempfile.mkdtemp(prefix="seqlake-merge-")
    first, again = (sorted(tuple(r) for r in streams.merge_gene_counts(spark, small_dir, out).collect()) for _ in range(2))
    t = tb.Tables(spark, small_dir)
    assert first == again == sorted(tuple(r) for r in tb.load_gene_counts(t.gene_counts, t.sample_sheet).collect())


def test_batch_replaces_earlier_rows_of_its_keys(spark):
    sheet = spark.createDataFrame([("S1", "A")], "sample_id string, condition string")
    out = tempfile.mkdtemp(prefix="seqlake-merge-")
    target = os.path.join(out, "table")
    first = spark.createDataFrame([("S1", "g1", 5), ("S1", "g2", 7)], "sample_id string, gene string, count long")
    second = spark.createDataFrame([("S1", "g1", 9), ("S1", "__no_feature", 3)],
                                   "sample_id string, gene string, count long")
    mg.merge_count_batch(first, sheet, target, os.path.join(out, "stage"))
    mg.merge_count_batch(second, sheet, target, os.path.join(out, "stage"))
    mg.merge_count_batch(second, sheet, target, os.path.join(out, "stage"))
    got = sorted(tuple(r) for r in mg.read_merged(spark, target).select("sample_id", "gene", "count").collect())
    assert got == [("S1", "g1", 9), ("S1", "g2", 7)]
