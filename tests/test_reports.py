"""Quality after alignment, read distributions, overviews, TF targets and result trees."""

from __future__ import annotations

import os
import re

import pytest
from seqlake.operators import tf
from seqlake.plans import reads

ALIGNMENTS = "sample_id string, read_id string, flag int, chrom string, start long, mapq int, cigar string, nh int"


def test_a_bad_tile_stands_out(spark):
    rows = [("s", f"M:1:FC:2:{tile}:5:{k}", "ACGT", "####" if tile == 1103 else "IIII", None, None)
            for tile in (1101, 1102, 1103) for k in range(3)] + [("s", "no_tile", "AC", "5I", "A", None)]
    got = reads.rd.tile_quality(spark.createDataFrame(rows, "sample_id string, read_id string, seq1 string, qual1 string, seq2 string, qual2 string"))
    spread = {(r.tile, r.position): r.deviation for r in got.collect()}
    assert spread[None, 1] is None and all(spread["1103", k] < -25 and spread["1101", k] > 12 for k in (1, 2, 3, 4))


def span(cigar: str, start: int) -> list[tuple[int, int]]:
    """Aligned blocks as 0-based half-open ranges."""
    at, out = start - 1, []
    for n, kind in re.findall(r"(\d+)([MIDNSHP=X])", cigar):
        if kind in "M=X":
            out.append((at, at + int(n)))
        at += int(n) if kind in "MDN=X" else 0
    return out


def test_targets_hold_sites_of_significant_sets(spark):
    schema = "comparison string, subset string, set_id long, collection string, pValueLog double"
    results = spark.createDataFrame([("c", "all", 1, "TF", 2.0), ("c", "all", 2, "TF", 1.4), ("c", "all", 3, "TF", 0.5),
                                     ("c", "all", 4, "XX", 0.1)], schema)
    promoters = spark.createDataFrame([("c", "all", "chr1", a, b, n, "+") for a, b, n in ((0, 100, 7), (50, 150, 7), (200, 300, 8))],
                                      "comparison string, subset string, chrom string, start long, end long, name long, strand string")
    sites = spark.createDataFrame([(1, "chr1", 60, 70), (1, "chr1", 60, 70), (1, "chr1", 100, 110), (2, "chr1", 10, 20),
                                   (2, "chr1", 150, 200), (3, "chr1", 210, 220), (4, "chr1", 0, 300)],
                                  "set_id long, chrom string, start long, end long")
    assert [tuple(r) for r in tf.tf_targets(results, promoters, sites).collect()] == [("c", "all", "TF", 7, 2, 2, 3)]
