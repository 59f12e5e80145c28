"""Normalisation and expression laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from seqlake.operators import expression as ex


def test_size_factor_scaling_law(spark):
    rows = []
    for g, base in enumerate([5, 17, 40, 3, 90, 12]):
        rows.append(("A", f"g{g}", base))
        rows.append(("B", f"g{g}", 4 * base))
    rows.append(("A", "zero", 0))
    rows.append(("B", "zero", 9))
    df = spark.createDataFrame(rows, "sample_id string, gene string, count long")
    f = {r["sample_id"]: r["size_factor"] for r in ex.size_factors(df).collect()}
    assert math.isclose(f["A"], 0.5, rel_tol=1e-12) and math.isclose(f["B"], 2.0, rel_tol=1e-12)


def test_row_scaling_divides_by_variance(spark):
    df = spark.createDataFrame([("s1", "g", 2.0), ("s2", "g", 4.0), ("s3", "g", 6.0),
                                ("s1", "flat", 1.0), ("s2", "flat", 1.0), ("s3", "flat", 1.0)],
                               "sample_id string, gene string, value double")
    got = {(r["gene"], r["sample_id"]): r["scaled"] for r in ex.scale_rows(df).collect()}
    assert [got[("g", s)] for s in ("s1", "s2", "s3")] == [-0.5, 0.0, 0.5]
    assert got[("flat", "s1")] is None


def test_donor_removal_equalises_donor_means(spark):
    rows = [("a1", "d1", "g", 1.0), ("a2", "d1", "g", 3.0), ("b1", "d2", "g", 10.0),
            ("b2", "d2", "g", 14.0), ("b3", "d2", "g", 12.0)]
    values = spark.createDataFrame([(s, g, v) for s, _, g, v in rows], "sample_id string, gene string, log_cpm double")
    samples = spark.createDataFrame([(s, d) for s, d, _, _ in rows], "sample_id string, donor string")
    out = {r["sample_id"]: r["value"] for r in ex.remove_donor_effect(values, samples).collect()}
    grand = (2.0 + 12.0) / 2
    assert math.isclose((out["a1"] + out["a2"]) / 2, grand)
    assert math.isclose((out["b1"] + out["b2"] + out["b3"]) / 3, grand)
