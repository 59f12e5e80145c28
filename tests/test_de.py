"""Negative-binomial DE on simulated counts with planted effects."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
from seqlake.operators import de as deo
from seqlake.plans.de import Model, de_table


def _simulated(spark, seed=11):
    # Simulated counts: 3 donors x 3 conditions, NB(dispersion 0.1) around
    # gene means; gene "up" is 8x higher in condition X, "down" 8x lower.
    rng = np.random.default_rng(seed)
    donors, conds = ["D1", "D2", "D3"], ["Untreated", "M1", "X"]
    samples = [(f"{d}_{c}_S{i}", d, c) for i, (d, c) in enumerate((d, c) for d in donors for c in conds)]
    sf = rng.uniform(0.6, 1.6, len(samples))
    rows = []
    genes = [f"g{i}" for i in range(150)] + ["up", "down"]
    for g in genes:
        mean = rng.uniform(50, 500)
        for (s, d, c), f in zip(samples, sf):
            mu = mean * f * (1.3 if d == "D2" else 1.0)
            if g == "up" and c == "X":
                mu *= 8
            if g == "down" and c == "X":
                mu /= 8
            r = 1 / 0.1
            rows.append((s, g, int(rng.negative_binomial(r, r / (r + mu)))))
    counts = spark.createDataFrame(rows, "sample_id string, gene string, count long")
    sheet = spark.createDataFrame(samples, "sample_id string, donor string, condition string")
    return sheet, counts


def test_planted_effects_are_recovered(spark):
    sheet, counts = _simulated(spark)
    m = Model(spark, samples=sheet, counts=counts)
    assert m.design.n_coef == 1 + 2 + 2
    wald = {(r["comparison"], r["gene"]): r for r in m.wald().collect()}
    up = wald[("X_vs_Untreated", "up")]
    down = wald[("X_vs_M1", "down")]
    assert abs(up["log2FoldChange"] - 3.0) < 0.6 and up["pvalue"] < 1e-6
    assert abs(down["log2FoldChange"] + 3.0) < 0.6 and down["pvalue"] < 1e-6
    null_p = [r["pvalue"] for (c, g), r in wald.items() if g.startswith("g") and r["pvalue"] == r["pvalue"]]
    assert np.mean(np.array(null_p) < 0.01) < 0.05
    disp = m.fits().select("dispersion").toPandas()["dispersion"]
    assert 0.05 < float(np.median(disp)) < 0.2
    final = {(r["comparison"], r["gene"]): r for r in de_table(m).collect()}
    assert final[("X_vs_Untreated", "up")]["padj"] < 1e-3
    shrunk = final[("X_vs_Untreated", "up")]["log2FoldChange"]
    assert 0 < shrunk <= up["log2FoldChange"] + 1e-9


def test_contrast_against_second_baseline(spark):
    sheet, _ = _simulated(spark)
    design = deo.build_design(sheet.select("sample_id", "donor", "condition"))
    v = design.contrast("X", "M1")
    assert v[design.columns.index("condition_X")] == 1 and v[design.columns.index("condition_M1")] == -1
    names = [n for n, _ in deo.baseline_contrasts(design)]
    assert "M1_vs_Untreated" in names and "Untreated_vs_M1" in names and len(names) == 4
