"""Set scores, hidden factors, moderated tests and ranked-list enrichment on made-up values."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest

from seqlake.operators import gsea


def walk(ranks: list[int], weight: dict[int, float], n: int) -> tuple[float, float]:
    """Highest and lowest point of the running sum over all n ranks."""
    total, at, points = sum(weight[r] for r in ranks), 0.0, [0.0]
    for r in range(1, n + 1):
        at += weight[r] / total if r in ranks else -1 / (n - len(ranks))
        points.append(at)
    return max(points), min(points)


def test_gsea_finds_the_planted_set_alone(spark):
    lfc = np.linspace(3, -3, 200)
    results = spark.createDataFrame([("c", i, float(v)) for i, v in enumerate(lfc)], "comparison string, entrez long, lfc double")
    sets = {"top": [0, 1, 2, 3, 5, 6, 7, 9, 10, 11, 12, 150], "even": range(0, 200, 13), "every": range(200)}
    members = spark.createDataFrame([(k, int(g)) for k, v in sets.items() for g in v], "set_id string, entrez long")
    row, = gsea.gsea(results, members, n_perm=999).collect()
    high, low = walk([g + 1 for g in sets["top"]], {i + 1: abs(v) for i, v in enumerate(lfc)}, 200)
    assert (row.set_id, row.size, row.leading_edge) == ("top", 12, sets["top"][:-1])
    assert row.es == pytest.approx(high) and high > -low and row.nes > 1.5


def test_tiny_chances_agree_with_many_draws():
    rng = np.random.default_rng(5)
    weights = np.abs(np.sort(rng.normal(size=400))[::-1])
    drawn = np.sort(np.argsort(rng.random((60_000, 400)), axis=1)[:, :12], axis=1)
    null = gsea._walk_extremes(drawn + 1.0, weights[drawn], 400)
    for sign in (1, -1):
        levels = np.quantile(sign * null, [0.9, 0.99, 0.999]).tolist()
        found = gsea.tail_chances(weights, 12, sign, levels, np.random.default_rng(2))
        assert np.abs(np.log10(np.array(found) / [0.1, 0.01, 0.001])).max() < 0.3


def test_a_planted_set_is_found_among_thousands(spark):
    rng = np.random.default_rng(3)
    n = 2000
    results = spark.createDataFrame([("a_vs_b", i, float(x)) for i, x in enumerate(np.sort(rng.normal(size=n))[::-1])],
                                    "comparison string, entrez long, lfc double")
    rows = [(f"s{k}", int(g)) for k in range(5000) for g in rng.choice(n, 15, replace=False)] + [("planted", g) for g in range(0, 60, 3)]
    row, = gsea.gsea(results, spark.createDataFrame(rows, "set_id string, entrez long")).collect()
    assert row.set_id == "planted" and row.pvalue < 1e-8 and row.padj < 1e-4
