"""Corrections and exact tails against hand-computed values and brute force."""

from __future__ import annotations

import math

import numpy as np

from seqlake.functions import stats


def test_hypergeometric_example():
    assert math.isclose(stats.hypergeom_upper(np.array([2.0]), np.array([10.0]), np.array([4.0]),
                                              np.array([3.0]))[0], 1 / 3, rel_tol=1e-12)


def _brute_upper(k, n_pop, m, n):
    total = math.comb(n_pop, n)
    return sum(math.comb(m, x) * math.comb(n_pop - m, n - x) for x in range(k, min(m, n) + 1)) / total


def test_hypergeometric_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n_pop = int(rng.integers(1, 60))
        m = int(rng.integers(0, n_pop + 1))
        n = int(rng.integers(0, n_pop + 1))
        k = int(rng.integers(0, n + 1))
        got = stats.hypergeom_upper(np.array([k], float), np.array([n_pop], float), np.array([m], float),
                                    np.array([n], float))[0]
        assert math.isclose(got, _brute_upper(k, n_pop, m, n), rel_tol=1e-9, abs_tol=1e-12)


def test_fisher_odds_ratio_conditional_mle():
    # The conditional MLE makes the expected top-left cell equal the observed one.
    a, b, c, d = 3, 61, 2, 314
    psi = stats._odds_ratio_one(a, b, c, d)
    n_pop, m, n = a + b + c + d, a + b, a + c
    xs = np.arange(max(0, n - (n_pop - m)), min(n, m) + 1)
    logd = np.array([math.log(math.comb(m, x) * math.comb(n_pop - m, n - x)) for x in xs]) + xs * math.log(psi)
    w = np.exp(logd - logd.max())
    assert math.isclose((xs * w).sum() / w.sum(), a, rel_tol=1e-6)
    assert stats._odds_ratio_one(0, 5, 5, 5) == 0.0


def test_batched_odds_ratio_matches_one_table_solver():
    rng = np.random.default_rng(7)
    tables = [(0, 0, 0, 0), (1, 0, 0, 0), (0, 5, 3, 0), (3, 0, 0, 7), (2, 2, 2, 2), (0, 5, 5, 5)]
    for _ in range(300):
        total = int(rng.integers(1, 400))
        m = int(rng.integers(0, total + 1))
        n = int(rng.integers(0, total + 1))
        lo, hi = max(0, n - (total - m)), min(n, m)
        a = int(rng.integers(lo, hi + 1))
        tables.append((a, m - a, n - a, total - m - n + a))
    arr = np.array(tables, dtype=float)
    batched = stats.odds_ratio_mle(*arr.T, chunk=17)
    single = np.array([stats._odds_ratio_one(*row) for row in arr])
    assert np.array_equal(np.isnan(batched), np.isnan(single))
    assert np.array_equal(np.isinf(batched), np.isinf(single))
    finite = np.isfinite(single)
    assert np.allclose(batched[finite], single[finite], rtol=1e-8, atol=0)


def test_special_functions():
    for x in (0.1, 0.5, 1.0, 3.3, 50.0, 1e4):
        assert math.isclose(float(stats.lgamma(np.array([x]))[0]), math.lgamma(x), rel_tol=1e-10, abs_tol=1e-10)
    assert math.isclose(stats.t_two_sided(2.0, 10.0), 0.0733880347707403, rel_tol=1e-9)
    assert math.isclose(stats.betainc(2.0, 3.0, 0.4), 0.5248, rel_tol=1e-9)
