"""TF ranking, significance grid, baseline slices and UpSet counts against plain Python."""

from __future__ import annotations

import math
import random

from seqlake.operators import tf

COMPARISONS = ("A_vs_Untreated", "B_vs_Untreated", "C_vs_M1", "D_vs_M1")
SUBSETS = ("all", "upregulated")


def _results(spark):
    rnd = random.Random(5)
    rows = []
    for comp in COMPARISONS:
        for subset in SUBSETS:
            for set_id in range(1, 9):
                collection = f"TF{(set_id - 1) // 2}"
                # Coarse values make ties; an infinite odds ratio stands for a zero cell.
                p_log = rnd.choice([0.0, 0.5, 1.33, 1.33, 2.0, 3.5])
                odds = rnd.choice([0.0, 1.0, 2.5, 2.5, math.inf])
                support = rnd.choice([0, 1, 1, 4, 7])
                rows.append((comp, subset, set_id, collection, support, p_log, odds))
    df = spark.createDataFrame(rows, "comparison string, subset string, set_id long, collection string, "
                                     "support long, pValueLog double, oddsRatio double")
    return rows, df


def _min_rank_desc(values, v):
    return 1 + sum(1 for x in values if x > v)


def test_rank_enrichment(spark):
    rows, df = _results(spark)
    got = {(r["comparison"], r["subset"], r["set_id"]): r for r in tf.rank_enrichment(df).collect()}
    assert len(got) == len(rows)
    for comp, subset, set_id, _, support, p_log, odds in rows:
        fam = [r for r in rows if r[0] == comp and r[1] == subset]
        want = (_min_rank_desc([r[5] for r in fam], p_log), _min_rank_desc([r[6] for r in fam], odds),
                _min_rank_desc([r[4] for r in fam], support))
        r = got[(comp, subset, set_id)]
        assert (r["rnkPV"], r["rnkOR"], r["rnkSup"]) == want
        assert r["maxRnk"] == max(want)
        assert math.isclose(r["meanRnk"], sum(want) / 3)


def _significant(rows):
    return {(r[0], r[1], r[3]) for r in rows if r[5] >= tf.SIGNIFICANT_LOG_P}


def _grid(rows):
    sig = _significant(rows)
    out = {}
    for subset in SUBSETS:
        comps = {r[0] for r in rows if r[1] == subset}
        tfs = {c for (_, s, c) in sig if s == subset}
        cells = {}
        for comp in comps:
            for coll in tfs:
                scores = [r[5] for r in rows if r[0] == comp and r[1] == subset and r[3] == coll]
                cells[(comp, coll)] = ((comp, subset, coll) in sig, max(scores) if scores else None)
        sig_best = [b for (s, b) in cells.values() if s]
        lo, hi = (min(sig_best), max(sig_best)) if sig_best else (None, None)
        for (comp, coll), (s, best) in cells.items():
            scaled = 0.0 if not s else (1.0 if hi == lo else (best - lo) / (hi - lo))
            out[(subset, comp, coll)] = (s, best, scaled)
    return out


def test_significant_tfs_and_grid(spark):
    rows, df = _results(spark)
    sig_df = tf.significant_tfs(df)
    assert {tuple(r) for r in sig_df.collect()} == _significant(rows)
    got = {(r["subset"], r["comparison"], r["collection"]): (r["significant"], r["best"], r["scaled"])
           for r in tf.tf_grid(df, sig_df).collect()}
    want = _grid(rows)
    assert got.keys() == want.keys()
    for key, (s, best, scaled) in want.items():
        assert got[key][0] == s and got[key][1] == best
        assert math.isclose(got[key][2], scaled, abs_tol=1e-12)


def test_baseline_slice(spark):
    rows, df = _results(spark)
    grid = tf.tf_grid(df, tf.significant_tfs(df))
    got = {(r["baseline"], r["subset"], r["comparison"], r["collection"]) for r in tf.baseline_slice(grid).collect()}
    cells = _grid(rows)
    want = set()
    for baseline in tf.BASELINES:
        for (subset, comp, coll), (s, _, _) in cells.items():
            if not comp.endswith("_vs_" + baseline):
                continue
            ever = any(v[0] for (sb, c2, cl), v in cells.items()
                       if sb == subset and cl == coll and c2.endswith("_vs_" + baseline))
            if ever:
                want.add((baseline, subset, comp, coll))
    assert got == want


def test_set_intersections(spark):
    rows, df = _results(spark)
    got = {(r["baseline"], r["subset"], tuple(r["pattern"])): r["n_tfs"]
           for r in tf.set_intersections(tf.significant_tfs(df)).collect()}
    patterns = {}
    for comp, subset, coll in _significant(rows):
        key = (comp.split("_vs_")[-1], subset, coll)
        patterns.setdefault(key, set()).add(comp)
    want = {}
    for (baseline, subset, _), comps in patterns.items():
        k = (baseline, subset, tuple(sorted(comps)))
        want[k] = want.get(k, 0) + 1
    assert got == want
