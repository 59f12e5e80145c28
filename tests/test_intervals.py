"""Interval operators: flanks, merging and the binned overlap join."""

from __future__ import annotations

import math
import random

from seqlake.operators import intervals as iv


def test_flank_example_and_clipping(spark):
    regions = spark.createDataFrame(
        [("chr1", 500, 501, "a", "+"), ("chr1", 500, 501, "b", "-"), ("chr1", 100, 101, "c", "+"),
         ("chr1", 950, 951, "d", "-"), ("chrUn_x", 5, 6, "e", "+")],
        "chrom string, start long, end long, name string, strand string")
    sizes = spark.createDataFrame([("chr1", 1000)], "chrom string, size long")
    got = {r["name"]: (r["start"], r["end"]) for r in iv.flank(regions, sizes).collect()}
    assert got == {"a": (200, 601), "b": (400, 801), "c": (0, 201), "d": (850, 1000)}


def test_touching_intervals_merge(spark):
    rows = [("chr1", 0, 10, 1, "+"), ("chr1", 10, 20, 1, "+"), ("chr1", 25, 30, 1, "+"),
            ("chr1", 5, 8, 1, "-"), ("chr1", 0, 10, 2, "+")]
    df = spark.createDataFrame(rows, "chrom string, start long, end long, entrez long, strand string")
    got = sorted((r["entrez"], r["strand"], r["start"], r["end"]) for r in iv.merge_intervals(df).collect())
    assert got == [(1, "+", 0, 20), (1, "+", 25, 30), (1, "-", 5, 8), (2, "+", 0, 10)]


def test_overlap_join_matches_brute_force(spark):
    rnd = random.Random(7)
    left, right = [], []
    for i in range(300):
        s = rnd.randrange(0, 50_000)
        left.append((i, rnd.choice(["c1", "c2"]), s, s + rnd.randrange(0, 3_000)))
    for j in range(200):
        s = rnd.randrange(0, 50_000)
        right.append((j, rnd.choice(["c1", "c2"]), s, s + rnd.randrange(1, 40_000)))
    # touching pair: [100, 200) and [200, 300) share no base
    left.append((999, "c1", 100, 200))
    right.append((999, "c1", 200, 300))
    ldf = spark.createDataFrame(left, "lid int, lc string, ls long, le long")
    rdf = spark.createDataFrame(right, "rid int, rc string, rs long, re long")
    for broadcast in (True, False):
        got = sorted((r["lid"], r["rid"]) for r in iv.overlap_join(
            ldf, rdf, ("lc", "ls", "le"), ("rc", "rs", "re"), bin_size=1024,
            broadcast_right=broadcast).collect())
        want = sorted((a[0], b[0]) for a in left for b in right
                      if a[1] == b[1] and a[3] > a[2] and b[3] > b[2] and a[2] < b[3] and b[2] < a[3])
        assert got == want
        assert (999, 999) not in got


def _upper_tail(a, b, c, d):
    total, m, n = a + b + c + d, a + b, a + c
    hi = min(n, m)
    return sum(math.comb(m, x) * math.comb(total - m, n - x) for x in range(a, hi + 1)) / math.comb(total, n)


def test_region_enrichment_matches_brute_force(spark):
    from seqlake.operators import tf
    rnd = random.Random(11)
    chroms = ["chr1", "chr2"]
    background = []
    for i in range(40):
        chrom = rnd.choice(chroms)
        start = rnd.randrange(0, 20_000)
        background.append((chrom, start, start + rnd.randrange(50, 400), str(1000 + i), rnd.choice("+-")))
    # A duplicated background row must count once.
    background.append(background[0])
    sites = []
    for set_id in range(1, 6):
        for _ in range(rnd.randrange(0, 30)):
            chrom = rnd.choice(chroms)
            start = rnd.randrange(0, 20_000)
            sites.append((set_id, chrom, start, start + rnd.randrange(1, 60)))
    fg_rows = []
    for comp in ("A_vs_B", "C_vs_B"):
        for subset in ("all", "upregulated"):
            for region in rnd.sample(background[:40], rnd.randrange(1, 12)):
                fg_rows.append((comp, subset) + region)
    region_schema = "chrom string, start long, end long, name string, strand string"
    bg_df = spark.createDataFrame(background, region_schema)
    fg_df = spark.createDataFrame(fg_rows, "comparison string, subset string, " + region_schema)
    sites_df = spark.createDataFrame(sites, "set_id long, chrom string, start long, end long")
    sets_df = spark.createDataFrame([(i, "coll", f"set {i}") for i in range(1, 7)],
                                    "set_id long, collection string, description string")
    got = {(r["comparison"], r["subset"], r["set_id"]): r
           for r in tf.region_enrichment(fg_df, bg_df, sites_df, sets_df).collect()}

    regions = sorted(set(background))
    hit = {s: {reg for reg in regions for (sid, ch, st, en) in sites
               if sid == s and ch == reg[0] and st < reg[2] and reg[1] < en} for s in range(1, 7)}
    fgs = {}
    for row in fg_rows:
        fgs.setdefault(row[:2], set()).add(row[2:])
    assert len(got) == len(fgs) * 6
    for key, fg in fgs.items():
        for s in range(1, 7):
            a = len(fg & hit[s])
            b = len(hit[s]) - a
            c = len(fg) - a
            d = len(regions) - a - b - c
            r = got[key + (s,)]
            assert (r["support"], r["b"], r["c"], r["d"]) == (a, b, c, d)
            p = _upper_tail(a, b, c, d)
            assert math.isclose(r["pValueLog"], -math.log10(p), rel_tol=1e-9, abs_tol=1e-12)
