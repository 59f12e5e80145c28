"""Ranked-list gene-set enrichment per comparison.

Genes are ranked by fold change within each comparison (a window per
comparison).  The observed enrichment score of a set is read off the running
sum only at its member positions (a window per comparison and set).

Null scores come from random sets of each needed size, drawn in blocks all over
the cluster; only counts and sums per set leave a block.  Sets that hardly any
draw reaches would all share the least p-value that the draws can tell, too
large to pass a correction for thousands of sets.  Their p-values come from
multilevel splitting: random sets are changed gene by gene, kept above the median
of their scores, and each such step halves the chance, until it reaches the set.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlake.functions import stats
from seqlake.sources.sinks import materialize

# Rows that the draws of one comparison are dealt out by.
BLOCKS = 16
# Sets with fewer draws beyond them than this have their p-value split.
RARE = 1
# Random sets that are kept above each level, and changes that each goes through there.
CHAINS = 101
MOVES = 16
LEAST_CHANCE = 1e-10


def _walk_extremes(ranks, weights, n):
    """Largest positive and negative running-sum deviations for sets (rows)
    given member ranks (1-based, ascending per row) and weights."""
    m = ranks.shape[1]
    cum = np.cumsum(weights, axis=1)
    total = cum[:, -1:]
    k = np.arange(1, m + 1)[None, :]
    miss = (ranks - k) / float(n - m)
    with np.errstate(divide="ignore", invalid="ignore"):
        after = cum / total - miss
        before = (cum - weights) / total - miss
    top = np.maximum(0.0, np.nanmax(after, axis=1))
    bottom = np.minimum(0.0, np.nanmin(before, axis=1))
    return np.where(np.abs(top) >= np.abs(bottom), top, bottom)


def tail_chances(weights: np.ndarray, m: int, sign: int, scores: list[float], rng: np.random.Generator) -> list[float]:
    """P(sign * score of a random set of ``m`` genes >= each of ``scores``), also where it is tiny."""
    n, chance, out = len(weights), 1.0, {}
    score = lambda sets: sign * _walk_extremes(sets + 1.0, weights[sets], n)
    sets = np.sort(np.argpartition(rng.random((CHAINS, n)), m - 1, axis=1)[:, :m], axis=1)
    reached = score(sets)
    left = sorted(scores)
    while left:
        level = np.sort(reached)[CHAINS // 2]
        while left and (left[0] <= level or chance < LEAST_CHANCE or reached.max() <= level):
            out[left[0]] = max(chance * max(0.5 / CHAINS, float((reached >= left[0]).mean())), LEAST_CHANCE)
            left.pop(0)
        above = np.flatnonzero(reached >= level)
        chance *= len(above) / CHAINS
        below = np.flatnonzero(reached < level)
        again = rng.choice(above, len(below))
        sets[below], reached[below] = sets[again], reached[again]
        for _ in range(MOVES if left else 0):
            moved, rows = sets.copy(), np.arange(CHAINS)
            for _ in range(max(1, m // 50)):
                gene = rng.integers(0, n, CHAINS)
                new = ~(moved == gene[:, None]).any(1)
                moved[rows[new], rng.integers(0, m, CHAINS)[new]] = gene[new]
            moved = np.sort(moved, axis=1)
            tried = score(moved)
            good = tried >= level
            sets[good], reached[good] = moved[good], tried[good]
    return [out[s] for s in scores]


def _count_draws(batches: Iterator[pd.DataFrame], draws: int, seed: int) -> Iterator[pd.DataFrame]:
    """For each set: draws of its size with a score of its sign, those at least as far out, and the sum of all these."""
    for frame in batches:
        for row in frame.itertuples():
            w, n = np.asarray(row.weights), len(row.weights)
            sizes = np.array([s["m"] for s in row.sets])
            rng = np.random.default_rng(zlib.crc32(f"{seed}|{row.comparison}|{row.block}".encode()))
            drawn = np.vstack([rng.choice(n, size=min(int(sizes.max()), n - 1), replace=False) for _ in range(draws)])
            out = []
            for m in sorted(set(sizes[(sizes > 0) & (sizes < n)].tolist())):
                sets = np.sort(drawn[:, :m], axis=1)
                null = _walk_extremes(sets + 1.0, w[sets], n)
                sides = {True: np.sort(null[null >= 0]), False: np.sort(-null[null < 0])}
                for s in (row.sets[i] for i in np.flatnonzero(sizes == m)):
                    side = sides[s["es"] >= 0]
                    out.append((row.comparison, s["set_id"], m, s["es"], len(side),
                                len(side) - int(np.searchsorted(side, abs(s["es"]))), float(side.sum())))
            yield pd.DataFrame(out, columns=["comparison", "set_id", "m", "es", "alike", "beyond", "total"])


def _split_levels(batches: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    for frame in batches:
        for row in frame.itertuples():
            rng = np.random.default_rng(zlib.crc32(f"{seed}|{row.comparison}|{row.m}|{row.up}".encode()))
            chances = tail_chances(np.asarray(row.weights), row.m, 1 if row.up else -1, [abs(s["es"]) for s in row.sets], rng)
            yield pd.DataFrame({"comparison": row.comparison, "set_id": [s["set_id"] for s in row.sets], "chance": chances})


def permutation_tests(ranked: DataFrame, observed: DataFrame, n_perm: int = 2000,
                      seed: int = 42) -> DataFrame:
    """Permutation p-value and normalised score of every observed set score.

    A score is compared with random scores of its own sign.  Each block of draws is a row of its own, and so is each
    size and sign of the sets whose p-values need splitting.
    """
    weights = ranked.groupBy("comparison").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("rank", "lfc"))), lambda g: F.abs(g["lfc"]).cast("double")).alias("weights"))
    weights = materialize(weights)
    sets = observed.groupBy("comparison").agg(F.collect_list(F.struct("set_id", "m", "es")).alias("sets"))
    blocks = weights.join(sets, "comparison").withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(BLOCKS))))
    draws = math.ceil(n_perm / BLOCKS)
    counted = materialize(
        blocks.repartition(BLOCKS * 4, "comparison", "block").mapInPandas(
            lambda batches: _count_draws(batches, draws, seed),
            "comparison string, set_id string, m int, es double, alike long, beyond long, total double")
        .groupBy("comparison", "set_id", "m", "es").agg(*[F.sum(c).alias(c) for c in ("alike", "beyond", "total")]))
    rare = counted.filter(F.col("beyond") < RARE).groupBy("comparison", "m", (F.col("es") >= 0).alias("up")).agg(
        F.collect_list(F.struct("set_id", "es")).alias("sets"))
    split = rare.join(weights, "comparison").repartition(BLOCKS * 4, "comparison", "m", "up").mapInPandas(
        lambda batches: _split_levels(batches, seed), "comparison string, set_id string, chance double")
    sided = (F.col("alike") + 1) / float(draws * BLOCKS + 1)
    return counted.join(split, ["comparison", "set_id"], "left").select(
        "comparison", "set_id",
        F.least(F.lit(1.0), F.coalesce(F.col("chance") / sided, (F.col("beyond") + 1) / (F.col("alike") + 1))).alias("pvalue"),
        F.try_divide("es", F.try_divide("total", "alike")).alias("nes"))


def gsea(results: DataFrame, members: DataFrame, min_size: int = 10, max_size: int = 500,
         n_perm: int = 2000, p_cutoff: float = 0.01, padj_cutoff: float = 0.01) -> DataFrame:
    """Enrichment of each set at the top or bottom of each comparison's ranking.

    results: (comparison, entrez, lfc); members: (set_id, entrez).
    """
    genes = (results.groupBy("comparison", "entrez").agg(F.max("lfc").alias("lfc")))
    per = Window.partitionBy("comparison")
    ranked = (genes.withColumn("rank", F.row_number().over(per.orderBy(F.desc("lfc"), "entrez")))
              .withColumn("n", F.count("*").over(per)))
    hits = ranked.join(members.select("set_id", "entrez").distinct(), "entrez")
    fam = Window.partitionBy("comparison", "set_id")
    ordered = fam.orderBy("rank")
    h = (hits.withColumn("m", F.count("*").over(fam))
         .filter(F.col("m").between(min_size, max_size))
         .withColumn("w", F.abs("lfc"))
         .withColumn("total", F.sum("w").over(fam))
         .withColumn("cum", F.sum("w").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("k", F.row_number().over(ordered)))
    # A set of every gene, or one whose genes all stand still, has no enrichment to speak of.
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    miss = share(F.col("rank") - F.col("k"), F.col("n") - F.col("m"))
    h = (h.withColumn("after", share(F.col("cum"), F.col("total")) - miss)
         .withColumn("before", share(F.col("cum") - F.col("w"), F.col("total")) - miss))
    obs = h.groupBy("comparison", "set_id", "m").agg(
        F.greatest(F.lit(0.0), F.max("after")).alias("top"),
        F.least(F.lit(0.0), F.min("before")).alias("bottom"),
        F.max_by("rank", "after").alias("peak_up"), F.max_by("rank", -F.col("before")).alias("peak_down"))
    obs = obs.withColumn("es", F.when(F.abs("top") >= F.abs("bottom"), F.col("top")).otherwise(F.col("bottom")))
    tested = permutation_tests(ranked, obs.select("comparison", "set_id", "m", "es"), n_perm)
    scored = obs.join(tested, ["comparison", "set_id"])
    adj = stats.with_bh(scored, ["comparison"], "pvalue", "padj", tie_col="set_id")
    lead = (h.join(adj.select("comparison", "set_id", "es", "peak_up", "peak_down"), ["comparison", "set_id"])
            .filter(F.when(F.col("es") >= 0, F.col("rank") <= F.col("peak_up"))
                    .otherwise(F.col("rank") >= F.col("peak_down")))
            .groupBy("comparison", "set_id").agg(F.array_sort(F.collect_list("entrez")).alias("leading_edge")))
    return (adj.filter((F.col("pvalue") <= p_cutoff) & (F.col("padj") <= padj_cutoff))
            .join(lead, ["comparison", "set_id"], "left")
            .select("comparison", "set_id", F.col("m").alias("size"), "es", "nes", "pvalue", "padj",
                    F.size("leading_edge").alias("leading_edge_size"), "leading_edge"))
