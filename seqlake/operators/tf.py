"""Binding-site enrichment of promoter sets and its summaries.

Foreground promoter sets (per comparison and subset) are tested against the
background universe for every binding-site set in one job: region-to-set hits
come from one overlap join of the background with all sites, support counts
from a join of the foregrounds with those hits, and the Fisher tests run in a
pandas UDF over the small result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlake.functions import stats
from seqlake.functions.partitioning import spread_for_python
from seqlake.operators.intervals import overlap_join

SIGNIFICANT_LOG_P = 1.33
BASELINES = ("Untreated", "M1")
REGION_KEY = ["chrom", "start", "end", "name", "strand"]


def region_set_hits(background: DataFrame, sites: DataFrame, bin_size: int = 4096) -> DataFrame:
    """Distinct (region, set_id) pairs where a background region overlaps a site."""
    regions = background.select(*REGION_KEY).distinct()
    s = sites.select("set_id", F.col("chrom").alias("s_chrom"),
                     F.col("start").alias("s_start"), F.col("end").alias("s_end"))
    # The background (one row per promoter) is derived inside the plan, so its
    # size is measured at runtime: adaptive execution broadcasts it when small.
    hits = overlap_join(s, regions, ("s_chrom", "s_start", "s_end"), ("chrom", "start", "end"),
                        bin_size=bin_size, broadcast_right=False)
    return hits.select(*REGION_KEY, "set_id").distinct()


def region_enrichment(foreground: DataFrame, background: DataFrame, sites: DataFrame,
                      site_sets: DataFrame) -> DataFrame:
    """Per (comparison, subset, set_id): support, b, c, d, -log10 Fisher p, odds ratio.

    foreground: (comparison, subset) + region columns; background: region
    columns.  Every site set gets a row for every non-empty foreground.
    """
    bg = background.select(*REGION_KEY).distinct()
    fg = foreground.select("comparison", "subset", *REGION_KEY).distinct()
    hits = region_set_hits(bg, sites)
    bg_size = bg.agg(F.count("*")).scalar()
    bg_hits = hits.groupBy("set_id").agg(F.count("*").alias("bg_hits"))
    fg_size = fg.groupBy("comparison", "subset").agg(F.count("*").alias("fg_size"))
    support = (fg.join(hits, REGION_KEY)
               .groupBy("comparison", "subset", "set_id").agg(F.count("*").alias("support")))
    sets = site_sets.select("set_id", "collection", "description")
    # Each site set expands over the foregrounds: one entry per
    # (comparison, subset), a handful per study, not per region.
    foregrounds = fg_size.agg(F.collect_list(F.struct("comparison", "subset", "fg_size"))).scalar()
    grid = (sets.select("*", F.explode(foregrounds).alias("_fg"))
            .select("_fg.*", "set_id", "collection", "description")
            .withColumn("bg_size", bg_size))
    table = (grid.join(support, ["comparison", "subset", "set_id"], "left")
             .join(bg_hits, "set_id", "left")
             .select("comparison", "subset", "set_id", "collection", "description",
                     F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
                     (F.coalesce("bg_hits", F.lit(0)) - F.coalesce("support", F.lit(0)))
                     .cast("bigint").alias("b"),
                     (F.col("fg_size") - F.coalesce("support", F.lit(0))).cast("bigint").alias("c"),
                     "bg_size", "bg_hits"))
    table = table.withColumn(
        "d", (F.col("bg_size") - F.col("support") - F.col("b") - F.col("c")).cast("bigint"))
    tested = spread_for_python(table, "set_id").withColumn("fisher", stats.fisher_udf("support", "b", "c", "d"))
    return tested.select("comparison", "subset", "set_id", "collection", "description",
                         "support", "b", "c", "d",
                         F.col("fisher.neg_log10_p").alias("pValueLog"),
                         F.col("fisher.odds").alias("oddsRatio"))


def tf_targets(results: DataFrame, foreground: DataFrame, sites: DataFrame, cutoff: float = SIGNIFICANT_LOG_P) -> DataFrame:
    """Changed genes whose promoters hold sites of a significant TF: the network behind ``significant_tfs``.

    ``results`` are those of ``region_enrichment`` for ``foreground``.  One row per comparison, subset, TF and gene.  A
    site that is repeated, or lies in two promoters of the gene, counts once.
    """
    enriched = results.filter(F.col("pValueLog") >= cutoff).select("comparison", "subset", "set_id", "collection")
    regions = foreground.select(*REGION_KEY).distinct()
    spans = sites.join(enriched.select("set_id").distinct(), "set_id", "left_semi").select(
        "set_id", F.col("chrom").alias("s_chrom"), F.col("start").alias("s_start"), F.col("end").alias("s_end")).distinct()
    hits = overlap_join(spans, regions, ("s_chrom", "s_start", "s_end"), ("chrom", "start", "end"),
                        bin_size=4096, broadcast_right=False)
    held = foreground.select("comparison", "subset", *REGION_KEY).distinct().join(hits, REGION_KEY)
    return held.join(enriched, ["comparison", "subset", "set_id"]).groupBy(
        "comparison", "subset", "collection", F.col("name").cast("bigint").alias("entrez")).agg(
        F.count_distinct("set_id").alias("n_sets"), F.count_distinct("chrom", "start", "end", "strand").alias("n_promoters"),
        F.count_distinct("set_id", "s_chrom", "s_start", "s_end").alias("n_sites"))


def rank_enrichment(results: DataFrame) -> DataFrame:
    """Descending ranks of p score, odds ratio and support within (comparison, subset)."""
    fam = Window.partitionBy("comparison", "subset")
    ranked = (results
              .withColumn("rnkPV", F.rank().over(fam.orderBy(F.desc("pValueLog"))).cast("int"))
              .withColumn("rnkOR", F.rank().over(fam.orderBy(F.desc("oddsRatio"))).cast("int"))
              .withColumn("rnkSup", F.rank().over(fam.orderBy(F.desc("support"))).cast("int")))
    return ranked.select("comparison", "subset", "set_id", "rnkPV", "rnkOR", "rnkSup",
                         F.greatest("rnkPV", "rnkOR", "rnkSup").alias("maxRnk"),
                         ((F.col("rnkPV") + F.col("rnkOR") + F.col("rnkSup")) / 3.0).alias("meanRnk"))


def significant_tfs(results: DataFrame, cutoff: float = SIGNIFICANT_LOG_P) -> DataFrame:
    """Distinct (comparison, subset, collection) with a set at pValueLog >= cutoff."""
    return (results.filter(F.col("pValueLog") >= cutoff)
            .select("comparison", "subset", "collection").distinct())


def tf_grid(results: DataFrame, significant: DataFrame) -> DataFrame:
    """Comparison x TF grid per subset with significance, best score and scaled score."""
    comps = results.select("subset", "comparison").distinct()
    tfs = significant.select("subset", "collection").distinct()
    best = results.groupBy("subset", "comparison", "collection").agg(F.max("pValueLog").alias("best"))
    grid = (comps.join(tfs, "subset")
            .join(best, ["subset", "comparison", "collection"], "left")
            .join(significant.withColumn("significant", F.lit(True)),
                  ["subset", "comparison", "collection"], "left")
            .withColumn("significant", F.coalesce("significant", F.lit(False))))
    sig_best = F.when(F.col("significant"), F.col("best"))
    fam = Window.partitionBy("subset")
    lo = F.min(sig_best).over(fam)
    hi = F.max(sig_best).over(fam)
    scaled = (F.when(~F.col("significant"), F.lit(0.0))
              .when(hi == lo, F.lit(1.0))
              .otherwise((F.col("best") - lo) / (hi - lo)))
    return grid.select("subset", "comparison", "collection", "significant", "best",
                       scaled.alias("scaled"))


def baseline_slice(grid: DataFrame, baselines=BASELINES) -> DataFrame:
    """Each baseline's comparisons, minus TFs never significant there (not rescaled)."""
    rows = (grid.withColumn("baseline", F.substring_index("comparison", "_vs_", -1))
            .filter(F.col("comparison").contains("_vs_") & F.col("baseline").isin(*baselines)))
    keep = F.max(F.col("significant").cast("int")).over(
        Window.partitionBy("baseline", "subset", "collection")) == 1
    return (rows.withColumn("_keep", keep).filter(F.col("_keep"))
            .select("baseline", "subset", "comparison", "collection", "significant", "best", "scaled"))


def set_intersections(significant: DataFrame) -> DataFrame:
    """UpSet counts: collections sharing the same exact set of significant comparisons."""
    by_tf = (significant
             .withColumn("baseline", F.substring_index("comparison", "_vs_", -1))
             .groupBy("baseline", "subset", "collection")
             .agg(F.array_sort(F.collect_set("comparison")).alias("pattern")))
    return by_tf.groupBy("baseline", "subset", "pattern").agg(F.count("*").alias("n_tfs"))
