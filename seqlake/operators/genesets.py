"""Gene-set operators: id mapping, set building and over-representation.

Over-representation runs every family (comparison x direction x source, grid
cell or cluster) in one job: overlaps are counted by joining foreground genes
to set memberships, the hypergeometric tail is a vectorised pandas UDF and the
BH / q-value corrections are windows partitioned by family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlake.functions import stats
from seqlake.functions.joins import maybe_broadcast

ORA_SOURCES = ("GO_BP", "KEGG", "REACTOME")
SWEEP_SOURCES = ("REACTOME", "KEGG")
SWEEP_LFC = (0.58, 1.5, 2.0)
SWEEP_P = (0.05, 0.01, 0.001)


def symbol_to_entrez(id_map: DataFrame, first_only: bool) -> DataFrame:
    """(symbol, entrez) pairs from SYMBOL rows; optionally only the smallest id."""
    pairs = (id_map.filter((F.col("id_type") == "SYMBOL") & F.col("entrez").isNotNull())
             .select(F.col("id").alias("symbol"), "entrez").distinct())
    if first_only:
        pairs = pairs.groupBy("symbol").agg(F.min("entrez").alias("entrez"))
    return pairs


def map_genes(df: DataFrame, id_map: DataFrame, first_only: bool) -> DataFrame:
    """Attach entrez ids to rows with a ``gene`` symbol; unmapped rows drop."""
    pairs = maybe_broadcast(symbol_to_entrez(id_map, first_only)
                            .withColumnRenamed("symbol", "gene"))
    return df.join(pairs, "gene")


def build_gene_sets(members: DataFrame, measured: DataFrame, source: str = "GO_BP",
                    min_size: int = 5, max_size: int = 500) -> DataFrame:
    """Sets of one source restricted to measured entrez ids and bounded in size.

    ``members``: (source, set_id, description, entrez); ``measured``: (entrez).
    """
    m = (members.filter(F.col("source") == source)
         .join(measured.select("entrez").distinct(), "entrez", "left_semi"))
    return (m.groupBy("set_id")
            .agg(F.first("description", ignorenulls=True).alias("description"),
                 F.count_distinct("entrez").cast("int").alias("size"),
                 F.array_sort(F.collect_set("entrez")).alias("members"))
            .filter(F.col("size").between(min_size, max_size)))


def over_representation(foreground: DataFrame, universe: DataFrame, members: DataFrame,
                        family_keys, universe_keys, min_size: int = 10, max_size: int = 500,
                        p_cutoff: float = 0.01, padj_cutoff: float = 0.05,
                        q_cutoff: float | None = 0.05) -> DataFrame:
    """Hypergeometric enrichment of foreground genes in annotation sets.

    foreground: family_keys + entrez (family_keys must include universe_keys);
    universe: universe_keys + entrez; members: (source, set_id, entrez).
    The universe of a source is the universe genes annotated in that source
    (N); a set's size M counts its members in that universe; only sets with
    min_size <= M <= max_size and an overlap k >= 1 are tested.  p = P(X >= k);
    BH and Storey q (pi0 at lambda 0.05) run within family x source.
    Returns family_keys + source, set_id, k, fg_n (n), set_n (M), universe_n (N),
    pvalue, padj, q.  The totals keep long names because column resolution is
    case-insensitive (n and N would clash).
    """
    family_keys = list(family_keys)
    universe_keys = list(universe_keys)
    mem = maybe_broadcast(members.select("source", "set_id", "entrez").distinct())
    annotated = maybe_broadcast(mem.select("source", "entrez").distinct())

    univ = universe.select(*universe_keys, "entrez").distinct().join(annotated, "entrez")
    # Case-insensitive analysis would confuse n and N, so totals use long names.
    big_n = univ.groupBy(*universe_keys, "source").agg(F.count("*").alias("universe_n"))
    big_m = (univ.join(mem, ["source", "entrez"])
             .groupBy(*universe_keys, "source", "set_id").agg(F.count("*").alias("set_n"))
             .filter(F.col("set_n").between(min_size, max_size)))

    fg = foreground.select(*family_keys, "entrez").distinct().join(univ, universe_keys + ["entrez"])
    small_n = fg.groupBy(*family_keys, "source").agg(F.count("*").alias("fg_n"))
    k = (fg.join(mem, ["source", "entrez"])
         .groupBy(*family_keys, "source", "set_id").agg(F.count("*").alias("k")))

    tested = (k.join(big_m, universe_keys + ["source", "set_id"])
              .join(small_n, family_keys + ["source"])
              .join(big_n, universe_keys + ["source"])
              .withColumn("pvalue", stats.hypergeom_upper_udf("k", "universe_n", "set_n", "fg_n")))
    fam = family_keys + ["source"]
    adj = stats.with_bh(tested, fam, "pvalue", "padj", tie_col="set_id")
    adj = stats.with_storey_q(adj, fam, "pvalue", "padj", 0.05, "q", "_pi0").drop("_pi0")
    keep = (F.col("pvalue") <= p_cutoff) & (F.col("padj") <= padj_cutoff)
    if q_cutoff is not None:
        keep = keep & (F.col("q") <= q_cutoff)
    return adj.filter(keep).select(*family_keys, "source", "set_id", "k", "fg_n", "set_n",
                                   "universe_n", "pvalue", "padj", "q")


def contrast_foreground(mapped: DataFrame, lfc: float = 0.58, padj_cutoff: float = 0.05) -> DataFrame:
    """(comparison, direction, entrez) of up and down genes at one cutoff."""
    lfc_col = F.col("log2FoldChange")
    direction = F.when(lfc_col >= lfc, "up").when(lfc_col <= -lfc, "down")
    return (mapped.filter(F.col("padj") <= padj_cutoff)
            .withColumn("direction", direction).filter(F.col("direction").isNotNull())
            .select("comparison", "direction", "entrez"))


def sweep_foreground(mapped: DataFrame, lfc_grid=SWEEP_LFC, p_grid=SWEEP_P) -> DataFrame:
    """(comparison, lfc_threshold, p_threshold, entrez) of up genes per grid cell."""
    spark = mapped.sparkSession
    grid = F.broadcast(spark.createDataFrame(
        [(float(t), float(p)) for t in lfc_grid for p in p_grid], "lfc_threshold double, p_threshold double"))
    return (mapped.filter(F.col("padj") <= max(p_grid))
            .join(grid, (F.col("log2FoldChange") >= F.col("lfc_threshold"))
                  & (F.col("padj") <= F.col("p_threshold")))
            .select("comparison", "lfc_threshold", "p_threshold", "entrez"))


def pathway_presence(sweep: DataFrame, results: DataFrame) -> DataFrame:
    """Every reported sweep set across the conditions of its baseline.

    sweep: (comparison, source, lfc_threshold, p_threshold, set_id, k, fg_n, padj);
    results: load_de_results rows.  Missing (condition1, set) cells are added
    with present = false, gene_ratio 0 and null padj; 'Untreated' is never
    added as a filler condition.
    """
    conds = (results.select("condition1", F.col("condition2").alias("baseline")).distinct()
             .filter(F.col("condition1") != "Untreated"))
    rep = (sweep.withColumn("baseline", F.substring_index("comparison", "_vs_", -1))
           .withColumn("condition1", F.substring_index("comparison", "_vs_", 1)))
    cell = ["source", "lfc_threshold", "p_threshold", "baseline"]
    sets = rep.select(*cell, "set_id").distinct()
    grid = sets.join(F.broadcast(conds), "baseline")
    reported = rep.select(*cell, "condition1", "set_id", F.lit(True).alias("present"),
                          (F.col("k") / F.col("fg_n")).alias("gene_ratio"), "padj")
    full = grid.join(reported, cell + ["condition1", "set_id"], "full_outer")
    return full.select(*cell, "condition1", "set_id",
                       F.coalesce("present", F.lit(False)).alias("present"),
                       F.coalesce("gene_ratio", F.lit(0.0)).alias("gene_ratio"), "padj")
