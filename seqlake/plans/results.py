"""Jobs over the stacked DE result files: corrections, calls, grids, enrichment."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.operators import genesets as gs
from seqlake.operators import likeness, themes
from seqlake.operators import results as rs
from seqlake.session import stage_dir
from seqlake.sources import tables as tb
from seqlake.sources.sinks import write_parquet, write_tsv_per_key


def _results(spark: SparkSession, root: str) -> DataFrame:
    return tb.load_de_results(tb.Tables(spark, root).de_results)


def adjust_bh(spark: SparkSession, root: str) -> DataFrame:
    return rs.adjust_bh(tb.Tables(spark, root).de_results)


def q_values(spark: SparkSession, root: str) -> DataFrame:
    return rs.q_values(tb.Tables(spark, root).de_results)


def call_degs(spark: SparkSession, root: str) -> DataFrame:
    return rs.call_degs(_results(spark, root))


def deg_counts(spark: SparkSession, root: str) -> DataFrame:
    return rs.deg_counts(_results(spark, root))


def volcano_table(spark: SparkSession, root: str) -> DataFrame:
    return rs.volcano_table(_results(spark, root))


def map_ids(spark: SparkSession, root: str) -> DataFrame:
    t = tb.Tables(spark, root)
    return rs.map_ids(t.de_results.select("gene"), t.id_map)


def _mapped_and_members(spark: SparkSession, root: str, results: DataFrame | None = None):
    t = tb.Tables(spark, root)
    res = results if results is not None else _results(spark, root)
    mapped = gs.map_genes(res, t.id_map, first_only=True)
    members = tb.load_gene_sets(t.gene_sets)
    return res, mapped, members


def over_representation(spark: SparkSession, root: str, results: DataFrame | None = None) -> DataFrame:
    """Enriched sets with the usual names of the hypergeometric numbers: k of n drawn, M of N in the universe.

    Spark can only write and read back a table that has both n and N where names are case-sensitive, so the session is
    set to that.
    """
    spark.conf.set("spark.sql.caseSensitive", "true")
    return _enriched(spark, root, results)


def _enriched(spark: SparkSession, root: str, results: DataFrame | None = None) -> DataFrame:
    _, mapped, members = _mapped_and_members(spark, root, results)
    fg = gs.contrast_foreground(mapped)
    ora = gs.over_representation(fg, mapped.select("comparison", "entrez"),
                                 members.filter(F.col("source").isin(*gs.ORA_SOURCES)),
                                 ["comparison", "direction"], ["comparison"])
    return ora.select("comparison", "direction", "source", "set_id", "k",
                      F.col("fg_n").alias("n"), F.col("set_n").alias("M"),
                      F.col("universe_n").alias("N"), "pvalue", "padj", "q")


def pathway_themes(spark: SparkSession, root: str) -> DataFrame:
    """Enriched pathways joined into themes, so that hundreds of overlapping findings can be read."""
    _, mapped, members = _mapped_and_members(spark, root)
    return themes.pathway_themes(_enriched(spark, root), members, mapped, gs.contrast_foreground(mapped))


def compare_responses(spark: SparkSession, root: str) -> DataFrame:
    """Which stimuli change expression alike, or in opposite ways."""
    return likeness.compare_responses(_results(spark, root))


def enrich_contrasts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-contrast enrichment tables: up genes labelled condition1, down condition2.

    Writes one tab-separated file set per (comparison, label, source).
    """
    _, mapped, members = _mapped_and_members(spark, root)
    ora = gs.over_representation(gs.contrast_foreground(mapped), mapped.select("comparison", "entrez"),
                                 members.filter(F.col("source").isin(*gs.ORA_SOURCES)),
                                 ["comparison", "direction"], ["comparison"])
    out = ora.select(
        "comparison",
        F.when(F.col("direction") == "up", F.substring_index("comparison", "_vs_", 1))
        .otherwise(F.substring_index("comparison", "_vs_", -1)).alias("label"),
        "source", "set_id", "k", (F.col("k") / F.col("fg_n")).alias("gene_ratio"), "pvalue", "padj")
    out_dir = out_dir or stage_dir(spark, "enrich_contrasts")
    out = write_parquet(out, os.path.join(out_dir, "table"))
    write_tsv_per_key(out, os.path.join(out_dir, "files"), ["comparison", "label", "source"])
    return out


def _sweep_full(spark: SparkSession, root: str, results: DataFrame | None = None) -> DataFrame:
    _, mapped, members = _mapped_and_members(spark, root, results)
    fg = gs.sweep_foreground(mapped)
    return gs.over_representation(
        fg, mapped.select("comparison", "entrez"),
        members.filter(F.col("source").isin(*gs.SWEEP_SOURCES)),
        ["comparison", "lfc_threshold", "p_threshold"], ["comparison"])


def enrich_sweep(spark: SparkSession, root: str) -> DataFrame:
    return _sweep_full(spark, root).select("comparison", "source", "lfc_threshold", "p_threshold",
                                           "set_id", "k", "pvalue", "padj")


def pathway_presence(spark: SparkSession, root: str) -> DataFrame:
    res = _results(spark, root)
    return gs.pathway_presence(_sweep_full(spark, root, res), res)


def de_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole summary job over the result files from one scan.

    The stacked results are read once and written as a stage table; volcano
    points, the sweep and the presence grid are derived from that table and
    written; the changed-gene grid is returned.
    """
    out_dir = out_dir or stage_dir(spark, "de_summary")
    res = write_parquet(_results(spark, root), os.path.join(out_dir, "results"))
    write_parquet(rs.volcano_table(res), os.path.join(out_dir, "volcano"))
    sweep = write_parquet(_sweep_full(spark, root, res), os.path.join(out_dir, "sweep"))
    write_parquet(gs.pathway_presence(sweep, res), os.path.join(out_dir, "presence"))
    return write_parquet(rs.deg_counts(res), os.path.join(out_dir, "deg_counts"))


# Reference SQL (DuckDB dialect) over the raw input tables.
_COMPLETE = """
complete AS (
  SELECT comparison, split_part(comparison, '_vs_', 1) AS condition1,
         string_split(comparison, '_vs_')[-1] AS condition2,
         gene, baseMean, log2FoldChange, lfcSE, pvalue, padj
  FROM de_results WHERE pvalue IS NOT NULL AND padj IS NOT NULL)
"""

BH_ADJUSTED_SQL = """
WITH t AS (
  SELECT comparison, gene, pvalue, count(*) OVER (PARTITION BY comparison) AS m,
         row_number() OVER (PARTITION BY comparison ORDER BY pvalue DESC, gene) AS rn
  FROM de_results WHERE pvalue IS NOT NULL)
SELECT comparison, gene, pvalue,
       least(1.0, min(pvalue * m / (m - rn + 1)) OVER (
           PARTITION BY comparison ORDER BY pvalue DESC, gene
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS bh
FROM t
"""

STOREY_Q_SQL = """
WITH t AS (
  SELECT comparison, gene, pvalue, count(*) OVER (PARTITION BY comparison) AS m,
         count(*) FILTER (WHERE pvalue >= 0.05) OVER (PARTITION BY comparison) AS above,
         row_number() OVER (PARTITION BY comparison ORDER BY pvalue DESC, gene) AS rn
  FROM de_results WHERE pvalue IS NOT NULL),
b AS (
  SELECT *, least(1.0, min(pvalue * m / (m - rn + 1)) OVER (
           PARTITION BY comparison ORDER BY pvalue DESC, gene
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS bh,
         least(1.0, above / (0.95 * m)) AS pi0
  FROM t)
SELECT comparison, gene, pi0, pi0 * bh AS q FROM b
"""

DEG_CALLS_SQL = "WITH" + _COMPLETE + """
SELECT comparison, gene, t AS lfc_threshold,
       CASE WHEN log2FoldChange >= t THEN 'up' ELSE 'down' END AS direction,
       CASE WHEN log2FoldChange >= t THEN condition1 ELSE condition2 END AS label
FROM complete, (VALUES (0.58), (2.0)) AS g(t)
WHERE padj <= 0.05 AND (log2FoldChange >= t OR log2FoldChange <= -t)
"""

DEG_GRID_COUNTS_SQL = "WITH" + _COMPLETE + """,
grid AS (
  SELECT * FROM (VALUES (0.58), (1.5), (2.0)) AS l(lfc_threshold),
                (VALUES ('pvalue', 0.05), ('padj', 0.05), ('padj', 0.01), ('padj', 0.001)) AS p(p_kind, p_threshold))
SELECT c.comparison, g.lfc_threshold, g.p_kind, g.p_threshold,
       count(*) FILTER (WHERE abs(c.log2FoldChange) >= g.lfc_threshold
                          AND CASE WHEN g.p_kind = 'pvalue' THEN c.pvalue ELSE c.padj END <= g.p_threshold)
           AS n_genes
FROM complete c, grid g
GROUP BY 1, 2, 3, 4
"""

VOLCANO_POINTS_SQL = "WITH" + _COMPLETE + """
SELECT comparison, gene, log2FoldChange,
       CASE WHEN pvalue > 0 THEN 0.0 - log10(pvalue) END AS neg_log10_p,
       CASE WHEN baseMean > 0 THEN log10(baseMean) END AS log10_mean
FROM complete
"""

SYMBOL_ENTREZ_SQL = """
WITH pairs AS (
  SELECT DISTINCT m.id AS symbol, m.entrez
  FROM id_map m
  WHERE m.id_type = 'SYMBOL' AND m.entrez IS NOT NULL
    AND m.id IN (SELECT gene FROM de_results))
SELECT symbol, entrez, entrez = min(entrez) OVER (PARTITION BY symbol) AS first FROM pairs
"""

OVER_REPRESENTATION_SQL = "WITH" + _COMPLETE + """,
mapped AS (
  SELECT c.comparison, c.log2FoldChange, c.padj, min(m.entrez) AS entrez
  FROM complete c JOIN id_map m ON m.id_type = 'SYMBOL' AND m.entrez IS NOT NULL AND m.id = c.gene
  GROUP BY c.comparison, c.gene, c.log2FoldChange, c.padj),
mem AS (
  SELECT DISTINCT source, set_id, unnest(members) AS entrez FROM gene_sets
  WHERE source IN ('GO_BP', 'KEGG', 'REACTOME')),
annotated AS (SELECT DISTINCT source, entrez FROM mem WHERE entrez IS NOT NULL),
univ AS (SELECT DISTINCT m.comparison, a.source, m.entrez FROM mapped m JOIN annotated a USING (entrez)),
bign AS (SELECT comparison, source, count(*) AS big_n FROM univ GROUP BY 1, 2),
bigm AS (
  SELECT u.comparison, u.source, s.set_id, count(*) AS big_m
  FROM univ u JOIN mem s USING (source, entrez) GROUP BY 1, 2, 3 HAVING count(*) BETWEEN 10 AND 500),
fg AS (
  SELECT DISTINCT m.comparison, CASE WHEN m.log2FoldChange >= 0.58 THEN 'up' ELSE 'down' END AS direction,
         u.source, m.entrez
  FROM mapped m JOIN univ u USING (comparison, entrez)
  WHERE m.padj <= 0.05 AND abs(m.log2FoldChange) >= 0.58),
smalln AS (SELECT comparison, direction, source, count(*) AS small_n FROM fg GROUP BY 1, 2, 3),
k AS (
  SELECT f.comparison, f.direction, f.source, s.set_id, count(*) AS k
  FROM fg f JOIN mem s USING (source, entrez) GROUP BY 1, 2, 3, 4),
tested AS (
  SELECT k.*, smalln.small_n, bigm.big_m, bign.big_n
  FROM k JOIN bigm USING (comparison, source, set_id) JOIN smalln USING (comparison, direction, source)
  JOIN bign USING (comparison, source)),
tail AS (
  SELECT t.comparison, t.direction, t.source, t.set_id,
         least(1.0, sum(exp(lgamma(t.big_m + 1) - lgamma(x + 1) - lgamma(t.big_m - x + 1)
             + lgamma(t.big_n - t.big_m + 1) - lgamma(t.small_n - x + 1) - lgamma(t.big_n - t.big_m - t.small_n + x + 1)
             - lgamma(t.big_n + 1) + lgamma(t.small_n + 1) + lgamma(t.big_n - t.small_n + 1)))) AS pvalue
  FROM tested t, range(0, 100000) r(x)
  WHERE x >= t.k AND x <= least(t.small_n, t.big_m) AND t.small_n - x <= t.big_n - t.big_m
  GROUP BY 1, 2, 3, 4),
p AS (
  SELECT t.*, tail.pvalue,
         count(*) OVER w AS m,
         count(*) FILTER (WHERE tail.pvalue >= 0.05) OVER w AS above,
         row_number() OVER (PARTITION BY t.comparison, t.direction, t.source ORDER BY tail.pvalue DESC, t.set_id) AS rn
  FROM tested t JOIN tail USING (comparison, direction, source, set_id)
  WINDOW w AS (PARTITION BY t.comparison, t.direction, t.source)),
adj AS (
  SELECT *, least(1.0, min(pvalue * m / (m - rn + 1)) OVER (
             PARTITION BY comparison, direction, source ORDER BY pvalue DESC, set_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS padj,
         least(1.0, above / (0.95 * m)) AS pi0
  FROM p)
SELECT comparison, direction, source, set_id, k, small_n AS n, big_m AS "M", big_n AS "N",
       pvalue, padj, pi0 * padj AS q
FROM adj
WHERE pvalue <= 0.01 AND padj <= 0.05 AND pi0 * padj <= 0.05
"""


def gsea(spark: SparkSession, root: str) -> DataFrame:
    """Ranked-list enrichment of biological-process sets for every comparison."""
    from seqlake.operators import gsea as gsea_op
    res, mapped, members = _mapped_and_members(spark, root)
    ranked = mapped.select("comparison", "entrez", F.col("log2FoldChange").alias("lfc"))
    return gsea_op.gsea(ranked, members.filter(F.col("source") == "GO_BP"))


# Likeness of responses, stated over the same table.
COMPARED_RESPONSES_SQL = "WITH" + _COMPLETE + """,
g AS (SELECT *, coalesce(padj <= 0.05 AND log2FoldChange >= 0.58, false) AS up,
             coalesce(padj <= 0.05 AND log2FoldChange <= -0.58, false) AS down FROM complete),
n AS (SELECT comparison, condition2, count(*) FILTER (up OR down) AS called FROM g GROUP BY ALL),
s AS (SELECT a.comparison AS ca, b.comparison AS cb, count(*) AS n_genes,
             corr(a.log2FoldChange, b.log2FoldChange) AS correlation,
             count(*) FILTER (a.up AND b.up) AS u, count(*) FILTER (a.down AND b.down) AS d,
             count(*) FILTER ((a.up AND b.down) OR (a.down AND b.up)) AS o
      FROM g a JOIN g b ON a.gene = b.gene AND a.condition2 = b.condition2 AND a.comparison < b.comparison GROUP BY 1, 2)
SELECT a.comparison AS comparison_a, b.comparison AS comparison_b, coalesce(n_genes, 0) AS n_genes, correlation,
       coalesce(u, 0) AS shared_up, coalesce(d, 0) AS shared_down, coalesce(o, 0) AS opposite,
       coalesce(u + d, 0) / nullif(a.called + b.called - coalesce(u + d + o, 0), 0) AS overlap
FROM n a JOIN n b ON a.condition2 = b.condition2 AND a.comparison < b.comparison
LEFT JOIN s ON s.ca = a.comparison AND s.cb = b.comparison
"""
