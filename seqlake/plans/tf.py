"""Promoter building and binding-site enrichment jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.functions.joins import maybe_broadcast
from seqlake.operators import genesets as gs
from seqlake.operators import intervals as iv
from seqlake.operators import tf
from seqlake.session import stage_dir
from seqlake.sources import tables as tb
from seqlake.sources.sinks import materialize, write_bed, write_parquet

BACKGROUND_COMPARISON = "FATTY_vs_M1"
TF_LFC = 2.0
TF_PADJ = 0.05
SUBSETS = ("all", "upregulated", "downregulated")


def annotate_tss(spark: SparkSession, root: str) -> DataFrame:
    t = tb.Tables(spark, root)
    return iv.annotate_tss(t.tss, t.id_map)


def keep_chroms(spark: SparkSession, root: str) -> DataFrame:
    t = tb.Tables(spark, root)
    return iv.keep_chroms(iv.annotate_tss(t.tss, t.id_map), t.chrom_sizes)


def merge_intervals(spark: SparkSession, root: str) -> DataFrame:
    return iv.merge_intervals(keep_chroms(spark, root))


def flank_regions(spark: SparkSession, root: str) -> DataFrame:
    t = tb.Tables(spark, root)
    starts = t.tss.select("chrom", "start", "end", "name", "strand").distinct()
    return iv.flank(starts, t.chrom_sizes).select("chrom", "start", "end", "name", "strand")


def _promoters(spark: SparkSession, root: str) -> DataFrame:
    t = tb.Tables(spark, root)
    return iv.promoter_regions(t.tss, t.id_map, t.chrom_sizes)


def promoter_regions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole promoter job: writes a headerless BED sorted by chrom and start."""
    out_dir = out_dir or stage_dir(spark, "promoter_regions")
    regions = write_parquet(iv.with_sort_ordinal(_promoters(spark, root)),
                            os.path.join(out_dir, "promoters"))
    write_bed(regions.select("chrom", "start", "end", "name", "score", "strand"),
              os.path.join(out_dir, "promoters_bed"), ["chrom", "start", "end", "name", "strand"])
    return regions


def _mapped_results(spark: SparkSession, root: str) -> DataFrame:
    t = tb.Tables(spark, root)
    return gs.map_genes(tb.load_de_results(t.de_results), t.id_map, first_only=False)


def background_promoters(promoters: DataFrame, mapped: DataFrame,
                         comparison: str = BACKGROUND_COMPARISON) -> DataFrame:
    """Promoters of every gene tested in the background comparison."""
    genes = (mapped.filter(F.col("comparison") == comparison)
             .select(F.col("entrez").alias("name")).distinct())
    return (promoters.join(genes, "name", "left_semi")
            .select("chrom", "start", "end", "name", "strand").distinct())


def foreground_promoters(background: DataFrame, mapped: DataFrame, lfc: float = TF_LFC,
                         padj_cutoff: float = TF_PADJ) -> DataFrame:
    """Background promoters of all / up / down genes of each comparison."""
    lfc_col = F.col("log2FoldChange")
    sig = mapped.filter(F.col("padj") <= padj_cutoff)
    subsets = F.array(
        F.when(F.abs(lfc_col) >= lfc, F.lit("all")),
        F.when(lfc_col >= lfc, F.lit("upregulated")),
        F.when(lfc_col <= -lfc, F.lit("downregulated")))
    genes = (sig.select("comparison", F.col("entrez").alias("name"), F.explode(subsets).alias("subset"))
             .filter(F.col("subset").isNotNull()).distinct())
    return (genes.join(background, "name")
            .select("comparison", "subset", "chrom", "start", "end", "name", "strand").distinct())


def promoter_background(spark: SparkSession, root: str) -> DataFrame:
    return background_promoters(_promoters(spark, root), _mapped_results(spark, root))


def promoter_foreground(spark: SparkSession, root: str) -> DataFrame:
    mapped = _mapped_results(spark, root)
    bg = background_promoters(_promoters(spark, root), mapped)
    return foreground_promoters(bg, mapped)


def _enrichment(spark: SparkSession, root: str) -> DataFrame:
    t = tb.Tables(spark, root)
    mapped = _mapped_results(spark, root)
    bg = background_promoters(_promoters(spark, root), mapped)
    fg = foreground_promoters(bg, mapped)
    return tf.region_enrichment(fg, bg, t.sites, t.site_sets)


def region_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return _enrichment(spark, root)


def rank_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return tf.rank_enrichment(_enrichment(spark, root))


def significant_tfs(spark: SparkSession, root: str) -> DataFrame:
    return tf.significant_tfs(_enrichment(spark, root))


def tf_targets(spark: SparkSession, root: str) -> DataFrame:
    """Genes that each significant TF may regulate, per comparison and subset."""
    t = tb.Tables(spark, root)
    mapped = materialize(_mapped_results(spark, root))
    bg = materialize(background_promoters(_promoters(spark, root), mapped))
    fg = materialize(foreground_promoters(bg, mapped))
    return tf.tf_targets(materialize(tf.region_enrichment(fg, bg, t.sites, t.site_sets)), fg, t.sites)


def tf_grid(spark: SparkSession, root: str) -> DataFrame:
    res = materialize(_enrichment(spark, root))
    return tf.tf_grid(res, tf.significant_tfs(res))


def baseline_slice(spark: SparkSession, root: str) -> DataFrame:
    return tf.baseline_slice(tf_grid(spark, root))


def set_intersections(spark: SparkSession, root: str) -> DataFrame:
    return tf.set_intersections(tf.significant_tfs(_enrichment(spark, root)))


def tf_enrichment(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole TF job from result files to ranked enrichment tables.

    Writes promoters (BED), background and foregrounds, the enrichment with
    ranks and site-set metadata partitioned by comparison and subset (every
    comparison x subset gets a folder; empty foregrounds get a header-only
    file), the TF grid and the baseline slices.  Returns the enrichment rows.
    """
    out_dir = out_dir or stage_dir(spark, "tf_enrichment")
    t = tb.Tables(spark, root)
    mapped = write_parquet(_mapped_results(spark, root), os.path.join(out_dir, "mapped_results"))
    promoters = promoter_regions(spark, root, os.path.join(out_dir, "promoter_job"))
    bg = write_parquet(background_promoters(promoters, mapped), os.path.join(out_dir, "background"))
    write_bed(bg, os.path.join(out_dir, "background_bed"), ["chrom", "start", "end", "name", "strand"])
    fg = write_parquet(foreground_promoters(bg, mapped), os.path.join(out_dir, "foreground"),
                       partition_by=["comparison", "subset"])
    enr = write_parquet(tf.region_enrichment(fg, bg, t.sites, t.site_sets),
                        os.path.join(out_dir, "enrichment"))
    meta = t.site_sets.select("set_id", "cell_type", "tissue", "antibody", "treatment",
                              "data_source", "filename")
    full = (enr.join(tf.rank_enrichment(enr), ["comparison", "subset", "set_id"])
            .join(maybe_broadcast(meta), "set_id")
            .select("comparison", "subset", "set_id", "collection", "support", "b", "c", "d",
                    "pValueLog", "oddsRatio", "rnkPV", "rnkOR", "rnkSup", "maxRnk", "meanRnk",
                    "cell_type", "tissue", "antibody", "treatment", "data_source", "filename"))
    full = write_parquet(full, os.path.join(out_dir, "results"))
    write_per_contrast_tables(full, mapped.select("comparison").distinct(),
                              os.path.join(out_dir, "result_files"))
    sig = tf.significant_tfs(enr)
    grid = write_parquet(tf.tf_grid(enr, sig), os.path.join(out_dir, "tf_grid"))
    write_parquet(tf.baseline_slice(grid), os.path.join(out_dir, "baseline_slices"))
    write_parquet(tf.set_intersections(sig), os.path.join(out_dir, "set_intersections"))
    return full


def write_per_contrast_tables(full: DataFrame, comparisons: DataFrame, path: str) -> None:
    """One tab-separated text table per (comparison, subset), header first.

    Every comparison x subset cell gets a header line, so a cell whose
    foreground was empty still yields a header-only file.  Rows of one cell are
    hash-partitioned into one task and written after its header.
    """
    cols = [c for c in full.columns if c not in ("comparison", "subset")]
    cells = comparisons.withColumn("subset", F.explode(F.array(*[F.lit(s) for s in SUBSETS])))
    headers = cells.select("comparison", "subset", F.lit(0).alias("_part"),
                           F.lit("\t".join(cols)).alias("value"))
    body = full.select("comparison", "subset", F.lit(1).alias("_part"),
                       F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("NA"))
                                           for c in cols]).alias("value"))
    (headers.unionByName(body)
     .repartition("comparison", "subset")
     .sortWithinPartitions("comparison", "subset", "_part")
     .drop("_part")
     .write.mode("overwrite").partitionBy("comparison", "subset").text(path))


# Reference SQL (DuckDB dialect) over the raw input tables.
_PROMOTER_CTE = """
annotated AS (
  SELECT DISTINCT t.chrom, t.start, t."end", m.entrez, t.strand
  FROM tss t JOIN id_map m
    ON m.id_type = 'REFSEQ' AND m.entrez IS NOT NULL AND m.id = split_part(t.name, '.', 1)
  WHERE contains(t.name, 'NM_')),
kept AS (SELECT * FROM annotated WHERE chrom IN (SELECT chrom FROM chrom_sizes)),
ordered AS (
  SELECT *, max("end") OVER (PARTITION BY entrez, strand, chrom ORDER BY start, "end"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM kept),
islands AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start > prev_end THEN 1 ELSE 0 END) OVER (
             PARTITION BY entrez, strand, chrom ORDER BY start, "end"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM ordered),
merged AS (
  SELECT chrom, min(start) AS start, max("end") AS "end", entrez, 0 AS score, strand
  FROM islands GROUP BY chrom, entrez, strand, island),
promoters AS (
  SELECT m.chrom,
         greatest(0, CASE WHEN m.strand = '-' THEN m.start - 100 ELSE m.start - 300 END) AS start,
         least(c.size, CASE WHEN m.strand = '-' THEN m."end" + 300 ELSE m."end" + 100 END) AS "end",
         m.entrez AS name, 0 AS score, m.strand
  FROM merged m JOIN chrom_sizes c USING (chrom)),
complete AS (
  SELECT comparison, gene, log2FoldChange, padj FROM de_results
  WHERE pvalue IS NOT NULL AND padj IS NOT NULL),
mapped AS (
  SELECT c.*, m.entrez FROM complete c
  JOIN id_map m ON m.id_type = 'SYMBOL' AND m.entrez IS NOT NULL AND m.id = c.gene),
background AS (
  SELECT DISTINCT chrom, start, "end", name, strand FROM promoters
  WHERE name IN (SELECT entrez FROM mapped WHERE comparison = 'FATTY_vs_M1'))
"""

CODING_TSS_SQL = "WITH" + _PROMOTER_CTE + "SELECT * FROM annotated"
GENOME_TSS_SQL = "WITH" + _PROMOTER_CTE + "SELECT * FROM kept"
MERGED_TSS_SQL = "WITH" + _PROMOTER_CTE + "SELECT * FROM merged"
FLANKED_TSS_SQL = """
SELECT t.chrom,
       greatest(0, CASE WHEN t.strand = '-' THEN t.start - 100 ELSE t.start - 300 END) AS start,
       least(c.size, CASE WHEN t.strand = '-' THEN t."end" + 300 ELSE t."end" + 100 END) AS "end",
       t.name, t.strand
FROM (SELECT DISTINCT chrom, start, "end", name, strand FROM tss) t JOIN chrom_sizes c USING (chrom)
"""
PROMOTERS_SQL = "WITH" + _PROMOTER_CTE + """
SELECT *, row_number() OVER (ORDER BY chrom, start, "end", name, strand) AS ordinal FROM promoters
"""
BACKGROUND_PROMOTERS_SQL = "WITH" + _PROMOTER_CTE + "SELECT * FROM background"
FOREGROUND_PROMOTERS_SQL = "WITH" + _PROMOTER_CTE + """,
subsets AS (
  SELECT DISTINCT comparison, 'all' AS subset, entrez FROM mapped WHERE padj <= 0.05 AND abs(log2FoldChange) >= 2
  UNION SELECT DISTINCT comparison, 'upregulated', entrez FROM mapped WHERE padj <= 0.05 AND log2FoldChange >= 2
  UNION SELECT DISTINCT comparison, 'downregulated', entrez FROM mapped WHERE padj <= 0.05 AND log2FoldChange <= -2)
SELECT DISTINCT s.comparison, s.subset, b.chrom, b.start, b."end", b.name, b.strand
FROM subsets s JOIN background b ON b.name = s.entrez
"""
