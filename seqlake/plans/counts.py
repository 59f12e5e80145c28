"""Count preparation: sheet, stacked counts, expressed genes, factors, log-CPM."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.functions.joins import maybe_broadcast
from seqlake.operators import expression as ex
from seqlake.session import stage_dir
from seqlake.sources import tables as tb
from seqlake.sources.sinks import write_parquet

PROFILE_GENE = "MT-OXA1"


def sheet(spark: SparkSession, root: str) -> DataFrame:
    return tb.load_sample_sheet(tb.Tables(spark, root).sample_sheet)


def counts(spark: SparkSession, root: str) -> DataFrame:
    t = tb.Tables(spark, root)
    return tb.load_gene_counts(t.gene_counts, t.sample_sheet)


def expressed_counts(spark: SparkSession, root: str) -> DataFrame:
    c = counts(spark, root)
    return ex.keep_genes(c, ex.filter_expressed(c))


def size_factors(spark: SparkSession, root: str) -> DataFrame:
    return ex.size_factors(expressed_counts(spark, root))


def normalized_counts(spark: SparkSession, root: str) -> DataFrame:
    c = expressed_counts(spark, root)
    return ex.normalize(c, ex.size_factors(c))


def log_cpm(spark: SparkSession, root: str) -> DataFrame:
    return ex.log_cpm(normalized_counts(spark, root))


def library_sizes(spark: SparkSession, root: str) -> DataFrame:
    return ex.library_sizes(counts(spark, root))


def filter_expressed(spark: SparkSession, root: str) -> DataFrame:
    return ex.filter_expressed(counts(spark, root))


def select_samples(spark: SparkSession, root: str) -> DataFrame:
    return ex.select_samples(sheet(spark, root))


def condition_means(spark: SparkSession, root: str) -> DataFrame:
    return ex.condition_means(log_cpm(spark, root), sheet(spark, root))


def gene_profile(spark: SparkSession, root: str, gene: str = PROFILE_GENE) -> DataFrame:
    return ex.gene_profile(normalized_counts(spark, root), sheet(spark, root), gene)


def counts_matrix(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole count-preparation job.

    Checks the sheet against the count files (the report is written), writes the
    size factors and the long matrix, and returns the
    matrix: count, normalised count and log-CPM with donor and condition.
    """
    out_dir = out_dir or stage_dir(spark, "counts_matrix")
    t = tb.Tables(spark, root)
    samples = tb.load_sample_sheet(t.sample_sheet)
    write_parquet(tb.sample_count_report(t.gene_counts, t.sample_sheet),
                  os.path.join(out_dir, "sample_report"))
    c = tb.load_gene_counts(t.gene_counts, t.sample_sheet)
    c = write_parquet(ex.keep_genes(c, ex.filter_expressed(c)), os.path.join(out_dir, "expressed_counts"))
    factors = write_parquet(ex.size_factors(c), os.path.join(out_dir, "size_factors"))
    norm = ex.normalize(c, factors)
    lcpm = ex.log_cpm(norm)
    matrix = (c.join(norm, ["sample_id", "gene"]).join(lcpm, ["sample_id", "gene"])
              .join(maybe_broadcast(samples.select("sample_id", "donor", "condition")), "sample_id")
              .select("sample_id", "gene", "donor", "condition", "count", "normalized", "log_cpm"))
    return write_parquet(matrix, os.path.join(out_dir, "matrix"), partition_by=["sample_id"]).select(
        "sample_id", "gene", "donor", "condition", "count", "normalized", "log_cpm")


# Reference SQL (DuckDB dialect) over the raw input tables.
_COUNTS_CTE = """
counts AS (
  SELECT DISTINCT c.sample_id, c.gene, c.count FROM gene_counts c
  WHERE NOT starts_with(c.gene, '__') AND c.sample_id IN (SELECT sample_id FROM sample_sheet)),
expressed AS (
  SELECT gene, count(*) FILTER (WHERE count >= 10) AS n_samples FROM counts GROUP BY gene
  HAVING count(*) FILTER (WHERE count >= 10) >= 4),
ecounts AS (SELECT c.* FROM counts c JOIN expressed USING (gene)),
nsamp AS (SELECT count(DISTINCT sample_id) AS n FROM ecounts),
pos AS (
  SELECT gene FROM ecounts WHERE count > 0 GROUP BY gene
  HAVING count(*) = (SELECT n FROM nsamp)),
ratios AS (
  SELECT e.sample_id, ln(e.count) - avg(ln(e.count)) OVER (PARTITION BY e.gene) AS r
  FROM ecounts e JOIN pos USING (gene)),
factors AS (SELECT sample_id, exp(median(r)) AS size_factor FROM ratios GROUP BY sample_id),
norm AS (
  SELECT e.sample_id, e.gene, e.count / f.size_factor AS normalized
  FROM ecounts e JOIN factors f USING (sample_id)),
libs AS (SELECT sample_id, sum(normalized) AS lib FROM norm GROUP BY sample_id),
priors AS (SELECT sample_id, lib, 2 * lib / (SELECT avg(lib) FROM libs) AS prior FROM libs),
lcpm AS (
  SELECT n.sample_id, n.gene, log2((n.normalized + p.prior) / (p.lib + 2 * p.prior) * 1e6) AS log_cpm
  FROM norm n JOIN priors p USING (sample_id))
"""

LIBRARY_SIZES_SQL = "WITH" + _COUNTS_CTE + "SELECT sample_id, sum(count) AS total FROM counts GROUP BY sample_id"
EXPRESSED_GENES_SQL = "WITH" + _COUNTS_CTE + "SELECT gene, n_samples FROM expressed"
SIZE_FACTORS_SQL = "WITH" + _COUNTS_CTE + "SELECT sample_id, size_factor FROM factors"
NORMALIZED_COUNTS_SQL = "WITH" + _COUNTS_CTE + "SELECT sample_id, gene, normalized FROM norm"
LOG_CPM_SQL = "WITH" + _COUNTS_CTE + "SELECT sample_id, gene, log_cpm FROM lcpm"
COUNTS_MATRIX_SQL = "WITH" + _COUNTS_CTE + """
SELECT e.sample_id, e.gene, split_part(e.sample_id, '_', 1) AS donor,
       replace(s.condition, '-', '_') AS condition, e.count, n.normalized, l.log_cpm
FROM ecounts e JOIN norm n USING (sample_id, gene) JOIN lcpm l USING (sample_id, gene)
JOIN sample_sheet s USING (sample_id)
"""
CONDITION_MEANS_SQL = "WITH" + _COUNTS_CTE + """
SELECT l.gene, replace(s.condition, '-', '_') AS condition, avg(l.log_cpm) AS mean, count(*) AS n
FROM lcpm l JOIN sample_sheet s USING (sample_id) GROUP BY 1, 2
"""
GENE_PROFILE_SQL = "WITH" + _COUNTS_CTE + """
SELECT replace(s.condition, '-', '_') AS condition, count(*) AS n,
       min(log2(normalized + 0.5)) AS min,
       quantile_cont(log2(normalized + 0.5), 0.25) AS q1,
       quantile_cont(log2(normalized + 0.5), 0.5) AS median,
       quantile_cont(log2(normalized + 0.5), 0.75) AS q3,
       max(log2(normalized + 0.5)) AS max
FROM norm JOIN sample_sheet s USING (sample_id)
WHERE gene = 'MT-OXA1'
GROUP BY 1
"""
SELECTED_SAMPLES_SQL = """
SELECT sample_id, split_part(sample_id, '_', 1) AS donor, replace(condition, '-', '_') AS condition
FROM sample_sheet
WHERE contains(sample_id, '_TME') OR contains(sample_id, '_M1_') OR contains(sample_id, '_M2')
   OR contains(sample_id, '_GF') OR contains(sample_id, '_ILX') OR contains(sample_id, '_HYPO_')
"""
