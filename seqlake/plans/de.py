"""Differential-expression jobs: dispersions, fits, contrasts, shrinkage, filtering."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.operators import de
from seqlake.operators import expression as ex
from seqlake.plans import counts as pc
from seqlake.session import stage_dir
from seqlake.sources import tables as tb
from seqlake.sources.sinks import materialize, write_parquet, write_tsv_per_key


class Model:
    """Lazily built stages of one DE run over a count table."""

    def __init__(self, spark: SparkSession, root: str | None = None, use_donor: bool = True,
                 use_condition: bool = True, filter_genes: bool = True,
                 samples: DataFrame | None = None, counts: DataFrame | None = None):
        self.spark = spark
        if counts is None:
            t = tb.Tables(spark, root)
            samples = tb.load_sample_sheet(t.sample_sheet)
            counts = tb.load_gene_counts(t.gene_counts, t.sample_sheet)
            if filter_genes:
                counts = ex.keep_genes(counts, ex.filter_expressed(counts))
            counts = materialize(counts)
        self.samples = samples
        self.counts = counts
        present = counts.select("sample_id").distinct()
        self.design = de.build_design(self.samples.join(present, "sample_id", "left_semi"),
                                      use_donor=use_donor, use_condition=use_condition)
        factors = {r["sample_id"]: r["size_factor"] for r in ex.size_factors(counts).collect()}
        self.size_factors = np.array([factors[s] for s in self.design.samples])
        self._packed = self._disp = self._fits = None
        self.trend = self.prior = None

    def packed(self) -> DataFrame:
        if self._packed is None:
            self._packed = materialize(de.pack_counts(self.counts, self.design))
        return self._packed

    def dispersions(self) -> DataFrame:
        if self._disp is None:
            self._disp = materialize(de.gene_dispersions(self.packed(), self.design, self.size_factors))
        return self._disp

    def fit_trend(self):
        if self.trend is None:
            a, e, _ = de.fit_dispersion_trend(self.dispersions())
            self.trend = (a, e)
            self.prior = de.dispersion_prior(self.dispersions(), a, e, len(self.design.samples),
                                             self.design.n_coef)
        return self.trend

    def fits(self) -> DataFrame:
        if self._fits is None:
            a, e = self.fit_trend()
            var_log, prior_var = self.prior
            joined = self.packed().join(self.dispersions().select("gene", "baseMean", "disp_gene"), "gene")
            self._fits = materialize(de.fit_genes(joined, self.design, self.size_factors, a, e,
                                                  var_log, prior_var))
        return self._fits

    def wald(self) -> DataFrame:
        return de.wald_tests(self.fits(), self.design, de.baseline_contrasts(self.design))


def gene_dispersion(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).dispersions()


def dispersion_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per gene: mean, gene-wise dispersion and the fitted trend a + e/mean."""
    m = Model(spark, root)
    a, e = m.fit_trend()
    return (m.dispersions()
            .select("gene", "baseMean", "disp_gene",
                    (F.lit(a) + F.lit(e) / F.col("baseMean")).alias("disp_trend"),
                    F.lit(a).alias("asympt_disp"), F.lit(e).alias("extra_pois")))


def shrink_dispersion(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return m.fits().select("gene", "baseMean", "disp_gene", "disp_trend", "disp_map", "dispersion",
                           "disp_outlier")


def fit_glm(spark: SparkSession, root: str) -> DataFrame:
    """Per gene and coefficient: log2 estimate and standard error."""
    m = Model(spark, root)
    names = m.design.columns
    f = m.fits()
    coef = F.posexplode(F.arrays_zip(
        F.col("beta").alias("estimate"),
        F.expr("transform(variances, v -> sqrt(greatest(v, 0D)))").alias("se")))
    name_map = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(i), F.lit(n))])
    return (f.select("gene", "converged", coef.alias("i", "c"))
            .select("gene", name_map[F.col("i")].alias("coefficient"),
                    F.col("c.estimate").alias("log2_estimate"), F.col("c.se").alias("log2_se"), "converged"))


def wald_contrasts(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).wald()


def shrink_lfc(spark: SparkSession, root: str) -> DataFrame:
    return de.shrink_lfc(Model(spark, root).wald())


def de_table(model: Model, alpha: float = 0.1) -> DataFrame:
    """Final per-contrast table: shrunken LFC, Wald p, filtered BH padj; incomplete rows dropped."""
    shrunk = materialize(de.shrink_lfc(materialize(model.wald())))
    filtered = de.independent_filter(shrunk, alpha)
    return (filtered.filter(F.col("padj").isNotNull())
            .select("comparison", "gene", "baseMean", "log2FoldChange", "lfcSE", "pvalue", "padj"))


def differential_expression(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole DE job: expressed genes, donor + condition model, 44 contrasts.

    Writes the dispersion table, the Wald results and one tab-separated result
    table per contrast; returns the stacked final table.
    """
    out_dir = out_dir or stage_dir(spark, "differential_expression")
    m = Model(spark, root)
    write_parquet(m.fits().select("gene", "baseMean", "disp_gene", "disp_trend", "dispersion", "converged"),
                  os.path.join(out_dir, "dispersions"))
    table = write_parquet(de_table(m), os.path.join(out_dir, "results"))
    write_tsv_per_key(table, os.path.join(out_dir, "result_files"), ["comparison"])
    return table


def independent_filter(spark: SparkSession, root: str) -> DataFrame:
    """Mean-count filtering of the published results at alpha 0.1."""
    res = tb.Tables(spark, root).de_results.select("comparison", "gene", "baseMean", "pvalue")
    return de.independent_filter(res).select("comparison", "gene", "baseMean", "pvalue",
                                             "filter_cutoff", "padj")


def vst_transform(model: Model) -> DataFrame:
    """Blind variance-stabilising transform of a model's counts (column vst).

    The dispersion trend a + e/mean is fitted under the model's design; each
    normalised count q maps to log2((1 + e + 2aq + 2 sqrt(aq(1 + e + aq))) / 4a).
    """
    a, e = model.fit_trend()
    sf = model.spark.createDataFrame([(s, float(v)) for s, v in zip(model.design.samples, model.size_factors)],
                                     "sample_id string, size_factor double")
    q = model.counts.join(F.broadcast(sf), "sample_id").withColumn("q", F.col("count") / F.col("size_factor"))
    aq = F.lit(a) * F.col("q")
    vst = F.log2((F.lit(1.0 + e) + 2 * aq + 2 * F.sqrt(aq * (F.lit(1.0 + e) + aq))) / F.lit(4 * a))
    return q.select("sample_id", "gene", vst.alias("vst"))


def vst_values(spark: SparkSession, root: str, filter_genes: bool = False) -> DataFrame:
    """Blind VST (intercept-only design) of all counts of a data folder."""
    return vst_transform(Model(spark, root, use_donor=False, use_condition=False, filter_genes=filter_genes))


def vst(spark: SparkSession, root: str) -> DataFrame:
    return vst_values(spark, root)
