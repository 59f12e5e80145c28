"""Negative-binomial differential expression as Spark jobs partitioned by gene.

Counts are packed into one row per gene (its counts in sample order), so each
Python task fits a batch of genes with NumPy; only the design matrix (samples x
coefficients) and a handful of global priors travel with the tasks.  Global
steps between the per-gene passes are Spark aggregates over the gene table:

1. gene-wise dispersions (Cox-Reid adjusted likelihood),
2. the mean-dispersion trend a + e/mean (gamma GLM with identity link, by
   iteratively reweighted aggregates and outlier trimming),
3. MAP dispersions under a log-normal prior around the trend,
4. the final GLM fit, Wald tests for every contrast and Cook's distances,
5. fold-change shrinkage with a Cauchy prior whose scale is fitted per contrast,
6. independent filtering on the mean count and BH adjustment per contrast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqlake.functions import nbglm
from seqlake.functions import stats
from seqlake.functions.partitioning import dense_array, spread_for_python

LOG2 = math.log(2.0)
REFERENCE_LEVEL = "Untreated"
BASELINES = ("Untreated", "M1")
COOKS_MIN_REPLICATES = 3


@dataclass
class Design:
    """Model matrix of ~ donor + condition with treatment coding."""

    samples: list[str]
    donors: list[str]
    conditions: list[str]
    columns: list[str]
    matrix: np.ndarray
    reference: str

    @property
    def n_coef(self) -> int:
        return self.matrix.shape[1]

    def contrast(self, numerator: str, denominator: str) -> np.ndarray:
        """Coefficient weights of log-fold change numerator vs denominator."""
        v = np.zeros(self.n_coef)
        for level, sign in ((numerator, 1.0), (denominator, -1.0)):
            if level != self.reference:
                v[self.columns.index(f"condition_{level}")] += sign
        return v


def build_design(samples: DataFrame, reference: str = REFERENCE_LEVEL, use_donor: bool = True,
                 use_condition: bool = True) -> Design:
    """Design from the (small) sample table: sample order is sample_id order.

    Donor levels are sorted with the first as reference; condition uses
    ``reference`` as its baseline level.
    """
    rows = samples.select("sample_id", "donor", "condition").orderBy("sample_id").collect()
    names = [r["sample_id"] for r in rows]
    donors = sorted({r["donor"] for r in rows})
    conditions = sorted({r["condition"] for r in rows})
    cols = ["intercept"]
    mats = [np.ones((len(rows), 1))]
    if use_donor:
        for d in donors[1:]:
            cols.append(f"donor_{d}")
            mats.append(np.array([[1.0 if r["donor"] == d else 0.0] for r in rows]))
    if use_condition:
        if reference not in conditions:
            raise ValueError(f"reference level {reference} not among conditions")
        for c in [c for c in conditions if c != reference]:
            cols.append(f"condition_{c}")
            mats.append(np.array([[1.0 if r["condition"] == c else 0.0] for r in rows]))
    return Design(names, donors, conditions, cols, np.hstack(mats), reference)


def baseline_contrasts(design: Design, baselines=BASELINES) -> list[tuple[str, np.ndarray]]:
    """Every condition against each baseline: '<condition>_vs_<baseline>'."""
    out = []
    for base in baselines:
        for cond in design.conditions:
            if cond != base:
                out.append((f"{cond}_vs_{base}", design.contrast(cond, base)))
    return out


def pack_counts(counts: DataFrame, design: Design, value_col: str = "count") -> DataFrame:
    """One row per gene: its counts as an array in the design's sample order."""
    spark = counts.sparkSession
    index = spark.createDataFrame([(s, i) for i, s in enumerate(design.samples)], "sample_id string, idx int")
    return (counts.join(F.broadcast(index), "sample_id")
            .groupBy("gene")
            .agg(F.collect_list(F.struct("idx", F.col(value_col).cast("double").alias("v"))).alias("cells"))
            .select("gene", dense_array("cells", len(design.samples)).alias("y")))


# Counts that are fitted at a time: few enough to stay in a core's cache.
BLOCK_CELLS = 1 << 15


def _blocks(batches: Iterator[pd.DataFrame], samples: int) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """A few genes at a time, with their counts (genes x samples)."""
    rows = max(1, BLOCK_CELLS // max(samples, 1))
    for pdf in batches:
        for first in range(0, len(pdf), rows):
            part = pdf.iloc[first:first + rows]
            yield part, np.vstack(part["y"].to_numpy())


GENE_DISP_SCHEMA = T.StructType([
    T.StructField("gene", T.StringType()), T.StructField("baseMean", T.DoubleType()),
    T.StructField("disp_gene", T.DoubleType()), T.StructField("converged", T.BooleanType()),
])


def gene_dispersions(packed: DataFrame, design: Design, size_factors: np.ndarray) -> DataFrame:
    """Gene-wise dispersion and mean of normalised counts per gene."""
    x = design.matrix
    sf = np.asarray(size_factors, dtype=float)
    max_disp = max(10.0, float(len(sf)))

    def run(batches):
        layout = nbglm.Layout(x)
        for pdf, y in _blocks(batches, len(sf)):
            base = (y / sf[None, :]).mean(axis=1)
            alpha, conv = nbglm.gene_dispersion(y, sf, layout, max_disp)
            alpha = np.where(base > 0, alpha, np.nan)
            yield pd.DataFrame({"gene": pdf["gene"], "baseMean": base, "disp_gene": alpha, "converged": conv})

    return spread_for_python(packed, "gene").mapInPandas(run, GENE_DISP_SCHEMA)


def fit_dispersion_trend(disp: DataFrame, min_disp: float = nbglm.MIN_DISP, max_iter: int = 25):
    """Fit disp ~ a + e / mean by a gamma GLM (identity link) with outlier trimming.

    Each iteration is one aggregate over genes: weighted least squares with
    weights 1/fit^2 on the genes whose ratio disp/fit lies in (1e-4, 15).
    Returns (a, e, iterations).
    """
    usable = disp.filter((F.col("disp_gene") >= 100 * min_disp) & (F.col("baseMean") > 0)).select(
        (F.lit(1.0) / F.col("baseMean")).alias("x"), F.col("disp_gene").alias("yv"))
    a, e = 0.1, 1.0
    it = 0
    for it in range(1, max_iter + 1):
        fit = F.lit(a) + F.lit(e) * F.col("x")
        ratio = F.col("yv") / fit
        good = (ratio > 1e-4) & (ratio < 15)
        w = F.when(good, F.lit(1.0) / (fit * fit)).otherwise(0.0)
        s = usable.agg(F.sum(w).alias("sw"), F.sum(w * F.col("x")).alias("swx"),
                       F.sum(w * F.col("x") * F.col("x")).alias("swxx"),
                       F.sum(w * F.col("yv")).alias("swy"),
                       F.sum(w * F.col("x") * F.col("yv")).alias("swxy")).first()
        det = s["sw"] * s["swxx"] - s["swx"] ** 2
        if not det or not math.isfinite(det):
            break
        new_a = (s["swxx"] * s["swy"] - s["swx"] * s["swxy"]) / det
        new_e = (s["sw"] * s["swxy"] - s["swx"] * s["swy"]) / det
        if new_a <= 0 or new_e <= 0:
            new_a, new_e = max(new_a, 1e-8), max(new_e, 1e-8)
        change = math.log(new_a / a) ** 2 + math.log(new_e / e) ** 2
        a, e = new_a, new_e
        if change < 1e-6:
            break
    return a, e, it


def dispersion_prior(disp: DataFrame, a: float, e: float, n_samples: int, n_coef: int,
                     min_disp: float = nbglm.MIN_DISP):
    """Spread of log dispersions around the trend: (var of log residuals by MAD, prior variance)."""
    resid = (disp.filter(F.col("disp_gene") >= 100 * min_disp)
             .select((F.log("disp_gene") - F.log(F.lit(a) + F.lit(e) / F.col("baseMean"))).alias("r")))
    med = resid.agg(F.median("r")).first()[0]
    mad = resid.agg(F.median(F.abs(F.col("r") - F.lit(med)))).first()[0] * 1.4826
    var_log = mad * mad
    df = n_samples - n_coef
    expected = nbglm.trigamma(df / 2.0) if df > 0 else 0.0
    return var_log, max(var_log - expected, 0.25)


FIT_SCHEMA = T.StructType([
    T.StructField("gene", T.StringType()), T.StructField("baseMean", T.DoubleType()),
    T.StructField("disp_gene", T.DoubleType()), T.StructField("disp_trend", T.DoubleType()),
    T.StructField("disp_map", T.DoubleType()), T.StructField("dispersion", T.DoubleType()),
    T.StructField("disp_outlier", T.BooleanType()), T.StructField("converged", T.BooleanType()),
    T.StructField("beta", T.ArrayType(T.DoubleType())), T.StructField("variances", T.ArrayType(T.DoubleType())),
    T.StructField("cov", T.ArrayType(T.DoubleType())),
    T.StructField("max_cooks", T.DoubleType()),
])


def tested_columns(design: Design) -> list[int]:
    """The coefficients that contrasts are made of: those of the conditions."""
    return [i for i, c in enumerate(design.columns) if c.startswith("condition_")]


def fit_genes(packed_disp: DataFrame, design: Design, size_factors: np.ndarray, a: float, e: float,
              var_log: float, prior_var: float) -> DataFrame:
    """MAP dispersion, final GLM fit, coefficient variances and Cook's distances per gene.

    ``packed_disp`` holds gene, y, baseMean and disp_gene.  Coefficients and
    variances are returned on the log2 scale; covariances only between the
    conditions, as no contrast needs those of the donors.
    """
    x = design.matrix
    sf = np.asarray(size_factors, dtype=float)
    max_disp = max(10.0, float(len(sf)))
    n, p = x.shape
    # Cook's distances count only samples in conditions with enough replicates.
    cond_of = {}
    for i, s in enumerate(design.samples):
        cond_of[i] = [c for c in design.columns if c.startswith("condition_") and x[i, design.columns.index(c)] == 1]
    reps = {}
    for i in range(n):
        key = tuple(cond_of[i])
        reps[key] = reps.get(key, 0) + 1
    cooks_mask = np.array([reps[tuple(cond_of[i])] >= COOKS_MIN_REPLICATES for i in range(n)])
    sd_log = math.sqrt(var_log)

    tested = tested_columns(design)

    def run(batches):
        layout = nbglm.Layout(x)
        for pdf, y in _blocks(batches, n):
            base = pdf["baseMean"].to_numpy(float)
            gene_alpha = pdf["disp_gene"].to_numpy(float)
            trend = a + e / np.maximum(base, 1e-12)
            alpha_map = nbglm.map_dispersion(y, sf, layout, trend, prior_var, max_disp)
            outlier = np.log(np.nan_to_num(gene_alpha, nan=nbglm.MIN_DISP)) > np.log(trend) + 2 * sd_log
            alpha = np.clip(np.where(outlier, gene_alpha, alpha_map), nbglm.MIN_DISP, max_disp)
            beta, mu, conv, xtwx = nbglm.fit_glm(y, sf, layout, alpha)
            inv = np.linalg.inv(xtwx)
            ridge = np.eye(p) * nbglm.RIDGE
            half = inv @ (xtwx - ridge)
            variances = np.sum(half * inv, axis=2)
            cov = half[:, tested] @ inv[:, :, tested]
            cooks = nbglm.cooks_distance(y, mu, alpha, layout, xtwx)
            max_cooks = np.where(cooks_mask.any(), np.max(np.where(cooks_mask[None, :], cooks, 0.0), axis=1), 0.0)
            yield pd.DataFrame({
                "gene": pdf["gene"], "baseMean": base, "disp_gene": gene_alpha, "disp_trend": trend,
                "disp_map": alpha_map, "dispersion": alpha, "disp_outlier": outlier, "converged": conv,
                "beta": list(beta / LOG2), "variances": list(variances / (LOG2 * LOG2)),
                "cov": list(cov.reshape(len(pdf), -1) / (LOG2 * LOG2)),
                "max_cooks": max_cooks})

    return spread_for_python(packed_disp, "gene").mapInPandas(run, FIT_SCHEMA)


WALD_SCHEMA = T.StructType([
    T.StructField("comparison", T.StringType()), T.StructField("gene", T.StringType()),
    T.StructField("baseMean", T.DoubleType()), T.StructField("log2FoldChange", T.DoubleType()),
    T.StructField("lfcSE", T.DoubleType()), T.StructField("stat", T.DoubleType()),
    T.StructField("pvalue", T.DoubleType()), T.StructField("cooks_outlier", T.BooleanType()),
])


def wald_tests(fits: DataFrame, design: Design, contrasts, cooks_cutoff: float | None = None) -> DataFrame:
    """Wald test of every contrast for every gene: LFC, SE, statistic, two-sided p.

    Genes whose largest Cook's distance exceeds the cutoff (the 99% quantile
    of F(p, m - p) by default) are flagged; their p-values are set to null.
    """
    names = [c[0] for c in contrasts]
    weights = np.vstack([c[1] for c in contrasts])
    n, p = design.matrix.shape
    tested = tested_columns(design)
    cutoff = cooks_cutoff if cooks_cutoff is not None else (
        nbglm.f_quantile_99(p, n - p) if n > p else float("inf"))

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            beta = np.vstack(pdf["beta"].to_numpy())
            cov = np.vstack(pdf["cov"].to_numpy()).reshape(len(pdf), len(tested), len(tested))
            lfc = beta @ weights.T
            var = np.sum((cov @ weights[:, tested].T) * weights[:, tested].T[None, :, :], axis=1)
            se = np.sqrt(np.maximum(var, 0.0))
            with np.errstate(divide="ignore", invalid="ignore"):
                stat = lfc / se
            pv = stats.normal_two_sided(stat)
            outlier = pdf["max_cooks"].to_numpy(float) > cutoff
            pv = np.where(outlier[:, None], np.nan, pv)
            g = len(pdf)
            yield pd.DataFrame({
                "comparison": np.repeat(np.array(names, dtype=object)[None, :], g, axis=0).ravel(),
                "gene": np.repeat(pdf["gene"].to_numpy(), len(names)),
                "baseMean": np.repeat(pdf["baseMean"].to_numpy(float), len(names)),
                "log2FoldChange": lfc.ravel(), "lfcSE": se.ravel(), "stat": stat.ravel(),
                "pvalue": pv.ravel(), "cooks_outlier": np.repeat(outlier, len(names))})

    return fits.mapInPandas(run, WALD_SCHEMA)


def prior_scales(wald: DataFrame, grid: int = 120) -> DataFrame:
    """Per contrast, the normal prior variance A maximising sum log N(lfc; 0, A + se^2).

    One aggregate over a log-spaced grid of A values; the Cauchy prior scale
    used for shrinkage is sqrt(A).
    """
    values = [float(v) for v in np.exp(np.linspace(math.log(1e-4), math.log(100.0), grid))]
    ok = wald.filter(F.col("lfcSE").isNotNull() & ~F.isnan("lfcSE") & (F.col("lfcSE") > 0)
                     & F.col("log2FoldChange").isNotNull() & ~F.isnan("log2FoldChange"))

    def ll(a: float):
        tot = F.lit(a) + F.col("lfcSE") * F.col("lfcSE")
        return F.sum(-0.5 * F.log(tot) - F.col("log2FoldChange") ** 2 / (2 * tot))

    # One pass: every grid value is its own sum in the same aggregate.
    sums = ok.groupBy("comparison").agg(F.array(*[ll(a) for a in values]).alias("ll"))
    grid_a = F.array(*[F.lit(a) for a in values])
    best = F.expr("array_max(transform(ll, (v, i) -> named_struct('v', v, 'neg_i', -i)))")
    return sums.select("comparison", F.sqrt(F.element_at(grid_a, 1 - best["neg_i"])).alias("prior_scale"))


@F.pandas_udf(T.StructType([T.StructField("lfc", T.DoubleType()), T.StructField("se", T.DoubleType())]))
def cauchy_posterior_mode(lfc: pd.Series, se: pd.Series, scale: pd.Series) -> pd.DataFrame:
    """Posterior mode and curvature-based SD of an LFC with a normal likelihood
    (MLE, SE) and a Cauchy(0, scale) prior.

    The posterior can have two modes, one near the MLE and one near zero; Newton
    steps climb from both ends and the higher mode counts."""
    b = lfc.to_numpy(float)
    s2 = se.to_numpy(float) ** 2
    c2 = scale.to_numpy(float) ** 2

    def climb(x):
        for _ in range(60):
            grad = -(x - b) / s2 - 2 * x / (c2 + x * x)
            hess = -1.0 / s2 - 2 * (c2 - x * x) / (c2 + x * x) ** 2
            step = np.where(hess < 0, grad / hess, -grad * s2)
            # keep between 0 and the MLE, where the modes lie
            x = np.clip(x - step, np.minimum(0, b), np.maximum(0, b))
        return x, -(x - b) ** 2 / (2 * s2) - np.log(c2 + x * x)

    (far, far_height), (near, near_height) = climb(b.copy()), climb(np.zeros_like(b))
    x = np.where(near_height > far_height, near, far)
    hess = -1.0 / s2 - 2 * (c2 - x * x) / (c2 + x * x) ** 2
    sd = np.where(hess < 0, np.sqrt(-1.0 / hess), np.sqrt(s2))
    return pd.DataFrame({"lfc": x, "se": sd})


def shrink_lfc(wald: DataFrame) -> DataFrame:
    """Shrunken LFC and SE per (comparison, gene); p-values stay unshrunken."""
    scales = prior_scales(wald)
    joined = wald.join(F.broadcast(scales), "comparison")
    post = cauchy_posterior_mode(F.col("log2FoldChange"), F.col("lfcSE"), F.col("prior_scale"))
    return (joined.withColumn("post", post)
            .select("comparison", "gene", "baseMean", F.col("log2FoldChange").alias("lfc_mle"),
                    F.col("post.lfc").alias("log2FoldChange"), F.col("post.se").alias("lfcSE"),
                    "pvalue", "cooks_outlier"))


def independent_filter(results: DataFrame, alpha: float = 0.1, n_theta: int = 50,
                       upper_quantile: float = 0.95) -> DataFrame:
    """Pick the mean-count cutoff that maximises BH rejections at ``alpha``.

    Candidate cutoffs are none at all, and quantiles of baseMean from the share
    of zero means up to ``upper_quantile``; genes at or below the chosen cutoff get a null
    padj, the rest are BH-adjusted among themselves.  Returns the input rows
    (non-null pvalue) with filter_cutoff and padj added.
    """
    tested = results.filter(F.col("pvalue").isNotNull() & ~F.isnan("pvalue"))
    lower = tested.agg(F.avg((F.col("baseMean") == 0).cast("double"))).first()[0] or 0.0
    thetas = np.linspace(lower, upper_quantile, n_theta)
    qs = tested.select("gene", "baseMean").distinct().agg(
        F.percentile("baseMean", F.array(*[F.lit(float(t)) for t in thetas]))).first()[0]
    cuts = F.array(*[F.struct(F.lit(i).alias("theta_i"), F.lit(float(q)).alias("cutoff"))
                     for i, q in enumerate([0.0, *(qs or [])])])
    # Rejections per (comparison, cutoff): largest rank i with p_(i) <= alpha i / m.
    cand = tested.select("*", F.explode(cuts).alias("_cut")).select("*", "_cut.*").drop("_cut").filter(
        (F.col("baseMean") > F.col("cutoff")) | ((F.col("theta_i") == 0) & (F.col("cutoff") <= 0)))
    fam = Window.partitionBy("comparison", "theta_i")
    ranked = (cand.withColumn("m", F.count("*").over(fam))
              .withColumn("i", F.row_number().over(fam.orderBy("pvalue", "gene"))))
    rej = (ranked.groupBy("comparison", "theta_i", "cutoff")
           .agg(F.max(F.when(F.col("pvalue") <= alpha * F.col("i") / F.col("m"), F.col("i"))).alias("r"))
           .fillna(0, ["r"]))
    pick = Window.partitionBy("comparison").orderBy(F.desc("r"), "theta_i")
    chosen = (rej.withColumn("k", F.row_number().over(pick)).filter(F.col("k") == 1)
              .select("comparison", F.col("cutoff").alias("filter_cutoff"), F.col("theta_i")))
    with_cut = tested.join(F.broadcast(chosen), "comparison")
    keep = (F.col("baseMean") > F.col("filter_cutoff")) | ((F.col("theta_i") == 0) & (F.col("filter_cutoff") <= 0))
    passed = stats.with_bh(with_cut.filter(keep), ["comparison"], "pvalue", "padj", tie_col="gene")
    dropped = with_cut.filter(~keep).withColumn("padj", F.lit(None).cast("double"))
    return passed.unionByName(dropped).drop("theta_i")
