"""Count normalisation and expression-level operators.

Expression is kept as a long table (sample_id, gene, value).  Per-gene
statistics are window or group aggregates keyed by gene; per-sample factors are
small tables joined back with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlake.functions.joins import maybe_broadcast

# Sample-name patterns that pick the clustering subset (plain substrings).
CLUSTER_SAMPLE_PATTERNS = ("_TME", "_M1_", "_M2", "_GF", "_ILX", "_HYPO_")


def library_sizes(counts: DataFrame) -> DataFrame:
    """Total count per sample."""
    return counts.groupBy("sample_id").agg(F.sum("count").cast("bigint").alias("total"))


def filter_expressed(counts: DataFrame, min_count: int = 10, min_samples: int = 4) -> DataFrame:
    """Genes with count >= ``min_count`` in at least ``min_samples`` samples."""
    return (counts.groupBy("gene")
            .agg(F.count_if(F.col("count") >= min_count).alias("n_samples"))
            .filter(F.col("n_samples") >= min_samples))


def keep_genes(counts: DataFrame, genes: DataFrame) -> DataFrame:
    """Rows of ``counts`` whose gene is listed in ``genes``."""
    return counts.join(genes.select("gene"), "gene", "left_semi")


def size_factors(counts: DataFrame) -> DataFrame:
    """Median-of-ratios size factor per sample.

    Uses genes with a positive count in every sample present; the reference
    for each gene is its mean log count, and each factor is the exponential of
    the sample's median log ratio (exact median).
    """
    n_samples = counts.agg(F.count_distinct("sample_id")).scalar()
    logs = (counts.filter(F.col("count") > 0)
            .withColumn("lc", F.log(F.col("count").cast("double")))
            .withColumn("n_samples", n_samples))
    per_gene = Window.partitionBy("gene")
    ratios = (logs
              .withColumn("n", F.count("*").over(per_gene))
              .filter(F.col("n") == F.col("n_samples"))
              .withColumn("ratio", F.col("lc") - F.avg("lc").over(per_gene)))
    return (ratios.groupBy("sample_id")
            .agg(F.exp(F.median("ratio")).alias("size_factor")))


def normalize(counts: DataFrame, factors: DataFrame) -> DataFrame:
    """count / size_factor for every (sample_id, gene)."""
    return (counts.join(factors, "sample_id")
            .select("sample_id", "gene", (F.col("count") / F.col("size_factor")).alias("normalized")))


def log_cpm(normalized: DataFrame, prior_count: float = 2.0) -> DataFrame:
    """Log2 counts per million with a library-adjusted prior count.

    For sample s with library L_s (sum of normalised values), the prior is
    p_s = prior_count * L_s / mean(L); the value is
    log2((y + p_s) / (L_s + 2 p_s) * 1e6).
    """
    libs = normalized.groupBy("sample_id").agg(F.sum("normalized").alias("lib"))
    libs = libs.withColumn("prior", F.lit(prior_count) * F.col("lib") / libs.agg(F.avg("lib")).scalar())
    return (normalized.join(libs, "sample_id")
            .select("sample_id", "gene",
                    F.log2((F.col("normalized") + F.col("prior"))
                           / (F.col("lib") + 2 * F.col("prior")) * 1e6).alias("log_cpm")))


def select_samples(sheet: DataFrame, patterns=CLUSTER_SAMPLE_PATTERNS) -> DataFrame:
    """Sheet samples whose id contains any of ``patterns`` (plain substrings)."""
    hit = None
    for pattern in patterns:
        cond = F.col("sample_id").contains(pattern)
        hit = cond if hit is None else hit | cond
    return sheet.filter(hit).select("sample_id", "donor", "condition")


def remove_donor_effect(values: DataFrame, samples: DataFrame, value_col: str = "log_cpm") -> DataFrame:
    """Subtract each donor's mean per gene and add back the donor-balanced mean.

    value = x - mean(gene, donor) + mean over donors of mean(gene, donor).
    One shuffle by gene; both means are windows inside it.
    """
    df = values.join(maybe_broadcast(samples.select("sample_id", "donor")), "sample_id")
    gd = Window.partitionBy("gene", "donor")
    g = Window.partitionBy("gene")
    df = (df.repartition("gene")
          .withColumn("mean_gd", F.avg(value_col).over(gd))
          .withColumn("n_gd", F.count("*").over(gd))
          .withColumn("n_donors", F.size(F.collect_set("donor").over(g)))
          .withColumn("grand", F.sum(F.col("mean_gd") / F.col("n_gd")).over(g) / F.col("n_donors")))
    return df.select("sample_id", "gene",
                     (F.col(value_col) - F.col("mean_gd") + F.col("grand")).alias("value"))


def top_variable_genes(values: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` genes of largest sample variance; rank 1 is the largest.

    Ties break by gene name.  The top-k is a per-partition take-ordered merge,
    not a global sort.
    """
    var = values.groupBy("gene").agg(F.var_samp("value").alias("variance"))
    top = var.filter(F.col("variance").isNotNull()).orderBy(F.desc("variance"), "gene").limit(n)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("variance"), "gene")).cast("int"))


def scale_rows(values: DataFrame, by: str = "variance") -> DataFrame:
    """Centre each gene and divide by its sample variance (or its sd with by='sd').

    Dividing by the variance reproduces the heat-map scaling of the original
    clustering step; a gene without spread gives null.
    """
    g = Window.partitionBy("gene")
    spread = F.var_samp("value").over(g)
    if by == "sd":
        spread = F.sqrt(spread)
    scaled = F.try_divide(F.col("value") - F.avg("value").over(g), F.nullif(spread, F.lit(0.0)))
    return values.select("sample_id", "gene", scaled.alias("scaled"))


def condition_means(values: DataFrame, samples: DataFrame, value_col: str = "log_cpm") -> DataFrame:
    """Mean per (gene, condition) across that condition's samples."""
    return (values.join(maybe_broadcast(samples.select("sample_id", "condition")), "sample_id")
            .groupBy("gene", "condition")
            .agg(F.avg(value_col).alias("mean"), F.count("*").alias("n")))


def gene_profile(normalized: DataFrame, samples: DataFrame, gene: str) -> DataFrame:
    """Box statistics of log2(normalized + 0.5) of one gene per condition.

    Quartiles interpolate linearly between order statistics.
    """
    x = F.log2(F.col("normalized") + 0.5)
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (normalized.filter(F.col("gene") == gene)
            .join(maybe_broadcast(samples.select("sample_id", "condition")), "sample_id")
            .groupBy("condition")
            .agg(F.count("*").alias("n"), F.min(x).alias("min"), q.alias("q"), F.max(x).alias("max"))
            .select("condition", "n", "min", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max"))
