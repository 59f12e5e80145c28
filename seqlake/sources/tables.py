"""Typed loaders for the RNA-seq input tables.

Every loader takes DataFrames (or a table folder) and returns a cleaned,
typed DataFrame; nothing is collected to the driver.  Coordinates leave the
loaders 0-based and half-open.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.functions.joins import maybe_broadcast
from seqlake.functions.partitioning import spread_rows
from seqlake.session import ship_package

BASELINES = ("Untreated", "M1")

# Expected input schemas: a loader refuses a table whose columns or types differ.
INPUT_SCHEMAS = {
    "sample_sheet": {"sample_id": "string", "condition": "string"},
    "read_pairs": {"sample_id": "string", "read_id": "string", "seq1": "string",
                   "qual1": "string", "seq2": "string", "qual2": "string"},
    "alignments": {"sample_id": "string", "read_id": "string", "flag": "int",
                   "chrom": "string", "start": "bigint", "mapq": "int",
                   "cigar": "string", "nh": "int"},
    "features": {"chrom": "string", "source": "string", "type": "string",
                 "start": "bigint", "end": "bigint", "score": "string",
                 "strand": "string", "frame": "string", "attrs": "string"},
    "gene_counts": {"sample_id": "string", "gene": "string", "count": "bigint"},
    "id_map": {"id_type": "string", "id": "string", "entrez": "bigint"},
    "gene_sets": {"source": "string", "set_id": "string", "description": "string",
                  "members": "array<bigint>"},
    "tss": {"chrom": "string", "start": "bigint", "end": "bigint", "name": "string",
            "score": "int", "strand": "string"},
    "chrom_sizes": {"chrom": "string", "size": "bigint"},
    "site_sets": {"set_id": "bigint", "collection": "string", "description": "string",
                  "cell_type": "string", "tissue": "string", "antibody": "string",
                  "treatment": "string", "data_source": "string", "filename": "string"},
    "sites": {"set_id": "bigint", "chrom": "string", "start": "bigint", "end": "bigint"},
    "de_results": {"comparison": "string", "gene": "string", "baseMean": "double",
                   "log2FoldChange": "double", "lfcSE": "double", "pvalue": "double",
                   "padj": "double"},
}


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Raise if ``df`` lacks a column of table ``name`` or types it differently."""
    expected = INPUT_SCHEMAS[name]
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = [f"{col}: expected {typ}, found {actual.get(col, 'nothing')}"
                for col, typ in expected.items() if actual.get(col) != typ]
    if problems:
        raise ValueError(f"table {name} does not match its schema: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet input table from folder ``root`` and check its schema."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    return check_schema(df, name) if name in INPUT_SCHEMAS else df


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        ship_package(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


# --- sample sheet --------------------------------------------------------------------

def load_sample_sheet(sheet: DataFrame) -> DataFrame:
    """Sample sheet with donor, job-safe condition label and baseline flag.

    The donor is the text before the first underscore of the sample id; condition
    labels use '_' where the raw sheet has '-'.
    """
    condition = F.translate("condition", "-", "_")
    return sheet.select(
        "sample_id",
        F.substring_index("sample_id", "_", 1).alias("donor"),
        condition.alias("condition"),
        condition.isin(*BASELINES).alias("baseline"),
    )


# --- gene counts ---------------------------------------------------------------------

def load_gene_counts(counts: DataFrame, sheet: DataFrame) -> DataFrame:
    """Stacked per-sample counts of the sheet's samples, counter rows removed.

    Repeated (sample, gene) rows are copies of one file row and count once.  Rows
    of samples missing from the sheet are dropped by an exact-id semi join.
    """
    genes = counts.filter(~F.col("gene").startswith("__"))
    known = maybe_broadcast(sheet.select("sample_id").distinct())
    return (genes.join(known, "sample_id", "left_semi")
            .dropDuplicates(["sample_id", "gene"])
            .select("sample_id", "gene", F.col("count").cast("bigint").alias("count")))


def sample_count_report(counts: DataFrame, sheet: DataFrame) -> DataFrame:
    """Samples present on only one side: (sample_id, issue).

    issue is 'no_counts' for sheet samples without count rows and 'not_in_sheet'
    for count samples the sheet does not list.
    """
    have = counts.select("sample_id").distinct()
    listed = sheet.select("sample_id").distinct()
    return (listed.join(have, "sample_id", "left_anti").withColumn("issue", F.lit("no_counts"))
            .unionByName(have.join(listed, "sample_id", "left_anti")
                         .withColumn("issue", F.lit("not_in_sheet"))))


# --- annotation -----------------------------------------------------------------------

def gtf_attribute(attrs, key: str):
    """Quoted value of one GTF attribute, tolerant of order and runs of spaces."""
    return F.regexp_extract(attrs, rf'(?:^|;)\s*{key}\s+"([^"]*)"', 1)


def load_features(features: DataFrame) -> DataFrame:
    """Exon rows keyed by gene, 0-based half-open."""
    exons = features.filter(F.col("type") == "exon")
    return exons.select(
        gtf_attribute(F.col("attrs"), "gene_id").alias("gene_id"),
        gtf_attribute(F.col("attrs"), "transcript_id").alias("transcript_id"),
        F.expr("try_cast(nullif(regexp_extract(attrs, '(?:^|;)\\\\s*exon_number\\\\s+\"([^\"]*)\"', 1), '') as int)")
        .alias("exon_number"),
        "chrom",
        (F.col("start") - 1).alias("start"),
        F.col("end").alias("end"),
        "strand",
    )


def load_chrom_sizes(sizes: DataFrame) -> DataFrame:
    """Chromosome lengths, compared by exact name everywhere downstream."""
    return sizes.select("chrom", F.col("size").cast("bigint").alias("size"))


def load_gene_sets(gene_sets: DataFrame) -> DataFrame:
    """Distinct (source, set_id, entrez) membership rows.

    Each set is one row with its member list, so de-duplicating inside the list
    is enough; no shuffle is needed.
    """
    return (gene_sets
            .select("source", "set_id", "description",
                    F.explode(F.array_distinct("members")).alias("entrez"))
            .filter(F.col("entrez").isNotNull()))


# --- alignments -----------------------------------------------------------------------

def cigar_ref_length(cigar):
    """Reference bases covered by a CIGAR: sum of M, D, N, = and X run lengths."""
    lengths = F.regexp_extract_all(cigar, F.lit(r"(\d+)[MDN=X]"), 1)
    return F.aggregate(lengths, F.lit(0).cast("bigint"),
                       lambda acc, x: acc + x.cast("bigint"))


def load_alignments(alignments: DataFrame) -> DataFrame:
    """Typed alignment rows with mate, orientation and 0-based reference span.

    Exact repeated rows count once.  Rows are hash-partitioned by
    (sample_id, read_id) first, so the de-duplication and every later per-pair
    step reuse one shuffle.
    """
    rows = spread_rows(alignments, "sample_id", "read_id").distinct()
    flag = F.col("flag")
    mapped = ((flag.bitwiseAND(4) == 0) & F.col("chrom").isNotNull()
              & F.col("start").isNotNull())
    start0 = F.when(mapped, F.col("start") - 1)
    return rows.select(
        "sample_id", "read_id",
        F.when(flag.bitwiseAND(64) != 0, 1).otherwise(2).alias("mate"),
        mapped.alias("mapped"),
        (flag.bitwiseAND(16) != 0).alias("reverse"),
        (flag.bitwiseAND(256) != 0).alias("secondary"),
        "chrom",
        start0.alias("start0"),
        F.when(mapped, start0 + F.coalesce(cigar_ref_length(F.col("cigar")), F.lit(0)))
        .alias("end0"),
        "mapq", "nh", "cigar",
    )


# --- result tables --------------------------------------------------------------------

def load_de_results(results: DataFrame) -> DataFrame:
    """Stacked per-contrast DE results with both conditions split out.

    Only complete rows are kept (null pvalue or padj dropped), matching the
    result files written by the DE job.
    """
    return (results.filter(F.col("pvalue").isNotNull() & F.col("padj").isNotNull())
            .select("comparison",
                    F.substring_index("comparison", "_vs_", 1).alias("condition1"),
                    F.substring_index("comparison", "_vs_", -1).alias("condition2"),
                    "gene", "baseMean", "log2FoldChange", "lfcSE", "pvalue", "padj"))
