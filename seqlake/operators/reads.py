"""Read landing, trimming and quality profiles over the paired-read table.

Reads stay one row per pair; per-mate profiles stack the two mates into a
(sample_id, mate, seq, qual) view.  Position profiles aggregate exploded
(position, quality, base) rows into small histograms with map-side partial
aggregation, so no per-read data crosses a shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqlake.functions import sequence as sq
from seqlake.functions.adapters import adapter_cut_udf
from seqlake.functions.quality import quality_keep_udf, tail_udf

MIN_LENGTH = 20
QUALITY_CUTOFF = 20
VALID_SEQ = r"^[ACGTN]*\z"
VALID_QUAL = r"^[!-~]*\z"
PAIR_COLS = ["sample_id", "read_id", "seq1", "qual1", "seq2", "qual2"]


# --- landing ---------------------------------------------------------------------------

def invalid_reason(reads: DataFrame):
    """Why a raw pair is unusable, or null when it is valid."""
    c = F.col
    return (F.when(c("seq1").isNull() | c("qual1").isNull() | c("seq2").isNull() | c("qual2").isNull(),
                   "missing mate")
            .when((F.length("seq1") != F.length("qual1")) | (F.length("seq2") != F.length("qual2")),
                  "length mismatch")
            .when(~c("seq1").rlike(VALID_SEQ) | ~c("seq2").rlike(VALID_SEQ), "bad base")
            .when(~c("qual1").rlike(VALID_QUAL) | ~c("qual2").rlike(VALID_QUAL), "bad quality"))


def split_valid(reads: DataFrame):
    """(valid pairs, quarantined rows with a reason); repeats of a pair kept once."""
    tagged = reads.select(*PAIR_COLS).withColumn("reason", invalid_reason(reads))
    valid = (tagged.filter(F.col("reason").isNull()).drop("reason")
             .dropDuplicates(["sample_id", "read_id"]))
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantined


def valid_pairs(reads: DataFrame) -> DataFrame:
    return split_valid(reads)[0]


# --- per-mate view ---------------------------------------------------------------------

def mates(reads: DataFrame) -> DataFrame:
    """(sample_id, read_id, mate, seq, qual), one row per non-null mate."""
    both = F.array(
        F.struct(F.lit(1).alias("mate"), F.col("seq1").alias("seq"), F.col("qual1").alias("qual")),
        F.struct(F.lit(2).alias("mate"), F.col("seq2").alias("seq"), F.col("qual2").alias("qual")))
    return (reads.select("sample_id", "read_id", F.inline(both))
            .filter(F.col("seq").isNotNull()))


def read_stats(reads: DataFrame) -> DataFrame:
    """Per (sample, mate): reads, bases, length range, GC share, mean quality, N share."""
    m = mates(reads)
    seq, qual = F.col("seq"), F.col("qual")
    return (m.groupBy("sample_id", "mate")
            .agg(F.count("*").alias("reads"),
                 F.sum(F.length(seq)).cast("bigint").alias("bases"),
                 F.min(F.length(seq)).alias("min_len"),
                 F.max(F.length(seq)).alias("max_len"),
                 F.try_divide(F.sum(sq.count_chars(seq, "GC")), F.sum(sq.count_chars(seq, "ACGT"))).alias("gc"),
                 F.try_divide(F.sum(sq.quality_sum(qual)), F.sum(F.length(qual))).alias("mean_quality"),
                 F.try_divide(F.sum(sq.count_chars(seq, "N")), F.sum(F.length(seq))).alias("n_fraction")))


def position_histogram(reads: DataFrame) -> DataFrame:
    """Counts per (sample_id, mate, position, q, base) over positions with a quality."""
    m = mates(reads)
    zipped = F.arrays_zip(sq.chars(F.col("qual")).alias("qc"), sq.chars(F.col("seq")).alias("b"))
    exploded = m.select("sample_id", "mate", F.posexplode(zipped).alias("pos0", "cell"))
    return (exploded.filter(F.col("cell.qc").isNotNull())
            .select("sample_id", "mate", (F.col("pos0") + 1).cast("int").alias("position"),
                    (F.ascii(F.col("cell.qc")) - sq.PHRED_OFFSET).alias("q"),
                    F.col("cell.b").alias("base"))
            .groupBy("sample_id", "mate", "position", "q", "base").agg(F.count("*").alias("cnt")))


def position_profile(reads: DataFrame) -> DataFrame:
    """Per-position quality summary and base composition for each sample and mate.

    Quantiles are lower nearest-rank values taken from the exact per-position
    quality histogram.
    """
    hist = position_histogram(reads)
    key = ["sample_id", "mate", "position"]
    base_share = {b: F.sum(F.when(F.col("base") == b.upper(), F.col("cnt")).otherwise(0)) for b in "acgtn"}
    summary = hist.groupBy(*key).agg(
        F.sum("cnt").alias("reads"),
        (F.sum(F.col("q") * F.col("cnt")) / F.sum("cnt")).alias("mean_q"),
        *[v.alias(f"_{b}") for b, v in base_share.items()])
    qh = hist.groupBy(*key, "q").agg(F.sum("cnt").alias("cnt"))
    cum = F.sum("cnt").over(Window.partitionBy(*key).orderBy("q")
                            .rowsBetween(Window.unboundedPreceding, 0))
    tot = F.sum("cnt").over(Window.partitionBy(*key))
    qh = qh.withColumn("cum", cum).withColumn("tot", tot)
    quant = qh.groupBy(*key).agg(
        *[F.min(F.when(F.col("cum") >= p * F.col("tot"), F.col("q"))).cast("int").alias(name)
          for name, p in (("q25", 0.25), ("median_q", 0.5), ("q75", 0.75))])
    out = summary.join(quant, key)
    return out.select(*key, "reads", "mean_q", "median_q", "q25", "q75",
                      *[(F.col(f"_{b}") / F.col("reads")).alias(b) for b in "acgtn"])


def tile_quality(reads: DataFrame) -> DataFrame:
    """Mean quality by flow-cell tile and position, and how far it lies from the mean of all tiles.

    Flow cell, lane and tile are the third to fifth part of a read id of seven parts or more; reads with other ids form
    a group without a tile, which is compared with nothing.  Every tile weighs the same, however many reads it has.
    """
    part = F.split("read_id", ":")
    known = F.size(part) >= 7
    tiled = mates(reads).filter("qual is not null").select(
        "sample_id", "mate", *[F.when(known, part[i]).alias(name) for i, name in ((2, "flowcell"), (3, "lane"), (4, "tile"))],
        F.posexplode(sq.chars(F.col("qual"))).alias("pos0", "qc"))
    spot = ["sample_id", "mate", "flowcell", "lane", "tile", "position"]
    means = tiled.withColumn("position", (F.col("pos0") + 1).cast("int")).groupBy(*spot).agg(
        F.count("*").alias("reads"), F.avg(F.ascii("qc") - sq.PHRED_OFFSET).alias("mean_q"))
    named = F.when(F.col("tile").isNotNull(), F.col("mean_q"))
    usual = F.avg(named).over(Window.partitionBy("sample_id", "mate", "position"))
    return means.select(*spot, "reads", "mean_q", (named - usual).alias("deviation"))


def read_distributions(reads: DataFrame) -> DataFrame:
    """Number of reads by length, by mean quality and by GC percentage, for each sample and mate.

    Quality and GC are rounded down.  Reads without quality, or without any of the four bases, count under null.
    """
    seq, qual = F.upper("seq"), F.col("qual")
    gc, bases = sq.count_chars(seq, "GC"), sq.count_chars(seq, "ACGT")
    whole = lambda total, n: F.when(n > 0, F.floor(F.try_divide(total, n)))
    values = {"length": F.length("seq"), "quality": whole(sq.quality_sum(qual), F.length(qual)), "gc": whole(100 * gc, bases)}
    measured = mates(reads).select("sample_id", "mate", F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.cast("int").alias("value")) for name, value in values.items()])))
    return measured.groupBy("sample_id", "mate", "measure", "value").agg(F.count("*").alias("reads"))


def approx_quality_quantiles(reads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-position quality quartiles from a mergeable quantile sketch.

    ``percentile_approx`` with accuracy A keeps the rank error within 1/A of
    the count, far inside a 1% bound.
    """
    m = mates(reads)
    q = m.select("sample_id", "mate",
                 F.posexplode(sq.chars(F.col("qual"))).alias("pos0", "qc"))
    q = q.select("sample_id", "mate", (F.col("pos0") + 1).cast("int").alias("position"),
                 (F.ascii("qc") - sq.PHRED_OFFSET).alias("q"))
    pct = F.percentile_approx("q", [0.25, 0.5, 0.75], accuracy)
    return (q.groupBy("sample_id", "mate", "position")
            .agg(F.count("*").alias("reads"), pct.alias("p"))
            .select("sample_id", "mate", "position", "reads",
                    F.col("p")[0].cast("int").alias("q25"), F.col("p")[1].cast("int").alias("median_q"),
                    F.col("p")[2].cast("int").alias("q75")))


def sequence_counts(reads: DataFrame) -> DataFrame:
    """(sample_id, mate, seq, n): occurrences of each exact sequence."""
    return mates(reads).groupBy("sample_id", "mate", "seq").agg(F.count("*").alias("n"))


def duplication_profile(reads: DataFrame) -> DataFrame:
    """Distinct sequences and reads per duplication level, per sample and mate."""
    return (sequence_counts(reads)
            .groupBy("sample_id", "mate", F.col("n").alias("level"))
            .agg(F.count("*").alias("sequences"), F.sum("n").cast("bigint").alias("reads")))


def overrepresented_sequences(reads: DataFrame, share: float = 0.001) -> DataFrame:
    """Sequences holding more than ``share`` of a sample-mate's reads."""
    counts = sequence_counts(reads)
    totals = counts.groupBy("sample_id", "mate").agg(F.sum("n").alias("total"))
    return (counts.join(F.broadcast(totals), ["sample_id", "mate"])
            .filter(F.col("n") > share * F.col("total"))
            .select("sample_id", "mate", F.col("seq").alias("sequence"),
                    F.col("n").alias("count"), (F.col("n") / F.col("total")).alias("fraction")))


def adapter_content(reads: DataFrame, probe: str = sq.ADAPTER_PROBE) -> DataFrame:
    """Cumulative share of reads whose first probe hit starts at or before each position."""
    m = mates(reads).select("sample_id", "mate", F.length("seq").alias("len"),
                            F.locate(probe, F.col("seq")).alias("p"))
    per = m.groupBy("sample_id", "mate").agg(F.count("*").alias("reads"), F.max("len").alias("max_len"))
    hits = (m.filter(F.col("p") > 0).groupBy("sample_id", "mate", F.col("p").alias("position"))
            .agg(F.count("*").alias("hits")))
    grid = per.select("sample_id", "mate", "reads",
                      F.explode(F.sequence(F.lit(1), F.col("max_len"))).alias("position"))
    cum = F.sum(F.coalesce("hits", F.lit(0))).over(
        Window.partitionBy("sample_id", "mate").orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0))
    return (grid.join(hits, ["sample_id", "mate", "position"], "left")
            .select("sample_id", "mate", F.col("position").cast("int").alias("position"),
                    (cum / F.col("reads")).alias("share")))


def approx_distinct_sequences(reads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sequences per sample and mate."""
    return (mates(reads).groupBy("sample_id", "mate")
            .agg(F.count("*").alias("reads"),
                 F.approx_count_distinct("seq", rsd).cast("bigint").alias("distinct"))
            .withColumn("complexity", F.col("distinct") / F.col("reads")))


def qc_summary(reads: DataFrame, stage: str = "raw", probe: str = sq.ADAPTER_PROBE) -> DataFrame:
    """One row per sample with the headline raw-read quality figures."""
    r = reads
    distinct1 = (r.filter(F.col("seq1").isNotNull()).groupBy("sample_id", "seq1").agg(F.lit(1).alias("_x"))
                 .groupBy("sample_id").agg(F.count("*").alias("distinct1")))
    s1, s2 = F.col("seq1"), F.col("seq2")
    agg = r.groupBy("sample_id").agg(
        F.count("*").alias("pairs"),
        F.count("seq1").alias("n1"),
        F.try_divide(F.sum(sq.count_chars(s1, "GC")), F.sum(sq.count_chars(s1, "ACGT"))).alias("gc1"),
        F.try_divide(F.sum(sq.count_chars(s2, "GC")), F.sum(sq.count_chars(s2, "ACGT"))).alias("gc2"),
        F.try_divide(F.sum(sq.quality_sum(F.col("qual1"))), F.sum(F.length("qual1"))).alias("mean_q1"),
        F.try_divide(F.sum(F.when(s2.isNotNull(), sq.quality_sum(F.col("qual2")))),
                     F.sum(F.when(s2.isNotNull(), F.length("qual2")))).alias("mean_q2"),
        F.try_divide(F.count(F.when(F.locate(probe, s1) > 0, 1)), F.count("seq1")).alias("adapter1"))
    return (agg.join(distinct1, "sample_id", "left")
            .select(F.lit(stage).alias("stage"), "sample_id", "pairs", "gc1", "gc2",
                    (F.lit(1.0) - F.try_divide("distinct1", "n1")).alias("dup1"),
                    "mean_q1", "mean_q2", "adapter1"))


# --- trimming --------------------------------------------------------------------------

def _cut_mates(pairs: DataFrame, first1: Column, keep1: Column, first2: Column, keep2: Column) -> DataFrame:
    """``keep`` bases of each mate's sequence and quality, from base ``first`` on.

    Both mates are looked at in one step, so that it takes one Python worker and not two.
    """
    at = pairs.withColumns({"_first1": first1, "_keep1": keep1, "_first2": first2, "_keep2": keep2})
    return at.select("sample_id", "read_id", *[F.expr(f"substr({text}{mate}, _first{mate}, _keep{mate})").alias(f"{text}{mate}")
                                               for mate in (1, 2) for text in ("seq", "qual")])


def trim_quality(pairs: DataFrame, cutoff: int = QUALITY_CUTOFF, two_colour: bool = False) -> DataFrame:
    """3' quality trim of both mates (two-colour variant treats G as low quality)."""
    keep, first = quality_keep_udf(cutoff, two_colour), F.lit(1)
    return _cut_mates(pairs, first, keep("seq1", "qual1"), first, keep("seq2", "qual2"))


def trim_adapter(pairs: DataFrame, adapter1: str = sq.ADAPTER_R1, adapter2: str = sq.ADAPTER_R2,
                 max_error_rate: float = 0.1, min_overlap: int = 3) -> DataFrame:
    """Cut each mate at its 3' adapter (see adapter_cut_positions)."""
    keep1, keep2 = (adapter_cut_udf(a, max_error_rate, min_overlap) for a in (adapter1, adapter2))
    return _cut_mates(pairs, F.lit(1), keep1("seq1"), F.lit(1), keep2("seq2"))


def trim_poly_a(pairs: DataFrame) -> DataFrame:
    """Remove a poly-A tail from mate 1 and a poly-T head from mate 2."""
    return _cut_mates(pairs, F.lit(1), F.length("seq1") - tail_udf("A")("seq1"),
                      tail_udf("T", at_start=True)("seq2") + 1, F.length("seq2"))


def filter_pairs(pairs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Pairs whose both mates keep at least ``min_length`` bases."""
    return pairs.filter((F.length("seq1") >= min_length) & (F.length("seq2") >= min_length))


def trim_reads(pairs: DataFrame, cutoff: int = QUALITY_CUTOFF, min_length: int = MIN_LENGTH) -> DataFrame:
    """Whole trimming chain in the order the trimmer applies it:
    two-colour trim, quality trim, adapters, poly-A, then the length filter.

    The trimmed pairs pass an observation point that records how many pairs
    and bases left trimming.  It also keeps the optimizer from pushing the
    length filter down through the trimming steps: pushing it would copy each
    step's cut expression into the next one over and over.
    """
    out = trim_quality(pairs, cutoff, two_colour=True)
    out = trim_quality(out, cutoff)
    out = trim_adapter(out)
    out = trim_poly_a(out)
    out = out.observe(f"trimmed_pairs_{uuid.uuid4().hex[:8]}",
                      F.count(F.lit(1)).alias("pairs"),
                      F.sum(F.length("seq1") + F.length("seq2")).alias("bases"))
    return filter_pairs(out, min_length)
