"""Genomic interval operators on 0-based half-open coordinates.

The overlap join is an equi-join on (chromosome, bin) followed by an exact
overlap test.  Each interval is exploded into the fixed-size bins it touches;
a pair that shares several bins is kept only in the bin that holds the larger
of the two starts, so every overlapping pair appears exactly once without a
distinct.  The smaller side is broadcast when its checked size allows, so the
large side (alignments, sites) is never shuffled by the skewed chromosome key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlake.functions.joins import fits_broadcast
from seqlake.functions.positions import with_position

DEFAULT_BIN = 16_384
UPSTREAM = 300
DOWNSTREAM = 100


def _bins(start, end, bin_size: int):
    first = F.floor(start / bin_size)
    last = F.floor((end - 1) / bin_size)
    return F.sequence(first, F.greatest(first, last))


def overlap_join(left: DataFrame, right: DataFrame, left_span, right_span,
                 bin_size: int = DEFAULT_BIN, extra=None, broadcast_right: bool | None = None,
                 how: str = "inner") -> DataFrame:
    """Pairs of left and right rows whose intervals share at least one base.

    left_span / right_span name each side's (chrom, start, end) columns; all
    column names must differ between the sides.  ``extra`` is an optional
    further join condition.  The right side is broadcast when it fits the
    broadcast bound (checked), otherwise both sides shuffle on (chrom, bin) and
    adaptive execution splits skewed bins.

    With ``how="left"`` no left row is lost, not even one without an interval;
    a row that touches several bins then also comes back once, unmatched, for
    each bin in which it meets nothing.
    """
    lc, ls, le = left_span
    rc, rs, re = right_span
    if how == "left":
        touched = F.when(F.col(le) > F.col(ls), _bins(F.col(ls), F.col(le), bin_size))
        lb = left.withColumn("_lbin", F.explode_outer(touched))
    else:
        lb = left.filter(F.col(le) > F.col(ls)).withColumn("_lbin", F.explode(_bins(F.col(ls), F.col(le), bin_size)))
    rb = right.filter(F.col(re) > F.col(rs)).withColumn("_rbin", F.explode(_bins(F.col(rs), F.col(re), bin_size)))
    if broadcast_right is None:
        broadcast_right = fits_broadcast(right)
    if broadcast_right:
        rb = F.broadcast(rb)
    cond = ((F.col(lc) == F.col(rc)) & (F.col("_lbin") == F.col("_rbin"))
            & (F.col(ls) < F.col(re)) & (F.col(rs) < F.col(le))
            & (F.col("_lbin") == F.floor(F.greatest(F.col(ls), F.col(rs)) / bin_size)))
    if extra is not None:
        cond = cond & extra
    return lb.join(rb, cond, how).drop("_lbin", "_rbin")


def annotate_tss(tss: DataFrame, id_map: DataFrame) -> DataFrame:
    """Coding (NM_) transcript starts with versions stripped, mapped to Entrez."""
    refseq = (id_map.filter((F.col("id_type") == "REFSEQ") & F.col("entrez").isNotNull())
              .select(F.col("id").alias("accession"), "entrez").distinct())
    coding = (tss.filter(F.col("name").contains("NM_"))
              .withColumn("accession", F.substring_index("name", ".", 1)))
    return (coding.join(F.broadcast(refseq) if fits_broadcast(refseq) else refseq, "accession")
            .select("chrom", "start", "end", "entrez", "strand").distinct())


def keep_chroms(regions: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows on chromosomes listed in ``sizes`` (exact name match)."""
    return regions.join(F.broadcast(sizes.select("chrom")), "chrom", "left_semi")


def merge_intervals(regions: DataFrame, keys=("entrez", "strand", "chrom")) -> DataFrame:
    """Merge overlapping or touching intervals within each key group.

    A new island starts where an interval begins after the largest end seen so
    far in its group; islands collapse to (min start, max end) with score 0.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy("start", "end")
    prev_end = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = (regions
               .withColumn("_new", F.when(prev_end.isNull() | (F.col("start") > prev_end), 1).otherwise(0))
               .withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (islands.groupBy(*keys, "_island")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select("chrom", "start", "end", "entrez", F.lit(0).alias("score"), "strand"))


def flank(regions: DataFrame, sizes: DataFrame, upstream: int = UPSTREAM,
          downstream: int = DOWNSTREAM) -> DataFrame:
    """Strand-aware flanks: ``upstream`` bases before the 5' end and
    ``downstream`` after the 3' end, clipped to [0, chromosome size].

    Rows on chromosomes missing from ``sizes`` are dropped.
    """
    plus = F.col("strand") != "-"
    new_start = F.when(plus, F.col("start") - upstream).otherwise(F.col("start") - downstream)
    new_end = F.when(plus, F.col("end") + downstream).otherwise(F.col("end") + upstream)
    cols = [c for c in regions.columns if c not in ("start", "end")]
    return (regions.join(F.broadcast(sizes.select("chrom", "size")), "chrom")
            .withColumn("start", F.greatest(F.lit(0), new_start).cast("bigint"))
            .withColumn("end", F.least(F.col("size"), new_end).cast("bigint"))
            .select(*cols, "start", "end"))


def promoter_regions(tss: DataFrame, id_map: DataFrame, sizes: DataFrame) -> DataFrame:
    """Promoters per gene: coding starts on genome chromosomes, merged per gene,
    strand and chromosome, then flanked (not merged again).

    Returns chrom, start, end, name (entrez), score, strand.
    """
    merged = merge_intervals(keep_chroms(annotate_tss(tss, id_map), sizes))
    flanked = flank(merged, sizes)
    return flanked.select("chrom", "start", "end", F.col("entrez").alias("name"),
                          F.lit(0).alias("score"), "strand")


def with_sort_ordinal(regions: DataFrame) -> DataFrame:
    """Add the 1-based position in (chrom, start, end, name, strand) order."""
    placed = with_position(regions, ["chrom", "start", "end", "name", "strand"], "ordinal")
    return placed.withColumn("ordinal", F.col("ordinal") + 1)
