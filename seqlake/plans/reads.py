"""Read landing, quality-profile and trimming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.operators import reads as rd
from seqlake.session import stage_dir
from seqlake.sources import tables as tb
from seqlake.sources.sinks import write_parquet


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return tb.Tables(spark, root).read_pairs


def land_pairs(raw: DataFrame, out_dir: str) -> DataFrame:
    """Validate raw pairs and land them per sample, quarantining broken rows.

    The schema is checked on read.  Valid pairs are written partitioned by
    sample with dynamic partition overwrite, so a rerun or a resumed run
    replaces whole sample partitions instead of appending: no duplicates and
    no losses.  Broken rows go to a quarantine table with their reason.
    """
    tb.check_schema(raw, "read_pairs")
    valid, quarantined = rd.split_valid(raw)
    spark = raw.sparkSession
    valid_path = os.path.join(out_dir, "pairs")
    (valid.hint("rebalance", "sample_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("sample_id")
     .parquet(valid_path))
    (quarantined.hint("rebalance", "sample_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("sample_id")
     .parquet(os.path.join(out_dir, "quarantine")))
    return spark.read.parquet(valid_path).select(*rd.PAIR_COLS)


def land_read_pairs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return land_pairs(_raw(spark, root), out_dir or stage_dir(spark, "land_read_pairs"))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return rd.valid_pairs(_raw(spark, root))


def trim_quality(spark: SparkSession, root: str) -> DataFrame:
    return rd.trim_quality(_valid(spark, root))


def trim_two_colour(spark: SparkSession, root: str) -> DataFrame:
    return rd.trim_quality(_valid(spark, root), two_colour=True)


def trim_adapter(spark: SparkSession, root: str) -> DataFrame:
    return rd.trim_adapter(_valid(spark, root))


def trim_poly_a(spark: SparkSession, root: str) -> DataFrame:
    return rd.trim_poly_a(_valid(spark, root))


def filter_pairs(spark: SparkSession, root: str) -> DataFrame:
    return (rd.filter_pairs(_valid(spark, root))
            .select("sample_id", "read_id", F.length("seq1").alias("len1"), F.length("seq2").alias("len2")))


def trim_reads(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole trimming job; writes trimmed pairs partitioned by sample."""
    out_dir = out_dir or stage_dir(spark, "trim_reads")
    trimmed = rd.trim_reads(_valid(spark, root))
    return write_parquet(trimmed, os.path.join(out_dir, "trimmed"), partition_by=["sample_id"]).select(
        *rd.PAIR_COLS)


def read_stats(spark: SparkSession, root: str) -> DataFrame:
    return rd.read_stats(_raw(spark, root))


def position_profile(spark: SparkSession, root: str) -> DataFrame:
    return rd.position_profile(_raw(spark, root))


def tile_quality(spark: SparkSession, root: str) -> DataFrame:
    return rd.tile_quality(tb.Tables(spark, root).read_pairs)


def read_distributions(spark: SparkSession, root: str) -> DataFrame:
    return rd.read_distributions(tb.Tables(spark, root).read_pairs)


def approx_quality_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return rd.approx_quality_quantiles(_raw(spark, root))


def duplication_profile(spark: SparkSession, root: str) -> DataFrame:
    return rd.duplication_profile(_raw(spark, root))


def overrepresented_sequences(spark: SparkSession, root: str) -> DataFrame:
    return rd.overrepresented_sequences(_raw(spark, root))


def adapter_content(spark: SparkSession, root: str) -> DataFrame:
    return rd.adapter_content(_raw(spark, root))


def approx_distinct_sequences(spark: SparkSession, root: str) -> DataFrame:
    return rd.approx_distinct_sequences(_raw(spark, root))


def qc_summary(spark: SparkSession, root: str) -> DataFrame:
    return rd.qc_summary(_raw(spark, root))


# Reference SQL (DuckDB dialect) over the raw read table.
_MATES = """
mates AS (
  SELECT sample_id, read_id, 1 AS mate, seq1 AS seq, qual1 AS qual FROM read_pairs WHERE seq1 IS NOT NULL
  UNION ALL
  SELECT sample_id, read_id, 2 AS mate, seq2 AS seq, qual2 AS qual FROM read_pairs WHERE seq2 IS NOT NULL)
"""

VALID_PAIRS_SQL = """
SELECT DISTINCT sample_id, read_id, seq1, qual1, seq2, qual2 FROM read_pairs
WHERE seq1 IS NOT NULL AND qual1 IS NOT NULL AND seq2 IS NOT NULL AND qual2 IS NOT NULL
  AND length(seq1) = length(qual1) AND length(seq2) = length(qual2)
  AND regexp_full_match(seq1, '[ACGTN]*') AND regexp_full_match(seq2, '[ACGTN]*')
  AND regexp_full_match(qual1, '[!-~]*') AND regexp_full_match(qual2, '[!-~]*')
"""

LONG_ENOUGH_PAIRS_SQL = "SELECT sample_id, read_id, length(seq1) AS len1, length(seq2) AS len2 FROM (" + \
    VALID_PAIRS_SQL + ") WHERE length(seq1) >= 20 AND length(seq2) >= 20"

READ_STATS_SQL = "WITH" + _MATES + """
SELECT sample_id, mate, count(*) AS reads, sum(length(seq)) AS bases,
       min(length(seq)) AS min_len, max(length(seq)) AS max_len,
       sum(length(seq) - length(regexp_replace(seq, '[GC]', '', 'g')))
         / sum(length(seq) - length(regexp_replace(seq, '[ACGT]', '', 'g'))) AS gc,
       sum(list_sum(list_transform(string_split(qual, ''), lambda c: ascii(c) - 33))) / sum(length(qual))
           AS mean_quality,
       sum(length(seq) - length(replace(seq, 'N', ''))) / sum(length(seq)) AS n_fraction
FROM mates GROUP BY 1, 2
"""

TILE_QUALITY_SQL = "WITH" + _MATES + """,
spots AS (SELECT sample_id, mate, string_split(read_id, ':') AS part, qual, unnest(range(1, length(qual) + 1)) AS position
          FROM mates WHERE qual IS NOT NULL),
tiles AS (SELECT sample_id, mate, CASE WHEN len(part) >= 7 THEN part[3] END AS flowcell,
                 CASE WHEN len(part) >= 7 THEN part[4] END AS lane, CASE WHEN len(part) >= 7 THEN part[5] END AS tile,
                 position, count(*) AS reads, avg(ascii(substr(qual, position, 1)) - 33) AS mean_q
          FROM spots GROUP BY ALL)
SELECT *, CASE WHEN tile IS NOT NULL THEN mean_q - avg(mean_q) FILTER (tile IS NOT NULL)
                                                   OVER (PARTITION BY sample_id, mate, position) END AS deviation
FROM tiles
"""
READ_DISTRIBUTIONS_SQL = "WITH" + _MATES + """,
sums AS (SELECT sample_id, mate, seq, qual, list_sum([ascii(c) - 33 for c in string_split(qual, '')]) AS q,
                length(regexp_replace(seq, '[^GCgc]', '', 'g')) AS gc, length(regexp_replace(seq, '[^ACGTacgt]', '', 'g')) AS n
         FROM mates),
found AS (SELECT sample_id, mate, 'length' AS measure, length(seq) AS value FROM sums
          UNION ALL SELECT sample_id, mate, 'quality', CASE WHEN length(qual) > 0 THEN q::BIGINT // length(qual) END FROM sums
          UNION ALL SELECT sample_id, mate, 'gc', CASE WHEN n > 0 THEN 100 * gc // n END FROM sums)
SELECT *, count(*) AS reads FROM found GROUP BY ALL
"""
DUPLICATION_LEVELS_SQL = "WITH" + _MATES + """,
counts AS (SELECT sample_id, mate, seq, count(*) AS n FROM mates GROUP BY 1, 2, 3)
SELECT sample_id, mate, n AS level, count(*) AS sequences, sum(n) AS reads FROM counts GROUP BY 1, 2, 3
"""

OVERREPRESENTED_SQL = "WITH" + _MATES + """,
counts AS (SELECT sample_id, mate, seq, count(*) AS n FROM mates GROUP BY 1, 2, 3),
totals AS (SELECT sample_id, mate, sum(n) AS total FROM counts GROUP BY 1, 2)
SELECT c.sample_id, c.mate, c.seq AS sequence, c.n AS count, c.n / t.total AS fraction
FROM counts c JOIN totals t USING (sample_id, mate) WHERE c.n > 0.001 * t.total
"""

ADAPTER_SHARE_SQL = "WITH" + _MATES + """,
p AS (SELECT sample_id, mate, length(seq) AS len, instr(seq, 'AGATCGGAAGAG') AS p FROM mates),
tot AS (SELECT sample_id, mate, count(*) AS reads, max(len) AS max_len FROM p GROUP BY 1, 2),
grid AS (SELECT sample_id, mate, reads, unnest(range(1, max_len + 1)) AS position FROM tot),
hits AS (SELECT sample_id, mate, p AS position, count(*) AS h FROM p WHERE p > 0 GROUP BY 1, 2, 3)
SELECT g.sample_id, g.mate, g.position,
       sum(coalesce(h.h, 0)) OVER (PARTITION BY g.sample_id, g.mate ORDER BY g.position) / g.reads AS share
FROM grid g LEFT JOIN hits h USING (sample_id, mate, position)
"""

RAW_QC_SUMMARY_SQL = """
SELECT 'raw' AS stage, sample_id, count(*) AS pairs,
       sum(length(seq1) - length(regexp_replace(seq1, '[GC]', '', 'g')))
         / sum(length(seq1) - length(regexp_replace(seq1, '[ACGT]', '', 'g'))) AS gc1,
       sum(length(seq2) - length(regexp_replace(seq2, '[GC]', '', 'g')))
         / sum(length(seq2) - length(regexp_replace(seq2, '[ACGT]', '', 'g'))) AS gc2,
       1 - count(DISTINCT seq1) / count(seq1) AS dup1,
       sum(list_sum(list_transform(string_split(qual1, ''), lambda c: ascii(c) - 33))) / sum(length(qual1))
           AS mean_q1,
       sum(CASE WHEN seq2 IS NOT NULL THEN list_sum(list_transform(string_split(qual2, ''), lambda c: ascii(c) - 33)) END)
         / sum(CASE WHEN seq2 IS NOT NULL THEN length(qual2) END) AS mean_q2,
       count(*) FILTER (WHERE contains(seq1, 'AGATCGGAAGAG')) / count(seq1) AS adapter1
FROM read_pairs GROUP BY sample_id
"""
