"""Join helpers: broadcast only behind a checked size bound.

Two kinds of check are used.  Tables read straight from input files (sample
sheets, annotation, site sets) are counted with a bounded ``limit().count()``
before a broadcast hint, which costs one small scan.  Tables derived inside a
plan (per-sample factors, per-set totals) are left to adaptive execution,
which measures each finished shuffle stage and turns the join into a
broadcast only when the measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``; counting them up front
would run their whole upstream plan twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (rows) that operators broadcast on their own.  Sample sheets,
# contrast tables, chromosome sizes and annotation tables stay far below it at
# any data volume; a larger side falls back to a shuffled join.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast for ``df`` if its row count is within the bound.

    Beyond the bound the frame is returned unchanged and the planner chooses a
    shuffled join (with adaptive skew splitting).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
