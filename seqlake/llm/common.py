"""What the text operators share: reading tables and running Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from seqlake.session import ship_package

# Bytes of text that an operator works on at a time.  Python strings of words take over ten times as much memory.
BATCH_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut_by_bytes(batch: pa.RecordBatch, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``size`` bytes together; a longer text is a slice of its own."""
    held = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            held += np.asarray(pc.fill_null(pc.binary_length(column), 0))
    total, first = np.cumsum(held), 0
    while first < batch.num_rows:
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + size, side="right")))
        yield batch.slice(first, last - first)
        first = last


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``work`` to Arrow batches of ``df`` of bounded text size; None or no rows give nothing."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in cut_by_bytes(whole):
                if (out := work(batch)) is not None:
                    yield out

    return df.mapInArrow(run, schema)


def filter_rows(df: DataFrame, column: str, keep: Callable[[list], list[bool]]) -> DataFrame:
    """The rows of ``df`` for whose values of ``column`` ``keep`` says True, all columns unchanged."""
    place = df.columns.index(column)
    return map_batches(df, lambda b: b.filter(pa.array(keep(b.column(place).to_pylist()), pa.bool_())), df.schema)
