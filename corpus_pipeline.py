"""Turn raw documents into a training mix, stage by stage.

Each stage takes the documents that its predecessor kept and is written before
the next begins, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqlake.llm.common import read_table
from seqlake.llm.decontamination import drop_contaminated
from seqlake.llm.jaccard_join import drop_copies
from seqlake.llm.mixing import mix_documents
from seqlake.llm.quality_rules import keep_good
from seqlake.llm.toxicity import drop_toxic
from seqlake.session import checkpoint_root, stage_dir
from seqlake.sources.sinks import write_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_copies(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def draw_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", keep_quality),
    ("near copies", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("mix", draw_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; stage outputs go to the checkpoint folder."""
    checkpoint_root(spark)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, folder), stage_dir(spark, name.replace(" ", "-")))
    return docs
