"""Turn a document corpus into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and its result is written as
Parquet before the next one reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from abatekit.llm import decontamination, line_dedup, packing, simhash, toxicity
from abatekit.plans.inputs import materialize
from abatekit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that a classifier trained on ``labels`` calls toxic."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read_table(spark, root, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines out of the texts that repeat an earlier line of the corpus."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that hold an item of ``benchmark``."""
    return decontamination.without_leaks(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents`` in the folder ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
