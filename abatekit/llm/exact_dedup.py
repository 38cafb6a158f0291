"""Exact deduplication of texts that stays even when one text holds a third of all rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abatekit.plans.inputs import materialize
from abatekit.sources.tables import read_table


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256_hex,
                 salts: int = 64) -> DataFrame:
    """Group equal texts and keep the row with the largest ``doc_id`` of each group.

    Copies are combined three times, always on the full text beside its digest: within
    a task, within a salt (one per scan task, so a hot text is spread over many
    reducers), and over the salts. Only ids and digests travel after that. A digest
    that stands for several texts is resolved by comparing those texts themselves.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, digest``.
    A null text counts as empty. Rows that repeat a ``doc_id`` get the same decision.
    Rows without ``doc_id`` count in ``group_size`` and are kept only where no row of
    the group has one. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", "text", digest(F.col("text")).alias("digest"))
    salted = (texts.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "text", "salt")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies")))
    groups = materialize(salted.groupBy("digest", "text")
                         .agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
                         .select("digest", "keep_id", "group_size"))
    shared = groups.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest")
    if shared.isEmpty():
        decided = texts.drop("text").join(groups, "digest")
    else:
        decided = _by_text(texts, groups, shared)
    return decided.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def _by_text(texts: DataFrame, groups: DataFrame, shared: DataFrame) -> DataFrame:
    """Join rows to their group where some digests stand for several texts."""
    alone = groups.join(shared, "digest", "left_anti")
    several = (groups.join(shared, "digest", "left_semi")
               .join(texts.select(F.col("doc_id").alias("keep_id"), "digest", "text").distinct(),
                     ["digest", "keep_id"]))
    plain = texts.drop("text").join(alone, "digest")
    compared = texts.join(several, ["digest", "text"]).drop("text")
    return plain.unionByName(compared)


def deduplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document: the row kept of its equal texts, the group's size and the text's SHA-256."""
    return exact_groups(read_table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")
