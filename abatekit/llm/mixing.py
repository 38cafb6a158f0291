"""Mixing document sources to target weights, by whole passes over a source and an exact cut."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abatekit.plans.inputs import materialize
from abatekit.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
DOCS_PER_RANGE = 100_000


def _named(source: str) -> Column:
    """Source names for joins and windows, where null is a source like any other."""
    return F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source)))


def source_targets(sizes: DataFrame, weights: DataFrame, repeats: int = 3) -> DataFrame:
    """Words to take from each source, in proportion to its weight.

    The targets add up to the words of all sources. A source gives ``repeats`` times its
    words at most; what it can't give is shared by weight among the others, until none is
    above its limit. ``sizes`` has one row per source (``of, source_size``), ``weights``
    has ``of, weight``; sources without a positive weight give nothing. Both tables
    have one short row per source, which a single task orders.
    """
    weight = F.coalesce("weight", F.lit(0))
    limited = sizes.join(weights.where("weight > 0"), "of", "left").select(
        "of", "source_size", weight.alias("weight"), F.when(weight > 0, repeats * F.col("source_size")).otherwise(0).alias("most"))
    # Sources that reach their limit first come first. The level is what each unit of
    # weight gets once all sources before this one are at their limits.
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy((F.col("weight") == 0), F.try_divide("most", "weight"), "of")
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    level = F.when(F.col("weight") > 0, (total - before) / left)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    share = F.least(F.coalesce(F.col("weight") * F.col("reached"), "most"), "most")
    return (limited.withColumn("level", level).withColumn("reached", F.max(reached).over(everything))
            .select("of", "source_size", share.cast("double").alias("target")))


def mix(docs: DataFrame, weights: DataFrame, repeats: int = 3, seed: int = 17) -> DataFrame:
    """How much of each document goes into a mixture with the given ``weights`` by source.

    Each document gets a random key, a hash of ``seed``, its id and text, so that reruns
    agree. Within a source, documents are put in the order of their keys, range by range,
    and their words are added up along it. A source with a higher target than it has words
    is taken in whole passes first; the last pass ends at the exact word where the target,
    rounded, is reached. The ranges of a source are ordered in separate tasks, however
    large it is.

    ``weights`` has ``source, weight``. Returns one row per document row: ``doc_id,
    source, size`` (words), ``source_size, target`` (of its source) and ``taken`` (words,
    repeats counted). Null and empty texts have no words; a null source is a source like
    any other; an empty table gives no rows; other columns are ignored.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = materialize(docs.select(
        "doc_id", "source", _named("source").alias("of"), key.alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    bits = min(30, max(1, (sized.count() // DOCS_PER_RANGE).bit_length()))
    ranged = sized.withColumn("range", F.shiftright("key", 64 - bits))
    ranges = ranged.groupBy("of", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("of", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    sizes = sized.groupBy("of").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights.select(_named("source").alias("of"), "weight"), repeats)
    budget = targets.withColumn("budget", F.round("target").cast("long"))
    cuts = starts.join(budget, "of").withColumn("passes", F.expr("if(source_size > 0, budget div source_size, 0)")).withColumn(
        "rest", F.col("budget") - F.col("passes") * F.col("source_size"))
    along = Window.partitionBy("of", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce("within", F.lit(0))
    partly = F.greatest(F.lit(0), F.least("size", F.col("rest") - before))
    return (ranged.withColumn("within", F.sum("size").over(along)).join(cuts, ["of", "range"])
            .select("doc_id", "source", "size", "source_size", "target", (F.col("passes") * F.col("size") + partly).alias("taken")))


def mixed_texts(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """The documents of a mixture, one row for each pass: ``doc_id, source, pass, text``.

    ``mixture`` comes from ``mix``. A document on the edge of a target is cut after the
    last word taken. Documents of which nothing is taken are left out. Ids must be unique.
    """
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    part = F.least("size", F.col("taken") - F.col("pass") * F.col("size")).cast("int")
    whole = F.col("taken") - F.col("pass") * F.col("size") >= F.col("size")
    taken = mixture.where("taken > 0").select(F.col("doc_id").alias("taken_id"), "size", "taken")
    return (docs.join(taken, docs["doc_id"] == taken["taken_id"])
            .select("doc_id", "source", "text", "size", "taken",
                    F.explode(F.expr("sequence(0, int((taken - 1) div size))")).alias("pass"))
            .select("doc_id", "source", "pass", F.when(whole, F.col("text"))
                    .otherwise(F.array_join(F.slice(words, F.lit(1), part), "")).alias("text")))


def rotating_weights(docs: DataFrame, highest: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``highest`` and again from 1 for the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().select(
        "source", (F.pmod(F.row_number().over(order) - 1, F.lit(highest)) + 1).alias("weight"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """A mixture of all documents in which sources weigh 1, 2 and 3 in turn."""
    docs = read_table(spark, root, "documents")
    return mix(docs, rotating_weights(docs)).select("doc_id", "size", "source_size", "target", "taken", "source")
