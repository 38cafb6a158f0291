"""Connected components of a link table, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abatekit.plans.inputs import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for each node that has a link.

    ``links`` has two columns of node ids, in any direction. Alternating star steps:
    every node hands its smallest neighbour to its larger neighbours, then to its
    smaller ones, until all nodes of a component hang off its smallest node. Minima are
    combined before each shuffle, and joins on a hub can be split. Each step is written
    to the shared folder, so a lost executor costs one step. Returns ``node, root``.
    """
    a, b = links.columns
    edges = materialize(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    before = _mark(edges)
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        after = _mark(edges)
        if after == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
        before = after


def _mark(edges: DataFrame) -> tuple:
    """Count and order-free checksum of a set of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")),
                           F.sum(F.shiftright(F.xxhash64("lo", "hi"), 20))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(least, "u").where("v > u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = (edges.join(least, "hi").where("lo != m")
             .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return moved.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()
