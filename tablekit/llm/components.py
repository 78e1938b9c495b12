"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` holds pairs of ids in columns ``a`` and ``b``, in any order and
    with repeats; loops and pairs with a null are ignored. Returns ``node`` and
    ``component``, the smallest id reachable from it. An empty link table gives
    an empty result.

    Large-star and small-star steps alternate: each node hands its larger, then
    its smaller neighbours to the smallest one, until every component is a star.
    That takes a number of steps logarithmic in the component size. Only minima
    are gathered per node, so a node with very many links stays splittable.
    """
    edges = _distinct(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                      .where("a IS NOT NULL AND b IS NOT NULL"))
    edges = saved(edges, "links")
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")))
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(_distinct(smaller.unionByName(lowest.withColumnRenamed("m", "v"))), "links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(edges.select(F.col("v").alias("node"),
                                            F.col("v").alias("component")).distinct())


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("u != v").distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
