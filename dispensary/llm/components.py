"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.operators.common import reuse


def unsettled(edges: DataFrame) -> bool:
    """Whether an id still has several smaller neighbours, or one that has a smaller neighbour itself."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        edges.select(F.col("v").alias("id"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    counted = ends.groupBy("id").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return not counted.where("smaller + larger > 1 AND smaller > 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``(id, component)``.

    ``links`` has two BIGINT columns ``a`` and ``b``; direction, repeats and
    self-links do not matter. An id without a link to another id has no row.

    Large-star and small-star steps alternate until every id is linked to the
    smallest of its component alone. Each step hooks every neighbour to the
    smallest one, found with a pre-aggregated minimum, so a hub with very many
    neighbours never gathers them in one place. Rounds grow with the logarithm
    of the number of ids; links that are stars already need none.
    """
    edges = reuse(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while unsettled(edges):
        # large star: neighbours above u move to u's smallest neighbour
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # small star: u and its smaller neighbours move to the smallest of them
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u")
        edges = reuse(moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .unionByName(least.select("u", F.col("m").alias("v"))).where("u != v").distinct())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))


def with_component(rows: DataFrame, key: str, links: DataFrame, name: str = "component_id") -> DataFrame:
    """Each row with the component of its ``key``: the key itself where nothing is linked to it."""
    found = connected_components(links).withColumnRenamed("id", key)
    return rows.join(found, key, "left").withColumn(name, F.coalesce("component", key)).drop("component")
