"""Connected components of an edge table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

_LINKS = "u long, v long"


def _checked(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = stored(edges, "links")
    sums = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return edges, tuple(sums)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (columns u, v) to the smallest node it is connected with.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours to its smallest one, then its smaller neighbours too.  The number
    of steps grows with the logarithm of the longest chain.  A hub costs one row
    per neighbour: minima are aggregated, never collected.
    """
    links = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    links, seen = _checked(links.distinct())
    while seen[0]:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # A node that is its own minimum keeps its neighbours; all edges now point to a smaller node.
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links, now = _checked(small.union(least.select("u", F.col("m").alias("v"))).distinct())
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def smallest_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Map each ``key`` of ``members`` (key, id) to the smallest id of any key it is connected with.

    ``links`` (u, v) join keys.  Returns (key, component_id), one row per key.
    """
    firsts = members.groupBy("key").agg(F.min("id").alias("first"))
    classes = connected_components(links).toDF("key", "class")
    labelled = firsts.join(classes, "key", "left").select("key", "first", F.coalesce("class", "key").alias("class"))
    smallest = labelled.groupBy("class").agg(F.min("first").alias("component_id"))
    return labelled.join(smallest, "class").select("key", "component_id")
