"""Co-occurrence counts and level-wise frequent itemsets over baskets.

Input is a table of distinct (basket, item) pairs.  Work per basket is bounded
by the number of *distinct* items in it (at most the size of the menu), never
by its number of lines: a basket that repeats one product a million times
still contributes a single (basket, item) row.  Counts are combined map-side
before any shuffle, so only one partial count per itemset and task moves.

The itemset search is Apriori, level by level.  Baskets of the same items count
as one row with their number.  Each occurrence of a frequent (k-1)-set carries the
larger items of its basket, so it is extended without a join, counted, and only
the frequent k-sets are kept for the next level.  Each level is written to the
checkpoint folder so the loop's lineage stays short.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def pair_counts(items: DataFrame, basket: str, item: str, a_name: str, b_name: str) -> DataFrame:
    """Every unordered pair of different items sharing a basket, with orders, support and lift.

    ``orders`` is the number of baskets holding both; support = orders / N and
    lift = support / (support_a * support_b), where N is the number of baskets.
    """
    left = items.select(F.col(basket).alias("_b"), F.col(item).alias(a_name))
    right = items.select(F.col(basket).alias("_b"), F.col(item).alias(b_name))
    pairs = (
        left.join(right, "_b")
        .where(F.col(a_name) < F.col(b_name))
        .groupBy(a_name, b_name)
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    singles = items.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
    n_baskets = items.agg(F.count_distinct(basket).cast("double").alias("_N")).select("*", F.lit(1).alias("_one"))
    sa = singles.select(F.col(item).alias(a_name), F.col("_n").alias("_na"))
    sb = singles.select(F.col(item).alias(b_name), F.col("_n").alias("_nb"))
    support = F.col("orders") / F.col("_N")
    lift = support / ((F.col("_na") / F.col("_N")) * (F.col("_nb") / F.col("_N")))
    return (
        pairs.join(sa, a_name)
        .join(sb, b_name)
        .select("*", F.lit(1).alias("_one"))
        .join(F.broadcast(n_baskets), "_one")
        .select(a_name, b_name, F.col("orders").cast("bigint").alias("orders"), support.alias("support"), lift.alias("lift"))
    )


def frequent_itemsets(items: DataFrame, basket: str, item: str, min_support: float) -> DataFrame:
    """All item sets contained in at least ``min_support`` of baskets: items, size, orders, support."""
    grouped = items.groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("rest"))
    baskets = reliable_checkpoint(grouped.groupBy("rest").agg(F.count(F.lit(1)).alias("n")))
    n_baskets = baskets.agg(F.sum("n")).first()[0] or 0
    if n_baskets == 0:
        spark = items.sparkSession
        return spark.createDataFrame([], "items array<string>, size int, orders bigint, support double")
    min_count = max(1, math.ceil(min_support * n_baskets - 1e-9))

    # One row: an item of ``min_support`` of the baskets has few others like it.
    singles = baskets.select(F.explode("rest").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))
    frequent = singles.where(F.col("n") >= min_count).agg(F.collect_set("item").alias("frequent"))
    kept = baskets.crossJoin(F.broadcast(frequent)).select(F.array_intersect("rest", "frequent").alias("rest"), "n")
    occurrences = kept.groupBy("rest").agg(F.sum("n").alias("n")).select(F.expr("slice(rest, 1, 0)").alias("items"), "rest", "n")
    levels = []
    while True:
        extended = occurrences.select("items", "rest", "n", F.posexplode("rest").alias("at", "next")).select(
            F.array_append("items", F.col("next")).alias("items"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "n",
        )
        extended = reliable_checkpoint(extended.groupBy("items", "rest").agg(F.sum("n").alias("n")))
        counted = reliable_checkpoint(extended.groupBy("items").agg(F.sum("n").alias("orders")).where(F.col("orders") >= min_count))
        if counted.isEmpty():
            break
        levels.append(counted)
        occurrences = extended.join(counted.select("items"), "items", "left_semi")

    out = reduce(DataFrame.unionByName, levels, counted)
    return out.select(
        "items",
        F.size("items").cast("int").alias("size"),
        F.col("orders").cast("bigint").alias("orders"),
        (F.col("orders") / F.lit(float(n_baskets))).alias("support"),
    )
