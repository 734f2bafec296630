"""Ranks over more rows than one task should sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def with_rank(df: DataFrame, value: str, by: tuple[str, ...] = (), name: str = "rank") -> DataFrame:
    """Add ``1 + rows of the same ``by`` group with a greater value``; ties share a rank.

    Rows are dealt out in ranges of the value, ranked within their range, and
    shifted by the number of rows in the ranges before.  Equal values always
    share a range.  ``by`` columns must not be null.
    """
    falling = F.col(value).desc()
    ranges = df.repartitionByRange(*by, falling).withColumn("_range", F.spark_partition_id())
    ranges = reliable_checkpoint(ranges)
    counts = ranges.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per range.
    before = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_range")) - F.col("_rows")
    counts = counts.select(*by, "_range", before.alias("_before"))
    within = F.rank().over(Window.partitionBy(*by, "_range").orderBy(falling))
    ranked = ranges.withColumn("_within", within).join(counts, [*by, "_range"])
    return ranked.select(*df.columns, (F.col("_before") + F.col("_within")).cast("int").alias(name))
