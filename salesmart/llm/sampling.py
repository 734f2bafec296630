"""Bounded samples of labelled texts to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(labelled: DataFrame, rows: int, longest: int) -> list[tuple[str, object]]:
    """At most ``rows`` different texts with their label, in equal parts from all labels where these suffice.

    ``labelled`` has the columns text and label.  Texts without a label, empty ones and those
    over ``longest`` characters are left out.  Rows are chosen by a hash of their text; tasks send
    hashes only, and then the chosen texts, so at most ``rows`` texts reach the driver.
    """
    fit = labelled.where(F.col("label").isNotNull() & F.length("text").between(1, longest)).withColumn("hash", F.xxhash64("text"))
    # Spark keeps the first rows of each label within every task before it shuffles them.
    turn = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    firsts = fit.select("label", "hash").distinct().withColumn("turn", turn).where(F.col("turn") <= rows)
    chosen = [row["hash"] for row in firsts.orderBy("turn", "label").limit(rows).select("hash").collect()]
    texts = fit.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min(F.struct("label", "text")).alias("first"))
    return [(row["text"], row["label"]) for row in texts.orderBy("hash").select("first.text", "first.label").collect()]
