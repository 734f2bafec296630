"""Joins whose broadcast side has a checked size.

A side is broadcast only when its row count is known and under the limit;
otherwise the join is left to the planner (sort-merge with a shuffle, which
adaptive execution may still turn into a broadcast from runtime sizes, and
which splits skewed partitions when AQE skew handling is on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast on a row count alone; lookups here are a few short strings wide.
BROADCAST_ROW_LIMIT = 200_000


def lookup_join(
    big: DataFrame, small: DataFrame, on, how: str = "left", small_rows: int | None = None,
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` to a lookup ``small``, broadcasting it only behind a size check."""
    if small_rows is not None and small_rows <= row_limit:
        small = F.broadcast(small)
    return big.join(small, on, how)
