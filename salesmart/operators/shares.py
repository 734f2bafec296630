"""Shares of a total and competition ranks over aggregated rows.

Both work on rows that are already aggregated (one row per store, category,
month...), never on order lines, so a window over them holds at most one row
per group of a dimension-sized grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import safe_divide


def with_share(df: DataFrame, value: str, share_name: str, by: list[str] | tuple = ()) -> DataFrame:
    """Add ``share_name = value / sum(value)`` within groups of ``by`` (0 when the total is 0).

    The total is a window sum over the aggregated rows, so the aggregate is
    computed once; with no ``by`` the window holds one row per group.
    """
    total = F.sum(value).over(Window.partitionBy(*by))
    return df.withColumn(share_name, safe_divide(F.col(value), total))


def competition_rank(value: str, by: list[str] | tuple = (), descending: bool = True) -> Column:
    """``1 + number of rows (in the same ``by`` group) with a strictly better value``.

    Meant for aggregated rows; with no ``by`` the window sees one row per group
    of the aggregate (stores, products, weekdays), not the underlying lines.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    return F.rank().over(Window.partitionBy(*by).orderBy(order)).cast("int")
