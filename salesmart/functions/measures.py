"""The reusable sales measures as aggregate ``Column`` expressions.

Each measure works at any grouping: ``df.groupBy(*keys).agg(*measures)`` runs
as a partial aggregate on every partition followed by a final aggregate after
the shuffle, so hot keys are combined map-side.  Money sums stay exact
decimals; ratios are doubles computed from those exact sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator, denominator, fallback=0.0) -> Column:
    """``numerator / denominator`` as a double; ``fallback`` when the denominator is null or 0.

    A null numerator over a valid denominator stays null.
    """
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(fallback).cast("double")).otherwise(n / d)


def total_revenue(c="Revenue") -> Column:
    return F.sum(_col(c))


def total_profit(c="Profit") -> Column:
    return F.sum(_col(c))


def total_units(c="Quantity") -> Column:
    return F.sum(_col(c)).cast("bigint")


def total_orders(c="OrderID") -> Column:
    """Exact number of distinct orders; does not add up across groups."""
    return F.count_distinct(_col(c))


def orders_where(condition: Column, c="OrderID") -> Column:
    """Distinct orders among the lines meeting ``condition``."""
    return F.count_distinct(F.when(condition, _col(c)))


def revenue_where(condition: Column, c="Revenue") -> Column:
    return F.sum(F.when(condition, _col(c)))


def line_count() -> Column:
    return F.count(F.lit(1))


def mean_revenue_per_line(c="Revenue") -> Column:
    """Mean Revenue per line as a double (null when there are no lines)."""
    return F.try_divide(F.sum(_col(c)).cast("double"), F.count(_col(c)).cast("double"))
