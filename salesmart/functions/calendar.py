"""Calendar parts of a date, computed from the date itself (never from stale till cells)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(d) -> Column:
    """English three-letter month abbreviation, Jan..Dec."""
    return F.date_format(_col(d), "MMM")


def day_name(d) -> Column:
    """Full English weekday name, Monday..Sunday."""
    return F.date_format(_col(d), "EEEE")


def is_weekend(d) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(_col(d)) >= 5


def calendar_columns(d="OrderDate") -> list[Column]:
    """Year, Quarter, Month (abbreviation), Day and DayName of a date column."""
    c = _col(d)
    return [
        F.year(c).alias("Year"),
        F.quarter(c).alias("Quarter"),
        month_name(c).alias("Month"),
        F.dayofmonth(c).alias("Day"),
        day_name(c).alias("DayName"),
    ]
