"""The star with lasting keys: new members, replaced files, stops and restarts."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import cleaning, stable_star
from salesmart.sources.tables import read_sources

FIRST, SECOND, THIRD = (datetime.date(2024, month, 1) for month in (1, 4, 7))


def day(n):
    return datetime.datetime(2024, 2, n, 23)


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="salesmart-test-star-")


def members(spark, root):
    return {r["key"]: (r["member"], r["first_known"], r["lines"]) for r in stable_star.member_lines(spark, root).collect()}


def test_quarterly_runs_equal_cleaning_from_scratch(spark, tiny_dir, root):
    got = {(r["dimension"], *r["member"]): (r["key"], r["first_known"]) for r in jobs.stable_star_update(spark, tiny_dir, root).collect()}
    src = read_sources(spark, tiny_dir, with_regions=False)
    quarters = [r[0] for r in src.deliveries.select(F.trunc("received_at", "quarter")).distinct().orderBy(F.col("trunc(received_at, quarter)")).collect()]
    want = {}
    for quarter in quarters:
        so_far = src.deliveries.where(F.trunc("received_at", "quarter") <= F.lit(quarter))
        known = cleaning.clean_sales(so_far, src.order_lines).select("Store", "City", "Product", "Category", "Size").distinct().collect()
        for dimension, columns, pattern in (("store", slice(0, 2), "STR_%03d"), ("product", slice(2, 5), "PRD_%04d")):
            for member in sorted({(dimension, *row[columns]) for row in known} - set(want)):
                want[member] = (pattern % (1 + sum(m[0] == dimension for m in want)), quarter)
    assert got == want
    star, clean = stable_star.read_star(spark, root), jobs.clean_sales(spark, tiny_dir)
    assert star["FactSales"].count() == clean.count()
    assert star["FactSales"].where("StoreID IS NULL OR ProductID IS NULL").isEmpty()
