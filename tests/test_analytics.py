"""Approximate and learned answers checked against exact answers over the generated tables."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import analytics


@pytest.fixture(scope="module")
def fact(spark, small_dir):
    return jobs.fact_sales(spark, small_dir).cache()


def test_approx_orders_within_five_percent(fact):
    approx = analytics.approx_orders_by_store_month(fact)
    exact = fact.groupBy("StoreID", F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month")).agg(
        F.count_distinct("OrderID").alias("exact")
    )
    rows = approx.join(exact, ["StoreID", "year", "month"], "full_outer").collect()
    assert rows and all(r["exact"] is not None and r["orders_approx"] is not None for r in rows)
    assert all(abs(r["orders_approx"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


def test_quantiles_are_order_values_near_their_rank(fact):
    orders = fact.groupBy("StoreID", "OrderID").agg(F.sum("Revenue").cast("double").alias("v"))
    values = {}
    for r in orders.collect():
        values.setdefault(r["StoreID"], []).append(r["v"])
    for r in analytics.order_value_quantiles(fact).collect():
        vs = sorted(values[r["StoreID"]])
        n = len(vs)
        assert r["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks, (col, r[col])
            assert min(abs(k - target) for k in ranks) <= slack


def test_heavy_products(fact):
    n = fact.count()
    counts = {r["ProductID"]: r["count"] for r in fact.groupBy("ProductID").count().collect()}
    got = {r["ProductID"]: r["est_lines"] for r in analytics.approx_top_products(fact).collect()}
    for p, c in counts.items():
        if c >= 0.025 * n:
            assert p in got
        if c < 0.015 * n:
            assert p not in got
    assert all(abs(got[p] - counts[p]) <= 0.005 * n for p in got)


def test_anomalies_are_far_from_store_mean(fact):
    rows = analytics.store_day_anomalies(fact).collect()
    assert all(abs(r["z"]) > 3 for r in rows)


def test_forecast_covers_four_weeks_per_store(fact):
    f = analytics.daily_revenue_forecast(fact)
    per_store = {r["StoreID"]: r["count"] for r in f.groupBy("StoreID").count().collect()}
    stores = {r["StoreID"] for r in fact.select("StoreID").distinct().collect()}
    assert set(per_store) == stores and set(per_store.values()) == {28}
    assert f.where(F.col("forecast_revenue") < 0).count() == 0


def _made_up_days(spark, last):
    """Three years of a store that sells double on Saturdays and half as much again in December, and a store that closed."""
    rows, day = [], datetime.date(2021, 1, 1)
    while day <= last:
        rows.append(("S1", day, Decimal(100 * (2 if day.weekday() == 5 else 1) * (3 if day.month == 12 else 2) // 2)))
        if day.year == 2021:
            rows.append(("S2", day, Decimal(100)))
        day += datetime.timedelta(days=1)
    return spark.createDataFrame(rows, "StoreID string, OrderDate date, Revenue decimal(18,2)")


def test_forecast_finds_weekdays_season_and_closed_stores(spark):
    told = analytics.daily_revenue_forecast(_made_up_days(spark, datetime.date(2023, 11, 30))).collect()
    assert len(told) == 56 and {r["OrderDate"].month for r in told} == {12}
    for r in told:
        expected = (300 if r["OrderDate"].weekday() == 5 else 150) if r["StoreID"] == "S1" else 0
        assert abs(r["forecast_revenue"] - expected) < 15, r


def test_backtest_knows_nothing_of_later_sales(spark):
    month = spark.createDataFrame([(datetime.date(2023, 11, 1),)], "period_start date")
    whole = analytics.forecast_backtest(_made_up_days(spark, datetime.date(2023, 11, 30)), month).collect()
    early = analytics.forecast_backtest(_made_up_days(spark, datetime.date(2023, 5, 31)), month).collect()
    cutoffs = sorted({r["cutoff"] for r in whole})
    assert cutoffs == [datetime.date(2023, m, d) for m, d in ((5, 31), (6, 30), (7, 31), (8, 31), (9, 30), (10, 31))]
    first = [{(r["StoreID"], r["OrderDate"]): round(r["forecast"], 6) for r in rows if r["cutoff"] == cutoffs[0]} for rows in (whole, early)]
    assert first[0] == first[1] and len(first[0]) == 56
    errors = {r["StoreID"]: r for r in analytics.forecast_errors(spark.createDataFrame(whole)).collect()}
    assert errors["S1"]["forecast_error"] < 15 and errors["S2"]["naive_error"] == 0


def test_customer_type_model_reports_held_out_split(fact):
    rows = {r["split"]: r for r in analytics.customer_type_model(fact).collect()}
    assert set(rows) == {"train", "test"}
    test = rows["test"]
    assert test["orders"] > 0 and 0.0 <= test["accuracy"] <= 1.0 and 0.0 <= test["auc"] <= 1.0


def _counting(spark, fact, column, kind):
    """``fact`` with a column whose reads are counted."""
    read = spark.sparkContext.accumulator(0)

    @F.udf(kind)
    def counted(value):
        read.add(1)
        return value

    return fact.withColumn(column, counted(column)), read


def test_customer_type_model_groups_the_lines_into_orders_once(spark, fact):
    lines, read = _counting(spark, fact, "Discount", "decimal(18,2)")
    assert {r["split"] for r in analytics.customer_type_model(lines).collect()} == {"train", "test"}
    assert 0 < read.value <= fact.count()


def test_store_segments_profile_the_lines_once(spark, small_dir, fact):
    # The weekdays are listed once, and then become the columns of the profiles.
    lines, read = _counting(spark, fact, "OrderDate", "date")
    assert analytics.store_segments(lines, jobs.dim_product(spark, small_dir)).count() > 0
    assert 0 < read.value <= 2 * fact.count()


@pytest.mark.parametrize("job", [jobs.store_day_anomalies, jobs.daily_revenue_forecast, jobs.forecast_backtest])
def test_daily_revenue_needs_no_written_copy_of_the_lines(spark, small_dir, monkeypatch, job):
    def refused(table, name):
        raise AssertionError(f"{name} written")

    monkeypatch.setattr(jobs, "stored", refused)
    assert job(spark, small_dir).columns[0] == "StoreID"
