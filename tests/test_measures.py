"""Measures and reports on a six-line table computed by hand.

It has a two-line order, a tie for top store, a third customer type, a zero
quantity, a loss, a leap day and the same month in two years.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.plans import measures, reports

from .builders import deliveries_df, delivery

CLEAN_SCHEMA = (
    "delivery_id bigint, row_no bigint, OrderID bigint, OrderDate date, OrderTime string, Hour int, "
    "Store string, City string, Category string, Product string, Size string, Quantity bigint, "
    "UnitPrice decimal(18,2), Discount decimal(18,2), Revenue decimal(18,2), Cost decimal(18,2), "
    "Profit decimal(18,2), PaymentMethod string, CustomerType string"
)

D = Decimal
ROWS = [
    (1, 2, 1, "2024-01-06", "08:05:00", 8, "North", "Alpha", "Coffee", "Latte", "Small", 2, "4.00", "0.00", "8.00", "5.00", "3.00", "Cash", "New"),
    (1, 3, 1, "2024-01-06", "08:05:00", 8, "North", "Alpha", "Bakery", "Bagel", "Small", 1, "2.00", "0.00", "2.00", "1.00", "1.00", "Cash", "New"),
    (1, 4, 2, "2024-01-08", "12:00:00", 12, "North", "Alpha", "Coffee", "Latte", "Large", 2, "5.00", "0.00", "10.00", "6.00", "4.00", "Credit Card", "Returning"),
    (1, 5, 3, "2024-02-29", "14:59:59", 14, "South", "Beta", "Coffee", "Latte", "Large", 4, "5.00", "0.00", "20.00", "12.00", "8.00", "Debit Card", "Returning"),
    (1, 6, 4, "2025-01-04", "15:00:00", 15, "East", "Gamma", "Tea", "Chai", "Medium", 0, "3.00", "0.00", "0.00", "0.00", "0.00", "Cash", "Guest"),
    (1, 7, 5, "2025-01-04", "23:59:59", 23, "East", "Gamma", "Tea", "Chai", "Medium", 2, "5.00", "0.00", "10.00", "11.00", "-1.00", "Cash", "Guest"),
]


@pytest.fixture(scope="module")
def clean(spark):
    rows = [
        (*r[:3], datetime.date.fromisoformat(r[3]), *r[4:12], *[D(x) for x in r[12:17]], *r[17:])
        for r in ROWS
    ]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_measure_card(clean):
    card = measures.measure_card(clean).first().asDict()
    assert card["total_revenue"] == D("50.00")
    assert card["total_profit"] == D("15.00")
    assert card["total_units"] == 11
    assert card["total_orders"] == 5
    assert card["aov"] == pytest.approx(10.0)
    assert card["average_price"] == pytest.approx(50 / 11)
    assert card["avg_customer_spend"] == pytest.approx(50 / 6)
    assert card["lines_per_order"] == pytest.approx(1.2)
    assert card["new_rev_pct"] == pytest.approx(0.2)
    assert card["returning_rev_pct"] == pytest.approx(0.6)
    assert card["profit_margin"] == pytest.approx(0.3)
    assert card["top_store_name"] == "North"
    assert card["top_store_sales"] == D("40.00")


def test_customer_type_slice_replaces_the_numerator_filter(clean):
    card = measures.measure_card(clean, {"CustomerType": ["Returning"]}).first().asDict()
    assert card["total_revenue"] == D("30.00")
    assert card["new_rev_pct"] == pytest.approx(10 / 30)
    assert card["returning_rev_pct"] == pytest.approx(1.0)


def test_empty_slice(clean):
    card = measures.measure_card(clean, {"Store": ["Nowhere"]}).first().asDict()
    assert card["total_revenue"] is None and card["total_profit"] is None and card["total_units"] is None
    assert card["total_orders"] == 0
    for k in ("aov", "average_price", "avg_customer_spend", "new_rev_pct", "returning_rev_pct", "profit_margin"):
        assert card[k] == 0.0
    assert card["lines_per_order"] == 1.0
    assert card["top_store_name"] is None


def test_performance_matrix_recomputes_distinct_orders(clean):
    rows = {(r["level"], r["Category"], r["Product"]): r["orders"] for r in reports.performance_matrix(clean).collect()}
    assert rows[("category", "Bakery", None)] == 1
    assert rows[("category", "Coffee", None)] == 3
    assert rows[("category", "Tea", None)] == 2
    assert rows[("total", None, None)] == 5


def test_weekly_pattern_ranks_ties_together(clean):
    got = {r["day_name"]: (r["revenue"], r["rank"]) for r in reports.weekly_sales_pattern(clean).collect()}
    assert got == {"Saturday": (D("20.00"), 1), "Thursday": (D("20.00"), 1), "Monday": (D("10.00"), 3)}


def test_peak_band(clean):
    top = [r for r in reports.peak_order_window(clean).collect() if r["rank"] == 1]
    assert [(r["start_hour"], r["orders"]) for r in top] == [(12, 2)]


def test_top_store_keeps_ties(clean):
    got = sorted((r["Store"], r["revenue"]) for r in reports.top_store(clean).collect())
    assert got == [("North", D("20.00")), ("South", D("20.00"))]


def test_shares_sum_to_one(clean):
    for df, col in [
        (reports.category_contribution(clean), "share"),
        (reports.city_contribution(clean), "share"),
        (reports.customer_segment_mix(clean), "revenue_share"),
        (reports.customer_segment_mix(clean), "order_share"),
    ]:
        assert sum(r[col] for r in df.collect()) == pytest.approx(1.0)


def test_monthly_trend_keeps_years_apart(clean):
    got = {(r["year"], r["month"]): r["month_name"] for r in reports.monthly_trend(clean).collect()}
    assert got == {(2024, 1): "Jan", (2024, 2): "Feb", (2025, 1): "Jan"}


def test_top_products_by_profit_and_units(clean):
    by_profit = [(r["rank"], r["Product"]) for r in reports.top_products(clean, 2, by="profit").orderBy("rank").collect()]
    assert by_profit == [(1, "Latte"), (2, "Bagel")]
    by_units = [(r["rank"], r["Product"]) for r in reports.top_products(clean, 2, by="units").orderBy("rank").collect()]
    assert by_units == [(1, "Latte"), (2, "Chai")]


def test_monthly_trend_per_category(clean):
    trend = {(r["Category"], r["year"], r["month"]): r["revenue"] for r in reports.monthly_trend(clean, by=("Category",)).collect()}
    assert trend == {
        ("Coffee", 2024, 1): D("18.00"), ("Bakery", 2024, 1): D("2.00"), ("Coffee", 2024, 2): D("20.00"), ("Tea", 2025, 1): D("10.00"),
    }


def test_store_hour_staffing(spark, clean):
    # One more Saturday, with its order in another hour; the orders of 2025 lie beyond the covered month.
    later = clean.where("OrderID = 1").withColumns({"OrderID": F.lit(9).cast("long"), "OrderDate": F.date_add("OrderDate", 7), "Hour": F.lit(9)})
    lines = clean.union(later)
    manifest = deliveries_df(spark, [delivery(1, "a.xlsx", period="2024-02-01"), delivery(2, "rejected.xlsx", period="2025-01-01")])
    stores = lines.select("Store", "City").distinct().withColumn("StoreID", F.col("Store"))
    staffing = {tuple(r) for r in reports.store_hour_staffing(lines, manifest, stores).collect()}
    assert staffing == {
        ("North", "Saturday", 8, 1, 2, 0.5), ("North", "Saturday", 9, 1, 2, 0.5), ("North", "Monday", 12, 1, 1, 1.0), ("South", "Thursday", 14, 1, 1, 1.0),
    }
    assert reports.store_hour_staffing(lines.limit(0), manifest, stores).count() == 0
