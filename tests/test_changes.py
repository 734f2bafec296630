"""Restated months, trend drivers, local leaders, files to correct and swapped dates on hand-computed rows.

All deliveries and sales are made up for these tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from salesmart.operators.ranks import with_rank
from salesmart.plans import audits, changes, cleaning, measures

from .builders import deliveries_df, delivery, line, lines_df


def _rows(df, *columns):
    return sorted(tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.select(*columns).collect())


def _day(day):
    return datetime.date(2024, 2, day)


def test_months_are_restated_as_files_arrive(spark):
    manifest = deliveries_df(spark, [
        delivery(1, "a.xlsx", 1), delivery(2, "a.xlsx", 3), delivery(3, "a.xlsx", 5), delivery(4, "b.xlsx", 3), delivery(5, "b.xlsx", 3), delivery(6, "c.xlsx", 9),
    ])
    lines = lines_df(spark, [
        line(1, 2, Revenue=10.0), line(1, 3, Revenue=5.0, OrderDate="2023-12-31"), line(2, 2, Revenue=12.0), line(2, 3, Revenue=5.0, OrderDate="2023-12-31"),
        line(3, 2, Revenue=99.0, Quantity="-1"), line(4, 2, Revenue=7.0), line(5, 2, Revenue=8.0), line(6, 2, Revenue=0.0),
    ])
    log = changes.month_restatement_log(manifest, lines)
    assert _rows(log, "year", "month", "known_on", "revenue", "lines", "revenue_change", "lines_change") == [
        (2023, 12, _day(1), 5, 1, 5, 1), (2023, 12, _day(5), 0, 0, -5, -1),
        (2024, 1, _day(1), 10, 1, 10, 1), (2024, 1, _day(3), 20, 2, 10, 1), (2024, 1, _day(5), 8, 1, -12, -1), (2024, 1, _day(9), 8, 2, 0, 1),
    ]


def _clean(spark, rows):
    return cleaning.clean_sales(deliveries_df(spark, [delivery(1, "a.xlsx")]), lines_df(spark, [line(1, i + 2, **cells) for i, cells in enumerate(rows)]))


def test_drivers_count_members_that_stop_selling(spark):
    clean = _clean(spark, [
        {"OrderDate": "2024-01-05", "Store": "North", "Revenue": 10.0, "Profit": 1.0}, {"OrderDate": "2024-01-05", "Store": "South", "Revenue": 4.0, "Profit": 1.0},
        {"OrderDate": "2024-03-05", "Store": "South", "Revenue": 9.0, "Profit": 2.0, "Category": "Food"},
    ])
    found = _rows(changes.trend_drivers(clean), "breakdown", "member", "month", "revenue", "profit", "revenue_change", "profit_change", "driver_rank")
    assert found == [
        ("category", "Coffee", 1, 14, 2, None, None, None), ("category", "Coffee", 2, 0, 0, -14, -2, 1), ("category", "Food", 3, 9, 2, 9, 2, 1),
        ("store", "STR_001", 1, 10, 1, None, None, None), ("store", "STR_001", 2, 0, 0, -10, -1, 1),
        ("store", "STR_002", 1, 4, 1, None, None, None), ("store", "STR_002", 2, 0, 0, -4, -1, 2), ("store", "STR_002", 3, 9, 2, 9, 2, 1),
    ]


def test_leaders_of_stores_and_of_all(spark):
    rows = [{"Store": "North", "Product": p, "Revenue": r, "Profit": 1.0, "Size": s} for p, r, s in [("A", 5.0, "Small"), ("A", 5.0, "Large"), ("B", 10.0, "Small"), ("C", 1.0, "Small")]]
    rows += [{"Store": "South", "Product": p, "Revenue": r, "Profit": 1.0} for p, r in [("C", 20.0), ("A", 2.0)]]
    found = changes.store_product_leaders(_clean(spark, rows), n=2).where("measure = 'revenue'")
    assert sorted((r["StoreID"] or "", r["Product"], float(r["value"]), r["rank"], r["chain_rank"]) for r in found.collect()) == [
        ("", "A", 12, 2, 2), ("", "C", 21, 1, 1),
        ("STR_001", "A", 10, 1, 2), ("STR_001", "B", 10, 1, 3), ("STR_002", "A", 2, 2, 2), ("STR_002", "C", 20, 1, 1),
    ]


def test_files_to_correct_by_held_revenue(spark):
    manifest = deliveries_df(spark, [
        delivery(1, "good.xlsx"), delivery(2, "bad.xlsx"), delivery(3, "sheet.xlsx", sheets=("Other",)), delivery(4, "none.xlsx"), delivery(5, "old.xlsx"), delivery(6, "old.xlsx", 2),
    ])
    lines = lines_df(spark, [
        line(1, 2), line(2, 2, Revenue=4.005, Quantity="x", OrderDate="?"), line(2, 3, Revenue=float("nan")), line(2, 4, Revenue=3.0),
        line(3, 2, Revenue=7.0), line(5, 2, Quantity="x"), line(6, 2),
    ])
    assert _rows(changes.correction_worklist(manifest, lines), "delivery_id", "reason", "lines", "bad_lines", "held_revenue", "rank") == [
        (2, "bad_rows", 3, 2, 7, 1), (3, "missing_sheet", 1, None, 7, 1), (4, "empty", 0, None, 0, 3),
    ]


def test_dates_typed_day_first(spark):
    manifest = deliveries_df(spark, [delivery(1, "a.xlsx", period="2024-03-01"), delivery(2, "b.xlsx", period="2024-03-01")])
    dates = ["5/3/2024", " 05/03/2024", "3/3/2024", "25/3/2024", "2024-05-03", "7/4/2024"]
    lines = lines_df(spark, [line(1, i + 2, OrderDate=d, Revenue=2.0) for i, d in enumerate(dates)] + [line(2, 2, OrderDate="3/5/2024")])
    assert _rows(changes.swapped_date_audit(manifest, lines), "delivery_id", "misread_lines", "misread_revenue", "day_first_lines") == [(1, 2, 4, 1)]


def test_rank_over_many_ranges(spark):
    rows = [("a" if i % 3 else "b", (i * 37) % 50) for i in range(400)]
    ranked = with_rank(spark.createDataFrame(rows, "k string, v int"), "v", by=("k",)).collect()
    assert len(ranked) == 400 and all(r["rank"] == 1 + sum(k == r["k"] and v > r["v"] for k, v in rows) for r in ranked)


def test_each_slicer_value_has_the_card_of_its_lines(spark):
    rows = [
        {"OrderID": i % 7, "Store": "NS"[i % 2], "City": "AB"[i % 2], "Revenue": float(i % 5), "Profit": 1.0, "CustomerType": ("New", "Returning", "Guest")[i % 3], "PaymentMethod": ("Cash", "cash")[i % 4 == 0]}
        for i in range(40)
    ]
    clean = _clean(spark, rows).selectExpr("*", "if(City = 'A', 'East', null) as Region")
    slicers = ["Store", "Region", "CustomerType", "PaymentMethod", "OrderDate"]
    found = {(r["slicer"], r["value"]): tuple(r)[2:] for r in measures.measures_by_slicer(clean, slicers).collect()}
    assert len(found) == 2 + 2 + 3 + 2 + 1 and ("OrderDate", "2024-01-06") in found
    for (slicer, value), card in found.items():
        if value is None:
            want = measures.measure_card(clean.where(clean[slicer].isNull()))
        else:
            want = measures.measure_card(clean.withColumn("OrderDate", clean["OrderDate"].cast("string")), {slicer: [value]})
        assert card == tuple(want.first()), (slicer, value)


def test_revenue_bridge_of_one_month(spark):
    old, new = {"OrderDate": "2023-05-02"}, {"OrderDate": "2024-05-03"}
    clean = _clean(spark, [
        {**old, "Product": "Latte", "Quantity": "10", "Revenue": 20.0}, {**old, "Product": "Mocha", "Quantity": "10", "Revenue": 40.0},
        {**new, "Product": "Latte", "Quantity": "30", "Revenue": 63.0}, {**new, "Product": "Mocha", "Quantity": "10", "Revenue": 41.0},
        # A new product, a dropped one, a closed store, a new one, and a month without one a year before.
        {**new, "Product": "Chai", "Revenue": 7.0}, {**old, "Product": "Bagel", "Revenue": 5.0},
        {**old, "Store": "South", "Revenue": 11.0}, {**new, "Store": "East", "Revenue": 13.0}, {"OrderDate": "2024-06-01", "Revenue": 99.0},
    ])
    # 20 units at 3.00 became 40; at the old item prices they are worth 30 * 2 + 10 * 4 = 100.
    assert [tuple(map(float, r)) for r in changes.revenue_bridge(clean).collect()] == [(2024, 5, 48, 2, 2, 60, -20, 4)]


def test_spellings_of_a_label_agree_on_the_most_used(spark):
    clean = _clean(spark, [
        {"PaymentMethod": "Gift  card", "Revenue": 1.0}, {"PaymentMethod": "GIFT CARD", "Revenue": 2.0}, {"PaymentMethod": "GIFT CARD", "Revenue": 3.0},
        {"PaymentMethod": "Caf\u00e9"}, {"PaymentMethod": "CAF\u00c9"}, {"PaymentMethod": "Cafe"},
    ])
    assert _rows(audits.label_spelling_audit(clean), "column_name", "value", "keep", "lines", "revenue") == [
        ("PaymentMethod", "CAF\u00c9", "CAF\u00c9", 1, 8), ("PaymentMethod", "Caf\u00e9", "CAF\u00c9", 1, 8),
        ("PaymentMethod", "GIFT CARD", "GIFT CARD", 2, 5), ("PaymentMethod", "Gift  card", "GIFT CARD", 1, 1),
    ]


def test_files_share_the_smaller_number_of_each_sale(spark):
    manifest = deliveries_df(spark, [delivery(1, "b.xlsx", 1), delivery(2, "a.xlsx", 2), delivery(3, "c.xlsx", 3)])
    lines = lines_df(spark, [
        line(1, 2), line(1, 3), line(1, 4), line(1, 5, OrderID=2, Revenue=3.0), line(2, 2), line(2, 9), line(2, 3, OrderID=2, Revenue=3.0),
        line(2, 4, OrderID=3), line(3, 2, OrderID=9), line(3, 3, OrderID=9),
    ])
    found = audits.double_load_audit(cleaning.clean_sales(manifest, lines), manifest)
    assert _rows(found, *found.columns) == [("a.xlsx", "b.xlsx", 3, 19, 0.75)]
