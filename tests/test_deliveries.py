"""Current delivery choice, header checks and rule reports on hand-built deliveries."""

from __future__ import annotations

from salesmart.plans import cleaning, deliveries
from salesmart.schema import SHEET_COLUMNS

from .builders import deliveries_df, delivery, line, lines_df


def test_latest_arrival_wins_even_when_bad(spark):
    d = deliveries_df(spark, [
        delivery(10, "a.xlsx", received_day=1),
        delivery(11, "a.xlsx", received_day=5, sheets=("Sheet1",)),
        delivery(12, "b.xlsx", received_day=3),
        delivery(13, "b.xlsx", received_day=3),
        delivery(14, "B.xlsx", received_day=2),
    ])
    got = {r["file_name"]: (r["delivery_id"], r["deliveries"], list(r["replaced_ids"]))
           for r in deliveries.current_deliveries(d).collect()}
    assert got == {"a.xlsx": (11, 2, [10]), "b.xlsx": (13, 2, [12]), "B.xlsx": (14, 1, [])}


def test_header_statuses_in_order(spark):
    no_hour = [c for c in SHEET_COLUMNS if c != "Hour"]
    dup = [*SHEET_COLUMNS, " Store"]
    padded = [f" {c} " for c in SHEET_COLUMNS]
    d = deliveries_df(spark, [
        delivery(1, "ok.xlsx"),
        delivery(2, "nosheet.xlsx", sheets=("Sales",), header=dup),
        delivery(3, "dup.xlsx", header=[c for c in dup if c != "Hour"]),
        delivery(4, "missing.xlsx", header=[c for c in no_hour if c != "Cost"]),
        delivery(5, "empty.xlsx"),
        delivery(6, "padded.xlsx", header=padded),
    ])
    lines = lines_df(spark, [line(i, 2) for i in (1, 2, 3, 4, 6)])
    got = {r["delivery_id"]: (r["status"], list(r["missing"]), r["data_rows"])
           for r in deliveries.delivery_header_check(d, lines).collect()}
    assert got == {
        1: ("ok", [], 1),
        2: ("missing_sheet", [], 1),
        3: ("duplicate_header", [], 1),
        4: ("missing_columns", ["Hour", "Cost"], 1),
        5: ("empty", [], 0),
        6: ("ok", [], 1),
    }


def test_first_failing_rule_and_first_rows(spark):
    d = deliveries_df(spark, [delivery(1, "a.xlsx"), delivery(2, "b.xlsx")])
    rows = [line(1, 2, Store=" ")]
    rows += [line(1, n, OrderDate="bad") for n in range(3, 10)]
    rows += [line(1, 9 + n) for n in range(1, 4)]
    rows += [line(2, 2)]
    v = {(r["delivery_id"], r["rule"]): (r["failures"], list(r["first_rows"]), r["first_rule"])
         for r in deliveries.sales_rule_violations(d, lines_df(spark, rows)).collect()}
    assert v == {
        (1, "order_date"): (7, [3, 4, 5, 6, 7], True),
        (1, "store"): (1, [2], False),
    }
    clean = cleaning.clean_sales(d, lines_df(spark, rows))
    assert {r["delivery_id"] for r in clean.collect()} == {2}


def test_rejected_redelivery_removes_older_lines(spark):
    d = deliveries_df(spark, [delivery(1, "a.xlsx", received_day=1), delivery(2, "a.xlsx", received_day=9)])
    rows = [line(1, 2), line(1, 3), line(2, 2, Quantity="-1"), line(2, 3)]
    assert cleaning.clean_sales(d, lines_df(spark, rows)).count() == 0


def test_repeated_lines_are_kept(spark):
    d = deliveries_df(spark, [delivery(1, "a.xlsx")])
    rows = [line(1, 2), line(1, 3), line(1, 4, OrderID=2)]
    clean = cleaning.clean_sales(d, lines_df(spark, rows))
    assert clean.count() == 3


def test_redelivery_changes_cell_by_cell(spark):
    from salesmart.plans import audits

    d = deliveries_df(spark, [delivery(1, "a.xlsx", received_day=1), delivery(2, "a.xlsx", received_day=4),
                              delivery(3, "b.xlsx", received_day=2)])
    nan = float("nan")
    rows = [
        line(1, 2, Revenue=nan, Hour=None), line(1, 3, Quantity="2"), line(1, 4),
        line(2, 2, Revenue=nan, Hour=None), line(2, 3, Quantity="3", Store="North "), line(2, 5),
        line(3, 2),
    ]
    got = {(r["file_name"], r["row_no"]): (r["change"], list(r["changed_columns"]))
           for r in audits.redelivery_changes(d, lines_df(spark, rows)).collect()}
    assert got == {
        ("a.xlsx", 3): ("changed", ["Store", "Quantity"]),
        ("a.xlsx", 4): ("removed", []),
        ("a.xlsx", 5): ("added", []),
    }


def test_source_profile_counts(spark):
    from salesmart.plans import cleaning

    nan = float("nan")
    rows = [line(1, 2, Revenue=nan, Store=" "), line(1, 3, Revenue=nan, Store=None), line(1, 4, Revenue=2.0)]
    prof = {r["column_name"]: r for r in cleaning.source_profile(lines_df(spark, rows)).collect()}
    assert (prof["Revenue"]["distinct_values"], prof["Revenue"]["valid"]) == (2, 1)
    assert (prof["Store"]["nulls"], prof["Store"]["blanks"], prof["Store"]["valid"]) == (1, 1, 1)
    assert prof["DayName"]["valid"] == 3 and prof["OrderID"]["rows"] == 3
