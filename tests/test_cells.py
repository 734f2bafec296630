"""Cell parsing and cleaning rules on hand-picked edge cases."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import cells

from .builders import line, lines_df


def parse(spark, **cells_by_column):
    n = len(next(iter(cells_by_column.values())))
    rows = [line(1, i + 2, **{k: v[i] for k, v in cells_by_column.items()}) for i in range(n)]
    return cells.parse_cells(lines_df(spark, rows), ["Store"]).orderBy("row_no").collect()


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-05", "2024-03-05"),
        ("2024-03-05 00:00:00", "2024-03-05"),
        (" 2024-03-05\t", "2024-03-05"),
        ("3/5/2024", "2024-03-05"),
        ("13/5/2024", "2024-05-13"),
        ("12/5/2024", "2024-12-05"),
        ("Mar 5, 2024", "2024-03-05"),
        ("45292", "2024-01-01"),
        ("45351", "2024-02-29"),
        ("60", "1900-02-28"),
        ("45292.5", "2024-01-01"),
        (".75", "1899-12-30"),
        ("2958465.99", "9999-12-31"),
        ("2958466", None),
        ("20240305", "2024-03-05"),
        ("20240230", None),
        ("20240305.5", None),
        ("10000100", None),
        ("10000101", "1000-01-01"),
        ("99991231", "9999-12-31"),
        ("123456789012", None),
        ("-3", None),
        ("2024-02-30", None),
        ("31/31/2024", None),
        ("Foo 5, 2024", None),
        ("soon", None),
        ("", None),
        (None, None),
        ("2024-02-29 25:00:00", None),
        ("3/5/24", None),
    ],
)
def test_order_date(spark, text, expected):
    (row,) = parse(spark, OrderDate=[text])
    want = datetime.date.fromisoformat(expected) if expected else None
    assert row[cells.PARSED_DATE] == want


@pytest.mark.parametrize(
    "text, expected",
    [
        ("08:05:00", "08:05:00"),
        ("8:05", "08:05:00"),
        ("08:05:09.9", "08:05:09"),
        ("2:30 PM", "14:30:00"),
        ("12:59:58 PM", "12:59:58"),
        ("12:00:01 AM", "00:00:01"),
        ("11:15:00 pm", "23:15:00"),
        ("0", "00:00:00"),
        ("0.5", "12:00:00"),
        ("1", "00:00:00"),
        ("0.999999", "00:00:00"),
        ("0.446100", "10:42:23"),
        ("-0.1", None),
        ("1.5", None),
        ("25:00", None),
        ("13:00 PM", None),
        ("lunch", None),
        ("", None),
        (None, None),
    ],
)
def test_order_time(spark, text, expected):
    (row,) = parse(spark, OrderTime=[text])
    secs = row[cells.PARSED_SECONDS]
    got = None if secs is None else f"{secs // 3600:02d}:{secs % 3600 // 60:02d}:{secs % 60:02d}"
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [("0", 0), ("3.0", 3), (" 12 ", 12), ("+2", 2), ("-1", None), ("3.5", None), ("two", None),
     ("3 cups", None), (None, None), ("", None)],
)
def test_quantity(spark, text, expected):
    (row,) = parse(spark, Quantity=[text])
    assert row[cells.PARSED_QUANTITY] == expected


@pytest.mark.parametrize("text, expected", [("7", 7), ("07", 7), ("7.0", 7), ("x", None), (None, None), ("7.5", None)])
def test_hour_key(spark, text, expected):
    (row,) = parse(spark, Hour=[text])
    assert row[cells.PARSED_HOUR_KEY] == expected


def test_text_trim_keeps_case_and_inner_space(spark):
    rows = parse(spark, Store=["\tNorth  ", "north", " Big  Store ", " "])
    assert [r[cells.trimmed("Store")] for r in rows] == ["North", "north", "Big  Store", ""]


@pytest.mark.parametrize(
    "value, expected",
    [(0.125, "0.12"), (1.015, "1.01"), (0.545, "0.55"), (2.675, "2.68"), (-5.0, "-5.00"), (3.3800000000000003, "3.38")],
)
def test_round_money(spark, value, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(cells.round_money("x")).first()[0] == Decimal(expected)


@pytest.mark.parametrize("value", [None, float("nan"), float("inf"), float("-inf"), 1e17])
def test_money_rule_rejects(spark, value):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(cells.money_ok("x")).first()[0] is False


def test_parsing_plan_has_no_python(spark):
    df = cells.parse_cells(lines_df(spark, [line(1, 2)]), ["Store"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert df.select(F.col(cells.PARSED_DATE)).first()[0] == datetime.date(2024, 1, 6)


def test_trimming_strips_the_same_white_space_as_python(spark):
    ends = ["", "a", "!", "~", "\x7f", " ", "\t", "\xa0", "\u3000", "\u00e9", "\U0001f600", "\x1f"]
    df = spark.createDataFrame([(a + b + c,) for a in ends for b in ends for c in ends], "x string")
    assert all(r["trimmed"] == r["x"].strip() for r in df.select("x", cells.trim_ws("x").alias("trimmed")).collect())


def test_common_cells_are_read_without_counting_characters_or_exact_decimals(spark):
    df = spark.createDataFrame([("a", 1.0)], "x string, y double")
    plan = df.select(cells.trim_ws("x"), cells.round_money("y"))._jdf.queryExecution().optimizedPlan().toString()
    assert "bround" not in plan and "substring(x" not in plan
