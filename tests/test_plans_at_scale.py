"""Plans that must not move or compute all lines more often than needed; all rows are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from salesmart.operators.keys import dense_keys
from salesmart.plans import audits, cleaning, deliveries, measures, star

from .builders import deliveries_df, delivery, line, lines_df


def _landed(spark):
    lines = [line(1, 2), line(1, 3), line(2, 2, Quantity="two"), line(2, 3, OrderID=7, City="Beta")]
    return deliveries_df(spark, [delivery(1, "a.xlsx"), delivery(2, "b.xlsx")]), lines_df(spark, lines)


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keys_are_numbered_from_one_computation(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def name(i):
        computed.add(1)
        return f"S{i}"

    table, rows = dense_keys(spark.range(50).select(name("id").alias("Store")), ["Store"], "StoreID", "STR_%03d")
    assert rows == table.count() == 50
    assert computed.value == 50


def test_rule_violations_read_the_lines_once(spark):
    found = deliveries.sales_rule_violations(*_landed(spark))
    assert _optimized(found).count("OrderTime#") and len(re.findall(r"LogicalRDD \[delivery_id#\d+L, row_no", _optimized(found))) == 1
    assert [tuple(r) for r in found.collect()] == [(2, "quantity", 1, [2], True)]


def test_star_join_moves_no_lines_by_day_or_city(spark):
    regions = spark.createDataFrame([("Alpha", "P", "R")], "City string, Province string, Region string")
    clean = cleaning.clean_sales(*_landed(spark))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = _physical(star.star_join(star.build_star(clean.localCheckpoint(), regions)))
    finally:
        spark.conf.set(limit, before)
    top = plan[: plan.index("BroadcastExchange")]
    assert "SortMergeJoin" not in top and "Exchange hashpartitioning" not in top


def test_slicers_do_not_shuffle_orders_once_per_slicer(spark):
    clean = cleaning.clean_sales(*_landed(spark))
    plan = _physical(measures.measures_by_slicer(clean, ["Store", "City"]))
    assert not re.search(r"hashpartitioning\(slicer#\d+, value#\d+, OrderID", plan)


def test_repeated_lines_are_found_without_a_join(spark):
    clean = cleaning.clean_sales(*_landed(spark)).localCheckpoint()
    found = audits.repeated_line_audit(clean)
    assert "Join" not in _optimized(found)
    assert [(r["delivery_id"], r["first_row"], r["copies"], r["row_nos"]) for r in found.collect()] == [(1, 2, 2, [2, 3])]


def test_cleaning_moves_no_lines(spark):
    clean = cleaning.clean_sales(*_landed(spark))
    plan = _physical(clean.groupBy("Category").count())
    moved = [part for part in re.findall(r"Exchange hashpartitioning\((\w+)#", plan)]
    assert "Window" not in plan and "SortMergeJoin" not in plan[: plan.index("BroadcastExchange")]
    assert "delivery_id" not in re.findall(r"Exchange hashpartitioning\((\w+)#", plan[: plan.index("BroadcastExchange")]) and moved
    assert [(r["delivery_id"], r["row_no"]) for r in clean.orderBy("row_no").collect()] == [(1, 2), (1, 3)]


def test_lines_not_doubted_pass_every_rule(spark):
    days = [f"{m}{sep}{d}" for sep in "/-" for m in range(14) for d in (0, 1, 9, 12, 13, 28, 29, 30, 31, 32)]
    dates = [f"{d}/2023" for d in days] + [f"2023-{int(m):02}-{int(d):02}" for m, d in (d.split("-") for d in days if "-" in d)]
    dates += [f"{d}/{m}/2024" for m in range(14) for d in (13, 28, 29, 30, 31, 32)]
    dates += [f"{m} {d}, 2023" for m in ("Jan", "Feb", "Apr", "Dec", "Foo") for d in (0, 1, 28, 29, 30, 31, 32)]
    dates += ["2024-01-06 08:05:00", "2024-01-06 24:05:00", "2024-1-6", "45000", "20240131", "999999", "0", "", " ", None]
    times = ["8:05", "08:05:09", "24:00", "23:60", "23:59:60", "08:05:00.25", "12:30 PM", "13:30 PM", "0:30 am", "12:30:10am", "8:5", ".5", "0.25", "1.5", "1", None]
    quantities = ["0", "3.0", "3.5", "-1", "two", "1" * 18, "1" * 19, " 3", "", None]
    cells = [{"OrderDate": v} for v in dates] + [{"OrderTime": v} for v in times] + [{"Quantity": v} for v in quantities]
    cells += [{"Store": v} for v in ("", " ", " North", "Éclair", None)] + [{"Revenue": v} for v in (float("nan"), 1e16, None)] + [{"OrderID": None}]
    lines = lines_df(spark, [line(1, i, **cell) for i, cell in enumerate(cells)])

    def failing(some):
        return {r["row_no"] for r in deliveries.parsed_lines(some).select("row_no", deliveries.line_fails().alias("fails")).collect() if r["fails"]}

    doubtful = deliveries.doubtful_lines(lines)
    assert failing(lines) == failing(doubtful)
    assert 0 < len(failing(lines)) <= doubtful.count() < lines.count()


def test_only_possible_repeats_are_compared_whole(spark):
    rows = [line(1, 2), line(1, 3), line(1, 4, OrderTime="09:00:00"), line(1, 5, OrderID=9), line(2, 2)]
    landed = deliveries_df(spark, [delivery(1, "a.xlsx"), delivery(2, "b.xlsx")]), lines_df(spark, rows)
    possible = audits.possible_repeats(cleaning.clean_sales(*landed))
    assert sorted((r["delivery_id"], r["row_no"]) for r in possible.collect()) == [(1, 2), (1, 3), (1, 4)]
    assert [r["row_nos"] for r in audits.repeated_line_audit(possible).collect()] == [[2, 3]]
