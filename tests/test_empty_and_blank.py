"""Reports over no lines, blank-padded mappings and empty header cells."""

from __future__ import annotations

from salesmart.plans import deliveries, reports, star
from salesmart.schema import REQUIRED_COLUMNS

from .builders import deliveries_df, delivery

LINES = (
    "Category string, Product string, OrderID long, Quantity long, Revenue decimal(18,2), Profit decimal(18,2),"
    " Region string, Province string, City string"
)


def test_totals_stay_without_lines(spark):
    none = spark.createDataFrame([], LINES)
    for rows in (reports.performance_matrix(none).collect(), reports.geo_rollup(none).collect()):
        assert [r["level"] for r in rows] == ["total"]


def test_mapping_rows_equal_after_trimming_count_once(spark):
    rows = [("A", "P", "R"), (" A", "P ", "R"), ("B", "P", "R")]
    mapping = star.location_mapping(spark.createDataFrame(rows, "City string, Province string, Region string"))
    assert sorted(map(tuple, mapping.collect())) == [("A", "P", "R"), ("B", "P", "R")]


def test_empty_header_cell_does_not_hide_a_missing_column(spark):
    header = [c for c in REQUIRED_COLUMNS if c != "Quantity"] + [None]
    table = deliveries_df(spark, [delivery(1, "a.xlsx", header=header), delivery(2, "b.xlsx")])
    assert [r["delivery_id"] for r in deliveries.well_formed_deliveries(table).collect()] == [2]
