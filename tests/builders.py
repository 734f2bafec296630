"""Small hand-built inputs in the shape of the landed tables (all values made up for the tests)."""

from __future__ import annotations

import datetime

from salesmart.schema import LANDED_SCHEMA, SHEET_COLUMNS

DELIVERY_SCHEMA = (
    "delivery_id bigint, file_name string, period_start date, received_at timestamp_ntz, "
    "sheet_names array<string>, header array<string>, size_bytes bigint"
)

GOOD_LINE = {
    "OrderID": 1, "OrderDate": "2024-01-06", "OrderTime": "08:05:00", "Year": 2024, "Quarter": 1,
    "Month": "Jan", "Day": 6, "DayName": "Saturday", "Hour": "8", "Store": "North", "City": "Alpha",
    "Category": "Coffee", "Product": "Latte", "Size": "Small", "Quantity": "2", "UnitPrice": 4.0,
    "Discount": 0.0, "Revenue": 8.0, "Cost": 5.0, "Profit": 3.0, "PaymentMethod": "Cash",
    "CustomerType": "New",
}


def line(delivery_id: int, row_no: int, **cells) -> tuple:
    values = {**GOOD_LINE, **cells}
    return (delivery_id, row_no, *[values[c] for c in SHEET_COLUMNS])


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def delivery(delivery_id: int, file_name: str, received_day: int = 1, header=None, sheets=("SalesData",),
             period="2024-01-01") -> tuple:
    return (
        delivery_id, file_name, datetime.date.fromisoformat(period),
        datetime.datetime(2024, 2, received_day, 12, 0, 0),
        list(sheets), list(header if header is not None else SHEET_COLUMNS), 1000,
    )


def deliveries_df(spark, rows):
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)
