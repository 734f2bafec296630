"""Column lists, rule names and output types of the sales mart.

The raw worksheet has 22 columns; 17 of them are required for a load.  The
cleaned table, the fact table and the dimensions have fixed column orders so
that exports and round trips are stable.
"""

from __future__ import annotations

# Sheet columns of the sales worksheet, in sheet order.
SHEET_COLUMNS = [
    "OrderID", "OrderDate", "OrderTime", "Year", "Quarter", "Month", "Day", "DayName",
    "Hour", "Store", "City", "Category", "Product", "Size", "Quantity", "UnitPrice",
    "Discount", "Revenue", "Cost", "Profit", "PaymentMethod", "CustomerType",
]

# Columns a delivery's header must carry (after trimming), in reporting order.
REQUIRED_COLUMNS = [
    "OrderID", "OrderDate", "OrderTime", "Hour", "Store", "City", "Category", "Product",
    "Size", "Quantity", "UnitPrice", "Discount", "Revenue", "Cost", "Profit",
    "PaymentMethod", "CustomerType",
]

# The worksheet that holds the order lines.
SALES_SHEET = "SalesData"

MONEY_COLUMNS = ["UnitPrice", "Discount", "Revenue", "Cost", "Profit"]
TEXT_COLUMNS = ["Store", "City", "Category", "Product", "Size", "PaymentMethod", "CustomerType"]

# Cleaning rules in the order they are checked; each maps to its sheet column.
RULES = [
    ("order_date", "OrderDate"),
    ("order_time", "OrderTime"),
    ("quantity", "Quantity"),
    ("order_id", "OrderID"),
    ("unit_price", "UnitPrice"),
    ("discount", "Discount"),
    ("revenue", "Revenue"),
    ("cost", "Cost"),
    ("profit", "Profit"),
    ("store", "Store"),
    ("city", "City"),
    ("category", "Category"),
    ("product", "Product"),
    ("size", "Size"),
    ("payment_method", "PaymentMethod"),
    ("customer_type", "CustomerType"),
]
RULE_NAMES = [name for name, _ in RULES]

MONEY_TYPE = "decimal(18,2)"

CLEAN_COLUMNS = [
    "delivery_id", "row_no", "OrderID", "OrderDate", "OrderTime", "Hour", "Store", "City",
    "Category", "Product", "Size", "Quantity", "UnitPrice", "Discount", "Revenue", "Cost",
    "Profit", "PaymentMethod", "CustomerType",
]

FACT_COLUMNS = [
    "OrderID", "OrderDate", "OrderTime", "Hour", "StoreID", "ProductID", "Quantity",
    "UnitPrice", "Discount", "Revenue", "Cost", "Profit", "PaymentMethod", "CustomerType",
]

FACT_SCHEMA = (
    "OrderID bigint, OrderDate date, OrderTime string, Hour int, StoreID string, "
    "ProductID string, Quantity bigint, UnitPrice decimal(18,2), Discount decimal(18,2), "
    "Revenue decimal(18,2), Cost decimal(18,2), Profit decimal(18,2), "
    "PaymentMethod string, CustomerType string"
)
DIM_STORE_SCHEMA = "StoreID string, Store string, City string"
DIM_PRODUCT_SCHEMA = "ProductID string, Product string, Category string, Size string"
DIM_DATE_SCHEMA = (
    "OrderDate date, Year int, Quarter int, Month string, Day int, DayName string"
)
DIM_LOCATION_SCHEMA = "City string, Province string, Region string"

# Published star tables and their schemas, in publishing order.
STAR_TABLES = {
    "FactSales": FACT_SCHEMA,
    "DimStore": DIM_STORE_SCHEMA,
    "DimProduct": DIM_PRODUCT_SCHEMA,
    "DimDate": DIM_DATE_SCHEMA,
    "DimLocation": DIM_LOCATION_SCHEMA,
}

# Raw worksheet row as landed: delivery, worksheet row and the 22 sheet cells.
LANDED_SCHEMA = (
    "delivery_id bigint, row_no bigint, OrderID bigint, OrderDate string, OrderTime string, "
    "Year int, Quarter int, Month string, Day int, DayName string, Hour string, "
    "Store string, City string, Category string, Product string, Size string, "
    "Quantity string, UnitPrice double, Discount double, Revenue double, Cost double, "
    "Profit double, PaymentMethod string, CustomerType string"
)
