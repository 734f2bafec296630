"""CSV exchange of the star tables with desktop reporting tools.

Written CSV: UTF-8 with a byte-order mark, one header line per part file, LF
line ends, no index column, money with exactly two decimals (the columns are
``decimal(18,2)``), dates as ``yyyy-MM-dd``, nulls as empty fields, and fields
holding commas, quotes or line breaks quoted with inner quotes doubled.  The
byte-order mark is written as the first character of the first header name,
so every part file starts with it and readers that skip the header drop it.

Tables are written as part files in parallel; a desktop tool opens the folder
or the caller coalesces first when a single file is wanted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schema import STAR_TABLES
from .publish import write_counted

BOM = "\ufeff"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv_table(df: DataFrame, path: str) -> int:
    """Write one table as CSV (see module notes); returns the data lines written."""
    first = df.columns[0]
    with_bom = df.withColumnRenamed(first, BOM + first)
    return write_counted(with_bom, path, "csv", **CSV_OPTIONS)


def export_star(tables: dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Write each star table to ``out_dir/<table>``; returns data lines per table."""
    return {name: write_csv_table(df, os.path.join(out_dir, name)) for name, df in tables.items()}


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one exported table with an explicit schema; the header line (and its mark) is skipped."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_star(spark: SparkSession, in_dir: str) -> dict[str, DataFrame]:
    """Read all five exported star tables back as typed DataFrames."""
    return {name: read_csv_table(spark, os.path.join(in_dir, name), schema) for name, schema in STAR_TABLES.items()}
