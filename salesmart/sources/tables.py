"""Reading the landed source tables of the sales mart.

A data folder holds one Parquet table per source:

* ``order_lines``: one row per worksheet data row of a delivered file, cells as typed;
* ``deliveries``: one row per delivered workbook (file name, covered month,
  arrival time, sheet names and header cells);
* ``city_regions``: the hand-kept mapping of city to province and region.

Readers are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class SourceTables:
    """The three raw inputs of one load."""

    order_lines: DataFrame
    deliveries: DataFrame
    city_regions: DataFrame | None = None


def read_sources(spark: SparkSession, data_dir: str, with_regions: bool = True) -> SourceTables:
    regions = read_table(spark, data_dir, "city_regions") if with_regions else None
    return SourceTables(
        order_lines=read_table(spark, data_dir, "order_lines"),
        deliveries=read_table(spark, data_dir, "deliveries"),
        city_regions=regions,
    )
