"""The four report pages as one set of tables, computed from one copy of the sales and published together."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import publish as pub
from ..sources.tables import SourceTables
from . import reports, star
from .cleaning import clean_sales

#: Reports of each page, in order.
PAGES = {
    1: ["summary_kpis", "monthly_trend", "top_outlets", "category_revenue", "top_products"],
    2: ["product_kpis", "category_profit", "category_contribution", "category_sales_profit", "performance_matrix"],
    3: ["customer_kpis", "weekly_sales_pattern", "customer_segment_mix", "retention_trend", "payment_profitability"],
    4: ["store_kpis", "regional_performance", "store_margin", "regional_store_share", "city_contribution"],
}

CONTROL_SCHEMA = "report string, page int, rows bigint, control_revenue decimal(28,2)"


def _report(name: str, clean: DataFrame, regions: DataFrame) -> DataFrame:
    if name == "regional_performance":
        return reports.regional_performance(reports.sales_with_geography(clean, regions))
    if name == "regional_store_share":
        return reports.regional_store_share(clean.select("Store", "City").distinct(), regions)
    return getattr(reports, name)(clean)


def refresh_dashboard(spark: SparkSession, src: SourceTables, root: str) -> DataFrame:
    """Write all report tables into a new run under ``root`` and publish them as one set.

    The cleaned sales are written once; every report reads that copy.  A refresh
    that fails publishes nothing, and readers keep the previous set.  Returns a row per table: its page,
    rows and the sum of its revenue column (null without one), to check the set by.
    """
    run_id = pub.new_run_id()
    base = pub.run_dir(root, run_id)
    staged = os.path.join(base, "staging", "clean_sales")
    clean_sales(src.deliveries, src.order_lines).write.parquet(staged)
    clean, regions = spark.read.parquet(staged), star.location_mapping(src.city_regions)
    controls = []
    for page, names in PAGES.items():
        for name in names:
            report = _report(name, clean, regions)
            revenue = F.sum("revenue") if "revenue" in report.columns else F.max(F.lit(None).cast("decimal(28,2)"))
            seen = pub.write_observed(report, os.path.join(base, "reports", name), metrics={"revenue": revenue})
            controls.append((name, page, seen["rows"], seen["revenue"]))
    table = spark.createDataFrame(controls, CONTROL_SCHEMA)
    table.coalesce(1).write.parquet(os.path.join(base, "controls"))
    pub.mark_complete(spark, root, run_id, {name: rows for name, _, rows, _ in controls})
    return spark.read.parquet(os.path.join(base, "controls"))


def read_dashboard(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The report tables of the newest complete refresh."""
    run_id = pub.latest_complete_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no complete dashboard under {root}")
    base = os.path.join(pub.run_dir(root, run_id), "reports")
    return {name: spark.read.parquet(os.path.join(base, name)) for names in PAGES.values() for name in names}
