"""Runnable jobs: each takes a session and a data folder and returns the result DataFrame.

The data folder holds the landed ``order_lines``, ``deliveries`` and
``city_regions`` tables as Parquet (see :mod:`salesmart.sources.tables`).
Every job reads the whole tables and derives what it needs from them; the
plans themselves live in :mod:`salesmart.plans` and take DataFrames, so they
can be reused over tables from any other source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import measures as M
from .plans import analytics, audits, changes, cleaning, deliveries, reports, star
from .plans import measures as measure_plans
from .session import reliable_checkpoint, stored
from .sources.tables import read_sources

# The slicer a dashboard applies in the sliced-measures job: returning
# customers in the Central and Eastern regions.
DEFAULT_SLICER = {"CustomerType": ["Returning"], "Region": ["Central", "Eastern"]}


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir, with_regions=False)
    return cleaning.clean_sales(src.deliveries, src.order_lines)


def _materialised_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales written once as Parquet to the checkpoint folder, for jobs that read it several times.

    Building surrogate keys reads the cleaned lines once per dimension and once
    more for the fact; reading a written copy is far cheaper than re-parsing
    the raw cells each time, and it cuts the lineage a lost task would replay.
    """
    return stored(_clean(spark, data_dir), "clean-sales")


def _star(spark: SparkSession, data_dir: str) -> star.Star:
    src = read_sources(spark, data_dir)
    return star.build_star(_materialised_clean(spark, data_dir), src.city_regions)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _materialised_clean(spark, data_dir)
    return star.fact_sales(clean, star.dim_store(clean), star.dim_product(clean))


def _store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per delivery, StoreID and OrderDate: of each line, only its store, date and revenue are typed, and no line is written."""
    return star.keyed_report(
        _clean(spark, data_dir), lambda lines: lines.groupBy("delivery_id", "StoreID", "OrderDate").agg(M.total_revenue().alias("Revenue"))
    )


def _geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines with calendar parts and the Province and Region of their City."""
    from .functions.calendar import calendar_columns

    src = read_sources(spark, data_dir)
    clean = cleaning.clean_sales(src.deliveries, src.order_lines)
    geo = reports.sales_with_geography(clean, star.location_mapping(src.city_regions))
    return geo.select("*", *calendar_columns("OrderDate"))


# ------------------------------------------------------------ deliveries and cleaning


def current_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.current_deliveries(read_sources(spark, data_dir, False).deliveries)


def delivery_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir, False)
    return deliveries.delivery_header_check(src.deliveries, src.order_lines)


def sales_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir, False)
    return deliveries.sales_rule_violations(src.deliveries, src.order_lines)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.source_profile(read_sources(spark, data_dir, False).order_lines)


# ------------------------------------------------------------ star schema


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_store(_clean(spark, data_dir)).table


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_product(_clean(spark, data_dir)).table


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_date(_clean(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir)
    clean = cleaning.clean_sales(src.deliveries, src.order_lines)
    return star.dim_location(clean.select("City"), src.city_regions)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fact(spark, data_dir)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.star_join(_star(spark, data_dir))


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return star.star_integrity_check(s.fact, s.stores.table, s.products.table, s.dates, s.clean)


# ------------------------------------------------------------ measures and reports over clean sales


def measure_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_plans.measure_card(_clean(spark, data_dir))


def sliced_measures(spark: SparkSession, data_dir: str, slicer: dict | None = None) -> DataFrame:
    """The measures over the lines that a slicer keeps: star column -> allowed values."""
    slicer = DEFAULT_SLICER if slicer is None else slicer
    keyed = {"StoreID", "ProductID"} & set(slicer)
    lines = star_join(spark, data_dir) if keyed else _geo(spark, data_dir)
    return measure_plans.measure_card(lines, slicer)


def measures_by_slicer(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_plans.measures_by_slicer(stored(star_join(spark, data_dir), "star-lines"))


def top_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_store(_clean(spark, data_dir))


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.summary_kpis(_clean(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(_clean(spark, data_dir))


def top_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_outlets(_clean(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_revenue(_clean(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(_clean(spark, data_dir))


def product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_kpis(_clean(spark, data_dir))


def category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_profit(_clean(spark, data_dir))


def category_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_contribution(_clean(spark, data_dir))


def category_sales_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_sales_profit(_clean(spark, data_dir))


def performance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.performance_matrix(_clean(spark, data_dir))


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_kpis(_clean(spark, data_dir))


def customer_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_segment_mix(_clean(spark, data_dir))


def weekly_sales_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_sales_pattern(_clean(spark, data_dir))


def retention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retention_trend(_clean(spark, data_dir))


def payment_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_profitability(_clean(spark, data_dir))


def store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_kpis(_clean(spark, data_dir))


def store_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_margin(_clean(spark, data_dir))


def city_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_contribution(_clean(spark, data_dir))


def order_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_time_profile(_clean(spark, data_dir))


def peak_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_order_window(_clean(spark, data_dir))


def weekend_sales_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekend_sales_split(_clean(spark, data_dir))


def year_over_year_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.year_over_year_monthly(_clean(spark, data_dir))


def category_month_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_month_mix(_clean(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_impact(_clean(spark, data_dir))


def product_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_size_mix(_clean(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.basket_size_distribution(_clean(spark, data_dir))


# ------------------------------------------------------------ reports over the fact table


def daily_store_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.keyed_report(_clean(spark, data_dir), reports.daily_store_product_sales)


def store_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.keyed_report(_clean(spark, data_dir), reports.store_month_scorecard)


def payment_mix_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.keyed_report(_clean(spark, data_dir), reports.payment_mix_by_store)


def store_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.keyed_report(_clean(spark, data_dir), reports.store_hour_heatmap)


def store_hour_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _materialised_clean(spark, data_dir)
    manifest = read_sources(spark, data_dir, with_regions=False).deliveries
    return reports.store_hour_staffing(clean, manifest, star.dim_store(clean).table)


# ------------------------------------------------------------ geography


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.regional_performance(_geo(spark, data_dir))


def region_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_month_trend(_geo(spark, data_dir))


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geo_rollup(_geo(spark, data_dir))


def regional_store_share(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir)
    clean = cleaning.clean_sales(src.deliveries, src.order_lines)
    stores = clean.select("Store", "City").distinct()
    return reports.regional_store_share(stores, star.location_mapping(src.city_regions))


# ------------------------------------------------------------ audits


def hour_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir, False)
    return audits.hour_repair_audit(src.deliveries, src.order_lines)


def repeated_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.repeated_line_audit(audits.possible_repeats(_clean(spark, data_dir)))


def late_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir, False)
    clean = cleaning.clean_sales(src.deliveries, src.order_lines)
    return audits.late_line_audit(src.deliveries, clean)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir, False)
    return audits.redelivery_changes(src.deliveries, src.order_lines)


def store_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.store_name_collisions(_clean(spark, data_dir))


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.product_category_conflicts(_clean(spark, data_dir))


def unmapped_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir)
    clean = cleaning.clean_sales(src.deliveries, src.order_lines)
    return audits.unmapped_cities(clean, star.location_mapping(src.city_regions))


def load_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir, False)
    return audits.load_quality_by_month(src.deliveries, src.order_lines)


# ------------------------------------------------------------ changes and their reasons


def month_restatement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir, False)
    return changes.month_restatement_log(src.deliveries, src.order_lines)


def trend_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.trend_drivers(_clean(spark, data_dir))


def store_product_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.store_product_leaders(_clean(spark, data_dir))


def correction_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir, False)
    return changes.correction_worklist(src.deliveries, src.order_lines)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.revenue_bridge(_clean(spark, data_dir))


def label_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.label_spelling_audit(_clean(spark, data_dir))


def swapped_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_sources(spark, data_dir, False)
    return changes.swapped_date_audit(src.deliveries, src.order_lines)


# ------------------------------------------------------------ analytics


def approx_orders_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.keyed_report(_clean(spark, data_dir), analytics.approx_orders_by_store_month)


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.keyed_report(_clean(spark, data_dir), analytics.order_value_quantiles)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_top_products(_fact(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_pairs(_clean(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.frequent_itemsets(_clean(spark, data_dir))


def store_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.store_day_anomalies(_store_days(spark, data_dir))


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return analytics.store_segments(s.fact, s.products.table)


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_revenue_forecast(_store_days(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Past forecasts next to what was sold; the errors per store are written below ``out_root``."""
    from .sources import publish as pub

    days = _store_days(spark, data_dir)
    loaded = read_sources(spark, data_dir, False).deliveries.join(days.select("delivery_id").distinct(), "delivery_id", "left_semi")
    backtest = reliable_checkpoint(analytics.forecast_backtest(days, loaded.agg(F.max("period_start").alias("period_start"))))
    root = out_root or pub.output_root(spark, f"forecast-errors/{pub.new_run_id()}")
    analytics.forecast_errors(backtest).write.parquet(root)
    return backtest


def customer_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_type_model(_fact(spark, data_dir))


# ------------------------------------------------------------ publishing, exports and incremental loads


def sales_star_build(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Build, check and publish the star from the landed tables; rows per published table."""
    from .plans import publishing
    from .sources import publish as pub

    root = out_root or pub.output_root(spark, "star")
    _, counts = publishing.build_and_publish(spark, read_sources(spark, data_dir), root)
    return pub.counts_frame(spark, counts)


def dashboard_refresh(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Compute and publish the tables of all report pages as one set; rows and control sum per table."""
    from .plans import dashboard
    from .sources import publish as pub

    return dashboard.refresh_dashboard(spark, read_sources(spark, data_dir), out_root or pub.output_root(spark, "dashboard"))


def star_csv_export(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Build and publish the star, then export it as CSV; data lines written per table."""
    from .plans import publishing
    from .sources import publish as pub

    base = out_root or pub.output_root(spark, "exports")
    star_root, csv_root = f"{base}/star", f"{base}/csv"
    publishing.build_and_publish(spark, read_sources(spark, data_dir), star_root)
    counts = publishing.export_published_star(spark, star_root, csv_root)
    return pub.counts_frame(spark, counts)


def star_csv_scan(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Export the star as CSV, read it back with explicit types and check the round trip; the fact rows."""
    from .plans import publishing
    from .sources import publish as pub

    base = out_root or pub.output_root(spark, "exports")
    star_root, csv_root = f"{base}/star", f"{base}/csv"
    publishing.build_and_publish(spark, read_sources(spark, data_dir), star_root)
    publishing.export_published_star(spark, star_root, csv_root)
    published = publishing.read_published_star(spark, star_root)
    return publishing.scan_exported_star(spark, csv_root, expected=published)["FactSales"]


def incremental_delivery_merge(
    spark: SparkSession, data_dir: str, state_root: str | None = None, runs: int = 4
) -> DataFrame:
    """Merge the deliveries into a stored cleaned table in ``runs`` arrival-ordered runs; the final table."""
    from .plans import incremental
    from .sources import publish as pub

    src = read_sources(spark, data_dir, with_regions=False)
    root = state_root or pub.output_root(spark, f"incremental/{pub.new_run_id()}")
    cuts = sorted(
        {r[0] for r in src.deliveries.select(
            F.percentile_approx("received_at", [i / runs for i in range(1, runs)], 1000).alias("q")
        ).select(F.explode("q")).collect()}
    ) if runs > 1 else []
    for until in [*cuts, None]:
        incremental.merge_new(spark, root, src.deliveries, src.order_lines, until)
    return incremental.current_lines(spark, root)


def sales_store_compaction(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Fill a stored sales table in one run per quarter of arrival, then rewrite it; its size before and after."""
    from .plans import incremental
    from .sources import publish as pub

    src = read_sources(spark, data_dir, with_regions=False)
    root = state_root or pub.output_root(spark, f"incremental/{pub.new_run_id()}")
    quarters = src.deliveries.groupBy(F.year("received_at"), F.quarter("received_at")).agg(F.max("received_at").alias("until"))
    for row in quarters.orderBy("until").collect():
        incremental.merge_new(spark, root, src.deliveries, src.order_lines, row["until"])
    before = reliable_checkpoint(incremental.store_size(spark, root))
    incremental.compact(spark, root)
    after = incremental.store_size(spark, root)
    return before.select(F.lit("before").alias("state"), "*").union(after.select(F.lit("after"), "*"))


def stable_star_update(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Extend a star in one run per quarter of arrival; every store and product with its lasting key and its lines now."""
    from .plans import stable_star
    from .sources import publish as pub

    src = read_sources(spark, data_dir, with_regions=False)
    root = state_root or pub.output_root(spark, f"stable_star/{pub.new_run_id()}")
    quarter = F.trunc("received_at", "quarter")
    runs = src.deliveries.groupBy(quarter.alias("period")).agg(F.max("received_at").alias("until")).orderBy("period")
    for run in runs.collect():
        stable_star.extend_star(spark, root, src.deliveries, src.order_lines, run["period"], run["until"])
    return stable_star.member_lines(spark, root)


def workbook_landing(spark: SparkSession, folder: str, deliveries: DataFrame, out_dir: str) -> DataFrame:
    """Land every workbook under ``folder`` (one sub-folder per delivery id) as raw worksheet rows.

    Writes the rows and a per-file manifest (sheets, header cells, rows read, error
    of a workbook that could not be opened) under ``out_dir``; returns the rows.
    """
    from .plans import workbook_load

    return workbook_load.land(spark, folder, deliveries, out_dir)[0]


def workbook_sales_load(spark: SparkSession, folder: str, deliveries: DataFrame, out_dir: str, sheet: str) -> DataFrame:
    """Load the workbooks under ``folder`` into the cleaned sales table; rejected ones are listed under ``out_dir``."""
    from .plans import workbook_load

    return workbook_load.load_workbooks(spark, folder, deliveries, out_dir, sheet)[0]


def delivery_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.delivery_arrival_lag(read_sources(spark, data_dir, False).deliveries)


def price_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.price_consistency_audit(_clean(spark, data_dir))
