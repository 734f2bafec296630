"""Every query with an SQL formulation returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from salesmart import jobs
from salesmart.plans import duckdb_sql as S

from .compare import assert_same_rows

CASES = {
    "current_deliveries": (jobs.current_deliveries, S.CURRENT_DELIVERIES),
    "delivery_header_check": (jobs.delivery_header_check, S.DELIVERY_HEADER_CHECK),
    "sales_rule_violations": (jobs.sales_rule_violations, S.SALES_RULE_VIOLATIONS),
    "clean_sales": (jobs.clean_sales, S.CLEAN_SALES),
    "source_profile": (jobs.source_profile, S.SOURCE_PROFILE),
    "dim_store": (jobs.dim_store, S.DIM_STORE),
    "dim_product": (jobs.dim_product, S.DIM_PRODUCT),
    "dim_date": (jobs.dim_date, S.DIM_DATE),
    "dim_location": (jobs.dim_location, S.DIM_LOCATION),
    "fact_sales": (jobs.fact_sales, S.FACT_SALES),
    "star_join": (jobs.star_join, S.STAR_JOIN),
    "star_integrity_check": (jobs.star_integrity_check, S.STAR_INTEGRITY_CHECK),
    "measure_card": (jobs.measure_card, S.MEASURE_CARD),
    "sliced_measures": (jobs.sliced_measures, S.SLICED_MEASURES),
    "top_store": (jobs.top_store, S.TOP_STORE),
    "summary_kpis": (jobs.summary_kpis, S.SUMMARY_KPIS),
    "monthly_trend": (jobs.monthly_trend, S.MONTHLY_TREND),
    "top_outlets": (jobs.top_outlets, S.TOP_OUTLETS),
    "category_revenue": (jobs.category_revenue, S.CATEGORY_REVENUE),
    "top_products": (jobs.top_products, S.TOP_PRODUCTS),
    "product_kpis": (jobs.product_kpis, S.PRODUCT_KPIS),
    "category_profit": (jobs.category_profit, S.CATEGORY_PROFIT),
    "category_contribution": (jobs.category_contribution, S.CATEGORY_CONTRIBUTION),
    "category_sales_profit": (jobs.category_sales_profit, S.CATEGORY_SALES_PROFIT),
    "performance_matrix": (jobs.performance_matrix, S.PERFORMANCE_MATRIX),
    "customer_kpis": (jobs.customer_kpis, S.CUSTOMER_KPIS),
    "customer_segment_mix": (jobs.customer_segment_mix, S.CUSTOMER_SEGMENT_MIX),
    "weekly_sales_pattern": (jobs.weekly_sales_pattern, S.WEEKLY_SALES_PATTERN),
    "retention_trend": (jobs.retention_trend, S.RETENTION_TREND),
    "payment_profitability": (jobs.payment_profitability, S.PAYMENT_PROFITABILITY),
    "store_kpis": (jobs.store_kpis, S.STORE_KPIS),
    "store_margin": (jobs.store_margin, S.STORE_MARGIN),
    "city_contribution": (jobs.city_contribution, S.CITY_CONTRIBUTION),
    "order_time_profile": (jobs.order_time_profile, S.ORDER_TIME_PROFILE),
    "peak_order_window": (jobs.peak_order_window, S.PEAK_ORDER_WINDOW),
    "weekend_sales_split": (jobs.weekend_sales_split, S.WEEKEND_SALES_SPLIT),
    "year_over_year_monthly": (jobs.year_over_year_monthly, S.YEAR_OVER_YEAR_MONTHLY),
    "category_month_mix": (jobs.category_month_mix, S.CATEGORY_MONTH_MIX),
    "discount_impact": (jobs.discount_impact, S.DISCOUNT_IMPACT),
    "product_size_mix": (jobs.product_size_mix, S.PRODUCT_SIZE_MIX),
    "basket_size_distribution": (jobs.basket_size_distribution, S.BASKET_SIZE_DISTRIBUTION),
    "daily_store_product_sales": (jobs.daily_store_product_sales, S.DAILY_STORE_PRODUCT_SALES),
    "store_month_scorecard": (jobs.store_month_scorecard, S.STORE_MONTH_SCORECARD),
    "payment_mix_by_store": (jobs.payment_mix_by_store, S.PAYMENT_MIX_BY_STORE),
    "store_hour_heatmap": (jobs.store_hour_heatmap, S.STORE_HOUR_HEATMAP),
    "regional_performance": (jobs.regional_performance, S.REGIONAL_PERFORMANCE),
    "region_month_trend": (jobs.region_month_trend, S.REGION_MONTH_TREND),
    "regional_store_share": (jobs.regional_store_share, S.REGIONAL_STORE_SHARE),
    "geo_rollup": (jobs.geo_rollup, S.GEO_ROLLUP),
    "hour_repair_audit": (jobs.hour_repair_audit, S.HOUR_REPAIR_AUDIT),
    "repeated_line_audit": (jobs.repeated_line_audit, S.REPEATED_LINE_AUDIT),
    "late_line_audit": (jobs.late_line_audit, S.LATE_LINE_AUDIT),
    "redelivery_changes": (jobs.redelivery_changes, S.REDELIVERY_CHANGES),
    "store_name_collisions": (jobs.store_name_collisions, S.STORE_NAME_COLLISIONS),
    "product_category_conflicts": (jobs.product_category_conflicts, S.PRODUCT_CATEGORY_CONFLICTS),
    "unmapped_cities": (jobs.unmapped_cities, S.UNMAPPED_CITIES),
    "load_quality_by_month": (jobs.load_quality_by_month, S.LOAD_QUALITY_BY_MONTH),
    "product_pairs": (jobs.product_pairs, S.PRODUCT_PAIRS),
    "store_day_anomalies": (jobs.store_day_anomalies, S.STORE_DAY_ANOMALIES),
    "delivery_arrival_lag": (jobs.delivery_arrival_lag, S.DELIVERY_ARRIVAL_LAG),
    "month_restatement_log": (jobs.month_restatement_log, S.MONTH_RESTATEMENT_LOG),
    "trend_drivers": (jobs.trend_drivers, S.TREND_DRIVERS),
    "store_product_leaders": (jobs.store_product_leaders, S.STORE_PRODUCT_LEADERS),
    "correction_worklist": (jobs.correction_worklist, S.CORRECTION_WORKLIST),
    "revenue_bridge": (jobs.revenue_bridge, S.REVENUE_BRIDGE),
    "label_spelling_audit": (jobs.label_spelling_audit, S.LABEL_SPELLING_AUDIT),
    "swapped_date_audit": (jobs.swapped_date_audit, S.SWAPPED_DATE_AUDIT),
    "price_consistency_audit": (jobs.price_consistency_audit, S.PRICE_CONSISTENCY_AUDIT),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir), sql, small_dir)
