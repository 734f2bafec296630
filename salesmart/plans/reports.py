"""Report queries over the cleaned sales: cards, trends, rankings, shares and mixes.

Every report is one grouped aggregate (partial on each partition, final after
a shuffle of one row per group and partition) followed, where needed, by a
window over the aggregated rows: shares and ranks never see order lines.
Distinct order counts are exact; Spark plans them as a two-level aggregate
keyed first by (group, OrderID), so a hot store is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar
from ..functions import measures as M
from ..operators.ranks import with_rank
from ..operators.shares import competition_rank, with_share
from .measures import totals_and_top_store


def _year_month(date="OrderDate") -> list[Column]:
    return [F.year(date).alias("year"), F.month(date).alias("month")]


def summary_kpis(clean: DataFrame) -> DataFrame:
    """One row: revenue, profit, orders, units and margin = profit / revenue."""
    return clean.agg(
        M.total_revenue().alias("revenue"),
        M.total_profit().alias("profit"),
        M.total_orders().alias("orders"),
        M.total_units().alias("units"),
    ).withColumn("margin", M.safe_divide("profit", "revenue"))


def monthly_trend(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Revenue and profit per calendar month (the same month of two years stays apart).

    ``by`` names columns, such as Store or Category, to draw one line for each of their values.
    """
    return (
        clean.groupBy(*by, *_year_month())
        .agg(M.total_revenue().alias("revenue"), M.total_profit().alias("profit"))
        .select(*by, "year", "month", calendar.month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
                "revenue", "profit")
    )


def store_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per Store name (same-named stores in different cities merge)."""
    return clean.groupBy("Store").agg(M.total_revenue().alias("revenue"))


def top_outlets(clean: DataFrame) -> DataFrame:
    """Every store name with its revenue and competition rank (ties share a rank)."""
    return with_rank(store_revenue(clean), "revenue")


def top_store(clean: DataFrame) -> DataFrame:
    """The store name(s) with the highest revenue; ties all returned."""
    return top_outlets(clean).where(F.col("rank") == 1).select("Store", "revenue")


def category_revenue(clean: DataFrame) -> DataFrame:
    return clean.groupBy("Category").agg(M.total_revenue().alias("revenue"))


def top_products(clean: DataFrame, n: int = 10, by: str = "revenue") -> DataFrame:
    """Products (sizes and categories merged) with rank <= n by revenue, profit or units; boundary ties kept."""
    per_product = clean.groupBy("Product").agg(
        M.total_revenue().alias("revenue"),
        M.total_profit().alias("profit"),
        M.total_units().alias("units"),
    )
    ranked = with_rank(per_product, by)
    return ranked.where(F.col("rank") <= n).select("rank", "Product", "revenue", "profit", "units")


def product_kpis(clean: DataFrame) -> DataFrame:
    """One row: revenue, profit, orders, aov = revenue / orders, average_price = revenue / units."""
    return clean.agg(
        M.total_revenue().alias("revenue"),
        M.total_profit().alias("profit"),
        M.total_orders().alias("orders"),
        M.total_units().alias("_units"),
    ).select(
        "revenue", "profit", "orders",
        M.safe_divide("revenue", "orders").alias("aov"),
        M.safe_divide("revenue", "_units").alias("average_price"),
    )


def category_profit(clean: DataFrame) -> DataFrame:
    return clean.groupBy("Category", "Product").agg(M.total_profit().alias("profit"))


def category_contribution(clean: DataFrame) -> DataFrame:
    return with_share(category_revenue(clean), "revenue", "share")


def category_sales_profit(clean: DataFrame) -> DataFrame:
    return clean.groupBy("Category").agg(M.total_revenue().alias("revenue"), M.total_profit().alias("profit"))


def _with_total_row(rolled: DataFrame, total_gid: int, keys: list[str]) -> DataFrame:
    """A rollup over no lines has no total row: merge an empty one into it."""
    empty = {"_gid": F.lit(total_gid), "orders": F.lit(0)}
    total = rolled.sparkSession.range(1).select(*[empty.get(c, F.lit(None)).cast(t).alias(c) for c, t in rolled.dtypes])
    values = [c for c in rolled.columns if c not in ("_gid", *keys)]
    return rolled.unionByName(total).groupBy("_gid", *keys).agg(*[F.max(c).alias(c) for c in values])


def performance_matrix(clean: DataFrame) -> DataFrame:
    """Category x product matrix with category subtotals and a grand total.

    One ``rollup`` pass: each level's figures come from its own lines, so a
    category's distinct orders are not the sum over its products.
    """
    rolled = clean.rollup("Category", "Product").agg(
        F.grouping_id().alias("_gid"),
        M.total_revenue().alias("revenue"),
        M.total_profit().alias("profit"),
        M.total_orders().alias("orders"),
        M.total_units().alias("_units"),
    )
    rolled = _with_total_row(rolled, 3, ["Category", "Product"])
    level = F.when(F.col("_gid") == 0, "product").when(F.col("_gid") == 1, "category").otherwise("total")
    return rolled.select(
        level.alias("level"), "Category", "Product", "revenue", "profit", "orders",
        M.safe_divide("revenue", "_units").alias("avg_price"),
        M.safe_divide("profit", "revenue").alias("margin"),
    )


def customer_kpis(clean: DataFrame) -> DataFrame:
    """One row of customer cards; a customer is an order (there is no customer key)."""
    return clean.agg(
        M.total_orders().alias("total_customers"),
        M.orders_where(F.col("CustomerType") == "Returning").alias("retained"),
        M.orders_where(F.col("CustomerType") == "New").alias("acquired"),
        M.line_count().alias("_lines"),
        M.total_revenue().alias("_revenue"),
    ).select(
        "total_customers", "retained", "acquired",
        M.safe_divide("_lines", "total_customers", 1.0).alias("frequency"),
        M.safe_divide("_revenue", "_lines").alias("avg_spend"),
    )


def customer_segment_mix(clean: DataFrame) -> DataFrame:
    """Per CustomerType: revenue, orders and each type's share of both totals."""
    per_type = clean.groupBy("CustomerType").agg(
        M.total_revenue().alias("revenue"), M.total_orders().alias("orders")
    )
    return with_share(with_share(per_type, "revenue", "revenue_share"), "orders", "order_share")


def weekly_sales_pattern(clean: DataFrame) -> DataFrame:
    per_day = clean.groupBy(calendar.day_name("OrderDate").alias("day_name")).agg(
        M.total_revenue().alias("revenue")
    )
    return per_day.withColumn("rank", competition_rank("revenue"))


def retention_trend(clean: DataFrame) -> DataFrame:
    """Returning and new orders per month, with retention = returning / all orders."""
    return clean.groupBy(*_year_month()).agg(
        M.orders_where(F.col("CustomerType") == "Returning").alias("retained"),
        M.orders_where(F.col("CustomerType") == "New").alias("acquired"),
        M.total_orders().alias("orders"),
    ).withColumn("retention", M.safe_divide("retained", "orders"))


def payment_profitability(clean: DataFrame) -> DataFrame:
    return clean.groupBy("PaymentMethod").agg(
        M.total_revenue().alias("revenue"),
        M.total_profit().alias("profit"),
        M.total_orders().alias("orders"),
    ).select("PaymentMethod", "revenue", "profit", M.safe_divide("profit", "revenue").alias("margin"), "orders")


def store_kpis(clean: DataFrame) -> DataFrame:
    """One row: stores (distinct Store and City), revenue, orders, aov and the top store name.

    A single ``rollup`` over Store yields the per-name revenue (for the top
    store) and the grand totals, so the cleaned lines are read once.
    """
    rolled = clean.rollup("Store").agg(
        F.grouping_id().alias("_gid"),
        F.count_distinct("Store", "City").alias("stores"),
        M.total_revenue().alias("revenue"),
        M.total_orders().alias("orders"),
    )
    card = totals_and_top_store(rolled, ["stores", "revenue", "orders"], "revenue", F.lit(True))
    return card.select(
        F.coalesce("stores", F.lit(0)).alias("stores"),
        "revenue",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        M.safe_divide("revenue", "orders").alias("aov"),
        F.col("top_store_name").alias("top_store"),
    )


def store_margin(clean: DataFrame) -> DataFrame:
    return clean.groupBy("Store").agg(
        M.total_revenue().alias("revenue"), M.total_profit().alias("profit")
    ).withColumn("margin", M.safe_divide("profit", "revenue"))


def city_contribution(clean: DataFrame) -> DataFrame:
    per_city = clean.groupBy("City").agg(M.total_revenue().alias("revenue"))
    return with_share(per_city, "revenue", "share")


def order_time_profile(clean: DataFrame) -> DataFrame:
    return clean.groupBy(calendar.day_name("OrderDate").alias("day_name"), F.col("Hour").alias("hour")).agg(
        M.total_orders().alias("orders"), M.total_revenue().alias("revenue")
    )


def peak_order_window(clean: DataFrame, band_hours: int = 3) -> DataFrame:
    """Fixed bands of ``band_hours`` from midnight, ranked by distinct orders."""
    start = (F.floor(F.col("Hour") / band_hours) * band_hours).cast("int")
    per_band = clean.groupBy(start.alias("start_hour")).agg(
        M.total_orders().alias("orders"), M.total_revenue().alias("revenue")
    )
    return per_band.withColumn("rank", competition_rank("orders"))


def weekend_sales_split(clean: DataFrame) -> DataFrame:
    return clean.groupBy(calendar.is_weekend("OrderDate").alias("is_weekend")).agg(
        M.total_revenue().alias("revenue"),
        M.total_profit().alias("profit"),
        M.total_orders().alias("orders"),
        M.line_count().alias("lines"),
        F.count_distinct("OrderDate").alias("days"),
    ).withColumn("revenue_per_day", M.safe_divide("revenue", "days"))


def year_over_year_monthly(clean: DataFrame) -> DataFrame:
    """Monthly revenue next to the same month one year earlier, with growth."""
    monthly = clean.groupBy(*_year_month()).agg(M.total_revenue().alias("revenue"))
    year_before = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    joined = monthly.withColumn("prior_revenue", F.max("revenue").over(year_before))
    growth = F.when(
        F.col("prior_revenue") != 0,
        (F.col("revenue") - F.col("prior_revenue")).cast("double") / F.col("prior_revenue").cast("double"),
    )
    return joined.select("year", "month", "revenue", "prior_revenue", growth.alias("growth"))


def category_month_mix(clean: DataFrame) -> DataFrame:
    per_cell = clean.groupBy(*_year_month(), "Category").agg(M.total_revenue().alias("revenue"))
    return with_share(per_cell, "revenue", "share", by=["year", "month"])


def discount_impact(clean: DataFrame) -> DataFrame:
    discounted = F.coalesce(F.col("Discount") > 0, F.lit(False))
    return clean.groupBy("Category", discounted.alias("discounted")).agg(
        M.line_count().alias("lines"),
        M.total_revenue().alias("revenue"),
        F.sum("Discount").alias("discount"),
        M.total_profit().alias("profit"),
    ).withColumn("margin", M.safe_divide("profit", "revenue"))


def product_size_mix(clean: DataFrame) -> DataFrame:
    per_size = clean.groupBy("Product", "Size").agg(
        M.total_units().alias("units"), M.total_revenue().alias("revenue")
    )
    return with_share(per_size, "units", "unit_share", by=["Product"])


def basket_size_distribution(clean: DataFrame) -> DataFrame:
    """Orders by their number of lines, with the revenue of the orders of each size."""
    baskets = clean.groupBy("OrderID").agg(M.line_count().alias("size"), M.total_revenue().alias("revenue"))
    return baskets.groupBy(F.col("size").cast("bigint").alias("size")).agg(
        M.line_count().alias("orders"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    ).withColumn("avg_order_value", M.safe_divide("revenue", "orders"))


# ---------------------------------------------------------------- fact-based reports


def daily_store_product_sales(fact: DataFrame) -> DataFrame:
    """The per day, store and product summary that dashboards read instead of the lines."""
    return fact.groupBy("OrderDate", "StoreID", "ProductID").agg(
        M.line_count().alias("lines"),
        M.total_units().alias("units"),
        M.total_revenue().alias("revenue"),
        F.sum("Cost").alias("cost"),
        M.total_profit().alias("profit"),
        F.sum("Discount").alias("discount"),
        M.total_orders().alias("orders"),
    )


def store_month_scorecard(fact: DataFrame) -> DataFrame:
    """Per store and month: sums, orders, margin, rank in the month and change from the month before."""
    monthly = fact.groupBy("StoreID", *_year_month()).agg(
        M.total_revenue().alias("revenue"),
        M.total_profit().alias("profit"),
        M.total_orders().alias("orders"),
    )
    month_before = Window.partitionBy("StoreID").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-1, -1)
    return monthly.withColumn("prev_revenue", F.max("revenue").over(month_before)).select(
        "StoreID", "year", "month", "revenue", "profit", "orders",
        M.safe_divide("profit", "revenue").alias("margin"),
        competition_rank("revenue", by=["year", "month"]).alias("rank"),
        "prev_revenue",
        (F.col("revenue") - F.col("prev_revenue")).alias("change"),
    )


def store_hour_staffing(clean: DataFrame, deliveries: DataFrame, stores: DataFrame, days: int = 84) -> DataFrame:
    """Average orders per trading day for each store, weekday and hour over the last ``days`` days.

    The window ends with the latest month that a loaded delivery covers, so a
    mistyped order date does not move it.  A trading day is one on which the
    store sold anything; one without orders in an hour counts as 0 there.
    """
    latest = deliveries.join(clean.select("delivery_id"), "delivery_id", "left_semi").agg(F.max("period_start")).first()[0]
    end = F.last_day(F.lit(latest).cast("date"))
    hours = (
        clean.where(F.col("OrderDate").between(F.date_sub(end, days - 1), end))
        .groupBy("Store", "City", "OrderDate", "Hour").agg(M.total_orders().alias("orders"))
        .withColumn("day_name", calendar.day_name("OrderDate"))
    )
    # A weekday of one store has one date a week and 24 hours each at most.
    dates = F.size(F.collect_set("OrderDate").over(Window.partitionBy("Store", "City", "day_name")))
    averages = hours.withColumn("trading_days", dates).groupBy("Store", "City", "day_name", "Hour").agg(
        F.sum("orders").alias("orders"), F.max("trading_days").cast("bigint").alias("trading_days")
    )
    return averages.join(stores, ["Store", "City"]).select(
        "StoreID", "day_name", F.col("Hour").alias("hour"), "orders", "trading_days",
        (F.col("orders") / F.col("trading_days")).alias("avg_orders"),
    )


def payment_mix_by_store(fact: DataFrame) -> DataFrame:
    per_cell = fact.groupBy("StoreID", "PaymentMethod").agg(
        M.total_orders().alias("orders"), M.total_revenue().alias("revenue")
    )
    return with_share(per_cell, "revenue", "share", by=["StoreID"])


def store_hour_heatmap(fact: DataFrame) -> DataFrame:
    per_cell = fact.groupBy("StoreID", "Hour").agg(
        M.total_orders().alias("orders"), M.total_revenue().alias("revenue")
    )
    peak = F.col("orders") == F.max("orders").over(Window.partitionBy("StoreID"))
    return per_cell.withColumn("peak", peak)


# ------------------------------------------------------------- geography reports


def sales_with_geography(clean: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleaned lines with Province and Region through the line's City (null when unmapped)."""
    return clean.join(locations, "City", "left")


def regional_performance(geo: DataFrame) -> DataFrame:
    """Revenue, profit and stores with lines per Region; unmapped cities form the null Region."""
    return geo.groupBy("Region").agg(
        M.total_revenue().alias("revenue"),
        M.total_profit().alias("profit"),
        F.count_distinct("Store", "City").alias("stores"),
    )


def region_month_trend(geo: DataFrame) -> DataFrame:
    return geo.groupBy("Region", *_year_month()).agg(
        M.total_revenue().alias("revenue"), M.total_profit().alias("profit"), M.total_orders().alias("orders")
    )


def regional_store_share(stores: DataFrame, mapping: DataFrame) -> DataFrame:
    """Share of the store count per Region (null Region for unmapped cities).

    ``stores`` holds distinct (Store, City) pairs, ``mapping`` the trimmed
    city to province and region mapping.
    """
    per_region = stores.join(mapping, "City", "left").groupBy("Region").agg(
        F.count(F.lit(1)).alias("stores")
    )
    return with_share(per_region, "stores", "share")


def geo_rollup(geo: DataFrame) -> DataFrame:
    """Revenue at city, province, region and total level, ranked both ways within each level."""
    rolled = geo.rollup("Region", "Province", "City").agg(
        F.grouping_id().alias("_gid"), M.total_revenue().alias("revenue")
    )
    rolled = _with_total_row(rolled, 7, ["Region", "Province", "City"])
    level = (
        F.when(F.col("_gid") == 0, "city")
        .when(F.col("_gid") == 1, "province")
        .when(F.col("_gid") == 3, "region")
        .otherwise("total")
    )
    return rolled.withColumn("level", level).select(
        "level", "Region", "Province", "City", "revenue",
        competition_rank("revenue", by=["level"]).alias("rank_top"),
        competition_rank("revenue", by=["level"], descending=False).alias("rank_bottom"),
    )
