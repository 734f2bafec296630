"""Analytics over the fact and cleaned sales: sketches, baskets, anomalies, segments, forecasts.

Approximate answers use mergeable sketches (HLL for distinct orders, the
Greenwald-Khanna summary of ``percentile_approx`` for quantiles), which Spark
combines map-side, so a hot store or product never gathers its raw rows in one
task.  Basket analysis works on each order's deduplicated product set, whose
size is bounded by the menu, not by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar
from ..functions import measures as M
from ..operators import itemsets as itemset_ops
from ..session import reliable_checkpoint, stored


# ------------------------------------------------------------------ sketches


def approx_orders_by_store_month(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct orders per store and month from HLL sketches (about 1% error).

    Sketches merge, so the same aggregate can be kept per day and unioned to
    months or years without rescanning lines.
    """
    return fact.groupBy("StoreID", F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("OrderID", lg_config_k)).alias("orders_approx")
    )


def order_value_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per store.

    Orders are first summed per (store, order); the quantile summary is then
    built with partial aggregation per store, so a busy store is merged from
    many small summaries.
    """
    orders = fact.groupBy("StoreID", "OrderID").agg(F.sum("Revenue").cast("double").alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("StoreID").agg(M.line_count().alias("orders"), q.alias("_q")).select(
        "StoreID", "orders",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_products(fact: DataFrame, share: float = 0.02) -> DataFrame:
    """Products holding at least ``share`` of all lines, with their line counts.

    One pass: each task keeps one counter per product it sees (partial
    aggregation), the counters are merged per product, and the threshold is
    applied against the total of those merged counters.  The counts are exact,
    which is within any error bound an approximate answer must meet.
    """
    counts = fact.groupBy("ProductID").agg(M.line_count().alias("est_lines"))
    total = F.sum("est_lines").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col("est_lines") >= F.lit(share) * F.col("_total"))
        .select("ProductID", "est_lines")
    )


# ------------------------------------------------------------------ baskets


def order_items(clean: DataFrame) -> DataFrame:
    """Distinct (OrderID, Product) pairs: each order's item set, sizes merged."""
    return clean.select("OrderID", "Product").distinct()


def product_pairs(clean: DataFrame) -> DataFrame:
    """Pairs of products bought in the same order with orders, support and lift.

    The item table is read three times (pairs, single supports, order count),
    so it is written to the checkpoint folder once first.
    """
    items = reliable_checkpoint(order_items(clean))
    return itemset_ops.pair_counts(items, "OrderID", "Product", "product_a", "product_b")


def frequent_itemsets(clean: DataFrame, min_support: float = 0.01) -> DataFrame:
    """All product sets in at least ``min_support`` of orders, found level by level."""
    return itemset_ops.frequent_itemsets(clean, "OrderID", "Product", min_support)


# ------------------------------------------------------------------ anomalies


def store_day_anomalies(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Store days whose revenue lies more than ``threshold`` standard deviations from the store's mean."""
    daily = fact.groupBy("StoreID", "OrderDate").agg(M.total_revenue().cast("decimal(28,2)").alias("revenue"))
    per_store = Window.partitionBy("StoreID")
    x = F.col("revenue").cast("double")
    scored = daily.withColumn("_mean", F.avg(x).over(per_store)).withColumn("_sd", F.stddev_pop(x).over(per_store))
    z = (x - F.col("_mean")) / F.col("_sd")
    return (
        scored.where(F.col("_sd") > 0)
        .withColumn("z", z)
        .where(F.abs("z") > threshold)
        .select("StoreID", "OrderDate", "revenue", "z")
    )


# ------------------------------------------------------------------ segments


def store_profiles(fact: DataFrame, products: DataFrame) -> DataFrame:
    """One row per store: its revenue shares by hour of day, weekday and category.

    Shares are pivoted from small aggregates (store x hour, store x weekday,
    store x category), never from lines.
    """
    by_hour = _shares(fact.groupBy("StoreID", "Hour").agg(F.sum("Revenue").alias("r")), "Hour", "h")
    by_day = _shares(
        fact.groupBy("StoreID", F.weekday("OrderDate").alias("wd")).agg(F.sum("Revenue").alias("r")), "wd", "d"
    )
    with_cat = fact.select("StoreID", "ProductID", "Revenue").join(
        products.select("ProductID", "Category"), "ProductID"
    )
    by_cat = _shares(with_cat.groupBy("StoreID", "Category").agg(F.sum("Revenue").alias("r")), "Category", "c")
    return by_hour.join(by_day, "StoreID", "full_outer").join(by_cat, "StoreID", "full_outer").na.fill(0.0)


def _shares(per_cell: DataFrame, key: str, prefix: str) -> DataFrame:
    share = M.safe_divide(F.col("r"), F.sum("r").over(Window.partitionBy("StoreID")))
    cells = per_cell.select("StoreID", F.concat(F.lit(prefix + "_"), F.col(key).cast("string")).alias("k"), share.alias("s"))
    return cells.groupBy("StoreID").pivot("k").agg(F.first("s"))


def store_segments(fact: DataFrame, products: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster stores by their hourly, weekday and category revenue profiles (Spark ML k-means).

    Returns StoreID, segment, the store's revenue and orders, and its busiest
    hour, so each segment can be read and targeted.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    # One row per store, which every pass of the clustering reads.
    profiles = reliable_checkpoint(store_profiles(fact, products))
    feature_cols = sorted(c for c in profiles.columns if c != "StoreID")
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(profiles)
    n_stores = vectors.count()
    if n_stores >= 2:
        model = KMeans(k=min(k, n_stores), seed=seed, featuresCol="features", predictionCol="segment")
        segments = model.fit(vectors).transform(vectors)
    else:
        segments = vectors.withColumn("segment", F.lit(0))  # one store or none: a single segment
    totals = fact.groupBy("StoreID").agg(M.total_revenue().alias("revenue"), M.total_orders().alias("orders"))
    by_hour = fact.groupBy("StoreID", "Hour").agg(F.sum("Revenue").alias("_r"))
    peak = by_hour.groupBy("StoreID").agg(F.max_by("Hour", F.struct("_r", F.negative("Hour"))).alias("peak_hour"))
    return (
        segments.select("StoreID", F.col("segment").cast("int").alias("segment"))
        .join(totals, "StoreID", "left")
        .join(peak, "StoreID", "left")
    )


# ------------------------------------------------------------------ forecast


#: Days after which a day of a store's history counts half.
LEVEL_HALF_LIFE = 60


def _season(history: DataFrame) -> DataFrame:
    """Factor per cutoff and calendar month: how far the month lies from the year around it, in the years known.

    The chain's average revenue per store and day is compared with its centred
    twelve-month average.  A month that no full year surrounds yet has no factor.
    """
    m = (F.year("OrderDate") * 12 + F.month("OrderDate")).alias("m")
    months = history.groupBy("cutoff", m).agg(F.avg("y").alias("y"))
    # One row per month of the history.
    order = Window.partitionBy("cutoff").orderBy("m")
    year = (F.avg("y").over(order.rangeBetween(-6, 5)) + F.avg("y").over(order.rangeBetween(-5, 6))) / 2
    full = F.count("y").over(order.rangeBetween(-6, 6)) == 13
    ratio = F.when(full & (year > 0), F.col("y") / year)
    seen = months.select("cutoff", F.pmod(F.col("m") - 1, F.lit(12)).alias("month"), ratio.alias("ratio"))
    return seen.groupBy("cutoff", "month").agg(F.avg("ratio").alias("season")).where("season > 0")


def forecast_revenue(daily: DataFrame, cutoffs: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast every store's revenue of the days after each ``cutoff`` from only the sales up to it.

    ``daily`` has StoreID, OrderDate and revenue.  A forecast is the store's recent
    level, times its factor for the weekday, times the chain's factor for the
    month.  Level and weekday factors are ratios of weighted sums, in which old
    days count less.  Days without sales since a store's first one count as zero,
    so a store that has closed fades out.
    """
    known = daily.select("StoreID", "OrderDate", F.col("revenue").cast("double").alias("y"))
    # A handful of dates.
    series = known.groupBy("StoreID").agg(F.min("OrderDate").alias("first")).join(F.broadcast(cutoffs), F.col("first") <= F.col("cutoff"))
    days = series.select("StoreID", "cutoff", F.explode(F.sequence("first", "cutoff")).alias("OrderDate"))
    history = reliable_checkpoint(days.join(known, ["StoreID", "OrderDate"], "left").na.fill(0.0, ["y"]))
    # At most twelve rows per cutoff.
    season = F.broadcast(reliable_checkpoint(_season(history)))

    def with_season(df: DataFrame) -> DataFrame:
        placed = df.withColumn("month", F.month("OrderDate") - 1).join(season, ["cutoff", "month"], "left")
        return placed.withColumn("season", F.coalesce("season", F.lit(1.0))).withColumn("weekday", F.weekday("OrderDate"))

    weight = F.pow(F.lit(0.5), F.datediff("cutoff", "OrderDate") / LEVEL_HALF_LIFE)
    by_weekday = with_season(history).groupBy("StoreID", "cutoff", "weekday").agg(
        F.sum(weight * F.col("y")).alias("sold"), F.sum(weight * F.col("season")).alias("days")
    )
    # Seven rows per store and cutoff.
    store = Window.partitionBy("StoreID", "cutoff")
    level = F.sum("sold").over(store) / F.sum("days").over(store)
    factors = by_weekday.select("StoreID", "cutoff", "weekday", level.alias("level"), (F.col("sold") / F.col("days")).alias("weekday_level"))
    ahead = F.explode(F.sequence(F.date_add("cutoff", 1), F.date_add("cutoff", horizon_days)))
    levels = factors.groupBy("StoreID", "cutoff").agg(
        F.max("level").alias("level"), F.map_from_entries(F.collect_list(F.struct("weekday", "weekday_level"))).alias("by_weekday")
    )
    future = with_season(levels.select("*", ahead.alias("OrderDate")))
    weekday = M.safe_divide(F.coalesce(F.col("by_weekday")[F.col("weekday")], F.col("level")), F.col("level"), 1.0)
    return future.select(
        "StoreID", "cutoff", "OrderDate", (F.col("level") * weekday * F.col("season")).alias("forecast"),
        "level", weekday.alias("weekday_factor"), F.col("season").alias("season_factor"),
    )


def _daily(fact: DataFrame) -> DataFrame:
    return reliable_checkpoint(fact.groupBy("StoreID", "OrderDate").agg(M.total_revenue().cast("decimal(28,2)").alias("revenue")))


def daily_revenue_forecast(fact: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast daily revenue per store for the ``horizon_days`` after the last day with sales."""
    daily = _daily(fact)
    last = daily.agg(F.max("OrderDate").alias("cutoff")).where("cutoff is not null")
    return forecast_revenue(daily, last, horizon_days).select(
        "StoreID", "OrderDate", calendar.day_name("OrderDate").alias("day_name"), F.col("forecast").alias("forecast_revenue"),
        "level", "weekday_factor", "season_factor",
    )


def forecast_backtest(fact: DataFrame, latest_month: DataFrame, months: int = 6, horizon_days: int = 28) -> DataFrame:
    """What the forecast would have said at the end of each of the ``months`` before the latest, next to what was sold.

    ``latest_month`` is one row with the first day of the latest month (``period_start``).
    ``naive`` is the store's revenue 28 days before, which a useful forecast must beat.
    """
    daily = _daily(fact)
    ends = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda back: F.date_sub(F.add_months("period_start", -back), 1))
    cutoffs = latest_month.where("period_start is not null").select(F.explode(ends).alias("cutoff"))
    told = forecast_revenue(daily, cutoffs, horizon_days).select("StoreID", "cutoff", "OrderDate", "forecast")
    before = daily.select("StoreID", F.date_add("OrderDate", 28).alias("OrderDate"), F.col("revenue").alias("naive"))
    both = told.join(daily, ["StoreID", "OrderDate"], "left").join(before, ["StoreID", "OrderDate"], "left")
    zero = F.lit(0).cast("decimal(28,2)")
    return both.select(
        "StoreID", "cutoff", "OrderDate", F.coalesce("revenue", zero).alias("revenue"), "forecast", F.coalesce("naive", zero).alias("naive")
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Root mean squared error of the forecast and of the naive one, per store."""
    def error(column: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(column).cast("double") - F.col("revenue").cast("double"), 2)))

    return backtest.groupBy("StoreID").agg(error("forecast").alias("forecast_error"), error("naive").alias("naive_error"))


# ------------------------------------------------------------------ customer type model


def order_features(fact: DataFrame) -> DataFrame:
    """One row per order of a New or Returning customer with store, time, basket and payment."""
    orders = fact.where(F.col("CustomerType").isin("New", "Returning")).groupBy("OrderID").agg(
        F.first("StoreID").alias("StoreID"),
        F.first("PaymentMethod").alias("PaymentMethod"),
        F.min("Hour").alias("hour"),
        F.weekday(F.min("OrderDate")).alias("weekday"),
        F.month(F.min("OrderDate")).alias("month"),
        M.line_count().alias("lines"),
        F.sum("Quantity").cast("double").alias("units"),
        F.sum("Revenue").cast("double").alias("revenue"),
        F.sum("Discount").cast("double").alias("discount"),
        F.max(F.when(F.col("CustomerType") == "Returning", 1.0).otherwise(0.0)).alias("label"),
    )
    return orders


def customer_type_model(fact: DataFrame, test_share: float = 0.2, seed: int = 5) -> DataFrame:
    """Train a logistic regression that tells returning from new customers' orders.

    Orders are split into training and held-out sets by a hash of OrderID
    (stable across runs).  Returns one row per split with its orders, the
    share of returning orders, the model's accuracy and area under the ROC
    curve, so the model is judged on orders it never saw.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    split = F.when(F.pmod(F.xxhash64("OrderID", F.lit(seed)), F.lit(1000)) < int(test_share * 1000), "test").otherwise("train")
    # Indexing, training and judging read the orders many times.
    data = stored(order_features(fact).withColumn("split", split), "order-features")
    cats = ["StoreID", "PaymentMethod", "hour", "weekday", "month"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep")
    numeric = ["lines", "units", "revenue", "discount"]
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    spark = fact.sparkSession
    schema = "split string, orders bigint, returning_share double, accuracy double, auc double"
    train = data.where("split = 'train'")
    if train.select("label").distinct().count() < 2:
        # Nothing to learn from (no orders, or only one customer type): report the split sizes only.
        sizes = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
        return spark.createDataFrame([(s, int(sizes.get(s, 0)), None, None, None) for s in ("train", "test")], schema)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)
    scored = model.transform(data)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    rows = []
    for split in ("train", "test"):
        part = scored.where(F.col("split") == split)
        stats = part.agg(
            M.line_count().alias("orders"),
            F.avg("label").alias("returning_share"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        ).first()
        labels = part.select("label").distinct().count()
        auc = evaluator.evaluate(part) if labels == 2 else None
        rows.append((split, int(stats["orders"]), stats["returning_share"], stats["accuracy"], auc))
    return spark.createDataFrame(rows, schema)
