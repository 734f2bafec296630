"""What changed and why: restated months, drivers of a month's change, local best-sellers, files to correct.

Each report aggregates the cleaned lines once and works on the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cells
from ..functions import measures as M
from ..operators.joins import lookup_join
from ..operators.ranks import with_rank
from ..session import reliable_checkpoint
from . import star
from .cleaning import accepted_lines, clean_sales
from .deliveries import delivery_status, well_formed_deliveries


def month_restatement_log(deliveries: DataFrame, order_lines: DataFrame) -> DataFrame:
    """How each month's revenue and lines changed, day by day, as files arrived and were delivered again.

    A delivery holds from the day it arrives until the next one of its file
    name, which replaces it even when it is rejected.  So its sums per month are
    added on the first day and taken off on the last; running sums over these
    changes give what was known at the end of each day.
    """
    sums = accepted_lines(well_formed_deliveries(deliveries), order_lines).groupBy(
        "delivery_id", F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month")
    ).agg(M.total_revenue().alias("revenue"), M.line_count().alias("lines"))
    following = F.lead("received_at").over(Window.partitionBy("file_name").orderBy("received_at", "delivery_id"))
    held = deliveries.select("delivery_id", F.to_date("received_at").alias("first"), F.to_date(following).alias("last"))
    turns = F.explode(F.array(
        F.struct(F.col("first").alias("known_on"), F.lit(1).alias("sign")), F.struct(F.col("last").alias("known_on"), F.lit(-1).alias("sign"))
    ))
    changes = (
        sums.join(held.select("delivery_id", turns.alias("turn")).where("turn.known_on is not null"), "delivery_id")
        .groupBy("year", "month", "turn.known_on")
        .agg(F.sum(F.col("revenue") * F.col("turn.sign")).alias("revenue"), F.sum(F.col("lines") * F.col("turn.sign")).alias("lines"))
        .where("revenue <> 0 or lines <> 0")
    )
    # A month has at most one row per day.
    so_far = Window.partitionBy("year", "month").orderBy("known_on")
    return changes.select(
        "year", "month", "known_on",
        F.sum("revenue").over(so_far).cast("decimal(28,2)").alias("revenue"), F.sum("lines").over(so_far).alias("lines"),
        F.col("revenue").cast("decimal(29,2)").alias("revenue_change"), F.col("lines").alias("lines_change"),
    )


def _with_store_ids(rows: DataFrame) -> DataFrame:
    """Add StoreID by Store and City; rows without a store have none.  Every store must occur."""
    stores = star.dim_store(rows.where("Store is not null").select("Store", "City"))
    return lookup_join(rows, stores.table, star.STORE_KEYS, "left", stores.rows)


def trend_drivers(clean: DataFrame) -> DataFrame:
    """Revenue and profit per month, of each store and each category, with its part in the month's change.

    Each member's sums count once for their month and once as what the next
    month is compared with, so a member that stops selling still has a row.
    """
    sums = ["revenue", "profit"]
    month = F.year("OrderDate") * 12 + F.month("OrderDate") - 1
    lines = clean.withColumn("_month", month)
    keys = ["Store", "City", "Category", "_month"]
    members = lines.groupingSets([("Store", "City", "_month"), ("Category", "_month")], *keys).agg(
        M.total_revenue().alias("revenue"), M.total_profit().alias("profit")
    )
    members = reliable_checkpoint(members)
    first, last = members.agg(F.min("_month"), F.max("_month")).first()
    here = F.struct(F.col("_month").alias("at"), *sums, *[F.lit(0).cast("decimal(28,2)").alias(f"{c}_before") for c in sums])
    after = F.struct((F.col("_month") + 1).alias("at"), *[F.lit(0).cast("decimal(28,2)").alias(c) for c in sums], *[F.col(c).alias(f"{c}_before") for c in sums])
    months = (
        _with_store_ids(members)
        .select(
            F.when(F.col("StoreID").isNull(), "category").otherwise("store").alias("breakdown"),
            F.coalesce("StoreID", "Category").alias("member"), F.explode(F.array(here, after)).alias("m"),
        )
        .groupBy("breakdown", "member", "m.at")
        .agg(*[F.sum(f"m.{c}").alias(c) for c in (*sums, "revenue_before", "profit_before")])
        .where(F.col("at") <= F.lit(last))
    )
    later = F.col("at") > F.lit(first)
    changes = {f"{c}_change": F.when(later, F.col(c) - F.col(f"{c}_before")).cast("decimal(29,2)") for c in sums}
    # One row per store or category.
    rank = F.rank().over(Window.partitionBy("breakdown", "at").orderBy(F.abs("revenue_change").desc()))
    return months.withColumns(changes).select(
        "breakdown", "member", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"),
        *[F.col(c).cast("decimal(28,2)").alias(c) for c in sums], *changes, F.when(later, rank).cast("int").alias("driver_rank"),
    )


def store_product_leaders(clean: DataFrame, n: int = 10) -> DataFrame:
    """Products with rank up to ``n`` by revenue, profit and units, in each store and over all (StoreID null), ties kept.

    Stores keep only their leaders before products are put in order, and the
    ranks over all products are computed in ranges.
    """
    sums = {"revenue": M.total_revenue(), "profit": M.total_profit(), "units": M.total_units()}
    totals = clean.groupingSets([("Store", "City", "Product"), ("Product",)], "Store", "City", "Product").agg(
        *[total.cast("decimal(28,2)").alias(name) for name, total in sums.items()]
    )
    totals = _with_store_ids(reliable_checkpoint(totals))
    values = totals.select("StoreID", "Product", F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in sums])).alias("v"))
    values = values.select("StoreID", "v.measure", "Product", "v.value")
    chain = with_rank(values.where("StoreID is null"), "value", by=("measure",), name="chain_rank")
    rank = F.rank().over(Window.partitionBy("StoreID", "measure").orderBy(F.col("value").desc()))
    local = values.where("StoreID is not null").withColumn("rank", rank).where(F.col("rank") <= n)
    local = local.join(chain.select("measure", "Product", "chain_rank"), ["measure", "Product"])
    overall = chain.where(F.col("chain_rank") <= n).withColumn("rank", F.col("chain_rank"))
    columns = ["StoreID", "measure", "Product", "value", "rank", "chain_rank"]
    return overall.select(*columns).union(local.select(*columns))


def correction_worklist(deliveries: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Rejected current deliveries by the revenue they keep out of the reports, whatever else is wrong with a line."""
    status = delivery_status(deliveries, order_lines, held=F.sum(cells.round_money("Revenue"))).where("not accepted")
    well_formed = F.col("status") == "ok"
    rejected = status.select(
        "delivery_id", "file_name", "period_start", F.when(well_formed, "bad_rows").otherwise(F.col("status")).alias("reason"),
        F.col("data_rows").alias("lines"), F.when(well_formed, F.col("failing_lines")).alias("bad_lines"),
        F.coalesce("held", F.lit(0)).cast("decimal(28,2)").alias("held_revenue"),
    )
    return with_rank(rejected, "held_revenue")


def swapped_date_audit(deliveries: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Loaded files with dates typed day first that were read as month first, into a month the file doesn't cover.

    ``day_first_lines`` counts dates that can only be read day first, which show how the till types.
    """
    text = cells.trim_ws("OrderDate")
    numbers = F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.split(text, "/").cast("array<int>"))
    lines = clean_sales(deliveries, order_lines, more=(numbers.alias("typed"),)).join(
        deliveries.select("delivery_id", "file_name", "period_start"), "delivery_id"
    )
    first, second, year = (F.col("typed")[i] for i in range(3))

    def covered(y: Column, m: Column) -> Column:
        return (y == F.year("period_start")) & (m == F.month("period_start"))

    misread = (first <= 12) & (second <= 12) & ~covered(F.year("OrderDate"), F.month("OrderDate")) & covered(year, second)
    return lines.groupBy("delivery_id", "file_name", "period_start").agg(
        F.count_if(misread).alias("misread_lines"), F.sum(F.when(misread, F.col("Revenue"))).cast("decimal(28,2)").alias("misread_revenue"),
        F.count_if(first > 12).alias("day_first_lines"),
    ).where("misread_lines > 0")


def revenue_bridge(clean: DataFrame) -> DataFrame:
    """Why each month's revenue differs from the same month a year before: stores, range, volume, mix and price.

    Stores that sold in one of the two months only make the store effect.  In the
    other stores, items (a product in a size) without units in one of the months
    make the range effect.  For the rest, the volume effect is what the change in
    units is worth at last year's average price, the mix effect what the items'
    new shares of the units add at last year's item prices, and the price effect
    what is left.  The five add up to the change.

    Every month counts as itself and as the year before of a later month, so one
    aggregation per item brings both years together, and each further step works
    on its result.
    """
    month = F.year("OrderDate") * 12 + F.month("OrderDate") - 1
    items = clean.groupBy(month.alias("m"), "Store", "City", "Product", "Size").agg(
        F.sum("Quantity").alias("u"), M.total_revenue().alias("r")
    )
    turns = F.explode(F.array(F.struct(F.col("m").alias("m"), F.lit(True).alias("now")), F.struct((F.col("m") + 12).alias("m"), F.lit(False).alias("now"))))
    turned = items.select(turns.alias("t"), "Store", "City", "Product", "Size", "u", "r").select("t.*", "Store", "City", "Product", "Size", "u", "r")

    def total(column: str, now: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("now") == now, F.col(column))), F.lit(0))

    paired = turned.groupBy("m", "Store", "City", "Product", "Size").agg(
        *[total(c, now).alias(f"{c}{int(now)}") for c in ("u", "r") for now in (True, False)],
        F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"),
    )
    same = (F.col("u1") != 0) & (F.col("u0") != 0)
    change = F.col("r1") - F.col("r0")
    sums = [F.sum(F.when(same, F.col(c))).alias(c) for c in ("u1", "u0", "r1", "r0")]
    at_old_prices = F.sum(F.when(same, F.col("u1") * F.col("r0").cast("double") / F.col("u0"))).alias("b")
    stores = paired.groupBy("m", "Store", "City").agg(
        F.bool_or("now").alias("now"), F.bool_or("before").alias("before"), F.sum(change).alias("change"),
        F.sum(F.when(~same, change)).alias("unmatched"), *sums, at_old_prices,
    )
    both = F.col("now") & F.col("before")
    months = stores.groupBy("m").agg(
        F.bool_or("now").alias("now"), F.bool_or("before").alias("before"), F.sum("change").alias("revenue_change"),
        F.sum(F.when(~both, F.col("change"))).alias("store_effect"), F.sum(F.when(both, F.col("unmatched"))).alias("range_effect"),
        *[F.sum(c).alias(c) for c in ("u1", "u0", "r1", "r0", "b")],
    ).where("now and before")
    r0, r1 = F.col("r0").cast("double"), F.col("r1").cast("double")
    at_old_mix = r0 * F.col("u1") / F.nullif(F.col("u0"), F.lit(0))
    money = [F.coalesce(c, F.lit(0)).cast("decimal(29,2)").alias(c) for c in ("revenue_change", "store_effect", "range_effect")]
    effects = {"volume_effect": at_old_mix - r0, "mix_effect": F.col("b") - at_old_mix, "price_effect": r1 - F.col("b")}
    return months.select(
        F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("month"), *money,
        *[F.coalesce(effect, F.lit(0.0)).alias(name) for name, effect in effects.items()],
    )
