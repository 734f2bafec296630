"""The thirteen reusable measures as one card, with or without a dashboard slicer.

A slicer maps attribute columns to allowed values (AND across columns, OR
within one).  As in the dashboard, the numerators of the new- and
returning-customer revenue shares replace a CustomerType condition of the
slicer instead of intersecting with it, while keeping every other condition.
Everything is computed in one pass: the non-CustomerType conditions filter the
lines, and the CustomerType condition becomes a flag inside each aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import measures as M

CUSTOMER_TYPE = "CustomerType"

MEASURE_COLUMNS = [
    "total_revenue", "total_profit", "total_units", "total_orders", "aov", "average_price",
    "avg_customer_spend", "lines_per_order", "new_rev_pct", "returning_rev_pct", "profit_margin",
    "top_store_name", "top_store_sales",
]


def slice_condition(slicer: Mapping[str, Sequence]) -> Column:
    """AND over columns of ``col IN values``; an empty slicer keeps everything."""
    cond = F.lit(True)
    for column, values in slicer.items():
        cond = cond & F.col(column).isin(list(values))
    return cond


def _type_revenue(customer_type: str) -> Column:
    """Revenue of lines of one customer type (0 when there are none)."""
    return F.coalesce(F.sum(F.when(F.col(CUSTOMER_TYPE) == customer_type, F.col("Revenue"))), F.lit(0))


def totals_and_top_store(rolled: DataFrame, totals: list[str], value: str, counts: Column) -> DataFrame:
    """One row: the ``totals`` of a rollup over Store, and the store with the highest ``value``.

    ``rolled`` holds a row per store and a total row, told apart by ``_gid``.
    Only stores for which ``counts`` holds can be first.  Among tied stores the
    first name stands for all, and ``top_store_sales`` adds them up.  Stores are
    put together by value first, so no task sees them all.
    """
    store = (F.col("_gid") == 0) & counts
    levels = rolled.groupBy(F.when(store, F.col(value)).alias("_level")).agg(
        F.min(F.when(store, F.col("Store"))).alias("_name"),
        F.sum(F.when(store, F.col(value))).alias("_sales"),
        *[F.max(F.when(F.col("_gid") == 1, F.col(c))).alias(c) for c in totals],
    )
    first = F.when(F.col("_level").isNotNull(), F.struct("_level", "_name", "_sales"))
    card = levels.agg(F.max(first).alias("_top"), *[F.max(c).alias(c) for c in totals])
    return card.select(*totals, F.col("_top._name").alias("top_store_name"), F.col("_top._sales").alias("top_store_sales"))


def measure_card(lines: DataFrame, slicer: Mapping[str, Sequence] | None = None) -> DataFrame:
    """All thirteen measures over ``lines`` under ``slicer`` in one row.

    An empty slice gives null sums, zero counts, zero ratios, lines_per_order 1
    and a null top store.
    """
    slicer = dict(slicer or {})
    type_values = slicer.pop(CUSTOMER_TYPE, None)
    base = lines.where(slice_condition(slicer)) if slicer else lines
    in_slice = F.col(CUSTOMER_TYPE).isin(list(type_values)) if type_values is not None else F.lit(True)
    inside = base.withColumn("_in", F.coalesce(in_slice, F.lit(False)))

    def when_in(c: str) -> Column:
        return F.when(F.col("_in"), F.col(c))

    # One pass: rollup gives a row per store (for the top store) and a grand
    # total row (for the card); the final aggregate reads those few rows.
    rolled = inside.rollup("Store").agg(
        F.grouping_id().alias("_gid"),
        F.sum(when_in("Revenue")).alias("total_revenue"),
        F.sum(when_in("Profit")).alias("total_profit"),
        F.sum(when_in("Quantity")).cast("bigint").alias("total_units"),
        F.count_distinct(when_in("OrderID")).alias("total_orders"),
        F.count_if(F.col("_in")).alias("_lines"),
        _type_revenue("New").alias("_new_revenue"),
        _type_revenue("Returning").alias("_returning_revenue"),
    )
    totals = ["total_revenue", "total_profit", "total_units", "total_orders", "_lines", "_new_revenue", "_returning_revenue"]
    card = totals_and_top_store(rolled, totals, "total_revenue", F.col("_lines") > 0)
    return card.select(*_card_columns())


def _card_columns() -> list[Column]:
    """The thirteen measures from their sums, counts and top store."""
    return [
        F.col("total_revenue"), F.col("total_profit"), F.col("total_units"),
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        M.safe_divide("total_revenue", "total_orders").alias("aov"),
        M.safe_divide("total_revenue", "total_units").alias("average_price"),
        M.safe_divide("total_revenue", "_lines").alias("avg_customer_spend"),
        M.safe_divide("_lines", "total_orders", 1.0).alias("lines_per_order"),
        M.safe_divide("_new_revenue", "total_revenue").alias("new_rev_pct"),
        M.safe_divide("_returning_revenue", "total_revenue").alias("returning_rev_pct"),
        M.safe_divide("total_profit", "total_revenue").alias("profit_margin"),
        F.col("top_store_name"),
        F.col("top_store_sales").cast("decimal(28,2)").alias("top_store_sales"),
    ]


#: Attributes of a sales line that a dashboard offers as slicers.
SLICERS = [
    "OrderDate", "Year", "Quarter", "Month", "DayName", "Hour", "StoreID", "Store", "City", "Province", "Region",
    "ProductID", "Product", "Category", "Size", "PaymentMethod", "CustomerType",
]


def measures_by_slicer(lines: DataFrame, slicers: list[str] | tuple[str, ...] = tuple(SLICERS)) -> DataFrame:
    """All thirteen measures for every value of every slicer, from three aggregates whatever the number of slicers.

    Sums are combined per slicer and value before they are shuffled.  For the exact
    number of orders, the lines of an order are first brought together as the values
    that each slicer has in it, so an order is shuffled once and not once per slicer.
    As in :func:`measure_card`, a condition on CustomerType doesn't restrict the
    revenue of new and returning customers.
    """
    def sliced_by(value: Callable[[str], Column]) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(name).alias("slicer"), value(name).alias("value")) for name in slicers]))

    values = sliced_by(lambda name: F.col(name).cast("string"))
    sliced = lines.select(values.alias("s"), "Store", "Revenue", "Profit", "Quantity", CUSTOMER_TYPE).select("s.*", "*").drop("s")
    keys = ["slicer", "value"]
    sums = sliced.groupBy(*keys).agg(
        M.total_revenue().alias("total_revenue"), M.total_profit().alias("total_profit"), M.total_units().alias("total_units"),
        M.line_count().alias("_lines"),
        _type_revenue("New").alias("_new_revenue"), _type_revenue("Returning").alias("_returning_revenue"),
    )
    # Sets leave out nulls, which are a value here.
    seen = [F.collect_set(F.col(name).cast("string")).alias(name) for name in slicers]
    nulls = [F.max(F.col(name).isNull()).alias(f"_null_{name}") for name in slicers]
    orders = lines.where(F.col("OrderID").isNotNull()).groupBy(F.col("OrderID").alias("_order")).agg(*seen, *nulls)
    with_null = sliced_by(lambda name: F.when(F.col(f"_null_{name}"), F.array_append(name, F.lit(None))).otherwise(F.col(name)))
    counts = orders.select(with_null.alias("s")).select("s.slicer", F.explode("s.value").alias("value")).groupBy(*keys).agg(M.line_count().alias("total_orders"))
    counts = counts.select(F.col("slicer").alias("_of"), F.col("value").alias("_is"), "total_orders")
    totals = sums.join(counts, (F.col("slicer") == F.col("_of")) & F.col("value").eqNullSafe(F.col("_is")), "left")
    stores = sliced.groupBy(*keys, "Store").agg(M.total_revenue().alias("_level"))
    levels = stores.groupBy(*keys, "_level").agg(F.min("Store").alias("_name"), F.sum("_level").alias("_sales"))
    first = levels.groupBy(*keys).agg(F.max(F.struct("_level", "_name", "_sales")).alias("_top"))
    first = first.select(F.col("slicer").alias("_slicer"), F.col("value").alias("_value"), F.col("_top._name").alias("top_store_name"), F.col("_top._sales").alias("top_store_sales"))
    cards = totals.join(first, (F.col("slicer") == F.col("_slicer")) & F.col("value").eqNullSafe(F.col("_value")))
    # Few customer types exist; for other slicers the sum has no partner and stays unused.
    of_types = Window.partitionBy("slicer", F.when(F.col("slicer") != CUSTOMER_TYPE, F.col("value")))
    of_all = {c: F.when(F.col("slicer") == CUSTOMER_TYPE, F.sum(c).over(of_types)).otherwise(F.col(c)) for c in ("_new_revenue", "_returning_revenue")}
    return cards.withColumns(of_all).select(*keys, *_card_columns())
