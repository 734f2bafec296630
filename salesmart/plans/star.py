"""Star schema: store, product, date and location dimensions, the fact table and checks.

Dimensions are built from the distinct natural keys of the cleaned sales with
dense surrogate keys (see :mod:`salesmart.operators.keys`).  The fact replaces
descriptive text with those keys; its joins to the dimensions broadcast a
dimension only when its counted size allows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar, cells
from ..operators.joins import lookup_join
from ..operators.keys import dense_keys
from ..schema import FACT_COLUMNS
from ..session import reliable_checkpoint

STORE_KEYS = ["Store", "City"]
PRODUCT_KEYS = ["Product", "Category", "Size"]
STORE_KEY_PATTERN = "STR_%03d"
PRODUCT_KEY_PATTERN = "PRD_%04d"


@dataclass
class Dimension:
    """A dimension table with its counted row number (used for broadcast decisions)."""

    table: DataFrame
    rows: int


def dim_store(clean: DataFrame) -> Dimension:
    """StoreID, Store, City: distinct (Store, City) pairs numbered in ascending order."""
    table, rows = dense_keys(clean, STORE_KEYS, "StoreID", STORE_KEY_PATTERN)
    return Dimension(table, rows)


def dim_product(clean: DataFrame) -> Dimension:
    """ProductID, Product, Category, Size: distinct triples numbered in ascending order."""
    table, rows = dense_keys(clean, PRODUCT_KEYS, "ProductID", PRODUCT_KEY_PATTERN)
    return Dimension(table, rows)


def dim_date(clean: DataFrame) -> DataFrame:
    """Observed order dates with Year, Quarter, Month, Day and DayName (distinct first, then derived)."""
    return clean.select("OrderDate").distinct().select("OrderDate", *calendar.calendar_columns("OrderDate"))


def location_mapping(city_regions: DataFrame) -> DataFrame:
    """City -> (Province, Region) with City trimmed; rows equal after trimming count once.

    A trimmed city mapped to two different (Province, Region) pairs fails the
    job when the mapping is evaluated, instead of returning either pair.
    """
    mapping = city_regions.select(
        *[cells.trim_ws(c).alias(c) for c in ("City", "Province", "Region")]
    ).distinct()
    grouped = mapping.groupBy("City").agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.first("Province").alias("Province"),
        F.first("Region").alias("Region"),
    )
    conflict = F.raise_error(
        F.concat(F.lit("city_regions maps city '"), F.col("City"), F.lit("' to more than one province and region"))
    )
    return grouped.select(
        F.when(F.col("_pairs") > 1, conflict.cast("string")).otherwise(F.col("City")).alias("City"),
        "Province",
        "Region",
    )


def dim_location(stores: DataFrame, city_regions: DataFrame) -> DataFrame:
    """One row per store City with its Province and Region (null when unmapped)."""
    cities = stores.select("City").distinct()
    # The mapping is a hand-kept table of a few dozen cities; the planner
    # broadcasts it from its file size.
    return cities.join(location_mapping(city_regions), "City", "left").select("City", "Province", "Region")


def fact_sales(clean: DataFrame, stores: Dimension, products: Dimension, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned lines with StoreID and ProductID in place of their descriptive text, and the columns to ``keep``."""
    with_store = lookup_join(clean, stores.table, STORE_KEYS, "left", stores.rows)
    with_both = lookup_join(with_store, products.table, PRODUCT_KEYS, "left", products.rows)
    return with_both.select(*keep, *FACT_COLUMNS)


def keyed_report(clean: DataFrame, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A report per StoreID or ProductID, for which only its result is given keys, not every line.

    ``report`` must have a row for every store or product, as the keys are
    numbered over its result.
    """
    naturals = {"StoreID": STORE_KEYS, "ProductID": PRODUCT_KEYS}
    result = reliable_checkpoint(report(clean.withColumns({key: F.struct(*columns) for key, columns in naturals.items()})))
    columns = result.columns
    for key, dimension in (("StoreID", dim_store), ("ProductID", dim_product)):
        if key in columns:
            keyed = dimension(result.select(f"{key}.*"))
            lookup = keyed.table.select(key, F.struct(*naturals[key]).alias("_natural"))
            result = lookup_join(result.withColumnRenamed(key, "_natural"), lookup, "_natural", "left", keyed.rows).drop("_natural")
    return result.select(*columns)


@dataclass
class Star:
    clean: DataFrame
    fact: DataFrame
    stores: Dimension
    products: Dimension
    dates: DataFrame
    locations: DataFrame | None


def build_star(clean: DataFrame, city_regions: DataFrame | None = None) -> Star:
    stores = dim_store(clean)
    products = dim_product(clean)
    locations = dim_location(stores.table, city_regions) if city_regions is not None else None
    return Star(
        clean=clean,
        fact=fact_sales(clean, stores, products),
        stores=stores,
        products=products,
        dates=dim_date(clean),
        locations=locations,
    )


def star_join(star: Star) -> DataFrame:
    """Every fact line with store, product, calendar and geography attributes."""
    fact = star.fact
    out = lookup_join(fact, star.stores.table, "StoreID", "left", star.stores.rows)
    out = lookup_join(out, star.products.table, "ProductID", "left", star.products.rows)
    # One row per calendar day, and at most one per store.  Otherwise all lines of a day or city would meet in one task.
    out = out.join(F.broadcast(star.dates), "OrderDate", "left")
    out = lookup_join(out, star.locations, "City", "left", star.stores.rows)
    return out.select(
        *FACT_COLUMNS, "Store", "City", "Product", "Category", "Size",
        "Year", "Quarter", "Month", "Day", "DayName", "Province", "Region",
    )


INTEGRITY_CHECKS = [
    "store_lookup_unique", "product_lookup_unique", "fact_row_count", "fact_store_fk",
    "fact_product_fk", "store_pk", "product_pk", "date_pk",
]


def star_integrity_check(
    fact: DataFrame, stores: DataFrame, products: DataFrame, dates: DataFrame, clean: DataFrame
) -> DataFrame:
    """One row per check with its number of violations; all zero for a sound star.

    Works on a star built in this run or read back from files.  The two
    foreign-key checks share one pass over the fact with two lookups of
    distinct keys.
    """
    def dup_groups(dim: DataFrame, keys: list[str]) -> DataFrame:
        return dim.groupBy(*keys).count().where("count > 1").agg(F.count(F.lit(1)).alias("v"))

    def pk_excess(dim: DataFrame, key: str) -> DataFrame:
        return dim.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("v"))

    store_ids = stores.select("StoreID").distinct().withColumn("_s", F.lit(True))
    product_ids = products.select("ProductID").distinct().withColumn("_p", F.lit(True))
    fk = (
        fact.select("StoreID", "ProductID")
        .join(store_ids, "StoreID", "left")
        .join(product_ids, "ProductID", "left")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_if(F.col("_s").isNull()).alias("fact_store_fk"),
            F.count_if(F.col("_p").isNull()).alias("fact_product_fk"),
        )
    )
    clean_rows = clean.agg(F.count(F.lit(1)).alias("clean_rows"))
    one = F.lit(1).alias("_one")
    row = fk.select("*", one).join(clean_rows.select("*", one), "_one")
    checks = {
        "store_lookup_unique": dup_groups(stores, STORE_KEYS),
        "product_lookup_unique": dup_groups(products, PRODUCT_KEYS),
        "store_pk": pk_excess(stores, "StoreID"),
        "product_pk": pk_excess(products, "ProductID"),
        "date_pk": pk_excess(dates, "OrderDate"),
    }
    fk_rows = row.select(
        F.explode(
            F.array(
                F.struct(F.lit("fact_row_count").alias("check_name"),
                         F.abs(F.col("fact_rows") - F.col("clean_rows")).alias("violations")),
                F.struct(F.lit("fact_store_fk").alias("check_name"), F.col("fact_store_fk").alias("violations")),
                F.struct(F.lit("fact_product_fk").alias("check_name"), F.col("fact_product_fk").alias("violations")),
            )
        ).alias("c")
    ).select("c.check_name", F.col("c.violations").cast("bigint").alias("violations"))
    out = fk_rows
    for name, df in checks.items():
        out = out.unionByName(df.select(F.lit(name).alias("check_name"), F.col("v").cast("bigint").alias("violations")))
    return out
