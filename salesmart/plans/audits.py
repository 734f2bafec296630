"""Data-quality audits an analyst reviews after a load.

They explain what the load kept or rejected: repaired hours, repeated lines,
late lines, what a re-delivery changed, store names shared by cities, products
filed under two categories, cities missing from the location mapping, labels in
several spellings, files loaded twice and the acceptance figures of each covered month.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cells
from ..functions import measures as M
from ..schema import CLEAN_COLUMNS, MONEY_COLUMNS, SHEET_COLUMNS, TEXT_COLUMNS
from ..session import reliable_checkpoint
from .deliveries import accepted_deliveries, delivery_status


def hour_repair_audit(deliveries: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per accepted delivery: its lines and the lines whose keyed Hour was missing or wrong.

    The keyed Hour is compared with the hour of the parsed OrderTime; '7' and
    '07' both read as 7.  One pass over the accepted deliveries' raw lines.
    """
    accepted = accepted_deliveries(deliveries, order_lines).select("delivery_id")
    lines = cells.parse_cells(order_lines.join(accepted, "delivery_id", "left_semi"))
    derived = cells.hour_of(F.col(cells.PARSED_SECONDS))
    keyed = F.col(cells.PARSED_HOUR_KEY)
    repaired = keyed.isNull() | (keyed != derived)
    return lines.groupBy("delivery_id").agg(
        M.line_count().alias("lines"), F.count_if(repaired).alias("repairs")
    )


def possible_repeats(clean: DataFrame) -> DataFrame:
    """The cleaned lines that share their order, labels and money with another line of their delivery.

    Every repeated line is among them.  They are found by a 64-bit hash of those
    columns, so that only hashes are shuffled, not lines.
    """
    hashed = clean.withColumn("_likeness", F.xxhash64("OrderID", *TEXT_COLUMNS, *MONEY_COLUMNS))
    shared = hashed.groupBy("delivery_id", "_likeness").agg(F.count(F.lit(1)).alias("_lines")).where("_lines >= 2")
    return hashed.join(shared.drop("_lines"), ["delivery_id", "_likeness"], "left_semi").select(*clean.columns)


def repeated_line_audit(clean: DataFrame) -> DataFrame:
    """Groups of lines equal in every column but row_no within one accepted delivery.

    Lines are counted by a 64-bit hash within their delivery.  The few that share a
    hash are then compared by their full values, which removes hash collisions.
    Of a large table, pass only its :func:`possible_repeats`.
    """
    value_cols = [c for c in CLEAN_COLUMNS if c not in ("delivery_id", "row_no")]
    hashed = clean.withColumn("_h", F.xxhash64(*value_cols))
    alike = F.count(F.lit(1)).over(Window.partitionBy("delivery_id", "_h"))
    repeated = hashed.withColumn("_alike", alike).where(F.col("_alike") >= 2)
    return (
        repeated.groupBy("delivery_id", *value_cols)
        .agg(
            F.min("row_no").alias("first_row"),
            M.line_count().alias("copies"),
            F.array_sort(F.collect_list("row_no")).alias("row_nos"),
        )
        .where(F.col("copies") >= 2)
        .select("delivery_id", "first_row", "copies", "row_nos", "OrderID")
    )


def late_line_audit(deliveries: DataFrame, clean: DataFrame) -> DataFrame:
    """Accepted files holding orders dated before or after the month they cover.

    Every cleaned line belongs to an accepted delivery, so the cleaned lines
    only need the covered month of their file, looked up from the manifest.
    """
    months = deliveries.select("delivery_id", "file_name", "period_start")
    per_delivery = clean.join(months, "delivery_id").groupBy("delivery_id", "file_name", "period_start").agg(
        F.count_if(F.col("OrderDate") < F.col("period_start")).alias("late_lines"),
        F.count_if(F.col("OrderDate") > F.last_day("period_start")).alias("ahead_lines"),
        F.min("OrderDate").alias("earliest_date"),
    )
    return per_delivery.where((F.col("late_lines") > 0) | (F.col("ahead_lines") > 0))


def redelivery_changes(deliveries: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Row-by-row and cell-by-cell differences between a file's current and previous delivery.

    Only the lines of re-delivered files take part: the (current, previous)
    delivery pairs are found per file name first, and lines are matched by
    row number with a full outer join keyed by (file_name, row_no).
    """
    order = Window.partitionBy("file_name").orderBy(F.col("received_at").desc(), F.col("delivery_id").desc())
    ranked = deliveries.select("file_name", "delivery_id", F.row_number().over(order).alias("_rn"))
    current = ranked.where("_rn = 1").select("file_name", F.col("delivery_id").alias("_cur"))
    previous = ranked.where("_rn = 2").select("file_name", F.col("delivery_id").alias("_prev"))
    pairs = current.join(previous, "file_name")

    def side(id_col: str, prefix: str) -> DataFrame:
        ids = pairs.select("file_name", F.col(id_col).alias("delivery_id"))
        return order_lines.join(ids, "delivery_id").select(
            "file_name", "row_no", F.lit(True).alias(f"{prefix}present"),
            *[F.col(c).alias(f"{prefix}{c}") for c in SHEET_COLUMNS],
        )

    joined = side("_cur", "c_").join(side("_prev", "p_"), ["file_name", "row_no"], "full_outer")
    differs = [
        F.when(~F.col(f"c_{c}").eqNullSafe(F.col(f"p_{c}")), F.lit(c)) for c in SHEET_COLUMNS
    ]
    changed_columns = F.filter(F.array(*differs), lambda x: x.isNotNull())
    change = (
        F.when(F.col("p_present").isNull(), "added")
        .when(F.col("c_present").isNull(), "removed")
        .when(F.size("_changed") > 0, "changed")
    )
    return (
        joined.withColumn("_changed", changed_columns)
        .withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "file_name", "row_no", "change",
            F.when(F.col("change") == "changed", F.col("_changed"))
            .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        )
    )


def store_name_collisions(clean: DataFrame) -> DataFrame:
    """Store names used in more than one city, which store-name reports merge."""
    return (
        clean.groupBy("Store")
        .agg(
            F.array_sort(F.collect_set("City")).alias("cities"),
            M.line_count().alias("lines"),
            M.total_revenue().alias("revenue"),
        )
        .where(F.size("cities") >= 2)
    )


def product_category_conflicts(clean: DataFrame) -> DataFrame:
    """(Product, Category) rows of products filed under two or more categories."""
    per_pair = clean.groupBy("Product", "Category").agg(
        M.line_count().alias("lines"), M.total_revenue().alias("revenue")
    )
    categories = F.count(F.lit(1)).over(Window.partitionBy("Product"))
    return per_pair.withColumn("_n", categories).where(F.col("_n") >= 2).drop("_n")


def unmapped_cities(clean: DataFrame, mapping: DataFrame) -> DataFrame:
    """Store cities without a province and region, with their stores, lines and revenue."""
    per_city = clean.groupBy("City").agg(
        F.count_distinct("Store").alias("stores"),
        M.line_count().alias("lines"),
        M.total_revenue().alias("revenue"),
    )
    return per_city.join(mapping.select("City"), "City", "left_anti")


def load_quality_by_month(deliveries: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per covered month: current deliveries accepted or rejected (and why), and their lines."""
    status = delivery_status(deliveries, order_lines)
    header_bad = F.col("status") != "ok"
    rows_bad = (F.col("status") == "ok") & (F.col("failing_lines") > 0)
    return status.groupBy("period_start").agg(
        M.line_count().alias("deliveries"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(header_bad).alias("rejected_header"),
        F.count_if(rows_bad).alias("rejected_rows"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("data_rows"))), F.lit(0)).cast("bigint").alias("lines_loaded"),
        F.coalesce(F.sum(F.when(~F.col("accepted"), F.col("data_rows"))), F.lit(0)).cast("bigint").alias("lines_rejected"),
    )


def delivery_arrival_lag(deliveries: DataFrame) -> DataFrame:
    """Per delivered file name: how many days after its month ended the first and the current delivery arrived.

    One row per file_name with period_start, deliveries (count), first and
    current arrival, and the lag of each in whole days after the last day of
    the covered month (negative when a file arrived before the month ended).
    A grouped aggregate over the manifest; no order lines are read.
    """
    latest = F.max(F.struct("received_at", "delivery_id"))
    per_name = deliveries.groupBy("file_name").agg(
        F.min("period_start").alias("period_start"),
        M.line_count().alias("deliveries"),
        F.min("received_at").alias("first_received"),
        latest.getField("received_at").alias("current_received"),
        latest.getField("delivery_id").alias("delivery_id"),
    )
    month_end = F.last_day("period_start")
    return per_name.select(
        "file_name", "period_start", "delivery_id", "deliveries", "first_received", "current_received",
        F.datediff(F.to_date("first_received"), month_end).alias("first_lag_days"),
        F.datediff(F.to_date("current_received"), month_end).alias("current_lag_days"),
    )


def price_consistency_audit(clean: DataFrame) -> DataFrame:
    """Per product and size: the usual unit price and the lines that depart from it or from their own arithmetic.

    ``usual_price`` is the most frequent UnitPrice of the product and size
    (lowest on a tie); ``off_price_lines`` count lines at another price;
    ``revenue_mismatch_lines`` count lines whose Revenue differs from
    Quantity x UnitPrice - Discount by more than a cent, with the summed
    difference.  Two grouped aggregates; the price counts are combined
    map-side, so a best-selling product never gathers its lines in one task.
    """
    prices = clean.groupBy("Product", "Size", "UnitPrice").agg(M.line_count().alias("_n"))
    usual = prices.groupBy("Product", "Size").agg(
        F.max(F.struct(F.col("_n"), F.negative("UnitPrice").alias("_neg"))).alias("_best")
    ).select("Product", "Size", F.negative(F.col("_best._neg")).alias("usual_price"))
    expected = F.col("Quantity") * F.col("UnitPrice") - F.col("Discount")
    gap = F.col("Revenue") - expected
    return (
        clean.join(usual, ["Product", "Size"])
        .groupBy("Product", "Size", "usual_price")
        .agg(
            M.line_count().alias("lines"),
            F.count_if(F.col("UnitPrice") != F.col("usual_price")).alias("off_price_lines"),
            F.count_if(F.abs(gap) > F.lit(0.01)).alias("revenue_mismatch_lines"),
            F.sum(F.when(F.abs(gap) > F.lit(0.01), gap)).cast("decimal(28,2)").alias("revenue_gap"),
        )
    )


def label_spelling_audit(clean: DataFrame) -> DataFrame:
    """Labels typed in several spellings, which split one store, product or payment method into several report rows.

    Spellings of one label differ in letter case or in the white space between
    words only.  ``keep`` is the one with the most lines.  The lines are counted
    per value first, for all columns in one pass.
    """
    cells_ = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in TEXT_COLUMNS]))
    values = clean.select(cells_.alias("cell"), "Revenue").groupBy("cell.column_name", "cell.value").agg(
        M.line_count().alias("lines"), M.total_revenue().alias("revenue")
    )
    label = F.lower(F.regexp_replace("value", f"[{re.escape(cells.WHITESPACE)}]+", " "))
    spellings = Window.partitionBy("column_name", label)
    keep = F.min(F.struct(F.negative("lines").alias("fewer"), F.col("value"))).over(spellings)["value"]
    return values.select(
        "column_name", "value", keep.alias("keep"), "lines", F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).over(spellings).alias("_spellings"),
    ).where("_spellings > 1").drop("_spellings")


def double_load_audit(clean: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pairs of loaded files that carry the same sales, with the lines, revenue and share that would be counted twice.

    Lines are the same sale when all their cells are equal.  They are counted per
    file first, and only sales found in several files are paired.
    """
    sale = [c for c in clean.columns if c not in ("delivery_id", "row_no")]
    names = deliveries.select("delivery_id", "file_name")
    counted = reliable_checkpoint(clean.groupBy("delivery_id", *sale).agg(M.line_count().alias("n")))
    # 128 bits stand for the cells of a sale.
    cells_ = F.struct(*sale)
    sales = counted.select(F.xxhash64(cells_).alias("a"), F.xxhash64(F.lit(1), cells_).alias("b"), "delivery_id", "Revenue", "n")
    repeated = sales.groupBy("a", "b").agg(F.count(F.lit(1)).alias("files")).where("files > 1").select("a", "b")
    repeated = reliable_checkpoint(sales.join(repeated, ["a", "b"], "left_semi").join(names, "delivery_id").drop("delivery_id"))
    other = repeated.select("a", "b", F.col("file_name").alias("file_b"), F.col("n").alias("m"))
    shared = F.least("n", "m")
    pairs = (
        repeated.withColumnRenamed("file_name", "file_a").join(other, ["a", "b"]).where("file_a < file_b")
        .groupBy("file_a", "file_b").agg(F.sum(shared).alias("shared_lines"), F.sum(shared * F.col("Revenue")).cast("decimal(28,2)").alias("shared_revenue"))
    )
    sizes = counted.groupBy("delivery_id").agg(F.sum("n").alias("size")).join(names, "delivery_id")
    for side in ("file_a", "file_b"):
        pairs = pairs.join(sizes.select(F.col("file_name").alias(side), F.col("size").alias(f"{side}_lines")), side)
    share = F.col("shared_lines") / F.least("file_a_lines", "file_b_lines")
    return pairs.select("file_a", "file_b", "shared_lines", "shared_revenue", share.alias("share"))
