"""The cleaned sales table that every report reads, and a profile of the raw cells.

``clean_sales`` keeps every line of every accepted delivery (repeated lines
included) and types it: a parsed date, ``HH:mm:ss`` time, the hour derived from
that time, trimmed text with case kept, whole quantities and money rounded to
cents.  Nothing is imputed; a delivery with any bad line is rejected whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cells
from ..schema import CLEAN_COLUMNS, MONEY_COLUMNS, SALES_SHEET, SHEET_COLUMNS, TEXT_COLUMNS
from .deliveries import current_deliveries, failed_rules, judged_lines, well_formed_deliveries


def checked_lines(lines: DataFrame) -> DataFrame:
    """Typed, trimmed projection of any worksheet lines, with the names of the rules each breaks (``failed``).

    A cell that breaks its rule is null or blank.
    """
    return _typed(cells.parse_cells(lines, TEXT_COLUMNS), failed_rules().alias("failed"))


def _typed(parsed: DataFrame, *more: Column) -> DataFrame:
    seconds = F.col(cells.PARSED_SECONDS)
    cols = {
        "delivery_id": F.col("delivery_id"),
        "row_no": F.col("row_no"),
        "OrderID": F.col("OrderID").cast("bigint"),
        "OrderDate": F.col(cells.PARSED_DATE),
        "OrderTime": cells.format_hms(seconds),
        "Hour": cells.hour_of(seconds),
        "Quantity": F.col(cells.PARSED_QUANTITY),
    }
    for c in TEXT_COLUMNS:
        cols[c] = F.col(cells.trimmed(c))
    for c in MONEY_COLUMNS:
        cols[c] = cells.round_money(c)
    return parsed.select(*[cols[c].alias(c) for c in CLEAN_COLUMNS], *more)


def accepted_lines(well_formed: DataFrame, order_lines: DataFrame, *more: Column, judged: DataFrame | None = None) -> DataFrame:
    """Cleaned lines of those ``well_formed`` deliveries whose lines all pass, with ``more`` columns of the landed lines.

    A first scan finds the deliveries with a failing line.  The accepted ids, one
    per file, are sent to all tasks of a second scan, which types only the columns
    that its reader uses.  No line is shuffled or sorted.  Verdicts given as ``judged``
    (see :func:`deliveries.judged_lines`) take the place of the first scan.
    """
    judged = judged_lines(order_lines) if judged is None else judged
    verdicts = judged.groupBy("delivery_id").agg(F.max(F.size("failed") > 0).alias("_rejected"))
    accepted = well_formed.select("delivery_id").join(verdicts.where("_rejected"), "delivery_id", "left_anti")
    lines = order_lines.join(F.broadcast(accepted), "delivery_id", "left_semi")
    return _typed(cells.parse_cells(lines, TEXT_COLUMNS), *more)


def clean_sales(
    deliveries: DataFrame, order_lines: DataFrame, sheet: str = SALES_SHEET, more: tuple[Column, ...] = (),
    judged: DataFrame | None = None,
) -> DataFrame:
    """Cleaned order lines of accepted deliveries; key (delivery_id, row_no)."""
    current = deliveries.join(current_deliveries(deliveries).select("delivery_id"), "delivery_id", "left_semi")
    return accepted_lines(well_formed_deliveries(current, sheet), order_lines, *more, judged=judged)


def source_profile(order_lines: DataFrame) -> DataFrame:
    """Profile every sheet column of the raw lines: rows, nulls, blanks, distinct values, valid.

    Each column is grouped by value on its own, so only its distinct values are
    shuffled and judged, each once.  ``valid`` counts cells that pass the
    column's cleaning rule (non-null cells for columns without a rule).
    """
    return reduce(DataFrame.unionAll, [_column_profile(order_lines, c) for c in SHEET_COLUMNS])


def _column_profile(order_lines: DataFrame, column: str) -> DataFrame:
    cell, types = F.col(column), dict(order_lines.dtypes)
    # Doubles count as one value when equal; NaN is one value (Spark normalises both in grouping).
    values = order_lines.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    text = cells.trim_ws(column)
    valid = cell.isNotNull()
    if column in cells.PARSED:
        others = [F.lit(None).cast(types[c]).alias(c) for c in SHEET_COLUMNS if c != column]
        values = cells.parse_cells(values.select("n", column, *others), [])
        valid = F.col(cells.PARSED[column]).isNotNull()
    elif column in MONEY_COLUMNS:
        valid = cells.money_ok(column)
    elif column in TEXT_COLUMNS:
        valid = text != ""
    blank = text == "" if types[column] == "string" else F.lit(False)

    def lines(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    return values.agg(
        lines(F.lit(True)).alias("rows"), lines(cell.isNull()).alias("nulls"), lines(blank).alias("blanks"),
        F.count(cell).alias("distinct_values"), lines(valid).alias("valid"),
    ).select(F.lit(column).alias("column_name"), "rows", "nulls", "blanks", "distinct_values", "valid")
