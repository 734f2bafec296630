"""Which delivered files load: current deliveries, header checks and line rules.

A file name may be delivered more than once; the latest arrival replaces all
earlier ones, even when it turns out to be bad.  A current delivery loads only
when its sheet and header are well formed and every one of its lines passes
every cleaning rule; otherwise none of its lines load.

Scale notes: everything here aggregates per delivery or per file name before
any join, so the large ``order_lines`` table is scanned once for validation
and never shuffled whole.  A delivery is one workbook, so no group is larger
than one file, even for the busiest store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cells
from ..schema import MONEY_COLUMNS, REQUIRED_COLUMNS, RULES, RULE_NAMES, SALES_SHEET, TEXT_COLUMNS

HEADER_STATUSES = ["missing_sheet", "duplicate_header", "missing_columns", "empty", "ok"]


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per exact file name: the delivery that replaces all others of that name.

    The latest ``received_at`` wins, ties to the larger ``delivery_id``.  Returns
    file_name, delivery_id, received_at, deliveries (count) and replaced_ids
    (the other ids, ascending).
    """
    latest = F.max(F.struct("received_at", "delivery_id"))
    return (
        deliveries.groupBy("file_name")
        .agg(
            latest.alias("_cur"),
            F.count(F.lit(1)).alias("deliveries"),
            F.array_sort(F.collect_list("delivery_id")).alias("_ids"),
        )
        .select(
            "file_name",
            F.col("_cur.delivery_id").alias("delivery_id"),
            F.col("_cur.received_at").alias("received_at"),
            F.col("deliveries").cast("bigint").alias("deliveries"),
            F.filter("_ids", lambda i: i != F.col("_cur.delivery_id")).alias("replaced_ids"),
        )
    )


def superseded_flags(deliveries: DataFrame) -> DataFrame:
    """Every delivery with ``superseded``: a later delivery of the same name exists."""
    cur = current_deliveries(deliveries).select(F.col("delivery_id").alias("_cur_id"), "file_name")
    return (
        deliveries.join(cur, "file_name", "left")
        .withColumn("superseded", F.col("delivery_id") != F.col("_cur_id"))
        .drop("_cur_id")
    )


def rule_failures() -> list[tuple[str, Column]]:
    """(rule name, fails?) for every cleaning rule, in checking order.

    The expressions read the columns that :func:`cells.parse_cells` adds.
    """
    fails = {
        "order_date": F.col(cells.PARSED_DATE).isNull(),
        "order_time": F.col(cells.PARSED_SECONDS).isNull(),
        "quantity": F.col(cells.PARSED_QUANTITY).isNull(),
        "order_id": F.col("OrderID").isNull(),
    }
    for name, column in RULES:
        if column in MONEY_COLUMNS:
            fails[name] = ~cells.money_ok(column)
        elif column in TEXT_COLUMNS:
            t = F.col(cells.trimmed(column))
            fails[name] = t.isNull() | (t == "")
    return [(name, fails[name]) for name in RULE_NAMES]


def parsed_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with their parsed cells and trimmed text (see :func:`cells.parse_cells`)."""
    return cells.parse_cells(order_lines, TEXT_COLUMNS)


def failed_rules() -> Column:
    """Array of the names of the rules a parsed line breaks, in checking order (empty if none)."""
    return F.filter(
        F.array(*[F.when(fail, F.lit(name)) for name, fail in rule_failures()]),
        lambda r: r.isNotNull(),
    )


def line_fails() -> Column:
    """True when a parsed line breaks at least one rule."""
    return F.exists(F.array(*[fail for _, fail in rule_failures()]), lambda fail: fail)


def doubtful_lines(order_lines: DataFrame) -> DataFrame:
    """The landed lines that may break a rule; all others are sure to pass every one.

    Most lines are told by short searches of their cells, which cost far less than
    parsing them.  What breaks a rule is then looked for among the few left.

    ``forall`` keeps the filter out of the method that parses, which would become
    too long for the JVM to compile.
    """
    sure = [
        F.col("OrderID").isNotNull(), F.col("Quantity").rlike(cells.SURE_QUANTITY),
        *[cells.money_ok(c) for c in MONEY_COLUMNS], *[cells.text_ok(c) for c in TEXT_COLUMNS],
        F.col("OrderTime").rlike(cells.SURE_TIME), F.col("OrderDate").rlike(cells.SURE_DATE),
    ]
    return order_lines.where(~F.coalesce(F.forall(F.array(*sure), lambda passes: passes), F.lit(False)))


def judged_lines(order_lines: DataFrame) -> DataFrame:
    """delivery_id, row_no and the names of the broken rules (``failed``) of every line that may break one.

    A load that needs the verdicts several times stores them and passes them on as
    ``judged``, so that the landed lines are searched once.
    """
    return parsed_lines(doubtful_lines(order_lines)).select("delivery_id", "row_no", failed_rules().alias("failed"))


def delivery_line_summary(order_lines: DataFrame, judged: DataFrame | None = None, **more: Column) -> DataFrame:
    """Per delivery_id: data_rows, failing_lines (lines breaking any rule) and the aggregates named in ``more``.

    Partial aggregates per partition, so only one small row per delivery and
    partition crosses the shuffle.  Lines are counted unparsed, and only doubtful
    ones are parsed, unless ``more`` needs the parsed cells of all.
    """
    rows = F.count(F.lit(1)).alias("data_rows")
    if more:
        failing = F.count_if(line_fails()).alias("failing_lines")
        aggregates = [aggregate.alias(name) for name, aggregate in more.items()]
        return parsed_lines(order_lines).groupBy("delivery_id").agg(rows, failing, *aggregates)
    judged = judged_lines(order_lines) if judged is None else judged
    failures = judged.groupBy("delivery_id").agg(F.count_if(F.size("failed") > 0).alias("failing_lines"))
    counted = order_lines.groupBy("delivery_id").agg(rows).join(failures, "delivery_id", "left")
    return counted.withColumn("failing_lines", F.coalesce("failing_lines", F.lit(0).cast("bigint")))


def _layout_columns(sheet: str) -> dict[str, Column]:
    """Sheet and header checks as columns: ``_missing`` (absent required names) and ``_layout`` (first failing check or null)."""
    trimmed = F.transform("header", lambda h: cells.trim_ws(h))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.filter(required, lambda c: ~F.array_contains(F.array_compact(trimmed), c))
    layout = (
        F.when(~F.coalesce(F.array_contains("sheet_names", sheet), F.lit(False)), "missing_sheet")
        .when(F.size(F.array_distinct(trimmed)) < F.size(trimmed), "duplicate_header")
        .when(F.size(missing) > 0, "missing_columns")
    )
    return {"_missing": missing, "_layout": layout}


def well_formed_deliveries(deliveries: DataFrame, sheet: str = SALES_SHEET) -> DataFrame:
    """Deliveries whose sheet and header pass every layout check, whatever their lines."""
    return deliveries.where(_layout_columns(sheet)["_layout"].isNull())


def header_status(deliveries: DataFrame, summary: DataFrame, sheet: str = SALES_SHEET) -> DataFrame:
    """Sheet and header status of every delivery, with data_rows and failing_lines.

    status is the first failing check of: missing_sheet, duplicate_header,
    missing_columns, empty; else ok.  ``missing`` lists absent required names in
    their required order when the status is missing_columns.  Further columns
    of ``summary`` are kept.
    """
    more = [c for c in summary.columns if c not in ("delivery_id", "data_rows", "failing_lines")]
    rows = F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint")
    status = F.coalesce("_layout", F.when(rows == 0, "empty").otherwise("ok"))
    return (
        deliveries.join(summary, "delivery_id", "left")
        .withColumns(_layout_columns(sheet))
        .withColumn("status", status)
        .select(
            "delivery_id", "file_name", "period_start", "received_at", "status",
            F.when(F.col("status") == "missing_columns", F.col("_missing"))
            .otherwise(F.array().cast("array<string>")).alias("missing"),
            rows.alias("data_rows"),
            F.coalesce(F.col("failing_lines"), F.lit(0)).cast("bigint").alias("failing_lines"),
            *more,
        )
    )


def delivery_status(
    deliveries: DataFrame, order_lines: DataFrame, sheet: str = SALES_SHEET, judged: DataFrame | None = None, **more: Column
) -> DataFrame:
    """Every current delivery with its header status, line counts and ``accepted`` flag.

    ``more`` names further aggregates over a delivery's parsed lines.
    """
    current = current_deliveries(deliveries).select("delivery_id")
    current_rows = deliveries.join(current, "delivery_id", "left_semi")
    status = header_status(current_rows, delivery_line_summary(order_lines, judged, **more), sheet)
    return status.withColumn(
        "accepted", (F.col("status") == "ok") & (F.col("failing_lines") == 0)
    )


def delivery_header_check(deliveries: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Header layout check of each current delivery before any of its lines load."""
    return delivery_status(deliveries, order_lines).select(
        "delivery_id", "file_name", "status", "missing", "data_rows"
    )


def accepted_deliveries(deliveries: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Current deliveries whose header is ok and whose lines all pass: delivery_id, file_name, period_start."""
    return (
        delivery_status(deliveries, order_lines)
        .where("accepted")
        .select("delivery_id", "file_name", "period_start", "received_at")
    )


def sales_rule_violations(deliveries: DataFrame, order_lines: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """Per current, header-ok delivery and broken rule: failures, first five rows, first_rule.

    Doubtful lines are parsed once where they lie, and only the row numbers of failing
    ones are shuffled.  ``explode_outer`` keeps a row for a line that passes: for
    ``explode``, Catalyst would filter such lines below the parsing and parse twice.
    """
    current = deliveries.join(current_deliveries(deliveries).select("delivery_id"), "delivery_id", "left_semi")
    loadable = well_formed_deliveries(current).select("delivery_id")
    if judged is None:
        judged = judged_lines(order_lines.join(loadable, "delivery_id", "left_semi"))
    else:
        judged = judged.join(loadable, "delivery_id", "left_semi")
    checked = judged.select("delivery_id", "row_no", F.explode_outer("failed").alias("rule"))
    broken = checked.where(F.col("rule").isNotNull()).groupBy("delivery_id", "rule").agg(
        F.count(F.lit(1)).alias("failures"),
        F.slice(F.array_sort(F.collect_list("row_no")), 1, 5).alias("first_rows"),
    )
    order = F.array_position(F.array(*[F.lit(name) for name in RULE_NAMES]), F.col("rule"))
    first = F.min(order).over(Window.partitionBy("delivery_id"))
    return broken.select("delivery_id", "rule", "failures", "first_rows", (order == first).alias("first_rule"))
