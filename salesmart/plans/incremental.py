"""Keep a stored cleaned sales table current as deliveries arrive, without rewriting it.

The store only grows.  Each run cleans the lines that arrived and writes them,
with small summaries of them, into a fresh folder; one row appended to the
commit log then makes the folder part of the store.  Which lines are current is
decided when the store is read, from one row per delivery: the newest delivery
of a file name replaces all others of that name, with its lines when they pass
every rule and with none when they do not.  That decision does not depend on the
order or the number of runs, so in any split into runs the store equals the
batch ``clean_sales``.  Lines may be added in a later run than their delivery's manifest row.

A run that stops before its commit leaves a folder that is never read, and its
restart starts again.  Nothing is overwritten or deleted: the lines of replaced
and rejected deliveries stay, and reading skips them.

``compact`` rewrites the runs so far into one run of few files without those
lines.  Its commit row names the runs that it stands for, so readers change from
the old files to the new ones at once, and those that began before still find
the old ones.  Runs that are committed meanwhile are not touched.

Tables of the store:

* ``deliveries``: the manifest rows that arrived;
* ``lines``: cleaned lines, each with the rules it breaks (``failed``);
* ``checks``: lines and failing lines per delivery;
* ``failures``: per delivery and broken rule, the failing lines and the first five of them;
* ``orders``: per delivery, store, date and order, the order's sums.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import measures as M
from ..schema import CLEAN_COLUMNS, RULE_NAMES
from .cleaning import checked_lines
from .deliveries import header_status, superseded_flags

COMMITS = "_commits"
COMMIT_SCHEMA = (
    "path string, tables array<string>, source string, batch_id bigint, "
    "watermark timestamp_ntz, replaces array<string>, committed_at timestamp_ntz"
)
# Arrival times carry microseconds; the commit log keeps them all.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

TABLES = {
    "deliveries": (
        "delivery_id bigint, file_name string, period_start date, received_at timestamp_ntz, "
        "sheet_names array<string>, header array<string>, size_bytes bigint"
    ),
    "lines": (
        "delivery_id bigint, row_no bigint, OrderID bigint, OrderDate date, OrderTime string, "
        "Hour int, Store string, City string, Category string, Product string, Size string, Quantity bigint, "
        "UnitPrice decimal(18,2), Discount decimal(18,2), Revenue decimal(18,2), Cost decimal(18,2), "
        "Profit decimal(18,2), PaymentMethod string, CustomerType string, failed array<string>"
    ),
    "checks": "delivery_id bigint, data_rows bigint, failing_lines bigint",
    "failures": "delivery_id bigint, rule string, failures bigint, first_rows array<bigint>",
    "orders": (
        "delivery_id bigint, Store string, City string, OrderDate date, OrderID bigint, "
        "revenue decimal(28,2), profit decimal(28,2), units bigint, lines bigint"
    ),
}
STORE_DAY = ["Store", "City", "OrderDate"]
REWRITE = "rewrite"
#: Rows of one rewritten file: some 100 MB of lines.
ROWS_PER_FILE = 2_000_000


def ntz_literal(value: datetime.datetime) -> Column:
    """A zone-free timestamp literal (from ISO text, so no local time zone is applied)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit log: one row per run, with the tables it wrote and its latest arrival time."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).option("timestampNTZFormat", TS_FORMAT).json(os.path.join(root, COMMITS))
    except AnalysisException:  # nothing committed yet
        return spark.createDataFrame([], COMMIT_SCHEMA)


def active_runs(spark: SparkSession, root: str) -> list[Row]:
    """The runs that make up the store now: one small row each.

    Of two rewrites of the same run the first counts, and the other is ignored.
    """
    log = commits(spark, root).orderBy("committed_at", "path").collect()
    active = {run["path"]: run for run in log if not run["replaces"]}
    for run in log:
        if run["replaces"] and all(path in active for path in run["replaces"]):
            for path in run["replaces"]:
                del active[path]
            active[run["path"]] = run
    return list(active.values())


def read_store(spark: SparkSession, root: str, table: str, runs: list[Row] | None = None) -> DataFrame:
    """All rows of one of ``TABLES`` in the given or all active runs, those of replaced and rejected deliveries included."""
    runs = active_runs(spark, root) if runs is None else runs
    paths = [os.path.join(run["path"], table) for run in runs if table in run["tables"]]
    if not paths:
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(*paths)


def _is_committed(spark: SparkSession, root: str, source: str, batch_id: int | None) -> bool:
    if batch_id is None:
        return False
    return not commits(spark, root).where((F.col("source") == source) & (F.col("batch_id") == batch_id)).isEmpty()


def _write_lines(spark: SparkSession, folder: str, order_lines: DataFrame) -> list[str]:
    """Clean the lines once, then summarise the written copy."""
    checked_lines(order_lines).write.parquet(os.path.join(folder, "lines"))
    lines = spark.read.schema(TABLES["lines"]).parquet(os.path.join(folder, "lines"))
    # A delivery is one file, which bounds the row numbers listed per rule.
    rows = F.slice(F.array_sort(F.collect_list("row_no")), 1, 5)
    summaries = {
        "checks": lines.groupBy("delivery_id").agg(
            F.count(F.lit(1)).alias("data_rows"), F.count_if(F.size("failed") > 0).alias("failing_lines")
        ),
        "failures": lines.select("delivery_id", "row_no", F.explode("failed").alias("rule"))
        .groupBy("delivery_id", "rule").agg(F.count(F.lit(1)).alias("failures"), rows.alias("first_rows")),
        "orders": lines.groupBy("delivery_id", *STORE_DAY, "OrderID").agg(
            M.total_revenue().alias("revenue"), M.total_profit().alias("profit"),
            M.total_units().alias("units"), M.line_count().alias("lines"),
        ),
    }
    for name, summary in summaries.items():
        summary.write.parquet(os.path.join(folder, name))
    return ["lines", *summaries]


def _commit(spark: SparkSession, root: str, run: tuple) -> None:
    """Append one row to the commit log: from then on the run's folder belongs to the store."""
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    log = spark.createDataFrame([(*run, now)], COMMIT_SCHEMA).coalesce(1)
    log.write.mode("append").option("timestampNTZFormat", TS_FORMAT).json(os.path.join(root, COMMITS))


def append_run(
    spark: SparkSession,
    root: str,
    arrived: DataFrame | None = None,
    order_lines: DataFrame | None = None,
    source: str = "merge",
    batch_id: int | None = None,
) -> bool:
    """Add manifest rows, lines or both to the store as one run; True when it was committed now.

    A run whose ``source`` and ``batch_id`` are committed already is skipped,
    which makes a replayed stream batch a no-op.
    """
    if _is_committed(spark, root, source, batch_id):
        return False
    folder = os.path.join(root, "runs", uuid.uuid4().hex)
    tables, watermark = [], None
    if order_lines is not None:
        tables += _write_lines(spark, folder, order_lines)
    if arrived is not None:
        arrived.write.parquet(os.path.join(folder, "deliveries"))
        written = spark.read.schema(TABLES["deliveries"]).parquet(os.path.join(folder, "deliveries"))
        watermark = written.agg(F.max("received_at")).first()[0]
        tables.append("deliveries")
    _commit(spark, root, (folder, tables, source, batch_id, watermark, None))
    return True


def merge_new(
    spark: SparkSession, root: str, deliveries: DataFrame, order_lines: DataFrame, until: datetime.datetime | None = None
) -> bool:
    """One run: add every delivery that the store does not hold yet (received up to ``until``), with its lines.

    Deliveries are told apart by id, so one that shares its arrival time with
    an earlier run, or turns up late, is not missed.  Its lines must have landed
    by then; where they may come later, load by stream.
    """
    arrived = deliveries.join(read_store(spark, root, "deliveries").select("delivery_id"), "delivery_id", "left_anti")
    if until is not None:
        arrived = arrived.where(F.col("received_at") <= ntz_literal(until))
    if arrived.isEmpty():
        return False
    return append_run(spark, root, arrived, order_lines.join(arrived.select("delivery_id"), "delivery_id", "left_semi"))


def delivery_statuses(spark: SparkSession, root: str, runs: list[Row] | None = None) -> DataFrame:
    """Every delivery that arrived in the given or all active runs, with its status: the header's, else 'bad_rows' or 'ok'.

    ``failing_lines`` is 0 unless the status is 'bad_rows'; ``superseded`` is
    set when a later delivery of the same file name arrived.
    """
    checks = read_store(spark, root, "checks", runs).groupBy("delivery_id").agg(
        F.sum("data_rows").alias("data_rows"), F.sum("failing_lines").alias("failing_lines")
    )
    judged = superseded_flags(header_status(read_store(spark, root, "deliveries", runs), checks))
    bad = (F.col("status") == "ok") & (F.col("failing_lines") > 0)
    return judged.select(
        "delivery_id", "file_name", "received_at", F.when(bad, "bad_rows").otherwise(F.col("status")).alias("status"),
        F.when(bad, F.col("failing_lines")).otherwise(0).cast("bigint").alias("failing_lines"), "superseded",
    )


def _current(spark: SparkSession, root: str, table: str) -> DataFrame:
    loaded = delivery_statuses(spark, root).where((F.col("status") == "ok") & ~F.col("superseded"))
    return read_store(spark, root, table).join(loaded.select("delivery_id"), "delivery_id", "left_semi")


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned sales table: the lines of the accepted newest delivery of each file name."""
    return _current(spark, root, "lines").select(*CLEAN_COLUMNS)


def store_day_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, profit, units, orders and lines per store and order date, from the stored order sums.

    The lines of an order can come in several files, so orders are put together first.
    """
    sums = ["revenue", "profit", "units", "lines"]
    orders = _current(spark, root, "orders").groupBy(*STORE_DAY, "OrderID").agg(*[F.sum(c).alias(c) for c in sums])
    days = orders.groupBy(*STORE_DAY).agg(F.count("OrderID").alias("orders"), *[F.sum(c).alias(c) for c in sums])
    money = [F.col(c).cast("decimal(28,2)").alias(c) for c in ("revenue", "profit")]
    return days.select(*STORE_DAY, *money, "units", "orders", "lines")


def rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrived delivery with a well-formed header and broken rule: failing lines, the first five, and whether it is the first rule."""
    judged = delivery_statuses(spark, root).where("status = 'bad_rows'").select("delivery_id")
    broken = read_store(spark, root, "failures").join(judged, "delivery_id", "left_semi").groupBy("delivery_id", "rule").agg(
        F.sum("failures").alias("failures"), F.slice(F.array_sort(F.flatten(F.collect_list("first_rows"))), 1, 5).alias("first_rows")
    )
    place = F.array_position(F.array(*[F.lit(r) for r in RULE_NAMES]), F.col("rule"))
    return broken.withColumn("first_rule", place == F.min(place).over(Window.partitionBy("delivery_id")))


def compact(spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE) -> bool:
    """Rewrite the store into few files without the lines of replaced and rejected deliveries; True when there was something to do.

    What is dropped can never count again: a later delivery of the name stays
    later, and a bad line stays bad.  Lines whose delivery has not arrived yet
    are kept, as is one row per delivery, so that later arrivals are judged as before.
    The old files stay for readers that began before; ``replaced_runs`` lists them.
    """
    runs = active_runs(spark, root)
    if not runs or (len(runs) == 1 and runs[0]["source"] == REWRITE):
        return False
    folder = os.path.join(root, "runs", uuid.uuid4().hex)
    dropped = delivery_statuses(spark, root, runs).where("superseded or status <> 'ok'").select("delivery_id")
    for name in TABLES:
        rows = read_store(spark, root, name, runs)
        if name in ("lines", "orders"):
            rows = rows.join(dropped, "delivery_id", "left_anti")
        # The number of files follows from the rows alone; each holds whole deliveries.
        files = max(1, -(-rows.count() // rows_per_file))
        rows.repartition(files, "delivery_id").sortWithinPartitions("delivery_id").write.parquet(os.path.join(folder, name))
    watermarks = [run["watermark"] for run in runs if run["watermark"] is not None]
    _commit(spark, root, (folder, list(TABLES), REWRITE, None, max(watermarks, default=None), [run["path"] for run in runs]))
    return True


def replaced_runs(spark: SparkSession, root: str) -> list[str]:
    """Folders of committed runs that a rewrite stands for; a retention job may remove them once no reader uses them."""
    active = {run["path"] for run in active_runs(spark, root)}
    return sorted(run["path"] for run in commits(spark, root).select("path").collect() if run["path"] not in active)


def store_size(spark: SparkSession, root: str) -> DataFrame:
    """One row: lines and revenue that a reader gets, data files of lines that it opens, and lines stored in them."""
    stored = read_store(spark, root, "lines")
    sums = current_lines(spark, root).agg(M.line_count().alias("rows"), M.total_revenue().cast("decimal(28,2)").alias("revenue"))
    return sums.select("rows", "revenue", F.lit(len(stored.inputFiles())).cast("bigint").alias("files"), F.lit(stored.count()).cast("bigint").alias("stored_rows"))
