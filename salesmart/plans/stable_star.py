"""A published star that grows with the deliveries and never changes a store's or product's key.

Each run covers a period of arrival.  It loads the deliveries received since the
last run into the stored sales (see :mod:`salesmart.plans.incremental`), gives
the stores and products not seen before the next free numbers, and publishes.

As keys last, so do fact rows.  A run writes only the lines of deliveries that
became current in it, and the list of all that are current now.  The fact of a
run is every part written so far, without the deliveries replaced since.

The last write of a run is its row in the completion log.  A run that stops
before it has published no key, and its restart gives the same ones.  Runs of one
star must not overlap.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import dense_keys
from ..session import reliable_checkpoint
from ..sources import publish as pub
from . import incremental, star

DIMENSIONS = {
    "DimStore": ("StoreID", star.STORE_KEYS, star.STORE_KEY_PATTERN),
    "DimProduct": ("ProductID", star.PRODUCT_KEYS, star.PRODUCT_KEY_PATTERN),
}
FACT, CURRENT = "FactSales", "current_deliveries"


def _sales_root(root: str) -> str:
    return os.path.join(root, "sales")


def _table(spark: SparkSession, root: str, run_id: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(pub.run_dir(root, run_id), name))


def _period(run_id: str) -> datetime.date:
    return datetime.date.fromisoformat(run_id[:10])


def _extended(lines: DataFrame, known: DataFrame | None, name: str, period: datetime.date) -> star.Dimension:
    """The known members with their keys, and the new ones of ``lines`` numbered after them."""
    key, columns, pattern = DIMENSIONS[name]
    members = lines.select(*columns).distinct()
    taken = known.count() if known else 0
    if known:
        members = members.join(known, columns, "left_anti")
    added, count = dense_keys(reliable_checkpoint(members), columns, key, pattern, taken=taken)
    added = added.withColumn("first_known", F.lit(period))
    return star.Dimension(known.unionByName(added) if known else added, taken + count)


def extend_star(
    spark: SparkSession, root: str, deliveries: DataFrame, order_lines: DataFrame, period: datetime.date, until: datetime.datetime
) -> bool:
    """Take the deliveries received up to ``until`` into the star as the run of ``period``; False if that run or a later one is published."""
    runs = pub.complete_runs(spark, root)
    last = runs[-1] if runs else None
    if last and _period(last) >= period:
        return False
    sales = _sales_root(root)
    incremental.merge_new(spark, sales, deliveries, order_lines, until)

    statuses = incremental.delivery_statuses(spark, sales)
    current = reliable_checkpoint(statuses.where("status = 'ok' AND NOT superseded").select("delivery_id"))
    fresh = current.join(_table(spark, root, last, CURRENT), "delivery_id", "left_anti") if last else current
    lines = incremental.read_store(spark, sales, "lines").join(fresh, "delivery_id", "left_semi")

    run_id = f"{period.isoformat()}-{pub.new_run_id()}"
    folder = pub.run_dir(root, run_id)
    counts, written = {}, {}
    for name in DIMENSIONS:
        dimension = _extended(lines, _table(spark, root, last, name) if last else None, name, period)
        counts[name] = pub.write_counted(dimension.table, os.path.join(folder, name))
        written[name] = star.Dimension(_table(spark, root, run_id, name).drop("first_known"), dimension.rows)
    fact = star.fact_sales(lines, written["DimStore"], written["DimProduct"], keep=("delivery_id",))
    counts[FACT] = pub.write_counted(fact, os.path.join(folder, FACT))
    counts[CURRENT] = pub.write_counted(current, os.path.join(folder, CURRENT))
    pub.mark_complete(spark, root, run_id, counts)
    return True


def read_star(spark: SparkSession, root: str, period: datetime.date | None = None) -> dict[str, DataFrame]:
    """Fact and dimensions as the run of ``period`` published them, by default the last run."""
    runs = [run for run in pub.complete_runs(spark, root) if period is None or _period(run) <= period]
    if not runs:
        raise FileNotFoundError(f"no published star under {root}")
    parts = spark.read.parquet(*[os.path.join(pub.run_dir(root, run), FACT) for run in runs])
    fact = parts.join(_table(spark, root, runs[-1], CURRENT), "delivery_id", "left_semi")
    return {FACT: fact.drop("delivery_id"), **{name: _table(spark, root, runs[-1], name) for name in DIMENSIONS}}


def member_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every store and product ever known: its key, the period that added it and its lines in the current sales."""
    tables = read_star(spark, root)
    reports = []
    for name, (key, columns, _) in DIMENSIONS.items():
        lines = tables[FACT].groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
        reports.append(tables[name].join(lines, key, "left").select(
            F.lit(name.removeprefix("Dim").lower()).alias("dimension"), F.col(key).alias("key"), F.array(*columns).alias("member"),
            "first_known", F.coalesce("lines", F.lit(0)).alias("lines"),
        ))
    return reports[0].union(reports[1])
