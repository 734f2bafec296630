"""End-to-end load: validate, clean, build and check the star, publish it; CSV export and scan.

The landed lines are judged once; both reports and the cleaned sales use those
verdicts.  The build stages the cleaned sales as a written table first, so the fact and
every dimension are derived from one materialised copy (lineage is cut there,
and a lost executor recomputes from that table, not from the raw landing).
The five star tables are written into a fresh run folder, read back and
checked; only a run whose integrity checks are all zero is published, by one
append to the completion log (see :mod:`salesmart.sources.publish`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import STAR_TABLES
from ..session import stored
from ..sources import csv_star
from ..sources import publish as pub
from ..sources.tables import SourceTables
from . import cleaning, deliveries, star


class IntegrityError(RuntimeError):
    """A star failed an integrity check and was not published."""


def _star_tables(built: star.Star) -> dict[str, DataFrame]:
    return {
        "FactSales": built.fact,
        "DimStore": built.stores.table,
        "DimProduct": built.products.table,
        "DimDate": built.dates,
        "DimLocation": built.locations,
    }


def read_published_star(spark: SparkSession, root: str, run_id: str | None = None) -> dict[str, DataFrame]:
    """The five tables of a published run (the newest complete one by default)."""
    run_id = run_id or pub.latest_complete_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no complete star run under {root}")
    base = os.path.join(pub.run_dir(root, run_id), "star")
    return {name: spark.read.parquet(os.path.join(base, name)) for name in STAR_TABLES}


def check_star(tables: dict[str, DataFrame], clean: DataFrame) -> dict[str, int]:
    checks = star.star_integrity_check(
        tables["FactSales"], tables["DimStore"], tables["DimProduct"], tables["DimDate"], clean
    )
    return {r["check_name"]: int(r["violations"]) for r in checks.collect()}


def build_and_publish(spark: SparkSession, src: SourceTables, root: str) -> tuple[str, dict[str, int]]:
    """Run the whole load into a new run folder under ``root``; publish it if every check passes.

    Returns (run id, data rows per published table).  Rejected deliveries are
    reported in ``reports/`` and do not stop the run; a failed integrity check
    raises :class:`IntegrityError` before anything is published.
    """
    run_id = pub.new_run_id()
    base = pub.run_dir(root, run_id)

    judged = stored(deliveries.judged_lines(src.order_lines), "judged-lines")
    status = deliveries.delivery_status(src.deliveries, src.order_lines, judged=judged)
    pub.write_counted(
        status.select("delivery_id", "file_name", "status", "missing", "data_rows", "failing_lines", "accepted"),
        os.path.join(base, "reports", "header_check"),
    )
    pub.write_counted(
        deliveries.sales_rule_violations(src.deliveries, src.order_lines, judged),
        os.path.join(base, "reports", "rule_violations"),
    )

    clean_path = os.path.join(base, "staging", "clean_sales")
    pub.write_counted(cleaning.clean_sales(src.deliveries, src.order_lines, judged=judged), clean_path)
    clean = spark.read.parquet(clean_path)

    built = star.build_star(clean, src.city_regions)
    counts = {
        name: pub.write_counted(df, os.path.join(base, "star", name))
        for name, df in _star_tables(built).items()
    }
    written = {name: spark.read.parquet(os.path.join(base, "star", name)) for name in STAR_TABLES}
    failed = {k: v for k, v in check_star(written, clean).items() if v}
    if failed:
        raise IntegrityError(f"star run {run_id} not published; failed checks: {failed}")
    pub.mark_complete(spark, root, run_id, counts)
    return run_id, counts


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """(rows, order-free checksum) of a table: one pass, no shuffle of the rows."""
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).alias("s")).first()
    return int(row["n"]), int(row["s"])


def export_published_star(spark: SparkSession, star_root: str, csv_root: str, run_id: str | None = None) -> dict[str, int]:
    """Export a published star as CSV into a new export run, published only when all five are written."""
    tables = read_published_star(spark, star_root, run_id)
    export_id = pub.new_run_id()
    counts = csv_star.export_star(tables, pub.run_dir(csv_root, export_id))
    pub.mark_complete(spark, csv_root, export_id, counts)
    return counts


def scan_exported_star(spark: SparkSession, csv_root: str, expected: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Read the newest complete CSV export back as typed tables.

    With ``expected`` tables given, each table read back must have the same
    row count and order-free checksum, or the scan fails.
    """
    export_id = pub.latest_complete_run(spark, csv_root)
    if export_id is None:
        raise FileNotFoundError(f"no complete export under {csv_root}")
    tables = csv_star.read_star(spark, pub.run_dir(csv_root, export_id))
    for name, want in (expected or {}).items():
        got = fingerprint(tables[name])
        if got != fingerprint(want.select(*tables[name].columns)):
            raise ValueError(f"{name} changed in the CSV round trip: {got}")
    return tables
