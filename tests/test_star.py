"""Star schema: integrity checks catch broken stars, conflicting mappings fail, scans are pruned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import star

from .test_measures import CLEAN_SCHEMA, ROWS


@pytest.fixture(scope="module")
def built(spark):
    import datetime
    from decimal import Decimal

    rows = [
        (*r[:3], datetime.date.fromisoformat(r[3]), *r[4:12], *[Decimal(x) for x in r[12:17]], *r[17:])
        for r in ROWS
    ]
    clean = spark.createDataFrame(rows, CLEAN_SCHEMA)
    mapping = spark.createDataFrame(
        [("Alpha", "P1", "Central"), ("Beta ", "P2", "West"), ("Beta", "P2", "West")],
        "City string, Province string, Region string",
    )
    return star.build_star(clean, mapping)


def checks(s: star.Star, fact=None, stores=None, products=None, dates=None):
    df = star.star_integrity_check(
        fact if fact is not None else s.fact,
        stores if stores is not None else s.stores.table,
        products if products is not None else s.products.table,
        dates if dates is not None else s.dates,
        s.clean,
    )
    return {r["check_name"]: r["violations"] for r in df.collect()}


def test_sound_star_has_no_violations(built):
    got = checks(built)
    assert set(got) == set(star.INTEGRITY_CHECKS)
    assert all(v == 0 for v in got.values())


def test_broken_stars_are_caught(built):
    stores = built.stores.table
    doubled = stores.unionByName(stores.limit(1))
    got = checks(built, stores=doubled)
    assert got["store_pk"] == 1 and got["store_lookup_unique"] == 1
    fewer = built.products.table.where(F.col("Product") != "Chai")
    got = checks(built, products=fewer)
    assert got["fact_product_fk"] == 2
    got = checks(built, fact=built.fact.unionByName(built.fact.limit(1)))
    assert got["fact_row_count"] == 1


def test_location_mapping_trims_and_dedups(built):
    got = {r["City"]: (r["Province"], r["Region"]) for r in built.locations.collect()}
    assert got == {"Alpha": ("P1", "Central"), "Beta": ("P2", "West"), "Gamma": (None, None)}


def test_conflicting_mapping_fails(spark, built):
    mapping = spark.createDataFrame(
        [("Alpha", "P1", "Central"), ("Alpha ", "P9", "Central")], "City string, Province string, Region string"
    )
    with pytest.raises(Exception, match="more than one province"):
        star.dim_location(built.stores.table, mapping).collect()


def test_keys_follow_code_point_order(built):
    keys = [(r["StoreID"], r["Store"]) for r in built.stores.table.orderBy("StoreID").collect()]
    assert keys == [("STR_001", "East"), ("STR_002", "North"), ("STR_003", "South")]


def test_raw_scan_reads_only_needed_cells(spark, tiny_dir):
    plan = jobs.summary_kpis(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "order_lines" in line]
    assert scans
    for scan in scans:
        for stale in ("DayName", "Quarter", "Month#", "Year#"):
            assert stale not in scan
