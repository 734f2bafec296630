"""The growing store of cleaned sales: any split into runs, late lines, tied arrivals, stops and streams."""

from __future__ import annotations

import os
import tempfile

import pytest

from salesmart import jobs
from salesmart.plans import incremental
from salesmart.streaming.deliveries import run_delivery_stream

from .builders import deliveries_df, delivery, line, lines_df


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="salesmart-test-store-")


def loaded(spark, root):
    return sorted((r["delivery_id"], r["row_no"]) for r in incremental.current_lines(spark, root).collect())


def test_merge_in_runs_equals_batch_load(spark, tiny_dir, root):
    merged = jobs.incremental_delivery_merge(spark, tiny_dir, root, runs=3)
    clean = jobs.clean_sales(spark, tiny_dir)
    assert merged.schema.simpleString() == clean.schema.simpleString()
    assert merged.exceptAll(clean).count() == 0 and clean.exceptAll(merged).count() == 0


def test_redeliveries_ties_and_older_files(spark, root):
    lines = lines_df(spark, [line(1, 2), line(2, 2), line(3, 2, Quantity="x"), line(4, 2), line(5, 2)])
    one = deliveries_df(spark, [delivery(1, "a.xlsx", 3)])
    assert incremental.merge_new(spark, root, one, lines)
    assert loaded(spark, root) == [(1, 2)]
    # Delivery 2 arrived at the same instant as the run before; 4 is older than what the store holds of its name.
    more = one.union(deliveries_df(spark, [delivery(2, "b.xlsx", 3), delivery(4, "a.xlsx", 2)]))
    assert incremental.merge_new(spark, root, more, lines)
    assert loaded(spark, root) == [(1, 2), (2, 2)]
    # A bad re-delivery removes the lines of its name.
    assert incremental.merge_new(spark, root, more.union(deliveries_df(spark, [delivery(3, "a.xlsx", 5)])), lines)
    assert loaded(spark, root) == [(2, 2)]
    assert not incremental.merge_new(spark, root, more, lines)
    report = [tuple(r) for r in incremental.rule_report(spark, root).collect()]
    assert report == [(3, "quantity", 1, [2], True)]


def test_a_stopped_run_leaves_no_trace_and_a_replay_adds_nothing(spark, root, monkeypatch):
    arrived, lines = deliveries_df(spark, [delivery(1, "a.xlsx")]), lines_df(spark, [line(1, 2), line(1, 3)])

    def stop(*args):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_commit", stop)
        with pytest.raises(RuntimeError):
            incremental.append_run(spark, root, arrived, lines, batch_id=0)
    assert loaded(spark, root) == []
    assert incremental.append_run(spark, root, arrived, lines, batch_id=0)
    assert not incremental.append_run(spark, root, arrived, lines, batch_id=0)
    assert loaded(spark, root) == [(1, 2), (1, 3)]


def test_stream_loads_lines_that_land_after_their_delivery(spark, root):
    landing, state, checkpoint = (os.path.join(root, p) for p in ("landing", "state", "checkpoint"))

    def land(table, df):
        df.coalesce(1).write.mode("append").parquet(os.path.join(landing, table))

    land("deliveries", deliveries_df(spark, [delivery(1, "a.xlsx"), delivery(2, "b.xlsx")]))
    land("order_lines", lines_df(spark, [line(1, 2)]))
    run_delivery_stream(spark, landing, state, checkpoint)
    status = {r["delivery_id"]: r["status"] for r in incremental.delivery_statuses(spark, state).collect()}
    assert status == {1: "ok", 2: "empty"}
    # One more line of an order that another file started.
    land("order_lines", lines_df(spark, [line(2, 2)]))
    run_delivery_stream(spark, landing, state, checkpoint)
    run_delivery_stream(spark, landing, state, checkpoint)
    assert loaded(spark, state) == [(1, 2), (2, 2)]
    day = incremental.store_day_sales(spark, state).first()
    assert (day["orders"], day["lines"], day["units"], str(day["revenue"])) == (1, 2, 4, "16.00")


def _sizes(spark, root):
    row = incremental.store_size(spark, root).first()
    return row["rows"], str(row["revenue"]), row["files"], row["stored_rows"]


def test_a_rewrite_keeps_the_sales_and_later_arrivals_merge_as_before(spark, root, monkeypatch):
    lines = lines_df(spark, [line(1, 2), line(1, 2), line(2, 2), line(3, 2, Quantity="x"), line(4, 2), line(5, 2)])
    known = [delivery(1, "a.xlsx", 3), delivery(2, "b.xlsx", 3), delivery(3, "c.xlsx", 3), delivery(4, "b.xlsx", 5)]
    for n in (1, 2, 3, 4):
        assert incremental.merge_new(spark, root, deliveries_df(spark, known[:n]), lines)
    assert loaded(spark, root) == [(1, 2), (1, 2), (4, 2)]
    before, report = _sizes(spark, root), incremental.rule_report(spark, root).collect()
    assert before[:2] == (3, "24.00") and before[3] == 5
    reader = incremental.current_lines(spark, root)

    def stop(*args):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_commit", stop)
        with pytest.raises(RuntimeError):
            incremental.compact(spark, root)
    assert _sizes(spark, root) == before

    assert incremental.compact(spark, root)
    assert _sizes(spark, root) == (3, "24.00", 1, 3)
    assert reader.count() == 3 and len(incremental.replaced_runs(spark, root)) == 4
    assert incremental.rule_report(spark, root).collect() == report
    assert not incremental.compact(spark, root)

    # An older file of a known name changes nothing; a newer one replaces rewritten lines.
    late = [*known, delivery(5, "b.xlsx", 4)]
    assert incremental.merge_new(spark, root, deliveries_df(spark, late), lines)
    assert loaded(spark, root) == [(1, 2), (1, 2), (4, 2)]
    more = lines.union(lines_df(spark, [line(6, 2)]))
    assert incremental.merge_new(spark, root, deliveries_df(spark, [*late, delivery(6, "a.xlsx", 9)]), more)
    assert loaded(spark, root) == [(4, 2), (6, 2)]
    assert incremental.compact(spark, root) and loaded(spark, root) == [(4, 2), (6, 2)]


def test_of_two_rewrites_at_once_only_the_first_counts(spark, root, monkeypatch):
    lines = lines_df(spark, [line(1, 2), line(2, 2)])
    for n in (1, 2):
        incremental.merge_new(spark, root, deliveries_df(spark, [delivery(i, f"{i}.xlsx") for i in range(1, n + 1)]), lines)
    both = incremental.active_runs(spark, root)
    assert incremental.compact(spark, root)
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "active_runs", lambda *args: both)
        assert incremental.compact(spark, root)
    assert loaded(spark, root) == [(1, 2), (2, 2)]
    assert len(incremental.active_runs(spark, root)) == 1
