"""Incremental merges and the type-2 snapshot over several runs (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lojastar.operators import incremental as inc
from lojastar.operators import scd2


def _facts(spark, rows):
    return spark.createDataFrame(rows, "k string, order_date date, v int")


D6, D9, D10 = dt.date(2017, 1, 6), dt.date(2017, 1, 9), dt.date(2017, 1, 10)


def test_strict_filter_and_since(spark):
    target = _facts(spark, [("t", D9, 0)])
    source = _facts(spark, [("a", D6, 1), ("b", D9, 2), ("c", D10, 3), ("n", None, 4)])
    assert [r.k for r in inc.incremental_filter(source, target).collect()] == ["c"]
    since = inc.incremental_filter(source, target, since=D6).collect()
    assert sorted(r.k for r in since) == ["a", "b", "c"]
    empty = target.limit(0)
    assert inc.incremental_filter(source, empty).count() == 4


def test_upsert_replaces_by_key_and_adds_columns(spark, scratch):
    target = _facts(spark, [("a", D6, 1), ("b", D6, 2)])
    batch = _facts(spark, [("b", D9, 20), ("c", D9, 30)]).withColumn("extra", F.lit("x"))
    first = inc.merge_and_write(None, target, "k", f"{scratch}/v1")
    merged = inc.merge_and_write(first, batch, "k", f"{scratch}/v2")
    got = sorted((r.k, r.v, r.extra) for r in merged.collect())
    assert got == [("a", 1, None), ("b", 20, "x"), ("c", 30, "x")]
    # Re-running the same batch changes nothing.
    again = inc.merge_and_write(merged, batch, "k", f"{scratch}/v3")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_append_keeps_every_column(spark):
    target = _facts(spark, [("a", D6, 1)]).drop("v")
    batch = _facts(spark, [("b", D9, 2)]).drop("order_date")
    got = inc.append_with_new_columns(target, batch)
    assert set(got.columns) == {"k", "order_date", "v"}
    assert sorted((r.k, r.order_date, r.v) for r in got.collect()) == [("a", D6, None), ("b", None, 2)]


def _src(spark, status):
    rows = [("o1", status, dt.datetime(2017, 1, 1))] if status else []
    return spark.createDataFrame(rows, "order_id string, order_status string, purchased_at timestamp_ntz")


def test_snapshot_versions(spark):
    runs = [dt.datetime(2017, m, 1) for m in (2, 3, 4, 5)]
    history = None
    for as_of, status in zip(runs, ["shipped", "shipped", "delivered", None]):
        history = scd2.snapshot_step(history, _src(spark, status), "order_id", ["order_status"], as_of)
        history = spark.createDataFrame(history.collect(), history.schema)
    rows = sorted(history.collect(), key=lambda r: r.valid_from)
    assert [(r.order_status, r.valid_from, r.valid_to) for r in rows] == [
        ("shipped", runs[0], runs[2]),
        ("delivered", runs[2], None),
    ]


def test_snapshot_rejects_bad_runs(spark):
    first = dt.datetime(2017, 2, 1)
    h = scd2.snapshot_step(None, _src(spark, "shipped"), "order_id", ["order_status"], first)
    with pytest.raises(scd2.SnapshotError):
        scd2.snapshot_step(h, _src(spark, "shipped"), "order_id", ["order_status"], first)
    twice = _src(spark, "shipped").unionByName(_src(spark, "created"))
    step = scd2.snapshot_step(h, twice, "order_id", ["order_status"], dt.datetime(2017, 3, 1))
    with pytest.raises(Exception, match="repeated order_id"):
        step.collect()


def test_snapshot_ignores_purchase_time_alone_and_tracks_null_status(spark):
    t = [dt.datetime(2017, m, 1) for m in (2, 3, 4)]
    h = scd2.snapshot_step(None, _src(spark, "shipped"), "order_id", ["order_status"], t[0])
    moved = _src(spark, "shipped").withColumn("purchased_at", F.lit(dt.datetime(2017, 1, 2)))
    h = scd2.snapshot_step(h, moved, "order_id", ["order_status"], t[1])
    assert h.count() == 1
    nulled = _src(spark, "shipped").withColumn("order_status", F.lit(None).cast("string"))
    h = scd2.snapshot_step(h, nulled, "order_id", ["order_status"], t[2])
    assert sorted((r.order_status or "", r.valid_to is None) for r in h.collect()) == [
        ("", True),
        ("shipped", False),
    ]


def test_each_run_adds_only_new_versions(spark):
    t = [dt.datetime(2017, m, 1) for m in (2, 3, 4)]
    first = scd2.new_versions(None, _src(spark, "shipped"), "order_id", ["order_status"], t[0])
    same = scd2.new_versions(first, _src(spark, "shipped"), "order_id", ["order_status"], t[1])
    assert same.count() == 0
    second = scd2.new_versions(first, _src(spark, "delivered"), "order_id", ["order_status"], t[2])
    assert [(r.order_status, r.valid_from) for r in second.collect()] == [("delivered", t[2])]
    ends = scd2.with_ends(first.unionByName(second), "order_id").collect()
    assert sorted((r.valid_from, r.valid_to or t[2]) for r in ends) == [(t[0], t[2]), (t[2], t[2])]
    back = scd2.new_versions(first, _src(spark, "delivered"), "order_id", ["order_status"], t[0])
    with pytest.raises(Exception, match="does not advance"):
        back.collect()
