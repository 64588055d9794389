"""Streaming feeds survive restarts, ignore stale answers and move re-dated orders.

Hand-written extracts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lojastar.operators.staging import current_orders
from lojastar.schemas import LOAD_DAY, SOURCES
from lojastar.sources import fx
from lojastar.sources.raw import Sources
from lojastar.streaming import fx_feed, order_feed


def _land(spark, df, landing: str, name: str) -> None:
    """Land ``df`` as one more folder under the landing glob ``<folder>/*``."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{landing[:-2]}/{name}")


def _ext(spark, rows):
    return spark.createDataFrame(rows, SOURCES["shop_orders"])


def test_order_feed_restarts_and_moves_days(spark, scratch):
    t0, t1, t2 = (dt.datetime(2017, 1, d) for d in (10, 11, 12))
    landing, table, ckpt = f"{scratch}/landing/*", f"{scratch}/orders", f"{scratch}/ckpt"
    _land(spark, _ext(spark, [
        ("a", "c", "created", "2017-01-05 10:00:00", None, None, None, None, t0),
        ("b", "c", "created", "2017-01-06 10:00:00", "", None, None, None, t0),
    ]), landing, "f1")
    order_feed.start_order_feed(spark, landing, table, ckpt).awaitTermination()
    assert order_feed.read_orders(spark, table).count() == 2
    # The stream stops; more extracts land: a re-dated one, then a stale copy of
    # the first extract of "a" and a new order.
    _land(spark, _ext(spark, [
        ("a", "c", "shipped", "2017-01-06 10:00:00", None, None, None, None, t1),
    ]), landing, "f2")
    _land(spark, _ext(spark, [
        ("a", "c", "created", "2017-01-05 10:00:00", None, None, None, None, t0),
        ("d", "c", "created", "2017-01-07 10:00:00", None, None, None, None, t2),
        ("d", "c", "created", "2017-01-07 10:00:00", None, None, None, None, t2),
    ]), landing, "f3")
    order_feed.start_order_feed(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = sorted(
        (r.order_id, r.order_status, r[LOAD_DAY], r.order_approved_at)
        for r in order_feed.read_orders(spark, table).collect()
    )
    assert got == [
        ("a", "shipped", "2017-01-06", None),
        ("b", "created", "2017-01-06", ""),
        ("d", "created", "2017-01-07", None),
    ]
    # Running again with nothing new changes nothing.
    order_feed.start_order_feed(spark, landing, table, ckpt).awaitTermination()
    assert order_feed.read_orders(spark, table).count() == 3


def test_order_feed_in_many_batches_equals_current_orders(spark, data_dir, scratch):
    src = Sources(spark, f"{data_dir}/sf0.001").shop_orders
    landing, table, ckpt = f"{scratch}/landing/*", f"{scratch}/orders", f"{scratch}/ckpt"
    edges = [dt.datetime(y, m, 1) for y, m in ((2017, 1), (2017, 9), (2018, 4))]
    bounds = [dt.datetime(1900, 1, 1)] + edges + [dt.datetime(2100, 1, 1)]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = src.where((F.col("extracted_at") >= lo) & (F.col("extracted_at") < hi))
        _land(spark, part, landing, f"part{i}")
        order_feed.start_order_feed(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = order_feed.read_orders(spark, table)
    want = current_orders(src).withColumn(LOAD_DAY, F.substring("order_purchase_timestamp", 1, 10))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_fx_feed_restarts_without_loss(spark, data_dir, scratch):
    src = Sources(spark, f"{data_dir}/sf0.001")
    answers = src.fx_responses
    landing, table, ckpt = f"{scratch}/landing/*", f"{scratch}/rates", f"{scratch}/ckpt"
    cut = dt.datetime(2018, 8, 1, tzinfo=dt.timezone.utc)
    # Later answers land first; the earlier ones arrive late, after a restart.
    _land(spark, answers.where(F.col("fetched_at") >= cut), landing, "late_first")
    fx_feed.start_fx_feed(spark, landing, table, ckpt, src.usd_brl_rates).awaitTermination()
    _land(spark, answers.where(F.col("fetched_at") < cut), landing, "early_second")
    fx_feed.start_fx_feed(spark, landing, table, ckpt, src.usd_brl_rates).awaitTermination()
    got = fx_feed.read_rates(spark, table).drop("loaded_at")
    want = fx.load_answers(src.usd_brl_rates, answers).drop("loaded_at")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _stopped_before_commit(checkpoint: str, batch: int) -> None:
    """Put the checkpoint back to where a stop just before the batch's commit leaves it."""
    for name in (f"{batch}", f".{batch}.crc"):
        if os.path.exists(path := f"{checkpoint}/stream/commits/{name}"):
            os.remove(path)


def test_stops_inside_a_batch_lose_and_repeat_nothing(spark, scratch):
    t0, t1 = dt.datetime(2017, 1, 10), dt.datetime(2017, 1, 11)
    landing, table, ckpt = f"{scratch}/landing/*", f"{scratch}/orders", f"{scratch}/ckpt"

    def order(order_id, status, day, extracted):
        return (order_id, "c", status, f"{day} 10:00:00", None, None, None, None, extracted)

    def run():
        order_feed.start_order_feed(spark, landing, table, ckpt).awaitTermination()
        return sorted((r.order_id, r.order_status, r[LOAD_DAY]) for r in order_feed.read_orders(spark, table).collect())

    first = [order("a", "created", "2017-01-05", t0), order("b", "created", "2017-01-06", t0)]
    _land(spark, _ext(spark, first), landing, "f1")
    assert run() == [("a", "created", "2017-01-05"), ("b", "created", "2017-01-06")]

    # Stopped after the batch's files were recorded: the batch runs again.
    _stopped_before_commit(ckpt, 0)
    assert run() == [("a", "created", "2017-01-05"), ("b", "created", "2017-01-06")]

    # Stopped while files were being written: a part of the batch lies in a day's
    # folder, unrecorded, and the whole batch follows on restart.
    moved = _ext(spark, [order("a", "shipped", "2017-01-06", t1), order("d", "created", "2017-01-06", t1)])
    _ext(spark, [order("x", "created", "2017-01-06", t1)]).write.mode("append").parquet(f"{table}/{LOAD_DAY}=2017-01-06")
    assert len(order_feed.read_orders(spark, table).collect()) == 2
    _land(spark, moved, landing, "f2")
    want = [("a", "shipped", "2017-01-06"), ("b", "created", "2017-01-06"), ("d", "created", "2017-01-06")]
    assert run() == want
    _stopped_before_commit(ckpt, 1)
    assert run() == want


def test_answers_applied_twice_change_no_rate(spark, data_dir, scratch):
    src = Sources(spark, f"{data_dir}/sf0.001")
    fx_feed.seed_table(spark, scratch, src.usd_brl_rates)
    tables = []
    for _ in range(2):
        fx_feed.seed_table(spark, scratch, src.usd_brl_rates)
        fx_feed.apply_answers(scratch, src.fx_responses)
        tables.append(sorted(tuple(r) for r in fx_feed.read_rates(spark, scratch).drop("loaded_at").collect()))
    want = fx.load_answers(src.usd_brl_rates, src.fx_responses).drop("loaded_at")
    assert tables[0] == tables[1] == sorted(tuple(r) for r in want.collect())


def _files(folder: str) -> dict[str, float]:
    """All data files of a table of days with the time they were written."""
    return {
        path: os.path.getmtime(path)
        for root, _, names in os.walk(folder)
        for name in names
        if name.endswith(".parquet") and "day=" in (path := f"{root}/{name}")
    }


def test_compaction_moves_orders_and_leaves_other_days_alone(spark, scratch):
    t0, t1, t2 = (dt.datetime(2017, 1, d) for d in (10, 11, 12))
    landing, table, ckpt, days = (f"{scratch}/{name}" for name in ("landing/*", "orders", "ckpt", "days"))

    def order(order_id, status, bought, extracted):
        return (order_id, "c", status, bought, None, "", None, None, extracted)

    def feed(name, *rows):
        _land(spark, _ext(spark, list(rows)), landing, name)
        order_feed.start_order_feed(spark, landing, table, ckpt).awaitTermination()

    def on(*wanted):
        return sorted((r.order_id, r.order_status) for r in order_feed.read_days(spark, days, wanted).collect())

    feed("f1", order("a", "created", "2017-01-05 10:00:00", t1), order("b", "created", "2017-01-06 10:00:00", t0),
         order("c", "created", "2017-01-07 10:00:00", t0), order("d", "created", "soon", t0))
    assert order_feed.compact(spark, table, days) == ["2017-01-05", "2017-01-06", "2017-01-07", "none"]
    before = _files(days)
    assert order_feed.compact(spark, table, days) == []

    # A stale extract of "a" on another day, and "b" moved to the day of "c".
    feed("f2", order("a", "stale", "2017-01-08 10:00:00", t0), order("b", "shipped", "2017-01-07 09:00:00", t2))
    assert on("2017-01-06") == [("b", "created")]
    assert order_feed.compact(spark, table, days) == ["2017-01-06", "2017-01-07"]
    assert on("2017-01-05") == [("a", "created")]
    assert on("2017-01-06") == on("2017-01-08") == []
    assert on("2017-01-07") == [("b", "shipped"), ("c", "created")]
    assert order_feed.read_days(spark, days, ["2017-01-07"]).inputFiles() == [
        f"file://{path}" for path in _files(days) if "place=1/day=2017-01-07" in path
    ]
    assert before.items() <= _files(days).items()
    got, want = order_feed.read_days(spark, days), order_feed.read_orders(spark, table)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_stopped_compaction_loses_nothing(spark, scratch, monkeypatch):
    landing, table, ckpt, days = (f"{scratch}/{name}" for name in ("landing/*", "orders", "ckpt", "days"))
    rows = [("a", "c", s, f"2017-01-0{d} 10:00:00", None, None, None, None, dt.datetime(2017, 2, d)) for s, d in (("x", 5), ("y", 6))]
    _land(spark, _ext(spark, rows[:1]), landing, "f1")
    assert order_feed.run_order_feed(spark, landing, table, ckpt, days).count() == 1
    _land(spark, _ext(spark, rows[1:]), landing, "f2")
    with monkeypatch.context() as patch:
        # The new days are written, but the run ends before it is logged.
        patch.setattr(type(spark), "createDataFrame", lambda *_: 1 / 0)
        try:
            order_feed.run_order_feed(spark, landing, table, ckpt, days)
        except ZeroDivisionError:
            pass
    assert [r.order_status for r in order_feed.read_days(spark, days).collect()] == ["x"]
    assert order_feed.compact(spark, table, days) == ["2017-01-05", "2017-01-06"]
    assert [r.order_status for r in order_feed.read_days(spark, days).collect()] == ["y"]
