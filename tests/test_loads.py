"""Loads: CSV scans, day replacement, range backfills, full refreshes, rate answers.

Hand-written files, extracts and answers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lojastar.schemas import SOURCES
from lojastar.sources import fx, loads
from lojastar.sources.csv_scan import scan_text_csv
from lojastar.sources.raw import SchemaMismatch, Sources, read_source
from tests.shop import write_shop


def _csv(folder: str, body: bytes) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/part.csv", "wb") as fh:
        fh.write(b"\xef\xbb\xbf" + body)
    return folder


ABC = T.StructType([T.StructField(n, T.StringType()) for n in ("a", "b", "c")])


def test_csv_scan_keeps_every_value(spark, scratch):
    path = _csv(
        f"{scratch}/ok",
        b'a,b,c\r\n"01037","two\r\nlines\nand more","say ""hi"", ok"\r\n"x",,""\r\n',
    )
    rows = scan_text_csv(spark, path, ABC).collect()
    assert [tuple(r) for r in rows] == [
        ("01037", "two\r\nlines\nand more", 'say "hi", ok'),
        ("x", None, ""),
    ]
    assert scan_text_csv(spark, path, ABC).columns == ["a", "b", "c"]


@pytest.mark.parametrize(
    "body",
    [b'a,b,c\r\n"1","2"\r\n', b'a,b,c\r\n"1","2","3","4"\r\n', b'a,c,b\r\n"1","2","3"\r\n'],
    ids=["short-row", "long-row", "reordered-header"],
)
def test_csv_scan_rejects_malformed_input(spark, scratch, body):
    path = _csv(f"{scratch}/bad", body)
    with pytest.raises(Exception):
        scan_text_csv(spark, path, ABC).collect()


def test_csv_scan_splits_one_file_between_tasks(spark, scratch):
    # Made-up rows, each with line breaks of both kinds, longer than the blocks they are read in.
    texts = [f'{i} "said"\r\n,{"x" * (i % 7)}\r\n\n"' if i % 3 else str(i) for i in range(3000)]
    quoted = ['"{}",,"{}"'.format(i, t.replace('"', '""')) for i, t in enumerate(texts)]
    path = _csv(f"{scratch}/large", "\r\n".join(["\ufeffa,b,c", *quoted, ""]).encode())
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "1000")
        rows = scan_text_csv(spark, path, ABC, folder=f"{scratch}/lines")
        found = sorted((int(r.a), r.b, r.c) for r in rows.collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == [(i, None, t) for i, t in enumerate(texts)]
    assert spark.read.parquet(f"{scratch}/lines").select("block").distinct().count() > 50


def _orders(spark, rows):
    return spark.createDataFrame(rows, SOURCES["shop_orders"])


def _lines(spark, rows):
    return spark.createDataFrame(rows, SOURCES["order_lines"])


T0 = dt.datetime(2017, 1, 1)
T1 = dt.datetime(2017, 2, 1)

ORDERS = [
    ("a", "c", "created", "2017-01-06 10:00:00", None, None, None, "", T0),
    ("a", "c", "delivered", "2017-01-06 10:00:00", "x", "y", "z", "w", T1),
    ("a", "c", "delivered", "2017-01-06 10:00:00", "x", "y", "z", "w", T1),
    ("b", "c", "created", "2017-01-05 23:00:00", None, None, None, None, T0),
    # The purchase time of an early extract differs: the current one wins.
    ("b", "c", "shipped", "2017-01-06 08:00:00", None, None, None, None, T1),
    ("d", "c", "created", "2017-01-07 08:00:00", None, None, None, None, T0),
]
LINES = [
    ("a", "1", "p", "s", "2017-01-10 00:00:00", "1.00", "0.00"),
    ("a", "1", "p", "s", "2017-01-10 00:00:00", "1.00", "0.00"),
    ("b", "1", "p", "s", "2017-01-10 00:00:00", "2.00", "0.00"),
    ("d", "1", "p", "s", "2017-01-10 00:00:00", "3.00", "0.00"),
    ("zz", "1", "p", "s", "2017-01-10 00:00:00", "4.00", "0.00"),
]


def test_day_load_replaces_only_its_day(spark, scratch):
    orders, lines = _orders(spark, ORDERS), _lines(spark, LINES)
    loads.load_day(orders, lines, "2017-01-06", scratch)
    loads.load_day(orders, lines, "2017-01-07", scratch)
    loads.load_day(orders, lines, "2017-01-06", scratch)
    raw = loads.read_raw_orders(spark, scratch)
    got = sorted((r.order_id, r.order_status, r._loaded_for_date) for r in raw.collect())
    assert got == [("a", "delivered", "2017-01-06"), ("b", "shipped", "2017-01-06"), ("d", "created", "2017-01-07")]
    # Repeated lines are kept; lines without an order never load.
    assert loads.read_raw_lines(spark, scratch).count() == 4
    # An empty day clears both partitions and leaves the others alone.
    loads.load_day(orders.where("order_id = 'd'"), lines, "2017-01-06", scratch)
    raw = loads.read_raw_orders(spark, scratch)
    assert sorted(r.order_id for r in raw.collect()) == ["d"]
    assert sorted(r.order_id for r in loads.read_raw_lines(spark, scratch).collect()) == ["d"]


def test_range_backfill_equals_daily_loads(spark, data_dir):
    import tempfile

    src = Sources(spark, f"{data_dir}/sf0.001")
    a, b = tempfile.mkdtemp(prefix="/tmp/run-"), tempfile.mkdtemp(prefix="/tmp/run-")
    days = loads.days_of("2017-03-01", "2017-03-12")
    loads.load_range(src.shop_orders, src.order_lines, days[0], days[-1], a)
    loads.load_range(src.shop_orders, src.order_lines, days[0], days[-1], a)
    for day in reversed(days):
        loads.load_day(src.shop_orders, src.order_lines, day, b)
    for read in (loads.read_raw_orders, loads.read_raw_lines):
        x, y = read(spark, a), read(spark, b)
        assert x.count() > 0
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_full_refresh_replaces_and_rejects(spark, scratch):
    shop = write_shop(spark, f"{scratch}/src")
    raw = f"{scratch}/raw"
    first = {r.table_name: r.row_count for r in loads.full_refresh(spark, shop, raw).collect()}
    again = {r.table_name: r.row_count for r in loads.full_refresh(spark, shop, raw).collect()}
    assert first == again and first["geolocation"] == 3 and len(first) == 7
    bad = f"{scratch}/bad"
    write_shop(spark, bad)
    spark.createDataFrame([("x", "y")], "seller_id string, city string").write.mode(
        "overwrite"
    ).parquet(f"{bad}/shop_sellers.parquet")
    with pytest.raises(SchemaMismatch):
        loads.full_refresh(spark, bad, raw)
    with pytest.raises(SchemaMismatch):
        read_source(spark, bad, "shop_sellers")


def test_failed_refresh_leaves_the_old_tables(spark, scratch):
    source, raw = write_shop(spark, f"{scratch}/src"), f"{scratch}/raw"
    loads.full_refresh(spark, source, raw)
    broken = write_shop(spark, f"{scratch}/broken")
    for part in Path(broken, "order_reviews.parquet").glob("part-*"):
        part.write_bytes(b"PAR1 not a table PAR1")  # made unreadable for the test
    with pytest.raises(Exception):
        loads.full_refresh(spark, broken, raw)
    for name, table in loads.REFERENCE_TABLES:
        left = loads.reference_table(spark, raw, name, SOURCES[table])
        assert left.exceptAll(read_source(spark, source, table)).count() == 0 and left.count() > 0


def test_reloaded_range_equals_daily_loads_after_an_order_moved(spark, scratch):
    def order(order_id, day, hour):
        at = f"{day} 10:00:00"
        return (order_id, "c", "created", at, None, None, None, None, dt.datetime(2018, 1, 7, hour))

    lines = spark.createDataFrame(
        [("moved", "1", "p", "s", "2018-01-09 00:00:00", "1.00", "0.00")], SOURCES["order_lines"]
    )
    first = [order("moved", "2018-01-05", 1), order("stays", "2018-01-05", 1)]
    later = [*first, order("moved", "2018-01-06", 2)]
    days, daily, ranged = ["2018-01-05", "2018-01-06"], f"{scratch}/daily", f"{scratch}/range"
    for rows in (first, later):
        orders = spark.createDataFrame(rows, SOURCES["shop_orders"])
        loads.load_range(orders, lines, *days, ranged)
        for day in days:
            loads.load_day(orders, lines, day, daily)
    for read in (loads.read_raw_orders, loads.read_raw_lines):
        assert sorted(read(spark, ranged).collect()) == sorted(read(spark, daily).collect())
    assert loads.read_raw_lines(spark, ranged).count() == 1


def _answers(spark, rows):
    return spark.createDataFrame(rows, SOURCES["fx_responses"])


UTC = dt.timezone.utc


def test_weekend_answers_give_friday_once(spark):
    # Made-up answers of the rate service.
    answers = _answers(
        spark,
        [
            (1, dt.datetime(2017, 1, 7, 3, tzinfo=UTC), "daily", "2017-01-07", 200,
             '{"amount":1.0,"base":"USD","date":"2017-01-06","rates":{"BRL":3.20}}'),
            (2, dt.datetime(2017, 1, 8, 3, tzinfo=UTC), "daily", "2017-01-08", 200,
             '{"amount":1.0,"base":"USD","date":"2017-01-06","rates":{"BRL":3.21}}'),
            (3, dt.datetime(2017, 1, 9, 3, tzinfo=UTC), "daily", "2017-01-09", 429,
             '{"message": "too many requests"}'),
            (4, dt.datetime(2017, 1, 9, 4, tzinfo=UTC), "daily", "2017-01-09", 200,
             '{"amount":1.0,"base":"USD","date":"2017-01-09","rates":{}}'),
        ],
    )
    table = spark.createDataFrame(
        [("2017-01-05", "USD", "BRL", "3.1", dt.datetime(2017, 1, 6, tzinfo=UTC))],
        SOURCES["usd_brl_rates"],
    )
    new = fx.latest_per_date(fx.parse_daily(answers))
    out = sorted((r.rate_date, r.rate) for r in fx.upsert_rates(table, new).collect())
    # The rate text is kept exactly as written ("3.20" stays "3.20").
    assert out == [("2017-01-05", "3.1"), ("2017-01-06", "3.21")]
    assert sorted(tuple(r) for r in fx.upsert_rates(table, new.limit(0)).drop("loaded_at").collect()) == [
        ("2017-01-05", "USD", "BRL", "3.1")
    ]


def test_range_answers_and_ties(spark):
    t = dt.datetime(2017, 2, 1, tzinfo=UTC)
    body = '{"amount":1.0,"base":"USD","start_date":"2017-01-05","end_date":"2017-01-09","rates":{"2017-01-05":{"BRL":3.1},"2017-01-06":{"BRL":3.2},"2017-01-09":{"BRL":3.25}}}'
    answers = _answers(
        spark,
        [
            (10, t, "range", "2017-01-05..2017-01-09", 200, body),
            (11, t, "range", "2017-01-06..2017-01-06", 200, '{"rates":{"2017-01-06":{"BRL":3.3}}}'),
        ],
    )
    got = {r.rate_date: r.rate for r in fx.latest_per_date(fx.parse_range(answers)).collect()}
    # Same fetch time: the larger response id wins.
    assert got == {"2017-01-05": "3.1", "2017-01-06": "3.3", "2017-01-09": "3.25"}


def test_raw_reader_checks_types(spark, scratch):
    shop = write_shop(spark, f"{scratch}/src")
    df = read_source(spark, shop, "shop_orders")
    assert df.schema == SOURCES["shop_orders"]
    assert df.where(F.col("order_id").isNull()).count() == 0


# Rate loads checked against DuckDB over the whole tables; loaded_at is the
# load's own clock, so it is left out of the comparison.
_RATE_SQL = r"""
WITH answers AS (
  SELECT response_id, fetched_at, endpoint, body FROM fx_responses WHERE status_code = 200),
daily AS (
  SELECT json_extract_string(body, '$.date') AS rate_date,
         regexp_extract(body, '"BRL"\s*:\s*(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)', 1) AS rate,
         fetched_at, response_id
  FROM answers WHERE endpoint = 'daily'),
ranged AS (
  SELECT k.key AS rate_date, CAST(json_extract(k.value, '$.BRL') AS VARCHAR) AS rate, fetched_at, response_id
  FROM answers, json_each(json_extract(body, '$.rates')) AS k WHERE endpoint = 'range'),
given AS (
  SELECT * FROM {source} WHERE rate_date IS NOT NULL AND rate IS NOT NULL AND rate <> ''),
winners AS (
  SELECT rate_date, arg_max(rate, (fetched_at, response_id)) AS rate FROM given GROUP BY rate_date)
SELECT rate_date, base, quote, rate FROM usd_brl_rates WHERE rate_date NOT IN (SELECT rate_date FROM winners)
UNION ALL
SELECT rate_date, 'USD', 'BRL', rate FROM winners
"""


@pytest.mark.parametrize("name,source", [("fx_daily_load", "daily"), ("fx_range_backfill", "ranged")])
def test_rate_loads_match_sql(spark, sf001, name, source):
    from lojastar.plans import jobs
    from tests.compare import compare, duck_rows

    df = getattr(jobs, name)(spark, sf001).drop("loaded_at")
    cols, rows = duck_rows(sf001, _RATE_SQL.format(source=source))
    assert compare(df, cols, rows) == []


def test_day_partitions_are_stored_with_zstd(spark, scratch):
    loads.load_day(_orders(spark, ORDERS), _lines(spark, LINES), "2017-01-06", f"{scratch}/day")
    loads.replace_days(spark.sql("SELECT '2017-01-06' AS _loaded_for_date, 'a' AS order_id"), f"{scratch}/range")
    for table in ("day/orders", "day/order_items", "range"):
        files = spark.read.parquet(f"{scratch}/{table}").inputFiles()
        assert files and all(name.endswith(".zstd.parquet") for name in files)
