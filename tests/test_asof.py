"""The as-of join and running totals over keys and full times equal a plain search."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lojastar.operators.asof import asof_join, running_totals
from lojastar.operators.incremental import changed_keys

START = dt.datetime(2018, 1, 1)


def times(rng: random.Random, n: int, spread: int) -> list[tuple]:
    """Keys and times with ties, several times within one day, missing keys and missing times."""
    keys = ["hot"] * 6 + ["a", "b", None]
    return [
        (rng.choice(keys), None if rng.random() < 0.03 else START + dt.timedelta(hours=rng.randrange(spread)), i)
        for i in range(n)
    ]


@pytest.mark.parametrize("ties", [True, False])
def test_latest_row_is_carried_forward(spark, ties):
    rng = random.Random(1)
    left, right = times(rng, 400, 300), list({(k, t): (k, t, v) for k, t, v in times(rng, 150, 400)}.values())
    schema = "k string, {0} timestamp_ntz, {1} int"
    found = asof_join(
        spark.createDataFrame(left, schema.format("at", "n")).repartition(3),
        spark.createDataFrame(right, schema.format("since", "v")).repartition(3),
        ["k"], "at", "since", ["v", "since"], ties,
    )
    want = []
    for key, at, n in left:
        earlier = [
            (since, v) for k, since, v in right
            if None not in (key, at, since) and k == key and (since <= at if ties else since < at)
        ]
        since, v = max(earlier, default=(None, None))
        want.append((key, at, n, v, since))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_running_totals_include_all_rows_of_a_time(spark):
    rows = [row for row in times(random.Random(2), 300, 200) if row[0]]
    found = running_totals(spark.createDataFrame(rows, "k string, t timestamp_ntz, n int"), ["k"], "t", ["n"])
    want = {(k, t): sum(n for key, at, n in rows if key == k and at and at <= t) for k, t, _ in rows if t}
    assert {(r.k, r.t): r.n for r in found.collect()} == want and found.count() == len(want)


def test_changed_keys_count_repeated_rows(spark):
    old = spark.createDataFrame([("a", 1), ("b", 1), ("b", 1), ("c", None), ("d", 4)], "k string, v int")
    new = spark.createDataFrame([("a", 1), ("b", 1), ("c", 0), ("e", 4)], "k string, v int")
    assert {r.k for r in changed_keys(old, new, "k").collect()} == {"b", "c", "d", "e"}
    assert changed_keys(old, old, "k").isEmpty()
