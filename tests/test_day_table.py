"""Upserts into a table of days rewrite only the days that hold a key of the batch."""

from __future__ import annotations

import datetime as dt
import os

from lojastar.operators.day_table import DayTable
from lojastar.operators.incremental import upsert_by_key

SCHEMA = "id string, line int, sold_on date, value int"


def _day(n):
    return dt.date(2018, 1, n) if n else None


def _inodes(path):
    return {f"{root}/{name}": os.stat(f"{root}/{name}").st_ino for root, _, names in os.walk(path) for name in names}


def test_upsert_equals_a_merge_of_the_whole_table(spark, scratch):
    table = DayTable(spark, scratch, "sold_on")
    expected = spark.createDataFrame([], SCHEMA)
    batches = [
        [("a", 1, _day(1), 1), ("a", 2, _day(2), 2), ("b", 1, _day(3), 3), ("c", 1, None, 4), ("d", 1, _day(4), 5)],
        # One row keeps its day, one leaves a day empty, one gets a day, one is new.
        [("a", 1, _day(1), 10), ("b", 1, _day(2), 30), ("c", 1, _day(2), 40), ("a", 3, None, 6)],
        [],
    ]
    changed = [
        ["2018-01-01", "2018-01-02", "2018-01-03", "2018-01-04", "none"],
        ["2018-01-01", "2018-01-02", "2018-01-03", "none"],
        [],
    ]
    for run, (rows, days) in enumerate(zip(batches, changed)):
        before = {path: inode for path, inode in _inodes(scratch).items() if "day=2018-01-04" in path}
        batch = spark.createDataFrame(rows, SCHEMA)
        assert table.upsert(SCHEMA, batch, ["id", "line"], str(run)) == days
        expected = upsert_by_key(expected, batch, ["id", "line"])
        assert sorted(map(str, table.read(SCHEMA).collect())) == sorted(map(str, expected.collect()))
        assert before.items() <= _inodes(scratch).items()
    assert table.read(SCHEMA, ["2018-01-03"]).isEmpty()


def test_only_later_rows_replace(spark, scratch):
    table = DayTable(spark, scratch, "sold_on")
    table.upsert(SCHEMA, spark.createDataFrame([("a", 1, _day(1), 5), ("b", 1, _day(2), 5)], SCHEMA), "id", "1")
    late = spark.createDataFrame([("a", 1, _day(3), 5), ("b", 1, _day(2), 6)], SCHEMA)
    assert table.upsert(SCHEMA, late, "id", "2", later="value") == ["2018-01-02"]
    assert sorted((r.id, r.value) for r in table.read(SCHEMA).collect()) == [("a", 5), ("b", 6)]
