"""Readers find one whole release of all tables at any time."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lojastar.operators.releases import Releases


def size(path: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if "/log" not in d)


def tables(spark, n: int) -> dict:
    return {name: spark.range(n * 1000).withColumn("n", F.lit(n)) for name in ("a", "b")}


def values(releases: Releases) -> list[int]:
    return [releases.read(name).first()["n"] for name in ("a", "b")]


def test_stopped_release_leaves_the_last_one(spark, scratch):
    releases = Releases(spark, scratch)
    releases.publish("1", tables(spark, 1))
    broken = tables(spark, 2) | {"b": spark.range(1).select(F.raise_error(F.lit("stopped")).cast("int").alias("n"))}
    with pytest.raises(Exception, match="stopped"):
        releases.publish("2", broken)
    assert values(releases) == [1, 1]
    releases.publish("2", tables(spark, 2))
    assert values(releases) == [2, 2]
    releases.switch_to("1")
    assert values(releases) == [1, 1]
    with pytest.raises(KeyError):
        releases.switch_to("3")


def test_storage_stays_flat(spark, scratch):
    releases, sizes = Releases(spark, scratch, keep=2), []
    for run in range(10):
        releases.publish(f"{run:02}", tables(spark, 5))
        sizes.append(size(scratch))
    assert max(sizes[2:]) - min(sizes[2:]) < 5000  # empty tables
    assert sorted(releases.state().releases) == ["08", "09"]
    releases.publish("09", tables(spark, 3))
    assert sorted(releases.state().releases) == ["08", "09"] and values(releases) == [3, 3]


def test_tables_taken_over_outlive_their_release(spark, scratch):
    releases = Releases(spark, scratch, keep=1)
    releases.publish("1", tables(spark, 1))
    for run in (2, 3, 4):
        releases.write(tables(spark, run))
        releases.finish(str(run), ["a"], ["b"])
        assert values(releases) == [run, 1]
