"""Type-2 history of a tracked column, advanced one snapshot run at a time.

A version is a key's columns from ``valid_from`` on.  A run compares the latest
version of each key with the source at ``as_of``: a new key, or one whose tracked
columns differ, NULL-safely, opens a version; a key missing from the source stays
as it is; other columns changing alone change nothing.  Versions are only ever
added.  The end of a version, ``valid_to``, is the start of the next one (NULL
while open) and is worked out when the history is read, so a run writes nothing
but what is new.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lojastar.functions.temporal import ntz_literal

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


class SnapshotError(ValueError):
    """A run that would corrupt the history."""


def check_advances(history: DataFrame | None, as_of: dt.datetime) -> None:
    """Reject an ``as_of`` that does not advance past every version's start."""
    latest = None if history is None else history.agg(F.max(VALID_FROM)).first()[0]
    if latest is not None and as_of <= latest:
        raise SnapshotError(f"as_of {as_of} does not advance past {latest}")


def unique_keys(source: DataFrame, key: str) -> DataFrame:
    """``source`` unchanged, failing the job if any key occurs twice.

    The count is a window over the key, so it shares the shuffle that the
    merge with the history needs anyway; no separate pass over the source.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    checked = F.when(
        n > 1, F.raise_error(F.concat(F.lit(f"repeated {key} in snapshot source: "), F.col(key)))
    ).otherwise(F.col(key))
    return source.select(checked.alias(key), *[c for c in source.columns if c != key])


def new_versions(
    versions: DataFrame | None, source: DataFrame, key: str, check_cols: Sequence[str], as_of: dt.datetime
) -> DataFrame:
    """The versions that a run at ``as_of`` opens, to be added to ``versions``.

    ``versions`` holds every version so far with its ``valid_from``.  A source
    with repeated keys, or a version that would not start after the latest one of
    its key, fails the job that computes the result.
    """
    opened = unique_keys(source, key).withColumn(VALID_FROM, ntz_literal(as_of))
    if versions is None:
        return opened
    current = versions.groupBy(key).agg(
        F.max_by(F.struct(*check_cols), VALID_FROM).alias("_open"), F.max(VALID_FROM).alias("_since")
    )
    same = F.col("_open").isNotNull()
    for c in check_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_open.{c}"))
    late = F.raise_error(F.concat(F.lit(f"as_of {as_of} does not advance past "), F.col("_since").cast("string")))
    start = F.when(F.col("_since") >= F.col(VALID_FROM), late).otherwise(F.col(VALID_FROM))
    return opened.join(current, key, "left").where(~same).select(*source.columns, start.alias(VALID_FROM))


def with_ends(versions: DataFrame, key: str) -> DataFrame:
    """The history: each version with ``valid_to``, the start of its key's next one."""
    following = F.lead(VALID_FROM).over(Window.partitionBy(key).orderBy(VALID_FROM))
    return versions.withColumn(VALID_TO, following)


def snapshot_step(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    check_cols: Sequence[str],
    as_of: dt.datetime,
) -> DataFrame:
    """The whole history after one run at ``as_of``, for a history kept as one table.

    An ``as_of`` that does not advance is rejected before anything runs.
    """
    check_advances(history, as_of)
    versions = None if history is None else history.drop(VALID_TO)
    opened = new_versions(versions, source, key, check_cols, as_of)
    return with_ends(opened if versions is None else versions.unionByName(opened), key)
