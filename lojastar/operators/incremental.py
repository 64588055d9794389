"""Incremental builds of a keyed fact on plain Parquet.

Parquet has no MERGE: the next state of a table is computed from the
current one and a batch, and written to a new folder (overwriting the folder
being read would destroy it).  Filters and merges are lazy DataFrame
operators; ``merge_and_write`` is the only step that writes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def incremental_filter(
    source: DataFrame,
    target: DataFrame | None,
    column: str = "order_date",
    since: dt.date | str | None = None,
) -> DataFrame:
    """Source rows newer than the target's greatest ``column``.

    Without ``since`` a row passes when its value is strictly after the
    target's maximum; NULL values never pass then.  With an empty or absent
    target every row passes, NULL included.  With ``since`` the rows on or
    after ``since`` pass instead, which lets a backfill reprocess late days.
    The target's maximum is a scalar subquery, evaluated once by Spark.
    """
    c = F.col(column)
    if since is not None:
        return source.where(c >= F.lit(since).cast(source.schema[column].dataType))
    if target is None:
        return source
    latest = target.agg(F.max(column)).scalar()
    return source.where(F.coalesce(c > latest, latest.isNull()))


def append_with_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of both, matched by name; a column missing on either side is NULL there.

    No column is ever dropped.
    """
    return target.unionByName(batch, allowMissingColumns=True)


def upsert_by_key(target: DataFrame, batch: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    The batch is taken as it is (not deduplicated).  New batch columns are
    added, NULL in old rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return append_with_new_columns(kept, batch)


def merge_and_write(
    target: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str] | str,
    out_path: str,
) -> DataFrame:
    """Write the upsert of ``batch`` into ``target`` to ``out_path``; return it read back.

    ``out_path`` must be a new folder, not the one ``target`` is read from.
    """
    merged = batch if target is None else upsert_by_key(target, batch, key)
    merged.write.mode("overwrite").parquet(out_path)
    return batch.sparkSession.read.parquet(out_path)


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The keys whose rows differ between two states of a table, repeated rows counted.

    Rows are compared by the sum of their hashes, so one shuffle of keys and
    numbers is enough, and rows that both states have cancel out before it.
    """
    columns = sorted(new.columns)
    row = F.xxhash64(*columns).cast("decimal(38,0)")
    signed = new.select(key, row.alias("h")).union(old.select(key, (-row).alias("h")))
    return signed.groupBy(key).agg(F.sum("h").alias("h")).where("h != 0").select(key)
