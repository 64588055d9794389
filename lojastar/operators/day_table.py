"""A table of day partitions in which a run replaces some days and leaves the rest as written.

Each day has two places. A run writes the days it changes to the place that
readers don't use, and then adds one row to the table's log that names the place
of every day. So readers see all changes of a run or none, a stopped run is simply
run again, days without changes keep their files, and the table never takes more
than twice its size. Whatever a stopped run left is overwritten by the next
change of that day.

The log has one row for each run; a row has one entry for each day, so its size is
bounded by the calendar. A run may keep a few notes of its own there.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lojastar.session import COMPRESSION
from lojastar.sources.raw import read_table

LOG_SCHEMA = "run string, version bigint, places map<string,int>, notes map<string,string>"
#: The partition of rows without a day.
NO_DAY = "none"


class State(NamedTuple):
    """What the log says after the last finished run."""

    run: str = ""
    version: int = 0
    places: Mapping[str, int] = {}
    notes: Mapping[str, str] = {}


def day_of(column: str) -> Column:
    """The partition of a date column's value."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NO_DAY))


class DayTable:
    """The table under ``path``, partitioned by the date in ``column``.

    Its rows have no columns named ``day`` or ``place``: those name the partitions.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark = spark
        self.path = path
        self.column = column

    def state(self) -> State:
        log = read_table(self.spark, f"{self.path}/log", LOG_SCHEMA)
        last = log.agg(F.max_by(F.struct("*"), "version").alias("last")).first()["last"]
        return State(*last) if last else State()

    def read(self, schema: StructType | str, days: Collection[str] | None = None, state: State | None = None) -> DataFrame:
        """The rows of the given days, or of all; only these partitions are listed and read."""
        places = (state or self.state()).places
        wanted = places if days is None else places.keys() & set(days)
        paths = [f"{self.path}/place={places[day]}/day={day}" for day in sorted(wanted)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(
        self,
        rows: DataFrame,
        days: Collection[str],
        empty: Collection[str],
        run: str,
        notes: Mapping[str, str] | None = None,
        state: State | None = None,
    ) -> None:
        """Make ``rows`` the whole content of ``days``, take the ``empty`` days out and finish the run.

        Every one of ``days`` has rows, which may come from this table.
        """
        state = state or self.state()
        places = {day: int(state.places.get(day) == 0) for day in days}
        if places:
            second = ", ".join(f"'{day}'" for day, place in places.items() if place)
            (
                rows.withColumn("day", day_of(self.column))
                .withColumn("place", F.expr(f"int(day IN ({second}))" if second else "0"))
                .hint("rebalance", "day")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("place", "day")
                .parquet(self.path, compression=COMPRESSION)
            )
        places = {day: place for day, place in state.places.items() if day not in empty} | places
        row = (run, state.version + 1, places, dict(notes or {}))
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def upsert(
        self,
        schema: StructType | str,
        batch: DataFrame,
        key: Sequence[str] | str,
        run: str,
        later: str | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> list[str]:
        """Put batch rows in the place of rows with the same key, whatever their day; return the rewritten days.

        Table and batch have one row for each key. With ``later``, a column, a batch row
        counts only if its value there is greater than that of the row in place. Only the
        key columns are read of days that the batch leaves as they are.
        """
        state, keys = self.state(), [key] if isinstance(key, str) else list(key)
        value = F.col(later) if later else F.lit(None)
        held = self.read(schema, state=state).select(
            *keys, day_of(self.column).alias("held_day"), value.alias("held_value")
        )
        changed = batch.join(held, keys, "left")
        if later:
            changed = changed.where(F.col("held_day").isNull() | (F.col(later) > F.col("held_value")))
        changed = changed.persist()
        try:
            # At most one row for each day of the calendar.
            pairs = changed.select(day_of(self.column).alias("day"), "held_day").distinct().collect()
            filled = {row.day for row in pairs}
            left = {row.held_day for row in pairs} - filled - {None}
            staying = self.read(schema, left, state).join(changed, keys, "left_anti")
            filled |= {row[0] for row in staying.select(day_of(self.column)).distinct().collect()}
            others = self.read(schema, filled, state).join(changed, keys, "left_anti")
            rows = others.unionByName(changed.drop("held_day", "held_value"))
            self.replace(rows, filled, left - filled, run, notes, state)
        finally:
            changed.unpersist()
        return sorted(filled | left)
