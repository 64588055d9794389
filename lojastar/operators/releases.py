"""Sets of tables that readers switch to all at once.

A release is written to a slot that no kept release uses, next to the ones that
readers have. One new row in the log then makes it the current one, so readers find
all tables of one release at any time, also while a release is being written and
after a run that stopped. The slots of expired releases are emptied and used again:
storage stays the same however many releases follow each other.

A release may take single tables over from the one before it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lojastar.session import COMPRESSION, write_all
from lojastar.sources.raw import read_table

LOG_SCHEMA = "version bigint, current string, releases map<string,map<string,int>>"
KEPT_RELEASES = 3


class State(NamedTuple):
    """The slot of each table of each kept release, and the release that readers get."""

    version: int = 0
    current: str | None = None
    releases: Mapping[str, Mapping[str, int]] = {}


class Releases:
    """The releases under ``path``; only the newest ``keep`` are kept. Names must sort by age."""

    def __init__(self, spark: SparkSession, path: str, keep: int = KEPT_RELEASES):
        self.spark = spark
        self.path = path
        self.keep = keep

    def state(self) -> State:
        log = read_table(self.spark, f"{self.path}/log", LOG_SCHEMA)
        last = log.agg(F.max_by(F.struct("*"), "version").alias("last")).first()["last"]
        return State(*last) if last else State()

    def read(self, table: str, release: str | None = None) -> DataFrame:
        """A table of the current release, or of another kept one."""
        state = self.state()
        release = release or state.current
        if table not in state.releases.get(release, {}):
            raise KeyError(f"no release of {table}" if release is None else f"{table} of release {release}")
        return self.spark.read.parquet(f"{self.path}/slot={state.releases[release][table]}/{table}")

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables where no reader looks yet, and return them read back."""
        slot = self._free_slot(self.state())

        def written(name: str) -> DataFrame:
            path = f"{self.path}/slot={slot}/{name}"
            tables[name].write.mode("overwrite").parquet(path, compression=COMPRESSION)
            return self.spark.read.parquet(path)

        return dict(zip(tables, write_all([lambda name=name: written(name) for name in tables])))

    def finish(self, release: str, tables: Collection[str], taken_over: Collection[str] = ()) -> None:
        """Make the tables written last a release and switch readers to it.

        A release of the same name is replaced. Tables to be taken over come from
        the release that was current, as far as it has them.
        """
        state = self.state()
        slot = self._free_slot(state)
        before = state.releases.get(state.current, {})
        own = {name: before[name] for name in taken_over if name in before} | dict.fromkeys(tables, slot)
        others = sorted(state.releases.keys() - {release}, reverse=True)[: self.keep - 1]
        kept = {name: dict(state.releases[name]) for name in others} | {release: own}
        self._log(State(state.version + 1, release, kept))
        held = {(name, place) for one in kept.values() for name, place in one.items()}
        gone = {(name, place) for one in state.releases.values() for name, place in one.items()} - held
        write_all([lambda name=name, place=place: self._empty(name, place) for name, place in gone])

    def finish_alone(self, release: str, tables: Collection[str]) -> None:
        """Make the tables written last a release, with all others taken over, and keep no other release.

        Nothing older stays of these tables in any slot, whatever stopped runs have left.
        """
        schemas = {name: self.read(name).schema for name in tables}
        slots = range(self._highest_slot() + 2)
        before = self.state()
        taken_over = before.releases[before.current].keys() - set(tables)
        Releases(self.spark, self.path, keep=1).finish(release, tables, taken_over)
        used = {(name, place) for one in self.state().releases.values() for name, place in one.items()}
        unused = [(name, slot) for name in tables for slot in slots if (name, slot) not in used]
        write_all([lambda name=name, slot=slot: self._empty(name, slot, schemas[name]) for name, slot in unused])

    def _highest_slot(self) -> int:
        """The highest slot that any logged release has had."""
        log = read_table(self.spark, f"{self.path}/log", LOG_SCHEMA)
        tables = log.select(F.explode("releases").alias("release", "tables"))
        return tables.select(F.explode("tables").alias("name", "slot")).agg(F.max("slot")).first()[0]

    def publish(self, release: str, tables: Mapping[str, DataFrame]) -> None:
        """Write tables and switch readers to them."""
        self.write(tables)
        self.finish(release, tables)

    def switch_to(self, release: str) -> None:
        """Give readers another kept release; nothing is written anew."""
        state = self.state()
        if release not in state.releases:
            raise KeyError(f"release {release} is not kept")
        self._log(state._replace(version=state.version + 1, current=release))

    def row_counts(self) -> DataFrame:
        """release, table_name, row_count and is_current of all tables of all kept releases."""
        state, counts = self.state(), None
        for release, tables in state.releases.items():
            for name in tables:
                one = self.read(name, release).agg(F.count(F.lit(1)).alias("row_count"))
                one = one.select(
                    F.lit(release).alias("release"),
                    F.lit(name).alias("table_name"),
                    "row_count",
                    F.lit(release == state.current).alias("is_current"),
                )
                counts = counts.unionByName(one) if counts else one
        return counts

    @staticmethod
    def _free_slot(state: State) -> int:
        """The lowest unused slot: after a stopped run the same one again."""
        used = {place for tables in state.releases.values() for place in tables.values()}
        return min(set(range(len(used) + 1)) - used)

    def _log(self, state: State) -> None:
        row = self.spark.createDataFrame([tuple(state)], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _empty(self, name: str, slot: int, schema: StructType | None = None) -> None:
        path = f"{self.path}/slot={slot}/{name}"
        schema = schema or self.spark.read.parquet(path).schema
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
