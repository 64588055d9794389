"""Read the raw source tables with their fixed schemas.

A source is a Parquet table named after the feed inside a folder
(``<folder>/<name>.parquet``).  Reading checks the file's columns against the
fixed schema -- a missing, extra or retyped column fails the read instead of
silently turning into NULLs -- and projects the columns in schema order, so
later column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lojastar.schemas import SOURCES


class SchemaMismatch(ValueError):
    """A source's columns differ from its fixed schema."""


def source_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_columns(df: DataFrame, schema: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless ``df`` has exactly the schema's columns and types."""
    found = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in schema.fields}
    if found != wanted:
        missing = sorted(set(wanted) - set(found))
        extra = sorted(set(found) - set(wanted))
        retyped = sorted(
            n for n in set(found) & set(wanted) if found[n] != wanted[n]
        )
        raise SchemaMismatch(
            f"{what}: columns differ from the fixed schema "
            f"(missing={missing}, extra={extra}, retyped={retyped})"
        )


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``folder``, validated and in schema order."""
    schema = SOURCES[name]
    df = spark.read.parquet(source_path(folder, name))
    check_columns(df, schema, name)
    return df.select(*schema.fieldNames())


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table that jobs write to, empty when nothing has been written yet.

    The schema keeps partition columns as text; inference would make them dates.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Sources:
    """Lazy access to the source tables of one folder.

    ``Sources(spark, folder).shop_orders`` reads ``shop_orders`` on first use;
    each table is a lazy DataFrame, so nothing is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.folder, name)
        return self._cache[name]
