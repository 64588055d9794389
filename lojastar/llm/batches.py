"""Running Python rules over Arrow batches, and identifying documents in joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}

#: Stands for a missing doc_id wherever documents are compared or ordered.
NO_ID = -(2**63)


def arrow_schema(fields: dict[str, str]) -> pa.Schema:
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields.items()])


def ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in fields.items())


def map_columns(
    rows: DataFrame, fields: dict[str, str], rule: Callable[..., Sequence]
) -> DataFrame:
    """Apply rule to the columns of each Arrow batch, given as Python lists.

    rule returns one sequence (or Arrow array) for each output field.
    """
    schema = arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = rule(*(column.to_pylist() for column in batch.columns))
            yield pa.RecordBatch.from_arrays(
                [
                    column if isinstance(column, pa.Array) else pa.array(column, field.type)
                    for column, field in zip(columns, schema, strict=True)
                ],
                schema=schema,
            )

    return rows.mapInArrow(run, ddl(fields))


def order_id() -> Column:
    """doc_id with a stand-in for null, so that it joins and sorts like any other."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID))


def identified(docs: DataFrame) -> DataFrame:
    """doc_id and text with the two never-null columns that identify a document.

    Rows that share a doc_id but not their text are different documents; rows
    equal in both are one document.
    """
    return docs.select(
        order_id().alias("order_id"),
        F.xxhash64("text").alias("text_hash"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
