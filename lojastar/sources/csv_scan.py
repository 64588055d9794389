"""Read quoted, multi-line CSV files as all-text rows.

The files are UTF-8 (a byte-order mark is dropped), have a header row, quote
values with inner quotes doubled, and may hold line breaks inside quoted
values.  An unquoted empty field is NULL and a quoted empty field is ''.
Rows are read with a fixed all-text schema: a header that differs from it,
or a row with the wrong number of fields, fails the scan.

A large file is read by many tasks. Each reads the lines of one block, and a line
with an odd number of quotes opens or closes a row of several lines. Counted within
each block, and then over the blocks of a file, these marks tell which lines belong
together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lojastar.session import materialize, run_folder

# A string that never occurs in the files: only an unquoted empty field
# becomes NULL, so '' and NULL stay distinct.
_NEVER = "\u0000\u0001null\u0001\u0000"
_BYTE_ORDER_MARK = "﻿"


def scan_text_csv(
    spark: SparkSession, path: str, schema: T.StructType, line_sep: str = "\r\n", folder: str | None = None
) -> DataFrame:
    """All-text rows of the CSV file(s) at ``path``.

    ``line_sep`` is the row terminator; line breaks of either kind inside
    quoted values are kept exactly. The numbered lines are written to ``folder``,
    by default a new one in the shared folder, and the rows are read from there.
    """
    if any(not isinstance(f.dataType, T.StringType) for f in schema.fields):
        raise ValueError("scan_text_csv reads text columns only")
    lines = materialize(_numbered_lines(spark, path, line_sep), folder or run_folder(spark, "csv_scan"))
    options = {
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "lineSep": line_sep,
        "nullValue": _NEVER,
        "emptyValue": "",
        "mode": "FAILFAST",
    }
    fields = ", ".join(f"`{name}` string" for name in schema.fieldNames())
    rows = _records(lines, line_sep).select("header", F.from_csv("text", fields, options).alias("row"))
    return rows.where(_is_data(schema)).select("row.*")


def _numbered_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Every line with its file, block and order there, and the marks in its block up to and with it."""
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    lines = (
        spark.read.option("lineSep", line_sep)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            F.col("value").alias("text"),
        )
        .withColumn("mark", quotes % 2)
    )
    return lines.withColumn("marks", F.sum("mark").over(Window.partitionBy("file", "block").orderBy("line")))


def _records(lines: DataFrame, line_sep: str) -> DataFrame:
    """The text of each row in the order of the files, and whether it is the header of its file."""
    # One row for each block.
    blocks = lines.groupBy("file", "block").agg(F.max("marks").alias("own"), F.min("line").alias("first"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", "first", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    placed = lines.join(F.broadcast(blocks), ["file", "block"]).select(
        "file",
        "block",
        "line",
        "text",
        ((F.col("block") == 0) & (F.col("line") == F.col("first"))).alias("header"),
        (F.col("before") + F.col("marks")).alias("marks"),
        ((F.col("mark") == 1) | ((F.col("before") + F.col("marks")) % 2 == 1)).alias("part"),
    )
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "text")))
    joined = (
        placed.where("part")
        .groupBy("file", F.expr("(marks + 1) div 2").alias("record"))
        .agg(F.max("header").alias("header"), parts.alias("parts"))
        .select(
            "file",
            F.col("parts")[0]["block"].alias("block"),
            F.col("parts")[0]["line"].alias("line"),
            F.array_join("parts.text", line_sep).alias("text"),
            "header",
        )
    )
    whole = placed.where("NOT part AND text != ''").select(*joined.columns)
    return whole.union(joined).orderBy("file", "block", "line")


def _is_data(schema: T.StructType) -> Column:
    """Whether a row is no header; a header with other names than the schema's fails."""
    names = schema.fieldNames()
    first = F.regexp_replace(F.col("row")[names[0]], f'^{_BYTE_ORDER_MARK}"?|"$', "")
    found = F.array(first, *[F.col("row")[name] for name in names[1:]])
    same = F.transform(found, F.lower).eqNullSafe(F.array(*[F.lit(name.lower()) for name in names]))
    wrong = F.raise_error(F.concat(F.lit("the header differs from the schema: "), F.array_join(found, ",", "")))
    return F.when(~F.col("header"), True).when(same, False).otherwise(wrong.cast("boolean"))
