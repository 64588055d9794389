"""Strict casts from text that fail the job on text that does not parse.

With ANSI mode on (Spark's default) a plain ``cast`` already fails on bad
text.  With it off, ``cast`` would quietly give NULL, so the strict form uses
``try_cast`` -- which converts exactly as ``cast`` does -- and fails the job
when a non-NULL input gives NULL.  ``text_caster`` picks the form for a
session, so bad text never turns into NULL and the default path costs
nothing extra.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Caster = Callable[[Column, str], Column]


def plain_cast(value: Column, to: str) -> Column:
    """``cast``; fails on bad text only under ANSI mode."""
    return value.cast(to)


def strict_cast(value: Column, to: str) -> Column:
    """``value`` cast to type ``to``; a value that does not convert fails the job."""
    converted = value.try_cast(to)
    failed = value.isNotNull() & converted.isNull()
    return F.when(
        failed,
        F.raise_error(F.concat(F.lit(f"cannot read as {to}: "), value.cast("string"))),
    ).otherwise(converted)


def text_caster(df: DataFrame) -> Caster:
    """The cast that fails on bad text in ``df``'s session."""
    ansi = df.sparkSession.conf.get("spark.sql.ansi.enabled", "true").strip().lower()
    return plain_cast if ansi == "true" else strict_cast
