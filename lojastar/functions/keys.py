"""Surrogate keys.

A key is the lowercase hex MD5 of the UTF-8 text of its parts joined by
``-``.  A NULL part is written as a fixed placeholder, so a NULL part changes
the key and never makes it NULL (``concat_ws`` alone would skip the part).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL key part.
NULL_PART = "_dbt_utils_surrogate_key_null_"

# Separator between key parts.
PART_SEPARATOR = "-"


def _as_text(part: Column | str) -> Column:
    col = F.col(part) if isinstance(part, str) else part
    return F.coalesce(col.cast("string"), F.lit(NULL_PART))


def surrogate_key(*parts: Column | str) -> Column:
    """MD5 key of one or more parts; integers are written as decimal text."""
    if not parts:
        raise ValueError("surrogate_key needs at least one part")
    return F.md5(F.concat_ws(PART_SEPARATOR, *[_as_text(p) for p in parts]))
