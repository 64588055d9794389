"""Pass over rows of a large table whose keys are not wanted, before the table is shuffled.

The wanted keys are hashed to places in a row of bits, which every task gets. Rows whose
place is not set go at once; a few of the others have another key with the same place, so
an exact join follows where it matters. The bits take at most some 50 MB, however many
keys there are: with more keys, more rows are left to that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places, in words of 64 bits. Two million keys let 3 % of the other rows through.
WORDS = 1 << 20


def _place(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(WORDS * 64))


def _word(place: Column) -> Column:
    return F.call_function("shiftright", place, F.lit(6))


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))


def key_bits(keys: DataFrame, key: str) -> DataFrame:
    """The bits of the keys in column ``key``: at most ``WORDS`` rows."""
    place = _place(key)
    return keys.groupBy(_word(place).alias("_word")).agg(F.bit_or(_bit(place)).alias("_bits"))


def may_be_among(table: DataFrame, bits: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose key has its bit set: all with a wanted key, and few others."""
    return table.join(F.broadcast(bits), _is_set(bits, table[key]), "left_semi")


def are_not_among(table: DataFrame, bits: DataFrame, key: str) -> DataFrame:
    """The other rows of ``table``, none of which has a wanted key."""
    return table.join(F.broadcast(bits), _is_set(bits, table[key]), "left_anti")


def _is_set(bits: DataFrame, key: Column) -> Column:
    place = _place(key)
    return (_word(place) == bits["_word"]) & (_bit(place).bitwiseAND(bits["_bits"]) != 0)
