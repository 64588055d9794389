"""Column helpers: exact rounding, currency conversion, keys, regex anchors."""

from __future__ import annotations

import hashlib
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lojastar.functions.keys import NULL_PART, surrogate_key
from lojastar.functions.numeric import convert_currency, round_ratio
from lojastar.plans.suite import ORDER_ID_PATTERN


def _exact(n: int, d: int, k: int) -> Decimal:
    q = (Decimal(abs(n)) / Decimal(abs(d))).quantize(Decimal(1).scaleb(-k), ROUND_HALF_UP)
    return q if (n < 0) == (d < 0) or q == 0 else -q


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**9, 10**9).filter(bool)), min_size=1, max_size=20))
def test_round_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    assert got == [_exact(n, d, 2) for n, d in pairs]


def test_round_ratio_edges(spark):
    df = spark.createDataFrame([(1, 0), (None, 3), (5, 2), (-5, 2), (1004999999999999, 10**15)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    assert got == [None, None, Decimal("2.50"), Decimal("-2.50"), Decimal("1.00")]


def test_currency_rounds_half_away_from_exact_quotient(spark):
    df = spark.sql(
        "select cast(a as decimal(12,2)) a, cast(r as decimal(12,6)) r from values "
        "('10.00', '3.2'), ('100.00', '3.2'), ('0.01', '0'), (null, '3.2'), ('-10.00', '3.2') as t(a, r)"
    )
    got = [r[0] for r in df.select(convert_currency("a", "r")).collect()]
    assert got == [Decimal("3.13"), Decimal("31.25"), None, None, Decimal("-3.13")]


def test_surrogate_key_writes_null_parts(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("a", None)], "s string, n int")
    got = [r[0] for r in df.select(surrogate_key("s", "n")).collect()]

    def md5(text: str) -> str:
        return hashlib.md5(text.encode()).hexdigest()

    assert got == [md5("a-1"), md5(f"{NULL_PART}-2"), md5(f"a-{NULL_PART}")]


def test_order_id_pattern_rejects_trailing_newline_and_case(spark):
    ok = "0123456789abcdef0123456789abcdef"
    df = spark.createDataFrame([(ok,), (ok + "\n",), (ok.upper(),), (" " + ok,)], "v string")
    got = [r[0] for r in df.select(F.col("v").rlike(ORDER_ID_PATTERN)).collect()]
    assert got == [True, False, False, False]


def test_staging_fails_on_bad_text_with_ansi_off(spark):
    import pytest

    from lojastar.operators.staging import stg_payments
    from lojastar.schemas import SOURCES

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        # A made-up payment whose value uses a decimal comma.
        bad = spark.createDataFrame([("o", "1", "boleto", "1", "10,50")], SOURCES["order_payments"])
        with pytest.raises(Exception, match="cannot read as decimal"):
            stg_payments(bad).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_strict_cast_fails_on_bad_text_even_without_ansi(spark):
    import pytest

    from lojastar.functions.casts import strict_cast

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        good = spark.createDataFrame([("1.50",), (None,)], "v string")
        assert [r[0] for r in good.select(strict_cast(F.col("v"), "decimal(12,2)")).collect()] == [
            Decimal("1.50"),
            None,
        ]
        bad = spark.createDataFrame([("1,50",)], "v string")
        with pytest.raises(Exception, match="cannot read as decimal"):
            bad.select(strict_cast(F.col("v"), "decimal(12,2)")).collect()
        empty = spark.createDataFrame([("",)], "v string")
        with pytest.raises(Exception, match="cannot read as int"):
            empty.select(strict_cast(F.col("v"), "int")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
