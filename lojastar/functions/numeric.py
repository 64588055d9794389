"""Exact decimal arithmetic: rounding of ratios and currency conversion.

Spark divides decimals at a bounded scale and rounds there, so rounding the
quotient again to two places can round twice (1.00499999999999 -> 1.005000
-> 1.01).  These helpers round a ratio of whole numbers exactly, half away
from zero, using only exact decimal operations.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _whole(value: int) -> Column:
    return F.lit(value).cast(_WHOLE)


def round_ratio(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` digits.

    Both arguments must hold whole numbers.  Returns ``decimal(38, places)``;
    NULL when either side is NULL or the denominator is 0.
    """
    n = _c(numerator).cast(_WHOLE)
    d = _c(denominator).cast(_WHOLE)
    a, b = F.abs(n), F.abs(d)
    # |n/d| * 10^k rounded half up is floor((2*|n|*10^k + |d|) / (2*|d|)).
    units = _whole(2) * a * _whole(10**places) + b
    divisor = F.nullif(_whole(2) * b, _whole(0))
    # units - units % divisor is a multiple of divisor, so this division is exact.
    magnitude = ((units - units % divisor) / divisor).cast(_WHOLE)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    step = F.lit(Decimal(1).scaleb(-places)) if places > 0 else _whole(1)
    return (signed * step).cast(f"decimal(38,{places})")


def to_whole(amount: Column | str, scale: int) -> Column:
    """A decimal with ``scale`` places as a whole number of its smallest unit."""
    return (_c(amount).cast(f"decimal(38,{scale})") * _whole(10**scale)).cast(_WHOLE)


def convert_currency(
    amount: Column | str,
    rate: Column | str,
    amount_scale: int = 2,
    rate_scale: int = 6,
    places: int = 2,
) -> Column:
    """``amount / rate`` rounded half away from zero from the exact quotient.

    NULL when either is NULL or the rate is 0.  The result is
    ``decimal(38, places)``; callers cast it to their column type.
    """
    # (A / 10^sa) / (R / 10^sr) == A * 10^sr / (R * 10^sa)
    num = to_whole(amount, amount_scale) * _whole(10**rate_scale)
    den = to_whole(rate, rate_scale) * _whole(10**amount_scale)
    return round_ratio(num, den, places)
