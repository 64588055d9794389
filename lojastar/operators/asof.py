"""As-of rates: validity intervals and the rate in force on each calendar day.

A backward as-of join of days to published rates is written as an
equi-join: each rate's validity interval [rate_date, next_rate_date) is
clipped to the calendar and expanded to its days, then joined to the
calendar on the day.  Every calendar day lies in at most one interval, so the
expansion holds at most one row per calendar day -- no range join, no nested
loop -- and its size is bounded by the calendar, not by the rate history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojastar.functions.temporal import day_name, day_of_week_sunday0

# The warehouse calendar: 2016-01-01 up to, not including, 2019-01-01.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2019, 1, 1)


def calendar_days(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """One row per day in [start, end): ``date_day``.

    Rows come from ``spark.range`` over the day count, so the spine is
    generated in parallel and its size is exactly the number of days.
    """
    n = (end - start).days
    return spark.range(0, max(n, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def dim_dates(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Calendar dimension: year, quarter, month, day of month, day of week
    (Sunday = 0), English day name and weekend flag."""
    d = F.col("date_day")
    return calendar_days(spark, start, end).select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        day_of_week_sunday0(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        day_of_week_sunday0(d).isin(0, 6).alias("is_weekend"),
    )


def rate_intervals(
    rates: DataFrame,
    date_col: str = "rate_date",
    value_col: str = "brl_per_usd",
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Each rate with ``next_rate_date``, the next later rate date of its series.

    ``keys`` names the columns that identify a series; the window is
    partitioned by them so that many series spread over many tasks.  A single
    series is one row per business day, which one task handles easily.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    return rates.select(
        *keys,
        date_col,
        value_col,
        F.lead(date_col).over(w).alias("next_rate_date"),
    )


def asof_rates(
    rates: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    date_col: str = "rate_date",
    value_col: str = "brl_per_usd",
) -> DataFrame:
    """For each calendar day in [start, end) on or after the first rate: the
    latest ``rate_date`` on or before it and its value.

    A NULL value is carried as NULL; the last rate holds to the end of the
    calendar; a rate dated before the calendar carries into it.  Intervals are
    clipped to the calendar and empty ones dropped before expansion, because
    ``sequence`` would count down over an empty interval.
    """
    first = F.lit(start)
    last = F.lit(end - dt.timedelta(days=1))
    return (
        rate_intervals(rates, date_col, value_col)
        .select(
            F.col(date_col),
            F.col(value_col),
            F.greatest(F.col(date_col), first).alias("first_day"),
            F.least(F.coalesce(F.date_sub("next_rate_date", 1), last), last).alias(
                "last_day"
            ),
        )
        .where(F.col("first_day") <= F.col("last_day"))
        .select(
            F.explode(F.sequence("first_day", "last_day")).alias("date_day"),
            date_col,
            value_col,
        )
    )


def dim_fx_rates(
    stg_rates: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """The USD-to-BRL rate in force on every calendar day from the first rate.

    At most one row per calendar day, so its size is bounded by the calendar.
    """
    return asof_rates(stg_rates, start, end).select("date_day", "brl_per_usd")


def running_totals(rows: DataFrame, keys: Sequence[str], time: str, values: Sequence[str]) -> DataFrame:
    """Per key and time, the sums of ``values`` over all rows of the key up to that time.

    Days are summed first and each day's rows then start from the days before, so
    no task gets all rows of a key that holds a large part of the table.
    """
    keys = list(keys)
    sums = [F.sum(v).alias(v) for v in values]
    at_once = rows.where(F.col(time).isNotNull()).groupBy(*keys, time).agg(*sums).withColumn("_day", F.to_date(time))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = at_once.groupBy(*keys, "_day").agg(*sums)
    before = days.select(*keys, "_day", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    today = Window.partitionBy(*keys, "_day").orderBy(time)
    return at_once.join(before, [*keys, "_day"]).select(
        *keys, time, *[(F.sum(v).over(today) + F.col(f"_{v}")).alias(v) for v in values]
    )


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str, values: Sequence[str],
    ties: bool = True,
) -> DataFrame:
    """``left`` with ``values`` of the latest row of ``right`` that has its keys and is not later.

    With ``ties`` a row at exactly the same time counts. Rows without a match, a
    key or a time get NULL; of several right rows at one time any one is taken.
    Both sides are stacked and sorted, and the last right row is carried forward:
    within a day by a window over the key's day, across days by a window over one
    row for each day. So a key with very many rows is spread over tasks.
    """
    keys = list(keys)
    own, found = F.struct(*left.columns), F.struct(*values)
    no_own = F.lit(None).cast(left.select(own).schema[0].dataType)
    none = F.lit(None).cast(right.select(found).schema[0].dataType)
    turn = F.lit(1 if ties else -1)  # whether a left row comes after or before right rows of its time
    asked = left.select(*keys, F.col(left_time).alias("_time"), turn.alias("_turn"), own.alias("_own"), none.alias("_found"))
    usable = " AND ".join(f"`{name}` IS NOT NULL" for name in [*keys, right_time])
    given = right.where(usable).select(*keys, right_time, F.lit(0), no_own, found)
    stacked = asked.union(given).withColumn("_day", F.to_date("_time"))
    given_at = F.when(F.col("_turn") == 0, F.col("_time"))
    days = stacked.groupBy(*keys, "_day").agg(F.max_by("_found", given_at).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*keys, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    today = Window.partitionBy(*keys, "_day").orderBy("_time", "_turn")
    carried = stacked.withColumn("_today", F.last("_found", ignorenulls=True).over(today)).where("_turn != 0")
    latest = F.coalesce("_today", "_before")
    return carried.join(before, [*keys, "_day"], "left").select(
        *[F.col("_own")[c].alias(c) for c in left.columns], *[latest[v].alias(v) for v in values]
    )
