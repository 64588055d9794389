"""USD/BRL rates from landed answers of the rate service.

Answers are stored rows ``(response_id, fetched_at, endpoint, requested,
status_code, body)``.  A daily answer gives one rate for the date in its body
-- the latest business day on or before the asked day -- and a range answer
gives one rate per business day it holds.  The rate text is taken exactly as
written in the body (a JSON parser would re-format numbers such as ``4.30``).

Upserting replaces rate-table rows by ``rate_date``; when several answers give
one date, the latest ``fetched_at`` wins, ties going to the larger
``response_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_CURRENCY = "USD"
QUOTE_CURRENCY = "BRL"

# A JSON number, as written.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# The BRL entry of a daily answer's rates object: "BRL": <number>.
_DAILY_BRL = r'"rates"\s*:\s*\{[^{}]*"BRL"\s*:\s*(' + _NUMBER + r")\s*[,}]"
# One day of a range answer: "YYYY-MM-DD": {... "BRL": <number> ...}.
_RANGE_DAY = (
    r'"([0-9]{4}-[0-9]{2}-[0-9]{2})"\s*:\s*\{[^{}]*?"BRL"\s*:\s*(' + _NUMBER + r")\s*[,}]"
)

RATE_COLUMNS = ("rate_date", "base", "quote", "rate", "loaded_at")


def _ok(endpoint: str) -> Column:
    return (F.col("endpoint") == endpoint) & (F.col("status_code") == 200)


def parse_daily(responses: DataFrame) -> DataFrame:
    """Rates of counting daily answers: ``(rate_date, rate, fetched_at, response_id)``.

    An answer counts when its status is 200 and its body has a ``date`` and a
    numeric ``rates.BRL``.
    """
    parsed = responses.where(_ok("daily")).select(
        F.from_json("body", "date string, rates map<string,string>").alias("j"),
        F.regexp_extract("body", _DAILY_BRL, 1).alias("rate"),
        "fetched_at",
        "response_id",
    )
    return parsed.where(
        F.col("j.date").isNotNull() & F.col("j.rates").isNotNull() & (F.col("rate") != "")
    ).select(F.col("j.date").alias("rate_date"), "rate", "fetched_at", "response_id")


def parse_range(responses: DataFrame) -> DataFrame:
    """Rates of counting range answers, one row per date they hold."""
    parsed = responses.where(_ok("range")).select(
        F.from_json("body", "rates map<string,string>").alias("j"),
        F.regexp_extract_all("body", F.lit(_RANGE_DAY), 1).alias("dates"),
        F.regexp_extract_all("body", F.lit(_RANGE_DAY), 2).alias("rates"),
        "fetched_at",
        "response_id",
    )
    return (
        parsed.where(F.col("j.rates").isNotNull())
        .select(
            F.explode(F.arrays_zip("dates", "rates")).alias("p"), "fetched_at", "response_id"
        )
        .select(
            F.col("p.dates").alias("rate_date"),
            F.col("p.rates").alias("rate"),
            "fetched_at",
            "response_id",
        )
    )


def parse_answers(responses: DataFrame) -> DataFrame:
    """Rates of all counting answers, daily and range alike."""
    return parse_daily(responses).unionByName(parse_range(responses))


def latest_per_date(rates: DataFrame) -> DataFrame:
    """One rate per date: the latest ``fetched_at``, ties to the larger ``response_id``.

    A partial aggregate, so a date given by many answers is combined map-side.
    """
    return rates.groupBy("rate_date").agg(
        F.max_by(
            F.struct("rate", "fetched_at", "response_id"),
            F.struct("fetched_at", "response_id"),
        ).alias("w")
    ).select("rate_date", "w.rate", "w.fetched_at", "w.response_id")


def upsert_rates(table: DataFrame, new_rates: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """The rate table after replacing rows by ``rate_date`` with ``new_rates``.

    ``new_rates`` holds ``(rate_date, rate)`` with one row per date.  Rows of
    ``table`` whose date gets no new rate stay unchanged.
    """
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    fresh = new_rates.select(
        "rate_date",
        F.lit(BASE_CURRENCY).alias("base"),
        F.lit(QUOTE_CURRENCY).alias("quote"),
        "rate",
        stamp.cast("timestamp").alias("loaded_at"),
    )
    kept = table.select(*RATE_COLUMNS).join(
        new_rates.select("rate_date"), "rate_date", "left_anti"
    )
    return kept.unionByName(fresh)


def load_answers(table: DataFrame, responses: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Upsert the winning rate of every date given by counting ``responses``."""
    return upsert_rates(table, latest_per_date(parse_answers(responses)), loaded_at)
