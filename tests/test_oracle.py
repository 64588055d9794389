"""Every query that has reference SQL returns what that SQL returns."""

from __future__ import annotations

import os

import pytest

from lojastar.plans import jobs
from lojastar.plans.oracle import ORACLE_SQL
from tests.compare import compare, duck_rows

# Job functions whose names differ from the query they answer.
_JOB = {"quality_gate": jobs.quality_gate_job}

# Queries that take long to replay in full; checked at the smallest scale.
_SLOW = {"order_status_snapshot", "daily_feed_stream"}


def _job(name):
    return _JOB.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(set(ORACLE_SQL) - _SLOW))
def test_query_matches_reference_sql(spark, sf001, name):
    df = _job(name)(spark, sf001)
    cols, rows = duck_rows(sf001, ORACLE_SQL[name])
    assert compare(df, cols, rows) == []


@pytest.mark.parametrize("name", sorted(_SLOW))
def test_slow_query_matches_reference_sql(spark, sf0001, name):
    df = _job(name)(spark, sf0001)
    cols, rows = duck_rows(sf0001, ORACLE_SQL[name])
    assert compare(df, cols, rows) == []


@pytest.mark.parametrize(
    "name",
    ["fct_orders", "fct_order_items", "quality_gate", "check_unique", "gmv_by_category_region"],
)
def test_odd_rows_match_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    df = _job(name)(spark, folder)
    cols, rows = duck_rows(folder, ORACLE_SQL[name])
    assert compare(df, cols, rows) == []


def test_calendar_matches_reference_sql(spark, sf0001):
    from lojastar.plans.oracle import DIM_DATES_SQL

    df = jobs.dim_dates(spark, sf0001)
    cols, rows = duck_rows(sf0001, DIM_DATES_SQL)
    assert compare(df, cols, rows) == []
