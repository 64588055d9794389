"""Grade the quality suite and publish only the marts that pass.

The gate writes each mart once, where no reader looks yet, and checks the written
copy.  Then it switches readers to the new marts, all at once.  A mart that has a
check at 'error', or is built from one that has, stays as in the release before.
The graded report is part of the release.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lojastar.operators.quality import Check, run_checks
from lojastar.operators.releases import Releases
from lojastar.plans.marts import Warehouse
from lojastar.plans.suite import SUITE, UPSTREAM

REPORT_TABLE = "_quality_report"

# Staged tables that involve a shuffle; the gate writes them once so that the
# marts and the checks do not recompute them.
SHUFFLED_STAGES = ("stg_orders", "stg_order_items", "stg_payments")


def blocked_tables(statuses: Sequence[tuple[str, str]]) -> set[str]:
    """Tables with an error, and every mart built, directly or not, from one."""
    blocked = {model for model, status in statuses if status == "error"}
    changed = True
    while changed:
        changed = False
        for mart, ups in UPSTREAM.items():
            if mart not in blocked and any(u in blocked for u in ups):
                blocked.add(mart)
                changed = True
    return blocked


def release_name() -> str:
    """A name for a release made now; later ones sort after it."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H%M%S%f}"


def written_tables(wh: Warehouse, releases: Releases) -> dict[str, DataFrame]:
    """Every staged table and mart, with the shuffle-derived stages and all
    marts written once for the next release and read back.

    Checks then read the written columns instead of recomputing each mart
    once per check; the marts are built from the written stages.
    """
    wh.__dict__.update(releases.write({name: wh.table(name) for name in SHUFFLED_STAGES}))
    tables = {name: wh.table(name) for name in Warehouse.STAGED}
    marts = releases.write({name: wh.table(name) for name in Warehouse.MARTS})
    wh.__dict__.update(marts)
    return tables | marts


def quality_gate(
    wh: Warehouse, folder: str, suite: Sequence[Check] = SUITE
) -> tuple[DataFrame, list[str]]:
    """Check every table before publishing it; returns (report, published marts).

    ``folder`` holds the releases of the marts (see ``operators.releases``).
    """
    releases = Releases(wh.spark, folder)
    tables = written_tables(wh, releases)
    graded = run_checks(tables, suite).coalesce(1)
    report = releases.write({REPORT_TABLE: graded})[REPORT_TABLE]
    # One row per check use: a bounded, tiny collect.
    statuses = [(r["model"], r["status"]) for r in report.select("model", "status").collect()]
    blocked = blocked_tables(statuses)
    published = [name for name in Warehouse.MARTS if name not in blocked]
    releases.finish(release_name(), [*published, *SHUFFLED_STAGES, REPORT_TABLE], blocked & set(Warehouse.MARTS))
    return report, published
