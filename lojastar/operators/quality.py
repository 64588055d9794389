"""Data-quality checks.

A check reads one table and yields a failure count.  Checks of one table that
are plain aggregates run together as one ``agg`` -- one scan per table,
however many checks it carries.  Uniqueness checks of all tables share one
grouped aggregate over (model, column, value); the relationship check is an
anti join.  Every result is a small DataFrame of
``(model, check_name, column_name, failures)`` rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "check_not_null"
UNIQUE = "check_unique"
ACCEPTED_VALUES = "check_accepted_values"
RELATIONSHIPS = "check_relationships"
BETWEEN = "check_between"
IN_SET = "check_in_set"
REGEX = "check_regex"
UNIQUE_PROPORTION = "check_unique_proportion"
ROW_COUNT = "check_row_count"
MEAN_BETWEEN = "check_mean_between"
DELIVERED_HAS_DATE = "check_delivered_has_date"
ROW_RULE = "check_row_rule"


@dataclass(frozen=True)
class Check:
    """One use of a check on a table column (``column`` is None for table checks).

    ``condition`` is SQL that picks the rows a check of single rows looks at.
    More failures than ``warn_above`` or ``error_above`` give that status; a
    threshold of None is never exceeded.
    """

    kind: str
    model: str
    column: str | None = None
    values: tuple = ()
    low: object = None
    high: object = None
    pattern: str | None = None
    parent: str | None = None
    parent_column: str | None = None
    condition: str | None = None
    warn_above: int | None = None
    error_above: int | None = 0
    name: str | None = None
    rule: str | None = None


# ---------------------------------------------------------------- aggregates
def _c(name: str) -> Column:
    return F.col(name)


def breaks_rule(check: Check) -> Column:
    """Whether a row breaks a check of single rows; never NULL.

    A row that makes a rule of its own (SQL) NULL breaks it.
    """
    if check.kind == ROW_RULE:
        return ~F.coalesce(F.expr(check.rule), F.lit(False))
    c = _c(check.column)
    if check.kind == NOT_NULL:
        return c.isNull()
    if check.kind == BETWEEN:
        return c.isNotNull() & ~within(c, check.low, check.high)
    if check.kind == IN_SET:
        return ~F.coalesce(c.isin(*check.values), F.lit(False))
    if check.kind == REGEX:
        return c.isNotNull() & ~c.rlike(check.pattern)
    raise ValueError(f"not a check of single rows: {check.kind}")


def looked_at(check: Check) -> Column:
    """Whether a row meets the check's condition; never NULL."""
    return F.coalesce(F.expr(check.condition), F.lit(False)) if check.condition else F.lit(True)


def accepted_values_failures(column: str, values: Sequence) -> Column:
    """Distinct non-NULL values outside ``values``; NULL passes."""
    c = _c(column)
    return F.count_distinct(F.when(~c.isin(*values), c))


def unique_proportion(column: str) -> Column:
    """Distinct non-NULL values over non-NULL values; NULL when there are none."""
    c = _c(column)
    return F.try_divide(F.count_distinct(c).cast("double"), F.count(c).cast("double"))


def within(value: Column, low, high) -> Column:
    """True when ``value`` lies in [low, high]; an absent bound is open."""
    ok = F.lit(True)
    if low is not None:
        ok = ok & (value >= F.lit(low))
    if high is not None:
        ok = ok & (value <= F.lit(high))
    return ok


def _aggregate_expr(check: Check) -> Column:
    """A failure count for a check that is a plain aggregate of its table."""
    k = check.kind
    if k in ROW_KINDS:
        return F.count_if(looked_at(check) & breaks_rule(check))
    if k == ACCEPTED_VALUES:
        return accepted_values_failures(check.column, check.values)
    if k == UNIQUE_PROPORTION:
        p = unique_proportion(check.column)
        return F.when(p.isNull() | within(p, check.low, check.high), 0).otherwise(1)
    if k == ROW_COUNT:
        return F.when(within(F.count(F.lit(1)), check.low, check.high), 0).otherwise(1)
    if k == MEAN_BETWEEN:
        m = F.avg(_c(check.column))
        return F.when(m.isNull() | within(m, check.low, check.high), 0).otherwise(1)
    raise ValueError(f"not an aggregate check: {k}")


#: Checks that judge each row on its own; only these take a condition.
ROW_KINDS = frozenset({NOT_NULL, BETWEEN, IN_SET, REGEX, ROW_RULE})
AGGREGATE_KINDS = ROW_KINDS | {ACCEPTED_VALUES, UNIQUE_PROPORTION, ROW_COUNT, MEAN_BETWEEN}


def _report_row(model: str, kind: str, column: str | None, failures: Column) -> list[Column]:
    return [
        F.lit(model).alias("model"),
        F.lit(kind).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        failures.cast("bigint").alias("failures"),
    ]


def aggregate_checks(df: DataFrame, model: str, checks: Sequence[Check]) -> DataFrame:
    """All aggregate checks of one table in a single ``agg``, one row per check."""
    exprs = [_aggregate_expr(c).cast("bigint").alias(f"f{i}") for i, c in enumerate(checks)]
    one_row = df.agg(*exprs)
    rows = F.explode(
        F.array(
            *[
                F.struct(*_report_row(model, c.kind, c.column, F.col(f"f{i}")))
                for i, c in enumerate(checks)
            ]
        )
    ).alias("r")
    return one_row.select(rows).select("r.*")


def unique_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Distinct non-NULL values occurring more than once, for every unique check.

    All checked columns of all tables are stacked into one relation of values
    with the number of their check, and counted in one grouped
    aggregate, which combines map-side; a value repeated in a third of all
    rows costs one partial count per partition.
    """
    stacked = None
    for number, c in enumerate(checks):
        part = tables[c.model].select(
            F.lit(number).alias("number"), F.col(c.column).cast("string").alias("value")
        ).where(F.col("value").isNotNull())
        stacked = part if stacked is None else stacked.unionByName(part)
    repeated = (
        stacked.groupBy("number", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy("number")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    models, columns = (F.array(*map(F.lit, names)) for names in zip(*[(c.model, c.column) for c in checks]))
    return repeated.select(
        models[F.col("number")].alias("model"),
        F.lit(UNIQUE).alias("check_name"),
        columns[F.col("number")].alias("column_name"),
        F.col("failures").cast("bigint"),
    )


def relationship_check(
    child: DataFrame, model: str, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (a left anti join)."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    orphans = child.select(column).where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return orphans.agg(*_report_row(model, RELATIONSHIPS, column, F.count(F.lit(1))))


def delivered_without_date(stg_orders: DataFrame) -> DataFrame:
    """Orders with status exactly 'delivered' and no delivery time."""
    return stg_orders.where(
        (F.col("order_status") == "delivered") & F.col("delivered_to_customer_at").isNull()
    ).select("order_id", "order_status", "delivered_to_customer_at")


def severity(
    failures: Column, warn_above: Column | int | None = 0, error_above: Column | int | None = 20
) -> Column:
    """'error' above ``error_above`` failures, else 'warn' above ``warn_above``, else 'pass'.

    A threshold of NULL is never exceeded.
    """
    return (
        F.when(failures > F.lit(error_above), "error")
        .when(failures > F.lit(warn_above), "warn")
        .otherwise("pass")
    )


def graded_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Named checks of single rows: rows looked at, failures among them, and status.

    All checks of one table share one scan.
    """
    found = None
    for model in dict.fromkeys(c.model for c in checks):
        own = [c for c in checks if c.model == model]
        counts = [F.count_if(looked_at(c)).alias(f"n{i}") for i, c in enumerate(own)]
        counts += [_aggregate_expr(c).alias(f"f{i}") for i, c in enumerate(own)]
        rows = [
            F.struct(
                F.lit(c.name).alias("check_name"),
                F.col(f"n{i}").alias("checked_rows"),
                F.col(f"f{i}").alias("failures"),
                severity(F.col(f"f{i}"), c.warn_above, c.error_above).alias("status"),
            )
            for i, c in enumerate(own)
        ]
        part = tables[model].agg(*counts).select(F.inline(F.array(*rows)))
        found = part if found is None else found.unionByName(part)
    return found


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Failure counts and grades of ``checks`` over ``tables`` as
    ``(model, check_name, column_name, failures, status)``, in the order of ``checks``.

    A table with no checks is never read.  Zero-failure uniqueness checks are
    reported as 0 rather than left out.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in AGGREGATE_KINDS:
            by_model.setdefault(c.model, []).append(c)
    for model, group in by_model.items():
        parts.append(aggregate_checks(tables[model], model, group))
    uniques = [c for c in checks if c.kind == UNIQUE]
    if uniques:
        parts.append(unique_checks(tables, uniques))
    for c in checks:
        if c.kind == RELATIONSHIPS:
            parts.append(
                relationship_check(
                    tables[c.model], c.model, c.column, tables[c.parent], c.parent_column
                )
            )
        elif c.kind == DELIVERED_HAS_DATE:
            parts.append(
                delivered_without_date(tables[c.model]).agg(
                    *_report_row(c.model, DELIVERED_HAS_DATE, None, F.count(F.lit(1)))
                )
            )
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    spark = found.sparkSession
    order = spark.createDataFrame(
        [(i, c.model, c.kind, c.column, c.warn_above, c.error_above) for i, c in enumerate(checks)],
        "ord int, model string, check_name string, column_name string, warn_above int, error_above int",
    )
    found = found.select(
        F.col("model").alias("fm"),
        F.col("check_name").alias("fk"),
        F.col("column_name").alias("fc"),
        "failures",
    )
    cond = (
        order.model.eqNullSafe(found.fm)
        & order.check_name.eqNullSafe(found.fk)
        & order.column_name.eqNullSafe(found.fc)
    )
    # Both sides hold one row per check use, so this join is tiny.
    return (
        order.join(F.broadcast(found), cond, "left")
        .select(
            "ord",
            "model",
            "check_name",
            "column_name",
            F.coalesce("failures", F.lit(0).cast("bigint")).alias("failures"),
            "warn_above",
            "error_above",
        )
        .withColumn("status", severity(F.col("failures"), F.col("warn_above"), F.col("error_above")))
        .drop("warn_above", "error_above")
        .orderBy("ord")
        .drop("ord")
    )
