"""Generic data quality checks for any table and column.

Bounds are inclusive, and a null value fails only ``not_null``.

    run_checks(prices, [not_null("id"), unique("id"), between("share", 0, 1)], "prices")
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from voltledger.functions.columns import aliased_exprs, text_literal
from voltledger.functions.numbers import double


@dataclass(frozen=True)
class Check:
    """A data quality check.

    ``violation`` is a SQL predicate that is true for failing rows. It is ``None`` for ``unique``,
    which compares values across rows.
    """

    name: str
    column: str = ""
    violation: str | None = None


def not_null(column: str) -> Check:
    return Check("not_null", column, f"`{column}` IS NULL")


def unique(column: str) -> Check:
    """Build a check that counts the non-null values occurring more than once."""
    return Check("unique", column)


def non_negative(column: str) -> Check:
    return Check("non_negative", column, f"`{column}` < 0")


def between(column: str, low: float, high: float) -> Check:
    return Check(
        "between", column, f"`{column}` NOT BETWEEN {double(low)} AND {double(high)}"
    )


def expression(condition: str) -> Check:
    """Build a check that counts the rows where a SQL condition is false."""
    return Check("expression", violation=f"NOT ({condition})")


def run_checks(rows: DataFrame, checks: Sequence[Check], *models: str) -> DataFrame:
    """Return ``model``, ``check_name``, ``column_name`` and ``failures`` for each check.

    ``models`` are the table names to report the results under. Row-level checks share a scan with
    the first ``unique`` check.
    """
    row_checks = [check for check in checks if check.violation]
    result_dfs = []
    for check in checks:
        if not check.violation:
            check_aggs, failure_exprs = build_check_aggregates(row_checks)
            value_counts_df = rows.groupBy(check.column).agg(
                *aliased_exprs(_copies="count(*)"), *check_aggs
            )
            failure_exprs[check] = (
                f"count_if(_copies > 1 AND `{check.column}` IS NOT NULL)"
            )
            result_dfs.append(
                aggregate_check_results(value_counts_df, failure_exprs, *models)
            )
            row_checks = []
    if row_checks:
        failure_exprs = {check: f"count_if({check.violation})" for check in row_checks}
        result_dfs.append(aggregate_check_results(rows, failure_exprs, *models))
    return functools.reduce(DataFrame.unionByName, result_dfs)


def find_violations(rows: DataFrame, check: Check) -> DataFrame:
    """Return the failing rows or, for ``unique``, each duplicate value with its ``copies`` count."""
    if check.violation:
        return rows.filter(check.violation)
    value_counts_df = rows.groupBy(check.column).agg(
        *aliased_exprs(copies=f"count(`{check.column}`)")
    )
    return value_counts_df.filter("copies > 1")


def build_check_aggregates(
    checks: Sequence[Check],
) -> tuple[list[Column], dict[Check, str]]:
    """Build aggregates that evaluate row-level checks as part of an existing ``groupBy``.

    Returns the per-group failure count columns and, for each check, the SQL that totals its counts.
    """
    aliases = {check: f"_failures_{index}" for index, check in enumerate(checks)}
    check_aggs = aliased_exprs(
        **{alias: f"count_if({check.violation})" for check, alias in aliases.items()}
    )
    return check_aggs, {check: f"sum({alias})" for check, alias in aliases.items()}


def check_key(rows: DataFrame, key: Sequence[str], model: str) -> DataFrame:
    """Return a result row counting the composite ``key`` values that occur more than once."""
    key_counts_df = rows.groupBy(*key).agg(*aliased_exprs(_copies="count(*)"))
    return aggregate_check_results(
        key_counts_df, {Check("key", ", ".join(key)): "count_if(_copies > 1)"}, model
    )


def aggregate_check_results(
    rows: DataFrame, failure_exprs: Mapping[Check, str], *models: str
) -> DataFrame:
    """Evaluate failure count aggregates over ``rows``, returning one row per model and check."""
    result_structs = ", ".join(
        f"struct({text_literal(model)} AS model, {text_literal(check.name)} AS check_name, "
        f"{text_literal(check.column)} AS column_name, coalesce({count_expr}, 0) AS failures)"
        for model in models
        for check, count_expr in failure_exprs.items()
    )
    return rows.selectExpr(f"inline(array({result_structs}))")
