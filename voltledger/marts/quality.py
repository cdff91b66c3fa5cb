"""The 26 data quality checks that gate reporting and publishing."""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from voltledger.concurrency import run_concurrently
from voltledger.functions.clock import utc_clock
from voltledger.functions.columns import aliased_exprs, text_literal
from voltledger.marts.catalog import (
    DAILY,
    FACTS,
    LOAD,
    STAGING,
    STATIONS,
    UTILIZATION,
    Marts,
    StoredMarts,
)
from voltledger.marts.load import (
    IS_ENERGY_CONSERVED,
    aggregate_delivered_energy,
    reconcile_energy,
)
from voltledger.operators.checks import (
    Check,
    between,
    build_check_aggregates,
    expression,
    non_negative,
    not_null,
    find_violations,
    run_checks,
    aggregate_check_results,
    unique,
)
from voltledger.settings import Limits

SOURCE = "source"

# A callable that returns the results of a group of checks sharing one scan.
CheckGroup = Callable[[], DataFrame]

_SESSION_KEY_CHECKS = (not_null("session_id"), unique("session_id"))
_STATION_KEY_CHECKS = (not_null("station_id"), unique("station_id"))
_LOAD_ROW_CHECKS = (
    not_null("power_kw"),
    non_negative("power_kw"),
    non_negative("charging_sessions"),
)
_ENERGY_CONSERVATION_CHECK = Check("conserves_energy")

# SQL expression per model that identifies a failing row within its site. Defaults to session_id.
_ROW_KEYS = {
    STATIONS.name: "station_id",
    UTILIZATION.name: "station_id",
    DAILY.name: "string(local_date)",
    LOAD.name: f"concat(replace(string({utc_clock('interval_start_utc')}), ' ', 'T'), '+00:00')",
}
_SUMMARY_CHECKS = {
    STATIONS: _STATION_KEY_CHECKS,
    DAILY: (
        between("share_requests_met", 0, 1),
        expression("sessions > 0 AND energy_kwh >= 0"),
    ),
    UTILIZATION: (
        *_STATION_KEY_CHECKS,
        between("occupied_share", 0, 1),
        expression("charging_share <= occupied_share + 1e-9"),
    ),
}


def _build_staging_checks(limits: Limits) -> tuple[Check, ...]:
    return (
        *_SESSION_KEY_CHECKS,
        not_null("station_id"),
        not_null("kwh_delivered"),
        not_null("connected_hours"),
        non_negative("kwh_delivered"),
        non_negative("idle_hours"),
        between("connected_hours", 0, limits.max_stay_hours),
        between("request_fulfillment", 0, 1),
        expression("charging_hours <= connected_hours + 1e-9"),
    )


def site_balance(marts: Marts) -> DataFrame:
    """Compute per-site totals for the two largest tables, facts and load, scanning each once.

    The load mart's row-level checks are evaluated in the same aggregation that sums its energy.
    """
    check_aggs, _ = build_check_aggregates(_LOAD_ROW_CHECKS)
    total_aggs = aliased_exprs(
        load_kwh="sum(energy_kwh)",
        intervals="count(*)",
        charging_sessions="sum(charging_sessions)",
    )
    load_totals_df = marts.stored(LOAD).groupBy("site").agg(*total_aggs, *check_aggs)
    return load_totals_df.join(aggregate_delivered_energy(marts.facts), "site", "full")


def build_check_groups(
    sessions_df: DataFrame,
    marts: Marts,
    limits: Limits = Limits(),
    balance_df: DataFrame | None = None,
) -> list[CheckGroup]:
    """Build the check groups for a session table and its marts as stored.

    Staging is a view over the facts, so one pass validates the key for both. Unless the facts are
    a stored table, they are a view over the source, so that pass covers the source too. Pass
    ``balance_df`` to reuse a precomputed ``site_balance`` result.
    """
    groups = [
        lambda: _run_load_checks(
            site_balance(marts) if balance_df is None else balance_df
        )
    ]
    shared_key_models = [STAGING.name, FACTS.name]
    if isinstance(marts, StoredMarts):
        groups.append(lambda: run_checks(sessions_df, _SESSION_KEY_CHECKS, SOURCE))
    else:
        shared_key_models.append(SOURCE)

    def run_session_checks() -> DataFrame:
        models_expr = f"if(column_name = 'session_id', array{tuple(shared_key_models)}, array(model))"
        results_df = run_checks(
            marts.facts, _build_staging_checks(limits), STAGING.name
        )
        return results_df.selectExpr(
            f"explode({models_expr}) AS model", *results_df.columns[1:]
        )

    return [
        *groups,
        run_session_checks,
        *(
            lambda model=model, checks=checks: run_checks(
                marts.stored(model), checks, model.name
            )
            for model, checks in _SUMMARY_CHECKS.items()
        ),
    ]


def find_failed_rows(
    sessions_df: DataFrame, marts: Marts, limits: Limits = Limits()
) -> DataFrame:
    """Return one row per failure counted by ``mart_checks``, for debugging a failed quality gate.

    ``site`` and ``row_key`` identify the failing row, and ``checked_value`` is the out-of-range
    value. For ``unique``, ``row_key`` is the duplicate value and ``occurrences`` is its row count.
    Use ``find_violations`` to get a check's failing rows with all their columns.
    """
    checks_by_model = {
        STAGING: _build_staging_checks(limits),
        FACTS: _SESSION_KEY_CHECKS,
        LOAD: _LOAD_ROW_CHECKS,
    }
    failure_dfs = _find_model_failures(SOURCE, sessions_df, _SESSION_KEY_CHECKS)
    for model, checks in (checks_by_model | _SUMMARY_CHECKS).items():
        failure_dfs += _find_model_failures(model.name, marts.stored(model), checks)
    unreconciled_df = reconcile_energy(marts.facts, marts.stored(LOAD)).filter(
        "NOT conserved"
    )
    failure_struct = _failure_struct_expr(
        LOAD.name, _ENERGY_CONSERVATION_CHECK, "site", "site"
    )
    failure_dfs.append(unreconciled_df.selectExpr(f"inline(array({failure_struct}))"))
    return functools.reduce(DataFrame.union, failure_dfs)


def mart_checks(
    sessions_df: DataFrame, marts: Marts, limits: Limits = Limits()
) -> DataFrame:
    """Return one row per check with its ``failures`` count."""
    result_dfs = run_concurrently(
        sessions_df.sparkSession, *build_check_groups(sessions_df, marts, limits)
    )
    return functools.reduce(DataFrame.union, result_dfs)


def failed_checks(spark: SparkSession, groups: Sequence[CheckGroup]) -> list[dict]:
    """Run the checks and return those that failed. An empty list means the quality gate passes."""
    results = run_concurrently(
        spark, *[lambda group=group: group().collect() for group in groups]
    )
    return [row.asDict() for rows in results for row in rows if row.failures]


def describe_failures(failed_results: list[dict]) -> str:
    return "; ".join(
        "{model}: {check_name}({column_name}) failed {failures} time(s)".format(
            **result
        )
        for result in failed_results
    )


def _run_load_checks(balance_df: DataFrame) -> DataFrame:
    _, failure_exprs = build_check_aggregates(_LOAD_ROW_CHECKS)
    failure_exprs[_ENERGY_CONSERVATION_CHECK] = (
        f"count_if(delivered_kwh IS NOT NULL AND NOT {IS_ENERGY_CONSERVED})"
    )
    return aggregate_check_results(balance_df, failure_exprs, LOAD.name)


def _find_model_failures(
    model: str, df: DataFrame, checks: Sequence[Check]
) -> list[DataFrame]:
    """Return the failure DataFrames for one table. Its row-level checks share a single scan."""
    key_expr = _ROW_KEYS.get(model, "session_id")
    failure_structs = ", ".join(
        f"if({check.violation}, {_failure_struct_expr(model, check, 'site', key_expr)}, NULL)"
        for check in checks
        if check.violation
    )
    any_violation = " OR ".join(
        f"({check.violation})" for check in checks if check.violation
    )
    failure_dfs = [
        df.filter(any_violation).selectExpr(
            f"inline(array_compact(array({failure_structs})))"
        )
    ]
    for check in checks:
        if not check.violation:
            duplicate_struct = _failure_struct_expr(
                model, check, "string(NULL)", check.column, "copies"
            )
            failure_dfs.append(
                find_violations(df, check).selectExpr(
                    f"inline(array({duplicate_struct}))"
                )
            )
    return failure_dfs


def _failure_struct_expr(
    model: str, check: Check, site_expr: str, key_expr: str, count_expr: str = "1L"
) -> str:
    value_expr = check.column if check.name in ("between", "non_negative") else "NULL"
    return (
        f"struct({text_literal(model)} AS model, {text_literal(check.name)} AS check_name, "
        f"{text_literal(check.column)} AS column_name, {site_expr} AS site, {key_expr} AS row_key, "
        f"{count_expr} AS occurrences, double({value_expr}) AS checked_value)"
    )
