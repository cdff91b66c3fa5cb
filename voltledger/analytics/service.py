"""Service metrics comparing driver requests with actual session outcomes."""

from pyspark.sql import DataFrame

from voltledger.functions.clock import seconds_between
from voltledger.functions.columns import aliased_exprs
from voltledger.operators.medians import aggregate_with_median

_CAUSE = """CASE
    WHEN kwh_delivered = 0 THEN 'no_energy'
    WHEN charging_done_at_utc < disconnected_at_utc THEN 'stopped_while_plugged'
    WHEN disconnected_at_utc < requested_departure THEN 'left_early'
    ELSE 'out_of_time'
END"""


def departure_accuracy(sessions: DataFrame, tolerance_minutes: int = 30) -> DataFrame:
    """Summarize actual minus requested departure time per site; negative errors mean early."""
    errors = sessions.filter("requested_departure IS NOT NULL").select(
        "site",
        *aliased_exprs(error=seconds_between("requested_departure", "disconnect_time")),
    )
    tolerance_seconds = tolerance_minutes * 60
    return aggregate_with_median(
        errors,
        ["site"],
        "error",
        bounded=False,
        requests=("sum", "1"),
        absolute_error=("sum", "double(abs(error))"),
        early=("sum", f"if(error < -{tolerance_seconds}, 1, 0)"),
        late=("sum", f"if(error > {tolerance_seconds}, 1, 0)"),
    ).selectExpr(
        "site",
        "requests",
        "median / 60 AS median_error_minutes",
        "absolute_error / requests / 60 AS mean_abs_error_minutes",
        "early / requests AS share_early",
        "late / requests AS share_late",
    )


def unmet_request_causes(sessions_with_facts: DataFrame) -> DataFrame:
    """Return unmet request counts and energy shortfall by site and first matching cause."""
    causes = (
        sessions_with_facts.filter("NOT request_met")
        .groupBy("site", *aliased_exprs(cause=_CAUSE))
        .agg(
            *aliased_exprs(
                sessions="count(*)", shortfall_kwh="sum(kwh_requested - kwh_delivered)"
            )
        )
    )
    return causes.selectExpr(
        "*", "sessions / sum(sessions) OVER (PARTITION BY site) AS share_of_unmet"
    )
