"""Daily operating metrics per site.

Metrics are computed in two steps: the additive aggregates in ``TOTALS``, then the averages and
ratios derived from them. Range summaries and streaming queries combine totals in the same way.
"""

from pyspark.sql import Column, DataFrame

from voltledger.functions.clock import HOUR_SECONDS, is_weekend
from voltledger.functions.columns import aliased_exprs
from voltledger.marts.facts import CONNECTED_SECONDS, IDLE_SECONDS

DAY_KEY = ("site", "local_date")

TOTALS = {
    "sessions": "count(*)",
    "energy_kwh": "sum(kwh_delivered)",
    "connected_seconds": f"sum({CONNECTED_SECONDS})",
    "idle_seconds": f"sum({IDLE_SECONDS})",
    "requests": "count_if(has_request)",
    "requests_met": "count_if(request_met)",
    "overstays": "count_if(overstayed)",
}
COMBINED_TOTALS = {name: f"sum({name})" for name in TOTALS}


def derived_metric_columns() -> list[Column]:
    """Return the averages and ratios derived from ``TOTALS``, null when the denominator is zero."""
    return aliased_exprs(
        avg_connected_hours=f"try_divide(connected_seconds, sessions * {HOUR_SECONDS})",
        avg_idle_hours=f"try_divide(idle_seconds, sessions * {HOUR_SECONDS})",
        share_requests_met="try_divide(requests_met, requests)",
        share_overstayed="try_divide(overstays, sessions)",
    )


def aggregate_daily_totals(facts: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate ``TOTALS``, distinct users and any ``extra_aggs`` by site and local date."""
    return facts.groupBy(*DAY_KEY).agg(
        *aliased_exprs(
            **TOTALS, identified_users="count(DISTINCT user_id)", **extra_aggs
        )
    )


def compute_daily_metrics(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute the mart's columns from daily totals, placing ``extra_columns`` after the key."""
    return totals.select(
        *DAY_KEY,
        *extra_columns,
        *aliased_exprs(is_weekend=is_weekend("local_date")),
        "sessions",
        "identified_users",
        "energy_kwh",
        *derived_metric_columns(),
    )


def daily_site(facts: DataFrame) -> DataFrame:
    """Return one row per site and local date, attributing each session to its connection date."""
    return compute_daily_metrics(aggregate_daily_totals(facts))
