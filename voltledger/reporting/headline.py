"""Compute the report's headline metrics and render them as Markdown."""

import functools

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc

from voltledger.functions.clock import HOUR_SECONDS
from voltledger.functions.columns import aliased_exprs
from voltledger.marts.catalog import LOAD, UTILIZATION, Marts
from voltledger.marts.facts import CHARGING_SECONDS, CONNECTED_SECONDS
from voltledger.operators.medians import aggregate_with_median

# (column, report label, format string) for each metric.
METRICS = (
    ("sessions", "Sessions", "{:,}"),
    ("stations", "Stations", "{:,}"),
    ("identified_users", "Identified drivers", "{:,}"),
    ("first_date", "First day", "{}"),
    ("last_date", "Last day", "{}"),
    ("energy_kwh", "Energy", "{:,.0f} kWh"),
    ("avg_kwh", "Energy per session", "{:.1f} kWh"),
    ("median_connected_hours", "Median stay", "{:.1f} h"),
    ("median_charging_hours", "Median charging time", "{:.1f} h"),
    ("share_requests_met", "Requests met", "{:.0%}"),
    ("share_overstayed", "Sessions that overstayed", "{:.0%}"),
    ("avg_occupied_share", "Time a station is occupied", "{:.0%}"),
    ("avg_charging_share", "Time a station is charging", "{:.0%}"),
    ("peak_kw", "Peak demand of one site", "{:,.0f} kW"),
    ("peak_at", "Local time of that peak", "{:%Y-%m-%d %H:%M}"),
)


def compute_headline_metrics(marts: Marts) -> DataFrame:
    """Return one row of network-wide metrics, even with no sessions. Medians are exact."""
    totals = marts.facts.agg(
        *aliased_exprs(
            sessions="count(*)",
            stations="count(DISTINCT station_id)",
            identified_users="count(DISTINCT user_id)",
            first_date="min(local_date)",
            last_date="max(local_date)",
            energy_kwh="sum(kwh_delivered)",
            avg_kwh="avg(kwh_delivered)",
            share_requests_met="try_divide(count_if(request_met), count_if(has_request))",
            share_overstayed="try_divide(count_if(overstayed), count(*))",
        )
    )
    station_means = marts.stored(UTILIZATION).agg(
        *aliased_exprs(
            avg_occupied_share="avg(occupied_share)",
            avg_charging_share="avg(charging_share)",
        )
    )
    peak = (
        marts.stored(LOAD)
        .orderBy(desc("power_kw"), "interval_start_utc", "site")
        .limit(1)
        .selectExpr("power_kw AS peak_kw", "interval_start_local AS peak_at")
    )
    partial_metrics = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True),
        [totals, _compute_median_hours(marts.facts), station_means, peak],
    )
    return partial_metrics.agg(
        *aliased_exprs(**{column: f"max({column})" for column, _, _ in METRICS})
    )


def render_markdown(metrics: Row, label: str) -> str:
    """Render the metrics as a two-column Markdown table, with ``label`` in the title."""
    rows = [
        f"| {name} | {'n/a' if metrics[column] is None else fmt.format(metrics[column])} |"
        for column, name, fmt in METRICS
    ]
    title = (
        f"# Charging network report: {label}" if label else "# Charging network report"
    )
    return "\n".join([title, "", "| Metric | Value |", "| --- | --- |", *rows, ""])


def _compute_median_hours(facts: DataFrame) -> DataFrame:
    durations = facts.selectExpr(
        f"stack(2, true, {CONNECTED_SECONDS}, false, {CHARGING_SECONDS}) AS (is_stay, seconds)"
    )
    return aggregate_with_median(durations, ["is_stay"], "seconds").select(
        *aliased_exprs(
            median_connected_hours=f"if(is_stay, median / {HOUR_SECONDS}, NULL)",
            median_charging_hours=f"if(is_stay, NULL, median / {HOUR_SECONDS})",
        )
    )
