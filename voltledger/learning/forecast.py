"""Forecast each site's hourly energy one week ahead.

Each hour is forecast from an exponentially weighted mean of the same local hour in earlier weeks.
Small sites have few sessions in any one hour of the week, so that mean is blended with the same hour
pooled by day type (weekday or weekend). Local time keeps usage patterns aligned across DST changes.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from voltledger.functions.clock import HOUR_SECONDS, HOURS_PER_WEEK, wall_clock
from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import double, floor_div, round_half_up
from voltledger.marts.load import build_load_curve, local_load

HALF_LIFE_WEEKS = 8
OWN_WEEKDAY_WEIGHT = 0.25

_WEEKLY_DECAY = double(0.5 ** (1 / HALF_LIFE_WEEKS))


def forecast_site_load(facts: DataFrame, start: datetime) -> DataFrame:
    """Forecast 168 hours from ``start``, floored to the hour, for each site with earlier sessions.

    The forecast uses only energy drawn before ``start``. ``actual_kwh`` is included for comparison.
    """
    first_hour = int(start.timestamp()) // HOUR_SECONDS
    horizon_start = _from_epoch_hour(first_hour)
    horizon_end = _from_epoch_hour(first_hour + HOURS_PER_WEEK)
    history = facts.filter(f"connected_at_utc < {horizon_start}")
    horizon = _forecast_horizon(history, first_hour).join(
        _weighted_history(history, first_hour), ["site", "weekday", "hour"], "left"
    )
    day_type_window = "OVER (PARTITION BY site, weekday >= 5, hour)"
    means = horizon.select(
        "site",
        "interval_start_utc",
        *aliased_exprs(
            own="try_divide(coalesce(weighted_kwh, 0), weight)",
            pooled=f"coalesce(try_divide(sum(weighted_kwh) {day_type_window}, sum(weight) {day_type_window}), 0)",
        ),
    )
    horizon_sessions = facts.filter(
        f"disconnected_at_utc > {horizon_start} AND connected_at_utc < {horizon_end}"
    )
    actual = build_load_curve(horizon_sessions, interval_minutes=60).hint(
        "shuffle_hash"
    )
    blended = f"pooled + {double(OWN_WEEKDAY_WEIGHT)} * coalesce(own - pooled, 0)"
    return means.join(actual, ["site", "interval_start_utc"], "left").select(
        "site",
        *aliased_exprs(
            hour_start_utc="interval_start_utc",
            actual_kwh="coalesce(energy_kwh, 0)",
            forecast_kwh=round_half_up(blended, 6),
        ),
    )


def _weighted_history(history: DataFrame, first_hour: int) -> DataFrame:
    """Sum each site's past energy per local weekday and hour, with exponential decay by age."""
    weeks_ago = f"({first_hour - 1} - {_to_epoch_hour('interval_start_utc')}) DIV {HOURS_PER_WEEK}"
    return (
        local_load(history, interval_minutes=60)
        .filter(f"interval_start_utc < {_from_epoch_hour(first_hour)}")
        .groupBy(
            "site", *aliased_exprs(weekday="weekday(local_date)", hour="slot DIV 4")
        )
        .agg(
            *aliased_exprs(
                weighted_kwh=f"sum(energy_kwh * pow({_WEEKLY_DECAY}, {weeks_ago}))"
            )
        )
    )


def _forecast_horizon(history: DataFrame, first_hour: int) -> DataFrame:
    """Return the hours to forecast, each with the total ``weight`` of weeks since its site opened.

    Past hours without load have no rows to aggregate, so the weight is computed as a geometric sum.
    """
    sites = (
        history.groupBy("site", "timezone")
        .agg(*aliased_exprs(opened=f"min({_to_epoch_hour('connected_at_utc')})"))
        .groupBy("site")
        .agg(*aliased_exprs(timezone="min(timezone)", opened="min(opened)"))
    )
    horizon_hours = f"sequence({first_hour}L, {first_hour + HOURS_PER_WEEK - 1}L)"
    local_time = wall_clock(_from_epoch_hour("hour_no"), "timezone")
    weeks_open = f"(hour_no - opened) DIV {HOURS_PER_WEEK}"
    return sites.selectExpr("*", f"explode({horizon_hours}) AS hour_no").select(
        "site",
        *aliased_exprs(
            interval_start_utc=_from_epoch_hour("hour_no"),
            weekday=f"weekday(date({local_time}))",
            hour=f"bigint(hour({local_time}))",
            weight=f"(1 - pow({_WEEKLY_DECAY}, {weeks_open})) / (1 - {_WEEKLY_DECAY})",
        ),
    )


def _to_epoch_hour(timestamp: str) -> str:
    return floor_div(f"unix_seconds({timestamp})", HOUR_SECONDS)


def _from_epoch_hour(epoch_hour: int | str) -> str:
    return f"timestamp_seconds({epoch_hour} * {HOUR_SECONDS}L)"
