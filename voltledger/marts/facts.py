"""Session fact table with durations, local time and outcomes. All other marts derive from it."""

from pyspark.sql import DataFrame

from voltledger.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    seconds_to_wall_clock,
    seconds_to_date,
    is_weekend,
    local_seconds,
    seconds_between,
)
from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import double
from voltledger.settings import Thresholds

STAGING_COLUMNS = (
    "session_id",
    "site",
    "station_id",
    "space_id",
    "user_id",
    "timezone",
    "connected_at_utc",
    "disconnected_at_utc",
    "charging_done_at_utc",
    "connected_at_local",
    "kwh_delivered",
    "kwh_requested",
    "minutes_available",
    "connected_hours",
    "charging_hours",
    "local_date",
    "arrival_hour",
    "iso_weekday",
    "is_weekend",
    "idle_hours",
    "avg_charging_kw",
    "has_request",
    "request_fulfillment",
)
FACT_COLUMNS = (*STAGING_COLUMNS, "request_met", "overstayed")

# Aggregates sum integer seconds and divide once, so results don't depend on row order.
CONNECTED_SECONDS = seconds_between("connected_at_utc", "disconnected_at_utc")
CHARGING_SECONDS = seconds_between("connected_at_utc", "charging_done_at_utc")
IDLE_SECONDS = seconds_between("charging_done_at_utc", "disconnected_at_utc")


def with_fact_columns(
    sessions_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add all derived fact columns to the session table.

    A session with no charging end time is treated as charging until it disconnects. A request for
    zero kWh sets ``has_request``, but leaves ``request_fulfillment`` and ``request_met`` null.
    """
    enriched_df = sessions_df.select(
        "*",
        *aliased_exprs(
            connected_at_utc="connection_time",
            disconnected_at_utc="disconnect_time",
            charging_done_at_utc="coalesce(done_charging_time, disconnect_time)",
            local_second=local_seconds("connection_time", "timezone"),
            has_request="kwh_requested IS NOT NULL",
            request_fulfillment="CASE WHEN kwh_requested > 0 AND kwh_delivered IS NOT NULL "
            "THEN least(kwh_delivered / kwh_requested, 1) END",
        ),
    )
    return enriched_df.select(
        "*",
        *aliased_exprs(
            connected_hours=f"{CONNECTED_SECONDS} / {HOUR_SECONDS}",
            charging_hours=f"{CHARGING_SECONDS} / {HOUR_SECONDS}",
            idle_hours=f"{IDLE_SECONDS} / {HOUR_SECONDS}",
            avg_charging_kw=f"try_divide(kwh_delivered, {CHARGING_SECONDS} / {HOUR_SECONDS})",
            connected_at_local=seconds_to_wall_clock("local_second"),
            local_date=seconds_to_date("local_second"),
            arrival_hour=f"pmod(local_second, {DAY_SECONDS}) DIV {HOUR_SECONDS}",
            iso_weekday=f"weekday({seconds_to_date('local_second')}) + 1L",
            is_weekend=is_weekend(seconds_to_date("local_second")),
            request_met=f"request_fulfillment >= {double(thresholds.request_met)}",
            overstayed=f"{IDLE_SECONDS} / {HOUR_SECONDS} > {double(thresholds.overstay_hours)}",
        ),
    )


def build_staging_view(sessions_df: DataFrame) -> DataFrame:
    """Return the fact columns that do not depend on a service threshold."""
    return with_fact_columns(sessions_df).select(*STAGING_COLUMNS)


def session_facts(
    sessions_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per session with the staging columns, ``request_met`` and ``overstayed``."""
    return with_fact_columns(sessions_df, thresholds).select(*FACT_COLUMNS)
