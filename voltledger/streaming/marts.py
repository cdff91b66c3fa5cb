"""Streams that update the load curve, daily metrics and station state from completed sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltledger.functions.clock import utc_date
from voltledger.functions.columns import aliased_exprs
from voltledger.marts.daily import DAY_KEY, TOTALS, compute_daily_metrics
from voltledger.marts.facts import with_fact_columns
from voltledger.marts.load import LOAD_KEY, build_load_curve
from voltledger.settings import Thresholds
from voltledger.sources.scratch import materialize
from voltledger.sources.versions import DraftVersion, Layout, VersionedTableSet
from voltledger.streaming.sink import upsert_totals, start_versioned_sink

SITE_LOAD = "site_load"
DAILY_SITE = "daily_site"
DAILY_DRIVERS = "daily_drivers"
STATION_STATE = "station_state"

# Stored alongside the daily metrics so that later batches can be merged exactly.
RUNNING_TOTALS = tuple(
    name for name in TOTALS if name not in ("sessions", "energy_kwh")
)

_INTERVAL_LAYOUT = Layout.by_day(utc_date("interval_start_utc"), *LOAD_KEY)
_DATE_LAYOUT = Layout.by_day("local_date", "site")
_STATION_LAYOUT = Layout.by_bucket("station_id")


def site_load(
    sessions: DataFrame, target: VersionedTableSet, every: str | None = None
) -> StreamingQuery:
    """Maintain each site's 15-minute load curve; late sessions update earlier intervals."""

    def apply_batch(facts: DataFrame, draft: DraftVersion) -> None:
        upsert_totals(
            draft, SITE_LOAD, build_load_curve(facts), LOAD_KEY, _INTERVAL_LAYOUT
        )

    fact_stream = with_fact_columns(sessions).select(
        "site", "kwh_delivered", "connected_at_utc", "charging_done_at_utc"
    )
    return start_versioned_sink(fact_stream, target, apply_batch, every=every)


def daily_site(
    sessions: DataFrame,
    target: VersionedTableSet,
    thresholds: Thresholds = Thresholds(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the daily site metrics, using a daily drivers table for exact distinct counts."""

    def apply_batch(facts: DataFrame, draft: DraftVersion) -> None:
        new_drivers = _store_new_drivers(facts, draft)
        driver_counts = new_drivers.groupBy(*DAY_KEY).agg(
            *aliased_exprs(identified_users="count(*)")
        )
        totals = facts.groupBy(*DAY_KEY).agg(*aliased_exprs(**TOTALS))
        increments = totals.join(driver_counts, list(DAY_KEY), "left").fillna(
            0, ["identified_users"]
        )
        upsert_totals(
            draft, DAILY_SITE, increments, DAY_KEY, _DATE_LAYOUT, _with_daily_metrics
        )

    fact_stream = with_fact_columns(sessions, thresholds).select(
        *DAY_KEY,
        "user_id",
        "kwh_delivered",
        "connected_at_utc",
        "charging_done_at_utc",
        "disconnected_at_utc",
        "has_request",
        "request_met",
        "overstayed",
    )
    return start_versioned_sink(fact_stream, target, apply_batch, every=every)


def station_state(
    sessions: DataFrame, target: VersionedTableSet, every: str | None = None
) -> StreamingQuery:
    """Maintain each station's latest session, last known space and running totals."""
    state = sessions.groupBy("station_id").agg(
        *aliased_exprs(
            latest="max(struct(connection_time, session_id, site, disconnect_time))",
            labelled="max(struct(connection_time, session_id, space_id)) "
            "FILTER (WHERE space_id IS NOT NULL)",
            first_connected_at="min(connection_time)",
            sessions="count(*)",
            total_kwh="sum(kwh_delivered)",
        )
    )
    stations = state.selectExpr(
        "station_id",
        "latest.site",
        "labelled.space_id",
        "latest.session_id AS last_session_id",
        "latest.connection_time AS last_connected_at",
        "latest.disconnect_time AS last_disconnected_at",
        "first_connected_at",
        "sessions",
        "total_kwh",
    )

    def apply_batch(updated_stations: DataFrame, draft: DraftVersion) -> None:
        draft.upsert(
            STATION_STATE, updated_stations, ["station_id"], layout=_STATION_LAYOUT
        )

    return start_versioned_sink(
        stations, target, apply_batch, output_mode="update", every=every
    )


def _with_daily_metrics(totals: DataFrame) -> DataFrame:
    return compute_daily_metrics(totals, *RUNNING_TOTALS)


def _store_new_drivers(facts: DataFrame, draft: DraftVersion) -> DataFrame:
    """Store and return the drivers not yet recorded for their site and day."""
    drivers = facts.filter("user_id IS NOT NULL").select(*DAY_KEY, "user_id").distinct()
    if DAILY_DRIVERS not in draft.tables:
        draft.write(DAILY_DRIVERS, drivers, _DATE_LAYOUT)
        return draft.read(DAILY_DRIVERS)
    existing_drivers = draft.read(DAILY_DRIVERS, _DATE_LAYOUT.partitions_of(facts))
    new_drivers = materialize(
        drivers.join(existing_drivers, drivers.columns, "left_anti"), "drivers"
    )
    draft.append(DAILY_DRIVERS, new_drivers)
    return new_drivers
