"""Site occupancy metrics: connected vehicles and time spent at full capacity."""

from pyspark.sql import DataFrame

from voltledger.analytics.stays import stays
from voltledger.functions.clock import DAY_SECONDS, HOUR_SECONDS, QUARTER_SECONDS
from voltledger.functions.columns import aliased_exprs
from voltledger.operators.intervals import (
    overlapping_buckets_expr,
    sum_into_blocks,
    unpack_blocks,
)
from voltledger.operators.ordered import max_before, with_window_measures
from voltledger.operators.picking import first_per_key


def occupancy_curve(facts: DataFrame) -> DataFrame:
    """Return sessions, arrivals and mean occupancy by state per site and 15-minute UTC interval."""
    phases = stays(facts).selectExpr(
        "site",
        "arrival AS span_start",
        "stack(2, departure, departure - arrival, 0L, 1L, charged, 0L, charged - arrival, 0L) "
        "AS (span_end, plugged, charging, plugged_sessions)",
    )
    blocks = sum_into_blocks(
        phases.filter("span_end > span_start").selectExpr(
            "*", "plugged_sessions AS arrivals"
        ),
        ["site"],
        divided=["plugged", "charging"],
        repeated=["plugged_sessions"],
        opening=["arrivals"],
    )
    return unpack_blocks(blocks).selectExpr(
        "site",
        "timestamp_seconds(interval_start) AS interval_start_utc",
        "plugged_sessions",
        "arrivals",
        f"plugged / {QUARTER_SECONDS} AS avg_plugged",
        f"charging / {QUARTER_SECONDS} AS avg_charging",
        f"(plugged - charging) / {QUARTER_SECONDS} AS avg_idle",
    )


def full_site_blocking(facts: DataFrame) -> DataFrame:
    """Return each site's peak occupancy, its time at full capacity, and how much of that time an
    idle vehicle blocked at least one station."""
    day_window_prefix = "OVER (PARTITION BY site, day_no ORDER BY moment"
    running_window = f"{day_window_prefix} ROWS UNBOUNDED PRECEDING)"
    states = _occupancy_deltas_by_day(_non_overlapping_intervals(facts)).select(
        "*",
        *aliased_exprs(
            occupied=f"sum(occupied_change) {running_window}",
            charging=f"sum(charging_change) {running_window}",
            lasts=f"coalesce(lead(moment) {day_window_prefix}), (day_no + 1) * {DAY_SECONDS}) - moment",
        ),
    )
    occupancy_levels = states.groupBy("site", "occupied").agg(
        *aliased_exprs(
            reached_at="min(moment)",
            seconds="sum(lasts)",
            spells="count_if(occupied_change > carried_over)",
            blocked_seconds="sum(if(charging < occupied, lasts, 0))",
        )
    )
    station_counts = facts.groupBy("site").agg(
        *aliased_exprs(stations="count(DISTINCT station_id)")
    )
    return station_counts.join(
        first_per_key(occupancy_levels, ["site"], ["occupied DESC"]), "site"
    ).selectExpr(
        "site",
        "stations",
        "occupied AS peak_occupied",
        "timestamp_seconds(reached_at) AS peak_at_utc",
        f"if(occupied = stations, seconds, 0) / {HOUR_SECONDS} AS full_hours",
        "if(occupied = stations, spells, 0) AS full_spells",
        f"if(occupied = stations, blocked_seconds, 0) / {HOUR_SECONDS} AS blocked_hours",
    )


def _non_overlapping_intervals(facts: DataFrame) -> DataFrame:
    """Return each station's occupied and charging intervals without double-counting overlaps.

    Each session is trimmed to the part not covered by earlier sessions at the same station.
    """
    with_prior_ends = with_window_measures(
        stays(facts).select("site", "station_id", "arrival", "departure", "charged"),
        ["site", "station_id"],
        ["arrival", "departure", "charged"],
        occupied_until=max_before("departure"),
        charging_until=max_before("charged"),
    )
    return with_prior_ends.selectExpr(
        "site",
        "stack(2, true, greatest(arrival, occupied_until), departure, "
        "false, greatest(arrival, charging_until), charged) AS (is_stay, since, until)",
    ).filter("until > since")


def _occupancy_deltas_by_day(intervals: DataFrame) -> DataFrame:
    """Return the net change in the occupied and charging counts at each interval boundary.

    Intervals that cross midnight are split there, so each site-day can be scanned independently
    and has at most one row per second. ``carried_over`` distinguishes these splits from arrivals.
    """
    day_start = f"day_no * {DAY_SECONDS}"
    boundary_events = (
        intervals.selectExpr(
            "*",
            f"explode({overlapping_buckets_expr('since', 'until + 1', DAY_SECONDS)}) AS day_no",
        )
        .selectExpr(
            "*",
            f"stack(2, greatest(since, {day_start}), 1, until, -1) AS (moment, change)",
        )
        .filter(f"moment < {day_start} + {DAY_SECONDS}")
    )
    return boundary_events.groupBy("site", "day_no", "moment").agg(
        *aliased_exprs(
            occupied_change="sum(if(is_stay, change, 0))",
            charging_change="sum(if(is_stay, 0, change))",
            carried_over="count_if(is_stay AND change = 1 AND moment > since)",
        )
    )
