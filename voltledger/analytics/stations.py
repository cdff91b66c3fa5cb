"""Station analytics over ordered sessions: overlaps, turnover, outages and location history."""

from pyspark.sql import DataFrame

from voltledger.analytics.stays import stays
from voltledger.functions.clock import HOUR_SECONDS
from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import floor_div
from voltledger.operators.intervals import overlapping_buckets_expr
from voltledger.operators.joins import join_lookup
from voltledger.operators.medians import aggregate_with_median
from voltledger.operators.ordered import (
    OrderedGroups,
    count_before,
    lead_value,
    max_before,
    lag_value,
    with_window_measures,
    sum_before,
    total,
)
from voltledger.sources.scratch import materialize

STATION_KEY = ("site", "station_id")
ARRIVAL_ORDER = ("arrival", "session_id")

# Roughly one session long, so sessions span few buckets and most candidate pairs really overlap.
_OVERLAP_CELL_SECONDS = 4 * HOUR_SECONDS


def station_overlaps(facts: DataFrame, arrivals_per_lane: int = 1000) -> DataFrame:
    """Find pairs of overlapping sessions at the same station.

    The later session starts during the earlier one, so the join key is the station and the time
    bucket (``cell``) of that arrival. Each pair matches once, and distant sessions are never
    compared. Skewed buckets are salted: arrivals are hashed to a salt value (``lane``), and the
    earlier sessions are replicated for every salt value.
    """
    sessions = stays(facts)
    earlier = sessions.selectExpr(
        "station_id",
        "struct(arrival, session_id, departure) AS earlier",
        f"explode({overlapping_buckets_expr('arrival', 'departure', _OVERLAP_CELL_SECONDS)}) AS cell",
    )
    later = sessions.selectExpr(
        "station_id",
        "struct(arrival, session_id, departure) AS later",
        f"{floor_div('arrival', _OVERLAP_CELL_SECONDS)} AS cell",
    )
    join_keys = ["station_id", "cell"]
    salt_counts = later.groupBy(*join_keys).agg(
        *aliased_exprs(lanes=f"ceil(count(*) / {arrivals_per_lane})")
    )
    skewed_buckets = materialize(salt_counts.filter("lanes > 1"), "crowded")
    earlier = join_lookup(
        earlier, skewed_buckets, join_keys, "earlier", "left"
    ).selectExpr("*", "explode(sequence(0L, coalesce(lanes, 1) - 1)) AS lane")
    later = join_lookup(later, skewed_buckets, join_keys, "later", "left").selectExpr(
        "*", "pmod(xxhash64(later), coalesce(lanes, 1)) AS lane"
    )
    return (
        earlier.join(later, [*join_keys, "lane"])
        .filter("later.arrival < earlier.departure AND earlier < later")
        .selectExpr(
            "earlier.session_id AS first_session_id",
            "later.session_id AS second_session_id",
            "station_id",
            "timestamp_seconds(later.arrival) AS overlap_start",
            "least(earlier.departure, later.departure) - later.arrival AS overlap_seconds",
        )
    )


def station_turnover(facts: DataFrame, quick_seconds: int = 900) -> DataFrame:
    """Summarize gaps between consecutive sessions per station. Short gaps suggest queuing."""
    gaps = with_window_measures(
        stays(facts).select(*STATION_KEY, *ARRIVAL_ORDER, "departure", "overstayed"),
        STATION_KEY,
        ARRIVAL_ORDER,
        before=lag_value("struct(departure, overstayed)"),
    ).selectExpr("*", "arrival - before.departure AS gap")
    is_quick_handover = f"gap BETWEEN 0 AND {quick_seconds}"
    return aggregate_with_median(
        gaps,
        STATION_KEY,
        "if(gap >= 0, gap, NULL)",
        handovers=("sum", "if(gap IS NULL, 0, 1)"),
        overlapping=("sum", "if(gap < 0, 1, 0)"),
        quick=("sum", f"if({is_quick_handover}, 1, 0)"),
        quick_after_overstay=(
            "sum",
            f"if({is_quick_handover} AND before.overstayed, 1, 0)",
        ),
    ).selectExpr("* EXCEPT (median)", f"median / {HOUR_SECONDS} AS median_gap_hours")


def silent_stations(facts: DataFrame, min_hours: float = 168) -> DataFrame:
    """Find long inactivity gaps per station, with the site's session count during each gap.

    An inactive station at a busy site is likely broken. To avoid a range join, gap boundaries are
    unioned with the site's arrivals, and sessions are counted from the running total at each end.
    """
    sessions = stays(facts).select(*STATION_KEY, "arrival", "departure")
    gaps = _inactivity_gaps(sessions).filter(
        f"until - since >= {max(min_hours * HOUR_SECONDS, 1)}"
    )
    boundaries = materialize(gaps, "silences").selectExpr(
        "*", "0 AS is_arrival", "stack(2, since + 1, -1, until, 1) AS (moment, sign)"
    )
    arrivals = sessions.selectExpr("site", "arrival AS moment", "1 AS is_arrival")
    running_counts = OrderedGroups.sample(
        arrivals, ["site"], ["moment", "is_arrival"]
    ).scan(
        boundaries.unionByName(arrivals, allowMissingColumns=True),
        earlier=sum_before("is_arrival"),
    )
    return (
        running_counts.filter("is_arrival = 0")
        .groupBy(
            *STATION_KEY,
            *aliased_exprs(
                silent_from="timestamp_seconds(since)",
                silent_until="timestamp_seconds(until)",
                silent_hours=f"(until - since) / {HOUR_SECONDS}",
            ),
            "resumed",
        )
        .agg(*aliased_exprs(site_sessions="sum(sign * earlier)"))
    )


def station_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's site and parking space."""
    sessions = (
        stays(facts)
        .filter("space_id IS NOT NULL")
        .selectExpr("station_id", *ARRIVAL_ORDER, "struct(site, space_id) AS place")
    )
    station_groups = OrderedGroups.sample(sessions, ["station_id"], ARRIVAL_ORDER)
    changes = station_groups.scan(
        station_groups.chunked(sessions),
        place_before=lag_value("place"),
        position=count_before(),
        all_sessions=total(),
    ).filter("NOT place <=> place_before")
    versions = station_groups.scan(
        changes,
        earlier_versions=count_before(),
        next=lead_value("struct(arrival, position)"),
    )
    return versions.selectExpr(
        "station_id",
        "earlier_versions + 1 AS version_no",
        "place.*",
        "timestamp_seconds(arrival) AS valid_from",
        "timestamp_seconds(next.arrival) AS valid_to",
        "next IS NULL AS is_current",
        "coalesce(next.position, all_sessions) - position AS sessions",
    )


def _inactivity_gaps(sessions: DataFrame) -> DataFrame:
    """Return gaps before each session and from a station's last use to its site's last arrival."""
    between_sessions = with_window_measures(
        sessions, STATION_KEY, ["arrival", "departure"], since=max_before("departure")
    ).selectExpr(*STATION_KEY, "since", "arrival AS until", "true AS resumed")
    last_departures = sessions.groupBy(*STATION_KEY).agg(
        *aliased_exprs(since="max(departure)")
    )
    last_arrivals = sessions.groupBy("site").agg(
        *aliased_exprs(until="max(arrival)", resumed="false")
    )
    return between_sessions.unionByName(
        join_lookup(last_departures, last_arrivals, ["site"], "station_id")
    )
