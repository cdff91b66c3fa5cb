"""Visits: a driver's sessions at one site, merged across short gaps (e.g. after a failed attempt)."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltledger.functions.clock import DAY_SECONDS, utc_date
from voltledger.functions.columns import aliased_exprs
from voltledger.operators.intervals import collect_overlapping_days
from voltledger.operators.joins import join_lookup
from voltledger.operators.ordered import OrderedGroups, max_before, sum_before
from voltledger.sources.scratch import materialize
from voltledger.sources.versions import DraftVersion, Layout, VersionedTableSet
from voltledger.streaming.sink import start_versioned_sink

VISITS = "visits"
VISITOR_KEY = ("site", "user_id")
VISIT_KEY = (*VISITOR_KEY, "visit_start")
MAX_GAP_SECONDS = 900

_SUM_COLUMNS = ("sessions", "empty_sessions", "energy_kwh")
_SINCE = "unix_seconds(visit_start)"
_UNTIL = "unix_seconds(visit_end)"
# Visits are partitioned by start date. The few very long ones, which a batch's lookback window
# could miss, go in a dedicated partition.
_LONG_VISIT_SECONDS = 4 * DAY_SECONDS
_LONG_VISIT_PARTITION = -(10**9)
_LAYOUT = Layout(
    VISIT_KEY,
    partition=f"if({_UNTIL} - {_SINCE} > {_LONG_VISIT_SECONDS}, {_LONG_VISIT_PARTITION}, "
    f"unix_date({utc_date('visit_start')}))",
)


def sessions_to_visits(sessions: DataFrame) -> DataFrame:
    """Convert each session with a user ID into a single-session visit."""
    return sessions.filter("user_id IS NOT NULL").select(
        *VISITOR_KEY,
        *aliased_exprs(
            visit_start="connection_time",
            visit_end="disconnect_time",
            sessions="1L",
            empty_sessions="if(kwh_delivered = 0, 1L, 0L)",
            energy_kwh="kwh_delivered",
        ),
    )


def merge_visits(
    visits: DataFrame, max_break_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Merge visits that overlap or are at most ``max_break_seconds`` apart.

    Avoids Spark's session window, which would sort all of a fleet's sessions in one task.
    """
    intervals = visits.selectExpr(
        "*", "unix_micros(visit_start) AS since", "unix_micros(visit_end) AS until"
    )
    visitor_groups = OrderedGroups.sample(intervals, VISITOR_KEY, ["since", "until"])
    flagged_intervals = visitor_groups.scan(
        visitor_groups.chunked(intervals), reach=max_before("until")
    ).selectExpr(
        "*", f"if(since - reach <= {max_break_seconds * 10**6}L, 0, 1) AS opens"
    )
    # Break ties between identical intervals so the one that starts the visit still sorts first.
    groups_with_tiebreak = dataclasses.replace(
        visitor_groups, order=[*visitor_groups.order, "-opens"]
    )
    return (
        groups_with_tiebreak.scan(flagged_intervals, opened=sum_before("opens"))
        .groupBy(*VISITOR_KEY, *aliased_exprs(visit_no="opened + opens"))
        .agg(
            *aliased_exprs(
                visit_start="min(visit_start)",
                visit_end="max(visit_end)",
                **{name: f"sum({name})" for name in _SUM_COLUMNS},
            )
        )
        .drop("visit_no")
    )


def driver_visits(
    sessions: DataFrame,
    target: VersionedTableSet,
    max_break_seconds: int = MAX_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the visits table. A late session may merge existing visits, replacing their rows."""

    def apply_batch(batch: DataFrame, draft: DraftVersion) -> None:
        existing_visits = None
        if VISITS in draft.tables:
            existing_visits = _read_overlapping_visits(draft, batch, max_break_seconds)
            batch = batch.unionByName(existing_visits)
        merged_visits = merge_visits(batch, max_break_seconds)
        draft.upsert(
            VISITS, merged_visits, VISIT_KEY, removed=existing_visits, layout=_LAYOUT
        )

    return start_versioned_sink(
        sessions_to_visits(sessions), target, apply_batch, every=every
    )


def _read_overlapping_visits(
    draft: DraftVersion, new_visits: DataFrame, max_break_seconds: int
) -> DataFrame:
    """Read stored visits that overlap the padded time range of the same driver's new sessions."""
    start_expr = f"{_SINCE} - {max_break_seconds + 1}"
    end_expr = f"{_UNTIL} + {max_break_seconds + 1}"
    days = collect_overlapping_days(
        new_visits, f"{start_expr} - {_LONG_VISIT_SECONDS}", end_expr
    )
    time_ranges = new_visits.groupBy(*VISITOR_KEY).agg(
        *aliased_exprs(since=f"min({start_expr})", until=f"max({end_expr})")
    )
    candidates = join_lookup(
        draft.read(VISITS, {*days, _LONG_VISIT_PARTITION}),
        time_ranges,
        VISITOR_KEY,
        "visit_start",
        lanes=2,
    )
    overlapping = candidates.filter(f"{_UNTIL} >= since AND {_SINCE} <= until")
    return materialize(overlapping.select(*new_visits.columns), "visits")
