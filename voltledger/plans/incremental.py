"""Update sessions and marts incrementally, without a full rebuild.

The session table and its marts share one table set and are committed atomically. A batch only
inserts sessions with new IDs, so it is idempotent and safe to retry after an interruption. Affected
mart rows are recomputed from the surrounding sessions. All three tables are partitioned by day, so
a batch reads and rewrites only the partitions near its own sessions, however far apart those are.
Other partitions are scanned only for IDs and arrival times, since an existing ID can reappear with
any date.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltledger.concurrency import run_concurrently
from voltledger.errors import JobFailed
from voltledger.functions.clock import DAY_SECONDS, utc_date
from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import floor_div
from voltledger.ingest.validation import (
    classify_lines,
    deduplicate_sessions,
    quarantine_table,
    rejected_lines,
)
from voltledger.marts.catalog import DAILY, LOAD, Marts, Model
from voltledger.marts.daily import (
    DAY_KEY,
    compute_daily_metrics,
    aggregate_daily_totals,
)
from voltledger.marts.facts import with_fact_columns
from voltledger.marts.load import (
    CONTRIBUTES_LOAD,
    IS_ENERGY_CONSERVED,
    LOAD_COLUMNS,
    get_charging_spans,
    reconcile_energy,
    build_load_curve,
    with_local_start,
)
from voltledger.marts.sites import site_zones
from voltledger.operators.intervals import (
    overlapping_buckets_expr,
    collect_overlapping_days,
)
from voltledger.operators.joins import join_lookup
from voltledger.operators.sizing import fits_broadcast
from voltledger.plans.ingestion import (
    DAILY_LAYOUT,
    QUARANTINE,
    SESSION_TABLE,
    read_loaded_sessions,
)
from voltledger.settings import Limits, Thresholds
from voltledger.sources.scratch import materialize
from voltledger.sources.tables import SESSIONS
from voltledger.sources.versions import DraftVersion, Layout, VersionedTableSet, Version

SITE_ZONES = "site_zones"
# Recorded only when marts are maintained. Bounds the lookback window for overlapping sessions.
MAX_STAY_KEY = "longest_stay_seconds"

_LAYOUTS = {
    DAILY: Layout.by_day("local_date", "site"),
    LOAD: Layout.by_day(utc_date("interval_start_utc"), *LOAD.key),
}
_ARRIVAL = "unix_seconds(connection_time)"
_DEPARTURE = "unix_seconds(disconnect_time)"
_MAX_STAY_EXPR = f"max({_DEPARTURE} - {_ARRIVAL})"


@dataclass(frozen=True)
class BatchResult:
    """The result of a batch. ``touched`` has each maintained mart's recomputed rows, unrounded."""

    version: Version
    batch: DataFrame
    touched: dict[Model, DataFrame]

    def session_outcomes(self) -> DataFrame:
        """Return the merged sessions, each labeled ``untouched``, ``seen_again`` or ``inserted``.

        Only partitions containing a session matched by the batch are joined to it. For all other
        rows, the outcome is inferred from the folder they are stored in.
        """
        existing = self.batch.filter("NOT is_new")
        matched = materialize(existing.select("session_id", "stored_day"), "seen")
        matched_days = {
            day for (day,) in matched.select("stored_day").distinct().collect()
        }
        unmatched_days = (
            set(self.version.tables[SESSION_TABLE].folders.values()) - matched_days
        )
        joined = self.version.read_kept(SESSION_TABLE, matched_days).join(
            matched, "session_id", "left"
        )
        outcome_dfs = [
            df.select(*SESSIONS.columns, *aliased_exprs(outcome=outcome_expr))
            for df, outcome_expr in (
                (self.version.read_kept(SESSION_TABLE, unmatched_days), "'untouched'"),
                (joined, "if(stored_day IS NULL, 'untouched', 'seen_again')"),
                (self.version.read_added(SESSION_TABLE), "'inserted'"),
            )
        ]
        return functools.reduce(DataFrame.unionByName, outcome_dfs)


@dataclass(frozen=True)
class IncrementalTables:
    """An incremental session table, with optional daily and load marts selected in ``start``."""

    target: VersionedTableSet
    limits: Limits = Limits()
    thresholds: Thresholds = Thresholds()

    def start(
        self, sessions: DataFrame, models: Sequence[Model] = (DAILY, LOAD)
    ) -> Version:
        """Initialize the table set with a copy of ``sessions`` and the selected marts."""
        draft = self.target.replacement()
        marts = Marts.of(sessions, self.thresholds)
        stay_stats = sessions.agg(*aliased_exprs(longest_stay=_MAX_STAY_EXPR))
        if LOAD in models:
            # One scan yields the longest stay and the time zones for the zone table and load curve.
            stats_by_zone = sessions.groupBy("site", "timezone").agg(
                *aliased_exprs(longest_stay=_MAX_STAY_EXPR)
            )
            stay_stats = materialize(stats_by_zone, "stays")
            draft.write(SITE_ZONES, site_zones(stay_stats))
            marts.zones = draft.read(SITE_ZONES)
        tables = [(SESSION_TABLE, sessions.select(*SESSIONS.columns), DAILY_LAYOUT)]
        tables += [
            (model.name, marts.stored(model), _LAYOUTS[model]) for model in models
        ]
        run_concurrently(
            draft.root.spark,
            *[functools.partial(draft.write, *table) for table in tables],
        )
        if models:
            draft.notes[MAX_STAY_KEY] = _get_max_stay_seconds(stay_stats)
        return draft.commit()

    def apply(self, lines: DataFrame) -> BatchResult:
        """Merge a batch of raw lines. Existing sessions are never updated."""
        draft = self.target.revision()
        classified = materialize(classify_lines(lines, self.limits), "lines")
        batch = materialize(
            _get_batch_sessions(classified, read_loaded_sessions(draft)), "batch"
        )
        new_sessions = batch.filter("is_new").select(*SESSIONS.columns)

        upserts = {}
        if models := [model for model in _LAYOUTS if model.name in draft.tables]:
            stay_stats = materialize(_aggregate_daily_stays(new_sessions), "stays")
            affected_facts = with_fact_columns(
                _get_affected_sessions(new_sessions, stay_stats, draft), self.thresholds
            )
            draft.notes[MAX_STAY_KEY] = max(
                draft.notes[MAX_STAY_KEY], _get_max_stay_seconds(stay_stats)
            )
            upserts = {
                DAILY: lambda: _upsert_daily(draft, affected_facts),
                LOAD: lambda: _upsert_load(draft, affected_facts, stay_stats),
            }
        _, _, *recomputed = run_concurrently(
            draft.root.spark,
            lambda: draft.append(SESSION_TABLE, new_sessions),
            lambda: _quarantine_new_lines(draft, classified),
            *[upserts[model] for model in models],
        )
        return BatchResult(draft.commit(), batch, dict(zip(models, recomputed)))

    def audit(self) -> None:
        """Reconcile the full load curve against all sessions. Batches check only affected days."""
        version = self.target.latest()
        facts = with_fact_columns(read_loaded_sessions(version))
        _validate_energy_balance(reconcile_energy(facts, version.read(LOAD.name)))


def _get_batch_sessions(classified: DataFrame, stored_sessions: DataFrame) -> DataFrame:
    """Return the batch's deduplicated sessions with ``is_new`` and ``stored_day`` (null if new).

    For small batches, stored IDs are prefiltered with a semi join to avoid shuffling the history.
    If the batch IDs are too large to broadcast, the prefilter would only duplicate the main join.
    """
    existing_ids = stored_sessions.select(
        "session_id", *aliased_exprs(stored_day=DAILY_LAYOUT.partition)
    )
    batch_ids = classified.select("session_id").distinct()
    if fits_broadcast(batch_ids):
        existing_ids = existing_ids.join(batch_ids, "session_id", "left_semi")
    return (
        deduplicate_sessions(classified)
        .join(existing_ids, "session_id", "left")
        .selectExpr(*SESSIONS.columns, "stored_day IS NULL AS is_new", "stored_day")
    )


def _quarantine_new_lines(draft: DraftVersion, classified: DataFrame) -> None:
    rejected = quarantine_table(rejected_lines(classified))
    if QUARANTINE in draft.tables:
        already_quarantined = draft.read(QUARANTINE).join(
            rejected, ["site", "source"], "left_semi"
        )
        rejected = rejected.subtract(already_quarantined)
    draft.append(QUARANTINE, rejected)


def _aggregate_daily_stays(sessions: DataFrame) -> DataFrame:
    """Aggregate session time bounds, in epoch seconds, by site, time zone and UTC arrival day.

    Among spans starting on the same day, the last to end covers every day the others do, so this
    small aggregate identifies all affected days. ``charged_until`` is null if there is no load.
    """
    group_keys = (
        "site",
        "timezone",
        *aliased_exprs(arrival_day=floor_div(_ARRIVAL, DAY_SECONDS)),
    )
    agg_exprs = aliased_exprs(
        first_arrival=f"min({_ARRIVAL})",
        last_departure=f"max({_DEPARTURE})",
        charged_until=f"max(unix_seconds(charging_done_at_utc)) FILTER (WHERE {CONTRIBUTES_LOAD})",
        longest_stay=_MAX_STAY_EXPR,
    )
    return with_fact_columns(sessions).groupBy(*group_keys).agg(*agg_exprs)


def _get_max_stay_seconds(stay_stats: DataFrame) -> int:
    return stay_stats.selectExpr("coalesce(max(longest_stay), 0)").first()[0]


def _get_affected_sessions(
    new_sessions: DataFrame, stay_stats: DataFrame, version: Version
) -> DataFrame:
    """Return the new sessions and any stored ones that may share a local or UTC date with them."""
    # Two timestamps with the same date in different time zones are less than three days apart.
    margin = 3 * DAY_SECONDS
    lookback = max(margin, version.notes[MAX_STAY_KEY] + DAY_SECONDS)
    days = collect_overlapping_days(
        stay_stats, f"first_arrival - {lookback}", f"last_departure + {margin}"
    )
    stored_sessions = version.read(SESSION_TABLE, days).selectExpr(
        "*", "false AS is_new"
    )
    return stored_sessions.unionByName(new_sessions.selectExpr("*", "true AS is_new"))


def _upsert_daily(draft: DraftVersion, facts: DataFrame) -> DataFrame:
    affected_days = facts.filter("is_new").select(*DAY_KEY).distinct()
    totals = aggregate_daily_totals(
        join_lookup(
            facts, affected_days, DAY_KEY, spread_by="connected_at_utc", lanes=4
        ),
        new_sessions="count_if(is_new)",
        outcome="if(bool_and(is_new), 'inserted', 'updated')",
    )
    recomputed = materialize(
        compute_daily_metrics(totals, "outcome", "new_sessions"), "days"
    )
    draft.upsert(
        DAILY.name,
        DAILY.as_stored(recomputed.drop("outcome", "new_sessions")),
        DAILY.key,
    )
    return recomputed


def _upsert_load(
    draft: DraftVersion, facts: DataFrame, stay_stats: DataFrame
) -> DataFrame:
    tz_changed_sites = _update_zones(draft, stay_stats)
    site_days = materialize(_get_affected_load_days(stay_stats), "site-days")
    day_start = aliased_exprs(
        interval_start_utc=f"timestamp_seconds(day * {DAY_SECONDS})"
    )
    partitions = _LAYOUTS[LOAD].partitions_of(site_days.select(*day_start))
    sites = site_days.select("site").distinct()
    affected_facts = join_lookup(
        facts, sites, ["site"], "connected_at_utc", "left_semi"
    )
    curve = build_load_curve(affected_facts, part="is_new").filter("part_sessions > 0")
    recomputed = materialize(
        _with_local_times(curve, draft, "part_sessions", "part_kwh"), "intervals"
    )
    updates = recomputed.select(*LOAD_COLUMNS)
    if tz_changed_sites.isEmpty():
        draft.upsert(
            LOAD.name, LOAD.as_stored(updates), LOAD.key, partitions=partitions
        )
    else:
        # A time zone change requires recomputing all of the site's local timestamps.
        stale_rows = draft.read(LOAD.name).join(tz_changed_sites, "site", "left_semi")
        tz_updates = _with_local_times(
            stale_rows.join(updates, list(LOAD.key), "left_anti"), draft
        )
        draft.upsert(
            LOAD.name, LOAD.as_stored(updates.unionByName(tz_updates)), LOAD.key
        )
    _validate_energy_balance(
        _compute_energy_balance(
            site_days, affected_facts, draft.read(LOAD.name, partitions)
        )
    )
    return recomputed.selectExpr(
        *LOAD.key,
        "if(part_sessions = charging_sessions, 'inserted', 'updated') AS outcome",
        "charging_sessions",
        "part_kwh AS added_kwh",
        "energy_kwh",
        "power_kw",
    )


def _get_affected_load_days(stay_stats: DataFrame) -> DataFrame:
    """Return the distinct site and UTC ``day`` pairs with charging activity."""
    days_expr = overlapping_buckets_expr("first_arrival", "charged_until", DAY_SECONDS)
    charging_stays = stay_stats.filter("charged_until IS NOT NULL")
    return charging_stays.selectExpr("site", f"explode({days_expr}) AS day").distinct()


def _with_local_times(
    curve: DataFrame, draft: DraftVersion, *extra_cols: str
) -> DataFrame:
    """Return the load mart columns and ``extra_cols``, with local times in the draft's zones."""
    return with_local_start(
        join_lookup(curve, draft.read(SITE_ZONES), ["site"], "interval_start_utc"),
        *extra_cols,
    )


def _update_zones(draft: DraftVersion, new_zones: DataFrame) -> DataFrame:
    """Merge the batch's time zones and return the existing sites whose time zone changed."""
    old_zones = draft.read(SITE_ZONES)
    draft.write(
        SITE_ZONES,
        site_zones(old_zones.unionByName(new_zones.select("site", "timezone"))),
    )
    return old_zones.join(draft.read(SITE_ZONES), ["site", "timezone"], "left_anti")


def _split_energy_by_day(facts: DataFrame) -> DataFrame:
    """Prorate each session's energy into ``delivered_kwh`` per UTC ``day`` of charging."""
    first_day = floor_div("span_start", DAY_SECONDS)
    last_day = floor_div("(span_end - 1)", DAY_SECONDS)
    overlap_seconds = f"least(span_end, (day + 1) * {DAY_SECONDS}) - greatest(span_start, day * {DAY_SECONDS})"
    daily_spans = get_charging_spans(facts).selectExpr(
        "*", f"explode(sequence({first_day}, {last_day})) AS day"
    )
    return daily_spans.selectExpr(
        "site",
        "day",
        f"energy_kwh * ({overlap_seconds}) / (span_end - span_start) AS delivered_kwh",
    )


def _compute_energy_balance(
    site_days: DataFrame, facts: DataFrame, load: DataFrame
) -> DataFrame:
    """Sum session energy and stored load curve energy per site, restricted to ``site_days``."""
    day_expr = _LAYOUTS[LOAD].partition
    load_energy = load.selectExpr(
        "site", f"{day_expr} AS day", "energy_kwh AS load_kwh"
    )
    sum_exprs = aliased_exprs(
        delivered_kwh="sum(delivered_kwh)", load_kwh="sum(load_kwh)"
    )
    combined = _split_energy_by_day(facts).unionByName(
        load_energy, allowMissingColumns=True
    )
    daily_totals = (
        combined.groupBy("site", "day").agg(*sum_exprs).join(site_days, ["site", "day"])
    )
    return daily_totals.groupBy("site").agg(*sum_exprs)


def _validate_energy_balance(balance: DataFrame) -> None:
    if mismatch_count := balance.filter(f"NOT {IS_ENERGY_CONSERVED}").count():
        raise JobFailed(
            f"the load curve does not hold the energy of {mismatch_count} site(s)"
        )
