"""Streams over raw lines: continuous ingestion and quarantine rate monitoring."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltledger.concurrency import run_concurrently
from voltledger.functions.clock import utc_date
from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import double
from voltledger.ingest.pages import FILE_KEY
from voltledger.ingest.records import LINE_KEY
from voltledger.ingest.validation import (
    classify_lines,
    deduplicate_sessions,
    quarantine_table,
    rejected_lines,
)
from voltledger.operators.sizing import repartition_if_small
from voltledger.plans.ingestion import DAILY_LAYOUT, QUARANTINE, SESSION_TABLE
from voltledger.settings import Limits
from voltledger.sources.scratch import materialize, temporary_scratch
from voltledger.sources.versions import DraftVersion, Layout, VersionedTableSet
from voltledger.streaming.sink import upsert_totals, start_versioned_sink

QUARANTINE_RATE = "quarantine_rate"
UNLISTED_FILES = "unlisted_files"
ALERT_MIN_LINES = 10
ALERT_RATE = 0.2

_LINE_KEY_STRUCT = f"struct({', '.join(LINE_KEY)})"
_COUNTERS = {
    "lines_read": "count(*)",
    "quarantined": "count(reason)",
    "unparseable": "count(detail)",
}
_LANDING_DAY_KEY = ("site", "landed_date")


def ingest(
    lines: DataFrame,
    target: VersionedTableSet,
    limits: Limits = Limits(),
    every: str | None = None,
) -> StreamingQuery:
    """Ingest raw lines into the session and quarantine tables.

    A duplicate that appears earlier in the raw files replaces the stored record even if it arrives
    later, so the result matches a full ingest.
    """

    def apply_batch(batch: DataFrame, draft: DraftVersion) -> None:
        classified = materialize(
            classify_lines(repartition_if_small(batch, *LINE_KEY), limits), "lines"
        )
        run_concurrently(
            batch.sparkSession,
            lambda: _upsert_sessions(classified, draft),
            lambda: draft.append(
                QUARANTINE, quarantine_table(rejected_lines(classified))
            ),
        )

    return start_versioned_sink(lines, target, apply_batch, every=every)


def quarantine_rate(
    lines: DataFrame,
    read_listing: Callable[[], DataFrame],
    target: VersionedTableSet,
    limits: Limits = Limits(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the quarantine rate per site and landing day, and flag high rates.

    Each batch counts lines per file and joins the counts to a fresh file listing for their landing
    dates. Counts for unlisted files are deferred to a later batch or ``backfill_late_file_counts``.
    """

    def apply_batch(batch: DataFrame, draft: DraftVersion) -> None:
        classified = classify_lines(repartition_if_small(batch, *LINE_KEY), limits)
        file_counts = classified.groupBy(*FILE_KEY).agg(*aliased_exprs(**_COUNTERS))
        if UNLISTED_FILES in draft.tables:
            file_counts = file_counts.unionByName(draft.read(UNLISTED_FILES))
        _update_daily_counts(
            materialize(file_counts, "file-counts"), read_listing(), draft
        )

    return start_versioned_sink(lines, target, apply_batch, every=every)


def backfill_late_file_counts(listing: DataFrame, target: VersionedTableSet) -> None:
    """Backfill counts for files listed after their last line. Call once the stream has ended."""
    draft = target.revision()
    if UNLISTED_FILES not in draft.tables:
        return
    pending_counts = draft.read(UNLISTED_FILES)
    if not pending_counts.join(listing, list(FILE_KEY), "left_semi").isEmpty():
        with temporary_scratch(target.root.spark):
            _update_daily_counts(pending_counts, listing, draft)
        draft.commit()


def _update_daily_counts(
    file_counts: DataFrame, listing: DataFrame, draft: DraftVersion
) -> None:
    daily_counts = (
        file_counts.join(listing, list(FILE_KEY))
        .groupBy("site", *aliased_exprs(landed_date=utc_date("landed_at")))
        .agg(*aliased_exprs(**{name: f"sum({name})" for name in _COUNTERS}))
    )
    layout = Layout.by_day("landed_date", "site")
    upsert_totals(
        draft, QUARANTINE_RATE, daily_counts, _LANDING_DAY_KEY, layout, _with_alert
    )
    draft.write(UNLISTED_FILES, file_counts.join(listing, list(FILE_KEY), "left_anti"))


def _with_alert(days: DataFrame) -> DataFrame:
    rate = "quarantined / lines_read"
    alert = f"lines_read >= {ALERT_MIN_LINES} AND {rate} > {double(ALERT_RATE)}"
    return days.select("*", *aliased_exprs(quarantine_rate=rate, alert=alert))


def _upsert_sessions(classified: DataFrame, draft: DraftVersion) -> None:
    """Upsert each session's first record in the batch, keeping the earliest source line.

    New sessions are appended. A day partition is rewritten only if one of its records is replaced.
    """
    deduplicated = deduplicate_sessions(classified)
    if SESSION_TABLE not in draft.tables:
        draft.write(SESSION_TABLE, deduplicated, DAILY_LAYOUT)
        return
    existing_sessions = (
        draft.read(SESSION_TABLE)
        .join(classified.select("session_id").distinct(), "session_id", "left_semi")
        .selectExpr(
            "session_id",
            f"{_LINE_KEY_STRUCT} AS stored_line",
            f"{DAILY_LAYOUT.partition} AS stored_day",
        )
    )
    joined = deduplicated.join(existing_sessions, "session_id", "left")
    upserts = materialize(
        joined.filter(f"stored_line IS NULL OR {_LINE_KEY_STRUCT} < stored_line"),
        "copies",
    )
    affected_days = {
        day for (day,) in upserts.select("stored_day").dropna().distinct().collect()
    }
    unchanged_rows = draft.read(SESSION_TABLE, affected_days).join(
        upserts, "session_id", "left_anti"
    )
    draft.swap(
        SESSION_TABLE,
        affected_days,
        unchanged_rows.unionByName(upserts.select(*deduplicated.columns)),
    )
