"""Incrementally merge new and re-fetched raw files into a session table.

A file fully replaces any file with the same key, so it can insert, update and delete sessions.
Valid duplicates dropped by deduplication are stored separately, so that the next one can be
promoted when the current record is deleted. Only the new files are parsed, and only the daily
partitions that gain or lose a record are rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltledger.concurrency import run_concurrently
from voltledger.ingest.pages import FILE_KEY
from voltledger.ingest.records import LINE_KEY
from voltledger.ingest.validation import (
    SOURCED_SESSION_COLUMNS,
    classify_lines,
    quarantine_table,
    rejected_lines,
)
from voltledger.operators.joins import join_lookup
from voltledger.operators.picking import first_per_key
from voltledger.plans.ingestion import DAILY_LAYOUT, QUARANTINE, SESSION_TABLE, RawInput
from voltledger.settings import Limits
from voltledger.sources.scratch import materialize
from voltledger.sources.tables import SESSIONS
from voltledger.sources.versions import DraftVersion, Layout, VersionedTableSet, Version

DUPLICATES_TABLE = "spare_copies"

_FILE_BUCKET_LAYOUT = Layout.by_bucket(*FILE_KEY)


@dataclass(frozen=True)
class RestatedSessions:
    """A session table and quarantine that always match a full ingest of the current files."""

    target: VersionedTableSet
    limits: Limits = Limits()

    def start(self, lines: DataFrame) -> Version:
        """Run the initial load from raw lines."""
        draft = self.target.replacement()
        valid, rejected = self._parse(lines)
        sessions, duplicates = _deduplicate(valid)
        run_concurrently(
            draft.root.spark,
            lambda: draft.write(SESSION_TABLE, sessions, DAILY_LAYOUT),
            lambda: draft.write(DUPLICATES_TABLE, duplicates, DAILY_LAYOUT),
            lambda: draft.write(QUARANTINE, rejected, _FILE_BUCKET_LAYOUT),
        )
        return draft.commit()

    def apply(self, incoming: RawInput) -> DataFrame:
        """Merge the incoming files and return the inserted, updated and deleted sessions.

        Each row has the session's new values (old values for a delete), plus ``outcome``,
        ``previous_site`` and ``previous_kwh``. Reapplying the same files is idempotent.
        """
        draft = self.target.revision()
        files = materialize(incoming.files, "files")
        valid, rejected = self._parse(incoming.lines)
        existing = draft.read(SESSION_TABLE).selectExpr("*", "true AS is_kept")
        existing = existing.unionByName(
            draft.read(DUPLICATES_TABLE).selectExpr("*", "false AS is_kept")
        )
        superseded = _join_on_file_key(existing, files, "left_semi")
        ids = (
            superseded.select("session_id").union(valid.select("session_id")).distinct()
        )
        affected = join_lookup(
            existing, ids, ["session_id"], "file_name, line_no", "left_semi", lanes=2
        )
        affected = materialize(affected, "copies")
        old_sessions, old_duplicates = (
            affected.filter(f"is_kept = {flag}") for flag in (True, False)
        )
        old_sessions, old_duplicates = old_sessions.drop(
            "is_kept"
        ), old_duplicates.drop("is_kept")
        remaining = _join_on_file_key(affected.drop("is_kept"), files, "left_anti")
        sessions, duplicates = _deduplicate(valid.unionByName(remaining))
        run_concurrently(
            draft.root.spark,
            lambda: draft.upsert(
                SESSION_TABLE, sessions, LINE_KEY, removed=old_sessions
            ),
            lambda: draft.upsert(
                DUPLICATES_TABLE, duplicates, LINE_KEY, removed=old_duplicates
            ),
            lambda: _replace_quarantined_lines(draft, files, rejected),
        )
        draft.commit()
        return _diff_sessions(old_sessions, sessions)

    def _parse(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        classified = materialize(classify_lines(lines, self.limits), "lines")
        rejected = quarantine_table(rejected_lines(classified)).selectExpr(
            "*", r"regexp_replace(source, r':\d+\z', '') AS file_name"
        )
        return (
            classified.filter("reason IS NULL").select(*SOURCED_SESSION_COLUMNS),
            rejected,
        )


def _deduplicate(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first record of each session and the remaining duplicates."""
    deduplicated = materialize(first_per_key(records, ["session_id"], LINE_KEY), "kept")
    return deduplicated, records.join(deduplicated, list(LINE_KEY), "left_anti").select(
        *deduplicated.columns
    )


def _join_on_file_key(
    df: DataFrame, files: DataFrame, how: str, line_col: str = "line_no"
) -> DataFrame:
    return join_lookup(df, files, FILE_KEY, line_col, how, lanes=4)


def _replace_quarantined_lines(
    draft: DraftVersion, files: DataFrame, rejected: DataFrame
) -> None:
    buckets = _FILE_BUCKET_LAYOUT.partitions_of(files)
    unchanged = _join_on_file_key(
        draft.read(QUARANTINE, buckets), files, "left_anti", "source"
    )
    draft.swap(QUARANTINE, buckets, rejected.unionByName(unchanged))


def _diff_sessions(before: DataFrame, after: DataFrame) -> DataFrame:
    struct_expr = f"struct({', '.join(SESSIONS.columns)})"
    joined = before.selectExpr("session_id", f"{struct_expr} AS old").join(
        after.selectExpr("session_id", f"{struct_expr} AS new"), "session_id", "full"
    )
    return joined.filter("old IS DISTINCT FROM new").selectExpr(
        "inline(array(coalesce(new, old)))",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' "
        "ELSE 'updated' END AS outcome",
        "old.site AS previous_site",
        "old.kwh_delivered AS previous_kwh",
    )
