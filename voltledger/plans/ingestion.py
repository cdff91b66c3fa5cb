"""Rebuild the session table, quarantine table and ingestion counters from all raw lines."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voltledger.concurrency import run_concurrently
from voltledger.errors import JobFailed
from voltledger.functions.clock import utc_date
from voltledger.functions.columns import aliased_exprs
from voltledger.ingest.pages import FILE_KEY
from voltledger.ingest.records import IS_FINISHED_FILE
from voltledger.ingest.validation import (
    classify_lines,
    deduplicate_sessions,
    quarantine_table,
    rejected_lines,
)
from voltledger.operators.joins import join_lookup
from voltledger.settings import Limits
from voltledger.sources.raw_folder import RawFolder
from voltledger.sources.scratch import materialize, temporary_scratch
from voltledger.sources.tables import SESSIONS, read_raw_lines, read_raw_listing
from voltledger.sources.versions import Layout, VersionedTableSet, Version

SESSION_TABLE = "sessions"
QUARANTINE = "quarantine"
SITE_COUNTS = "site_counts"
STATS_FILE = "ingest_stats.json"
LINE_COUNTERS = ("lines_read", "loaded", "duplicates", "quarantined")

SITE_TIME_LAYOUT = Layout(
    ["site", "connection_time"], across_files=True, folder_column="site"
)
# Layout for incrementally updated session tables.
DAILY_LAYOUT = Layout.by_day(utc_date("connection_time"), "site", "connection_time")


@dataclass(frozen=True)
class RawInput:
    """Raw ``lines`` and the listing of their source ``files``, including empty files."""

    files: DataFrame
    lines: DataFrame

    @staticmethod
    def from_folder(raw_folder: RawFolder) -> RawInput:
        return RawInput(raw_folder.files(), raw_folder.lines())

    @staticmethod
    def from_tables(spark: SparkSession, folder: str) -> RawInput:
        return RawInput(read_raw_listing(spark, folder), read_raw_lines(spark, folder))

    def overlaid_by(self, updates: RawInput) -> RawInput:
        """Merge in ``updates``, fully replacing any file with the same site and name."""
        files = self.files.join(updates.files, list(FILE_KEY), "left_anti")
        lines = join_lookup(
            self.lines, updates.files, FILE_KEY, "line_no", "left_anti", lanes=4
        )
        return RawInput(
            files.unionByName(updates.files), lines.unionByName(updates.lines)
        )


def ingest(
    raw: RawInput, target: VersionedTableSet, limits: Limits = Limits()
) -> Version:
    """Overwrite the session table, dropping sites that are no longer in the raw files.

    Sessions retain their source file name and line number. The version also contains the quarantine
    table and a table of per-site counters. Totals are written as JSON and to the version's notes.
    """
    spark = raw.lines.sparkSession
    draft = target.replacement()
    with temporary_scratch(spark):
        classified = materialize(classify_lines(raw.lines, limits), "lines")
        _, _, file_count = run_concurrently(
            spark,
            lambda: draft.write(
                SESSION_TABLE, deduplicate_sessions(classified), SITE_TIME_LAYOUT
            ),
            lambda: draft.write(
                QUARANTINE, quarantine_table(rejected_lines(classified))
            ),
            lambda: raw.files.filter(IS_FINISHED_FILE).count(),
        )
        draft.write(
            SITE_COUNTS, _count_lines_by_site(classified, draft.read(SESSION_TABLE))
        )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in LINE_COUNTERS}
    stats = {
        "files": file_count,
        **draft.read(SITE_COUNTS).agg(*aliased_exprs(**sum_exprs)).first().asDict(),
    }
    draft.write_text(STATS_FILE, json.dumps(stats, indent=2))
    return draft.commit(**stats)


def read_loaded_sessions(version: Version) -> DataFrame:
    """Read a version's session table, selecting the 19 columns of its declared schema."""
    return version.read(SESSION_TABLE).select(*SESSIONS.columns)


def require_sessions(version: Version) -> None:
    if not version.notes["loaded"]:
        raise JobFailed(
            f"no session loaded from {version.notes['lines_read']} raw line(s)"
        )


def _count_lines_by_site(classified: DataFrame, sessions: DataFrame) -> DataFrame:
    line_counts = classified.groupBy("site").agg(
        *aliased_exprs(lines_read="count(*)", quarantined="count(reason)")
    )
    loaded_counts = sessions.groupBy("site").agg(*aliased_exprs(kept="count(*)"))
    return line_counts.join(loaded_counts, "site", "left").selectExpr(
        "site",
        "lines_read",
        "coalesce(kept, 0) AS loaded",
        "lines_read - quarantined - coalesce(kept, 0) AS duplicates",
        "quarantined",
    )
