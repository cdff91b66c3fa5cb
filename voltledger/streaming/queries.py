"""Queries that run a stream over all data currently available in a folder of input tables.

Each stores its tables and checkpoint in ``out`` (by default a new scratch folder) and returns its
result table. Calling it again with the same ``out`` processes only newly added files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voltledger.plans.ingestion import SESSION_TABLE
from voltledger.sources.scratch import new_scratch_path
from voltledger.sources.tables import RAW_FILES, RAW_LINES, SESSIONS, InputTable
from voltledger.sources.versions import VersionedTableSet
from voltledger.streaming import marts, raw_lines, visits

# Limits the batch size when processing a backlog, so an interruption loses little work.
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def stream_ingest(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Ingest sessions incrementally, recording the source line of each."""
    return _process_available_data(
        spark, folder, out, RAW_LINES, raw_lines.ingest
    ).read(SESSION_TABLE)


def stream_quarantine_rate(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Compute the quarantine rate per site and landing day, with an alert on high rates."""

    def start_query(lines: DataFrame, target: VersionedTableSet) -> StreamingQuery:
        return raw_lines.quarantine_rate(
            lines, lambda: RAW_FILES.read(spark, folder), target
        )

    target = _process_available_data(spark, folder, out, RAW_LINES, start_query)
    raw_lines.backfill_late_file_counts(RAW_FILES.read(spark, folder), target)
    return target.read(raw_lines.QUARANTINE_RATE)


def stream_site_load(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Update each site's 15-minute load curve from newly arrived completed sessions."""
    return _process_available_data(spark, folder, out, SESSIONS, marts.site_load).read(
        marts.SITE_LOAD
    )


def stream_daily_site(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Update the daily site metrics, including exact driver counts, from new sessions."""
    daily_metrics = _process_available_data(
        spark, folder, out, SESSIONS, marts.daily_site
    ).read(marts.DAILY_SITE)
    return daily_metrics.drop(*marts.RUNNING_TOTALS)


def stream_station_state(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Update the latest known state and running totals of every station."""
    return _process_available_data(
        spark, folder, out, SESSIONS, marts.station_state
    ).read(marts.STATION_STATE)


def stream_driver_visits(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Merge drivers' quick reconnections into visits, so failed attempts don't count as demand."""
    return _process_available_data(
        spark, folder, out, SESSIONS, visits.driver_visits
    ).read(visits.VISITS)


def _process_available_data(
    spark: SparkSession,
    folder: str,
    out: str | None,
    source: InputTable,
    start_query: Callable[[DataFrame, VersionedTableSet], StreamingQuery],
) -> VersionedTableSet:
    target = VersionedTableSet(spark, out or new_scratch_path(spark, "stream"))
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    start_query(
        source.stream(spark, folder, maxBytesPerTrigger=batch_bytes), target
    ).awaitTermination()
    return target
