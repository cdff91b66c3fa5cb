"""Parsing, validation and audits over the raw tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.ingest import audits, coverage, pages, preflight, records, validation
from voltledger.settings import Limits
from voltledger.sources.tables import (
    DOWNLOADS,
    RAW_FILES,
    read_download_pages,
    read_raw_lines,
)

PROPOSED_LIMITS = Limits(max_power_kw=22, max_stay_hours=96)


def flatten_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each parseable raw line into a typed session with its latest request."""
    return records.flatten_sessions(read_raw_lines(spark, folder))


def ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count files, total lines, and loaded, duplicate and rejected lines."""
    classified = validation.classify_lines(read_raw_lines(spark, folder))
    return validation.ingest_stats(RAW_FILES.read(spark, folder), classified)


def download_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each download as landed, superseded by a later one, or failed."""
    downloads = DOWNLOADS.read(spark, folder)
    attempts = read_download_pages(spark, folder)
    return pages.assemble_downloads(downloads, attempts).outcomes


def page_sessions_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """List the downloaded sessions that connected within their download's range, oldest first."""
    return pages.sessions_in_range(
        DOWNLOADS.read(spark, folder), read_download_pages(spark, folder)
    )


def quarantine_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected lines per site and rule, and how many were recovered from a valid duplicate."""
    return audits.quarantine_by_rule(read_raw_lines(spark, folder))


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicated sessions and whether their records conflict."""
    return audits.duplicate_conflicts(read_raw_lines(spark, folder))


def download_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the date ranges that no finished download covers, with a filter to backfill them."""
    return coverage.download_gaps(RAW_FILES.read(spark, folder))


def rule_change_impact(
    spark: SparkSession, folder: str, proposed: Limits = PROPOSED_LIMITS
) -> DataFrame:
    """List the sessions that would change if the ``proposed`` limits applied to all history."""
    return audits.rule_change_impact(read_raw_lines(spark, folder), Limits(), proposed)


def request_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """List the revision history of driver requests; ingestion keeps only the latest revision."""
    return audits.request_revisions(read_raw_lines(spark, folder))


def zone_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List each site's time zones to catch unknown ones before they fail the build."""
    return preflight.zone_audit(read_raw_lines(spark, folder))


def misfiled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List lines filed under the wrong site for their station, which can fail quality checks."""
    return preflight.misfiled_lines(read_raw_lines(spark, folder))
