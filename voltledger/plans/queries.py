"""Entry points that run each job end to end on a folder of input tables.

Each job writes to ``out``, which defaults to a new scratch folder, and returns its result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltledger.concurrency import run_concurrently
from voltledger.errors import JobFailed
from voltledger.functions.clock import local_date
from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import round_half_up
from voltledger.ingest.pages import FILE_KEY, assemble_downloads
from voltledger.ingest.validation import (
    classify_lines,
    quarantine_table,
    rejected_lines,
)
from voltledger.marts.catalog import DAILY, LOAD, UTILIZATION, Marts, Model, StoredMarts
from voltledger.plans import build, history, ingestion, landing, publish, report
from voltledger.plans.incremental import BatchResult, IncrementalTables
from voltledger.plans.ingestion import RawInput
from voltledger.plans.refresh import refresh
from voltledger.plans.restatement import RestatedSessions
from voltledger.plans.warehouse import Warehouse
from voltledger.reporting.headline import compute_headline_metrics
from voltledger.sources.scratch import materialize, new_scratch_path
from voltledger.sources.tables import (
    API_REQUESTS,
    DOWNLOADS,
    RAW_LINES,
    SESSIONS,
    read_download_pages,
    read_raw_lines,
)
from voltledger.sources.versions import Layout, Version

log = logging.getLogger(__name__)


def land_downloads(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    site: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Land completed downloads as raw files and return the lines written."""
    downloads = landing.select_downloads(
        DOWNLOADS.read(spark, folder), site, start, end
    )
    return (
        _create_warehouse(spark, out)
        .land(downloads, read_download_pages(spark, folder))
        .lines
    )


def ingest_sessions(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Rebuild sessions, quarantine and counters from the raw lines, and return the sessions."""
    ingest_version = ingestion.ingest(
        RawInput.from_tables(spark, folder), _create_warehouse(spark, out).sessions
    )
    return ingestion.read_loaded_sessions(ingest_version)


def ingest_quarantine(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write only the quarantine table and return each rejected line with its source and reasons."""
    rejected = materialize(
        rejected_lines(classify_lines(read_raw_lines(spark, folder))), "rejected"
    )
    draft = _create_warehouse(spark, out).tables(ingestion.QUARANTINE).replacement()
    draft.write(ingestion.QUARANTINE, quarantine_table(rejected))
    draft.commit()
    return rejected


def build_marts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and validate marts from the stored sessions, and return one summary row per model."""
    mart_version = build.build_marts(
        SESSIONS.read(spark, folder), _create_warehouse(spark, out).marts
    )
    return build.describe_build(mart_version)


def headline_report(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    label: str = "stored sessions",
) -> DataFrame:
    """Build the marts and return their headline metrics. Write the report only if checks pass."""
    warehouse = _create_warehouse(spark, out)
    mart_version = build.build_marts(SESSIONS.read(spark, folder), warehouse.marts)
    if _try_run_job(lambda: warehouse.report(label)):
        return warehouse.reports.read(report.HEADLINE)
    return compute_headline_metrics(StoredMarts(mart_version))


def publish_marts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish the marts and return row and session counts per table and site.

    Returns an empty DataFrame if a data quality check fails.
    """
    if published_version := _publish(spark, folder, out):
        return publish.summarize_published_tables(published_version)
    return spark.createDataFrame([], publish.CONTENTS_SCHEMA)


def full_rebuild(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the full pipeline from raw lines to the report, and return one summary row per site."""
    warehouse = _create_warehouse(spark, out, RawInput.from_tables(spark, folder))
    is_reported = _try_run_job(warehouse.rebuild)
    ingest_version = warehouse.sessions.latest()
    if ingest_version.notes["loaded"]:
        marts = StoredMarts(warehouse.marts.latest())
    else:
        marts = Marts.of(ingestion.read_loaded_sessions(ingest_version))
    site_stats = ingest_version.read(ingestion.SITE_COUNTS)
    for df, agg_exprs in (
        (marts[UTILIZATION], aliased_exprs(stations="count(*)")),
        (marts[DAILY], aliased_exprs(active_days="count(*)")),
        (marts.facts, aliased_exprs(energy_kwh="sum(kwh_delivered)")),
        (marts[LOAD], aliased_exprs(peak_kw="max(power_kw)")),
    ):
        site_stats = site_stats.join(df.groupBy("site").agg(*agg_exprs), "site", "left")
    summary = site_stats.fillna(0, ["stations", "active_days", "energy_kwh"])
    return summary.selectExpr("*", f"{is_reported} AS reported")


def daily_refresh(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run the scheduled refresh and return daily site totals with newly fetched session counts."""
    warehouse = _create_warehouse(spark, out, RawInput.from_tables(spark, folder))
    downloads = DOWNLOADS.read(spark, folder)
    attempts = read_download_pages(spark, folder)
    is_reported = _try_run_job(
        lambda: refresh(warehouse, downloads, attempts, "daily", retry_seconds=0)
    )
    landed_files = warehouse.downloads.read(landing.DOWNLOAD_OUTCOMES).filter(
        "outcome = 'landed'"
    )
    daily_file_totals = (
        warehouse.sessions.read(ingestion.SESSION_TABLE)
        .groupBy(
            *FILE_KEY,
            *aliased_exprs(local_date=local_date("connection_time", "timezone")),
        )
        .agg(*aliased_exprs(sessions="count(*)", energy_kwh="sum(kwh_delivered)"))
    )
    return (
        daily_file_totals.join(landed_files, list(FILE_KEY), "left")
        .groupBy(*DAILY.key)
        .agg(
            *aliased_exprs(
                sessions="sum(sessions)",
                fetched_sessions="sum(if(download_id IS NULL, 0, sessions))",
                energy_kwh=round_half_up("sum(energy_kwh)", 3),
                reported=str(is_reported),
            )
        )
    )


def replicate_history(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    sites: int = 2,
    years: int = 3,
) -> DataFrame:
    """Replicate the session facts across sites and years, and return the written table."""
    synthetic_history = history.replicate_sessions(
        SESSIONS.read(spark, folder), sites, years
    )
    version = synthetic_history.write(
        _create_warehouse(spark, out).tables(history.HISTORY), Layout()
    )
    return version.read(history.HISTORY)


def fetch_history_page(
    spark: SparkSession, folder: str, sites: int = 2, years: int = 3, page_no: int = 5
) -> DataFrame:
    """Return a page of the last synthetic site's recent year, verified by offset and cursor."""
    synthetic_history = history.replicate_sessions(
        SESSIONS.read(spark, folder), sites, years
    )
    return synthetic_history.recent_year(site_no=sites).verified_page(page_no)


def merge_new_sessions(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Merge the raw lines into the stored sessions, and return every row with its outcome."""
    return _apply_raw_lines(spark, folder, out).session_outcomes()


def upsert_daily_site(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Upsert and return the daily mart rows affected by the raw lines."""
    return _apply_raw_lines(spark, folder, out, DAILY).touched[DAILY]


def upsert_site_load(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Upsert and return the load mart intervals affected by the raw lines."""
    return _apply_raw_lines(spark, folder, out, LOAD).touched[LOAD]


def restate_sessions(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Restate the sessions from the raw lines using the downloaded files and return the changes."""
    tables = RestatedSessions(_create_warehouse(spark, out).tables("restated"))
    downloads = DOWNLOADS.read(spark, folder)
    attempts = read_download_pages(spark, folder)
    _, assembled = run_concurrently(
        spark,
        lambda: tables.start(read_raw_lines(spark, folder)),
        lambda: assemble_downloads(downloads, attempts),
    )
    return tables.apply(
        RawInput(assembled.files, assembled.lines.select(*RAW_LINES.columns))
    )


def _publish(spark: SparkSession, folder: str, out: str | None) -> Version | None:
    sessions = SESSIONS.read(spark, folder)
    target = _create_warehouse(spark, out).published
    marts = publish.PartitionedMarts(sessions)
    is_published = _try_run_job(lambda: publish.publish(sessions, marts, target))
    return target.latest() if is_published else None


def _create_warehouse(
    spark: SparkSession, out: str | None, archive: RawInput | None = None
) -> Warehouse:
    return Warehouse(
        spark, out or new_scratch_path(spark, "warehouse"), archive=archive
    )


def _try_run_job(job: Callable[[], object]) -> bool:
    try:
        job()
    except JobFailed as exc:
        log.warning("%s", exc)
        return False
    return True


def _apply_raw_lines(
    spark: SparkSession, folder: str, out: str | None, *models: Model
) -> BatchResult:
    tables = IncrementalTables(_create_warehouse(spark, out).tables("incremental"))
    tables.start(SESSIONS.read(spark, folder), models)
    return tables.apply(read_raw_lines(spark, folder))
