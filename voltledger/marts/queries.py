"""Queries that build unrounded marts from the session table in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from voltledger.ingest.records import flatten_sessions
from voltledger.marts import facts, load, quality
from voltledger.marts.catalog import DAILY, LOAD, SITES, STATIONS, UTILIZATION, Marts
from voltledger.sources.scratch import materialize
from voltledger.sources.tables import SESSIONS, read_raw_lines


def staged_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each session with its durations, local time and request fulfilment."""
    return facts.build_staging_view(SESSIONS.read(spark, input_dir))


def session_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each session with its durations, local time, request fulfilment and outcome flags."""
    return facts.session_facts(SESSIONS.read(spark, input_dir))


def daily_site(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate sessions, drivers, energy, durations and service levels per site and local date."""
    return Marts.from_tables(spark, input_dir)[DAILY]


def station_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each station's location, first and last session dates, session count and energy."""
    return Marts.from_tables(spark, input_dir)[STATIONS]


def station_utilization(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the share of time each station is occupied, charging, or occupied but idle."""
    return Marts.from_tables(spark, input_dir)[UTILIZATION]


def site_load_15min(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each site's power per 15-minute interval, preserving total delivered energy."""
    return Marts.from_tables(spark, input_dir)[LOAD]


def site_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each site's time zone, date range, station count and totals."""
    return Marts.from_tables(spark, input_dir)[SITES]


def mart_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the failure count for each of the 26 data quality checks."""
    sessions_df = SESSIONS.read(spark, input_dir)
    return quality.mart_checks(sessions_df, Marts.of(sessions_df))


def unvalidated_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the data quality checks on raw records, skipping validation and deduplication."""
    sessions_df = _load_unvalidated_sessions(spark, input_dir)
    return quality.mart_checks(sessions_df, Marts.of(sessions_df))


def failed_check_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per check failure found in the unvalidated raw records."""
    sessions_df = _load_unvalidated_sessions(spark, input_dir)
    return quality.find_failed_rows(sessions_df, Marts.of(sessions_df))


def energy_conservation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each site's load curve with its delivered energy, and report any excluded energy."""
    facts_df = session_facts(spark, input_dir)
    return load.reconcile_energy(facts_df, load.build_load_curve(facts_df))


def _load_unvalidated_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    parsed_df = flatten_sessions(read_raw_lines(spark, input_dir)).select(
        *SESSIONS.columns
    )
    normalized_df = parsed_df.withColumn(
        "kwh_delivered", expr("nanvl(kwh_delivered, NULL)")
    )
    return materialize(normalized_df, "unvalidated")
