"""Dashboard queries for all sites and all requests in a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltledger.marts.catalog import Marts
from voltledger.serving import session_log
from voltledger.sources.tables import API_REQUESTS

SUMMARY_START = date(2024, 3, 1)
SUMMARY_END = date(2024, 3, 31)
PROFILE_START = date(2023, 10, 23)
PROFILE_END = date(2024, 3, 15)


def session_log_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate each site's full session log, newest first, with next-page cursors."""
    return session_log.paginate_sessions(Marts.from_tables(spark, folder).facts)


def request_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each session's energy request as met, short or absent, with any kWh shortfall."""
    return session_log.compute_request_shortfall(Marts.from_tables(spark, folder).facts)
