"""Unrounded chart datasets computed from the session table in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.marts.catalog import UTILIZATION, Marts
from voltledger.reporting import charts


def pooled_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return average network-wide power by local time of day, for weekdays and weekends."""
    return charts.pooled_load_profile(Marts.from_tables(spark, folder).local_load())


def station_time_use(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all stations in the network by occupancy, split into charging and idle shares."""
    return charts.station_time_use(Marts.from_tables(spark, folder)[UTILIZATION])


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of drivers' energy requests met in each stay duration bucket."""
    return charts.request_outcomes(Marts.from_tables(spark, folder).facts)
