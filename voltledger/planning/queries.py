"""Managed charging queries over the sessions table in an input folder."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.marts.facts import with_fact_columns
from voltledger.planning import flattening, site_cap
from voltledger.sources.tables import SESSIONS


def lowest_site_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest power limit at which each site could have delivered all its energy."""
    return site_cap.compute_lowest_site_cap(SESSIONS.read(spark, folder))


def flattened_charging_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's energy per quarter hour, shifted within its stay to flatten the load."""
    return flattening.build_charging_plan(
        with_fact_columns(SESSIONS.read(spark, folder))
    )


def charging_plan_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reduction in each site's monthly peak demand under the flattened plan."""
    return flattening.compute_plan_savings(flattened_charging_plan(spark, folder))
