"""The site directory, with per-site time zones and date ranges."""

from pyspark.sql import DataFrame

from voltledger.functions.columns import aliased_exprs
from voltledger.marts.usage import aggregate_usage


def site_zones(sessions_df: DataFrame) -> DataFrame:
    """Return each site's ``timezone``, taking the lexicographic minimum if its sessions conflict."""
    # min() on strings requires a sort-based aggregation, so deduplicate its input first.
    site_timezones_df = sessions_df.select("site", "timezone").distinct()
    return site_timezones_df.groupBy("site").agg(
        *aliased_exprs(timezone="min(timezone)")
    )


def get_site_date_ranges(facts: DataFrame) -> DataFrame:
    """Return each site's ``timezone`` and the ``first_date`` and ``last_date`` of its sessions."""
    date_ranges_df = facts.groupBy("site", "timezone").agg(
        *aliased_exprs(first_date="min(local_date)", last_date="max(local_date)")
    )
    return date_ranges_df.groupBy("site").agg(
        *aliased_exprs(
            timezone="min(timezone)",
            first_date="min(first_date)",
            last_date="max(last_date)",
        )
    )


def site_directory(facts: DataFrame) -> DataFrame:
    """Return each site's time zone, date range, session and station counts, and energy.

    ``facts`` can be session facts or pre-aggregated usage.
    """
    station_usage_df = aggregate_usage(facts, "site", "station_id", "timezone")
    return station_usage_df.groupBy("site").agg(
        *aliased_exprs(
            timezone="min(timezone)",
            first_date="min(first_date)",
            last_date="max(last_date)",
            sessions="sum(sessions)",
            stations="count(DISTINCT station_id)",
            energy_kwh="sum(energy_kwh)",
        )
    )
