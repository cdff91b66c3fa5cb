"""The station dimension and station utilization marts.

Both accept either session facts or usage pre-aggregated by ``LOCATION_KEY``.
"""

from pyspark.sql import DataFrame

from voltledger.functions.clock import DAY_SECONDS, days_in_range
from voltledger.functions.columns import aliased_exprs
from voltledger.marts.usage import aggregate_usage
from voltledger.operators.joins import join_lookup


def station_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per station ID, even if it appears at multiple sites.

    If a station has multiple sites or spaces, the minimum is used so rebuilds are deterministic.
    """
    location_usage_df = aggregate_usage(facts, "station_id", "site", "space_id")
    return location_usage_df.groupBy("station_id").agg(
        *aliased_exprs(
            site="min(site)",
            space_id="min(space_id)",
            first_session_date="min(first_date)",
            last_session_date="max(last_date)",
            sessions="sum(sessions)",
            total_kwh="sum(energy_kwh)",
        )
    )


def station_utilization(facts: DataFrame) -> DataFrame:
    """Compute the share of time each station at a site is occupied and charging.

    The observation window runs from the site's first to last session date, even for stations added
    later. Overlapping sessions count in full, so a share can exceed 1; a quality check flags this.
    """
    station_usage_df = aggregate_usage(facts, "station_id", "site")
    observation_windows_df = aggregate_usage(facts, "site").select(
        "site",
        *aliased_exprs(
            observed=f"{days_in_range('first_date', 'last_date')} * {DAY_SECONDS}"
        ),
    )
    return join_lookup(
        station_usage_df, observation_windows_df, ["site"], spread_by="station_id"
    ).select(
        "station_id",
        "site",
        "sessions",
        *aliased_exprs(
            occupied_share="connected / observed",
            charging_share="charging / observed",
            idle_share_of_occupied="try_divide(connected - charging, connected)",
        ),
    )
