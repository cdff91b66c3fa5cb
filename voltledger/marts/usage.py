"""Station and site usage aggregates that can be rolled up to any coarser grain."""

from pyspark.sql import DataFrame

from voltledger.functions.columns import aliased_exprs
from voltledger.marts.facts import CHARGING_SECONDS, CONNECTED_SECONDS

# Usage at this grain can replace the facts as input to both station marts, the site directory
# and the site time zones.
LOCATION_KEY = ("site", "station_id", "space_id", "timezone")

_TOTALS = {
    "first_date": "min(local_date)",
    "last_date": "max(local_date)",
    "sessions": "count(*)",
    "energy_kwh": "sum(kwh_delivered)",
    "connected": f"sum({CONNECTED_SECONDS})",
    "charging": f"sum({CHARGING_SECONDS})",
}
_COMBINED_TOTALS = {name: f"sum({name})" for name in _TOTALS} | {
    "first_date": "min(first_date)",
    "last_date": "max(last_date)",
}


def aggregate_usage(df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate date range, sessions, energy, and ``connected`` and ``charging`` seconds per group.

    ``df`` is either session facts or this function's output at a finer grain.
    """
    is_preaggregated = set(_TOTALS) <= set(df.columns)
    return df.groupBy(*group_cols).agg(
        *aliased_exprs(**(_COMBINED_TOTALS if is_preaggregated else _TOTALS))
    )
