"""The station table and station rankings of each site."""

from pyspark.sql import DataFrame

from voltledger.functions.numbers import round_half_up
from voltledger.operators.ordered import rank_by
from voltledger.operators.picking import top_per_key

OCCUPANCY_SCORE = round_half_up("occupied_share", 4)

_SCORES = {
    "occupied": OCCUPANCY_SCORE,
    "idle": round_half_up("coalesce(idle_share_of_occupied, 0)", 4),
    "energy": round_half_up("total_kwh", 3),
}


def rank_site_stations(utilization: DataFrame, stations: DataFrame) -> DataFrame:
    """Rank each site's stations, with utilization and details; ``place`` 1 is the most occupied."""
    details = _with_station_details(utilization, stations)
    return rank_by(details, ["site"], OCCUPANCY_SCORE, ties=["station_id"]).select(
        "site",
        "station_id",
        "place",
        "space_id",
        "sessions",
        "total_kwh",
        "occupied_share",
        "charging_share",
        "idle_share_of_occupied",
        "first_session_date",
        "last_session_date",
    )


def station_ranking(
    utilization: DataFrame, stations: DataFrame, top_n: int | None = 12
) -> DataFrame:
    """Return each site's ``top_n`` stations (all if None) by occupancy, idle time and energy."""
    stack_args = ", ".join(
        f"'{sort_key}', {score}" for sort_key, score in _SCORES.items()
    )
    scored = _with_station_details(utilization, stations).selectExpr(
        "site",
        "station_id",
        f"stack({len(_SCORES)}, {stack_args}) AS (sort_key, score)",
    )
    if top_n is None:
        ranked = rank_by(scored, ["site", "sort_key"], "score", ties=["station_id"])
    else:
        ranked = top_per_key(
            scored, ["site", "sort_key"], ["score DESC", "station_id"], top_n
        )
    return ranked.select("site", "sort_key", "place", "station_id", "score")


def _with_station_details(utilization: DataFrame, stations: DataFrame) -> DataFrame:
    return utilization.join(stations.drop("site", "sessions"), "station_id")
