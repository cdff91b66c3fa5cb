"""Datasets for the report's charts."""

from pyspark.sql import DataFrame

from voltledger.functions.clock import is_weekend, slot_label
from voltledger.functions.columns import aliased_exprs
from voltledger.operators.ordered import rank_by
from voltledger.serving.stations import OCCUPANCY_SCORE

# Stay duration buckets as (label, exclusive upper bound in hours).
STAY_BUCKETS = (("< 2 h", 2), ("2-4 h", 4), ("4-8 h", 8))
LONGEST_STAY_LABEL = "8 h +"


def pooled_load_profile(local_load: DataFrame) -> DataFrame:
    """Return total power across all sites by local time of day, averaged over days with load."""
    network_load = local_load.groupBy("local_date", "slot").agg(
        *aliased_exprs(is_weekend=is_weekend("local_date"), kw="sum(power_kw)")
    )
    # The aggregation leaves one row per date and 15-minute slot, so the windows below are small.
    slot_totals = (
        network_load.selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY is_weekend ORDER BY local_date) AS day_no",
        )
        .groupBy("is_weekend", "slot")
        .agg(*aliased_exprs(kw="sum(kw)", day_no="bigint(max(day_no))"))
    )
    observed_days_expr = "max(day_no) OVER (PARTITION BY is_weekend)"
    return slot_totals.select(
        "is_weekend",
        *aliased_exprs(
            slot_time=slot_label("slot"),
            time_of_day="slot / 4",
            observed_days=observed_days_expr,
            avg_kw=f"kw / {observed_days_expr}",
        ),
    )


def station_time_use(utilization: DataFrame) -> DataFrame:
    """Rank all stations in the network by occupancy, split into charging and idle shares."""
    return rank_by(
        utilization, [], OCCUPANCY_SCORE, ties=["station_id", "site"]
    ).selectExpr(
        "station_id",
        "site",
        "place",
        "occupied_share",
        "charging_share",
        "occupied_share - charging_share AS idle_share",
    )


def request_outcomes(facts: DataFrame) -> DataFrame:
    """Return the share of energy requests met in each stay duration bucket."""
    when_clauses = " ".join(
        f"WHEN connected_hours < {end} THEN '{label}'" for label, end in STAY_BUCKETS
    )
    buckets = (
        facts.filter("has_request")
        .groupBy(
            *aliased_exprs(
                stay_bucket=f"CASE {when_clauses} ELSE '{LONGEST_STAY_LABEL}' END"
            )
        )
        .agg(
            *aliased_exprs(
                requests="count(*)",
                share_met="count_if(request_met) / count(*)",
                min_hours="min(connected_hours)",
            )
        )
    )
    return buckets.selectExpr(
        "stay_bucket",
        "bigint(row_number() OVER (ORDER BY min_hours)) AS place",
        "* EXCEPT (stay_bucket)",
    )
