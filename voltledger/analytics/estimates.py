"""Approximate metrics from mergeable sketches, per site and for the network (site ``''``)."""

import math

from pyspark.sql import DataFrame

from voltledger.analytics.accounts import HAS_USER_ID
from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import double
from voltledger.operators.picking import top_per_key

# 2**14 registers give a standard error of 0.8%. Low-cardinality sketches stay sparse and small.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

_STACK_GRAINS = "stack(2, 'site', site, 'network', '') AS (grain, site)"
_MEASURES = ("connected_hours", "charging_hours", "kwh_delivered")


def active_drivers(facts: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct drivers over the last ``window_days`` days for each date with any drivers.

    Each session is added only to its own day's HyperLogLog sketches, which the window then merges.
    """
    # Hash the user ID because the sketch ignores empty strings.
    sessions = facts.filter(HAS_USER_ID).selectExpr(
        "site", "local_date", "xxhash64(user_id) AS account"
    )
    daily_sketches = (
        sessions.selectExpr("local_date", "account", _STACK_GRAINS)
        .groupBy("grain", "site", "local_date")
        .agg(
            *aliased_exprs(
                sessions="count(*)", drivers=f"hll_sketch_agg(account, {SKETCH_BITS})"
            )
        )
    )
    rolling_window = f"OVER (PARTITION BY grain, site ORDER BY unix_date(local_date) RANGE {window_days - 1} PRECEDING)"
    return daily_sketches.selectExpr(
        "grain",
        "site",
        "local_date",
        f"sum(sessions) {rolling_window} AS sessions",
        f"hll_sketch_estimate(hll_union_agg(drivers) {rolling_window}) AS active_drivers",
    )


def stay_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of connected time, charging time and delivered energy."""
    quantile_exprs = {
        name: f"percentile_approx({name}, array(0.5D, 0.9D, 0.99D), {RANK_ACCURACY})"
        for name in _MEASURES
    }
    aggregated = (
        facts.selectExpr(*_MEASURES, _STACK_GRAINS)
        .groupBy("grain", "site")
        .agg(*aliased_exprs(sessions="count(*)", **quantile_exprs))
    )
    measures = aggregated.unpivot(
        ["grain", "site", "sessions"], list(_MEASURES), "measure", "found"
    )
    percentile_cols = aliased_exprs(p50="found[0]", p90="found[1]", p99="found[2]")
    return measures.select("grain", "site", "measure", "sessions", *percentile_cols)


def heavy_drivers(facts: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return the accounts with at least ``min_share`` of a site's identified sessions.

    At most ``1 / min_share`` accounts can qualify, so only that many per site are joined.
    Counts are exact because, for all but the largest sites, map-side aggregation shuffles no more
    data than a frequency sketch would.
    """
    sessions = facts.filter(HAS_USER_ID)
    counts = sessions.groupBy("site", "user_id").agg(
        *aliased_exprs(estimated_sessions="count(*)")
    )
    top_accounts = top_per_key(
        counts,
        ["site"],
        ["estimated_sessions DESC", "user_id"],
        math.ceil(1 / min_share),
    )
    site_totals = sessions.groupBy("site").agg(*aliased_exprs(site_sessions="count(*)"))
    return (
        top_accounts.join(site_totals, "site")
        .filter(f"estimated_sessions / site_sessions >= {double(min_share)}")
        .select("site", "user_id", "site_sessions", "estimated_sessions")
    )
