"""Peak demand metrics for demand charges and grid connection sizing.

These use the load curve, where rows per site are bounded by the date range, not session volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from voltledger.functions.clock import DAY_SECONDS, QUARTER_SECONDS, utc_date
from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import floor_div
from voltledger.marts.load import value_at_peak, get_charging_spans
from voltledger.operators.intervals import overlapping_buckets_expr
from voltledger.operators.joins import join_lookup

TIME_PERCENTS = (50, 75, 90, 95, 99)


def monthly_demand_peaks(local_load: DataFrame) -> DataFrame:
    """Return the peak 15-minute interval, total energy and load factor per site and local month."""
    monthly = local_load.groupBy(
        "site", *aliased_exprs(month_start="trunc(local_date, 'MM')")
    ).agg(
        *aliased_exprs(
            peak_at_utc=value_at_peak("interval_start_utc"),
            peak_at_local=value_at_peak("interval_start_local"),
            peak_kw=value_at_peak("power_kw"),
            peak_sessions=value_at_peak("charging_sessions"),
            energy_kwh="sum(energy_kwh)",
        )
    )
    return monthly.selectExpr(
        "*",
        "try_divide(energy_kwh, peak_kw * 24 * day(last_day(month_start))) AS load_factor",
    )


def peak_contributors(facts: DataFrame, peaks: DataFrame) -> DataFrame:
    """Return the sessions charging in each monthly peak, with their contribution and slack time."""
    peak_days = peaks.selectExpr(
        "site",
        "month_start",
        "peak_at_utc",
        "peak_kw",
        "unix_seconds(peak_at_utc) AS peak_start",
        f"{floor_div('unix_seconds(peak_at_utc)', DAY_SECONDS)} AS day_no",
    )
    session_days = get_charging_spans(facts).selectExpr(
        "*",
        f"explode({overlapping_buckets_expr('span_start', 'span_end', DAY_SECONDS)}) AS day_no",
    )
    overlap = f"least(span_end, peak_start + {QUARTER_SECONDS}) - greatest(span_start, peak_start)"
    contribution = f"4 * kwh_delivered * ({overlap}) / (span_end - span_start)"
    return (
        join_lookup(session_days, peak_days, ["site", "day_no"], spread_by="span_start")
        .filter(f"{overlap} > 0")
        .selectExpr(
            "site",
            "month_start",
            "session_id",
            "peak_at_utc",
            "station_id",
            "user_id",
            f"{contribution} AS contribution_kw",
            f"try_divide({contribution}, peak_kw) AS share_of_peak",
            "idle_hours AS slack_hours",
        )
    )


def coincident_peak(load: DataFrame) -> DataFrame:
    """Compare each site's power at the network peak with its own peak, per UTC month."""
    month_cols = aliased_exprs(
        month_start=f"trunc({utc_date('interval_start_utc')}, 'MM')"
    )
    network_peaks = (
        load.groupBy("interval_start_utc")
        .agg(*aliased_exprs(power_kw="sum(power_kw)"))
        .groupBy(*month_cols)
        .agg(
            *aliased_exprs(
                peak_at_utc=value_at_peak("interval_start_utc"),
                network_kw=value_at_peak("power_kw"),
            )
        )
    )
    # Safe to broadcast: network_peaks has one row per calendar month.
    per_site = (
        load.select("*", *month_cols)
        .join(broadcast(network_peaks), "month_start", "left")
        .groupBy("month_start", "site", "peak_at_utc", "network_kw")
        .agg(
            *aliased_exprs(
                site_kw="max(if(interval_start_utc = peak_at_utc, power_kw, 0))",
                own_peak_kw="max(power_kw)",
            )
        )
    )
    return per_site.selectExpr("*", "try_divide(site_kw, own_peak_kw) AS coincidence")


def load_duration_curve(
    load: DataFrame, percents: Sequence[int] = TIME_PERCENTS
) -> DataFrame:
    """Compute each site's power percentiles over time and the energy drawn above each one.

    Missing 15-minute intervals between a site's first and last load count as 0 kW. They only offset
    the ranks of the other intervals; no rows are generated for them.
    """
    start_seconds = "unix_seconds(interval_start_utc)"
    site_window = "OVER (PARTITION BY site)"
    ranked = load.select(
        "site",
        "power_kw",
        *aliased_exprs(
            intervals=f"(max({start_seconds}) {site_window} - min({start_seconds}) {site_window}) DIV {QUARTER_SECONDS} + 1",
            higher="row_number() OVER (PARTITION BY site ORDER BY power_kw DESC) - 1",
        ),
    )
    percentile_exprs = []
    for percent in percents:
        threshold_rank = f"intervals - ({percent} * intervals + 99) DIV 100"
        threshold_kw = f"max(if(higher = {threshold_rank}, power_kw, 0))"
        is_above = f"higher < {threshold_rank}"
        excess_kw = (
            f"sum(if({is_above}, power_kw, 0)) - count_if({is_above}) * {threshold_kw}"
        )
        percentile_exprs.append(
            f"struct({percent}L AS time_percent, {threshold_kw} AS power_kw, "
            f"if(max(power_kw) > {threshold_kw}, greatest({excess_kw}, 0) / 4, 0) AS energy_above_kwh)"
        )
    per_site = ranked.groupBy("site", "intervals").agg(
        *aliased_exprs(
            peak_kw="max(power_kw)", levels=f"array({', '.join(percentile_exprs)})"
        )
    )
    return per_site.selectExpr("*", "inline(levels)").select(
        "site", "time_percent", "intervals", "power_kw", "energy_above_kwh", "peak_kw"
    )
