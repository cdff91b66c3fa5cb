"""Usage trends by day, month and hour of the week."""

from pyspark.sql import DataFrame

from voltledger.functions.clock import HOUR_SECONDS, HOURS_PER_WEEK
from voltledger.functions.columns import aliased_exprs
from voltledger.marts.daily import DAY_KEY, TOTALS

_SUM_COLUMNS = ("sessions", "energy_kwh", "connected_seconds", "idle_seconds")


def energy_trend(facts: DataFrame) -> DataFrame:
    """Return zero-filled daily energy per site, with a seven-day total and week-over-week ratio."""
    window_spec = "PARTITION BY site ORDER BY local_date"
    active_days = (
        facts.groupBy(*DAY_KEY)
        .agg(
            *aliased_exprs(sessions=TOTALS["sessions"], energy_kwh=TOTALS["energy_kwh"])
        )
        .selectExpr(
            "*",
            f"datediff(lead(local_date) OVER ({window_spec}), local_date) AS days_to_next",
        )
    )
    filled_days = active_days.selectExpr(
        "*", "explode(sequence(0, coalesce(days_to_next, 1) - 1)) AS later"
    ).selectExpr(
        "site",
        "date_add(local_date, later) AS local_date",
        "if(later = 0, sessions, 0) AS sessions",
        "if(later = 0, energy_kwh, 0) AS energy_kwh",
    )
    window_7d = f"OVER ({window_spec} ROWS 6 PRECEDING)"
    rolling_totals = filled_days.selectExpr(
        "*",
        f"if(count(*) {window_7d} = 7, sum(energy_kwh) {window_7d}, NULL) AS energy_7d_kwh",
    )
    return rolling_totals.selectExpr(
        "*",
        f"try_divide(energy_7d_kwh, lag(energy_7d_kwh, 7) OVER ({window_spec})) AS week_ratio",
        f"sum(energy_kwh) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS running_kwh",
    )


def network_rollup(sessions_with_facts: DataFrame) -> DataFrame:
    """Roll up monthly totals at the cluster, site and network levels, with exact distinct counts.

    Two distinct counts at three levels would expand every session into nine rows. Instead, sessions
    are pre-aggregated by station and by driver, and only those totals are rolled up.
    """
    members = sessions_with_facts.selectExpr(
        "*", "stack(2, true, station_id, false, user_id) AS (is_station, member)"
    ).filter("member IS NOT NULL")
    per_member = members.groupBy(
        *aliased_exprs(
            month_start="trunc(local_date, 'MM')", cluster_id="coalesce(cluster_id, '')"
        ),
        "site",
        "is_station",
        "member",
    ).agg(
        *aliased_exprs(
            **{
                name: f"{TOTALS[name]} FILTER (WHERE is_station)"
                for name in _SUM_COLUMNS
            }
        )
    )
    group_keys = ["month_start", "grain", "site", "cluster_id"]
    per_grain = per_member.selectExpr(
        "* EXCEPT (site, cluster_id)",
        "stack(3, 'cluster', site, cluster_id, 'site', site, '', 'network', '', '') "
        "AS (grain, site, cluster_id)",
    )
    return (
        per_grain.groupBy(*group_keys, "is_station", "member")
        .agg(*aliased_exprs(**{name: f"sum({name})" for name in _SUM_COLUMNS}))
        .groupBy(*group_keys)
        .agg(
            *aliased_exprs(
                sessions="sum(sessions)",
                stations="count_if(is_station)",
                identified_users="count_if(NOT is_station)",
                energy_kwh="sum(energy_kwh)",
                connected_hours=f"sum(connected_seconds) / {HOUR_SECONDS}",
                idle_hours=f"sum(idle_seconds) / {HOUR_SECONDS}",
            )
        )
    )


def arrival_heatmap(facts: DataFrame) -> DataFrame:
    """Return arrivals and mean duration and energy by local weekday and hour, 168 rows per site."""
    hourly_totals = facts.groupBy(
        "site", *aliased_exprs(cell="(iso_weekday - 1) * 24 + arrival_hour")
    ).agg(*aliased_exprs(**{name: TOTALS[name] for name in _SUM_COLUMNS}))
    map_entry = "struct(cell, struct(sessions, connected_seconds, energy_kwh))"
    per_site = hourly_totals.groupBy("site").agg(
        *aliased_exprs(
            cells=f"map_from_entries(collect_list({map_entry}))",
            site_sessions="sum(sessions)",
        )
    )
    hours = f"sequence(0L, {HOURS_PER_WEEK - 1}L)"
    hourly_values = f"transform({hours}, cell -> try_element_at(cells, cell))"
    grid = per_site.selectExpr(
        "site", "site_sessions", f"posexplode({hourly_values}) AS (cell, found)"
    )
    return grid.selectExpr(
        "site",
        "cell DIV 24 + 1 AS iso_weekday",
        "cell % 24L AS arrival_hour",
        "coalesce(found.sessions, 0) AS sessions",
        "coalesce(found.sessions, 0) / site_sessions AS share_of_site",
        f"found.connected_seconds / (found.sessions * {HOUR_SECONDS}) AS avg_connected_hours",
        "found.energy_kwh / found.sessions AS avg_kwh",
    )
