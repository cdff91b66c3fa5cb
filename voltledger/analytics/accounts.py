"""Usage metrics for identified drivers. Sessions may be heavily skewed towards fleet accounts."""

from pyspark.sql import DataFrame

from voltledger.analytics.stays import stays
from voltledger.functions.clock import HOUR_SECONDS
from voltledger.functions.columns import aliased_exprs
from voltledger.marts.daily import TOTALS
from voltledger.marts.facts import CONNECTED_SECONDS
from voltledger.operators.medians import aggregate_with_median
from voltledger.operators.ordered import with_window_measures, sum_before, total

HAS_USER_ID = "user_id IS NOT NULL"

_MONTH_INDEX = "year(local_date) * 12 + month(local_date) - 1"


def driver_profiles(facts: DataFrame) -> DataFrame:
    """Return each driver's home site, usage, idle time and share of requests met."""
    sessions = facts.filter(HAS_USER_ID)
    per_site = sessions.groupBy("user_id", "site").agg(
        *aliased_exprs(
            **TOTALS, first_date="min(local_date)", last_date="max(local_date)"
        )
    )
    per_driver = per_site.groupBy("user_id").agg(
        *aliased_exprs(
            sessions="sum(sessions)",
            sites="count(*)",
            home_site="min(struct(-sessions, site)).site",
            first_date="min(first_date)",
            last_date="max(last_date)",
            energy_kwh="sum(energy_kwh)",
            idle_hours=f"sum(idle_seconds) / {HOUR_SECONDS}",
            share_requests_met="try_divide(sum(requests_met), sum(requests))",
        )
    )
    medians = aggregate_with_median(sessions, ["user_id"], CONNECTED_SECONDS)
    return per_driver.join(medians, "user_id").selectExpr(
        "* EXCEPT (idle_hours, share_requests_met, median)",
        f"median / {HOUR_SECONDS} AS median_connected_hours",
        "idle_hours",
        "share_requests_met",
    )


def driver_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention per site, with cohorts based on each driver's first month there."""
    active_months = (
        facts.filter(HAS_USER_ID)
        .groupBy("site", "user_id")
        .agg(*aliased_exprs(months=f"collect_set({_MONTH_INDEX})"))
        .selectExpr(
            "site", "array_min(months) AS cohort", "explode(months) AS month_no"
        )
    )
    cohorts = (
        active_months.groupBy("site", "cohort", "month_no")
        .agg(*aliased_exprs(drivers="count(*)"))
        .groupBy("site", "cohort")
        .agg(
            *aliased_exprs(
                active="map_from_entries(collect_list(struct(month_no, drivers)))"
            )
        )
        .withColumn("last_month", facts.selectExpr(f"max({_MONTH_INDEX})").scalar())
    )
    cohort_months = cohorts.selectExpr(
        "*", "explode(sequence(cohort, last_month)) AS month_no"
    )
    counts = cohort_months.selectExpr(
        "site",
        "make_date(cohort DIV 12, cohort % 12 + 1, 1) AS cohort_month",
        "bigint(month_no - cohort) AS months_since",
        "try_element_at(active, cohort) AS cohort_drivers",
        "coalesce(try_element_at(active, month_no), 0) AS active_drivers",
    )
    return counts.selectExpr("*", "active_drivers / cohort_drivers AS retention")


def repeat_overstayers(facts: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Find runs of consecutive sessions in which a driver overstayed after charging finished.

    Uses gaps and islands: sessions in a run have the same count of preceding non-overstay sessions.
    """
    sessions = stays(facts.filter(HAS_USER_ID)).selectExpr(
        "user_id",
        "arrival",
        "session_id",
        "departure - charged AS idle_seconds",
        "if(overstayed, 0, 1) AS punctual",
    )
    with_run_numbers = with_window_measures(
        sessions,
        ["user_id"],
        ["arrival", "session_id"],
        run_no=sum_before("punctual"),
        last_run_no=total("punctual"),
    )
    runs = (
        with_run_numbers.filter("punctual = 0")
        .groupBy("user_id", "run_no", "last_run_no")
        .agg(
            *aliased_exprs(
                opening="min(struct(arrival, session_id))",
                last_arrival="max(arrival)",
                sessions="count(*)",
                idle_seconds="sum(idle_seconds)",
            )
        )
    )
    return runs.filter(f"sessions >= {min_sessions}").selectExpr(
        "opening.session_id AS first_session_id",
        "user_id",
        "timestamp_seconds(opening.arrival) AS started_at",
        "timestamp_seconds(last_arrival) AS last_connected_at",
        "sessions",
        f"idle_seconds / {HOUR_SECONDS} AS idle_hours",
        "run_no = last_run_no AS ongoing",
    )
