"""Score stations for maintenance by how far they have drifted from their own baseline.

Two signals are monitored: charging power and failure rate (the share of attempts that deliver almost
no energy). For each, change-point detection finds the week that best splits a station's history into
a baseline period and a degraded one lasting until its latest session. The score is the significance
of that change in standard deviations, so it accounts for the station's sample size.
"""

from pyspark.sql import DataFrame

from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import double, round_half_up
from voltledger.learning.habits import IS_SUCCESSFUL_CHARGE

STATION_KEY = ("site", "station_id")

# Minimum number of sessions on each side of a split.
MIN_SESSIONS = 5
# Every week is a candidate split, so the threshold is raised to allow for multiple comparisons.
SERVICE_SCORE_THRESHOLD = 4.0
# Vehicle mix alone can shift log power by this much; only the excess counts as drift.
POWER_SHIFT_TOLERANCE = 0.2
MIN_POWER_VARIANCE = 0.01

_WEEKLY_AGGREGATES = {
    "tries": "count(*)",
    "failures": f"count_if(NOT {IS_SUCCESSFUL_CHARGE})",
    "charges": "count(log_kw)",
    "log_sum": "coalesce(sum(log_kw), 0)",
    "log_squares": "coalesce(sum(log_kw * log_kw), 0)",
}


def station_fault_scores(facts: DataFrame) -> DataFrame:
    """Return baseline and current metrics, fault scores and a service flag per site and station.

    Without evidence of a change the score is 0, and both periods cover the full history.
    """
    best_power = _best_split(
        "power_score",
        "exp(try_divide(log_sum_before, charges_before))",
        "exp(try_divide(log_sum_after, charges_after))",
    )
    best_failure = _best_split(
        "failure_score",
        "try_divide(failures_before, tries_before)",
        "failures_after / tries_after",
    )
    stations = (
        _candidate_splits(facts)
        .select(
            "*",
            *aliased_exprs(
                power_score=_power_drop_score(), failure_score=_failure_increase_score()
            ),
        )
        .groupBy(*STATION_KEY)
        .agg(
            *aliased_exprs(
                sessions="max(tries_after)", power=best_power, failure=best_failure
            )
        )
    )
    scored = stations.selectExpr(
        *STATION_KEY,
        "sessions",
        "coalesce(power.normal, power.current) AS normal_kw",
        "power.current AS current_kw",
        "power.score AS power_score",
        "coalesce(failure.normal, failure.current) AS normal_failure_rate",
        "failure.current AS current_failure_rate",
        "failure.score AS failure_score",
        "greatest(power.score, failure.score) AS fault_score",
        "if(power.score >= failure.score, power.week_start, failure.week_start) AS split_at",
    )
    needs_service = f"fault_score >= {double(SERVICE_SCORE_THRESHOLD)}"
    return scored.selectExpr(
        "* EXCEPT (split_at)",
        f"{needs_service} AS needs_service",
        f"if({needs_service}, split_at, NULL) AS drifting_since",
    )


def _candidate_splits(facts: DataFrame) -> DataFrame:
    """Compute each station's totals ``_before`` every week and from that week on (``_after``)."""
    has_measured_power = f"{IS_SUCCESSFUL_CHARGE} AND done_charging_time IS NOT NULL"
    weekly_totals = (
        facts.selectExpr(
            "*", f"if({has_measured_power}, ln(avg_charging_kw), NULL) AS log_kw"
        )
        .groupBy(*STATION_KEY, *aliased_exprs(week_start="trunc(local_date, 'WEEK')"))
        .agg(*aliased_exprs(**_WEEKLY_AGGREGATES))
    )
    station_window = f"PARTITION BY {', '.join(STATION_KEY)} ORDER BY week_start"
    frames = {
        "before": f"{station_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        "after": f"{station_window} DESC ROWS UNBOUNDED PRECEDING",
    }
    running_totals = {
        f"{name}_{side}": f"coalesce(sum({name}) OVER ({frame}), 0)"
        for name in _WEEKLY_AGGREGATES
        for side, frame in frames.items()
    }
    return weekly_totals.select(
        *STATION_KEY, "week_start", *aliased_exprs(**running_totals)
    )


def _power_drop_score() -> str:
    """Build SQL for a two-sample t statistic of the drop in log power beyond the tolerance."""
    mean_before = "log_sum_before / charges_before"
    mean_after = "log_sum_after / charges_after"
    explained_ss = f"log_sum_before * {mean_before} + log_sum_after * {mean_after}"
    residual_ss = f"(log_squares_before + log_squares_after - ({explained_ss}))"
    pooled_variance = f"{residual_ss} / (charges_before + charges_after - 2)"
    variance = f"greatest({pooled_variance}, {double(MIN_POWER_VARIANCE)})"
    std_error = f"sqrt({variance} * (1 / charges_before + 1 / charges_after))"
    drop = (
        f"greatest({mean_before} - {mean_after} - {double(POWER_SHIFT_TOLERANCE)}, 0)"
    )
    return f"if(least(charges_before, charges_after) >= {MIN_SESSIONS}, {drop} / {std_error}, 0)"


def _failure_increase_score() -> str:
    """Build SQL for the square root of the likelihood-ratio statistic of a rise in failure rate.

    Unlike a z-test, this is suitable for small failure counts.
    """

    def log_likelihood(failures: str, attempts: str) -> str:
        terms = (
            f"coalesce({n} * ln({n} / {attempts}), 0)"
            for n in (failures, f"({attempts} - {failures})")
        )
        return f"({' + '.join(terms)})"

    log_likelihood_ratio = (
        f"{log_likelihood('failures_before', 'tries_before')} "
        f"+ {log_likelihood('failures_after', 'tries_after')} "
        f"- {log_likelihood('(failures_before + failures_after)', '(tries_before + tries_after)')}"
    )
    return (
        f"CASE WHEN least(tries_before, tries_after) < {MIN_SESSIONS} THEN 0 "
        "WHEN failures_after / tries_after <= failures_before / tries_before THEN 0 "
        f"ELSE sqrt(2 * greatest({log_likelihood_ratio}, 0)) END"
    )


def _best_split(score: str, baseline: str, current: str) -> str:
    """Build a SQL aggregate that selects the highest-scoring split, taking the earliest on ties."""
    return (
        f"max(struct({round_half_up(score, 6)} AS score, -unix_date(week_start) AS earliness, "
        f"week_start, {baseline} AS normal, {current} AS current))"
    )
