"""Per-session predictions from models trained on sessions that connected before a cutoff.

Each model is a regression on target encodings and the session's request, both known at plug-in.
Stay duration and energy are fitted on a log scale, so their predictions are robust to outliers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import double, round_half_up
from voltledger.learning.habits import (
    ACCOUNT,
    IS_SUCCESSFUL_CHARGE,
    STATION,
    TIME_OF_DAY,
    EncodingLevel,
    with_target_encodings,
)
from voltledger.settings import Limits, Thresholds
from voltledger.sources.scratch import materialize

# Predictions are rounded to hide floating-point differences caused by task summation order.
DECIMALS = 6


def _safe_log(value: str) -> str:
    """Build SQL for the log of a driver-entered value, or null if outside the plausible range."""
    return f"CASE WHEN {value} BETWEEN 0.01D AND 1000 THEN ln({value}) END"


def _log_odds(rate: str) -> str:
    return f"ln(({rate} + 0.02D) / (1.02D - {rate}))"


_LOG_REQUESTED_STAY = _safe_log("minutes_available / 60")
_LOG_REQUESTED_ENERGY = _safe_log("kwh_requested")

_STAY_TARGETS = {
    "stay": f"if({IS_SUCCESSFUL_CHARGE}, ln(connected_hours), NULL)",
    "stay_bias": f"if({IS_SUCCESSFUL_CHARGE}, ln(connected_hours) - said_stay, NULL)",
}
_ENERGY_TARGETS = {
    "energy": f"if({IS_SUCCESSFUL_CHARGE}, ln(kwh_delivered), NULL)",
    "energy_bias": f"if({IS_SUCCESSFUL_CHARGE}, ln(kwh_delivered) - said_energy, NULL)",
}
_POWER_TARGETS = {
    "power": f"if({IS_SUCCESSFUL_CHARGE} AND done_charging_time IS NOT NULL, ln(avg_charging_kw), NULL)"
}

_ACCOUNT_LEVELS = (TIME_OF_DAY, ACCOUNT)
_ALL_LEVELS = (*_ACCOUNT_LEVELS, STATION)
_EXPECTED_POWER = "(account_power + station_power - hour_power)"


def _request_residual(target: str) -> str:
    """Build SQL for the bias-corrected request minus the account's target encoding."""
    return f"coalesce(said_{target} + account_{target}_bias - account_{target}, 0)"


def _baseline_estimate(target: str) -> str:
    return f"(account_{target} + {_request_residual(target)} / 2)"


def _amount_features(target: str) -> list[str]:
    return [f"hour_{target}", f"account_{target}", _request_residual(target)]


def predict_stay(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the stay in hours for each session that connects at or after ``cutoff``."""
    scored = _fit_and_score(
        _build_plug_in_features(
            facts,
            cutoff,
            _STAY_TARGETS,
            _ACCOUNT_LEVELS,
            actual_hours="connected_hours",
        ),
        label="stay",
        features=[*_amount_features("stay"), "double(is_weekend)"],
        actual="actual_hours",
    )
    hours = f"least(exp(score), {double(Limits().max_stay_hours)})"
    return _with_predictions(scored, predicted_hours=hours)


def predict_energy(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the energy delivered for each session that connects at or after ``cutoff``."""
    scored = _fit_and_score(
        _build_plug_in_features(
            facts, cutoff, _ENERGY_TARGETS, _ACCOUNT_LEVELS, actual_kwh="kwh_delivered"
        ),
        label="energy",
        features=[*_amount_features("energy"), "double(is_weekend)"],
        actual="actual_kwh",
    )
    max_kwh = Limits().max_power_kw * Limits().max_stay_hours
    return _with_predictions(
        scored, predicted_kwh=f"least(exp(score), {double(max_kwh)})"
    )


def predict_unmet_request(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that each positive energy request from ``cutoff`` on is not met."""
    targets = {
        **_STAY_TARGETS,
        **_ENERGY_TARGETS,
        **_POWER_TARGETS,
        "miss": "double(NOT request_met)",
    }
    # Log ratio of deliverable to requested energy. Above 2x, stay duration is no longer a constraint.
    log_energy_ratio = f"{_baseline_estimate('stay')} + {_EXPECTED_POWER} - said_energy"
    sessions = _build_plug_in_features(
        facts, cutoff, targets, _ALL_LEVELS, unmet="NOT request_met"
    )
    scored = _fit_and_score(
        sessions.filter("unmet IS NOT NULL"),
        label="miss",
        features=[
            _log_odds("hour_miss"),
            _log_odds("account_miss"),
            "account_energy_bias",
            _request_residual("energy"),
            f"least(coalesce({log_energy_ratio}, 0), ln(2))",
        ],
        actual="unmet",
        family="binomial",
    )
    return _with_predictions(scored, risk="1 / (1 + exp(-score))")


def predict_overstay(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that each session from ``cutoff`` on overstays after charging."""
    targets = {
        **_STAY_TARGETS,
        **_ENERGY_TARGETS,
        **_POWER_TARGETS,
        "overstay": "double(overstayed)",
    }
    charging_hours = f"exp({_baseline_estimate('energy')} - {_EXPECTED_POWER})"
    scored = _fit_and_score(
        _build_plug_in_features(
            facts, cutoff, targets, _ALL_LEVELS, overstayed="overstayed"
        ),
        label="overstay",
        features=[
            _log_odds("hour_overstay"),
            _log_odds("account_overstay"),
            "account_stay",
            _request_residual("stay"),
            f"ln({charging_hours} + {double(Thresholds().overstay_hours)})",
        ],
        actual="overstayed",
        family="binomial",
    )
    return _with_predictions(scored, risk="1 / (1 + exp(-score))")


def impute_charging_hours(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate charging hours for sessions that lack a charging end time or are from ``cutoff`` on.

    The estimate is the session's energy divided by the typical power of its driver and station.
    """
    flagged = facts.select(
        "*",
        *aliased_exprs(
            is_training=f"{_is_before_cutoff(cutoff)} AND done_charging_time IS NOT NULL",
            actual_hours="if(done_charging_time IS NULL, NULL, charging_hours)",
        ),
    )
    hours = round_half_up(f"kwh_delivered / exp({_EXPECTED_POWER})", DECIMALS)
    return (
        with_target_encodings(
            flagged,
            _POWER_TARGETS,
            _ALL_LEVELS,
            ["kwh_delivered", "connected_hours", "actual_hours"],
        )
        .filter("NOT is_training")
        .selectExpr(
            "session_id",
            "connected_hours",
            "actual_hours",
            f"least({hours}, connected_hours) AS estimated_hours",
        )
    )


def _is_before_cutoff(cutoff: datetime) -> str:
    return f"connected_at_utc < timestamp_seconds({int(cutoff.timestamp())}L)"


def _build_plug_in_features(
    facts: DataFrame,
    cutoff: datetime,
    targets: Mapping[str, str],
    levels: Sequence[EncodingLevel],
    **actual: str,
) -> DataFrame:
    """Build each session's target encodings, request features and ``actual`` value to compare."""
    passthrough = {
        "said_stay": _LOG_REQUESTED_STAY,
        "said_energy": _LOG_REQUESTED_ENERGY,
        **actual,
    }
    columns = {"is_training": _is_before_cutoff(cutoff), **passthrough}
    flagged = facts.withColumns({name: F.expr(expr) for name, expr in columns.items()})
    return with_target_encodings(flagged, targets, levels, [*passthrough, "is_weekend"])


def _fit_and_score(
    sessions: DataFrame,
    label: str,
    features: Sequence[str],
    actual: str,
    family: str = "gaussian",
) -> DataFrame:
    """Fit ``label`` on the training sessions and return the rest with their linear ``score``.

    Without training data the score is 0, which maps to one hour, one kWh or a probability of 0.5.
    """
    feature_exprs = {
        f"_input_{index}": feature for index, feature in enumerate(features)
    }
    feature_table = materialize(
        sessions.selectExpr(
            "session_id",
            "site",
            actual,
            "is_training",
            f"{label} AS label",
            *[f"{feature} AS {name}" for name, feature in feature_exprs.items()],
        ),
        "features",
    )
    training_data = feature_table.filter("label IS NOT NULL").selectExpr(
        "label", f"array({', '.join(feature_exprs)}) AS inputs"
    )
    terms = ["0D"]
    if not training_data.isEmpty():
        regression = GeneralizedLinearRegression(
            family=family, regParam=1e-4, tol=1e-3, maxIter=15
        )
        model = regression.fit(
            training_data.select("label", array_to_vector("inputs").alias("features"))
        )
        weighted_terms = [
            f"{double(weight)} * {name}"
            for weight, name in zip(model.coefficients, feature_exprs)
        ]
        terms = [double(model.intercept), *weighted_terms]
    scored = feature_table.filter("NOT is_training").selectExpr(
        "*", f"{' + '.join(terms)} AS score"
    )
    return scored.drop("is_training", "label", *feature_exprs)


def _with_predictions(scored: DataFrame, **prediction_exprs: str) -> DataFrame:
    rounded = {
        name: round_half_up(expr, DECIMALS) for name, expr in prediction_exprs.items()
    }
    return scored.select("*", *aliased_exprs(**rounded)).drop("score")
