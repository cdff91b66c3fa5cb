"""Hierarchical target encoding of sessions by time of day, driver and station.

An encoding is the target mean over a group's training sessions, shrunk towards the parent group's
when the sample is small. Anonymous and unseen drivers, stations and sites therefore need no special
handling. Training sessions use leave-one-out means to avoid target leakage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltledger.functions.columns import break_codegen_stage, aliased_exprs
from voltledger.functions.numbers import double
from voltledger.operators.joins import join_lookup
from voltledger.operators.sizing import repartition_if_small

# Sessions below this energy are failed attempts and don't reflect normal charging behaviour.
IS_SUCCESSFUL_CHARGE = "kwh_delivered >= 0.5"


@dataclass(frozen=True)
class EncodingLevel:
    """A grouping level, smoothed towards its ``parent`` with a weight of ``prior`` sessions."""

    name: str
    keys: tuple[str, ...]
    parent: str
    prior: int


NETWORK = "network"
TIME_OF_DAY = EncodingLevel("hour", ("site", "hour_band"), NETWORK, prior=3)
ACCOUNT = EncodingLevel("account", ("site", "user_id"), TIME_OF_DAY.name, prior=2)
STATION = EncodingLevel("station", ("site", "station_id"), TIME_OF_DAY.name, prior=3)


def with_target_encodings(
    sessions: DataFrame,
    targets: Mapping[str, str],
    levels: Sequence[EncodingLevel],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Return ``passthrough_columns``, each target (null unless ``is_training``) and its encodings.

    Encoding columns are named ``<level>_<target>``.
    """
    keys = dict.fromkeys(key for level in levels for key in level.keys)
    labelled = sessions.selectExpr("*", "arrival_hour DIV 2 AS hour_band").select(
        "session_id",
        "is_training",
        *keys,
        *passthrough_columns,
        *aliased_exprs(
            **{name: f"if(is_training, {expr}, NULL)" for name, expr in targets.items()}
        ),
    )
    global_means = labelled.agg(
        *aliased_exprs(**{name: f"coalesce(avg({name}), 0)" for name in targets})
    ).first()
    encoded = repartition_if_small(labelled, "session_id").select(
        "*",
        *aliased_exprs(
            **{f"{NETWORK}_{name}": double(global_means[name]) for name in targets}
        ),
    )
    agg_exprs = {
        f"_{func}_{name}": f"{func}({name})"
        for name in targets
        for func in ("sum", "count")
    }
    for level in levels:
        group_totals = labelled.groupBy(*level.keys).agg(*aliased_exprs(**agg_exprs))
        encodings = {
            f"{level.name}_{name}": _smoothed_target_mean(name, level)
            for name in targets
        }
        joined = join_lookup(
            break_codegen_stage(encoded),
            group_totals,
            level.keys,
            "session_id",
            "left",
            lanes=4,
        )
        encoded = joined.select("*", *aliased_exprs(**encodings)).drop(*agg_exprs)
    return break_codegen_stage(encoded)


def _smoothed_target_mean(target: str, level: EncodingLevel) -> str:
    leave_one_out_sum = f"coalesce(_sum_{target} - coalesce({target}, 0), 0)"
    leave_one_out_count = f"coalesce(_count_{target} - if({target} IS NULL, 0, 1), 0)"
    prior_sum = f"{level.prior} * {level.parent}_{target}"
    return (
        f"({leave_one_out_sum} + {prior_sum}) / ({leave_one_out_count} + {level.prior})"
    )
