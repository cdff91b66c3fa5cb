"""Cluster sessions with a Gaussian mixture over arrival time, stay duration and energy.

Expectation-maximisation (EM) needs hundreds of iterations from a cold start, too many for a large
table. One aggregation therefore sums the sessions' moments on a fixed grid, where restarts are cheap.
The best fit is then refined by exact EM steps over all sessions, each a single Spark aggregation.

A Gaussian's log density is linear in a point's moments (1, x and the pairwise products of x), so
grid cells and individual sessions are scored with the same coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import double

SCHEMA = (
    "component BIGINT, sessions BIGINT, weight DOUBLE, "
    "means ARRAY<DOUBLE>, covariance ARRAY<DOUBLE>"
)
NUM_INITIALIZATIONS = 6
# EM stops when a step improves the mean log-likelihood by less than this. The variance floor bounds
# the likelihood, which guarantees termination.
MIN_GRID_GAIN = 1e-5
MIN_GAIN = 0.005
# Prevents a component of identical sessions, such as failed attempts, from collapsing to a point.
VARIANCE_FLOOR = 1e-3

_AXES = ("1D", "arrival", "stay", "energy")
_UPPER_TRIANGLE = np.triu_indices(len(_AXES))
_MOMENTS = [f"{_AXES[row]} * {_AXES[column]}" for row, column in zip(*_UPPER_TRIANGLE)]
# At most 24 * 31 * 31 cells, regardless of the input.
_GRID = {
    "arrival_cell": "floor(arrival)",
    "stay_cell": "least(floor(3 * ln(1 + abs(stay))), 30)",
    "energy_cell": "least(floor(3 * ln(1 + abs(energy))), 30)",
}


@dataclass(frozen=True)
class _Mixture:
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @staticmethod
    def from_moments(sums: np.ndarray) -> _Mixture:
        """Build a mixture from each component's summed moments.

        A tiny fraction of the total is added to every component so that none is empty.
        """
        moments = np.zeros((len(sums), len(_AXES), len(_AXES)))
        moments[:, *_UPPER_TRIANGLE] = moments[:, *_UPPER_TRIANGLE[::-1]] = (
            sums + 1e-9 * sums.sum(axis=0)
        )
        counts = moments[:, 0, 0]
        means = moments[:, 0, 1:] / counts[:, None]
        covariances = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        return _Mixture(
            counts / counts.sum(), means, covariances + VARIANCE_FLOOR * np.eye(3)
        )

    def coefficients(self) -> np.ndarray:
        """Return the coefficients of the moments in each component's ``log(weight * density)``."""
        identity = np.broadcast_to(np.eye(3), self.covariances.shape)
        centring = np.concatenate([-self.means[:, :, None], identity], axis=2)
        quadratic_form = (
            -0.5
            * centring.transpose(0, 2, 1)
            @ np.linalg.inv(self.covariances)
            @ centring
        )
        quadratic_form[:, 0, 0] += (
            np.log(self.weights)
            - np.linalg.slogdet(2 * np.pi * self.covariances)[1] / 2
        )
        return (quadratic_form * (2 - np.eye(len(_AXES))))[:, *_UPPER_TRIANGLE]


def session_mixture(facts: DataFrame, num_components: int = 4) -> DataFrame:
    """Return each fitted component's weight, means and covariance, ordered by mean arrival time."""
    spark = facts.sparkSession
    points = facts.selectExpr(
        "arrival_hour + minute(connected_at_local) / 60 AS arrival",
        "connected_hours AS stay",
        "kwh_delivered AS energy",
    )
    grid = points.groupBy(*aliased_exprs(**_GRID)).agg(
        *aliased_exprs(moments=_summed_moments("1"))
    )
    cells = np.array([cell.moments for cell in sorted(grid.collect())])
    if not len(cells):
        return spark.createDataFrame([], SCHEMA)

    rng = np.random.default_rng(0)
    fits = [
        _fit_to_grid(cells, num_components, rng) for _ in range(NUM_INITIALIZATIONS)
    ]
    score, mixture = max(fits, key=lambda fit: round(fit[0], 6))
    prev_score = -np.inf
    while score - prev_score >= MIN_GAIN:
        prev_score, (score, mixture) = score, _run_full_em_step(points, mixture)

    order = np.argsort(mixture.means[:, 0], kind="stable")
    result = {
        "component": range(num_components),
        "sessions": [round(cells[:, 0].sum())] * num_components,
        "weight": mixture.weights[order],
        "means": mixture.means[order].tolist(),
        "covariance": mixture.covariances[order].reshape(num_components, -1).tolist(),
    }
    return spark.createDataFrame(pa.table(result), SCHEMA)


def _fit_to_grid(
    cells: np.ndarray, num_components: int, rng: np.random.Generator
) -> tuple[float, _Mixture]:
    """Run EM on the grid from one random start; return the mean log-likelihood and the mixture."""
    cell_weights = cells[:, 0] / cells[:, 0].sum()
    mean_moments = cells / cells[:, :1]
    global_fit = _Mixture.from_moments(np.tile(cells.sum(axis=0), (num_components, 1)))
    initial_means = mean_moments[
        rng.choice(len(cells), num_components, p=cell_weights), 1:4
    ]
    mixture = _Mixture(
        global_fit.weights, initial_means, global_fit.covariances / num_components
    )
    score = -np.inf
    while True:
        log_probs = mixture.coefficients() @ mean_moments.T
        max_log_prob = log_probs.max(axis=0)
        scaled_probs = np.exp(log_probs - max_log_prob)
        prev_score = score
        score = float(cell_weights @ (max_log_prob + np.log(scaled_probs.sum(axis=0))))
        mixture = _Mixture.from_moments(scaled_probs / scaled_probs.sum(axis=0) @ cells)
        if not score - prev_score >= MIN_GRID_GAIN:
            return score, mixture


def _run_full_em_step(points: DataFrame, mixture: _Mixture) -> tuple[float, _Mixture]:
    """Run one EM step on all sessions; return the pre-step mean log-likelihood and new mixture."""
    log_probs = {
        f"log_{component}": " + ".join(
            map("{} * {}".format, map(double, coefficients), _MOMENTS)
        )
        for component, coefficients in enumerate(mixture.coefficients())
    }
    max_log_prob = f"array_max(array({', '.join(log_probs)}))"
    log_density = f"highest + ln({' + '.join(f'exp({column} - highest)' for column in log_probs)})"
    responsibilities = (
        points.select("*", *aliased_exprs(**log_probs))
        .select("*", *aliased_exprs(highest=max_log_prob))
        .select("*", *aliased_exprs(log_density=log_density))
        .selectExpr(
            "*", f"posexplode(array({', '.join(log_probs)})) AS (component, own_log)"
        )
        .selectExpr("*", "exp(own_log - log_density) AS part")
    )
    agg_exprs = aliased_exprs(moments=_summed_moments("part"), score="avg(log_density)")
    rows = responsibilities.groupBy("component").agg(*agg_exprs).collect()
    return rows[0].score, _Mixture.from_moments(
        np.array([row.moments for row in sorted(rows)])
    )


def _summed_moments(weight: str) -> str:
    sums = ", ".join(f"sum({weight} * {moment})" for moment in _MOMENTS)
    return f"array({sums})"
