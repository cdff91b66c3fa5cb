"""Cumulative-link (proportional odds) regression on sparse binary features.

All grades share one weight vector, and ordered thresholds map its score to a grade:
P(grade > k) = sigmoid(score - threshold[k]). See McCullagh, "Regression Models for Ordinal Data"
(1980).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from voltledger.errors import VoltledgerError

_INITIAL_FEATURE_COUNT = 200
_LBFGS_HISTORY_SIZE = 10
_MAX_STEPS = 5000
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted model: ``features`` with nonzero ``weights``, and ascending grade ``thresholds``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: list[np.ndarray],
        grades: np.ndarray,
        n_grades: int,
        penalty: float,
        min_rows: int,
    ) -> OrdinalModel:
        """Maximize the log-likelihood with L1 regularization of strength ``penalty``.

        Each of ``rows`` lists its distinct feature indices and has a grade below ``n_grades``.
        Features in fewer than ``min_rows`` rows are dropped. One featureless row is added per
        grade, which keeps the thresholds finite and distinct when a grade has no rows.

        The solution is sparse, so features are added to an active set in stages, largest gradient
        magnitude first, until no inactive feature's gradient magnitude exceeds the penalty.
        """
        features, rows = _reindex_frequent_features(rows, min_rows)
        grades = np.concatenate([grades, np.arange(n_grades)])
        raw_thresholds = np.zeros(n_grades - 1)
        weights = np.zeros(len(features))
        is_active = np.zeros(len(features), bool)
        while True:
            matrix = _SparseTrainingSet.of(rows, is_active, grades)
            raw_thresholds, weights[is_active], score_grad = matrix.refit(
                raw_thresholds, weights[is_active], penalty
            )
            gradient = np.zeros(len(features))
            for row, row_grad in zip(rows, score_grad):
                gradient[row] += row_grad
            if not len(
                candidates := np.flatnonzero(~is_active & (np.abs(gradient) > penalty))
            ):
                return cls(
                    features[weights != 0],
                    weights[weights != 0],
                    _compute_thresholds(raw_thresholds),
                )
            order = np.argsort(-np.abs(gradient[candidates]), kind="stable")
            is_active[candidates[order[: is_active.sum() + _INITIAL_FEATURE_COUNT]]] = (
                True
            )


@dataclass(frozen=True)
class _SparseTrainingSet:
    """A binary matrix in COO format (``owners`` holds the row indices), with a grade per row."""

    owners: np.ndarray
    columns: np.ndarray
    grades: np.ndarray

    @classmethod
    def of(
        cls, rows: list[np.ndarray], is_active: np.ndarray, grades: np.ndarray
    ) -> _SparseTrainingSet:
        active_features = [row[is_active[row]] for row in rows]
        row_indices = np.arange(len(rows)).repeat([len(row) for row in active_features])
        return cls(
            row_indices,
            (np.cumsum(is_active) - 1)[np.concatenate(active_features)],
            grades,
        )

    def refit(
        self, raw_thresholds: np.ndarray, weights: np.ndarray, penalty: float
    ) -> tuple:
        """Return the optimal raw thresholds and weights, and the loss gradient w.r.t. row scores."""

        def evaluate(params: np.ndarray) -> tuple:
            scores = np.bincount(
                self.owners,
                params[len(raw_thresholds) :][self.columns],
                len(self.grades),
            )
            return _negative_log_likelihood(
                scores, params[: len(raw_thresholds)], self.grades
            )

        def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, score_grad, raw_threshold_grad = evaluate(params)
            weight_grad = np.bincount(
                self.columns, score_grad[self.owners], len(weights)
            )
            return loss, np.concatenate([raw_threshold_grad, weight_grad])

        penalties = np.concatenate(
            [np.zeros(len(raw_thresholds)), np.full(len(weights), penalty)]
        )
        optimum = _minimize_owlqn(
            compute_loss, np.concatenate([raw_thresholds, weights]), penalties
        )
        return (
            optimum[: len(raw_thresholds)],
            optimum[len(raw_thresholds) :],
            evaluate(optimum)[1],
        )


def _reindex_frequent_features(
    rows: list[np.ndarray], min_rows: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the features in at least ``min_rows`` rows, and each row as indices into them."""
    lookup = np.zeros(max(row.max(initial=0) for row in rows) + 1, np.int32)
    for row in rows:
        lookup[row] += 1
    features = np.flatnonzero(is_frequent := lookup >= min_rows)
    lookup[features] = np.arange(len(features))
    return features, [lookup[row[is_frequent[row]]] for row in rows]


def _compute_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained values to ascending thresholds: the first as is, then softplus increments."""
    return np.cumsum(
        np.concatenate([raw_thresholds[:1], np.logaddexp(0, raw_thresholds[1:]) + 1e-9])
    )


def _negative_log_likelihood(
    scores: np.ndarray, raw_thresholds: np.ndarray, grades: np.ndarray
) -> tuple:
    """Return the negative log-likelihood and its gradients w.r.t. the scores and raw thresholds.

    A grade's probability, sigmoid(upper) - sigmoid(lower), is factored into sigmoid(upper) *
    sigmoid(-lower) * (1 - exp(lower - upper)), which is numerically stable in the tails.
    """
    edges = np.concatenate([[-np.inf], _compute_thresholds(raw_thresholds), [np.inf]])
    lower = edges[grades] - scores
    upper = edges[grades + 1] - scores
    upper_loss = np.logaddexp(0, -upper)
    lower_loss = np.logaddexp(0, lower)
    gap_factor = -np.expm1(-np.diff(edges))[grades]
    upper_grad = np.expm1(-upper_loss) - (1 - gap_factor) / gap_factor
    lower_grad = (1 - gap_factor) / gap_factor - np.expm1(-lower_loss)
    threshold_grad = (
        np.bincount(grades, upper_grad)[:-1] + np.bincount(grades, lower_grad)[1:]
    )
    increment_grad = np.concatenate(
        [[1], np.exp(-np.logaddexp(0, -raw_thresholds[1:]))]
    )
    loss = (upper_loss + lower_loss - np.log(gap_factor)).sum()
    return (
        loss,
        -(upper_grad + lower_grad),
        np.cumsum(threshold_grad[::-1])[::-1] * increment_grad,
    )


def _minimize_owlqn(
    loss_fn: Callable, params: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimize ``loss_fn(x) + penalties @ |x|`` by orthant-wise limited-memory quasi-Newton.

    See Andrew and Gao, "Scalable Training of L1-Regularized Log-Linear Models" (2007).
    """
    loss, gradient = loss_fn(params)
    history, losses = [], [loss]
    for _ in range(_MAX_STEPS):
        grad_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - penalties, 0)
        pseudo_grad = np.where(
            params == 0, grad_at_zero, gradient + penalties * np.sign(params)
        )
        has_converged = (
            len(losses) > _LBFGS_HISTORY_SIZE
            and losses[-_LBFGS_HISTORY_SIZE - 1] - loss < _TOLERANCE * loss
        )
        if has_converged or np.abs(pseudo_grad).max() < 1e-6:
            return params
        direction = _quasi_newton_step(pseudo_grad, history)
        orthant = np.where(params == 0, -np.sign(pseudo_grad), np.sign(params))
        for step_size in 0.5 ** np.arange(40):
            trial = params + step_size * direction
            trial[(penalties > 0) & (np.sign(trial) != orthant)] = 0
            trial_loss, trial_gradient = loss_fn(trial)
            trial_loss += penalties @ np.abs(trial)
            if trial_loss <= loss + 1e-4 * min(pseudo_grad @ (trial - params), 0):
                break
        param_delta = trial - params
        grad_delta = np.where(param_delta == 0, 0, trial_gradient - gradient)
        if param_delta @ grad_delta > 1e-12:
            history = [*history[1 - _LBFGS_HISTORY_SIZE :], (param_delta, grad_delta)]
        params = trial
        loss = trial_loss
        gradient = trial_gradient
        losses.append(loss)
    raise VoltledgerError(f"the regression has not converged after {_MAX_STEPS} steps")


def _quasi_newton_step(pseudo_grad: np.ndarray, history: list[tuple]) -> np.ndarray:
    if not history:
        return -pseudo_grad / np.linalg.norm(pseudo_grad)
    direction, alphas = -pseudo_grad, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ direction / (param_delta @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        direction = (
            direction
            + (alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta))
            * param_delta
        )
    return direction
