"""A hidden Markov model over sequences of integer symbols, trained with Baum-Welch.

Each iteration is one Spark job. Tasks run the forward-backward algorithm on their sequences, a
shuffle aggregates the expected counts, and the model is re-estimated from the totals, whose size
depends only on the number of symbols and states. Within a task, sequences are batched so that each
time step is a single matrix multiplication.

Long sequences are split into runs that are processed in parallel. Each run is first reduced to a
transfer matrix. These give the forward and backward messages at run boundaries, so results match
those of the unsplit sequence. See Hassan et al., "Temporal Parallelization of Inference in Hidden
Markov Models" (2021).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltledger.llm.batches import lengths_to_offsets, split_batches, unpack_runs
from voltledger.tasks import register_pickle_by_value

# Sequences are stored as binary arrays of this dtype.
SYMBOL_TYPE = "<u2"
# Maximum number of symbols per run. Affects only performance.
RUN_SYMBOLS = 1024
# Emission pseudocounts per state, distributed in proportion to overall symbol frequency.
PRIOR_EMISSIONS = 100.0

_SYMBOLS_PER_BATCH = 1 << 19
# Rescaling interval. Smoothed probabilities are large enough not to underflow in this many steps.
_STEPS_PER_SCALING = 8

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with parameters ``initial[state]``, ``transition[from, to]`` and ``emission[symbol, state]``."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences_df: DataFrame,
        symbol_probs: np.ndarray,
        states: int,
        min_gain: float,
        seed: int = 0,
    ) -> HiddenMarkovModel:
        """Fit a model to the ``symbols`` column of a materialized DataFrame.

        ``symbol_probs`` holds each symbol's relative frequency, which must be positive. The model
        is initialized with high self-transition probabilities and random emission weights, so
        symbols that occur near each other, such as the words of one language, cluster into a state
        within a few iterations. Training stops when an iteration improves the log10 likelihood per
        symbol by less than ``min_gain``.
        """
        random_weights = (
            np.random.default_rng(seed).gamma(0.1, size=(len(symbol_probs), states))
            + 1e-3
        )
        model = cls(
            np.full(states, 1 / states),
            0.95 * np.eye(states) + 0.05 / states,
            _normalize(
                symbol_probs[:, None] * _normalize(random_weights, axis=1), axis=0
            ),
        )
        prev_log_likelihood = -np.inf
        while True:
            log_likelihood, initial_counts, transition_counts, emission_counts = (
                model.expected_counts(sequences_df)
            )
            model = cls(
                _normalize(initial_counts + 1, axis=0),
                _normalize(transition_counts + 1, axis=1),
                _normalize(
                    emission_counts + PRIOR_EMISSIONS * symbol_probs[:, None], axis=0
                ),
            )
            if (
                not log_likelihood - prev_log_likelihood
                > min_gain * emission_counts.sum()
            ):
                return model
            prev_log_likelihood = log_likelihood

    def expected_counts(self, sequences_df: DataFrame) -> tuple:
        """Return the total log10 likelihood and expected initial, transition and emission counts.

        The statistics are shuffled as rows of a single matrix with one column per state.
        """
        num_states = len(self.initial)
        columns = [f"state_{state}" for state in range(num_states)]
        schema = ", ".join(["line BIGINT", *(f"{column} DOUBLE" for column in columns)])

        def compute_partial_counts(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2 + num_states + len(self.emission), num_states))
            for batch in split_batches(batches, "symbols", 2 * _SYMBOLS_PER_BATCH):
                runs = _PackedSequences.of(*unpack_runs(batch["symbols"], SYMBOL_TYPE))
                counts += np.vstack(self._forward_backward(runs))
            row_indices = np.flatnonzero(counts.any(axis=1))
            yield pa.record_batch(
                [row_indices, *counts[row_indices].T], ["line", *columns]
            )

        totals_df = (
            sequences_df.select("symbols")
            .mapInArrow(compute_partial_counts, schema)
            .groupBy("line")
            .sum(*columns)
        )
        row_indices, *state_totals = (
            column.to_numpy() for column in totals_df.toArrow().columns
        )
        totals = np.zeros((2 + num_states + len(self.emission), num_states))
        totals[row_indices] = np.column_stack(state_totals)
        return (
            totals[0, 0],
            totals[1],
            totals[2 : 2 + num_states],
            totals[2 + num_states :],
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each of the concatenated sequences.

        Uses the scaled forward algorithm. Normalizing the state vector at each step prevents
        underflow, and each scale factor is the probability of a symbol given all earlier ones.
        """
        runs = _PackedSequences.of(symbols, lengths)
        forward_msgs, _ = self._messages(runs)
        run_log_likelihoods = np.zeros(len(runs.owners))
        for _, _, scale in self._forward(runs, forward_msgs):
            run_log_likelihoods[: len(scale)] += np.log10(scale)
        return np.bincount(runs.owners, run_log_likelihoods, len(lengths))

    def _messages(self, runs: _PackedSequences) -> tuple[np.ndarray, np.ndarray]:
        """Compute the forward and backward messages at the boundaries of each run.

        The forward message is the distribution of the run's first state given all earlier symbols.
        The backward message is the relative likelihood of all later symbols given the first state
        after the run.
        """
        forward_msgs = np.tile(self.initial, (len(runs.owners), 1))
        backward_msgs = np.ones_like(forward_msgs)
        if not len(runs.seams):
            return forward_msgs, backward_msgs
        linked_run_ids = np.unique(runs.seams)
        transfers = dict(zip(linked_run_ids, self._transfers(runs, linked_run_ids)))
        for prev_run, next_run in runs.seams:
            forward_msgs[next_run] = _normalize(
                forward_msgs[prev_run] @ transfers[prev_run], axis=0
            )
        for prev_run, next_run in runs.seams[::-1]:
            backward_msgs[prev_run] = _normalize(
                transfers[next_run] @ backward_msgs[next_run], axis=0
            )
        return forward_msgs, backward_msgs

    def _transfers(self, runs: _PackedSequences, run_ids: np.ndarray) -> np.ndarray:
        """Return each given run's transfer matrix, proportional to P(symbols, next state | first state)."""
        num_states = len(self.initial)
        # Indexed by [next state, first state, run] so that each step is one matrix multiplication.
        products = active = np.eye(num_states)[:, :, None].repeat(len(run_ids), axis=2)
        for t, step in enumerate(runs.steps):
            num_active = run_ids.searchsorted(step.stop - step.start)
            products[:, :, num_active : active.shape[2]] = active[:, :, num_active:]
            active = active[:, :, :num_active]
            emission_probs = self.emission.take(
                runs.symbols[step][run_ids[:num_active]], axis=0
            ).T.copy()
            if t % _STEPS_PER_SCALING == 0:
                emission_probs /= active.sum(axis=(0, 1))
            active *= emission_probs[:, None]
            active = (self.transition.T @ active.reshape(num_states, -1)).reshape(
                active.shape
            )
        products[:, :, : active.shape[2]] = active
        return products.T

    def _forward(
        self, runs: _PackedSequences, forward_msgs: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each time step's slice with the active runs' filtered probabilities and scale factors."""
        predicted = forward_msgs
        ones = np.ones(len(self.initial))
        for step in runs.steps:
            joint = self.emission.take(runs.symbols[step], axis=0)
            joint *= predicted[: len(joint)]
            scale = joint @ ones
            joint /= scale[:, None]
            predicted = joint @ self.transition
            yield step, joint, scale

    def _forward_backward(self, runs: _PackedSequences) -> tuple:
        forward_msgs, backward_msgs = self._messages(runs)
        posterior = np.empty((len(runs.symbols), len(self.initial)))
        log_likelihood = np.zeros_like(self.initial)
        for step, filtered, scale in self._forward(runs, forward_msgs):
            posterior[step] = filtered
            log_likelihood[0] += np.log10(scale).sum()

        # A run with a successor is always full length, so it ends at the last time step.
        prev_runs, next_runs = runs.seams.T
        end_indices = prev_runs + (runs.steps[-1].start if runs.steps else 0)
        posterior_ratio = backward_msgs[prev_runs] / (
            backward_msgs[prev_runs] * forward_msgs[next_runs]
        ).sum(axis=1, keepdims=True)
        transition_weights = posterior[end_indices].T @ posterior_ratio
        posterior[end_indices] *= posterior_ratio @ self.transition.T
        for next_step, step in itertools.pairwise(reversed(runs.steps)):
            continuing_probs = posterior[step][: next_step.stop - next_step.start]
            posterior_ratio = posterior[next_step] / (
                continuing_probs @ self.transition
            )
            transition_weights += continuing_probs.T @ posterior_ratio
            continuing_probs *= posterior_ratio @ self.transition.T
        emission_counts = [
            np.bincount(runs.symbols, state_probs, len(self.emission))
            for state_probs in posterior.T
        ]
        initial_counts = np.delete(
            posterior[: len(runs.owners)], next_runs, axis=0
        ).sum(axis=0)
        return (
            log_likelihood,
            initial_counts,
            transition_weights * self.transition,
            np.column_stack(emission_counts),
        )


@dataclass(frozen=True)
class _PackedSequences:
    """Sequences split into runs, which are indexed in descending order of length.

    ``symbols`` is in time-major order, and ``steps`` holds the slice for each time step.
    ``owners`` maps each run to its sequence index. ``seams`` holds (run, successor) index pairs in
    their original sequence order.
    """

    symbols: np.ndarray
    steps: list[slice]
    owners: np.ndarray
    seams: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: np.ndarray) -> _PackedSequences:
        run_counts = -(-lengths // RUN_SYMBOLS)
        sequence_ids = np.arange(len(lengths)).repeat(run_counts)
        run_starts = (
            np.arange(len(sequence_ids)) - lengths_to_offsets(run_counts)[sequence_ids]
        ) * RUN_SYMBOLS
        run_lengths = np.minimum(lengths[sequence_ids] - run_starts, RUN_SYMBOLS)
        longest_first = np.argsort(-run_lengths, kind="stable")
        adjacent_runs = np.argsort(longest_first)[
            np.flatnonzero(run_starts)[:, None] + [-1, 0]
        ]

        active_counts = len(run_lengths) - np.cumsum(np.bincount(run_lengths))[:-1]
        step_offsets = lengths_to_offsets(active_counts)
        times = np.arange(len(active_counts)).repeat(active_counts)
        order = (
            lengths_to_offsets(run_lengths)[longest_first][
                np.arange(len(times)) - step_offsets[times]
            ]
            + times
        )
        steps = list(
            itertools.starmap(slice, itertools.pairwise(step_offsets.tolist()))
        )
        return cls(
            symbols[order].astype(np.intp),
            steps,
            sequence_ids[longest_first],
            adjacent_runs,
        )


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
