"""Compute the lowest constant power limit at which a site can still deliver all its energy.

The limit is the maximum density over all time spans, where a span's density is the energy of the
stays (connection intervals) fully contained in it, divided by its duration. A small site is solved
in one task. A large site is partitioned into time blocks as long as its longest stay:

* For a span that covers a whole block, the energy is that due by its end minus that released before
  its start. The densest such span is found in Spark using cumulative sums.
* Any other span lies within a window of two adjacent blocks, and each window is solved separately.

An oversized window is first coarsened, without changing its result:

1. Aggregate its stays by start and end bin, giving a table bounded in size by the window's length.
2. Use bounds from that table to prune bins that cannot contain an endpoint of the densest span.
3. Extend stays across the pruned bins, then merge those that become identical by summing energy.

This repeats with finer bins until few stays remain.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltledger.functions.clock import HOUR_SECONDS
from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import floor_div
from voltledger.operators.joins import join_lookup
from voltledger.operators.sizing import get_shuffle_partitions
from voltledger.sources.scratch import materialize
from voltledger.tasks import register_pickle_by_value

MAX_STAYS_PER_TASK = 20_000
BIN_SECONDS = (3600, 600, 60, 6)

_WINDOW_KEY = ("site", "window")
_BIN_TARGET_SCHEMA = (
    "site STRING, window BIGINT, edge STRING, bin BIGINT, target BIGINT"
)
_TILE_SIZE = 128
_SAFETY_FACTOR = 1 - 1e-9

register_pickle_by_value(__name__)


def compute_lowest_site_cap(
    sessions: DataFrame, max_stays_per_task: int = MAX_STAYS_PER_TASK
) -> DataFrame:
    """Return each site's count of ``sessions`` with energy, ``energy_kwh`` and ``lowest_cap_kw``."""
    stays = sessions.selectExpr(
        "site",
        "unix_seconds(connection_time) AS since",
        "unix_seconds(disconnect_time) AS until",
        "kwh_delivered AS energy",
    ).filter("energy > 0 AND until > since")
    agg_exprs = aliased_exprs(
        sessions="count(*)",
        energy_kwh="sum(energy)",
        origin="min(since)",
        block_seconds=f"greatest(max(until - since), {HOUR_SECONDS})",
    )
    sites = materialize(stays.groupBy("site").agg(*agg_exprs), "sites")
    large_sites = sites.filter(f"sessions > {max_stays_per_task}").drop(
        "sessions", "energy_kwh"
    )
    small_site_stays = join_lookup(
        stays, large_sites, ["site"], "since", "left_anti"
    ).selectExpr("*", "0L AS window")
    densities = _find_max_window_density(small_site_stays)
    if not large_sites.isEmpty():
        large_site_stays = join_lookup(
            stays, large_sites, ["site"], "since"
        ).selectExpr(
            "site",
            "since - origin AS since",
            "until - origin AS until",
            "energy",
            "block_seconds",
        )
        window_ids = (
            "explode(sequence(until DIV block_seconds - 1, since DIV block_seconds))"
        )
        windows = large_site_stays.selectExpr(*stays.columns, f"{window_ids} AS window")
        window_densities = _find_max_window_density(
            _coarsen_oversized_windows(windows, max_stays_per_task)
        )
        densities = densities.unionByName(
            _find_max_overall_density(large_site_stays, window_densities)
        )
    return sites.join(densities, "site").selectExpr(
        "site", "sessions", "energy_kwh", f"density * {HOUR_SECONDS} AS lowest_cap_kw"
    )


def _group_by_window(df: DataFrame):
    return df.repartition(get_shuffle_partitions(df), *_WINDOW_KEY).groupBy(
        *_WINDOW_KEY
    )


def _find_max_window_density(stays: DataFrame) -> DataFrame:
    """Return each site's maximum ``density``, in kWh per second, within any of its windows."""
    window_densities = _group_by_window(stays).applyInArrow(
        _solve_window, "site STRING, density DOUBLE"
    )
    return window_densities.groupBy("site").agg(*aliased_exprs(density="max(density)"))


def _find_max_overall_density(stays: DataFrame, densities: DataFrame) -> DataFrame:
    """Update ``densities`` with any denser spans that cross a block boundary.

    Uses Dinkelbach's method: the span with the largest surplus over the current density gives the
    next, higher density. The cumulative sums never overestimate a span's energy, and are exact when
    it covers a whole block.
    """
    block_window = "OVER (PARTITION BY site, block ORDER BY second)"
    events = materialize(
        stays.selectExpr(
            "*",
            "stack(2, since, energy, 0D, until, 0D, energy) AS (second, released, due)",
        )
        .groupBy("site", "second", *aliased_exprs(block="second DIV block_seconds"))
        .agg(*aliased_exprs(released="sum(released)", due="sum(due)"))
        .select(
            "*",
            *aliased_exprs(
                before=f"sum(released) {block_window} - released",
                by=f"sum(due) {block_window}",
            ),
        ),
        "moments",
    )
    preceding_window = "OVER (PARTITION BY site ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    while True:
        densities = materialize(densities, "densities")
        if "has_risen" in densities.columns and densities.filter("has_risen").isEmpty():
            return densities.drop("has_risen")
        blocks = (
            join_lookup(events, densities, ["site"], "second")
            .groupBy("site", "density", "block")
            .agg(
                *aliased_exprs(
                    opens="min_by(struct(second, before), before - density * second)",
                    closes="max_by(struct(second, by), by - density * second)",
                    released="sum(released)",
                    due="sum(due)",
                )
            )
            .selectExpr(
                "*",
                f"opens.before + coalesce(sum(released) {preceding_window}, 0) AS before",
                f"closes.by + coalesce(sum(due) {preceding_window}, 0) AS by",
            )
        )
        best_start = f"min_by(struct(opens.second, before), before - density * opens.second) {preceding_window}"
        max_density = "max((by - start.before) / (closes.second - start.second))"
        densities = (
            blocks.select("*", *aliased_exprs(start=best_start))
            .groupBy("site", *aliased_exprs(known="density"))
            .agg(*aliased_exprs(reached=max_density))
            .selectExpr(
                "site",
                "greatest(known, reached) AS density",
                "coalesce(reached > known * (1 + 1e-12), false) AS has_risen",
            )
        )


def _coarsen_oversized_windows(stays: DataFrame, max_stays_per_task: int) -> DataFrame:
    small_window_dfs = []
    for bin_seconds in BIN_SECONDS:
        sizes = stays.groupBy(*_WINDOW_KEY).agg(
            *aliased_exprs(crowded=f"count(*) > {max_stays_per_task}")
        )
        oversized = materialize(sizes.filter("crowded"), "crowded")
        if oversized.isEmpty():
            break
        small_window_dfs.append(
            join_lookup(stays, oversized, _WINDOW_KEY, "since", "left_anti")
        )
        stays = _coarsen_stays(
            join_lookup(stays, oversized, _WINDOW_KEY, "since", "left_semi"),
            bin_seconds,
        )
    return functools.reduce(DataFrame.unionByName, small_window_dfs, stays)


def _coarsen_stays(stays: DataFrame, bin_seconds: int) -> DataFrame:
    binned = stays.select(
        "*",
        *aliased_exprs(
            since_bin=floor_div("since", bin_seconds),
            until_bin=floor_div("until", bin_seconds),
        ),
    )
    cells = binned.groupBy(*_WINDOW_KEY, "since_bin", "until_bin").agg(
        *aliased_exprs(
            energy="sum(energy)",
            power="sum(energy / (until - since))",
            since="min(since)",
            latest_since="max(since)",
            earliest_until="min(until)",
            until="max(until)",
        )
    )
    targets = materialize(
        _group_by_window(cells).applyInArrow(_compute_bin_targets, _BIN_TARGET_SCHEMA),
        "moves",
    )
    for edge in ("since", "until"):
        join_keys = [*_WINDOW_KEY, f"{edge}_bin"]
        edge_targets = targets.filter(f"edge = '{edge}'").selectExpr(
            *_WINDOW_KEY, f"bin AS {edge}_bin", f"target AS {edge}_target"
        )
        binned = join_lookup(
            binned, edge_targets, join_keys, "since, until", "left", lanes=4
        )
    extended = binned.groupBy(
        *_WINDOW_KEY,
        *aliased_exprs(
            since="coalesce(since_target, since)", until="coalesce(until_target, until)"
        ),
    )
    return materialize(extended.agg(*aliased_exprs(energy="sum(energy)")), "stays")


def _solve_window(stays: pa.Table) -> pa.Table:
    spans = _SpanEnergies(
        *(stays[name].to_numpy() for name in ("since", "until", "energy"))
    )
    density = spans.highest_density(spans.starts, spans.ends)
    return pa.table({"site": stays["site"][:1], "density": [density]})


def _compute_bin_targets(cells: pa.Table) -> pa.Table:
    """Map each pruned bin to the time that its stays can be extended to.

    A bin is pruned if it cannot contain an endpoint of the densest span. Extending a stay can only
    lower densities, and does not affect spans with endpoints in the remaining bins.
    """
    columns = {
        name: cells[name].to_numpy() for name in cells.column_names if name != "site"
    }
    spans = _SpanEnergies(columns["since_bin"], columns["until_bin"], columns["energy"])
    outer_starts = _reduce_by_bin(np.minimum, columns["since_bin"], columns["since"])
    outer_ends = _reduce_by_bin(np.maximum, columns["until_bin"], columns["until"])
    is_candidate_start, is_candidate_end = spans.edges_that_may_reach(
        spans.highest_density(outer_starts, outer_ends) * _SAFETY_FACTOR,
        _reduce_by_bin(np.maximum, columns["since_bin"], columns["latest_since"]),
        _reduce_by_bin(np.minimum, columns["until_bin"], columns["earliest_until"]),
        columns["power"],
    )
    start_targets = outer_starts[_find_run_starts(~is_candidate_start)]
    end_targets = outer_ends[::-1][_find_run_starts(~is_candidate_end[::-1])][::-1]
    edges = ["since"] * len(start_targets) + ["until"] * len(end_targets)
    targets = pa.table(
        {
            **{key: pa.repeat(cells[key][0], len(edges)) for key in _WINDOW_KEY},
            "edge": edges,
            "bin": np.concatenate([spans.starts, spans.ends]),
            "target": np.concatenate([start_targets, end_targets]),
        }
    )
    return targets.filter(~np.concatenate([is_candidate_start, is_candidate_end]))


def _reduce_by_bin(
    reducer: np.ufunc, bins: np.ndarray, values: np.ndarray
) -> np.ndarray:
    order = np.argsort(bins)
    return reducer.reduceat(values[order], np.unique(bins[order], return_index=True)[1])


def _find_run_starts(flags: np.ndarray) -> np.ndarray:
    """Return, for each position, the start index of its run of equal flags."""
    is_run_start = np.concatenate([[True], flags[1:] != flags[:-1]])
    return np.maximum.accumulate(np.where(is_run_start, np.arange(len(flags)), 0))


class _SpanEnergies:
    """The energy required between any pair of a window's distinct ``starts`` and ``ends``.

    If a span ends after all stays that began before it, its energy is that due by its end minus
    that released before its start. Only shorter spans need a summed-area table, which is built for
    one tile of starts at a time.
    """

    def __init__(self, since: np.ndarray, until: np.ndarray, energy: np.ndarray):
        self._order = np.argsort(since)
        self._energy = energy
        self.starts, self._first_stay, self._row = np.unique(
            since[self._order], return_index=True, return_inverse=True
        )
        self.ends, self._column = np.unique(until[self._order], return_inverse=True)
        released = np.bincount(self._row, energy[self._order])
        self._released_before = released.cumsum() - released
        self._due_by = np.bincount(self._column, energy[self._order]).cumsum()
        self._first_end_from = np.minimum.accumulate(self._column[::-1])[::-1]
        last_end = np.maximum.accumulate(
            np.maximum.reduceat(self._column, self._first_stay)
        )
        rows = np.arange(len(self.starts))
        self._long_from = last_end[
            np.minimum(rows - rows % _TILE_SIZE + _TILE_SIZE - 1, rows[-1])
        ]

    def highest_density(self, start_times: np.ndarray, end_times: np.ndarray) -> float:
        """Return the maximum energy per second of any span, given each start and end time."""
        max_density = 0.0
        for rows, columns, energy in self._short_spans(self._energy):
            durations = end_times[columns] - start_times[rows, None]
            max_density = max(max_density, (energy / np.maximum(durations, 1)).max())
        # Dinkelbach's method: take the long span with the largest surplus until density converges.
        while True:
            start_surplus, end_surplus = self._surpluses(
                max_density, start_times, end_times
            )
            row = np.argmax(_suffix_max(end_surplus)[self._long_from] - start_surplus)
            column = self._long_from[row] + np.argmax(
                end_surplus[self._long_from[row] :]
            )
            energy = self._due_by[column] - self._released_before[row]
            density = energy / (end_times[column] - start_times[row])
            if not density > max_density:
                return float(max_density)
            max_density = density

    def edges_that_may_reach(
        self,
        density: float,
        start_times: np.ndarray,
        end_times: np.ndarray,
        power: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the starts and ends that could bound a span of at least ``density``.

        ``start_times`` and ``end_times`` are each bin's latest start and earliest end. A span's
        density cannot exceed the summed mean ``power`` of its stays, which gives an upper bound for
        spans whose start and end bins touch.
        """
        start_surplus, end_surplus = self._surpluses(density, start_times, end_times)
        is_candidate_start = _suffix_max(end_surplus)[self._long_from] >= start_surplus
        min_start_surplus = np.full(len(self.ends), np.inf)
        np.minimum.at(min_start_surplus, self._long_from, start_surplus)
        is_candidate_end = end_surplus >= np.minimum.accumulate(min_start_surplus)
        for (rows, columns, energy), (_, _, upper_bound) in zip(
            self._short_spans(self._energy), self._short_spans(power)
        ):
            durations = end_times[columns] - start_times[rows, None]
            is_candidate = (energy >= density * durations) & (upper_bound >= density)
            is_candidate_start[rows] |= is_candidate.any(axis=1)
            is_candidate_end[columns] |= is_candidate.any(axis=0)
        return is_candidate_start, is_candidate_end

    def _surpluses(
        self, density: float, start_times: np.ndarray, end_times: np.ndarray
    ):
        origin = start_times[0]
        return (
            self._released_before - density * (start_times - origin),
            self._due_by - density * (end_times - origin),
        )

    def _short_spans(
        self, values: np.ndarray
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield one table per tile with ``values`` summed over the stays inside each short span."""
        values = values[self._order]
        for top in range(0, len(self.starts), _TILE_SIZE):
            height = min(_TILE_SIZE, len(self.starts) - top)
            first_stay = self._first_stay[top]
            left = self._first_end_from[first_stay]
            right = self._long_from[top]
            stays = np.arange(
                first_stay, np.searchsorted(self._first_end_from, right, side="right")
            )
            stays = stays[self._column[stays] <= right]
            width = right - left + 1
            row = np.minimum(self._row[stays] - top, height - 1)
            cell = row * width + self._column[stays] - left
            grid = np.bincount(cell, values[stays], height * width).reshape(
                height, width
            )
            span_sums = grid[::-1].cumsum(axis=0)[::-1].cumsum(axis=1)
            yield slice(top, top + height), slice(left, right + 1), span_sums


def _suffix_max(values: np.ndarray) -> np.ndarray:
    """Return the maximum value at or after each position."""
    return np.maximum.accumulate(values[::-1])[::-1]
