"""Build a charging plan that flattens each site's load by shifting charging into idle time.

The plan guarantees that:

* every session receives exactly its actual energy, within its own stay;
* no vehicle charges faster than its actual average rate;
* no site's 15-minute peak increases in any local month, the demand charge billing period.

Months are planned independently. Each iteration updates all sessions at once using only the month's
aggregate load, until the load curve converges. A large month can therefore be split into shards
(``lanes``) whose loads Spark sums between iterations, giving the same plan as iterating in a single
task.

Shards are partitioned once and never reshuffled. Their state can be recomputed from the month's
previous load curves, whose size is bounded by the length of the month, so it is checkpointed
periodically and replayed in between.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr

from voltledger.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    QUARTER_SECONDS,
    local_date,
    local_midnight,
    utc_date,
)
from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import floor_div
from voltledger.marts.load import get_charging_spans
from voltledger.marts.sites import site_zones
from voltledger.operators.joins import join_lookup
from voltledger.operators.sizing import estimate_partitions_uncapped
from voltledger.sources.scratch import materialize
from voltledger.tasks import register_pickle_by_value

SESSIONS_PER_SHARD = 20_000
# A month converges once an iteration reduces its sum of squared loads by less than this fraction.
TOLERANCE = 1e-5
# A longer checkpoint interval trades fewer writes for more replay.
STEPS_PER_CHECKPOINT = 12
# Sharded months planned per batch. Each iteration collects a 24 kB load curve per month.
MONTHS_AT_ONCE = 128
# Target input size for a task that groups sessions by month and plans them: about 100,000 sessions.
PLANNED_TASK_BYTES = 4 * 1024 * 1024
# Plan rows that a task buffers before emitting partial sums.
ROWS_SUMMED_AT_ONCE = 250_000

_MONTH_KEY = ("site", "month_start")
_PART_SCHEMA = (
    "site STRING, month_start DATE, session_id STRING, station_id STRING, "
    "kwh_per_second DOUBLE, span_start BIGINT, span_end BIGINT, departure BIGINT"
)
_PART_COLUMNS = [field.split()[0] for field in _PART_SCHEMA.split(", ")]
_CHECKPOINT_SCHEMA = f"{_PART_SCHEMA}, month_no BIGINT, level DOUBLE, energy BINARY"
_LOAD_SCHEMA = "month_no BIGINT, slot BIGINT, load DOUBLE, present BIGINT"
_PLAN_SCHEMA = (
    f"{_PART_SCHEMA}, first_interval BIGINT, "
    "quarters ARRAY<STRUCT<actual_kwh: DOUBLE, planned_kwh: DOUBLE>>"
)
_ENERGY_COLUMNS = ("actual_kwh", "planned_kwh")
_DAILY_CURVE_SCHEMA = (
    "site STRING, month_start DATE, day DATE, "
    "slot ARRAY<TINYINT>, actual_kwh ARRAY<DOUBLE>, planned_kwh ARRAY<DOUBLE>"
)
# Small enough for the sessions' arrays to stay in the CPU cache across iterations.
_REPLAY_BATCH_SIZE = 500
_NEGLIGIBLE_KWH = 1e-12

register_pickle_by_value(__name__)


def build_charging_plan(
    facts: DataFrame,
    sessions_per_lane: int = SESSIONS_PER_SHARD,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return one row per session and UTC quarter hour with actual or planned charging.

    The plan covers the same sessions as the load curve, and ``actual_kwh`` sums to that curve.
    """
    parts = materialize(_split_sessions_by_month(facts), "parts")
    large_months = (
        parts.groupBy(*_MONTH_KEY)
        .agg(
            *aliased_exprs(
                lanes=f"ceil(count(*) / {sessions_per_lane})",
                first_interval=floor_div("min(span_start)", QUARTER_SECONDS),
                last_interval=floor_div("max(departure) - 1", QUARTER_SECONDS),
            )
        )
        .filter("lanes > 1")
    )
    large_months = materialize(large_months, "crowded")
    small_months = (
        join_lookup(
            parts,
            large_months.select(*_MONTH_KEY),
            _MONTH_KEY,
            "span_start",
            "left_anti",
        )
        .repartition(
            estimate_partitions_uncapped(parts, PLANNED_TASK_BYTES), *_MONTH_KEY
        )
        .groupBy(*_MONTH_KEY)
    )
    plans = [
        small_months.applyInArrow(
            lambda month: _plan_month(month, tolerance), _PLAN_SCHEMA
        )
    ]
    pending_months = large_months.toLocalIterator()
    while months := list(itertools.islice(pending_months, MONTHS_AT_ONCE)):
        plans += _plan_sharded_months(parts, months, tolerance)
    interval_start = f"(first_interval + later) * {QUARTER_SECONDS}"
    return (
        functools.reduce(DataFrame.union, plans)
        .selectExpr("*", "posexplode(quarters) AS (later, quarter)")
        .filter(f"quarter.actual_kwh > 0 OR quarter.planned_kwh > {_NEGLIGIBLE_KWH}")
        .selectExpr(
            *_MONTH_KEY,
            "session_id",
            "station_id",
            f"timestamp_seconds({interval_start}) AS interval_start_utc",
            "quarter.actual_kwh",
            "quarter.planned_kwh",
            "quarter.planned_kwh * 4 AS planned_kw",
            f"kwh_per_second * {HOUR_SECONDS} AS max_kw",
        )
    )


def compute_plan_savings(plan: DataFrame) -> DataFrame:
    """Compute the actual peak, planned peak and relative peak reduction per site and month.

    Tasks pre-aggregate the plan in batches and shuffle one row per site and day, so no task holds
    all of its input in memory. The plan may have any row order and partitioning.
    """
    slot = (
        f"pmod(unix_seconds(interval_start_utc), {DAY_SECONDS}) DIV {QUARTER_SECONDS}"
    )
    intervals = plan.select(
        *_MONTH_KEY,
        *aliased_exprs(day=utc_date("interval_start_utc"), slot=f"tinyint({slot})"),
        *_ENERGY_COLUMNS,
    )
    curves = (
        intervals.mapInArrow(_aggregate_daily_curves, _DAILY_CURVE_SCHEMA)
        .repartition(estimate_partitions_uncapped(intervals), *_MONTH_KEY)
        .selectExpr(
            *_MONTH_KEY, "day", "inline(arrays_zip(slot, actual_kwh, planned_kwh))"
        )
        .groupBy(*_MONTH_KEY, "day", "slot")
        .agg(
            *aliased_exprs(actual_kwh="sum(actual_kwh)", planned_kwh="sum(planned_kwh)")
        )
    )
    return curves.groupBy(*_MONTH_KEY).agg(
        *aliased_exprs(
            energy_kwh="sum(actual_kwh)",
            actual_peak_kw="max(actual_kwh) * 4",
            planned_peak_kw="max(planned_kwh) * 4",
            peak_reduction="1 - try_divide(max(planned_kwh), max(actual_kwh))",
        )
    )


def _aggregate_daily_curves(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial energy sums per quarter hour, as lists per site, month and UTC day."""
    day_key = [*_MONTH_KEY, "day"]
    list_cols = ["slot", *(f"{name}_sum" for name in _ENERGY_COLUMNS)]
    for table in _pieces(batches, ROWS_SUMMED_AT_ONCE):
        yield from (
            table.group_by([*day_key, "slot"], use_threads=False)
            .aggregate([(name, "sum") for name in _ENERGY_COLUMNS])
            .group_by(day_key, use_threads=False)
            .aggregate([(name, "list") for name in list_cols])
            .select([*day_key, *(f"{name}_list" for name in list_cols)])
            .rename_columns([*day_key, "slot", *_ENERGY_COLUMNS])
            .to_batches()
        )


def _pieces(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Buffer ``batches`` into tables of approximately ``rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_sessions_by_month(facts: DataFrame) -> DataFrame:
    """Split sessions at the first quarter hour of each local month in which they charge."""

    def to_local_month(epoch_seconds: str) -> str:
        return f"trunc({local_date(f'timestamp_seconds({epoch_seconds})', 'timezone')}, 'MM')"

    def get_first_interval_start(day: str) -> str:
        midnight = f"unix_seconds({local_midnight(day, 'timezone')})"
        return f"ceil({midnight} / {QUARTER_SECONDS}) * {QUARTER_SECONDS}"

    first_month = to_local_month(f"span_start - {QUARTER_SECONDS}")
    last_month = to_local_month("span_end")
    start = get_first_interval_start("month_start")
    end = get_first_interval_start("add_months(month_start, 1)")
    spans = join_lookup(
        get_charging_spans(facts).drop("timezone"),
        site_zones(facts),
        ["site"],
        "span_start",
    )
    months = spans.selectExpr(
        "*",
        f"explode(sequence({first_month}, {last_month}, INTERVAL 1 MONTH)) AS month_start",
    )
    return months.selectExpr(
        *_MONTH_KEY,
        "session_id",
        "station_id",
        "kwh_delivered / (span_end - span_start) AS kwh_per_second",
        f"greatest(span_start, {start}) AS span_start",
        f"least(span_end, {end}) AS span_end",
        f"least(unix_seconds(disconnected_at_utc), {end}) AS departure",
    ).filter("span_end > span_start")


@dataclass(frozen=True)
class _IterationHistory:
    """A month's slot range and the input ``loads`` of each iteration since the last checkpoint."""

    first_interval: int
    slots: int
    present: np.ndarray | None = None
    loads: tuple[np.ndarray, ...] = ()
    squares: float = np.inf

    def continued(self, load: np.ndarray, present: np.ndarray) -> _IterationHistory:
        return replace(
            self, present=present, loads=(*self.loads, load), squares=load @ load
        )


def _has_converged(prev_sum_squares: float, load: np.ndarray, tolerance: float) -> bool:
    sum_squares = load @ load
    return not prev_sum_squares - sum_squares > tolerance * sum_squares


def _plan_month(parts: pa.Table, tolerance: float) -> pa.Table:
    shard = _SessionShard(parts.sort_by("session_id"))
    slot = shard.interval - shard.interval.min()
    weights = 1 / np.bincount(slot)[slot]
    sum_squares = np.inf
    while not _has_converged(
        sum_squares, load := np.bincount(slot, shard.energy), tolerance
    ):
        shard.step(slot, load, weights)
        sum_squares = load @ load
    return shard.as_plan()


def _plan_sharded_months(
    parts: DataFrame, months: Sequence[Row], tolerance: float
) -> list[DataFrame]:
    """Plan ``months`` with one Spark job per iteration, returning plans in order of convergence."""
    shards = _partition_by_shard(parts, months)
    plans = []
    active = {
        month_no: _IterationHistory(
            month.first_interval, month.last_interval - month.first_interval + 1
        )
        for month_no, month in enumerate(months)
    }
    while True:
        shards = materialize(shards, "lanes")
        converged = {}
        for _ in range(STEPS_PER_CHECKPOINT):
            for month_no, (load, session_counts) in _aggregate_slot_loads(
                shards, active
            ).items():
                if _has_converged(active[month_no].squares, load, tolerance):
                    converged[month_no] = active.pop(month_no)
                else:
                    active[month_no] = active[month_no].continued(load, session_counts)
            if not active:
                return [
                    *plans,
                    _advance_shards(
                        shards, converged, _SessionShard.as_plan, _PLAN_SCHEMA
                    ),
                ]
        if converged:
            plans.append(
                _advance_shards(shards, converged, _SessionShard.as_plan, _PLAN_SCHEMA)
            )
        shards = _advance_shards(
            shards, active, _SessionShard.as_checkpoint, _CHECKPOINT_SCHEMA
        )
        active = {
            month_no: replace(history, loads=()) for month_no, history in active.items()
        }


def _partition_by_shard(parts: DataFrame, months: Sequence[Row]) -> DataFrame:
    """Filter ``parts`` to ``months``, add ``month_no`` and create one partition per shard."""
    *shard_offsets, num_shards = itertools.accumulate(
        (month.lanes for month in months), initial=0
    )
    month_lookup = pa.Table.from_pylist(
        [
            month.asDict()
            | {"month_no": month_no, "first_lane": shard_offsets[month_no]}
            for month_no, month in enumerate(months)
        ]
    )
    return (
        parts.join(
            broadcast(parts.sparkSession.createDataFrame(month_lookup)),
            list(_MONTH_KEY),
        )
        .repartitionById(
            num_shards, expr("int(first_lane + pmod(xxhash64(session_id), lanes))")
        )
        .select(*_PART_COLUMNS, "month_no")
    )


def _aggregate_slot_loads(
    lanes: DataFrame, histories: dict[int, _IterationHistory]
) -> dict[int, np.ndarray]:
    """Return each month's load and session count per slot after replaying its history."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loads, session_counts = {}, {}
        for month_no, shard, slot in _replay_iterations(batches, histories):
            num_slots = histories[month_no].slots
            loads[month_no] = loads.get(month_no, 0) + np.bincount(
                slot, shard.energy, num_slots
            )
            session_counts[month_no] = session_counts.get(month_no, 0) + np.bincount(
                slot, minlength=num_slots
            )
        for month_no, load in loads.items():
            columns = [
                np.full(len(load), month_no),
                np.arange(len(load)),
                load,
                session_counts[month_no],
            ]
            yield pa.record_batch(
                columns, names=["month_no", "slot", "load", "present"]
            )

    totals = (
        _filter_by_months(lanes, histories)
        .drop(*_MONTH_KEY, "session_id", "station_id")
        .mapInArrow(compute_partial_sums, _LOAD_SCHEMA)
        .groupBy("month_no", "slot")
        .agg(*aliased_exprs(load="sum(load)", present="sum(present)"))
        .toArrow()
        .sort_by("slot")
    )
    month_numbers = totals["month_no"].to_numpy()
    curves = np.array([totals["load"], totals["present"]])
    return {
        month_no: curves.compress(month_numbers == month_no, axis=1)
        for month_no in histories
    }


def _advance_shards(
    lanes: DataFrame,
    histories: dict[int, _IterationHistory],
    to_table: Callable[[_SessionShard], pa.Table],
    schema: str,
) -> DataFrame:
    """Replay ``histories`` on their months' shards and convert the results with ``to_table``."""

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard, _ in _replay_iterations(batches, histories):
            yield from to_table(shard).to_batches()

    return _filter_by_months(lanes, histories).mapInArrow(replay_partition, schema)


def _filter_by_months(
    lanes: DataFrame, histories: dict[int, _IterationHistory]
) -> DataFrame:
    return lanes.filter(col("month_no").isin(list(histories)))


def _replay_iterations(
    batches: Iterator[pa.RecordBatch], histories: dict[int, _IterationHistory]
) -> Iterator[tuple[int, _SessionShard, np.ndarray]]:
    """Replay ``histories`` on small batches of sessions, yielding (month number, shard, slots)."""
    for batch in batches:
        month_numbers = batch["month_no"].to_numpy()
        for month_no in np.unique(month_numbers).tolist():
            history = histories[month_no]
            month_parts = pa.table(batch).filter(month_numbers == month_no)
            for start in range(0, len(month_parts), _REPLAY_BATCH_SIZE):
                shard = _SessionShard(month_parts.slice(start, _REPLAY_BATCH_SIZE))
                slot = shard.interval - history.first_interval
                weights = 1 / history.present[slot] if history.loads else None
                for load in history.loads:
                    shard.step(slot, load, weights)
                yield month_no, shard, slot


class _SessionShard:
    """A subset of one month's sessions, with an array entry for each quarter hour of each stay."""

    def __init__(self, parts: pa.Table):
        self.parts = parts
        arrival, charge_end, departure, rate = (
            parts[name].to_numpy()
            for name in ("span_start", "span_end", "departure", "kwh_per_second")
        )
        self.first = arrival // QUARTER_SECONDS
        self.lengths = (departure - 1) // QUARTER_SECONDS - self.first + 1
        self.offsets = np.concatenate([[0], self.lengths.cumsum()])
        session_idx = np.repeat(np.arange(len(parts)), self.lengths)
        self.interval = (
            self.first[session_idx]
            + np.arange(len(session_idx))
            - self.offsets[session_idx]
        )

        def compute_interval_energy(end: np.ndarray) -> np.ndarray:
            overlap_start = np.maximum(
                arrival[session_idx], self.interval * QUARTER_SECONDS
            )
            overlap_end = np.minimum(
                end[session_idx], (self.interval + 1) * QUARTER_SECONDS
            )
            return rate[session_idx] * np.maximum(overlap_end - overlap_start, 0)

        self.actual = compute_interval_energy(charge_end)
        self.capacity = compute_interval_energy(departure)
        self.energy, self.level = self.actual, None
        if "energy" in parts.column_names:
            self.energy = np.frombuffer(b"".join(parts["energy"].to_numpy()))
            self.level = parts["level"].to_numpy()

    def step(self, slot: np.ndarray, load: np.ndarray, part: np.ndarray):
        """Run one water-filling iteration, shifting energy from high-load to low-load slots.

        Each session has a water level. Its proposed change per slot is the gap between that level
        and the slot's ``load``, weighted by ``part`` (1 / sessions in the slot). Increases and
        decreases are scaled to match, conserving the session's energy. A slot's new load is then a
        weighted mean of its old load and the levels, so the peak never increases and every
        iteration yields a feasible plan.
        """
        sum_by_session = functools.partial(np.add.reduceat, indices=self.offsets[:-1])
        slot_load = load[slot]
        lengths = self.lengths
        total_weight = sum_by_session(part)
        level = (
            sum_by_session(part * slot_load) / total_weight
            if self.level is None
            else self.level
        )
        level = np.minimum(level, load.max())
        gaps = part * (level.repeat(lengths) - slot_load)
        proposed_delta = np.clip(gaps, -self.energy, self.capacity - self.energy)
        increase = np.maximum(proposed_delta, 0)
        decrease = increase - proposed_delta
        total_increase = sum_by_session(increase)
        total_decrease = sum_by_session(decrease)
        shifted_energy = np.minimum(total_increase, total_decrease)
        delta = increase * (shifted_energy / np.maximum(total_increase, 1e-300)).repeat(
            lengths
        )
        delta -= decrease * (
            shifted_energy / np.maximum(total_decrease, 1e-300)
        ).repeat(lengths)
        self.energy = np.clip(self.energy + delta, 0, self.capacity)
        self.level = level + (total_decrease - total_increase) / total_weight

    def as_checkpoint(self) -> pa.Table:
        """Return one row per session, with energies as binary that Spark copies without decoding."""
        byte_offsets = (self.offsets * self.energy.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.energy)]
        energy = pa.Array.from_buffers(pa.binary(), len(self.parts), buffers)
        table = self.parts.select([*_PART_COLUMNS, "month_no"])
        return table.append_column("level", [self.level]).append_column(
            "energy", energy
        )

    def as_plan(self) -> pa.Table:
        energies = pa.StructArray.from_arrays(
            [self.actual, self.energy], ["actual_kwh", "planned_kwh"]
        )
        table = self.parts.select(_PART_COLUMNS).append_column(
            "first_interval", [self.first]
        )
        return table.append_column(
            "quarters", pa.ListArray.from_arrays(self.offsets, energies)
        )
