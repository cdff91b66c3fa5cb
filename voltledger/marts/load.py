"""The load curve: each site's power per 15-minute interval, derived from session totals.

A session's energy is prorated over its charging time, so the curve's total equals the delivered
energy. Intervals without charging have no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltledger.functions.clock import (
    DAY_SECONDS,
    QUARTER_SECONDS,
    seconds_to_wall_clock,
    seconds_to_date,
    local_seconds,
    slot_of_day,
    wall_clock,
)
from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import double, round_half_up
from voltledger.marts.sites import site_zones
from voltledger.operators.intervals import (
    INTERVALS_PER_BLOCK,
    sum_into_blocks,
    unpack_blocks,
)
from voltledger.operators.joins import join_lookup

LOAD_KEY = ("site", "interval_start_utc")
LOAD_MEASURES = ("charging_sessions", "energy_kwh", "power_kw")
LOAD_COLUMNS = (*LOAD_KEY, "interval_start_local", *LOAD_MEASURES)

CONTRIBUTES_LOAD = "(kwh_delivered > 0 AND charging_done_at_utc > connected_at_utc)"

# The tolerance of 0.1% of delivered energy plus 0.01 kWh allows for rounding in the stored curve.
IS_ENERGY_CONSERVED = (
    "coalesce(abs(load_kwh - delivered_kwh) <= 0.001D * delivered_kwh + 0.01D, false)"
)


def get_charging_spans(facts_df: DataFrame) -> DataFrame:
    """Return sessions that contribute load, with ``span_start`` and ``span_end`` in epoch seconds."""
    return facts_df.filter(CONTRIBUTES_LOAD).select(
        "*",
        *aliased_exprs(
            span_start="unix_seconds(connected_at_utc)",
            span_end="unix_seconds(charging_done_at_utc)",
            energy_kwh="kwh_delivered",
            charging_sessions="1L",
        ),
    )


def build_load_curve(
    facts_df: DataFrame, interval_minutes: int = 15, part: str | None = None
) -> DataFrame:
    """Aggregate session count, energy and power per site and UTC interval.

    ``part`` is an optional SQL predicate on sessions. Subtotals for the matching sessions are added
    as ``part_sessions`` and ``part_kwh``.
    """
    spans_df = get_charging_spans(facts_df)
    prorated_cols = ["energy_kwh"]
    repeated_cols = ["charging_sessions"]
    if part:
        spans_df = spans_df.select(
            "*",
            *aliased_exprs(
                part_kwh=f"if({part}, energy_kwh, 0)", part_sessions=f"if({part}, 1, 0)"
            ),
        )
        prorated_cols.append("part_kwh")
        repeated_cols.append("part_sessions")
    blocks_df = sum_into_blocks(
        spans_df, ["site"], prorated_cols, repeated_cols, seconds=interval_minutes * 60
    )
    curve_df = _with_power(blocks_df, interval_minutes)
    return curve_df.select(
        *LOAD_KEY, *LOAD_MEASURES, *repeated_cols[1:], *prorated_cols[1:]
    )


def local_load(
    facts_df: DataFrame,
    interval_minutes: int = 15,
    only: str = "true",
    zones: DataFrame | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Build the load curve in site-local time: the mart's columns plus ``local_date`` and ``slot``.

    ``only`` is a SQL predicate that filters the sessions contributing load. Unless ``zones`` is
    provided, site time zones are derived from the unfiltered sessions. If ``ranges`` is set, the
    curve is range-partitioned by site and time into that many partitions.
    """
    interval_seconds = interval_minutes * 60
    zones = site_zones(facts_df) if zones is None else zones
    spans_df = get_charging_spans(facts_df.filter(only))
    blocks_df = sum_into_blocks(
        spans_df,
        ["site"],
        ["energy_kwh"],
        ["charging_sessions"],
        seconds=interval_seconds,
    )
    with_timezone_df = join_lookup(blocks_df, zones, ["site"], spread_by="block_start")
    if ranges:
        with_timezone_df = with_timezone_df.repartitionByRange(
            ranges, "site", "block_start"
        )
    # Time zone lookups by name are expensive, so resolve the UTC offset per block. Fall back to
    # per-interval lookups only when the offset changes within the block (e.g. a DST transition).
    with_offsets_df = with_timezone_df.selectExpr(
        "*",
        f"{_utc_offset('block_start')} AS first_offset",
        f"{_utc_offset(f'block_start + {interval_seconds * INTERVALS_PER_BLOCK}')} AS last_offset",
    )
    offset_expr = (
        f"if(first_offset = last_offset, first_offset, {_utc_offset('interval_start')})"
    )
    curve_df = _with_power(
        with_offsets_df,
        interval_minutes,
        local_second=f"interval_start + {offset_expr}",
    )
    return curve_df.select(
        *LOAD_KEY,
        *aliased_exprs(interval_start_local=seconds_to_wall_clock("local_second")),
        *LOAD_MEASURES,
        *aliased_exprs(
            local_date=seconds_to_date("local_second"),
            slot=f"pmod(local_second, {DAY_SECONDS}) DIV {QUARTER_SECONDS}",
        ),
    )


def site_load(
    facts_df: DataFrame,
    interval_minutes: int = 15,
    ranges: int | None = None,
    zones: DataFrame | None = None,
) -> DataFrame:
    """Build the load mart: the load curve with each interval's start in site-local time."""
    return local_load(facts_df, interval_minutes, zones=zones, ranges=ranges).select(
        *LOAD_COLUMNS
    )


def with_local_start(curve_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the load mart's columns, then ``extra_cols``, from a curve with a ``timezone`` column."""
    local_start_cols = aliased_exprs(
        interval_start_local=wall_clock("interval_start_utc", "timezone")
    )
    return curve_df.select(*LOAD_KEY, *local_start_cols, *LOAD_MEASURES, *extra_cols)


def with_local_slots(load_df: DataFrame) -> DataFrame:
    """Add ``local_date`` and ``slot`` to a stored load mart to match the ``local_load`` schema."""
    return load_df.select(
        "*",
        *aliased_exprs(
            local_date="date(interval_start_local)",
            slot=slot_of_day("interval_start_local"),
        ),
    )


def aggregate_delivered_energy(facts_df: DataFrame) -> DataFrame:
    """Aggregate session counts and the energy included in and excluded from each site's load curve.

    ``delivered_kwh`` is null for a site without load.
    """
    excluded_predicate = f"{CONTRIBUTES_LOAD} IS NOT TRUE"
    return facts_df.groupBy("site").agg(
        *aliased_exprs(
            sessions="count(*)",
            delivered_kwh=f"sum(kwh_delivered) FILTER (WHERE {CONTRIBUTES_LOAD})",
            unspread_sessions=f"count_if({excluded_predicate})",
            unspread_kwh=f"coalesce(sum(kwh_delivered) FILTER (WHERE {excluded_predicate}), 0)",
        )
    )


def reconcile_energy(facts_df: DataFrame, load_df: DataFrame) -> DataFrame:
    """Reconcile a load table's energy against the sessions' delivered energy, per site."""
    load_totals_df = load_df.groupBy("site").agg(
        *aliased_exprs(load_kwh="sum(energy_kwh)", intervals="count(*)")
    )
    delivered_df = aggregate_delivered_energy(facts_df).filter(
        "delivered_kwh IS NOT NULL"
    )
    joined_df = delivered_df.join(load_totals_df, "site", "left")
    return joined_df.select(
        "site",
        "delivered_kwh",
        "load_kwh",
        *aliased_exprs(
            intervals="coalesce(intervals, 0)", conserved=IS_ENERGY_CONSERVED
        ),
        "unspread_sessions",
        "unspread_kwh",
    )


def value_at_peak(value_expr: str) -> str:
    """Return a SQL aggregate for ``value_expr`` in the interval with the highest power.

    Power is compared at its stored precision, and ties resolve to the earliest interval. Power and
    time are packed into one numeric key, since ordering by a struct would force a sort-based
    aggregation. This requires each group to lie within 4096 quarter hours (about 42 days).
    """
    scaled_power = f"bigint(rint({round_half_up('power_kw', 4)} * 10000))"
    interval_index = f"unix_seconds(interval_start_utc) DIV {QUARTER_SECONDS}"
    return f"max_by({value_expr}, {scaled_power} * 4096 - {interval_index})"


def _with_power(
    blocks_df: DataFrame, interval_minutes: int, **extra_exprs: str
) -> DataFrame:
    return unpack_blocks(blocks_df).select(
        "*",
        *aliased_exprs(
            interval_start_utc="timestamp_seconds(interval_start)",
            power_kw=f"energy_kwh * {double(60 / interval_minutes)}",
            **extra_exprs,
        ),
    )


def _utc_offset(epoch_seconds: str) -> str:
    return f"{local_seconds(f'timestamp_seconds({epoch_seconds})', 'timezone')} - ({epoch_seconds})"
