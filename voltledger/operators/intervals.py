"""Aggregation of time spans into fixed-width intervals.

Exploding to one row per span and interval would grow the data tenfold or more before aggregation.
Instead, spans are split into blocks of a few intervals, and a single aggregation sums each interval
of a block as a separate column. This takes one shuffle, and a hot key's shuffle volume is bounded
by the time range it covers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltledger.functions.clock import DAY_SECONDS, QUARTER_SECONDS
from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import floor_div

INTERVALS_PER_BLOCK = 8


def overlapping_buckets_expr(start: str, end: str, seconds: int) -> str:
    """Return SQL for the indices of the buckets that the non-empty span [start, end) overlaps.

    ``seconds`` is the bucket width.
    """
    return f"sequence({floor_div(start, seconds)}, {floor_div(f'{end} - 1', seconds)})"


def collect_overlapping_days(df: DataFrame, start: str, end: str) -> set[int]:
    """Collect the UTC epoch days that any span overlaps. The date range bounds the result size."""
    days_df = df.selectExpr(
        f"explode({overlapping_buckets_expr(start, end, DAY_SECONDS)})"
    ).distinct()
    return {day for (day,) in days_df.collect()}


def sum_into_blocks(
    spans_df: DataFrame,
    keys: Sequence[str],
    divided: Sequence[str],
    repeated: Sequence[str] = (),
    opening: Sequence[str] = (),
    seconds: int = QUARTER_SECONDS,
) -> DataFrame:
    """Sum span measures into the intervals they overlap for a positive duration.

    ``spans_df`` must have ``span_start`` < ``span_end`` in epoch seconds, and no null measures.
    ``divided`` columns are prorated by overlap, ``repeated`` columns count in full in every
    interval, and ``opening`` columns count only in the span's first interval. The result has one
    row per key and ``block_start``, so other tables can be joined cheaply before ``unpack_blocks``
    explodes it into intervals.
    """
    block_seconds = seconds * INTERVALS_PER_BLOCK
    span_blocks_df = spans_df.selectExpr(
        "*",
        f"explode({overlapping_buckets_expr('span_start', 'span_end', block_seconds)}) AS _block",
    ).selectExpr(
        "*",
        f"_block * {block_seconds} AS block_start",
        f"span_start - _block * {block_seconds} AS _since",
        f"span_end - _block * {block_seconds} AS _until",
    )

    def build_interval_struct(start: int) -> str:
        end = start + seconds
        overlap = f"(least(_until, {end}) - greatest(_since, {start}))"
        measure_exprs = {
            name: f"{name} * {overlap} / (_until - _since)" for name in divided
        }
        measure_exprs |= {name: name for name in repeated}
        measure_exprs |= {name: f"if(_since >= {start}, {name}, 0)" for name in opening}
        sum_exprs = ", ".join(
            f"sum({expr}) FILTER (WHERE _since < {end} AND _until > {start}) AS {name}"
            for name, expr in measure_exprs.items()
        )
        return f"struct(block_start + {start} AS interval_start, {sum_exprs})"

    interval_structs = ", ".join(
        map(build_interval_struct, range(0, block_seconds, seconds))
    )
    return span_blocks_df.groupBy(*keys, "block_start").agg(
        *aliased_exprs(_intervals=f"array({interval_structs})")
    )


def unpack_blocks(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per overlapped interval.

    Each row has ``interval_start`` in epoch seconds and the summed measures.
    """
    intervals_df = blocks_df.selectExpr("* EXCEPT (_intervals)", "inline(_intervals)")
    return intervals_df.filter(f"{intervals_df.columns[-1]} IS NOT NULL")
