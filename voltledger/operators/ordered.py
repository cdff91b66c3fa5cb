"""Window functions that handle skewed keys.

A standard window sorts all rows of a key in one task. This module samples the data to detect hot
keys and range-partitions them into chunks of roughly equal size. The window runs per chunk, and
cross-chunk state (a count, a maximum, the adjacent row) comes from a summary with one row per
chunk. Results are exact, and the rows are shuffled once. Without hot keys the query plan is a
standard window.

    groups = OrderedGroups.sample(sessions, ["station_id"], ["start", "session_id"])
    groups.scan(sessions, position=count_before(), reach=max_before("end"))
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, broadcast, expr, from_json, get, lit, when
from pyspark.sql.types import ArrayType

from voltledger.functions.columns import aliased_exprs
from voltledger.operators.sizing import get_shuffle_partitions
from voltledger.sources.scratch import materialize

MIN_CHUNK_ROWS_CONF = "spark.voltledger.minChunkRows"
DEFAULT_MIN_CHUNK_ROWS = 20_000
MAX_SPLIT_POINTS = 8192
SAMPLES_PER_CHUNK = 32

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function that can be computed chunk by chunk.

    ``window`` runs once over a chunk's rows and once over the ``summary`` of each chunk;
    ``combine`` merges the two results.
    """

    value: str
    window: str
    summary: str
    combine: str


def sum_before(value: str) -> ChunkedWindowFunction:
    """Sum ``value`` over the key's preceding rows; 0 for the first row."""
    window = f"sum({{value}}) OVER ({{rows}} {_PRECEDING_FRAME})"
    return ChunkedWindowFunction(
        value, window, "sum({value})", "coalesce({own}, 0) + coalesce({others}, 0)"
    )


def count_before() -> ChunkedWindowFunction:
    """Count the key's preceding rows."""
    return sum_before("1")


def max_before(value: str) -> ChunkedWindowFunction:
    """Take the maximum ``value`` over the key's preceding rows; null for the first row."""
    window = f"max({{value}}) OVER ({{rows}} {_PRECEDING_FRAME})"
    return ChunkedWindowFunction(
        value, window, "max({value})", "greatest({own}, {others})"
    )


def total(value: str = "1") -> ChunkedWindowFunction:
    """Sum ``value`` over all the key's rows; defaults to the row count."""
    window = f"sum({{value}}) OVER ({{rows}} {_UNBOUNDED_FRAME})"
    return ChunkedWindowFunction(
        value, window, "sum({value})", "coalesce({others}, {own})"
    )


def lag_value(value: str) -> ChunkedWindowFunction:
    """Get the previous row's ``value``; null for the first. Nullable values must be wrapped in a struct."""
    window = "lag({value}) OVER ({rows})"
    return ChunkedWindowFunction(
        value, window, "max_by({value}, {order})", "coalesce({own}, {others})"
    )


def lead_value(value: str) -> ChunkedWindowFunction:
    """Get the next row's ``value``; null for the last. Nullable values must be wrapped in a struct."""
    window = "lead({value}) OVER ({rows})"
    return ChunkedWindowFunction(
        value, window, "min_by({value}, {order})", "coalesce({own}, {others})"
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A window partitioned by ``keys`` and ascending by ``order``, with split points for hot keys.

    ``order`` names non-null numeric or string columns. Each split point in ``cuts`` is a key hash
    followed by order values. Any sorted split points give the same results and only affect chunk
    balance, so those sampled from one table can be reused for any derived table with the same key
    and order columns.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple] = ()

    @classmethod
    def sample(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Compute split points by counting and sampling ``rows``, which should be cheap to scan.

        Collects at most about ``SAMPLES_PER_CHUNK * MAX_SPLIT_POINTS`` narrow rows, regardless of
        input size.
        """
        unsplit = cls(keys, order)
        row_count = rows.count()
        min_chunk_rows = int(
            rows.sparkSession.conf.get(MIN_CHUNK_ROWS_CONF, str(DEFAULT_MIN_CHUNK_ROWS))
        )
        chunk_rows = max(
            min_chunk_rows,
            row_count // min(2 * get_shuffle_partitions(rows), MAX_SPLIT_POINTS) + 1,
        )
        if row_count <= chunk_rows:
            return unsplit
        stride = min(SAMPLES_PER_CHUNK, chunk_rows)
        # Each chunk yields about ``stride`` samples, so keys smaller than a chunk are not split.
        samples = rows.selectExpr(unsplit._key_hash, *order).sample(
            stride / chunk_rows, seed=0
        )
        by_key = itertools.groupby(
            sorted(map(tuple, samples.collect())), lambda row: row[0]
        )
        return cls(
            keys,
            order,
            [point for _, group in by_key for point in list(group)[stride::stride]],
        )

    def chunked(self, rows: DataFrame) -> DataFrame:
        """Add the ``_chunk`` column if needed. Successive scans of the result share one shuffle."""
        if not self.cuts or "_chunk" in rows.columns:
            return rows
        return rows.withColumn(
            "_chunk", when(self._is_hot, self._cuts_passed(rows)).otherwise(0)
        )

    def scan(self, rows: DataFrame, /, **measures: ChunkedWindowFunction) -> DataFrame:
        """Add one column per measure to ``rows``."""
        if not self.cuts:
            return self._combine(rows, measures)
        chunked = self.chunked(rows)
        summaries = self._across_chunks(chunked.filter(self._is_hot), measures)
        # Safe to broadcast: at most two summaries for each of up to about MAX_SPLIT_POINTS splits.
        join_condition = expr(
            f"struct({', '.join([*self.keys, '_chunk'])}) = _summarized"
        )
        joined = chunked.join(broadcast(summaries), join_condition, "left")
        return self._combine(joined, measures).select(*rows.columns, *measures)

    @property
    def _key_hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})" if self.keys else "0L"

    @property
    def _is_hot(self) -> Column:
        hashes = ", ".join(dict.fromkeys(f"{point[0]}L" for point in self.cuts))
        return expr(f"{self._key_hash} IN ({hashes})")

    def _cuts_passed(self, rows: DataFrame) -> Column:
        """Count the split points at or before each row by binary search over a constant array."""
        sort_key = expr(f"struct({self._key_hash} AS _key, {', '.join(self.order)})")
        key_type = rows.select(sort_key).schema[0].dataType
        points_json = json.dumps(
            [dict(zip(key_type.names, point)) for point in self.cuts]
        )
        split_points = from_json(lit(points_json), ArrayType(key_type))
        steps = [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]
        return aggregate(
            lit(steps),
            lit(0),
            lambda acc, step: acc
            + when(get(split_points, acc + step - 1) <= sort_key, step).otherwise(0),
        )

    def _across_chunks(
        self, chunked: DataFrame, measures: dict[str, ChunkedWindowFunction]
    ) -> DataFrame:
        sort_key = f"struct({', '.join(self.order)})"
        summary_exprs, window_exprs = {}, {}
        for name, measure in measures.items():
            summary_exprs[name] = measure.summary.format(
                value=measure.value, order=sort_key
            )
            window_exprs[f"_others_{name}"] = measure.window.format(
                value=name, rows=_window_spec_sql(self.keys, ["_chunk"])
            )
        return (
            chunked.groupBy(*self.keys, "_chunk")
            .agg(*aliased_exprs(**summary_exprs))
            .select(
                *aliased_exprs(
                    _summarized=f"struct({', '.join([*self.keys, '_chunk'])})",
                    **window_exprs,
                )
            )
        )

    def _combine(
        self, rows: DataFrame, measures: dict[str, ChunkedWindowFunction]
    ) -> DataFrame:
        window_spec = _window_spec_sql(
            [*self.keys, "_chunk"] if self.cuts else self.keys, self.order
        )
        measure_exprs = {
            name: measure.combine.format(
                own=measure.window.format(value=measure.value, rows=window_spec),
                others=f"_others_{name}" if self.cuts else "NULL",
            )
            for name, measure in measures.items()
        }
        return rows.select("*", *aliased_exprs(**measure_exprs))


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **measures: ChunkedWindowFunction,
) -> DataFrame:
    """Sample ``rows`` for hot keys and add the ``measures``."""
    return OrderedGroups.sample(rows, keys, order).scan(rows, **measures)


def rank_by(
    rows: DataFrame, keys: Sequence[str], score: str, ties: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 1-based row number per key by descending ``score``, then by ``ties``."""
    scored = materialize(rows.selectExpr("*", f"-({score}) AS _rank"), "scored")
    ranked = with_window_measures(scored, keys, ["_rank", *ties], _ahead=count_before())
    return ranked.selectExpr(*rows.columns, "_ahead + 1 AS place")


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"
