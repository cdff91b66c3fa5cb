"""Exact medians of integer values, computed from a histogram.

Spark's ``median`` keeps a group's values in one aggregation buffer that cannot spill. Counting by
value first reduces each group to one row per distinct value. For durations in seconds, that number
is bounded by the range of durations rather than the row count. When cardinality is unbounded, the
histogram of a hot key is scanned in chunks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltledger.functions.columns import aliased_exprs
from voltledger.operators.ordered import OrderedGroups, sum_before, total
from voltledger.sources.scratch import materialize


def aggregate_with_median(
    rows: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    /,
    bounded: bool = True,
    **extra_aggs: tuple[str, str],
) -> DataFrame:
    """Return one row per key with the ``median`` of ``value_expr``, ignoring nulls.

    For an even count, the two middle values are averaged. ``extra_aggs`` are computed in the same
    pass, each given as a (function, expression) pair using ``sum``, ``min`` or ``max``. ``bounded``
    indicates that a single task can sort a key's distinct values; it affects only the query plan.
    """
    partial_aggs = {
        name: f"{agg_func}({expr})" for name, (agg_func, expr) in extra_aggs.items()
    }
    histogram_df = rows.groupBy(*keys, *aliased_exprs(_value=value_expr)).agg(
        *aliased_exprs(_count=f"count({value_expr})", **partial_aggs)
    )
    # The null bucket has a count of zero, so its sort position does not matter.
    histogram_df = histogram_df.selectExpr("*", "coalesce(_value, 0) AS _place")
    if bounded:
        groups = OrderedGroups(keys, ["_place"])
    else:
        histogram_df = materialize(histogram_df, "histogram")
        groups = OrderedGroups.sample(histogram_df, keys, ["_place"])
    cumulative_df = groups.scan(
        histogram_df, _before=sum_before("_count"), _total=total("_count")
    )
    lower_median = "min(_value) FILTER (WHERE 2 * (_before + _count) >= _total)"
    upper_median = "min(_value) FILTER (WHERE 2 * (_before + _count) > _total)"
    final_aggs = {
        name: f"{agg_func}({name})" for name, (agg_func, _) in extra_aggs.items()
    }
    return cumulative_df.groupBy(*keys).agg(
        *aliased_exprs(median=f"({lower_median} + {upper_median}) / 2", **final_aggs)
    )
