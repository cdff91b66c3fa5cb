"""Skew-tolerant joins of per-key aggregates back to detail rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from voltledger.operators.sizing import fits_broadcast, materialize_for_size_stats

SALT_BUCKETS = 16


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    lanes: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``df`` to a much smaller lookup table; ``how`` is inner, left, left_semi or left_anti.

    Tables with one row per site, station or account grow with the network, so they are broadcast
    only if they pass the size check. Otherwise the join is salted: rows for a hot key are
    distributed across ``lanes`` salt buckets by hashing the ``spread_by`` expressions. Salting also
    puts a plain shuffle on both sides, which adaptive query execution (AQE) needs to split a
    partition that is still skewed. AQE cannot do this when one side comes directly from an
    aggregation on the join key.
    """
    lookup_df = materialize_for_size_stats(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    salted_df = df.selectExpr("*", f"pmod(xxhash64({spread_by}), {lanes}L) AS _lane")
    replicated_lookup_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, {lanes - 1}L)) AS _lane"
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_lane"], how).drop(
        "_lane"
    )
