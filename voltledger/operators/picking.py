"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per key by the SQL sort expressions ``order``, ranked from 1.

    Spark pushes a small row-number limit down to each map task before the shuffle, so a hot key
    shuffles at most ``limit`` rows per task.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window_spec}) AS {rank_col}")
    top_rows = ranked.filter(f"{rank_col} <= {limit}")
    return top_rows.selectExpr(
        f"* EXCEPT ({rank_col})", f"bigint({rank_col}) AS {rank_col}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")
