"""Broadcast and partitioning decisions based on estimated table size."""

import re

from pyspark.sql import DataFrame

from voltledger.sources.scratch import materialize

# Target input size per task for stages that explode rows or are CPU-bound.
CPU_BOUND_TASK_BYTES = 1024 * 1024
# Spark does not create file splits smaller than this.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Cap on tasks per core in a stage, since joins and tables of unknown size get huge estimates.
MAX_WAVES = 256


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate, which errs high after filters and aggregates."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` stays within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table if its size estimate would prevent a broadcast.

    A small aggregate of a large table is still estimated as large. Adaptive query execution (AQE)
    would only see the actual size after shuffling the other side of the join.
    """
    if 0 <= _get_broadcast_threshold(df) < estimate_size_bytes(df):
        return materialize(df, "measured")
    return df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions, with a minimum of one per core."""
    conf = df.sparkSession.conf
    initial = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial or conf.get("spark.sql.shuffle.partitions")),
        _get_default_parallelism(df),
    )


def estimate_partitions(df: DataFrame, task_bytes: int = CPU_BOUND_TASK_BYTES) -> int:
    """Estimate the partition count for about ``task_bytes`` per task.

    The count is rounded up to full task waves and capped at ``get_shuffle_partitions``. AQE only
    considers data size and would give CPU-bound stages too few tasks.
    """
    cores = _get_default_parallelism(df)
    waves = estimate_size_bytes(df) // (task_bytes * cores) + 1
    return min(waves * cores, get_shuffle_partitions(df))


def estimate_partitions_uncapped(
    df: DataFrame, task_bytes: int = CPU_BOUND_TASK_BYTES
) -> int:
    """Return ``estimate_partitions``, increased as needed to keep partitions near ``task_bytes``.

    A stage that sorts or groups whole partitions would spill if they grew with the table.
    """
    required = min(
        estimate_size_bytes(df) // task_bytes, MAX_WAVES * _get_default_parallelism(df)
    )
    return max(required, estimate_partitions(df))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` if it is too small for Spark to split across all cores.

    This is useful before expensive per-row work, such as parsing JSON that compressed into one
    split. Large tables are never shuffled here.
    """
    cores = _get_default_parallelism(df)
    is_small = estimate_size_bytes(df) < cores * MIN_SPLIT_BYTES
    return df.repartition(cores, *keys) if is_small else df


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _get_broadcast_threshold(df: DataFrame) -> int:
    """Parse the session's broadcast threshold, such as "10MB" or "-1", into bytes."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", threshold.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
