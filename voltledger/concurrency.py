"""Concurrent submission of independent Spark jobs."""

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently, so that one job's straggler tasks don't leave the cluster idle.

    Each action inherits the caller's job group, tags and scratch folder. Waits for all actions to
    finish before returning or raising.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
