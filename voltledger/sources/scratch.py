"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there as Parquet, so they survive executor loss.
"""

from __future__ import annotations

import contextlib
import contextvars
import functools
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from voltledger.errors import VoltledgerError
from voltledger.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _new_folder_name() -> str:
    return f"voltledger-{uuid.uuid4().hex}"


_scratch_folder = contextvars.ContextVar("scratch_folder", default=_new_folder_name())


@functools.cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="voltledger-")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _get_local_root()
    raise VoltledgerError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's scratch folder under the shared root."""
    return f"{get_shared_root(spark)}/{_scratch_folder.get()}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, for reuse or to truncate lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder within the context and delete it on exit.

    DataFrames created in the context may read from it, so write or collect them before exiting.
    """
    name = _new_folder_name()
    token = _scratch_folder.set(name)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        Folder(spark, get_shared_root(spark)).remove_own(name)
