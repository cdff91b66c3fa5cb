"""Versioned sets of Parquet tables with atomic commits.

    <root>/versions/<draft>/<table>/...   immutable Parquet files written by one run
    <root>/commits/<number>.json          manifest listing each table's folders in a version

A job writes to a draft and commits it by creating the next manifest. Readers use the latest
manifest, so they see all of a run or none of it. Files left by an interrupted run are not in any
manifest and are never read. Other runs' files are never deleted, so queries on an earlier version
can finish. ``VersionedTableSet.unused_folders`` lists what a retention job may remove.

Tables are plain Parquet. Incrementally updated tables are partitioned by day or by hash bucket. An
update rewrites only the affected partitions, and the next manifest references their new folders
along with the existing folders of the unchanged partitions.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, expr
from pyspark.sql.types import StructType

from voltledger.errors import ConcurrentRun, NothingCommitted
from voltledger.operators.sizing import estimate_partitions
from voltledger.sources.folders import Folder
from voltledger.sources.scratch import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024

_PARTITION_COLUMN = "partition_no"
_DEFAULT_PARTITION = 0


@dataclass(frozen=True)
class Layout:
    """The partitioning and sort order of a table's files.

    Each file is sorted by ``order`` (a leading ``-`` means descending) to enable data skipping.
    ``across_files`` range-partitions the files by that order at the cost of a shuffle, which also
    spreads a large site over many tasks. ``folder_column`` is a non-null string column written as
    one folder per value; it must come first in ``order``. ``bloom_column`` gets a bloom filter, for
    lookups outside the sort key. ``partition`` is a non-null, low-cardinality integer expression,
    such as a day number, that defines partitions which can be read and replaced individually.
    """

    order: Sequence[str] = ()
    across_files: bool = False
    folder_column: str | None = None
    bloom_column: str | None = None
    partition: str | None = None

    @staticmethod
    def by_day(date_expr: str, *sort_columns: str) -> Layout:
        return Layout(sort_columns, partition=f"unix_date({date_expr})")

    @staticmethod
    def by_bucket(*key_columns: str, buckets: int = 16) -> Layout:
        return Layout(
            key_columns,
            partition=f"pmod(xxhash64({', '.join(key_columns)}), {buckets})",
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the IDs of the table partitions that the rows of ``df`` belong to."""
        partition_ids = df.selectExpr(
            self.partition or str(_DEFAULT_PARTITION)
        ).distinct()
        return {partition_id for (partition_id,) in partition_ids.collect()}

    def write(self, df: DataFrame, path: str) -> None:
        sort_order = [
            desc(name[1:]) if name[0] == "-" else asc(name) for name in self.order
        ]
        if self.partition:
            df = df.withColumn(_PARTITION_COLUMN, expr(self.partition)).hint(
                "rebalance", _PARTITION_COLUMN
            )
            sort_order.insert(0, asc(_PARTITION_COLUMN))
        elif self.across_files:
            df = df.repartitionByRange(
                estimate_partitions(df, TARGET_FILE_BYTES), *sort_order
            )
        writer = (df.sortWithinPartitions(*sort_order) if sort_order else df).write
        if self.bloom_column:
            writer.option(f"parquet.bloom.filter.enabled#{self.bloom_column}", True)
            writer.option("parquet.bloom.filter.adaptive.enabled", True)
        writer.parquet(
            path,
            partitionBy=_PARTITION_COLUMN if self.partition else self.folder_column,
        )


@dataclass(frozen=True)
class _TableMetadata:
    """A table's manifest entry. ``folders`` maps each data folder to its partition ID."""

    schema: dict
    layout: Layout
    folders: dict[str, int]


@dataclass
class Version:
    """A snapshot of the tables at one commit, with the job's commit metadata in ``notes``."""

    root: Folder
    number: int = 0
    folder: str = ""
    tables: dict[str, _TableMetadata] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    _listed: dict[tuple, DataFrame] = field(default_factory=dict, repr=False)

    @property
    def path(self) -> str:
        """The directory containing the files written by this version."""
        return f"{self.root.path}/{self.folder}"

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally restricted to ``partitions``."""
        if name not in self.tables:
            raise NothingCommitted(f"there is no table {name!r} in {self.root.path}")
        table = self.tables[name]
        if partitions is not None:
            return self._scan(
                table,
                [
                    folder
                    for folder, partition_id in table.folders.items()
                    if partition_id in partitions
                ],
            )
        if (cache_key := (name, *table.folders)) not in self._listed:
            self._listed[cache_key] = self._scan(table, table.folders)
        return self._listed[cache_key]

    def read_added(self, name: str) -> DataFrame:
        """Read only the rows of a table that were written by this version."""
        table = self.tables[name]
        return self._scan(
            table, [folder for folder in table.folders if self._wrote(folder)]
        )

    def read_kept(self, name: str, partitions: Collection[int]) -> DataFrame:
        """Read the rows in ``partitions`` that were inherited from earlier versions."""
        table = self.tables[name]
        folders = [
            folder
            for folder, partition_id in table.folders.items()
            if partition_id in partitions
        ]
        return self._scan(
            table, [folder for folder in folders if not self._wrote(folder)]
        )

    def read_text(self, name: str) -> str:
        return self.root.read_text(f"{self.folder}/{name}")

    def _wrote(self, folder: str) -> bool:
        return folder.startswith(f"{self.folder}/")

    def _scan(self, table: _TableMetadata, folders: Collection[str]) -> DataFrame:
        spark = self.root.spark
        schema = StructType.fromJson(table.schema)
        if not folders:
            return spark.createDataFrame([], schema).limit(0)
        df = spark.read.schema(schema).parquet(
            *(f"{self.root.path}/{folder}" for folder in folders)
        )
        if not table.layout.folder_column:
            return df
        # Spark moves the partition column to the end and reads its empty strings back as null.
        return df.selectExpr(
            *[
                (
                    f"coalesce({name}, '') AS {name}"
                    if name == table.layout.folder_column
                    else name
                )
                for name in schema.names
            ]
        )


class DraftVersion(Version):
    """An uncommitted version, visible only to the job that is writing it."""

    def write(self, name: str, df: DataFrame, layout: Layout = Layout()) -> None:
        """Create or overwrite a table."""
        self.tables[name] = _TableMetadata(
            df.schema.jsonValue(), layout, self._store(name, df, layout)
        )

    def append(self, name: str, df: DataFrame, layout: Layout = Layout()) -> None:
        """Append rows to a table. ``layout`` applies only to a new table."""
        self.swap(name, (), df, layout)

    def swap(
        self,
        name: str,
        partitions: Collection[int],
        df: DataFrame,
        layout: Layout = Layout(),
    ) -> None:
        """Replace ``partitions`` with ``df``. ``layout`` applies only to a new table."""
        table = self.tables.get(name) or _TableMetadata(
            df.schema.jsonValue(), layout, {}
        )
        retained_folders = {
            folder: partition_id
            for folder, partition_id in table.folders.items()
            if partition_id not in partitions
        }
        self.tables[name] = replace(
            table, folders=retained_folders | self._store(name, df, table.layout)
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        removed: DataFrame | None = None,
        layout: Layout = Layout(),
        partitions: Collection[int] | None = None,
    ) -> None:
        """Upsert ``df`` on the non-null ``key_columns``, rewriting the affected partitions.

        Existing rows in ``removed`` are deleted; these must include any row that moves to another
        partition. ``layout`` applies only to a new table. If ``df`` is already materialized, pass
        all ``partitions`` affected by ``df`` and ``removed`` to avoid an extra copy and scan.
        """
        if name not in self.tables:
            self.write(name, df, layout)
            return
        df = materialize(df, "upserted") if partitions is None else df
        changed_rows = df if removed is None else df.unionByName(removed)
        if partitions is None:
            partitions = self.tables[name].layout.partitions_of(changed_rows)
        unchanged_rows = self.read(name, partitions).join(
            changed_rows, list(key_columns), "left_anti"
        )
        self.swap(name, partitions, df.unionByName(unchanged_rows))

    def compact(self, name: str) -> None:
        """Rewrite a table to merge the small files left by repeated appends."""
        self.write(name, self.read(name), self.tables[name].layout)

    def write_text(self, name: str, text: str) -> None:
        self.root.write_text(f"{self.folder}/{name}", text)

    def commit(self, **notes: Any) -> Version:
        """Publish this draft atomically. Fails if another run committed since it was opened."""
        self.notes.update(notes)
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        manifest = json.dumps(
            {"folder": self.folder, "notes": self.notes, "tables": tables}
        )
        commits = Folder(self.root.spark, f"{self.root.path}/commits")
        if not commits.claim(_manifest_name(self.number), manifest):
            raise ConcurrentRun(
                f"another run committed version {self.number} of {self.root.path}"
            )
        return Version(
            self.root, self.number, self.folder, self.tables, self.notes, self._listed
        )

    def discard(self) -> None:
        """Delete this draft's files without committing."""
        self.root.remove_own(self.folder)

    def _store(self, name: str, df: DataFrame, layout: Layout) -> dict[str, int]:
        folder = f"{self.folder}/{name}"
        if self.root.has(folder):
            folder = f"{folder}-{uuid.uuid4().hex[:8]}"
        output_folder = Folder(self.root.spark, f"{self.root.path}/{folder}")
        layout.write(df, output_folder.path)
        if not layout.partition:
            return {folder: _DEFAULT_PARTITION}
        partition_folders = [
            subfolder
            for subfolder in output_folder.names()
            if subfolder.startswith(_PARTITION_COLUMN)
        ]
        return {
            f"{folder}/{subfolder}": int(subfolder.partition("=")[2])
            for subfolder in partition_folders
        }


class VersionedTableSet:
    """A set of tables versioned together under one root folder."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.root = Folder(spark, path)
        self._listed: dict[tuple, DataFrame] = {}

    def latest(self) -> Version:
        """Return the latest version, or an empty version 0 before the first commit."""
        number = self._latest_number()
        if number == 0:
            return Version(self.root)
        manifest = json.loads(self.root.read_text(f"commits/{_manifest_name(number)}"))
        tables = {
            name: _TableMetadata(**{**table, "layout": Layout(**table["layout"])})
            for name, table in manifest["tables"].items()
        }
        # Folders are immutable, so cached file listings stay valid while they are referenced.
        active_keys = {(name, *table.folders) for name, table in tables.items()}
        self._listed = {
            cache_key: df
            for cache_key, df in self._listed.items()
            if cache_key in active_keys
        }
        folder = manifest["folder"]
        notes = manifest["notes"]
        return Version(self.root, number, folder, tables, notes, self._listed)

    def read(self, name: str) -> DataFrame:
        """Read a table's latest version. For consistent multi-table reads, use one ``latest()``."""
        return self.latest().read(name)

    def replacement(self) -> DraftVersion:
        """Create an empty draft."""
        return self._draft(self._latest_number() + 1)

    def revision(self) -> DraftVersion:
        """Create a draft that inherits the latest version's tables and notes."""
        latest = self.latest()
        return replace(
            self._draft(latest.number + 1), tables=latest.tables, notes=latest.notes
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders of old versions and interrupted runs, excluding open drafts."""
        latest = self.latest()
        data_folders = [
            folder for table in latest.tables.values() for folder in table.folders
        ]
        in_use = {
            folder.split("/")[1] for folder in (latest.folder, *data_folders) if folder
        }
        versions = Folder(self.root.spark, f"{self.root.path}/versions")
        return [
            f"{versions.path}/{name}"
            for name in versions.names()
            if name not in in_use and int(name.partition("-")[0]) <= latest.number
        ]

    def _draft(self, number: int) -> DraftVersion:
        folder = f"versions/{number:010d}-{uuid.uuid4().hex[:12]}"
        return DraftVersion(self.root, number, folder, _listed=self._listed)

    def _latest_number(self) -> int:
        """Find the latest commit by exponential search; consecutive numbering avoids a listing."""
        number, step = 0, 1
        while step:
            if self.root.has(f"commits/{_manifest_name(number + step)}"):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number


def _manifest_name(number: int) -> str:
    return f"{number:010d}.json"
