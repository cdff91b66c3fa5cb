"""The raw folder: ``<root>/<site>/<name>.jsonl``, one session record per line.

Every file with exactly that extension, exactly one folder below the root, is visible. A file being
written has an extra suffix until it is complete.

Spark's text source skips names that start with ``.`` or ``_``, and lists all files in one process.
To avoid both, the executors list the site folders and read the files directly, in byte blocks.
"""

from __future__ import annotations

import functools
import io
import itertools
import math
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from voltledger.operators.sizing import get_shuffle_partitions
from voltledger.sources.folders import Folder
from voltledger.sources.scratch import materialize
from voltledger.sources.tables import RAW_LINES
from voltledger.tasks import resolve_filesystem, register_pickle_by_value

BLOCK_BYTES = 16 * 1024 * 1024
BLOCKS_PER_TASK = 8

# Site and file names come from data. Characters that allow path traversal or break a Hadoop path
# are percent-encoded, and the names "", "." and ".." are prefixed with a bare %.
# A literal % is encoded only where it could be mistaken for one of these escapes.
_ESCAPE_CODES = "25|2F|5C|3A|[01][0-9A-F]"
_RESERVED_NAME_PATTERN = r"(?=\.{0,2}\Z)"
_UNSAFE_CHAR_PATTERN = (
    rf"[/\\:\x00-\x1f]|%(?={_ESCAPE_CODES})|^%{_RESERVED_NAME_PATTERN}"
)

_LISTING_SCHEMA = pa.schema(
    {
        "site": pa.string(),
        "file_name": pa.string(),
        "path": pa.string(),
        "bytes": pa.int64(),
    }
)

register_pickle_by_value(__name__)


class RawFolder:
    """Reads and writes the raw files under one root."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.spark = spark
        self.root = Folder(spark, root)

    def files(self) -> DataFrame:
        """Return ``site`` and ``file_name`` for every visible file, including empty files."""
        return self._listing.select("site", "file_name")

    def lines(self, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Read all lines, including blank ones, numbered from 1 within each file.

        Blocks are read independently. A first pass counts the lines in all but each file's last
        block to compute line number offsets. A byte order mark is preserved in its line.
        """
        blocks = self._listing.filter("bytes > 0").selectExpr(
            "*", f"explode(sequence(0L, bytes - 1, {block_bytes}L)) AS start"
        )
        (total_bytes,) = self._listing.selectExpr("coalesce(sum(bytes), 0)").first()
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(total_bytes / block_bytes / BLOCKS_PER_TASK)
        )
        line_offsets = (
            blocks.filter(f"start + {block_bytes} < bytes")
            .repartition(num_partitions, "path", "start")
            .mapInArrow(
                functools.partial(_count_lines, self.root.path, block_bytes),
                "path STRING, start BIGINT, lines BIGINT",
            )
            .selectExpr(
                "path",
                f"start + {block_bytes} AS start",
                "sum(lines) OVER (PARTITION BY path ORDER BY start) AS lines_before",
            )
        )
        read_partition = functools.partial(_read_lines, self.root.path, block_bytes)
        with_offsets = blocks.join(line_offsets, ["path", "start"], "left").fillna(
            0, ["lines_before"]
        )
        return with_offsets.repartition(num_partitions, "path", "start").mapInArrow(
            read_partition, RAW_LINES.schema
        )

    def write(self, files: DataFrame, lines: DataFrame) -> None:
        """Write each of ``files`` with its ``lines``, overwriting any file of the same name.

        Executors stream each file from a sorted partition to a temporary path and rename it when
        complete. The temporary name includes the task attempt number, so two attempts never
        interleave their lines, and a rerun overwrites partial files left by an aborted run.
        """
        self.root.create()
        headers = files.selectExpr(
            "site", "file_name", "0L AS line_no", "string(NULL) AS line"
        )
        sorted_lines = (
            headers.unionByName(lines.select(*RAW_LINES.columns))
            .repartition("site", "file_name")
            .sortWithinPartitions("site", "file_name", "line_no")
        )
        file_counts = sorted_lines.mapInArrow(
            functools.partial(_write_files, self.root.path), "files BIGINT"
        )
        file_counts.write.format("noop").mode("append").save()
        self.__dict__.pop("_listing", None)

    @functools.cached_property
    def _listing(self) -> DataFrame:
        folders = self.spark.range(1, numPartitions=1).mapInArrow(
            functools.partial(_list_sites, self.root.path), "folder STRING"
        )
        files = folders.repartition(
            get_shuffle_partitions(folders), "folder"
        ).mapInArrow(
            functools.partial(_list_files, self.root.path),
            "site STRING, file_name STRING, path STRING, bytes BIGINT",
        )
        return materialize(files, "raw-files")


def _escape_name(name: str) -> str:
    encoded = re.sub(_UNSAFE_CHAR_PATTERN, lambda match: f"%{ord(match[0]):02X}", name)
    return re.sub(f"^{_RESERVED_NAME_PATTERN}", "%", encoded)


def _unescape_name(escaped: str) -> str:
    """Invert ``_escape_name``. Names it could not have produced are returned unchanged."""
    unprefixed = re.sub(f"^%{_RESERVED_NAME_PATTERN}", "", escaped)
    name = re.sub(
        f"%({_ESCAPE_CODES})", lambda match: chr(int(match[1], 16)), unprefixed
    )
    return name if _escape_name(name) == escaped else escaped


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def _list_sites(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_filesystem(root)
    for _ in batches:
        entries = fs.get_file_info(FileSelector(path, allow_not_found=True))
        folders = [entry.path for entry in entries if entry.type == FileType.Directory]
        yield pa.record_batch({"folder": pa.array(folders, pa.string())})


def _list_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, _ = resolve_filesystem(root)
    for folder in (row["folder"] for row in _iter_rows(batches)):
        site = _unescape_name(folder.rpartition("/")[2])
        files = [
            dict(
                zip(
                    _LISTING_SCHEMA.names,
                    (site, _unescape_name(entry.base_name), entry.path, entry.size),
                )
            )
            for entry in fs.get_file_info(FileSelector(folder))
            if entry.is_file and entry.path.endswith(".jsonl")
        ]
        yield pa.RecordBatch.from_pylist(files, _LISTING_SCHEMA)


def _read_block_lines(fs: FileSystem, block: dict, block_bytes: int) -> list[bytes]:
    """Read the lines that start in a block; the last one may extend past the block boundary."""
    with io.BufferedReader(fs.open_input_file(block["path"])) as file:
        if block["start"]:
            file.seek(block["start"] - 1)
            file.readline()
        data = file.read(max(block["start"] + block_bytes - file.tell(), 0))
        if data and not data.endswith(b"\n"):
            data += file.readline()
    return data.decode(errors="replace").encode().splitlines()


def _count_lines(
    root: str, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, _ = resolve_filesystem(root)
    for batch in batches:
        counts = [
            len(_read_block_lines(fs, block, block_bytes))
            for block in batch.to_pylist()
        ]
        yield batch.select(["path", "start"]).append_column(
            "lines", pa.array(counts, pa.int64())
        )


def _read_lines(
    root: str, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, _ = resolve_filesystem(root)
    for block in _iter_rows(batches):
        lines = pa.array(_read_block_lines(fs, block, block_bytes), pa.string())
        yield pa.record_batch(
            {
                "site": pa.repeat(block["site"], len(lines)),
                "file_name": pa.repeat(block["file_name"], len(lines)),
                "line_no": block["lines_before"] + 1 + np.arange(len(lines)),
                "line": lines,
            }
        )


def _write_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root_path = resolve_filesystem(root)
    rows = itertools.chain.from_iterable(
        zip(*(batch[column].to_pylist() for column in ("site", "file_name", "line")))
        for batch in batches
    )
    file_count = 0
    for (site, file_name), file_rows in itertools.groupby(rows, lambda row: row[:2]):
        folder = f"{root_path}/{_escape_name(site)}"
        final_path = f"{folder}/{_escape_name(file_name)}"
        temp_path = f"{final_path}.{TaskContext.get().attemptNumber()}.part"
        fs.create_dir(folder)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as out:
            for _, _, line in file_rows:
                if line is not None:
                    out.write(f"{line}\n".encode())
        fs.move(temp_path, final_path)
        file_count += 1
    yield pa.record_batch({"files": pa.array([file_count], pa.int64())})
