"""Utilities for processing Arrow batches of text with bounded memory."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltledger.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of the non-null ``column`` each."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
        for start, stop in itertools.pairwise([0, *split_indices, len(batch)]):
            if start < stop:
                yield batch.slice(start, stop - start)
        release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the executor, since Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack_runs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive runs of ``values`` into a binary array with one element per run."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_runs(runs: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a non-null binary or string array into flattened values and run lengths."""
    runs = runs.cast(pa.large_binary())
    _, offsets, data = runs.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        runs.offset : runs.offset + len(runs) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize
