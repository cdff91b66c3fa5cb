"""Pack examples into training sequences under multiple capacity limits.

This is vector bin packing by the dot-product heuristic of Panigrahy et al., "Heuristics for Vector
Bin Packing" (2011). An example's demand vector is its token count, one segment and its loss token
count, each normalized by its limit. A sequence is filled greedily with the example that fits and
whose demand has the largest dot product with the remaining capacity.

Each task tokenizes and packs its own partition using a bounded pool, so no tokens are shuffled.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from voltledger.functions.columns import aliased_exprs
from voltledger.llm.batches import lengths_to_offsets, release_memory, split_batches
from voltledger.llm.tokens import BatchEncoder
from voltledger.tasks import register_pickle_by_value

DEFAULT_POOL_SIZE = 2048

_TEXT_BYTES_PER_BATCH = 4 * 1024 * 1024
_SEGMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "doc_id",
            "start",
            "length",
            "loss_tokens",
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        pa.int64(),
    )
    | {"ids": pa.binary()}
)

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one sequence.

    If more than ``max_gap`` tokens are unused and no segment fits, one is split to fill the gap.
    None keeps every example whole unless it exceeds a sequence, as instruction data requires.
    """

    tokens: int = 1024
    segments: int = 32
    loss_tokens: int = 1024
    max_gap: int | None = None

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


@dataclass(frozen=True)
class Segment:
    """A slice of an example's token ids from ``start``. Loss applies from ``loss_from`` onward."""

    doc_id: int | None
    doc_tokens: int
    loss_from: int
    start: int
    ids: np.ndarray

    @property
    def free_tokens(self) -> int:
        return min(max(self.loss_from - self.start, 0), len(self.ids))

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) - self.free_tokens

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Segment, Segment]:
        """Split into the longest prefix within both limits and the remainder."""
        split_at = min(max_tokens, self.free_tokens + max_loss_tokens, len(self.ids))
        head = replace(self, ids=self.ids[:split_at].copy())
        return head, replace(self, start=self.start + split_at, ids=self.ids[split_at:])


def pack_examples(
    examples: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    pool_pieces: int = DEFAULT_POOL_SIZE,
) -> DataFrame:
    """Tokenize and pack (``doc_id``, ``text``) rows, given a ``tokenizer`` definition.

    An example is the token ids of the optional ``prompt_col``, which are excluded from the loss,
    followed by those of its text and ``end_id``, which are included. Returns one row per segment:
    ``doc_id``, ``start`` (within the example), ``length``, ``loss_tokens`` (counted from the end of
    the segment), ``doc_tokens``, ``sequence_id``, ``offset`` (within the sequence) and ``ids`` as
    little-endian 32-bit integers.

    Every token belongs to exactly one segment, regardless of text length. A null text or prompt is
    treated as empty, and duplicate rows are each packed. Ties go to the earlier row, so the layout
    depends on the input partitions. Materialize the result before a shuffle if their order can
    change on recomputation.
    """
    inputs = examples.select(
        col("doc_id").cast("long"),
        coalesce(prompt_col or lit(""), lit("")).alias("prompt"),
        coalesce("text", lit("")).alias("text"),
    )
    pack = functools.partial(_pack_partition, tokenizer, end_id, limits, pool_pieces)
    return inputs.mapInArrow(pack, from_arrow_schema(_SEGMENT_SCHEMA))


def assemble_sequences(segments: DataFrame, seq_len: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``seq_len`` and ``segments`` in order."""
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', int({seq_len} - n_tokens)))"
    sequences = segments.groupBy("sequence_id").agg(
        *aliased_exprs(
            n_tokens="sum(length)",
            segments="sort_array(collect_list(struct(offset, length, loss_tokens, doc_id, start)))",
            parts="sort_array(collect_list(struct(offset, ids)))",
        )
    )
    ids = "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "segments", f"concat({ids}, {padding}) AS ids"
    )


def fill_sequences(
    segments: Iterable[Segment], limits: SequenceLimits, pool_pieces: int
) -> Iterator[list]:
    """Yield sequences packed from a continually refilled pool. Each segment must fit ``limits``."""
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    segments = iter(segments)
    pool = _SegmentPool(pool_pieces, capacity)
    while True:
        while pool.has_room and (segment := next(segments, None)):
            if len(segment.ids) == limits.tokens:
                yield [segment]
            else:
                pool.add(segment)
        sequence, remaining = [], capacity.copy()
        while segment := pool.take(remaining):
            sequence.append(segment)
            remaining -= segment.demand
        if not sequence:
            return
        has_gap = (
            limits.max_gap is not None
            and remaining[0] > limits.max_gap
            and remaining.all()
        )
        if has_gap and (segment := pool.take(capacity)):
            head, tail = segment.cut(int(remaining[0]), int(remaining[2]))
            sequence.append(head)
            pool.add(tail)
        yield sequence


class _SegmentPool:
    """Pending segments, with their demands stored in a matrix. Empty slots have infinite demand."""

    def __init__(self, size: int, capacity: np.ndarray):
        self._pieces: list[Segment | None] = [None] * size
        self._demands = np.full((len(capacity), size), np.inf)
        self._free = list(reversed(range(size)))
        self._weights = 1 / capacity**2

    @property
    def has_room(self) -> bool:
        return bool(self._free)

    def add(self, segment: Segment) -> None:
        slot = self._free.pop()
        self._pieces[slot], self._demands[:, slot] = segment, segment.demand

    def take(self, remaining: np.ndarray) -> Segment | None:
        """Pop the segment that fits ``remaining`` with the largest normalized dot product, if any."""
        feasible = np.flatnonzero((self._demands <= remaining[:, None]).all(axis=0))
        if not len(feasible):
            return None
        slot = feasible[
            (
                (remaining * self._weights) @ self._demands.take(feasible, axis=1)
            ).argmax()
        ]
        self._demands[:, slot] = np.inf
        self._free.append(slot)
        return self._pieces[slot]


def _iter_segments(
    batches: Iterable[pa.RecordBatch],
    encoder: BatchEncoder,
    end_id: int,
    limits: SequenceLimits,
) -> Iterator[Segment]:
    for column in ("prompt", "text"):
        batches = split_batches(batches, column, _TEXT_BYTES_PER_BATCH)
    for batch in batches:
        ids, lengths = encoder.encode(
            pa.concat_arrays([batch["prompt"], batch["text"]])
        )
        encoded = np.split(ids, lengths_to_offsets(lengths)[1:-1])
        end_token = np.array([end_id], ids.dtype)
        for doc_id, prompt, text in zip(
            batch["doc_id"].to_pylist(), encoded, encoded[len(batch) :]
        ):
            example_ids = np.concatenate([prompt, text, end_token])
            tail = Segment(doc_id, len(example_ids), len(prompt), 0, example_ids)
            while len(tail.ids):
                head, tail = tail.cut(limits.tokens, limits.loss_tokens)
                yield head


def _pack_partition(
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits,
    pool_pieces: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segments = _iter_segments(batches, BatchEncoder(tokenizer), end_id, limits)
    sequences = fill_sequences(segments, limits, pool_pieces)
    rows = (
        {
            "doc_id": segment.doc_id,
            "start": segment.start,
            "length": len(segment.ids),
            "loss_tokens": len(segment.ids) - segment.free_tokens,
            "doc_tokens": segment.doc_tokens,
            "sequence_id": sequence_id,
            "offset": end - len(segment.ids),
            "ids": segment.ids.tobytes(),
        }
        for sequence_id, sequence in enumerate(
            sequences, TaskContext.get().partitionId() << 32
        )
        for segment, end in zip(
            sequence, itertools.accumulate(len(seg.ids) for seg in sequence)
        )
    )
    while batch_rows := list(itertools.islice(rows, 1024)):
        yield pa.RecordBatch.from_pylist(batch_rows, _SEGMENT_SCHEMA)
    release_memory()
