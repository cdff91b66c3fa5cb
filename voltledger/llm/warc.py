"""Read and write WARC web archives, including records segmented across multiple files.

Executors stream the files. Unsegmented records are decoded by the task that reads them, so only
segments are shuffled. Segment numbers, hashes and lengths are validated first, using the total
length declared by the last segment. Only the blocks of valid records are then grouped by origin id,
sorted, and decoded like any other record. Segments are deduplicated before the shuffle, so a group
is never larger than a single record, however many segments share its origin id.
"""

from __future__ import annotations

import functools
import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, first, length, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from voltledger.errors import VoltledgerError
from voltledger.functions.columns import aliased_exprs
from voltledger.llm.warc_format import (
    format_record,
    decode_chunked,
    parse_records,
    format_sha1_digest,
    extract_http_body,
    encode_chunked,
    parse_non_negative_int,
)
from voltledger.operators.joins import join_lookup
from voltledger.sources.folders import Folder
from voltledger.sources.scratch import materialize
from voltledger.tasks import resolve_filesystem, register_pickle_by_value

PAGE_ID_FIELD = "page-id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A Spark row must be smaller than 2 GiB.
MAX_RECORD_BYTES = 2**31 - 2**20

_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_ROWS = 2048
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "fields": _FIELDS_TYPE,
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "segments": pa.int64(),
        "problem": pa.string(),
        "file": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "total_length": pa.int64(),
        "fields": _FIELDS_TYPE,
        "block": pa.binary(),
        "file": pa.string(),
    }
)

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Framing:
    """Bodies over ``chunk_bytes`` are chunked, and blocks over ``segment_bytes`` are segmented."""

    chunk_bytes: int = 4 * 1024
    segment_bytes: int = 16 * 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    framing: Framing = Framing(),
    min_revisit_bytes: int = 0,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as the response and the rest as revisits. Rows tied for the largest id are all
    responses, and null ids sort lowest. Null html becomes an empty payload; a null url or id omits
    that header. Large payloads are segmented. Empty input produces an empty folder, and extra
    columns are ignored.

    Each task renames its files to deterministic names once they are complete, so a retry
    overwrites the previous attempt. Each record is a separate gzip member.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise VoltledgerError(f"{target.path} is not empty")
    target.create()
    captures = pages.select(
        "page_id", "url", *aliased_exprs(payload="binary(coalesce(html, ''))")
    ).withColumn("content", sha2("payload", 256))
    originals = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(*aliased_exprs(original="max(struct(page_id, url))", copies="count(*)"))
        .where("copies > 1")
        .drop("copies")
    )
    with_originals = join_lookup(
        captures, originals, ["content"], "page_id", "left", lanes=4
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = functools.partial(_write_files, target.path, framing, date)
    with_originals.mapInArrow(write, "files BIGINT").write.format("noop").mode(
        "append"
    ).save()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` into one row per logical record.

    Returns ``record_id``, ``record_type``, the header ``fields`` keyed by lowercase name,
    ``payload`` (for HTTP records, the body with chunked encoding removed), its base32 SHA-1
    ``payload_digest``, the number of ``segments``, the ``file`` it starts in, and ``problem``.

    Corrupt data never fails the job. ``problem`` is null, ``digest_mismatch``, or one of the
    following, which leave the payload null: ``truncated``, ``missing_segment``,
    ``conflicting_segments``, ``wrong_length``, ``bad_chunks``, ``too_large`` (the segments exceed
    the row size limit) and ``unreadable_file`` (the rest of the file cannot be decompressed).
    Duplicate segments count once, but a record whose first segment appears twice yields two rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(folder).select("path")
    unsegmented = files.mapInArrow(
        _read_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = materialize(
        files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA)),
        "warc-segments",
    )
    return unsegmented.union(
        _reassemble_segments(segments).mapInArrow(_decode_assembled, unsegmented.schema)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the response each revisit refers to.

    ``records`` requires ``record_id``, ``record_type`` and ``fields``; omit the payload unless it
    is needed. ``original`` is null for non-revisits and when the response is not in ``records``.
    """
    refers_to = "if(record_type = 'revisit', fields['warc-refers-to'], NULL)"
    materialized = materialize(
        records.withColumn("original", expr(refers_to)), "warc-records"
    )
    revisits = materialized.where("original IS NOT NULL")
    referenced_ids = revisits.selectExpr("original AS record_id").distinct()
    responses = (
        materialized.where("record_type != 'revisit'")
        .join(referenced_ids, "record_id", "left_semi")
        .groupBy(col("record_id").alias("original"))
        .agg(first(struct(*columns)).alias("response"))
    )
    nested = revisits.select("original", struct(*records.columns).alias("record"))
    resolved = join_lookup(
        nested, responses, ["original"], "record.record_id", "left", lanes=4
    )
    other_records = materialized.where("original IS NULL").drop("original")
    return resolved.selectExpr("record.*", "response AS original").unionByName(
        other_records, allowMissingColumns=True
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return one row per segmented record, with its ``blocks`` in order unless it is corrupt."""
    corrupt = materialize(_find_corrupt_records(segments), "damaged-records")
    flagged = join_lookup(
        segments, corrupt, ["origin"], "file, number", "left", lanes=4
    )
    grouped = flagged.groupBy("origin", "problem", "segments").agg(
        *aliased_exprs(
            parts="sort_array(collect_set(if(problem IS NULL, struct(number, block), NULL)))",
            head="min_by(struct(fields, file), struct(number, file))",
            starts="count_if(number = 1)",
        )
    )
    return grouped.selectExpr(
        "head.*",
        "parts.block AS blocks",
        "coalesce(segments, size(parts)) AS segments",
        "problem",
        "greatest(starts, 1) AS starts",
    )


def _find_corrupt_records(segments: DataFrame) -> DataFrame:
    """Return ``origin``, ``problem`` and ``segments`` for records that cannot be reassembled."""
    segment_stats = segments.groupBy("origin", "number").agg(
        *aliased_exprs(
            is_cut="bool_or(block IS NULL)",
            differs="min(xxhash64(block)) != max(xxhash64(block))",
            bytes="max(length(block))",
            total_length="max(total_length)",
        )
    )
    problem = f"""CASE
        WHEN bool_or(is_cut) THEN 'truncated'
        WHEN bool_or(differs) THEN 'conflicting_segments'
        WHEN max(total_length) IS NULL OR min(number) != 1 OR max(number) != count(*)
            THEN 'missing_segment'
        WHEN sum(bytes) != max(total_length) THEN 'wrong_length'
        WHEN sum(bytes) > {MAX_RECORD_BYTES} THEN 'too_large'
    END"""
    validated = segment_stats.groupBy("origin").agg(
        *aliased_exprs(problem=problem, segments="count(*)")
    )
    return validated.where("problem IS NOT NULL")


def _decode_record(
    fields: dict, block: bytes | None, file: str, segments=1, problem=None
) -> dict:
    """Decode a logical record into an output row and verify its payload digest."""
    record_type = fields.get("warc-type")
    raw_body = payload = None if problem else block
    if block is None:
        problem = problem or "truncated"
    elif payload and fields.get("content-type", "").lower().startswith(
        "application/http"
    ):
        raw_body, is_chunked = extract_http_body(block)
        payload = decode_chunked(raw_body) if is_chunked and raw_body else raw_body
        problem = "bad_chunks" if payload is None else None
    digest = None if payload is None else format_sha1_digest(payload)
    header_digest = fields.get("warc-payload-digest", "")
    is_comparable = (
        digest and record_type != "revisit" and len(header_digest) == len(digest)
    )
    # Some crawlers compute the digest over the raw body, including the chunked encoding.
    if (
        is_comparable
        and header_digest != digest
        and header_digest != format_sha1_digest(raw_body)
    ):
        problem = "digest_mismatch"
    return {
        "record_id": fields.get("warc-segment-origin-id")
        or fields.get("warc-record-id"),
        "record_type": record_type,
        "fields": fields,
        "payload": payload,
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "segments": segments,
        "problem": problem,
        "file": file,
    }


def _decode_assembled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_decoded_rows() -> Iterator[dict]:
        for record in _iter_rows(batches):
            fields = dict(record["fields"])
            block = b"".join(record["blocks"])
            decoded = _decode_record(
                fields, block, record["file"], record["segments"], record["problem"]
            )
            yield from (decoded for _ in range(record["starts"]))

    return _to_record_batches(iter_decoded_rows(), _RECORD_SCHEMA, "payload")


def _read_unsegmented_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        _decode_record(
            fields or {},
            block,
            file,
            problem="unreadable_file" if fields is None else None,
        )
        for file, fields, block in _iter_raw_records(batches)
        if not _get_segment_origin_id(fields)
    )
    return _to_record_batches(rows, _RECORD_SCHEMA, "payload")


def _read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {
            "origin": origin_id,
            "number": parse_non_negative_int(fields.get("warc-segment-number")) or 0,
            "total_length": parse_non_negative_int(
                fields.get("warc-segment-total-length")
            ),
            "fields": fields,
            "block": block,
            "file": file,
        }
        for file, fields, block in _iter_raw_records(batches)
        if (origin_id := _get_segment_origin_id(fields))
    )
    return _to_record_batches(rows, _SEGMENT_SCHEMA, "block")


def _get_segment_origin_id(fields: dict | None) -> str | None:
    """Return the id of the record a segment belongs to, or None for an unsegmented record."""
    if fields and "warc-segment-number" in fields:
        return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
    return None


def _iter_raw_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield ``(file, fields, block)`` per record; ``fields`` is None if decompression fails."""
    for file in (row["path"] for row in _iter_rows(batches)):
        fs, path = resolve_filesystem(file)
        with fs.open_input_stream(path, compression=None) as raw:
            stream = io.BufferedReader(raw, 1 << 20)
            try:
                for record in parse_records(
                    gzip.open(stream) if path.endswith(".gz") else stream
                ):
                    yield file, *record
            except (EOFError, gzip.BadGzipFile, zlib.error):
                yield file, None, None


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_column: str
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[binary_column] or b"")
        if size >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _write_files(
    folder: str, framing: Framing, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition. Continuations go in a second file, as segments are meant to span files."""
    fs, root = resolve_filesystem(folder)
    stem = f"{root}/part-{TaskContext.get().partitionId():06d}"
    temp_suffix = f".{uuid.uuid4().hex}.open"
    streams = {}
    with ExitStack() as stack:
        for page in _iter_rows(batches):
            for segment_index, record in enumerate(
                _serialize_page(page, framing, date)
            ):
                path = f"{stem}{'-continued' if segment_index else ''}.warc.gz"
                if path not in streams:
                    stream = fs.open_output_stream(
                        path + temp_suffix, None, buffer_size=1 << 20
                    )
                    streams[path] = stack.enter_context(stream)
                streams[path].write(gzip.compress(record, compresslevel=1, mtime=0))
    for path in streams:
        fs.move(path + temp_suffix, path)
    yield pa.record_batch({"files": pa.array([len(streams)], pa.int64())})


def _serialize_page(page: dict, framing: Framing, date: str) -> Iterator[bytes]:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["url"], page["content"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD.title(): page["page_id"],
    }
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    headers_with_length = b"%bContent-Length: %d\r\n\r\n" % (headers, len(payload))
    if original and original["page_id"] != page["page_id"]:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], page["content"]
            ),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
        }
        yield format_record(fields | revisit_fields, headers_with_length)
    elif len(payload) > framing.chunk_bytes:
        chunked = b"Transfer-Encoding: chunked\r\n\r\n" + encode_chunked(
            payload, framing.chunk_bytes
        )
        yield from _serialize_segments(fields, headers + chunked, framing.segment_bytes)
    else:
        yield from _serialize_segments(
            fields, headers_with_length + payload, framing.segment_bytes
        )


def _serialize_segments(fields: dict, block: bytes, size: int) -> Iterator[bytes]:
    is_segmented = len(block) > size
    yield format_record(
        fields | {"WARC-Segment-Number": 1 if is_segmented else None}, block[:size]
    )
    origin_id = fields["WARC-Record-ID"]
    for segment_number, start in enumerate(range(size, len(block), size), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(origin_id, segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield format_record(continuation, block[start : start + size])


def _make_record_id(*parts: object) -> str:
    """Build a deterministic record id that is stable across tasks and retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"
