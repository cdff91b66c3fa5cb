"""Test WARC round trips and reading hand-built archives with simulated corruption."""

import base64
import gzip
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import create_df, sort_rows, generate_text, read_table_rows
from voltledger.errors import VoltledgerError
from voltledger.llm import queries, warc
from voltledger.llm.warc_format import decode_chunked, encode_chunked

SCHEMA = "page_id BIGINT, url STRING, html STRING"
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (5, None, "<p>same</p>"),
    (None, "http://b.example/", "<p>same</p>"),
    (2, "http://c.example/\r\nWARC-Type: x", None),
    (3, "http://d.example/é", ""),
    (
        4,
        "http://e.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n😀" * 9,
    ),
    (6, "http://f.example/", generate_text(0, 30_000)),
    (6, "http://f.example/", generate_text(0, 30_000)),
]


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id for other_id, _, text in pages if (text or "") == (html or "")
        ]
        max_id = max(
            matching_ids, key=lambda other_id: (other_id is not None, other_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == max_id else ("revisit", max_id)
        )
        yield page_id, len(payload), digest, *type_and_reference, None


def stored(block, **fields):
    field_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{field_lines}content-type: application/http\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segments(origin_id, *blocks, total=None):
    yield stored(blocks[0], Type="response", Record_ID=origin_id, Segment_Number=1)
    for number, block in enumerate(blocks[1:], 2):
        fields = {
            "Type": "continuation",
            "Segment_Origin_ID": origin_id,
            "Segment_Number": number,
        }
        if number == len(blocks):
            fields["Segment_Total_Length"] = total or sum(map(len, blocks))
        yield stored(block, **fields)


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(body, chunk_size):
    assert decode_chunked(encode_chunked(body, chunk_size)) == body


def test_payloads_round_trip_with_small_chunks_and_segments(spark, tmp_path):
    folder = str(tmp_path / "an archive")
    framing = warc.Framing(chunk_bytes=7, segment_bytes=50)
    warc.write_archives(
        create_df(spark, SCHEMA, PAGES), folder, framing, min_revisit_bytes=100
    )
    records = warc.read_archives(spark, folder).collect()
    assert {(row.record_type, row.problem) for row in records} == {("response", None)}
    assert min(row.segments for row in records) > 1
    assert sort_rows(
        (row.fields.get("page-id"), bytes(row.payload)) for row in records
    ) == sort_rows(
        (page_id and str(page_id), (html or "").encode()) for page_id, _, html in PAGES
    )
    with pytest.raises(VoltledgerError, match="not empty"):
        warc.write_archives(create_df(spark, SCHEMA, PAGES), folder)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    header = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    message = (
        header + b"5;note=x\r\nhello\r\nB\r\n, wide web!\r\n0\r\nTrailer: 1\r\n\r\n"
    )
    blocks = [message[start : start + 8] for start in range(0, len(message), 8)]
    valid, missing_middle, conflicting, missing_first, missing_last = (
        list(segments(name, *blocks))
        for name in ("good", "gap", "clash", "headless", "endless")
    )
    gzip_records = [
        *valid[:0:-2],
        valid[2],
        *missing_middle[:2],
        *missing_middle[3:],
        *conflicting,
        *missing_first[1:],
        *missing_last[:-1],
    ]
    uncompressed_records = [
        b"stray line\n",
        *valid[-2::-2],
        *valid[:1] * (len(valid) % 2),
        list(segments("clash", b"", b"other", b""))[1],
        *segments("short", *blocks, total=5),
        stored(header + b"5\r\nhi", Record_ID="chunks"),
        stored(message, Record_ID="digest", Payload_Digest="sha1:" + "A" * 32),
        stored(message, Record_ID="cut")[:-20],
    ]
    (tmp_path / "one.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records)) + b"no gzip"
    )
    (tmp_path / "other.warc").write_bytes(b"".join(uncompressed_records))
    actual_df = warc.read_archives(spark, str(tmp_path))
    assert sort_rows(
        actual_df.selectExpr("record_id", "problem", "string(payload)")
    ) == sort_rows(
        [
            ("good", None, "hello, wide web!"),
            ("gap", "missing_segment", None),
            ("headless", "missing_segment", None),
            ("endless", "missing_segment", None),
            ("clash", "conflicting_segments", None),
            ("short", "wrong_length", None),
            ("chunks", "bad_chunks", None),
            ("digest", "digest_mismatch", "hello, wide web!"),
            ("cut", "truncated", None),
            (None, "unreadable_file", None),
        ]
    )


def test_reassembly_collects_blocks_only_for_valid_records(
    spark, as_at_scale, monkeypatch
):
    schema = (
        "origin STRING, number BIGINT, total_length BIGINT, fields MAP<STRING, STRING>, "
        "block BINARY, file STRING"
    )
    rows = [
        ("reused", 1 + n % 2, 8, {}, b"%04d" % n, f"{n % 7}.warc") for n in range(3000)
    ]
    rows += [("huge", n, 200, {}, b"ab", "a.warc") for n in range(1, 101)]
    rows += [("copied", n, 4, {}, b"%02d" % n, "a.warc") for n in (2, 1) * 500]
    monkeypatch.setattr(warc, "MAX_RECORD_BYTES", 199)
    actual_df = warc._reassemble_segments(spark.createDataFrame(rows, schema))
    assert sort_rows(actual_df.select("problem", "segments", "starts", "blocks")) == [
        ("conflicting_segments", 2, 1500, []),
        ("too_large", 100, 1, []),
        (None, 2, 500, [b"01", b"02"]),
    ]


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_duplicate_payloads_become_revisit_records_referencing_max_id(
    spark, tmp_path, as_at_scale, pages
):
    create_df(spark, SCHEMA, pages).write.parquet(str(tmp_path / "pages.parquet"))
    actual_df = queries.archived_pages(spark, str(tmp_path)).drop("segments")
    assert sort_rows(actual_df) == sort_rows(expected_records(pages))


def test_query_round_trips_all_pages(spark, sample_tables):
    actual_df = queries.archived_pages(spark, sample_tables)
    pages = read_table_rows(sample_tables, "pages", "page_id", "url", "html")
    assert sort_rows(actual_df.drop("segments")) == sort_rows(expected_records(pages))
    assert actual_df.filter("segments > 1").count() > 0
