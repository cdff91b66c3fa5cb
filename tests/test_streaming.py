"""Tests for streaming queries with out-of-order micro-batches and failures around the commit."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    list_written_partitions,
    run_reference_query,
    make_raw_lines,
    record,
    collect_sorted_rows,
    session,
    utc,
)
from voltledger.sources.tables import RAW_FILES, RAW_LINES, SESSIONS
from voltledger.sources.versions import DraftVersion, VersionedTableSet
from voltledger.streaming import queries

STREAMS = [
    (queries.stream_ingest, RAW_LINES, "kept_lines"),
    (queries.stream_quarantine_rate, RAW_LINES, "quarantine_rate"),
    (queries.stream_site_load, SESSIONS, "streamed_site_load"),
    (queries.stream_daily_site, SESSIONS, "daily_site"),
    (queries.stream_station_state, SESSIONS, "station_state"),
    (queries.stream_driver_visits, SESSIONS, "driver_visits"),
]


def write_micro_batch(input_dir: Path, table, rows) -> None:
    table_dir = input_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(("stream", "table", "statement"), STREAMS)
def test_exactly_once_across_restarts(
    spark, awkward_tables, tmp_path, stream, table, statement
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    pq.write_table(
        pq.read_table(f"{awkward_tables}/raw_files.parquet"),
        input_dir / "raw_files.parquet",
    )
    rows = pq.read_table(f"{awkward_tables}/{table.name}.parquet")
    shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
    first_batch, second_batch, third_batch = (
        rows.take(shuffled_indices[i::3]) for i in range(3)
    )
    original_commit = DraftVersion.commit

    def run_with_failure(after_commit: bool) -> None:
        def failing_commit(draft, **metadata):
            if after_commit:
                original_commit(draft, **metadata)
            raise OSError("the process is lost")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(DraftVersion, "commit", failing_commit)
            stream(spark, str(input_dir), output_dir)

    write_micro_batch(input_dir, table, first_batch)
    first_result_df = stream(spark, str(input_dir), output_dir)
    assert_same_rows(
        first_result_df,
        run_reference_query(awkward_tables, statement, **{table.name: first_batch}),
    )
    write_micro_batch(input_dir, table, second_batch)
    run_with_failure(after_commit=False)
    run_with_failure(after_commit=True)
    write_micro_batch(input_dir, table, third_batch)
    assert_same_rows(
        stream(spark, str(input_dir), output_dir),
        run_reference_query(awkward_tables, statement),
    )
    assert VersionedTableSet(spark, output_dir).latest().number == 3
    if stream is queries.stream_ingest:
        quarantine_df = (
            VersionedTableSet(spark, output_dir)
            .read("quarantine")
            .select("site", "source")
        )
        expected = run_reference_query(awkward_tables, "rejected_lines").select(
            ["site", "source"]
        )
        assert_same_rows(quarantine_df, expected)


def test_late_arriving_session_merges_two_visits(spark, tmp_path):
    def run_batch(*starts: str) -> list:
        rows = [
            session(start, f"2024-02-05 {start}", 1, 1, user_id="7") for start in starts
        ]
        write_micro_batch(tmp_path / "in", SESSIONS, create_arrow_table(SESSIONS, rows))
        visits_df = queries.stream_driver_visits(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return collect_sorted_rows(visits_df, "visit_start", "sessions")

    first_start = utc("2024-02-05 08:00")
    second_start = utc("2024-02-05 10:30")
    assert run_batch("08:00", "10:30") == [(first_start, 1), (second_start, 1)]
    assert run_batch() == [(first_start, 1), (second_start, 1)]
    assert run_batch("09:15") == [(first_start, 3)]
    assert run_batch("11:45:01") == [(first_start, 3), (utc("2024-02-05 11:45:01"), 1)]


def test_lines_are_counted_only_after_their_file_is_listed(spark, tmp_path):
    def run_batch(new_file: str | None, listed: list[str]) -> list:
        files = [
            {"site": "harbour", "file_name": name, "landed_at": utc("2024-04-03")}
            for name in listed
        ]
        write_micro_batch(
            tmp_path / "in", RAW_FILES, create_arrow_table(RAW_FILES, files)
        )
        if new_file:
            lines = create_arrow_table(
                RAW_LINES, make_raw_lines(record(), name=new_file)
            )
            write_micro_batch(tmp_path / "in", RAW_LINES, lines)
        daily_df = queries.stream_quarantine_rate(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return collect_sorted_rows(daily_df, "lines_read")

    assert run_batch("a.jsonl", listed=[]) == []
    assert run_batch("b.jsonl", listed=["a.jsonl", "b.jsonl"]) == [2]
    assert run_batch("c.jsonl", listed=[]) == [2]
    assert run_batch(None, listed=["c.jsonl"]) == [3]
    assert run_batch(None, listed=[]) == [3]


def test_new_session_extends_multi_week_visit(spark, tmp_path):
    def run_batch(*days: int) -> list:
        rows = [
            session(str(day), f"2024-02-{day:02d}", 72, 1, user_id="7") for day in days
        ]
        write_micro_batch(tmp_path / "in", SESSIONS, create_arrow_table(SESSIONS, rows))
        visits_df = queries.stream_driver_visits(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return collect_sorted_rows(visits_df, "visit_start", "visit_end", "sessions")

    assert run_batch(1, 4, 7, 10, 13) == [(utc("2024-02-01"), utc("2024-02-16"), 5)]
    assert run_batch(16) == [(utc("2024-02-01"), utc("2024-02-19"), 6)]


@pytest.mark.parametrize(
    "stream",
    [queries.stream_site_load, queries.stream_daily_site, queries.stream_driver_visits],
)
def test_micro_batch_rewrites_only_affected_date_partitions(spark, tmp_path, stream):
    for batch_id, months in enumerate([range(1, 9), (1, 8)]):
        rows = [
            session(f"{batch_id}-{m}", f"2024-0{m}-05 08:00", user_id=str(batch_id))
            for m in months
        ]
        write_micro_batch(tmp_path / "in", SESSIONS, create_arrow_table(SESSIONS, rows))
        stream(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    version = VersionedTableSet(spark, tmp_path / "out").latest()
    for name in version.tables:
        assert list_written_partitions(version, name) == ["2024-01-05", "2024-08-05"]
