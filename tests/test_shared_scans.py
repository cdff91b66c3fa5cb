"""Tests that jobs share scans of their large tables without changing the results."""

import re
from datetime import timedelta

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    as_record,
    assert_same_rows,
    list_written_partitions,
    run_reference_query,
    create_df,
    measure_io,
    make_raw_lines,
    recorded_plans,
    collect_sorted_rows,
    session,
    spark_settings,
    utc,
    write_tables,
)
from voltledger.errors import JobFailed
from voltledger.marts.catalog import FACTS, LOAD, Marts
from voltledger.plans import publish, queries
from voltledger.plans.incremental import MAX_STAY_KEY, IncrementalTables
from voltledger.sources.tables import RAW_LINES, SESSIONS
from voltledger.sources.versions import VersionedTableSet


def count_scans(plans: list[str], table_name: str) -> int:
    """Count executed scans of a table, matching its directory name without any random suffix."""
    executed_plans = "".join(plan.partition("== Initial Plan ==")[0] for plan in plans)
    dir_pattern = rf"/{table_name}(?:\.parquet|-[0-9a-f]+)?[/\]]"
    return len(
        re.findall(
            rf"FileScan .*Location: \w+\(\d+ paths\)\[[^ \]]*{dir_pattern}",
            executed_plans,
        )
    )


def stored_sessions(spark, tables_dir, rows):
    return SESSIONS.read(spark, write_tables(tables_dir, stored_sessions=rows))


def test_publish_shares_large_table_scans(spark, small_tables):
    with recorded_plans(spark) as plans:
        assert queries.publish_marts(spark, small_tables).collect()
    assert [count_scans(plans, table.name) for table in (SESSIONS, FACTS, LOAD)] == [
        5,
        2,
        2,
    ]


def test_published_tables_and_counts_match_separate_scans_on_edge_cases(
    spark, tmp_path, as_at_scale
):
    # Synthetic sessions with missing and inconsistent values.
    rows = [
        session("plain", space_id="B"),
        session("moved", "2024-02-07 08:00", space_id="A", timezone="America/Denver"),
        session("unplaced", "2024-02-09 23:30", charging=None),
        session("other station", "2024-02-11 08:00", station_id=""),
        session("no load", site="mill", station_id="M-1", kwh=0.0),
        session("empty site", site="", station_id="E-1"),
        session("no site", site=None, station_id="N-1", kwh=0.0),
        session("no zone", site="pier", station_id="P-1", timezone=None),
    ]
    sessions_df = stored_sessions(spark, tmp_path / "tables", rows)
    target = VersionedTableSet(spark, tmp_path / "out")
    published = publish.publish(
        sessions_df, publish.PartitionedMarts(sessions_df), target
    )
    for model in publish.PUBLISHED_LAYOUTS:
        expected_df = Marts.of(sessions_df).stored(model)
        expected_df = (
            expected_df.fillna("", ["site"]) if model == FACTS else expected_df
        )
        assert_same_rows(published.read(model.name), expected_df)

    summary_df = publish.summarize_published_tables(published)
    assert collect_sorted_rows(
        summary_df.filter(f"table_name = '{LOAD.name}'"), "site"
    ) == ["", "harbour", "pier"]
    version_without_balance = target.latest()
    del version_without_balance.tables[publish.SITE_BALANCE]
    assert_same_rows(
        summary_df, publish.summarize_published_tables(version_without_balance)
    )


@pytest.mark.parametrize("second_id, check", [("a", "unique"), (None, "not_null")])
def test_publish_fails_on_duplicate_or_null_id(spark, tmp_path, second_id, check):
    rows = [session("a"), session(second_id, "2024-02-06 08:00")]
    sessions_df = stored_sessions(spark, tmp_path / "tables", rows)
    target = VersionedTableSet(spark, tmp_path / "out")
    with pytest.raises(JobFailed, match=rf"source: {check}\(session_id\)"):
        publish.publish(sessions_df, publish.PartitionedMarts(sessions_df), target)
    assert target.latest().number == 0


def test_load_upsert_shares_session_and_interval_scans(spark, small_tables):
    with recorded_plans(spark) as plans:
        assert queries.upsert_site_load(spark, small_tables).collect()
    table_names = (SESSIONS.name, "batch", "intervals", "upserted")
    assert [count_scans(plans, name) for name in table_names] == [3, 4, 3, 0]


def test_load_upsert_rewrites_only_partitions_with_added_energy(
    spark, tmp_path, as_at_scale
):
    # Synthetic sessions: two existing rows share an ID and one has a null ID.
    existing_rows = [
        session(session_id, "2024-02-06 08:00")
        for session_id in ("twice", "twice", None)
    ]
    new_rows = [
        session(
            "no energy, long", "2024-02-05 01:00", hours=72, charging=None, kwh=0.0
        ),
        session("to midnight", "2024-02-05 22:00", hours=40, charging=26),
        session("short", "2024-02-05 23:00", charging=0.5, timezone="Europe/Paris"),
        session("no time to charge", "2024-02-12 08:00", charging=0),
        session("no charging end", "2024-02-20 23:00", charging=None),
        session("twice", "2024-03-01 08:00"),
    ]
    lines = make_raw_lines(*map(as_record, new_rows + new_rows))
    tables_dir = write_tables(
        tmp_path / "tables", stored_sessions=existing_rows, raw_lines=lines
    )
    tables = IncrementalTables(VersionedTableSet(spark, tmp_path / "out"))
    assert (
        tables.start(SESSIONS.read(spark, tables_dir), [LOAD]).notes[MAX_STAY_KEY]
        == 4 * 3600
    )
    result = tables.apply(RAW_LINES.read(spark, tables_dir))

    version = result.version
    assert version.notes[MAX_STAY_KEY] == 72 * 3600
    assert list_written_partitions(version, LOAD.name) == [
        f"2024-02-{day:02}" for day in (5, 6, 20, 21)
    ]
    assert_same_rows(
        result.touched[LOAD], run_reference_query(tables_dir, "upsert_site_load")
    )
    assert_same_rows(
        version.read(LOAD.name), Marts.of(version.read("sessions")).stored(LOAD)
    )


def test_new_zero_energy_session_can_change_site_timezone(spark, tmp_path):
    # Synthetic raw lines, one with a null site.
    denver_session = session(
        "moving", "2024-06-05 08:00", kwh=0.0, timezone="America/Denver"
    )
    lines = make_raw_lines(
        as_record(denver_session), as_record(session("new", "2024-06-07 08:00"))
    )
    lines += make_raw_lines(as_record(session("nowhere")), site=None)
    tables = IncrementalTables(VersionedTableSet(spark, tmp_path))
    tables.start(create_df(spark, SESSIONS, [session("old")]), [LOAD])
    result = tables.apply(create_df(spark, RAW_LINES, lines))
    assert (
        collect_sorted_rows(result.touched[LOAD], "site", "outcome")
        == [("harbour", "inserted")] * 8
    )
    version = result.version
    assert_same_rows(
        version.read(LOAD.name), Marts.of(version.read("sessions")).stored(LOAD)
    )


def test_large_batch_merge_scans_existing_sessions_once(
    spark, small_tables, as_at_scale
):
    with recorded_plans(spark) as plans:
        assert queries.merge_new_sessions(spark, small_tables).collect()
    assert [count_scans(plans, name) for name in (SESSIONS.name, "lines", "batch")] == [
        1,
        2,
        2,
    ]


def test_small_batch_merge_and_outcomes_do_not_shuffle_history(spark, tmp_path):
    existing_rows = [
        session(str(n), utc("2024-02-01") + timedelta(minutes=15 * n))
        for n in range(2000)
    ]
    lines = make_raw_lines(as_record(existing_rows[0]), as_record(session("new")))
    tables = IncrementalTables(VersionedTableSet(spark, tmp_path))
    results = []
    tables.start(create_df(spark, SESSIONS, existing_rows), [])
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        batch_df = create_df(spark, RAW_LINES, lines)
        _, merge_shuffled_rows = measure_io(
            spark, lambda: results.append(tables.apply(batch_df))
        )
    with spark_settings(spark, LARGE_SCALE_CONF):
        _, outcome_shuffled_rows = measure_io(
            spark, lambda: results[0].session_outcomes().collect()
        )
    assert merge_shuffled_rows + outcome_shuffled_rows < len(existing_rows) / 10


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF])
def test_merge_outcomes_for_duplicate_ids_null_ids_and_changed_dates(
    spark, tmp_path, settings
):
    # Synthetic sessions with duplicate and null IDs, plus one truncated JSON line.
    existing_rows = [
        session(session_id) for session_id in ("twice", "redated", "quiet", None)
    ]
    existing_rows += [
        session("twice", "1969-12-31 08:00"),
        session("far", "2023-01-05 08:00"),
    ]
    batch = [
        session("twice"),
        session("redated", "2024-09-05 08:00"),
        *[session("new")] * 2,
    ]
    lines_df = create_df(
        spark,
        RAW_LINES,
        make_raw_lines(*map(as_record, batch), '{"sessionID": "quiet"'),
    )
    tables = IncrementalTables(VersionedTableSet(spark, tmp_path))
    with spark_settings(spark, settings):
        tables.start(create_df(spark, SESSIONS, existing_rows), [])
        for new_session_outcome in ("inserted", "seen_again"):
            assert collect_sorted_rows(
                tables.apply(lines_df).session_outcomes(), "session_id", "outcome"
            ) == [
                (None, "untouched"),
                ("far", "untouched"),
                ("new", new_session_outcome),
                ("quiet", "untouched"),
                ("redated", "seen_again"),
                *[("twice", "seen_again")] * 4,
            ]
        empty_batch_result = tables.apply(lines_df.limit(0))
        assert (
            collect_sorted_rows(empty_batch_result.session_outcomes(), "outcome")
            == ["untouched"] * 7
        )
