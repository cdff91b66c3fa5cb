"""Tests for jobs that write data: their outputs, failure handling and recovery."""

import json
import os
import time
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    as_record,
    assert_same_rows,
    list_written_partitions,
    make_download,
    run_reference_query,
    create_df,
    page,
    make_raw_lines,
    record,
    recorded_plans,
    collect_sorted_rows,
    run_sql,
    session,
    write_tables,
)
from voltledger import cli
from voltledger.errors import ConcurrentRun, JobFailed
from voltledger.marts.catalog import DAILY, FACTS, LOAD, Marts
from voltledger.plans import history, publish, queries
from voltledger.plans.incremental import IncrementalTables
from voltledger.plans.lease import exclusive_run
from voltledger.plans.refresh import refresh
from voltledger.plans.warehouse import Warehouse
from voltledger.sources.folders import Folder
from voltledger.sources.tables import RAW_LINES, SESSIONS
from voltledger.sources.versions import VersionedTableSet


def write_raw(data_dir: Path, site: str, *records, name="a.jsonl") -> Path:
    path = data_dir / "raw" / site / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{json.dumps(line)}\n" for line in records))
    return path


def normalize_json_lines(lines: pa.Table) -> pa.Table:
    def normalize_json(line: str) -> str:
        return json.dumps(json.loads(line), sort_keys=True)

    normalized = pa.array(map(normalize_json, lines["line"].to_pylist()), pa.string())
    return lines.drop_columns("line").append_column("line", normalized)


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a function that runs the CLI on tmp_path and returns its exit code and output."""

    def run_cli(*args) -> tuple[int, str]:
        exit_code = cli.main(["--data", str(tmp_path), *map(str, args)], spark)
        return exit_code, "".join(capsys.readouterr())

    return run_cli


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_landed_files_contain_entries_of_selected_downloads(
    spark, request, tmp_path, tables
):
    tables_dir = request.getfixturevalue(tables)
    lines_df = queries.land_downloads(spark, tables_dir, str(tmp_path))
    assert_same_rows(
        normalize_json_lines(lines_df.toArrow()),
        normalize_json_lines(run_reference_query(tables_dir, "landed_lines")),
    )
    assert_same_rows(
        Warehouse(spark, tmp_path).raw.lines(), lines_df.select(*RAW_LINES.columns)
    )


def test_landing_overwrites_only_fully_downloaded_files(command, tmp_path):
    for name in ("failed", "emptied", "renewed"):
        write_raw(tmp_path, "harbour", record("old"), name=f"{name}.jsonl")
    tables_dir = write_tables(
        tmp_path / "tables",
        downloads=[
            make_download(1, name="failed.jsonl"),
            make_download(2, name="emptied.jsonl"),
            make_download(3, name="renewed.jsonl"),
            make_download(4, site="elsewhere"),
        ],
        download_pages=[
            page(1, 1, [record("half")], more=True),
            page(2, 1),
            page(3, 1, body='{"_items": [{"sessionID": "first", "sessionID": "new"}]}'),
            page(4, 1),
        ],
    )
    for _ in range(2):
        exit_code, output = command(
            "land", tables_dir, "--site", "harbour", "--start", "2024-04-03"
        )
        assert (exit_code, json.loads(output)) == (0, {"landed": 2, "failed": 1})
        assert {
            path.name: [
                json.loads(line)["sessionID"] for line in path.read_text().splitlines()
            ]
            for path in (tmp_path / "raw").glob("*/*")
        } == {"failed.jsonl": ["old"], "emptied.jsonl": [], "renewed.jsonl": ["new"]}
    assert command("land", tables_dir, "--end", "2024-04-02") == (0, "{}\n")


def test_ingest_partitions_by_site_counts_lines_and_drops_stale_partitions(
    spark, command, tmp_path
):
    later = as_record(session("later", "2024-02-06"))
    earlier = as_record(session("earlier"))
    write_raw(tmp_path, "harbour", later, earlier, later, record(kWhDelivered=None))
    stale_file = write_raw(tmp_path, "mill", record())
    assert command("ingest")[0] == 0
    stale_file.write_text("")
    assert command("ingest")[0] == 0

    version = Warehouse(spark, tmp_path).sessions.latest()
    expected_stats = {
        "files": 2,
        "lines_read": 4,
        "loaded": 2,
        "duplicates": 1,
        "quarantined": 1,
    }
    assert json.loads(version.read_text("ingest_stats.json")) == expected_stats
    assert collect_sorted_rows(version.read("quarantine"), "source", "reason") == [
        ("a.jsonl:4", "unparseable: missing kWhDelivered")
    ]
    files = sorted(
        (tmp_path / "sessions" / version.folder).glob("sessions/*/*.parquet")
    )
    assert {file.parent.name for file in files} == {"site=harbour"}
    stored_ids = [
        session_id
        for file in files
        for session_id in pq.ParquetFile(file).read()["session_id"].to_pylist()
    ]
    assert stored_ids == ["earlier", "later"]


def test_rebuild_aborts_when_no_sessions_are_loaded(command, tmp_path):
    write_raw(tmp_path, "harbour", record(kWhDelivered=-1))
    exit_code, output = command("rebuild")
    assert (exit_code, "no session loaded" in output) == (1, True)
    assert not (tmp_path / "marts").exists()


def test_failed_check_preserves_previous_report_and_published_version(
    spark, command, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    write_raw(tmp_path, "harbour", record(userInputs=[{"kWhRequested": 20}]))
    assert command("--request-met", "0.5", "rebuild", "--label", "April")[0] == 0
    exit_code, output = command("publish")
    assert (exit_code, json.loads(output)["fct_site_load_15min"]) == (0, 8)
    report = warehouse.reports.latest()
    summary = report.read_text("summary.md")
    for expected_text in (
        "April",
        "| Energy | 12 kWh |",
        "| Requests met | 100% |",
        "2024-04-02 10:00",
    ):
        assert expected_text in summary
    assert report.read("pooled_load_profile").count() == 8
    assert (
        report.read("station_time_use").count()
        == report.read("request_outcomes").count()
        == 1
    )

    write_raw(tmp_path, "mill", record("same station, other site"))
    for job in ("rebuild", "report", "publish"):
        exit_code, output = command(job)
        assert (exit_code, "agg_station_utilization: unique(station_id)" in output) == (
            1,
            True,
        )
    exit_code, output = command("failures")
    assert (exit_code, "|H-1 " in output) == (0, True)
    assert warehouse.reports.latest().number == warehouse.published.latest().number == 1
    exit_code, output = command("show", "summary", "--site", "harbour")
    assert (exit_code, "|12.0" in output) == (0, True)
    assert command("show", "summary", "--site", "mill")[0] == 1


def test_publish_rejects_duplicate_keys_in_staged_tables(spark, tmp_path):
    class MartsWithDuplicateDays(Marts):
        def stored(self, model):
            df = super().stored(model)
            return df.union(df) if model == DAILY else df

    sessions_df = create_df(spark, SESSIONS, [session("a")])
    target = VersionedTableSet(spark, tmp_path)
    with pytest.raises(JobFailed, match=r"agg_daily_site: key\(site, local_date\)"):
        publish.publish(
            sessions_df, MartsWithDuplicateDays(Marts.of(sessions_df).facts), target
        )
    assert target.latest().number == 0
    assert not list(tmp_path.glob("versions/*"))


def checks_pass(tables_dir: str, sessions: pa.Table) -> bool:
    return not any(
        run_reference_query(tables_dir, "mart_checks", stored_sessions=sessions)[
            "failures"
        ].to_pylist()
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_full_rebuild_matches_reference_sql(spark, request, tmp_path, tables):
    tables_dir = request.getfixturevalue(tables)
    sessions = run_reference_query(tables_dir, "ingest_sessions")
    should_report = len(sessions) > 0 and checks_pass(tables_dir, sessions)
    expected = run_sql(
        tables_dir,
        f"""SELECT site, lines_read, coalesce(kept, 0) AS loaded,
                   lines_read - loaded - coalesce(bad, 0) AS duplicates,
                   coalesce(bad, 0) AS quarantined,
                   coalesce(stations, 0) AS stations, coalesce(days, 0) AS active_days,
                   coalesce(kwh, 0) AS energy_kwh, peak_kw, {should_report} AS reported
            FROM (SELECT site, count(*) AS lines_read FROM parsed GROUP BY site)
            LEFT JOIN (SELECT site, count(*) AS bad FROM rejected GROUP BY site) USING (site)
            LEFT JOIN (SELECT site, max(stored_kw) AS peak_kw FROM power GROUP BY site) USING (site)
            LEFT JOIN (SELECT site, count(*) AS kept, count(DISTINCT station_id) AS stations,
                              count(DISTINCT timezone(timezone, connection_time)::DATE) AS days,
                              sum(kwh_delivered) AS kwh
                       FROM sessions GROUP BY site) USING (site)""",
        parsed=run_reference_query(tables_dir, "parsed_lines").select(["site"]),
        rejected=run_reference_query(tables_dir, "rejected_lines"),
        power=run_reference_query(tables_dir, "stored_power", stored_sessions=sessions),
        sessions=sessions,
    )
    assert_same_rows(queries.full_rebuild(spark, tables_dir, str(tmp_path)), expected)
    assert (tmp_path / "report").exists() == should_report


LANDED_JOIN_SQL = "(FROM outcomes WHERE outcome = 'landed') USING (site, file_name)"


def lines_after_landing(tables_dir: str) -> pa.Table:
    return run_sql(
        tables_dir,
        f"FROM raw_lines ANTI JOIN {LANDED_JOIN_SQL} "
        "UNION ALL SELECT site, file_name, line_no, line FROM fetched",
        outcomes=run_reference_query(tables_dir, "download_outcomes"),
        fetched=run_reference_query(tables_dir, "landed_lines"),
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_restate_returns_diff_between_ingests(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = run_sql(
        tables_dir,
        """SELECT n.*, if(o.session_id IS NULL, 'inserted', 'updated') AS outcome,
                  o.site AS previous_site, o.kwh_delivered AS previous_kwh
           FROM (FROM later EXCEPT FROM earlier) n
           LEFT JOIN earlier o ON o.session_id = n.session_id
           UNION ALL
           SELECT *, 'deleted', site, kwh_delivered
           FROM earlier ANTI JOIN later USING (session_id)""",
        earlier=run_reference_query(tables_dir, "ingest_sessions"),
        later=run_reference_query(
            tables_dir, "ingest_sessions", raw_lines=lines_after_landing(tables_dir)
        ),
    )
    assert_same_rows(queries.restate_sessions(spark, tables_dir), expected)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_daily_refresh_matches_reference_sql(spark, request, tmp_path, tables):
    tables_dir = request.getfixturevalue(tables)
    outcomes = run_reference_query(tables_dir, "download_outcomes")
    sessions = run_reference_query(
        tables_dir, "kept_lines", raw_lines=lines_after_landing(tables_dir)
    )
    expected = run_sql(
        tables_dir,
        f"""SELECT site, timezone(timezone, connection_time)::DATE AS local_date,
                   count(*) AS sessions, count(download_id) AS fetched_sessions,
                   round(sum(kwh_delivered), 3) AS energy_kwh,
                   {checks_pass(tables_dir, sessions)} AS reported
            FROM kept LEFT JOIN {LANDED_JOIN_SQL} GROUP BY site, local_date""",
        outcomes=outcomes,
        kept=sessions,
    )
    assert_same_rows(queries.daily_refresh(spark, tables_dir, str(tmp_path)), expected)


def test_refresh_retries_resumes_and_restarts_after_job_failure(
    spark, tmp_path, monkeypatch
):
    calls = []
    errors_by_stage = {"ingest": [OSError()] * 2, "build": [OSError()] * 3}

    def make_stage_stub(name):
        def run(*_):
            calls.append(name)
            if errors_by_stage.get(name):
                raise errors_by_stage[name].pop()

        return run

    def run_refresh(run_id: str) -> list[str]:
        calls.clear()
        refresh(Warehouse(spark, tmp_path), None, None, run_id, retry_seconds=0)
        return calls

    for name in ("land", "ingest", "build", "report"):
        monkeypatch.setattr(Warehouse, name, make_stage_stub(name))
    with pytest.raises(OSError):
        run_refresh("monday")
    assert calls == ["land", *["ingest"] * 3, *["build"] * 3]
    assert run_refresh("monday") == ["build", "report"]

    errors_by_stage["build"] = [JobFailed()] * 3
    with pytest.raises(JobFailed):
        run_refresh("monday")
    assert calls == ["land", "ingest", *["build"] * 3]
    assert run_refresh("monday") == ["land", "ingest", "build", "report"]

    errors_by_stage["build"] = [OSError()] * 6
    for _ in range(2):
        with pytest.raises(OSError):
            run_refresh("tuesday")
    assert calls == ["build"] * 3
    assert run_refresh("tuesday") == ["land", "ingest", "build", "report"]

    with exclusive_run(Folder(spark, tmp_path / "refresh")), pytest.raises(
        ConcurrentRun
    ):
        run_refresh("wednesday")
    assert calls == []


def test_refresh_succeeds_with_corrected_input_after_failed_check(spark, tmp_path):
    lines = [
        *make_raw_lines(record("a")),
        *make_raw_lines(record("misfiled"), site="mill"),
    ]
    columns = ("site", "sessions", "fetched_sessions", "reported")
    failing_dir = write_tables(tmp_path / "failing", raw_lines=lines)
    daily_df = queries.daily_refresh(spark, failing_dir, str(tmp_path / "data"))
    assert collect_sorted_rows(daily_df, *columns) == [
        ("harbour", 1, 0, False),
        ("mill", 1, 0, False),
    ]
    corrected_dir = write_tables(
        tmp_path / "corrected",
        raw_lines=lines,
        downloads=[make_download(1, site="mill")],
        download_pages=[page(1, 1, [record("misfiled", stationID="M-1")])],
    )
    daily_df = queries.daily_refresh(spark, corrected_dir, str(tmp_path / "data"))
    assert collect_sorted_rows(daily_df, *columns) == [
        ("harbour", 1, 0, True),
        ("mill", 1, 1, True),
    ]


def test_failed_mart_checks_return_headline_without_overwriting_report(spark, tmp_path):
    output_dir = str(tmp_path / "data")
    for sites in (["harbour"], ["harbour", "mill"]):
        rows = [session(site, site=site) for site in sites]
        tables_dir = write_tables(tmp_path / sites[-1], stored_sessions=rows)
        assert queries.headline_report(
            spark, tables_dir, output_dir
        ).first().sessions == len(sites)
        assert (
            Warehouse(spark, output_dir).reports.read("headline").first().sessions == 1
        )


def test_uncommitted_publish_is_ignored_and_listed_as_unused(spark, command, tmp_path):
    target = Warehouse(spark, tmp_path).published
    uncommitted_version = target.replacement()
    uncommitted_version.write(FACTS.name, spark.range(5))
    sessions_df = create_df(spark, SESSIONS, [session("a")])
    assert (
        publish.publish(sessions_df, Marts.of(sessions_df), target)
        .read(FACTS.name)
        .count()
        == 1
    )
    assert command("unused") == (0, f"{uncommitted_version.path}\n")


def test_lease_is_renewed_while_held_and_expires_when_stale(spark, tmp_path):
    lock_dir = Folder(spark, tmp_path)
    stale_lock = tmp_path / "0000000001.lock"
    stale_lock.write_text("")
    os.utime(stale_lock, (0, 0))
    with exclusive_run(lock_dir, expiry_seconds=2):
        time.sleep(2.5)
        with pytest.raises(ConcurrentRun), exclusive_run(lock_dir, expiry_seconds=2):
            pass
    assert list(tmp_path.glob("*.lock")) == [stale_lock]


def test_incremental_batches_match_full_rebuild(spark, awkward_tables, tmp_path):
    tables = IncrementalTables(VersionedTableSet(spark, tmp_path))
    tables.start(SESSIONS.read(spark, awkward_tables))
    lines_df = RAW_LINES.read(spark, awkward_tables)
    tables.apply(lines_df.filter("site < 'a'"))
    merged_version = tables.apply(lines_df.filter("site >= 'a'")).version
    replay_result = tables.apply(lines_df)

    assert [df.count() for df in replay_result.touched.values()] == [0, 0]
    for version in (merged_version, replay_result.version):
        sessions_df = version.read("sessions")
        assert_same_rows(
            sessions_df,
            run_reference_query(awkward_tables, "merge_new_sessions").drop_columns(
                "outcome"
            ),
        )
        assert version.read("quarantine").count() == len(
            run_reference_query(awkward_tables, "rejected_lines")
        )
        for model in (DAILY, LOAD):
            assert_same_rows(
                version.read(model.name), Marts.of(sessions_df).stored(model)
            )


def test_batch_is_not_committed_when_energy_reconciliation_fails(spark, tmp_path):
    target = VersionedTableSet(spark, tmp_path)
    tables = IncrementalTables(target)
    tables.start(create_df(spark, SESSIONS, [session("old")]), [LOAD])
    corrupted = target.revision()
    corrupted.write(
        LOAD.name,
        corrupted.read(LOAD.name).limit(7),
        corrupted.tables[LOAD.name].layout,
    )
    corrupted.commit()
    with pytest.raises(JobFailed, match="energy"):
        tables.audit()
    same_day_record = as_record(session("new", "2024-02-05 18:00"))
    with pytest.raises(JobFailed, match="energy"):
        tables.apply(create_df(spark, RAW_LINES, make_raw_lines(same_day_record)))
    assert collect_sorted_rows(target.read("sessions"), "session_id") == ["old"]


def test_late_and_current_sessions_rewrite_only_affected_partitions(spark, tmp_path):
    existing_rows = [
        session(str(month), f"2024-0{month}-05 08:00") for month in range(1, 9)
    ]
    new_rows = [
        session("late", "2024-01-05 09:00"),
        session("current", "2024-08-05 21:00", charging=4),
    ]
    tables = IncrementalTables(VersionedTableSet(spark, tmp_path))
    initial_version = tables.start(create_df(spark, SESSIONS, existing_rows))
    april_partitions = {(date(2024, 4, 5) - date(1970, 1, 1)).days}
    # Temporarily corrupt the mart files of a day in between to verify the batch never reads them.
    paths = [
        initial_version.read(model.name, april_partitions).inputFiles()[0]
        for model in (DAILY, LOAD)
    ]
    original_contents = {
        path: path.read_bytes()
        for path in (Path(p.removeprefix("file:")) for p in paths)
    }
    for path in original_contents:
        path.write_bytes(b"unreadable")
    version = tables.apply(
        create_df(spark, RAW_LINES, make_raw_lines(*map(as_record, new_rows)))
    ).version
    for path, content in original_contents.items():
        path.write_bytes(content)

    assert list_written_partitions(version, "sessions") == ["2024-01-05", "2024-08-05"]
    assert list_written_partitions(version, DAILY.name) == ["2024-01-05", "2024-08-05"]
    assert list_written_partitions(version, LOAD.name) == [
        "2024-01-05",
        "2024-08-05",
        "2024-08-06",
    ]
    rebuilt_marts = Marts.of(create_df(spark, SESSIONS, existing_rows + new_rows))
    for model in (DAILY, LOAD):
        assert_same_rows(version.read(model.name), rebuilt_marts.stored(model))
    tables.audit()


def test_history_page_scans_sessions_twice(spark, small_tables):
    with recorded_plans(spark) as plans:
        assert queries.fetch_history_page(spark, small_tables).count() == 50
    assert sum("stored_sessions" in plan for plan in plans) == 2


def test_merge_command_does_not_insert_duplicates(command, tmp_path):
    write_raw(tmp_path, "harbour", record("old"))
    write_raw(tmp_path / "batch", "harbour", record("old"), record("new"))
    command("ingest")
    outputs = [
        json.loads(command("merge", tmp_path / "batch" / "raw")[1]) for _ in range(2)
    ]
    assert outputs == [
        {"inserted": 1, "seen_again": 1},
        {"inserted": 0, "seen_again": 2},
    ]


def test_restate_command_deletes_and_inserts_idempotently(spark, command, tmp_path):
    write_raw(tmp_path, "harbour", record("old"))
    write_raw(tmp_path / "batch", "harbour", record("new"))
    for run_index, expected in enumerate(
        [[("new", "inserted"), ("old", "deleted")], []]
    ):
        output_dir = tmp_path / f"changes-{run_index}"
        assert (
            command("restate", tmp_path / "batch" / "raw", "--output", output_dir)[0]
            == 0
        )
        assert (
            collect_sorted_rows(
                spark.read.parquet(str(output_dir)), "session_id", "outcome"
            )
            == expected
        )


def test_offset_and_cursor_pagination_return_same_history_rows(
    spark, small_tables, command, tmp_path
):
    marts = Warehouse(spark, tmp_path).marts.replacement()
    marts.write(FACTS.name, Marts.from_tables(spark, small_tables).facts)
    marts.commit()
    metadata = json.loads(command("replicate", "--sites", "3", "--years", "2")[1])
    history_df = VersionedTableSet(spark, tmp_path / "history").read("history")
    local_date_expr = "string(date({}(connected_at_local)))".format
    actual_stats = history_df.selectExpr(
        "count(*)", local_date_expr("min"), local_date_expr("max")
    ).first()
    assert (metadata["rows"], metadata["first_date"], metadata["last_date"]) == tuple(
        actual_stats
    )

    session_log = history.SiteLog.recent_year(
        history_df, "site_003", date.fromisoformat(metadata["last_date"])
    )
    for page_no, expected_size in ((1, 50), (20, 50), (9999, 0)):
        baseline_rows = session_log.by_offset(page_no, bounded=False).collect()
        assert len(baseline_rows) == expected_size
        assert session_log.by_offset(page_no).collect() == baseline_rows
        assert (
            session_log.by_cursor(session_log.cursor_before(page_no)).collect()
            == baseline_rows
        )
    assert command("page", "site_003", 20)[0] == 0


def test_named_queries_can_be_listed_and_written(
    spark, small_tables, command, tmp_path
):
    assert "site_directory: Every site" in command("queries")[1]
    assert (
        command(
            "query", "site_directory", small_tables, "--output", tmp_path / "sites"
        )[0]
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "sites")),
        run_reference_query(small_tables, "site_directory"),
    )
