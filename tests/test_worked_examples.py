"""Tests for queries on a small synthetic charging network, with hand-calculated expected rows.

Site "harbour" is on UTC+1 and site "mill" is on UTC. 5 February 2024 is a Monday. Load in kW:

    harbour   5 Feb  08:00 8 (a)   08:15 12 (a, b)   08:30 4 (b)   12:15 12 (c)
             17 Feb  23:00 4 (d), which is already Sunday in local time
    mill      5 Feb  08:30 20 (e)
              4 Mar  09:30 2 (g)   09:45 2 (g)
"""

import base64
import json
from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    make_download,
    create_df,
    page,
    make_raw_lines,
    record,
    collect_sorted_rows,
    session,
    utc,
    write_tables,
)
from voltledger.analytics import queries as analytics
from voltledger.ingest import queries as ingest
from voltledger.marts import queries as marts
from voltledger.plans import ingestion
from voltledger.plans.restatement import RestatedSessions
from voltledger.serving import queries as serving
from voltledger.sources.tables import RAW_LINES
from voltledger.sources.versions import VersionedTableSet

FEB, MAR = date(2024, 2, 1), date(2024, 3, 1)
FEB_5 = date(2024, 2, 5)
FEB_18 = date(2024, 2, 18)
MAR_4 = date(2024, 3, 4)
LATE_SATURDAY = utc("2024-02-17 23:00")
IN_MARCH = utc("2024-03-04 09:30")
HARBOUR_HOURS, MILL_HOURS = 14 * 24, 29 * 24


def at(time: str) -> datetime:
    return utc(f"2024-02-05 {time}")


def make_cursor(text: str) -> str:
    return base64.urlsafe_b64encode(text.encode()).decode()


def make_user_inputs(kwh: float, departure: datetime | None = None) -> dict:
    return {"kwh_requested": kwh, "requested_departure": departure}


def make_api_request(
    request_id: int, endpoint: str, site: str | None = "harbour", **parameters
) -> dict:
    base_fields = {
        "request_id": request_id,
        "received_at": utc("2024-04-01"),
        "endpoint": endpoint,
    }
    return {**base_fields, "site": site, **parameters}


IN_P1, IN_P2 = ({"space_id": space, "cluster_id": "c1"} for space in ("P1", "P2"))
MILL_SITE_FIELDS = {"site": "mill", "station_id": "M-1", "timezone": "UTC"}
SESSIONS = [
    session(
        "a",
        at("08:00"),
        4,
        0.5,
        4.0,
        user_id="07",
        **IN_P1,
        **make_user_inputs(4, at("11:30")),
    ),
    session(
        "b",
        at("08:15"),
        2,
        0.5,
        2.0,
        user_id="7",
        station_id="H-2",
        **make_user_inputs(8, at("11:15")),
    ),
    session(
        "c", at("12:15"), 0.25, None, 3.0, user_id="07", **IN_P2, **make_user_inputs(0)
    ),
    session("d", LATE_SATURDAY, 8, 0.25, 1.0, **IN_P1),
    session("e", at("08:30"), 1, 0.25, 5.0, user_id="07", **MILL_SITE_FIELDS),
    session(
        "f",
        at("09:00"),
        0.5,
        0,
        0.0,
        user_id="9",
        **MILL_SITE_FIELDS,
        **make_user_inputs(6),
    ),
    session("g", IN_MARCH, 0.5, None, 1.0, user_id="9", **MILL_SITE_FIELDS)
    | make_user_inputs(2, utc("2024-03-04 11:00")),
]

CURSOR_AFTER_C = make_cursor("2024-02-05T12:15:00+00:00|c")
REQUESTS = [
    *[make_api_request(1, "summary", page_limit="ignored")] * 2,
    make_api_request(2, "summary", start_date="2024-02-06", end_date="2024-02-17"),
    make_api_request(3, "daily", end_date="2024-02-17"),
    make_api_request(4, "load-profile", start_date="2024-02-01"),
    make_api_request(5, "stations", start_date="ignored"),
    make_api_request(6, "sessions", page_limit="2", page_cursor=""),
    make_api_request(
        7, "sessions", station_id="H-1", page_limit="500", page_cursor=CURSOR_AFTER_C
    ),
    make_api_request(
        8, "daily", "mill", start_date="2024-02-29", end_date="2024-02-29"
    ),
    make_api_request(10, "Summary", "nowhere"),
    make_api_request(11, "daily", "nowhere", start_date="2023-02-29"),
    make_api_request(12, "sessions", "nowhere", page_limit="501"),
    make_api_request(13, "stations", "harbour "),
    make_api_request(14, "summary", None),
    make_api_request(15, "sessions", start_date="2024-02-19", page_cursor="?"),
    make_api_request(
        16, "sessions", page_cursor=make_cursor("2024-02-30T00:00:00+00:00|c")
    ),
]

EDITS = [
    {"kWhRequested": 3, "modifiedAt": "Tue, 02 Apr 2024 07:59:00 GMT"},
    {"kWhRequested": "2", "modifiedAt": "Tue, 02 Apr 2024 07:59:00 GMT"},
    {"kWhRequested": "lots", "minutesAvailable": 90},
]
LINES = [
    *make_raw_lines(
        record("s1"),
        " ",
        record("s1", kWhDelivered=13),
        record("s2", kWhDelivered=-1),
        "{cut off",
        record("s3", kWhDelivered=100),
        record("s3", kWhDelivered=88),
        record("s4", disconnectTime="Sat, 06 Apr 2024 08:00:00 GMT"),
        record("s5", kWhDelivered=120),
        record("s6", userInputs=EDITS),
    ),
    *make_raw_lines(record("s2"), record("s1"), site="mill", name="b.jsonl"),
    *make_raw_lines(record("s9"), site="mill", name="c.jsonl.part"),
]
FILES = [
    {"site": site, "file_name": name, "landed_at": utc("2024-04-09")}
    for site, name in [
        ("harbour", "a.jsonl"),
        ("harbour", "2024-04-01_2024-04-03.jsonl"),
        ("harbour", "2024-04-02_2024-04-05.jsonl.part"),
        ("harbour", "2024-04-05_2024-04-06.jsonl"),
        ("mill", "b.jsonl"),
        ("mill", "2024-04-04_2024-04-08.jsonl"),
    ]
]
REFETCHED = [
    record("s3", kWhDelivered=100),
    record("s5", kWhDelivered=20),
    record("s8", connectionTime="Thu, 04 Apr 2024 00:00:00 GMT"),
    record("s7", connectionTime="Tue, 02 Apr 2024 00:00:00 GMT"),
]
PAGES = [
    page(1, 1, status=503),
    page(1, 1, REFETCHED[:2], more=True, attempt=2),
    *[page(1, 2, REFETCHED[2:])] * 2,
]


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("network"),
        stored_sessions=SESSIONS,
        api_requests=REQUESTS,
        raw_lines=LINES,
        raw_files=FILES,
        downloads=[make_download(1)],
        download_pages=PAGES,
    )


def assert_rows(result_df, columns: str, expected: list[tuple]) -> None:
    def round_floats(rows) -> list[tuple]:
        return [
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    assert round_floats(
        collect_sorted_rows(result_df, *columns.split())
    ) == round_floats(expected)


def test_duration_curve_counts_empty_intervals_and_rounds_ranks_up(spark, tmp_path):
    rows = [*SESSIONS[:2], session("z", at("09:00"), 1, 0.25, 0.5)]
    assert_rows(
        analytics.load_duration_curve(
            spark, write_tables(tmp_path, stored_sessions=rows)
        ),
        "time_percent intervals power_kw energy_above_kwh peak_kw",
        [
            (50, 5, 4, 3, 12),
            (75, 5, 8, 1, 12),
            *[(p, 5, 12, 0, 12) for p in (90, 95, 99)],
        ],
    )


def test_pagination_breaks_ties_by_id_and_omits_cursor_on_full_last_page(
    spark, tmp_path
):
    rows = [session(f"{number:03d}") for number in range(100)]
    pages_df = serving.session_log_pages(
        spark, write_tables(tmp_path, stored_sessions=rows)
    )
    assert_rows(
        pages_df.filter("place IN (1, 50) OR next_cursor IS NOT NULL"),
        "page_no place session_id next_cursor",
        [
            (1, 1, "099", None),
            (1, 50, "050", make_cursor("2024-02-05T08:00:00+00:00|050")),
            (2, 1, "049", None),
            (2, 50, "000", None),
        ],
    )


def test_restatement_matches_fresh_ingest_and_is_idempotent(spark, tmp_path):
    def make_raw_input(rows) -> ingestion.RawInput:
        lines_df = create_df(spark, RAW_LINES, rows)
        return ingestion.RawInput(
            lines_df.select("site", "file_name").distinct(), lines_df
        )

    tables = RestatedSessions(VersionedTableSet(spark, tmp_path / "kept"))
    refetched_lines = make_raw_lines(*REFETCHED)
    tables.start(make_raw_input(LINES).lines)
    assert [
        tables.apply(make_raw_input(refetched_lines)).count() for _ in range(2)
    ] == [4, 0]
    current_input = make_raw_input(
        [*refetched_lines, *(line for line in LINES if line["site"] == "mill")]
    )
    fresh_version = ingestion.ingest(
        current_input, VersionedTableSet(spark, tmp_path / "fresh")
    )
    for name in ("sessions", "quarantine"):
        expected_df = fresh_version.read(name)
        assert_same_rows(
            tables.target.read(name).select(*expected_df.columns), expected_df
        )


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_failed_check_rows_match_failure_counts(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    check_key = ("model", "check_name", "column_name")
    row_counts_df = (
        marts.failed_check_rows(spark, tables_dir).groupBy(*check_key).count()
    )
    failed_checks_df = marts.unvalidated_checks(spark, tables_dir).filter(
        "failures > 0"
    )
    assert collect_sorted_rows(
        row_counts_df, *check_key, "count"
    ) == collect_sorted_rows(failed_checks_df, *check_key, "failures")
