"""Tests for parsing, validation rules and deduplication. The malformed lines are synthetic."""

import json

import pytest

from tests.support import (
    ABSENT,
    assert_same_rows,
    run_reference_query,
    create_df,
    page,
    make_raw_lines,
    record,
    collect_sorted_rows,
    utc,
)
from voltledger.ingest.pages import parse_pages
from voltledger.ingest.preflight import zone_audit
from voltledger.ingest.records import flatten_sessions
from voltledger.ingest.validation import (
    classify_lines,
    deduplicate_sessions,
    rejected_lines,
)
from voltledger.plans import queries
from voltledger.settings import Limits
from voltledger.sources.tables import DOWNLOAD_PAGES, RAW_LINES
from voltledger.sources.versions import VersionedTableSet

EARLY = "Tue, 02 Apr 2024 08:01:00 GMT"
LATE = "Tue, 02 Apr 2024 09:00:00 GMT"


def verdicts(spark, lines, column="reason", limits=Limits()) -> list:
    classified_df = classify_lines(
        create_df(spark, RAW_LINES, make_raw_lines(*lines)), limits
    )
    return [value for _, value in collect_sorted_rows(classified_df, "line_no", column)]


def test_flattens_record_into_row(spark):
    user_input = {
        "kWhRequested": "18.5",
        "milesRequested": 60,
        "WhPerMile": 310,
        "minutesAvailable": 240,
        "requestedDeparture": LATE,
        "paymentRequired": True,
    }
    line = record(
        17,
        siteID="0001",
        spaceID=" Étage ",
        userID=42,
        userInputs=[user_input],
        unknown={},
    )
    (row,) = (
        flatten_sessions(create_df(spark, RAW_LINES, make_raw_lines("", line)))
        .toArrow()
        .to_pylist()
    )
    assert row == {
        "file_name": "a.jsonl",
        "line_no": 2,
        "session_id": "17",
        "site": "harbour",
        "site_id": "0001",
        "cluster_id": None,
        "station_id": "H-1",
        "space_id": " Étage ",
        "user_id": "42",
        "timezone": "Europe/Berlin",
        "connection_time": utc("2024-04-02 08:00"),
        "disconnect_time": utc("2024-04-02 12:00"),
        "done_charging_time": utc("2024-04-02 10:00"),
        "kwh_delivered": 12.0,
        "kwh_requested": 18.5,
        "miles_requested": 60.0,
        "wh_per_mile": 310.0,
        "minutes_available": 240.0,
        "requested_departure": utc("2024-04-02 09:00"),
        "payment_required": True,
        "user_input_count": 1,
    }


def test_keeps_latest_user_input(spark):
    def make_record_with_inputs(*timestamps):
        return record(
            userInputs=[
                {"modifiedAt": ts, "kWhRequested": i} for i, ts in enumerate(timestamps)
            ]
        )

    lines = [
        make_record_with_inputs(EARLY, LATE),
        make_record_with_inputs(LATE, EARLY),
        make_record_with_inputs(LATE, LATE),
        make_record_with_inputs(None, EARLY, ""),
        make_record_with_inputs(),
    ]
    assert verdicts(spark, lines, "kwh_requested") == [1, 0, 0, 1, None]
    assert verdicts(spark, lines, "payment_required") == [False] * 4 + [None]


def test_validation_rules_at_boundary_values(spark):
    cases = [
        (None, {"kWhDelivered": 0}),
        (None, {"kWhDelivered": 120}),
        (None, {"disconnectTime": "Fri, 05 Apr 2024 08:00:00 GMT"}),
        (None, {"doneChargingTime": "Tue, 02 Apr 2024 12:00:00 GMT"}),
        ("negative_energy", {"kWhDelivered": -0.001}),
        ("implausible_average_power", {"kWhDelivered": 120.001}),
        ("implausible_average_power", {"kWhDelivered": "NaN"}),
        ("implausible_average_power", {"kWhDelivered": float("nan")}),
        (
            "session_longer_than_72h",
            {"disconnectTime": "Fri, 05 Apr 2024 08:00:01 GMT"},
        ),
        (
            "done_charging_outside_session",
            {"doneChargingTime": "Tue, 02 Apr 2024 12:00:01 GMT"},
        ),
        (
            "disconnect_before_connect;negative_energy;done_charging_outside_session",
            {"disconnectTime": "Tue, 02 Apr 2024 08:00:00 GMT", "kWhDelivered": -1},
        ),
    ]
    assert verdicts(spark, [record(**overrides) for _, overrides in cases]) == [
        reason for reason, _ in cases
    ]


def test_validation_limits_are_configurable(spark):
    assert verdicts(spark, [record()], limits=Limits(max_power_kw=2.9)) == [
        "implausible_average_power"
    ]


def test_unparseable_lines_include_error_detail(spark):
    valid_json = json.dumps(record())
    malformed_lines = [
        valid_json[:-1],
        valid_json + " x",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        "null",
    ]
    cases = [
        (line, "not one JSON object")
        for line in [*malformed_lines, valid_json.replace('"', "'")]
    ]
    cases += [
        (record("", timezone=ABSENT, userInputs=3), "missing sessionID, timezone"),
        (record(userInputs={}), "userInputs is not a list of objects"),
        (record(userInputs="[]"), "userInputs is not a list of objects"),
        (
            record(userInputs=[{}, None]),
            "userInputs has a null entry or an unreadable modifiedAt",
        ),
        (record(doneChargingTime="pending"), "unreadable doneChargingTime: pending"),
        (record(userInputs=[{"WhPerMile": ""}]), "unreadable WhPerMile: "),
        (f" \t{valid_json} ", None),
    ]
    assert verdicts(spark, [line for line, _ in cases], "detail") == [
        detail for _, detail in cases
    ]


def test_deduplication_keeps_first_valid_record_across_sites_and_files(spark):
    lines = [
        *make_raw_lines(record(kWhDelivered=-1), site="a"),
        *make_raw_lines(record(kWhDelivered=1), site="a", name="a.jsonl.part"),
        *make_raw_lines(
            *[""] * 8,
            record(kWhDelivered=2),
            record(kWhDelivered=3),
            site="a",
            name="b.jsonl",
        ),
        *make_raw_lines(record(kWhDelivered=4), record("S1"), site="a-b"),
    ]
    classified_df = classify_lines(create_df(spark, RAW_LINES, lines[::-1]))
    deduplicated_rows = collect_sorted_rows(
        deduplicate_sessions(classified_df), "session_id", "kwh_delivered"
    )
    assert deduplicated_rows == [("S1", 12), ("s1", 2)]
    assert collect_sorted_rows(rejected_lines(classified_df), "source") == ["a.jsonl:1"]


def test_zone_audit_reports_source_line_of_unknown_timezone(spark):
    lines_df = create_df(
        spark,
        RAW_LINES,
        make_raw_lines(record("a"), record("b", timezone="Mars/Olympus")),
    )
    assert collect_sorted_rows(
        zone_audit(lines_df), "timezone", "is_known", "is_site_zone", "first_source"
    ) == [
        ("Europe/Berlin", True, True, "a.jsonl:1"),
        ("Mars/Olympus", False, False, "a.jsonl:2"),
    ]


def test_downstream_filter_does_not_duplicate_json_parsing(spark, small_tables, capsys):
    deduplicate_sessions(classify_lines(RAW_LINES.read(spark, small_tables))).filter(
        "kwh_delivered > 1"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("StructField(userInputs,ArrayType(StructType") == 1
    # A line is parsed a second time only if it has a user input with no values.
    assert plan.count("StructField(userInputs") == 2
    assert plan.count("THEN from_json(StructField(userInputs,ArrayType(StringType") == 1
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_quarantine_matches_reference_sql_and_is_written(
    spark, request, tmp_path, tables
):
    tables_dir = request.getfixturevalue(tables)
    rejected_df = queries.ingest_quarantine(spark, tables_dir, str(tmp_path))
    assert_same_rows(
        rejected_df.drop("detail"), run_reference_query(tables_dir, "rejected_lines")
    )
    written_reasons = collect_sorted_rows(
        VersionedTableSet(spark, tmp_path / "quarantine").read("quarantine"), "reason"
    )
    assert written_reasons == sorted(
        f"unparseable: {detail}" if reason == "unparseable" else reason
        for reason, detail in collect_sorted_rows(rejected_df, "reason", "detail")
    )


def test_rejects_trailing_content_after_record_or_page(spark):
    # Synthetic corruption that closes an array or object the line never opened.
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        "]}",
        ",null",
        ",{}",
        "}",
        '],"content":[{}',
    ]
    valid_json = json.dumps(record())
    lines = [valid_json, *(valid_json + suffix for suffix in suffixes)]
    assert verdicts(spark, lines, "detail") == [
        None,
        *["not one JSON object"] * len(suffixes),
    ]
    bodies = ['{"_items": []}' + suffix for suffix in ["", *suffixes]]
    pages = [page(download_id, 1, body=body) for download_id, body in enumerate(bodies)]
    assert collect_sorted_rows(
        parse_pages(create_df(spark, DOWNLOAD_PAGES, pages)), "download_id"
    ) == [0]


@pytest.mark.parametrize("others", [[], ['"text"', "1e400"]], ids=["objects", "mixed"])
def test_page_entries_preserve_numbers_not_representable_as_double(spark, others):
    numbers = [
        "1e400",
        "-2.5E-400",
        "0.12345678901234567890123",
        "9" * 45,
        str(2**53 + 1),
        "1.5",
    ]
    entries = [f'{{"a":{number},"b":[{number},{number}]}}' for number in numbers]
    entries.append(r'{"a":"a: 1e400, \" 1e400 \\","b":1e400,"c":true,"d":"[1e5"}')
    entries += ['{"a":"' + "x\\n" * 50_000 + '","b":1e400}', *others]
    pages = [page(1, 1, body='{"_items": [' + ",\n ".join(entries) + "]}")]
    assert (
        parse_pages(create_df(spark, DOWNLOAD_PAGES, pages)).first().entries == entries
    )


def test_empty_latest_user_input_is_treated_as_no_request(spark):
    user_inputs = [
        [{}],
        [{}, {"kWhRequested": 5}],
        [{"userID": 7}],
        [{"paymentRequired": None}],
    ]
    lines = [record(userInputs=entries) for entries in user_inputs]
    lines.append(json.dumps(lines[0]).replace("{}", "{ }"))
    assert verdicts(spark, lines, "payment_required") == [
        None,
        None,
        False,
        False,
        None,
    ]
    assert verdicts(spark, lines, "user_input_count") == [1, 2, 1, 1, 1]
