"""Small edge-case input tables with ties, skewed keys, DST transitions and malformed records.

All data is synthetic, and much of it is deliberately corrupted.
"""

import base64
import json
import random
from datetime import timedelta

from tests.support import (
    ABSENT,
    as_record,
    make_download,
    page,
    make_raw_lines,
    record,
    session,
    utc,
)

ZONES = {
    "hub": ["Europe/Berlin"],
    "Hub": ["America/Los_Angeles"],
    " two zones ": ["Pacific/Kiritimati", "Pacific/Honolulu"],
    "007": ["Asia/Kathmandu"],
    "é=%/'x": ["America/Havana"],
    "": ["Australia/Lord_Howe"],
}


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    stored_sessions = [_random_session(rng, index) for index in range(900)]
    stored_sessions.append(session("no load", site="idle", station_id="I-1", kwh=0.0))
    lines = _random_raw_lines(rng, stored_sessions)
    return {
        "stored_sessions": stored_sessions,
        "raw_lines": lines,
        "raw_files": _random_raw_files(rng, lines),
        **_make_download_tables(),
        "api_requests": _random_requests(rng, stored_sessions),
    }


def _random_session(rng: random.Random, index: int) -> dict:
    """Generate a session on a coarse time grid. One site, station and user each get about 1/3."""
    site = rng.choice([*ZONES, "hub", "hub", "hub", "hub"])
    base_date = rng.choice(
        ["2023-10-27", "2023-11-03", "2024-02-27", "2024-03-08", "2024-03-29"]
    )
    connection_time = utc(base_date) + timedelta(
        minutes=30 * rng.randrange(200) + rng.choice([0, 0, 7])
    )
    hours = rng.choices([1 / 3600, 0.25, 0.5, 2, 4, 8, 72], [1, 8, 8, 6, 4, 2, 0.3])[0]
    kwh = rng.choice([0, 9.5, 19, 7.25, 3.333, 30 * hours])
    disconnect_time = connection_time + timedelta(hours=hours)
    return session(
        rng.choice(["s", "S|", "é", "😀", "～", "x" * 70]) + str(index),
        connection_time,
        hours,
        charging=rng.choice([None, 0, hours, hours / 2, max(hours - 2, 0), hours / 8]),
        kwh=min(kwh, 30 * hours),
        site=site,
        timezone=rng.choice(ZONES[site]),
        station_id=rng.choice(
            [f"{site}-1", f"{site}-1", f"{site}-1", f"{site}|2", "roamer"]
        ),
        cluster_id=rng.choice([None, "", "c1"]),
        space_id=rng.choice([None, "A", "A", "A", "A", "a "]),
        user_id=rng.choice(
            [None, "fleet", "fleet", "", f"0{len(site)}", str(index % 40)]
        ),
        kwh_requested=rng.choice([None, None, 0.0, -1.0, 10.0, 20.0]),
        minutes_available=rng.choice([None, 0.0, 120.0, 1e12]),
        requested_departure=rng.choice(
            [
                None,
                disconnect_time
                + timedelta(minutes=rng.choice([-30, 0, 30, 31, -500_000])),
            ]
        ),
    )


def _random_raw_lines(rng: random.Random, stored_sessions: list[dict]) -> list[dict]:
    early_ts = "Tue, 02 Apr 2024 08:01:00 GMT"
    late_ts = "Tue, 02 Apr 2024 09:00:00 GMT"
    edge_cases = [
        {"kWhDelivered": value}
        for value in (-1, "NaN", "7.5", "7,5", 100, 120, 121, 0, "", ABSENT)
    ] + [
        {"disconnectTime": "Tue, 02 Apr 2024 08:00:00 GMT"},
        {"disconnectTime": "Fri, 05 Apr 2024 08:00:00 GMT"},
        {"disconnectTime": "Sat, 06 Apr 2024 08:00:00 GMT"},
        {"disconnectTime": "Wed, 31 Apr 2024 08:00:00 GMT"},
        {"doneChargingTime": "Tue, 02 Apr 2024 07:59:59 GMT"},
        {"doneChargingTime": ""},
        {"stationID": ABSENT, "stationId": "H-1", "timezone": None},
        {"userID": 12, "stationID": 7},
        {"userInputs": "soon"},
        {"userInputs": [None]},
        {"userInputs": [{"modifiedAt": "later"}, {"modifiedAt": late_ts}]},
        {
            "userInputs": [
                {"kWhRequested": "full", "modifiedAt": early_ts},
                {"modifiedAt": late_ts},
                {},
            ]
        },
        {
            "userInputs": [
                {"kWhRequested": n, "modifiedAt": late_ts, "paymentRequired": True}
                for n in "98"
            ]
        },
    ]
    malformed_lines = [
        "",
        " \t",
        "null",
        "[]",
        "17",
        '{"sessionID": "cut',
        json.dumps(record()) * 2,
    ]
    lines = []
    for site in ZONES:
        for file_name in (
            "2024-04-01_2024-04-03.jsonl",
            "B.jsonl",
            "2024-04-03_2024-04-09.jsonl.part",
        ):
            new_sessions = [
                _random_session(rng, rng.randrange(1000, 1060)) for _ in range(12)
            ]
            records = [
                as_record(row) for row in [*new_sessions, rng.choice(stored_sessions)]
            ]
            records += [
                record(rng.randrange(40), **overrides)
                for overrides in rng.sample(edge_cases, 9)
            ]
            records += [
                record("copied", kWhDelivered=rng.choice([1, 2, -1])) for _ in range(11)
            ]
            records += rng.sample(malformed_lines, 2)
            rng.shuffle(records)
            lines += make_raw_lines(*records, site=site, name=file_name)
    return lines


def _random_raw_files(rng: random.Random, lines: list[dict]) -> list[dict]:
    listed_files = sorted({(line["site"], line["file_name"]) for line in lines})[1:]
    empty_files = [
        ("hub", "2024-04-02_2024-04-05_again.jsonl"),
        ("hub", "2024-04-07_2024-04-08.jsonl"),
        ("hub", "2024-02-30_2024-03-02.jsonl"),
        ("Hub", "2024-04-05_2024-04-05.jsonl"),
        ("Hub", "2024-03-20_2024-03-22.jsonl.bak"),
        ("007", "2024-04-03_2024-04-12.jsonl"),
        ("only unfinished", "2024-04-10_2024-04-11.jsonl.part"),
    ]
    return [
        {
            "site": site,
            "file_name": file_name,
            "landed_at": utc("2024-04-03 23:00") + timedelta(hours=rng.randrange(3)),
        }
        for site, file_name in listed_files + empty_files
    ]


def _make_download_tables() -> dict[str, list[dict]]:
    boundary_records = [
        record("first", connectionTime="Tue, 02 Apr 2024 00:00:00 GMT"),
        record("too late", connectionTime="Thu, 04 Apr 2024 00:00:00 GMT"),
    ]
    invalid_items = [
        None,
        17,
        "text",
        '{"sessionID": "quoted"}',
        [1],
        {"sessionid": "é\n"},
    ]
    return {
        "downloads": [
            make_download(1, "hub", "B.jsonl"),
            make_download(2, "hub", "B.jsonl"),
            make_download(3, "hub", "B.jsonl", started="2024-04-05"),
            make_download(4, "Hub", "B.jsonl"),
            make_download(5, "007", "B.jsonl"),
            make_download(6, "é=%/'x", "_new: 1+1.jsonl"),
            make_download(7, "", "../up.jsonl"),
            make_download(8, "no pages"),
        ],
        "download_pages": [
            page(1, 1, [record("superseded")]),
            page(2, 1, status=503, body="<html>busy</html>"),
            page(2, 1, attempt=2, body='{"_items": [{"sessionID"'),
            page(
                2, 1, [record(5), record("a"), *boundary_records], more=True, attempt=3
            ),
            page(2, 1, [record("retried")], attempt=4),
            page(2, 2, body='{"_items": null, "_links": {"next": {}}}'),
            page(2, 3, [record("a")]),
            page(2, 3, [record("a")]),
            page(2, 4, [record("past the end")]),
            page(3, 1, [record("unfinished")], more=True),
            page(3, 3, [record("after a hole")]),
            page(4, 1, body='{"_links": {"next": null}}'),
            page(5, 1, status=None, body=None),
            page(5, 1, attempt=2, body="[]"),
            page(6, 1, [*invalid_items, record("b", kWhDelivered=12.5)]),
            page(7, 1, [record("c")]),
            page(99, 1, [record("unlisted")]),
        ],
    }


def _random_requests(rng: random.Random, stored_sessions: list[dict]) -> list[dict]:
    def encode_cursor(text: str | bytes) -> str:
        return base64.urlsafe_b64encode(
            text if isinstance(text, bytes) else text.encode()
        ).decode()

    def sample_mostly_valid(valid_values: list, invalid_values: list):
        return rng.choice(invalid_values if rng.random() < 0.08 else valid_values)

    invalid_dates = [
        "",
        "2024-02-30",
        "2024-3-1",
        " 2024-03-01",
        "2024-03-01\n",
        "0000-01-01",
    ]
    invalid_cursors = [
        "?",
        "YQ",
        encode_cursor(b"\xff|"),
        encode_cursor("2024-02-30T00:00:00+00:00|a"),
        encode_cursor("a|b"),
    ]
    requests = []
    for request_id in range(400):
        target_session = rng.choice(stored_sessions)
        timestamp = target_session["connection_time"].isoformat()
        cursors = [
            encode_cursor(f"{timestamp}|{session_id}")
            for session_id in (target_session["session_id"], "~", "")
        ]
        requests.append(
            {
                "request_id": request_id,
                "received_at": utc("2024-04-10"),
                "endpoint": sample_mostly_valid(
                    [
                        "summary",
                        "daily",
                        "load-profile",
                        "stations",
                        "sessions",
                        "sessions",
                    ],
                    ["Daily"],
                ),
                "site": sample_mostly_valid(
                    [target_session["site"]] * 9 + ["idle"], [None, "HUB"]
                ),
                "start_date": sample_mostly_valid(
                    [None, "1900-01-01", "2023-11-05", "2024-03-10"], invalid_dates
                ),
                "end_date": sample_mostly_valid(
                    [None, "2023-11-05", "2024-03-30", "2200-12-31"], invalid_dates
                ),
                "station_id": rng.choice(
                    [None, "", target_session["station_id"], "none such"]
                ),
                "page_limit": sample_mostly_valid(
                    [None, "1", "007", "500"], ["0", "501", "", "+5", "9" * 30]
                ),
                "page_cursor": sample_mostly_valid(
                    [None, "", *cursors], invalid_cursors
                ),
            }
        )
    return requests + requests[:20]
