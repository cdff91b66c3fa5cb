"""Test scalar SQL expressions against Python's standard library."""

import base64
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tests.support import to_source_time, spark_settings, utc
from voltledger.functions import clock, numbers
from voltledger.functions.columns import text_literal

INSTANTS = strategies.datetimes(datetime(1950, 1, 1), datetime(2100, 1, 1)).map(
    lambda value: value.replace(microsecond=0, tzinfo=UTC)
)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression: str, **columns) -> list:
    df = spark.createDataFrame(pa.table(columns))
    return df.selectExpr(f"{expression} AS result").toArrow()["result"].to_pylist()


@few_examples
@given(strategies.lists(INSTANTS, min_size=20, max_size=50))
def test_source_timestamps_round_trip(spark, timestamps):
    texts = [to_source_time(timestamp) for timestamp in timestamps]
    assert evaluate(spark, clock.format_source_time("at"), at=timestamps) == texts
    assert evaluate(spark, clock.parse_source_time("text"), text=texts) == timestamps


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_source_timestamps_parse_to_null(spark, ansi):
    texts = [
        "Wed, 31 Apr 2024 08:05:09 GMT",
        "Tue, 02 Apr 2024 24:00:00 GMT",
        "Tue, 02 Apr 2024 08:05:09 GMT+1",
        "Tue, 02 Apr 2024 08:05:09 GMT\n",
        "Tux, 02 Apr 2024 08:05:09 GMT",
        "2024-04-02T08:05:09Z",
        "",
    ]
    with spark_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert set(evaluate(spark, clock.parse_source_time("text"), text=texts)) == {
            None
        }


@pytest.mark.parametrize(
    "zone", ["Europe/Berlin", "Asia/Kolkata", "America/St_Johns", "UTC"]
)
def test_local_time_conversion_handles_both_dst_transitions(spark, zone):
    transition_days = ["2023-10-29", "2023-11-05", "2024-03-10", "2024-03-31"]
    timestamps = [
        utc(day) + timedelta(minutes=30 * step)
        for day in transition_days
        for step in range(16)
    ]
    assert evaluate(spark, clock.wall_clock("at", f"'{zone}'"), at=timestamps) == [
        timestamp.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        for timestamp in timestamps
    ]


def test_weekend_day_count_matches_brute_force(spark):
    ranges = [
        (date(1969, 12, 20) + timedelta(offset), length)
        for offset in range(21)
        for length in range(16)
    ]
    actual = evaluate(
        spark,
        clock.weekend_days_in_range("since", "until"),
        since=[start for start, _ in ranges],
        until=[start + timedelta(length) for start, length in ranges],
    )
    assert actual == [
        sum((start + timedelta(day)).weekday() >= 5 for day in range(length + 1))
        for start, length in ranges
    ]


def test_round_half_up_rounds_ties_away_from_zero(spark):
    values = [1.005, 0.285, 0.125, -0.125, 0.12499999, float("inf"), None]
    expected = [1.01, 0.29, 0.13, -0.13, 0.12, float("inf"), None]
    assert evaluate(spark, numbers.round_half_up("value", 2), value=values) == expected


def test_parse_number_accepts_only_numeric_strings(spark):
    cases = {" 9.5 ": 9.5, "-1e2": -100, ".5": 0.5, "inf": float("inf")}
    cases |= dict.fromkeys(["12d", "0x1p3", "7,5", "9 kWh", "", "true"])
    actual = evaluate(spark, numbers.parse_number("text"), text=list(cases))
    assert actual == list(cases.values())


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${spark.app.name}", "' OR ''='", "é\n😀"]
)
def test_text_literal_preserves_special_characters(spark, text):
    assert spark.sql(f"SELECT {text_literal(text)}").first()[0] == text
