"""Test the marts against hand-checked cases and verify that quality checks detect bad data."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.support import (
    assert_same_rows,
    run_reference_query,
    create_df,
    collect_sorted_rows,
    run_sql,
    session,
    utc,
)
from voltledger.marts import queries
from voltledger.marts.catalog import DAILY, Marts
from voltledger.marts.facts import session_facts
from voltledger.marts.load import reconcile_energy, site_load
from voltledger.settings import Thresholds
from voltledger.sources.tables import SESSIONS


def create_facts_df(spark, *rows, thresholds=Thresholds()):
    return session_facts(create_df(spark, SESSIONS, rows), thresholds)


def test_outcome_flags_at_threshold_boundaries(spark):
    rows = [
        session("a", hours=4.1, charging=2.1, kwh=19.0, kwh_requested=20.0),
        session("b", hours=4 + 1 / 3600, kwh=18.999, kwh_requested=20.0),
        session("c", charging=None, kwh_requested=0.0),
        session("d", charging=0),
    ]
    columns = ("session_id", "has_request", "request_met", "overstayed")
    assert collect_sorted_rows(create_facts_df(spark, *rows), *columns) == [
        ("a", True, True, False),
        ("b", True, False, True),
        ("c", True, None, False),
        ("d", False, None, True),
    ]
    assert (
        Marts(create_facts_df(spark, *rows)).stored(DAILY).first().share_requests_met
        == 0.3333
    )
    lenient_df = create_facts_df(
        spark, rows[1], thresholds=Thresholds(request_met=0.9, overstay_hours=3)
    )
    assert collect_sorted_rows(lenient_df, *columns) == [("b", True, True, False)]


def test_unknown_timezone_raises_error_with_zone_name(spark):
    with pytest.raises(PySparkException, match="Mars/Olympus"):
        create_facts_df(spark, session("a", timezone="Mars/Olympus")).collect()


def test_energy_is_prorated_across_intervals_with_exclusive_end(spark):
    facts_df = create_facts_df(
        spark, session("a", "2024-02-05 08:10", charging=35 / 60, kwh=7.0)
    )
    assert collect_sorted_rows(
        site_load(facts_df), "interval_start_utc", "energy_kwh", "power_kw"
    ) == [
        (utc("2024-02-05 08:00"), 1, 4),
        (utc("2024-02-05 08:15"), 3, 12),
        (utc("2024-02-05 08:30"), 3, 12),
    ]
    assert collect_sorted_rows(
        site_load(facts_df, interval_minutes=60), "energy_kwh", "power_kw"
    ) == [(7, 7)]


def test_local_hour_repeats_when_dst_ends(spark):
    load_df = site_load(create_facts_df(spark, session("a", "2023-10-29 00:00")))
    interval_starts = collect_sorted_rows(load_df, "interval_start_local")
    assert interval_starts == [
        datetime(2023, 10, 29, 2, minute) for minute in (0, 0, 15, 15, 30, 30, 45, 45)
    ]


def test_reconciliation_detects_energy_mismatch_and_missing_site(spark):
    facts_df = create_facts_df(
        spark, *[session(site, site=site) for site in ("intact", "leaky", "lost")]
    )
    corrupted_df = site_load(facts_df).filter("site != 'lost'")
    corrupted_df = corrupted_df.withColumn(
        "energy_kwh", expr("energy_kwh * if(site = 'leaky', 0.9D, 1)")
    )
    assert collect_sorted_rows(
        reconcile_energy(facts_df, corrupted_df), "site", "conserved", "intervals"
    ) == [
        ("intact", True, 8),
        ("leaky", False, 8),
        ("lost", False, 0),
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_checks_catch_unvalidated_records(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    unvalidated_sessions = run_sql(
        tables_dir,
        "SELECT * REPLACE (nullif(kwh_delivered, 'NaN'::DOUBLE) AS kwh_delivered) FROM flat",
        flat=run_reference_query(tables_dir, "flatten_sessions"),
    )
    expected = run_reference_query(
        tables_dir, "mart_checks", stored_sessions=unvalidated_sessions
    )
    assert sum(map(bool, expected["failures"].to_pylist())) >= 8
    assert_same_rows(queries.unvalidated_checks(spark, tables_dir), expected)
