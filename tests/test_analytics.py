"""Test approximate aggregates against exact results, and sequence analyses on hand-checked cases."""

import math
import random

import pytest

from tests.support import (
    assert_same_rows,
    run_reference_query,
    create_df,
    collect_sorted_rows,
    run_sql,
    session,
    utc,
    write_tables,
)
from voltledger.analytics import accounts, occupancy, queries, roaming, stations
from voltledger.marts.facts import with_fact_columns
from voltledger.sources.tables import SESSIONS

FACTS_BY_GRAIN_SQL = """(
    SELECT unnest(['site', 'network']) AS grain, * REPLACE (unnest([site, '']) AS site) FROM facts
)"""


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_active_driver_estimates_are_within_three_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact_rows = run_sql(
        folder,
        f"""SELECT DISTINCT grain, site, local_date, count(*) OVER recent AS sessions,
                   count(DISTINCT user_id) OVER recent AS drivers
            FROM {FACTS_BY_GRAIN_SQL} WHERE user_id IS NOT NULL
            WINDOW recent AS (PARTITION BY grain, site ORDER BY local_date
                              RANGE INTERVAL 27 DAYS PRECEDING)
            ORDER BY ALL""",
        facts=run_reference_query(folder, "session_facts"),
    ).to_pylist()
    estimates = sorted(queries.approx_active_drivers(spark, folder).collect())
    assert [row[:4] for row in estimates] == [
        tuple(row.values())[:4] for row in exact_rows
    ]
    for estimate, expected in zip(estimates, exact_rows):
        assert estimate.active_drivers == pytest.approx(expected["drivers"], rel=0.03)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_percentiles_are_within_rank_error_bounds(spark, request, tables):
    folder = request.getfixturevalue(tables)
    facts_pdf = run_sql(
        folder,
        f"FROM {FACTS_BY_GRAIN_SQL}",
        facts=run_reference_query(folder, "session_facts"),
    ).to_pandas()
    groups = facts_pdf.groupby(["grain", "site"])
    estimates = queries.approx_stay_percentiles(spark, folder).collect()
    assert len(estimates) == 3 * len(groups)
    for row in estimates:
        values = sorted(groups.get_group((row.grain, row.site))[row.measure])
        assert row.sessions == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.002) * len(values)) - 1, 0)
            max_rank = min(math.ceil((quantile + 0.002) * len(values)), len(values) - 1)
            assert values[min_rank] <= estimate <= values[max_rank]


@pytest.mark.parametrize("max_private_sites", [1, 3, 100])
def test_roaming_groups_match_reference_for_any_fleet_threshold(
    spark, tmp_path, max_private_sites
):
    rng = random.Random(4)
    site_counts = [60, 12, 12, 10, 8, 5, 5, *[3] * 4, *[2] * 8]
    rows = [
        session(f"{account}@{site}", site=f"site {site}", user_id=str(account))
        for account, site_count in enumerate(site_counts)
        for site in rng.sample(range(80), site_count)
    ]
    folder = write_tables(
        tmp_path, stored_sessions=[*rows, session("anonymous", site="alone")]
    )
    sessions_df = SESSIONS.read(spark, folder)
    groups_df = roaming.roaming_groups(sessions_df, max_private_sites, block_visits=20)
    assert_same_rows(groups_df, run_reference_query(folder, "site_roaming_groups"))


def test_two_fleets_at_every_site_avoid_site_pair_explosion(spark):
    site_count = 50_000
    sessions_df = spark.range(2 * site_count).selectExpr(
        "string(id DIV 2) AS site", "string(id % 2) AS user_id"
    )
    groups_df = roaming.roaming_groups(sessions_df).drop("site").distinct()
    assert [tuple(row) for row in groups_df.collect()] == [
        ("0", site_count, 2 * site_count, site_count - 1)
    ]


def test_unrelated_fleets_match_reference_when_split_into_blocks(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        session(f"{fleet}@{site}", site=f"site {site}", user_id=str(fleet))
        for fleet in range(16)
        for site in rng.sample(range(400), 40)
    ]
    folder = write_tables(tmp_path, stored_sessions=rows)
    groups_df = roaming.roaming_groups(SESSIONS.read(spark, folder), block_visits=100)
    assert_same_rows(groups_df, run_reference_query(folder, "site_roaming_groups"))


def test_station_overlaps_match_reference_when_salted(spark, awkward_tables):
    facts_df = with_fact_columns(SESSIONS.read(spark, awkward_tables))
    actual_df = stations.station_overlaps(facts_df, arrivals_per_lane=1)
    assert_same_rows(actual_df, run_reference_query(awkward_tables, "station_overlaps"))


def test_full_occupancy_period_spans_midnight_and_back_to_back_sessions(spark):
    rows = [
        session("long", "2024-02-05 20:00", hours=30, charging=29),
        session("inside it", "2024-02-05 21:00", hours=1, charging=0),
        session(
            "until midnight",
            "2024-02-05 22:00",
            hours=2,
            charging=None,
            station_id="H-2",
        ),
        session(
            "from midnight", "2024-02-06 00:00", hours=30, charging=30, station_id="H-2"
        ),
    ]
    blocking_df = occupancy.full_site_blocking(
        with_fact_columns(create_df(spark, SESSIONS, rows))
    )
    assert collect_sorted_rows(blocking_df, *blocking_df.columns) == [
        ("harbour", 2, 2, utc("2024-02-05 22:00"), 28, 1, 1)
    ]


@pytest.mark.usefixtures("as_at_scale")
def test_overstay_streaks_span_chunk_boundaries(spark):
    pattern = "ooo.oo-" + "o" * 40 + "." + "o" * 5
    charging_hours = {"o": 1, ".": 2, "-": None}
    rows = [
        session(f"{n:02d}", charging=charging_hours[symbol], user_id="7")
        for n, symbol in enumerate(pattern)
    ]
    streaks_df = accounts.repeat_overstayers(
        with_fact_columns(create_df(spark, SESSIONS, rows))
    )
    assert collect_sorted_rows(
        streaks_df, "first_session_id", "sessions", "ongoing"
    ) == [
        ("00", 3, False),
        ("07", 40, False),
        ("48", 5, True),
    ]
