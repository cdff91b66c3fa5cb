"""Tests for managed charging, checked against brute-force results and plan invariants."""

from datetime import timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    assert_same_rows,
    run_reference_query,
    create_df,
    measure_io,
    collect_sorted_rows,
    run_sql,
    session,
    spark_settings,
    utc,
)
from voltledger.marts.facts import with_fact_columns
from voltledger.operators.sizing import get_shuffle_partitions
from voltledger.planning import flattening, queries, site_cap
from voltledger.sources.tables import SESSIONS


def densest_span_by_brute_force(tables_dir: str) -> dict[str, float]:
    sessions_pdf = run_sql(
        tables_dir,
        "SELECT site, epoch(connection_time) AS since, epoch(disconnect_time) AS until, "
        "kwh_delivered FROM stored_sessions WHERE kwh_delivered > 0 ORDER BY until",
    ).to_pandas()
    caps = {}
    for site, site_pdf in sessions_pdf.groupby("site"):
        starts, ends, energy = (
            site_pdf[["since", "until", "kwh_delivered"]].to_numpy().T
        )
        caps[site] = 3600 * max(
            (energy[starts >= start].cumsum() / (ends[starts >= start] - start)).max()
            for start in starts
        )
    return caps


@pytest.mark.parametrize("max_stays_per_task", [site_cap.MAX_STAYS_PER_TASK, 100, 1])
@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_site_cap_matches_brute_force_for_any_task_size(
    spark, request, tables, max_stays_per_task
):
    tables_dir = request.getfixturevalue(tables)
    result_df = site_cap.compute_lowest_site_cap(
        SESSIONS.read(spark, tables_dir), max_stays_per_task
    )
    caps = dict(collect_sorted_rows(result_df, "site", "lowest_cap_kw"))
    assert caps == pytest.approx(densest_span_by_brute_force(tables_dir), rel=1e-9)
    totals_sql = (
        "SELECT site, count(*) AS sessions, sum(kwh_delivered) AS energy_kwh "
        "FROM stored_sessions WHERE kwh_delivered > 0 GROUP BY site"
    )
    assert_same_rows(result_df.drop("lowest_cap_kw"), run_sql(tables_dir, totals_sql))


@pytest.mark.parametrize("max_stays_per_task", [site_cap.MAX_STAYS_PER_TASK, 50])
def test_site_cap_handles_multi_week_densest_span(spark, max_stays_per_task):
    starts = [utc("2024-01-01") + timedelta(hours=hour) for hour in range(1000)]
    rows = [session(str(start), start, hours=60, kwh=10.0) for start in starts]
    result_df = site_cap.compute_lowest_site_cap(
        create_df(spark, SESSIONS, rows), max_stays_per_task
    )
    assert result_df.first().lowest_cap_kw == pytest.approx(10_000 / (999 + 60))


@pytest.mark.parametrize(
    ("tables", "options"),
    [
        ("small_tables", {}),
        ("awkward_tables", {}),
        ("awkward_tables", {"sessions_per_lane": 15, "tolerance": 0.02}),
    ],
)
def test_plan_satisfies_energy_power_and_peak_constraints(
    spark, request, tables, options
):
    tables_dir = request.getfixturevalue(tables)
    plan_df = flattening.build_charging_plan(
        with_fact_columns(SESSIONS.read(spark, tables_dir)), **options
    )
    facts_pdf = run_reference_query(tables_dir, "session_facts").to_pandas()
    plan_pdf = plan_df.toArrow().to_pandas().merge(facts_pdf, on="session_id")

    delivered_pdf = facts_pdf.query(
        "kwh_delivered > 0 and charging_hours > 0"
    ).set_index("session_id")
    planned_kwh = plan_pdf.groupby("session_id").planned_kwh.sum()
    np.testing.assert_allclose(
        planned_kwh, delivered_pdf.kwh_delivered.sort_index(), atol=1e-8
    )
    assert not plan_pdf.duplicated(["session_id", "interval_start_utc"]).any()

    overlap_start = plan_pdf[["interval_start_utc", "connected_at_utc"]].max(axis=1)
    overlap_end = np.minimum(
        plan_pdf.interval_start_utc + timedelta(minutes=15),
        plan_pdf.disconnected_at_utc,
    )
    max_kwh = (
        plan_pdf.avg_charging_kw
        * (overlap_end - overlap_start).dt.total_seconds()
        / 3600
    )
    assert plan_pdf.planned_kwh.between(0, max_kwh + 1e-9).all()

    savings_pdf = flattening.compute_plan_savings(plan_df).toArrow().to_pandas()
    peaks_pdf = run_reference_query(tables_dir, "monthly_demand_peaks").to_pandas()
    monthly_pdf = savings_pdf.merge(peaks_pdf, on=["site", "month_start"], how="outer")
    np.testing.assert_allclose(
        monthly_pdf.actual_peak_kw, monthly_pdf.peak_kw, atol=1e-4
    )
    assert (monthly_pdf.planned_peak_kw <= monthly_pdf.actual_peak_kw + 1e-9).all()


def test_sharded_plan_matches_unsharded_plan(spark):
    rng = np.random.default_rng(3)
    start = utc("2024-02-05")
    rows = [
        session(
            str(n), start + timedelta(minutes=int(rng.integers(3000))), hours, hours / 3
        )
        for n, hours in enumerate(rng.uniform(1, 12, 200))
    ]
    facts_df = with_fact_columns(create_df(spark, SESSIONS, rows))
    unsharded_df, sharded_df = (
        flattening.build_charging_plan(facts_df, shard_size, tolerance=0.002).where(
            "planned_kwh > 1e-9"
        )
        for shard_size in (200, 4)
    )
    assert_same_rows(sharded_df, unsharded_df)


def high_demand_facts(spark):
    """Build facts for two sites with 150 sessions each, spanning a month boundary."""
    rng = np.random.default_rng(5)
    start = utc("2024-01-31")
    rows = [
        session(
            str(n), start + timedelta(minutes=int(rng.integers(3000))), hours, hours / 3
        )
        | {"site": ("harbour", "mill")[n % 2]}
        for n, hours in enumerate(rng.uniform(1, 12, 300))
    ]
    return with_fact_columns(create_df(spark, SESSIONS, rows))


def test_shards_are_not_materialized_after_every_iteration(spark, monkeypatch):
    materialized_names = []
    materialize = flattening.materialize
    monkeypatch.setattr(
        flattening,
        "materialize",
        lambda df, name: materialized_names.append(name) or materialize(df, name),
    )
    facts_df = high_demand_facts(spark)
    unsharded_df, sharded_df = (
        flattening.build_charging_plan(facts_df, shard_size, tolerance=0.001).where(
            "planned_kwh > 1e-9"
        )
        for shard_size in (300, 50)
    )
    assert materialized_names.count("lanes") == 2
    assert_same_rows(sharded_df, unsharded_df)


def test_batching_high_volume_months_does_not_change_plan(spark, monkeypatch):
    monkeypatch.setattr(flattening, "MONTHS_AT_ONCE", 3)
    monkeypatch.setattr(flattening, "STEPS_PER_CHECKPOINT", 2)
    facts_df = high_demand_facts(spark)
    unsharded_df, sharded_df = (
        flattening.build_charging_plan(facts_df, shard_size, tolerance=0.02).where(
            "planned_kwh > 1e-9"
        )
        for shard_size in (300, 50)
    )
    assert_same_rows(sharded_df, unsharded_df)


def test_savings_for_high_volume_month_shuffle_few_rows_per_session(spark):
    rng = np.random.default_rng(7)
    start = utc("2024-02-05")
    rows = [
        session(
            str(n), start + timedelta(minutes=int(rng.integers(600))), hours, hours / 3
        )
        for n, hours in enumerate(rng.uniform(1, 12, 3000))
    ]
    facts_df = with_fact_columns(create_df(spark, SESSIONS, rows))
    sharded_results = []

    def compute_savings(shard_size: int):
        return flattening.compute_plan_savings(
            flattening.build_charging_plan(facts_df, shard_size, 0.002)
        ).toArrow()

    _, shuffled_rows = measure_io(
        spark, lambda: sharded_results.append(compute_savings(1500))
    )
    assert shuffled_rows < 6 * len(rows)
    assert_same_rows(*sharded_results, compute_savings(3000))


def low_demand_facts(spark):
    """Build facts for 40 sites, each with one 20-hour session per day for five days."""
    rows = [
        session(f"{site}-{day}", f"2024-02-0{day} 01:00", hours=20, site=f"site {site}")
        for site in range(40)
        for day in range(1, 6)
    ]
    return with_fact_columns(create_df(spark, SESSIONS, rows))


def test_savings_shuffle_daily_rows_instead_of_intervals(spark):
    savings_df = flattening.compute_plan_savings(
        flattening.build_charging_plan(low_demand_facts(spark))
    )
    monthly_rows = []
    _, shuffled_rows = measure_io(
        spark, lambda: monthly_rows.extend(savings_df.collect())
    )
    session_count = site_day_count = 200
    assert shuffled_rows <= session_count + site_day_count
    np.testing.assert_allclose(
        [row[2:] for row in monthly_rows], [(50, 5, 0.5, 0.9)] * 40
    )


def test_plan_partitions_scale_with_input_beyond_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(flattening, "PLANNED_TASK_BYTES", 16, raising=False)
    plan_df = flattening.build_charging_plan(low_demand_facts(spark))
    assert plan_df.rdd.getNumPartitions() > get_shuffle_partitions(plan_df)


def test_savings_are_independent_of_plan_partitioning(spark, monkeypatch):
    monkeypatch.setattr(flattening, "ROWS_SUMMED_AT_ONCE", 50, raising=False)
    rng = np.random.default_rng(11)
    start = utc("1969-12-31")
    rows = [
        {
            "site": ("harbour", "mill", None)[n % 3],
            "month_start": (timestamp + timedelta(hours=1)).date().replace(day=1),
            "interval_start_utc": timestamp,
            "actual_kwh": rng.uniform(0, 2),
            "planned_kwh": rng.uniform(0, 1) if n % 7 else None,
        }
        for n, timestamp in enumerate(
            start + timedelta(minutes=15) * rng.integers(200, size=900)
        )
    ]
    plan = pa.Table.from_pylist(rows + rows[:100])
    expected = duckdb.from_arrow(plan).query(
        "plan",
        "SELECT site, month_start, sum(actual) AS energy_kwh, max(actual) * 4 AS actual_peak_kw, "
        "max(planned) * 4 AS planned_peak_kw, 1 - max(planned) / max(actual) AS peak_reduction "
        "FROM (SELECT site, month_start, sum(actual_kwh) AS actual, sum(planned_kwh) AS planned "
        "FROM plan GROUP BY site, month_start, interval_start_utc) GROUP BY site, month_start",
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        savings_df = flattening.compute_plan_savings(
            spark.createDataFrame(plan).repartition(3)
        )
        assert_same_rows(savings_df, expected.to_arrow_table())


def test_plan_approximates_known_optimum(spark):
    rows = [
        session("hurried", hours=2, charging=2, kwh=10.0),
        session("patient", hours=8, charging=2, kwh=20.0),
        session("very patient", hours=8, charging=1, kwh=10.0),
    ]
    plan_df = flattening.build_charging_plan(
        with_fact_columns(create_df(spark, SESSIONS, rows))
    )
    (savings_row,) = flattening.compute_plan_savings(plan_df).collect()
    assert savings_row.actual_peak_kw == pytest.approx(25)
    assert savings_row.planned_peak_kw == pytest.approx(40 / 8, rel=0.01)


def test_plan_reduces_peaks_on_sample_data(spark, sample_tables):
    savings_pdf = (
        queries.charging_plan_savings(spark, sample_tables).toArrow().to_pandas()
    )
    assert savings_pdf.planned_peak_kw.sum() < 0.7 * savings_pdf.actual_peak_kw.sum()


@pytest.mark.parametrize(
    "query", [queries.lowest_site_cap, queries.flattened_charging_plan]
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
