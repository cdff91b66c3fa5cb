"""Evaluate the ML models on held-out sessions and on synthetic data with known patterns."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    run_reference_query,
    create_df,
    collect_sorted_rows,
    run_sql,
    session,
    utc,
)
from voltledger.errors import VoltledgerError
from voltledger.learning import faults, mixture, predictions, queries, shapes
from voltledger.marts.facts import with_fact_columns
from voltledger.marts.load import local_load
from voltledger.sources.tables import SESSIONS

CUTOFF = "TIMESTAMPTZ '2024-03-01 00:00:00+00'"
PLUG_IN_MODELS = {
    queries.predict_stay: "predicted_hours",
    queries.predict_energy: "predicted_kwh",
    queries.predict_unmet_request: "risk",
    queries.predict_overstay: "risk",
}
ALL_MODELS = [
    *PLUG_IN_MODELS,
    queries.impute_charging_hours,
    queries.forecast_site_load,
    queries.site_load_shapes,
    queries.session_mixture,
    queries.station_fault_scores,
]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


def write_modified_sessions(tables_dir, tmp_path, sql: str) -> str:
    pq.write_table(run_sql(tables_dir, sql), tmp_path / "stored_sessions.parquet")
    return str(tmp_path)


@pytest.fixture(scope="module")
def facts(sample_tables) -> pd.DataFrame:
    return (
        run_reference_query(sample_tables, "session_facts")
        .to_pandas()
        .set_index("session_id")
    )


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (queries.predict_stay, "connected_hours"),
        (queries.predict_energy, "kwh_delivered"),
    ],
)
def test_regressors_outperform_site_median_baseline(
    spark, sample_tables, facts, query, outcome
):
    result = to_pandas(query(spark, sample_tables)).set_index("session_id").sort_index()
    _, actual, predicted = (result[column] for column in result)
    train_mask = facts.connected_at_utc < queries.TRAINING_END
    pd.testing.assert_series_equal(
        actual, facts[~train_mask][outcome].sort_index(), check_names=False
    )
    site_median = result.site.map(facts[train_mask].groupby("site")[outcome].median())
    assert (predicted - actual).abs().mean() < 0.8 * (site_median - actual).abs().mean()


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (queries.predict_unmet_request, "unmet"),
        (queries.predict_overstay, "overstayed"),
    ],
)
def test_classifiers_have_high_auc_and_are_calibrated(
    spark, sample_tables, facts, query, outcome
):
    result = to_pandas(query(spark, sample_tables))
    holdout = facts[facts.connected_at_utc >= queries.TRAINING_END]
    assert len(result) == (
        (holdout.kwh_requested > 0).sum() if outcome == "unmet" else len(holdout)
    )
    assert area_under_roc(result[outcome], result.risk) > 0.85
    assert result.risk.mean() == pytest.approx(result[outcome].mean(), abs=0.05)


@pytest.mark.parametrize("query", PLUG_IN_MODELS)
def test_predictions_have_no_target_leakage(spark, small_tables, tmp_path, query):
    modified_dir = write_modified_sessions(
        small_tables,
        tmp_path,
        f"""SELECT * FROM stored_sessions WHERE connection_time < {CUTOFF}
            UNION ALL
            SELECT * REPLACE (connection_time + INTERVAL 1 HOUR AS disconnect_time,
                              NULL AS done_charging_time, 0.1 AS kwh_delivered)
            FROM stored_sessions WHERE connection_time >= {CUTOFF} ORDER BY station_id DESC""",
    )
    columns = ["session_id", PLUG_IN_MODELS[query]]
    assert_same_rows(
        query(spark, modified_dir).select(*columns),
        query(spark, small_tables).select(*columns),
    )


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("query", PLUG_IN_MODELS)
def test_predictions_stay_in_range_on_edge_case_sessions(spark, awkward_tables, query):
    predicted = to_pandas(query(spark, awkward_tables))[PLUG_IN_MODELS[query]]
    upper_bound = {"predicted_hours": 72, "predicted_kwh": 2160, "risk": 1}[
        PLUG_IN_MODELS[query]
    ]
    assert len(predicted) > 100
    assert predicted.between(0, upper_bound).all()


@pytest.mark.parametrize("earlier_sessions", [0, 1, 3])
@pytest.mark.parametrize(
    "predict", [predictions.predict_stay, predictions.predict_unmet_request]
)
def test_predictions_handle_empty_or_constant_training_data(
    spark, predict, earlier_sessions
):
    rows = [session(f"old{n}", kwh_requested=20.0) for n in range(earlier_sessions)]
    rows.append(session("new", "2024-03-02", site="unseen", kwh_requested=float("inf")))
    (row,) = predict(
        with_fact_columns(create_df(spark, SESSIONS, rows)), queries.TRAINING_END
    ).collect()
    assert 0 <= row[-1] <= 72


def test_imputation_outperforms_connected_hours_baseline(spark, sample_tables, facts):
    result = to_pandas(queries.impute_charging_hours(spark, sample_tables))
    assert result.estimated_hours.between(0, result.connected_hours).all()
    labelled = result.dropna()
    assert 1000 < len(labelled) < len(result)
    mae = (labelled.estimated_hours - labelled.actual_hours).abs().mean()
    assert mae < 0.15 * (labelled.connected_hours - labelled.actual_hours).mean()


def test_imputation_has_no_target_leakage(spark, small_tables, tmp_path):
    masked_dir = write_modified_sessions(
        small_tables,
        tmp_path,
        f"SELECT * REPLACE (if(connection_time < {CUTOFF}, done_charging_time, NULL) "
        "AS done_charging_time) FROM stored_sessions",
    )
    assert_same_rows(
        queries.impute_charging_hours(spark, masked_dir).drop("actual_hours"),
        queries.impute_charging_hours(spark, small_tables).drop("actual_hours"),
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_tables):
    result = to_pandas(queries.forecast_site_load(spark, sample_tables))
    load = run_reference_query(sample_tables, "site_load_15min").to_pandas()
    hourly_kwh = load.groupby(
        ["site", load.interval_start_utc.dt.floor("h")]
    ).energy_kwh.sum()

    def get_hourly_energy(hours: pd.Series) -> np.ndarray:
        return hourly_kwh.reindex(
            list(zip(result.site, hours)), fill_value=0
        ).to_numpy()

    assert (result.groupby("site").size() == 168).all()
    assert (result.forecast_kwh >= 0).all()
    np.testing.assert_allclose(
        result.actual_kwh, get_hourly_energy(result.hour_start_utc), atol=1e-9
    )
    last_week_kwh = get_hourly_energy(result.hour_start_utc - timedelta(days=7))
    error_reduction = (last_week_kwh - result.actual_kwh) ** 2 - (
        result.forecast_kwh - result.actual_kwh
    ) ** 2
    assert (error_reduction.groupby(result.site).sum() > 0).mean() >= 0.85


def test_forecast_has_no_leakage_from_future_sessions(spark, awkward_tables, tmp_path):
    training_only_dir = write_modified_sessions(
        awkward_tables,
        tmp_path,
        "FROM stored_sessions WHERE connection_time < '2024-03-18'",
    )
    assert_same_rows(
        queries.forecast_site_load(spark, training_only_dir).drop("actual_kwh"),
        queries.forecast_site_load(spark, awkward_tables).drop("actual_kwh"),
    )


@pytest.mark.parametrize("tries", [shapes.NUM_INITIALIZATIONS, 1])
def test_load_shape_clusters_converge_with_low_inertia(spark, sample_tables, tries):
    load_df = local_load(with_fact_columns(SESSIONS.read(spark, sample_tables)))
    result = to_pandas(shapes.site_load_shapes(load_df, tries=tries)).sort_values(
        "site"
    )
    points = np.stack(result["shape"])
    labels = result.shape_group.to_numpy()

    load_curve = run_reference_query(sample_tables, "site_load_15min").to_pandas()
    hourly_kwh = load_curve.pivot_table(
        "energy_kwh", "site", load_curve.interval_start_local.dt.hour, "sum", 0
    )
    np.testing.assert_allclose(
        points, hourly_kwh.div(hourly_kwh.sum(axis=1), axis=0), atol=1e-9
    )

    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-9)
    assert (result.distance**2).sum() < 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_clustering_raises_when_not_converged(spark, sample_tables, monkeypatch):
    monkeypatch.setattr(shapes, "MAX_PASSES", 1)
    with pytest.raises(VoltledgerError, match="not settled"):
        queries.site_load_shapes(spark, sample_tables)


def test_identical_load_shapes_share_a_cluster(spark):
    start_times = {"a": "08:00", "b": "08:00", "c": "20:00"}
    rows = [
        session(site, f"2024-02-05 {time}", site=site)
        for site, time in start_times.items()
    ]
    result_df = shapes.site_load_shapes(
        local_load(with_fact_columns(create_df(spark, SESSIONS, rows)))
    )
    assert collect_sorted_rows(result_df, "site", "shape_group") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


def mean_log_density(points, weights, means, covariances) -> float:
    density = np.zeros(len(points))
    for weight, mean, covariance in zip(weights, means, covariances):
        cov_matrix = np.reshape(covariance, (3, 3))
        whitened = np.linalg.solve(np.linalg.cholesky(cov_matrix), (points - mean).T)
        component_density = np.exp(-(whitened**2).sum(axis=0) / 2) / np.sqrt(
            np.linalg.det(2 * np.pi * cov_matrix)
        )
        density += weight * component_density
    return np.log(density).mean()


def test_mixture_has_higher_likelihood_than_single_gaussian(
    spark, sample_tables, facts
):
    result = to_pandas(queries.session_mixture(spark, sample_tables))
    arrival_hour = (
        facts.connected_at_local.dt.hour + facts.connected_at_local.dt.minute / 60
    )
    points = np.column_stack([arrival_hour, facts.connected_hours, facts.kwh_delivered])
    means = np.stack(result.means)
    assert list(result.component) == [0, 1, 2, 3]
    assert (result.sessions == len(points)).all()
    assert (np.diff(means[:, 0]) > 0).all()
    np.testing.assert_allclose(result.weight @ means, points.mean(axis=0))
    baseline_log_density = mean_log_density(
        points, [1], [points.mean(axis=0)], [np.cov(points.T, ddof=0)]
    )
    assert (
        mean_log_density(points, result.weight, means, result.covariance)
        > baseline_log_density + 0.5
    )


def test_clusters_and_mixture_are_independent_of_input_partitioning(
    spark, small_tables
):
    facts_df = with_fact_columns(SESSIONS.read(spark, small_tables))
    input_dfs = [facts_df, facts_df.repartition(5, "station_id")]
    cluster_dfs = [shapes.site_load_shapes(local_load(df)) for df in input_dfs]
    assert_same_rows(*[df.drop("shape") for df in cluster_dfs])
    means = [np.stack(to_pandas(mixture.session_mixture(df)).means) for df in input_dfs]
    np.testing.assert_allclose(*means, rtol=1e-9)


def test_mixture_of_identical_sessions_is_not_degenerate(spark):
    facts_df = with_fact_columns(
        create_df(spark, SESSIONS, [session("a"), session("b")])
    )
    result = to_pandas(mixture.session_mixture(facts_df))
    assert result.weight.sum() == pytest.approx(1)
    assert all(
        np.linalg.eigvalsh(covariance.reshape(3, 3)).min() > 0
        for covariance in result.covariance
    )


def test_fault_scores_detect_injected_faults(spark):
    rng = random.Random(3)
    rows = []
    for station in [
        "weakens",
        "fails",
        "repaired",
        "always slow",
        *map(str, range(30)),
    ]:
        for day in range(140):
            is_slow = {
                "weakens": day >= 98,
                "repaired": day < 42,
                "always slow": True,
            }.get(station)
            power_kw = (
                rng.uniform(2.3, 2.9)
                if is_slow
                else rng.choice([3.6, 6.6, 6.6, 7.2, 11])
            )
            has_failed = rng.random() < (
                0.5 if station == "fails" and day >= 98 else 0.03
            )
            start = utc("2024-01-01 08:00") + timedelta(days=day)
            energy_kwh = 0.0 if has_failed else 2 * power_kw
            rows.append(
                session(f"{station}/{day}", start, kwh=energy_kwh, station_id=station)
            )
    rows.append(session("only", station_id="new", charging=None))
    scores_df = faults.station_fault_scores(
        with_fact_columns(create_df(spark, SESSIONS, rows))
    )
    result = to_pandas(scores_df).set_index("station_id")

    assert sorted(result.index[result.needs_service]) == ["fails", "weakens"]
    assert result.drifting_since["weakens"] == utc("2024-04-08").date()
    assert result.current_kw["weakens"] < 3 < 6 < result.normal_kw["weakens"]
    assert (
        result.current_failure_rate["fails"] > 0.3 > result.normal_failure_rate["fails"]
    )
    assert result.fault_score["new"] == 0


@pytest.mark.parametrize("query", ALL_MODELS)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
