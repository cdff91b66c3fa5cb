"""Test result correctness and I/O efficiency for a high-volume site."""

import json
from datetime import timedelta

import pytest

from tests.support import assert_same_rows, session, utc, write_tables
from voltledger.marts.catalog import FACTS, LOAD, Marts
from voltledger.plans.publish import PartitionedMarts, publish
from voltledger.serving import queries
from voltledger.sources.tables import API_REQUESTS, SESSIONS
from voltledger.sources.versions import VersionedTableSet


def test_partitioned_marts_publish_same_rows_in_disjoint_time_ranges(spark, tmp_path):
    start = utc("2024-02-01")
    rows = [
        session(str(n), start + timedelta(hours=5 * n), kwh=1 + n / 64)
        for n in range(400)
    ]
    sessions_df = SESSIONS.read(
        spark, write_tables(tmp_path / "tables", stored_sessions=rows)
    )
    published = publish(
        sessions_df,
        PartitionedMarts(sessions_df),
        VersionedTableSet(spark, str(tmp_path / "out")),
    )
    for model, time_column in (
        (FACTS, "connected_at_utc"),
        (LOAD, "interval_start_utc"),
    ):
        mart_df = published.read(model.name)
        assert_same_rows(mart_df, Marts.of(sessions_df).stored(model))
        files_pdf = (
            mart_df.selectExpr(time_column, "input_file_name() AS file")
            .toArrow()
            .to_pandas()
        )
        time_ranges = sorted(
            files_pdf.groupby("file")[time_column].agg(["min", "max"]).values.tolist()
        )
        assert len(time_ranges) > 1
        assert all(
            earlier[1] < later[0]
            for earlier, later in zip(time_ranges, time_ranges[1:])
        )
