"""Helpers for building small test inputs and comparing results. All records are synthetic."""

import contextlib
import json
import uuid
from datetime import UTC, datetime, timedelta
from email.utils import format_datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from voltledger.operators.ordered import MIN_CHUNK_ROWS_CONF
from voltledger.sources import tables
from voltledger.sql_text import statement

INPUT_TABLES = (
    tables.SESSIONS,
    tables.RAW_LINES,
    tables.RAW_FILES,
    tables.DOWNLOADS,
    tables.DOWNLOAD_PAGES,
    tables.API_REQUESTS,
)
ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_LTZ": pa.timestamp("us", "UTC"),
}
ABSENT = object()

# Force large-scale query plans on small tables: hot keys are split and joins are salted.
LARGE_SCALE_CONF = {
    MIN_CHUNK_ROWS_CONF: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_source_time(timestamp: datetime | None) -> str | None:
    return timestamp and format_datetime(timestamp, usegmt=True)


def session(
    session_id, start="2024-02-05 08:00", hours=4.0, charging=2.0, kwh=10.0, **others
) -> dict:
    """Build a session row. ``charging`` is in hours; None means no charging end was reported."""
    start = utc(start) if isinstance(start, str) else start

    def offset_from_start(elapsed_hours):
        return (
            None
            if elapsed_hours is None
            else start + timedelta(seconds=round(elapsed_hours * 3600))
        )

    return {
        "session_id": session_id,
        "site": "harbour",
        "station_id": "H-1",
        "timezone": "Europe/Berlin",
        "connection_time": start,
        "disconnect_time": offset_from_start(hours),
        "done_charging_time": offset_from_start(charging),
        "kwh_delivered": kwh,
        "user_input_count": 0,
        **others,
    }


def record(session_id="s1", **overrides) -> dict:
    """Build a valid raw record for a four-hour, 12 kWh session, omitting ``ABSENT`` fields."""
    fields = {
        "sessionID": session_id,
        "stationID": "H-1",
        "connectionTime": "Tue, 02 Apr 2024 08:00:00 GMT",
        "disconnectTime": "Tue, 02 Apr 2024 12:00:00 GMT",
        "doneChargingTime": "Tue, 02 Apr 2024 10:00:00 GMT",
        "kWhDelivered": 12.0,
        "timezone": "Europe/Berlin",
        **overrides,
    }
    return {name: value for name, value in fields.items() if value is not ABSENT}


def as_record(row: dict) -> dict:
    """Convert a row built by ``session`` to a raw record."""
    kwh_requested = row.get("kwh_requested")
    return record(
        row["session_id"],
        stationID=row["station_id"],
        spaceID=row.get("space_id"),
        userID=row.get("user_id"),
        timezone=row["timezone"],
        connectionTime=to_source_time(row["connection_time"]),
        disconnectTime=to_source_time(row["disconnect_time"]),
        doneChargingTime=to_source_time(row["done_charging_time"]),
        kWhDelivered=row["kwh_delivered"],
        userInputs=None if kwh_requested is None else [{"kWhRequested": kwh_requested}],
    )


def make_raw_lines(*lines, site="harbour", name="a.jsonl") -> list[dict]:
    """Build rows for the raw line table from records or already serialized strings."""
    texts = [line if isinstance(line, str) else json.dumps(line) for line in lines]
    return [
        {"site": site, "file_name": name, "line_no": line_no, "line": text}
        for line_no, text in enumerate(texts, 1)
    ]


def make_download(
    download_id, site="harbour", name="a.jsonl", started="2024-04-04 06:00"
) -> dict:
    return {
        "download_id": download_id,
        "site": site,
        "file_name": name,
        "start_date": utc("2024-04-02").date(),
        "end_date": utc("2024-04-04").date(),
        "started_at": utc(started),
    }


def page(
    download_id, page_no, items=(), more=False, attempt=1, status=200, body=ABSENT
) -> dict:
    links = {"next": {"href": "more"}} if more else {}
    return {
        "download_id": download_id,
        "page_no": page_no,
        "attempt": attempt,
        "http_status": status,
        "body": (
            json.dumps({"_items": list(items), "_links": links})
            if body is ABSENT
            else body
        ),
    }


def create_arrow_table(table: tables.InputTable, rows) -> pa.Table:
    schema = pa.schema(
        {column: ARROW_TYPES[sql_type] for column, sql_type in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark, table: tables.InputTable, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def write_tables(folder: Path, **rows) -> str:
    """Write all input tables as Parquet; tables missing from ``rows`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, rows.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


@contextlib.contextmanager
def spark_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextlib.contextmanager
def recorded_plans(spark):
    """Capture the physical plan of every query this thread runs, including materialized steps."""
    plans = []
    job_description = f"plans-{uuid.uuid4().hex}"
    spark.sparkContext.setJobDescription(job_description)
    status_store = spark._jsparkSession.sharedState().statusStore()
    initial_count = status_store.executionsCount()
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    executions = status_store.executionsList(initial_count, 2**20).iterator()
    while executions.hasNext():
        if (execution := executions.next()).description() == job_description:
            plans.append(execution.physicalPlanDescription())
    assert plans


def measure_io(spark, action) -> tuple[int, int]:
    """Run ``action`` and return (bytes shuffled, spilled and written, rows shuffled and written)."""
    sc = spark.sparkContext
    job_group = f"moved-{uuid.uuid4().hex}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    assert stages
    return (
        sum(
            stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
            for stage in stages
        ),
        sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages),
    )


def list_written_partitions(version, table_name: str) -> list[str]:
    """Return the dates of the table's partitions that this version wrote rather than inherited."""
    folders = version.tables[table_name].folders.items()
    epoch_days = {
        epoch_day for folder, epoch_day in folders if folder.startswith(version.folder)
    }
    return [
        str((utc("1970-01-01") + timedelta(epoch_day)).date())
        for epoch_day in sorted(epoch_days)
    ]


def run_sql(folder: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``folder``; ``overrides`` replace or add tables."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            if table.name not in overrides:
                connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                    table.name
                )
        for name, rows in overrides.items():
            connection.register(name, rows)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(folder: str, name: str, **overrides: pa.Table) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB."""
    return run_sql(folder, statement(name), **overrides)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows with UTC timestamps: scalars for one column, tuples for several."""
    rows = list(zip(*df.select(*columns).toArrow().to_pydict().values()))
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding error."""
    actual, expected = (_normalize_table(table) for table in (actual, expected))
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs:\n{actual_row}\n{expected_row}")


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
