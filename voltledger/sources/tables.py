"""The input tables and their declared schemas.

Each table is ``<folder>/<name>.parquet``, either one file or a folder of files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voltledger.operators.sizing import repartition_if_small
from voltledger.sources.folders import Folder


@dataclass(frozen=True)
class InputTable:
    """A Parquet table that is always read with an explicit schema."""

    name: str
    types: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{folder}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, folder: str, **options: str | int
    ) -> DataFrame:
        """Read the table as a file stream, passing ``options`` to Spark's file source."""
        # The file source rejects a single-file path, but accepts a glob that matches it.
        pattern = f"{folder}/{{{self.name}.parquet}}"
        return spark.readStream.schema(self.schema).options(**options).parquet(pattern)


SESSIONS = InputTable(
    "stored_sessions",
    {
        "session_id": "STRING",
        "site": "STRING",
        "site_id": "STRING",
        "cluster_id": "STRING",
        "station_id": "STRING",
        "space_id": "STRING",
        "user_id": "STRING",
        "timezone": "STRING",
        "connection_time": "TIMESTAMP_LTZ",
        "disconnect_time": "TIMESTAMP_LTZ",
        "done_charging_time": "TIMESTAMP_LTZ",
        "kwh_delivered": "DOUBLE",
        "kwh_requested": "DOUBLE",
        "miles_requested": "DOUBLE",
        "wh_per_mile": "DOUBLE",
        "minutes_available": "DOUBLE",
        "requested_departure": "TIMESTAMP_LTZ",
        "payment_required": "BOOLEAN",
        "user_input_count": "BIGINT",
    },
)
RAW_LINES = InputTable(
    "raw_lines",
    {"site": "STRING", "file_name": "STRING", "line_no": "BIGINT", "line": "STRING"},
)
RAW_FILES = InputTable(
    "raw_files", {"site": "STRING", "file_name": "STRING", "landed_at": "TIMESTAMP_LTZ"}
)
DOWNLOADS = InputTable(
    "downloads",
    {
        "download_id": "BIGINT",
        "site": "STRING",
        "start_date": "DATE",
        "end_date": "DATE",
        "file_name": "STRING",
        "started_at": "TIMESTAMP_LTZ",
    },
)
DOWNLOAD_PAGES = InputTable(
    "download_pages",
    {
        "download_id": "BIGINT",
        "page_no": "INT",
        "attempt": "INT",
        "http_status": "INT",
        "body": "STRING",
    },
)
API_REQUESTS = InputTable(
    "api_requests",
    {
        "request_id": "BIGINT",
        "received_at": "TIMESTAMP_LTZ",
        "endpoint": "STRING",
        "site": "STRING",
        "start_date": "STRING",
        "end_date": "STRING",
        "station_id": "STRING",
        "page_limit": "STRING",
        "page_cursor": "STRING",
    },
)


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines into at least one partition per core."""
    return repartition_if_small(
        RAW_LINES.read(spark, folder), "site", "file_name", "line_no"
    )


def read_raw_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw file listing, or derive it from the raw lines if it is missing."""
    if Folder(spark, folder).has(f"{RAW_FILES.name}.parquet"):
        return RAW_FILES.read(spark, folder).select("site", "file_name")
    return RAW_LINES.read(spark, folder).select("site", "file_name").distinct()


def read_download_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the downloaded pages into at least one partition per core."""
    return repartition_if_small(
        DOWNLOAD_PAGES.read(spark, folder), "download_id", "page_no"
    )
