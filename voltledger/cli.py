"""Command-line interface with one command per job. Exits with 1 if downstream jobs must not run."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from voltledger.errors import VoltledgerError
from voltledger.marts.catalog import FACTS, StoredMarts
from voltledger.marts.quality import find_failed_rows
from voltledger.plans import build, history, ingestion, landing, publish, report
from voltledger.plans.incremental import IncrementalTables
from voltledger.plans.ingestion import RawInput
from voltledger.plans.refresh import refresh
from voltledger.plans.restatement import RestatedSessions
from voltledger.plans.warehouse import Warehouse
from voltledger.serving.dashboard import Dashboard
from voltledger.serving.ranges import profile_as_shown
from voltledger.serving.responses import respond
from voltledger.session import get_spark_session
from voltledger.settings import Limits, Thresholds
from voltledger.sources.folders import Folder
from voltledger.sources.raw_folder import RawFolder
from voltledger.sources.scratch import temporary_scratch
from voltledger.sources.tables import API_REQUESTS, DOWNLOADS, read_download_pages

QUERY_PACKAGES = (
    "ingest",
    "marts",
    "serving",
    "reporting",
    "analytics",
    "planning",
    "learning",
    "plans",
    "streaming",
)
DASHBOARD_VIEWS = (
    "sites",
    "summary",
    "daily",
    "load_profile",
    "peak_slots",
    "stations",
    "station_ranking",
    "sessions",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.run is _list_queries:
        _list_queries()
        return 0
    spark = spark or get_spark_session()
    try:
        with temporary_scratch(spark):
            options.run(_create_warehouse(spark, options), options)
    except VoltledgerError as error:
        print(f"failed: {error}", file=sys.stderr)
        return 1
    return 0


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"voltledger.{name}.queries") for name in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _land(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write the complete downloads as raw files."""
    downloads, attempts = _read_download_tables(warehouse, options)
    selected = landing.select_downloads(
        downloads, options.site, options.start, options.end
    )
    warehouse.land(selected, attempts)
    print(json.dumps(warehouse.downloads.latest().notes))


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild sessions, quarantine and counters; fails if no sessions are loaded."""
    print(json.dumps(warehouse.ingest().notes))


def _build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the marts; fails if any data quality check fails."""
    build.describe_build(warehouse.build()).show(truncate=False)


def _failures(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the rows that fail the data quality checks on the built marts."""
    sessions = ingestion.read_loaded_sessions(warehouse.sessions.latest())
    marts = StoredMarts(warehouse.marts.latest())
    _write_or_show(find_failed_rows(sessions, marts, warehouse.limits), options)


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write the network report from the built marts."""
    print(f"{warehouse.report(options.label).path}/{report.SUMMARY_FILE}")


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest, build and report, stopping at the first failure."""
    print(f"{warehouse.rebuild(options.label).path}/{report.SUMMARY_FILE}")


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Land, ingest, build and report as a resumable run with retries and locking."""
    refresh(
        warehouse,
        *_read_download_tables(warehouse, options),
        options.run_id,
        options.retry_seconds,
    )
    print(f"{warehouse.reports.latest().path}/{report.SUMMARY_FILE}")


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Publish the built marts to readers."""
    summary = publish.summarize_published_tables(warehouse.publish())
    print(
        json.dumps(
            dict(sorted(summary.groupBy("table_name").sum("row_count").collect()))
        )
    )


def _serve(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Serve a table of API requests from the published marts; fails if nothing is published."""
    requests = API_REQUESTS.read(warehouse.spark, options.tables)
    _write_or_show(respond(requests, warehouse.published.latest()), options)


def _unused(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the folders of superseded versions and aborted runs, for a retention job."""
    for name in Folder(warehouse.spark, warehouse.folder).names():
        if name != "raw":
            for folder in warehouse.tables(name).unused_folders():
                print(folder)


def _restate(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Apply a folder of re-fetched raw files to the restated sessions, and list the changes."""
    tables = RestatedSessions(warehouse.tables("restated"), warehouse.limits)
    if not tables.target.latest().tables:
        tables.start(warehouse.raw.lines())
    _write_or_show(
        tables.apply(RawInput.from_folder(RawFolder(warehouse.spark, options.batch))),
        options,
    )


def _merge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge a folder of new raw files into the incremental tables, initializing them if needed."""
    target = warehouse.tables("incremental")
    tables = IncrementalTables(target, warehouse.limits, warehouse.thresholds)
    if not target.latest().tables:
        tables.start(ingestion.read_loaded_sessions(warehouse.sessions.latest()))
    merge_result = tables.apply(RawFolder(warehouse.spark, options.batch).lines())
    counts = merge_result.batch.selectExpr(
        "count_if(is_new) AS inserted", "count_if(NOT is_new) AS seen_again"
    )
    print(json.dumps(counts.first().asDict()))


def _replicate(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Replicate the built session facts across sites and years to generate a larger history."""
    replicated = history.replicate(
        warehouse.marts.read(FACTS.name), options.sites, options.years
    )
    print(json.dumps(replicated.write(warehouse.tables(history.HISTORY)).notes))


def _page(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Fetch a page of the replicated history by offset and by cursor; fails if they differ."""
    version = warehouse.tables(history.HISTORY).latest()
    df = version.read(history.HISTORY)
    last_date = version.notes["last_date"]
    log = history.SiteLog.recent_year(
        df, options.site, last_date and date.fromisoformat(last_date)
    )
    log.verified_page(options.page).show(log.page_size, truncate=False)


def _show(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Query a dashboard view from the published marts."""
    view = getattr(Dashboard(StoredMarts(warehouse.published.latest())), options.view)
    view_args = {
        name: getattr(options, name, None)
        for name in inspect.signature(view).parameters
    }
    result = view(
        **{name: value for name, value in view_args.items() if value is not None}
    )
    _write_or_show(
        profile_as_shown(result) if options.view == "load_profile" else result, options
    )


def _query(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    query = named_queries()[options.name]
    writes_tables = "out" in inspect.signature(query).parameters
    output_kwargs = (
        {"out": f"{warehouse.folder}/{options.name}"} if writes_tables else {}
    )
    _write_or_show(query(warehouse.spark, options.tables, **output_kwargs), options)


def _list_queries() -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name}: {query.__doc__}")


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _read_download_tables(
    warehouse: Warehouse, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    spark = warehouse.spark
    return DOWNLOADS.read(spark, options.tables), read_download_pages(
        spark, options.tables
    )


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        options.data,
        options.report_folder,
        RawInput.from_tables(spark, options.archive) if options.archive else None,
        Limits(options.max_power_kw, options.max_stay_hours),
        Thresholds(options.request_met, options.overstay_hours),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltledger", description=__doc__)
    parser.add_argument("--data", default="data", help="the data folder")
    parser.add_argument(
        "--report-folder", help="where the report goes, if not into the data folder"
    )
    parser.add_argument(
        "--archive", help="folder with a raw_lines table to ingest as well"
    )
    parser.add_argument("--max-power-kw", type=float, default=Limits.max_power_kw)
    parser.add_argument("--max-stay-hours", type=float, default=Limits.max_stay_hours)
    parser.add_argument("--request-met", type=float, default=Thresholds.request_met)
    parser.add_argument(
        "--overstay-hours", type=float, default=Thresholds.overstay_hours
    )

    arg_specs = {
        "tables": {"help": "folder of input tables"},
        "batch": {"help": "folder of <site>/*.jsonl files"},
        "view": {"choices": DASHBOARD_VIEWS},
        "name": {"choices": list(named_queries()), "metavar": "name"},
        "--site": {},
        "--station": {},
        "--start": {"type": date.fromisoformat},
        "--end": {"type": date.fromisoformat},
        "--limit": {"type": int},
        "--cursor": {},
        "--label": {"default": ""},
        "--run-id": {"default": datetime.now(UTC).date().isoformat()},
        "--retry-seconds": {"type": float, "default": 600},
        "--sites": {"type": int, "default": 20},
        "--years": {"type": int, "default": 10},
        "site": {},
        "page": {"type": int},
        "--output": {"help": "write the whole result to this new Parquet folder"},
        "--rows": {
            "type": int,
            "default": 100,
            "help": "rows to print without --output",
        },
    }
    output_args = ["--output", "--rows"]
    commands = {
        "land": (_land, ["tables", "--site", "--start", "--end"]),
        "ingest": (_ingest, []),
        "build": (_build, []),
        "report": (_report, ["--label"]),
        "rebuild": (_rebuild, ["--label"]),
        "refresh": (_refresh, ["tables", "--run-id", "--retry-seconds"]),
        "publish": (_publish, []),
        "serve": (_serve, ["tables", *output_args]),
        "failures": (_failures, output_args),
        "merge": (_merge, ["batch"]),
        "restate": (_restate, ["batch", *output_args]),
        "unused": (_unused, []),
        "replicate": (_replicate, ["--sites", "--years"]),
        "page": (_page, ["site", "page"]),
        "show": (
            _show,
            [
                "view",
                "--site",
                "--start",
                "--end",
                "--station",
                "--limit",
                "--cursor",
                *output_args,
            ],
        ),
        "query": (_query, ["name", "tables", *output_args]),
        "queries": (_list_queries, []),
    }
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
