"""Parsing of the source API's paginated responses.

A download requests one site's sessions and receives them in pages, each linking to the next. Pages
are retried after errors, and a download can stop before its last page.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from voltledger.functions.clock import parse_source_time, utc_midnight
from voltledger.functions.columns import evaluate_once, aliased_exprs
from voltledger.functions.json_text import (
    parse_enveloped,
    unescape_numbers,
    escape_numbers,
    extract_single_object,
)
from voltledger.operators.joins import join_lookup
from voltledger.operators.ordered import count_before, with_window_measures, sum_before
from voltledger.operators.picking import first_per_key
from voltledger.operators.sizing import fits_broadcast
from voltledger.sources.scratch import materialize

PAGE_KEY = ("download_id", "page_no")
FILE_KEY = ("site", "file_name")

# When read as STRING, an object keeps its field order and number types, but a JSON string loses
# its quotes. The rare page with non-object entries is therefore read as VARIANT instead.
_ENTRIES = """coalesce(
    CASE WHEN from_json(body, '_items ARRAY<STRUCT<_id: STRING>>')._items IS NULL
        THEN transform(from_json(body, '_items ARRAY<VARIANT>')._items, entry -> to_json(entry))
    END,
    from_json(body, '_items ARRAY<STRING>')._items,
    array())"""
_ENTRY_FIELDS = (
    "from_json(line, 'sessionID STRING, stationID STRING, connectionTime STRING')"
)


@dataclass(frozen=True)
class AssembledDownloads:
    """``outcomes`` has one row per download; ``lines`` has the lines of the landed downloads."""

    outcomes: DataFrame
    lines: DataFrame

    @property
    def files(self) -> DataFrame:
        """The files to land, including empty ones."""
        return self.outcomes.filter("outcome = 'landed'").select(*FILE_KEY)


def parse_pages(attempts: DataFrame) -> DataFrame:
    """Parse each page's first valid response into ``is_last`` and ``entries`` (JSON lines)."""
    responses = attempts.filter("http_status = 200").select(
        "*", *aliased_exprs(envelope=parse_enveloped("body", "_links: STRING"))
    )
    parsed = evaluate_once(
        responses, *PAGE_KEY, "attempt", "body", page=extract_single_object("envelope")
    )
    first_valid = first_per_key(
        parsed.filter("page IS NOT NULL"), PAGE_KEY, ["attempt"]
    )
    return evaluate_once(
        evaluate_once(first_valid, *PAGE_KEY, "page", body=escape_numbers("body")),
        *PAGE_KEY,
        is_last="from_json(page._links, 'next STRING').next IS NULL",
        entries=f"transform({_ENTRIES}, line -> {unescape_numbers('line')})",
    )


def assemble_downloads(downloads: DataFrame, attempts: DataFrame) -> AssembledDownloads:
    """Determine which downloads to land as raw files, and assign their line numbers.

    A download's ``outcome`` is ``failed`` if a page up to its last is missing, ``landed`` if it is
    the latest complete download of its file, and ``superseded`` otherwise.
    """
    if fits_broadcast(downloads):
        # Pages of other downloads are dropped later anyway; a cheap semi join avoids parsing them.
        attempts = attempts.join(broadcast(downloads), "download_id", "left_semi")
    parsed = parse_pages(attempts.filter("page_no >= 1"))
    pages = materialize(parsed.selectExpr("*", "size(entries) AS entry_count"), "pages")
    pages_with_offsets = with_window_measures(
        pages,
        ["download_id"],
        ["page_no"],
        pages_before=count_before(),
        lines_before=sum_before("entry_count"),
    )
    outcomes = materialize(
        _classify_downloads(downloads, pages_with_offsets), "outcomes"
    )
    landed = outcomes.filter("outcome = 'landed'").select(
        "download_id", *FILE_KEY, "pages"
    )
    entries = (
        join_lookup(
            pages_with_offsets, landed, ["download_id"], spread_by="page_no", lanes=4
        )
        .filter("page_no <= pages")
        .selectExpr(
            *FILE_KEY,
            "download_id",
            "lines_before",
            "posexplode(entries) AS (place, line)",
        )
    )
    lines = entries.selectExpr(
        *FILE_KEY,
        "lines_before + place + 1 AS line_no",
        "download_id",
        f"{_ENTRY_FIELDS}.sessionID AS session_id",
        "coalesce(line, 'null') AS line",
    )
    return AssembledDownloads(outcomes, lines)


def sessions_in_range(downloads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return entries with a connection time in their download's date range, numbered oldest first.

    Incomplete downloads are included.
    """
    entries = parse_pages(attempts).selectExpr(
        *PAGE_KEY, "posexplode(entries) AS (place, line)"
    )
    sessions = evaluate_once(
        entries.select("*", *aliased_exprs(fields=_ENTRY_FIELDS)),
        "download_id",
        page_no="bigint(page_no)",
        item_no="place + 1L",
        session_id="fields.sessionID",
        station_id="fields.stationID",
        connection_time=parse_source_time("fields.connectionTime"),
    )
    filtered = join_lookup(
        sessions, downloads, ["download_id"], spread_by="page_no", lanes=4
    ).filter(
        f"connection_time >= {utc_midnight('start_date')} "
        f"AND connection_time < {utc_midnight('end_date')}"
    )
    in_range = materialize(
        filtered.selectExpr(
            *sessions.columns, "site", "unix_seconds(connection_time) AS arrival"
        ),
        "entries",
    )
    ranked = with_window_measures(
        in_range,
        ["download_id"],
        ["arrival", "page_no", "item_no"],
        earlier=count_before(),
    )
    return ranked.selectExpr(
        "download_id", "earlier + 1 AS place", "site", *sessions.columns[1:]
    )


def _classify_downloads(
    downloads: DataFrame, pages_with_offsets: DataFrame
) -> DataFrame:
    """Classify each download as landed, superseded or failed.

    A download is complete if no page is missing before the first page flagged ``is_last``.
    """
    complete = (
        pages_with_offsets.filter("is_last")
        .groupBy("download_id")
        .agg(
            *aliased_exprs(
                pages="bigint(min(page_no))",
                pages_before="min(pages_before)",
                lines="min(lines_before + entry_count)",
            )
        )
        .filter("pages_before = pages - 1")
    )
    with_counts = downloads.join(complete, "download_id", "left")
    latest = (
        with_counts.filter("pages IS NOT NULL")
        .groupBy(*FILE_KEY)
        .agg(*aliased_exprs(winner="max(struct(started_at, download_id)).download_id"))
    )
    return join_lookup(
        with_counts, latest, FILE_KEY, "download_id", "left", lanes=2
    ).selectExpr(
        *downloads.columns,
        "CASE WHEN pages IS NULL THEN 'failed' WHEN download_id = winner THEN 'landed' "
        "ELSE 'superseded' END AS outcome",
        "pages",
        "lines",
    )
