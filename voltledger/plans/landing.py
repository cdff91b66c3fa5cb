"""Land completed downloads as raw files."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from voltledger.functions.columns import text_literal
from voltledger.ingest.pages import AssembledDownloads, assemble_downloads
from voltledger.sources.raw_folder import RawFolder
from voltledger.sources.versions import VersionedTableSet

DOWNLOAD_OUTCOMES = "download_outcomes"

log = logging.getLogger(__name__)


def select_downloads(
    downloads: DataFrame,
    site: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter to the downloads for ``site`` whose requested date range overlaps ``[start, end)``."""
    if site is not None:
        downloads = downloads.filter(f"site = {text_literal(site)}")
    if start:
        downloads = downloads.filter(f"end_date > DATE '{start}'")
    if end:
        downloads = downloads.filter(f"start_date < DATE '{end}'")
    return downloads


def land(
    downloads: DataFrame,
    attempts: DataFrame,
    raw_folder: RawFolder,
    outcome_tables: VersionedTableSet,
) -> AssembledDownloads:
    """Write the latest complete download of each file and record every download's outcome.

    A failed download does not fail the job or overwrite an existing file with the same name.
    """
    assembled = assemble_downloads(downloads, attempts)
    raw_folder.write(assembled.files, assembled.lines)
    counts = dict(assembled.outcomes.groupBy("outcome").count().collect())
    draft = outcome_tables.replacement()
    draft.write(DOWNLOAD_OUTCOMES, assembled.outcomes)
    version = draft.commit(**counts)
    if "failed" in counts:
        log.warning(
            "%d incomplete download(s), listed in %s", counts["failed"], version.path
        )
    return assembled
