"""The scheduled refresh: land, ingest, build with checks, and report."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from voltledger.errors import JobFailed
from voltledger.plans.lease import exclusive_run
from voltledger.plans.warehouse import Warehouse

MAX_RETRIES = 2

log = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse,
    downloads: DataFrame,
    attempts: DataFrame,
    run_id: str,
    retry_seconds: float = 600,
) -> None:
    """Run the four stages in order while holding an exclusive lock on the warehouse.

    A failing stage is retried twice before the run aborts, leaving the previous report in place.
    Calling again with the same ``run_id`` resumes at that stage; any other call starts from the
    beginning. Progress is also reset after a data quality failure (``JobFailed``) or when a
    resumed stage fails again, since the run can then only succeed with corrected input.
    """
    stages = {
        "land": lambda: warehouse.land(downloads, attempts),
        "ingest": warehouse.ingest,
        "build": warehouse.build,
        "report": lambda: warehouse.report(run_id),
    }
    progress = warehouse.tables("refresh")
    with exclusive_run(progress.root):
        last_run = progress.latest().notes
        resumed_stages = last_run["pending"] if last_run.get("run_id") == run_id else []
        pending = resumed_stages or list(stages)
        while pending:
            try:
                _run_with_retries(pending[0], stages[pending[0]], retry_seconds)
            except Exception as error:
                if isinstance(error, JobFailed) or pending == resumed_stages:
                    progress.replacement().commit(run_id=run_id, pending=[])
                raise
            pending = pending[1:]
            progress.replacement().commit(run_id=run_id, pending=pending)


def _run_with_retries(
    name: str, stage: Callable[[], object], retry_seconds: float
) -> None:
    for retries_left in range(MAX_RETRIES, -1, -1):
        try:
            stage()
            return
        except Exception:
            if not retries_left:
                raise
            log.warning("stage %s failed and is tried again", name, exc_info=True)
            time.sleep(retry_seconds)
