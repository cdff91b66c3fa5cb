"""Build the five mart tables from the session table and validate the stored output."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame

from voltledger.concurrency import run_concurrently
from voltledger.errors import JobFailed
from voltledger.functions.columns import aliased_exprs
from voltledger.marts.catalog import (
    DAILY,
    FACTS,
    LOAD,
    MART_TABLES,
    STAGING,
    STATIONS,
    UTILIZATION,
    Marts,
    Model,
    StoredMarts,
)
from voltledger.marts.quality import (
    build_check_groups,
    describe_failures,
    failed_checks,
)
from voltledger.settings import Limits, Thresholds
from voltledger.sources.versions import DraftVersion, Layout, VersionedTableSet, Version

FAILED_CHECKS = "failed_checks"

# These layouts need no extra shuffle. Read-optimized layouts are applied at publish time.
BUILD_LAYOUTS = {
    FACTS: Layout(),
    DAILY: Layout(DAILY.key),
    STATIONS: Layout(),
    UTILIZATION: Layout(),
    LOAD: Layout(LOAD.key),
}


def write_models(
    draft: DraftVersion, marts: Marts, layouts: Mapping[Model, Layout]
) -> None:
    """Write the given models concurrently, in their stored form."""

    def write_model(model: Model) -> None:
        draft.write(model.name, marts.stored(model), layouts[model])

    run_concurrently(
        draft.root.spark, *[functools.partial(write_model, model) for model in layouts]
    )


def build_marts(
    sessions: DataFrame,
    target: VersionedTableSet,
    thresholds: Thresholds = Thresholds(),
    limits: Limits = Limits(),
) -> Version:
    """Rebuild the five marts and run all data quality checks. Staging remains a view.

    Marts are committed even if checks fail, so they can be inspected. Failures are recorded in the
    version's notes, which blocks reporting and publishing.
    """
    draft = target.replacement()
    write_models(draft, Marts.of(sessions, thresholds), BUILD_LAYOUTS)
    failures = failed_checks(
        sessions.sparkSession, build_check_groups(sessions, StoredMarts(draft), limits)
    )
    return draft.commit(**{FAILED_CHECKS: failures})


def require_validated_marts(version: Version) -> StoredMarts:
    """Return a build's marts, or raise ``JobFailed`` if any data quality check failed."""
    if version.notes.get(FAILED_CHECKS):
        raise JobFailed(describe_failures(version.notes[FAILED_CHECKS]))
    return StoredMarts(version)


def describe_build(version: Version) -> DataFrame:
    """Return the row count, session count, total energy and failed check count for each model."""
    marts = StoredMarts(version)

    def summarize_model(model: Model) -> DataFrame:
        failure_count = sum(
            check["model"] == model.name for check in version.notes[FAILED_CHECKS]
        )
        return marts[model].agg(
            *aliased_exprs(
                model=f"'{model.name}'",
                row_count="count(*)",
                sessions=f"coalesce(sum({model.sessions}), 0)",
                energy_kwh=(
                    f"coalesce(sum({model.energy}), 0)"
                    if model.energy
                    else "double(NULL)"
                ),
                failed_checks=f"{failure_count}L",
            )
        )

    return functools.reduce(
        DataFrame.unionByName, map(summarize_model, (STAGING, *MART_TABLES))
    )
