"""Publish six read-optimized tables in a single atomic commit."""

import functools
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from voltledger.errors import JobFailed
from voltledger.functions.columns import aliased_exprs
from voltledger.marts.catalog import (
    DAILY,
    FACTS,
    LOAD,
    SITES,
    STATIONS,
    UTILIZATION,
    Marts,
    Model,
    StoredMarts,
)
from voltledger.marts.facts import session_facts
from voltledger.marts.load import site_load
from voltledger.marts.quality import (
    build_check_groups,
    describe_failures,
    failed_checks,
    site_balance,
)
from voltledger.marts.sites import site_directory, site_zones
from voltledger.marts.stations import station_dimension, station_utilization
from voltledger.marts.usage import LOCATION_KEY, aggregate_usage
from voltledger.operators.checks import check_key
from voltledger.operators.sizing import estimate_partitions
from voltledger.plans.build import write_models
from voltledger.settings import Limits
from voltledger.sources.scratch import materialize
from voltledger.sources.versions import (
    TARGET_FILE_BYTES,
    Layout,
    VersionedTableSet,
    Version,
)

# Session log queries prune partitions by site and row groups by timestamp. Queries for a single
# station also skip row groups using the bloom filter.
PUBLISHED_LAYOUTS = {
    FACTS: Layout(
        ["site", "-connected_at_utc", "-session_id"],
        across_files=True,
        folder_column="site",
        bloom_column="station_id",
    ),
    LOAD: Layout(LOAD.key, across_files=True),
    DAILY: Layout(DAILY.key),
    UTILIZATION: Layout(["site"]),
    STATIONS: Layout(STATIONS.key),
    SITES: Layout(SITES.key),
}
CONTENTS_SCHEMA = "table_name STRING, site STRING, row_count BIGINT, sessions BIGINT"
# Audit table stored with the six published tables: the per-site totals used to validate a version.
SITE_BALANCE = "site_balance"

# The standard mart checks already cover the keys of the other three tables.
_KEY_CHECK_MODELS = (LOAD, DAILY, SITES)
# Approximate upper bound on the size of the fact and load tables relative to their source sessions.
_GROWTH_FACTOR = 4
_USAGE_MART_BUILDERS = {
    STATIONS: station_dimension,
    UTILIZATION: station_utilization,
    SITES: site_directory,
}
# The site balance columns that hold each table's row count and session count.
_BALANCE_COUNT_COLUMNS = {
    FACTS: ("sessions", "sessions"),
    LOAD: ("intervals", "charging_sessions"),
}


class PartitionedMarts(Marts):
    """Marts built from ``sessions``, with facts and load already range-partitioned for publishing.

    Sessions and interval blocks are shuffled before expansion because they are much smaller than
    the rows derived from them. The station tables, site directory and time zones share one scan of
    the sessions, which runs eagerly in the constructor.
    """

    def __init__(self, sessions: DataFrame):
        super().__init__(session_facts(sessions))
        self._sessions = sessions
        self._usage = materialize(aggregate_usage(self.facts, *LOCATION_KEY), "usage")
        self.zones = site_zones(self._usage)

    def _frame(self, model: Model) -> DataFrame:
        num_partitions = estimate_partitions(
            self.facts, TARGET_FILE_BYTES // _GROWTH_FACTOR
        )
        if model == FACTS:
            sort_keys = "site", desc("connection_time"), desc("session_id")
            return session_facts(
                self._sessions.repartitionByRange(num_partitions, *sort_keys)
            )
        if model == LOAD:
            return site_load(self.facts, ranges=num_partitions, zones=self.zones)
        if model in _USAGE_MART_BUILDERS:
            return _USAGE_MART_BUILDERS[model](self._usage)
        return super()._frame(model)


def publish(
    sessions: DataFrame,
    marts: Marts,
    target: VersionedTableSet,
    limits: Limits = Limits(),
) -> Version:
    """Stage, validate and atomically commit the marts of ``sessions`` (write-audit-publish).

    A duplicate key or failed check raises ``JobFailed``. On any failure, the previous version stays
    current. Each run stages into a new folder, so files from failed runs are never picked up.
    """
    layouts = PUBLISHED_LAYOUTS
    if isinstance(marts, PartitionedMarts):
        layouts = {
            model: replace(layout, across_files=False)
            for model, layout in layouts.items()
        }
    draft = target.replacement()
    try:
        write_models(draft, marts, layouts)
        staged = StoredMarts(draft)
        draft.write(SITE_BALANCE, site_balance(staged))
        _validate_staged_marts(sessions, staged, draft.read(SITE_BALANCE), limits)
    except Exception:
        draft.discard()
        raise
    return draft.commit()


def summarize_published_tables(version: Version) -> DataFrame:
    """Return row and session counts per published table and site."""
    summaries = [
        _summarize_table_by_site(version, model).select(
            *aliased_exprs(table_name=f"'{model.name}'"), "*"
        )
        for model in PUBLISHED_LAYOUTS
    ]
    return functools.reduce(DataFrame.unionByName, summaries)


def _summarize_table_by_site(version: Version, model: Model) -> DataFrame:
    """Return row and session counts per site, reusing any validation totals to avoid a rescan."""
    if model in _BALANCE_COUNT_COLUMNS and SITE_BALANCE in version.tables:
        row_count_col, sessions_col = _BALANCE_COUNT_COLUMNS[model]
        totals = version.read(SITE_BALANCE).filter(f"{row_count_col} IS NOT NULL")
        return totals.select(
            "site", *aliased_exprs(row_count=row_count_col, sessions=sessions_col)
        )
    count_exprs = aliased_exprs(row_count="count(*)", sessions=f"sum({model.sessions})")
    return version.read(model.name).groupBy("site").agg(*count_exprs)


def _validate_staged_marts(
    sessions: DataFrame, staged: Marts, balance: DataFrame, limits: Limits
) -> None:
    checks = build_check_groups(sessions, staged, limits, balance)
    for model in _KEY_CHECK_MODELS:
        checks.append(
            functools.partial(check_key, staged[model], model.key, model.name)
        )
    if failures := failed_checks(sessions.sparkSession, checks):
        raise JobFailed(f"nothing was published: {describe_failures(failures)}")
