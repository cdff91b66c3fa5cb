"""Catalog of mart models: table names, keys and stored precision."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from voltledger.functions.clock import MIN_TIMESTAMP, MAX_TIMESTAMP, QUARTER_SECONDS
from voltledger.functions.numbers import round_half_up
from voltledger.marts.daily import DAY_KEY, daily_site
from voltledger.marts.facts import STAGING_COLUMNS, session_facts
from voltledger.marts.load import LOAD_KEY, local_load, site_load, with_local_slots
from voltledger.marts.sites import site_directory, get_site_date_ranges, site_zones
from voltledger.marts.stations import station_dimension, station_utilization
from voltledger.settings import Thresholds
from voltledger.sources.scratch import materialize
from voltledger.sources.tables import SESSIONS
from voltledger.sources.versions import Version


@dataclass(frozen=True)
class Model:
    """A table's name, key, per-row session count and energy expressions, and stored precision."""

    name: str
    key: tuple[str, ...]
    sessions: str
    energy: str | None
    decimals: dict[str, int] = field(default_factory=dict, compare=False)

    def as_stored(self, df: DataFrame) -> DataFrame:
        if not self.decimals:
            return df
        return df.withColumns(
            {
                name: expr(round_half_up(name, digits))
                for name, digits in self.decimals.items()
            }
        )


STAGING = Model("stg_sessions", ("session_id",), "1L", "kwh_delivered")
FACTS = Model("fct_charging_sessions", ("session_id",), "1L", "kwh_delivered")
DAILY = Model(
    "agg_daily_site",
    DAY_KEY,
    "sessions",
    "energy_kwh",
    {
        "energy_kwh": 3,
        "avg_connected_hours": 3,
        "avg_idle_hours": 3,
        "share_requests_met": 4,
        "share_overstayed": 4,
    },
)
STATIONS = Model(
    "dim_stations", ("station_id",), "sessions", "total_kwh", {"total_kwh": 3}
)
UTILIZATION = Model(
    "agg_station_utilization",
    ("station_id",),
    "sessions",
    None,
    {"occupied_share": 4, "charging_share": 4, "idle_share_of_occupied": 4},
)
LOAD = Model(
    "fct_site_load_15min",
    LOAD_KEY,
    "charging_sessions",
    "energy_kwh",
    {"energy_kwh": 6, "power_kw": 4},
)
SITES = Model("sites", ("site",), "sessions", "energy_kwh", {"energy_kwh": 1})

MART_TABLES = (FACTS, DAILY, STATIONS, UTILIZATION, LOAD)

_MODEL_BUILDERS = {
    STAGING: lambda facts: facts.select(*STAGING_COLUMNS),
    FACTS: lambda facts: facts,
    DAILY: daily_site,
    STATIONS: station_dimension,
    UTILIZATION: station_utilization,
    SITES: site_directory,
}


class Marts:
    """Unrounded models derived lazily from session facts and accessed as ``marts[DAILY]``."""

    def __init__(self, facts: DataFrame):
        self.facts = facts
        self._frames: dict[Model, DataFrame] = {}

    @staticmethod
    def of(sessions: DataFrame, thresholds: Thresholds = Thresholds()) -> Marts:
        return Marts(session_facts(sessions, thresholds))

    @staticmethod
    def from_tables(spark: SparkSession, folder: str) -> Marts:
        """Build the marts from the sessions table in ``folder``."""
        return Marts.of(SESSIONS.read(spark, folder))

    def __getitem__(self, model: Model) -> DataFrame:
        if model not in self._frames:
            self._frames[model] = self._frame(model)
        return self._frames[model]

    def stored(self, model: Model) -> DataFrame:
        """Return a model with its measures rounded to their stored precision."""
        return model.as_stored(self[model])

    @cached_property
    def zones(self) -> DataFrame:
        """Each site's ``timezone``."""
        return site_zones(self.facts)

    @cached_property
    def periods(self) -> DataFrame:
        """Each site's ``timezone``, ``first_date`` and ``last_date``, materialized once."""
        date_ranges = materialize(get_site_date_ranges(self.facts), "sites")
        # Reuse the materialized result for the time zones to avoid another scan.
        self.zones = date_ranges.select("site", "timezone")
        return date_ranges

    def local_load(
        self, since: str = MIN_TIMESTAMP, until: str = MAX_TIMESTAMP
    ) -> DataFrame:
        """Return load intervals starting in [since, until), with their local date and slot."""
        padded_until = f"timestamp_seconds(unix_seconds({until}) + {QUARTER_SECONDS})"
        overlaps_range = (
            f"disconnected_at_utc > {since} AND connected_at_utc < {padded_until}"
        )
        load = local_load(self.facts, only=overlaps_range, zones=self.zones)
        return load.filter(_interval_starts_between(since, until))

    def _frame(self, model: Model) -> DataFrame:
        if model == LOAD:
            return site_load(self.facts, zones=self.zones)
        return _MODEL_BUILDERS[model](self.facts)


class StoredMarts(Marts):
    """Marts read from a built or published version. Missing models are derived from its facts.

    If ``site`` is given, every table is filtered to that site.
    """

    def __init__(self, version: Version, site: str | None = None):
        self.version = version
        self._site = site
        super().__init__(self._read(FACTS))
        if SITES.name in version.tables:
            self.zones = self[SITES].select("site", "timezone")
            self.periods = self[SITES].select(
                "site", "timezone", "first_date", "last_date"
            )

    def stored(self, model: Model) -> DataFrame:
        return (
            self[model] if model.name in self.version.tables else super().stored(model)
        )

    def local_load(
        self, since: str = MIN_TIMESTAMP, until: str = MAX_TIMESTAMP
    ) -> DataFrame:
        return with_local_slots(
            self[LOAD].filter(_interval_starts_between(since, until))
        )

    def _frame(self, model: Model) -> DataFrame:
        if model != FACTS and model.name in self.version.tables:
            return self._read(model)
        return super()._frame(model)

    def _read(self, model: Model) -> DataFrame:
        df = self.version.read(model.name)
        return df if self._site is None else df.filter(col("site") == self._site)


def _interval_starts_between(start: str, end: str) -> str:
    return f"interval_start_utc >= {start} AND interval_start_utc < {end}"
