"""Analytics query entry points. Each reads the sessions table from an input folder."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.analytics import (
    accounts,
    demand,
    estimates,
    occupancy,
    roaming,
    service,
    stations,
    trends,
)
from voltledger.marts.facts import with_fact_columns
from voltledger.marts.load import build_load_curve, local_load
from voltledger.sources.tables import SESSIONS


def _read_facts(spark: SparkSession, folder: str) -> DataFrame:
    return with_fact_columns(SESSIONS.read(spark, folder))


def monthly_demand_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's peak 15-minute demand per month, the basis for demand charges."""
    return demand.monthly_demand_peaks(local_load(_read_facts(spark, folder)))


def peak_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions contributing to each monthly demand peak, with their slack time."""
    facts = _read_facts(spark, folder)
    return demand.peak_contributors(
        facts, demand.monthly_demand_peaks(local_load(facts))
    )


def coincident_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each site's contribution to the monthly network peak with its own peak."""
    return demand.coincident_peak(build_load_curve(_read_facts(spark, folder)))


def load_duration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's power percentiles over time and the energy drawn above each one."""
    return demand.load_duration_curve(build_load_curve(_read_facts(spark, folder)))


def occupancy_15min(spark: SparkSession, folder: str) -> DataFrame:
    """Return connected, charging and idle occupancy per site and 15-minute interval."""
    return occupancy.occupancy_curve(_read_facts(spark, folder))


def full_site_blocking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's time at full capacity and how much of it idle vehicles blocked."""
    return occupancy.full_site_blocking(_read_facts(spark, folder))


def energy_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's daily energy with a rolling seven-day total and week-over-week ratio."""
    return trends.energy_trend(_read_facts(spark, folder))


def network_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly operating totals at the station cluster, site and network levels."""
    return trends.network_rollup(_read_facts(spark, folder))


def arrival_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return arrival counts and mean connected time by site, weekday and hour."""
    return trends.arrival_heatmap(_read_facts(spark, folder))


def station_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping sessions at the same station, which inflate utilization."""
    return stations.station_overlaps(_read_facts(spark, folder))


def station_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize gaps between sessions. Short gaps suggest queuing behind idle vehicles."""
    return stations.station_turnover(_read_facts(spark, folder))


def silent_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find stations inactive for a week or more, with the site's session count in that period."""
    return stations.silent_stations(_read_facts(spark, folder))


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each station's site and parking space."""
    return stations.station_history(_read_facts(spark, folder))


def driver_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each identified driver's home site, usage, idle time and share of requests met."""
    return accounts.driver_profiles(_read_facts(spark, folder))


def driver_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for each site's cohorts of new drivers."""
    return accounts.driver_retention(_read_facts(spark, folder))


def repeat_overstayers(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive sessions in which a driver overstayed after charging finished."""
    return accounts.repeat_overstayers(_read_facts(spark, folder))


def departure_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare drivers' requested and actual departure times."""
    return service.departure_accuracy(SESSIONS.read(spark, folder))


def unmet_request_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Return unmet request counts and energy shortfall by site and cause."""
    return service.unmet_request_causes(_read_facts(spark, folder))


def approx_active_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct drivers over a trailing 28-day window for each day."""
    return estimates.active_drivers(_read_facts(spark, folder))


def approx_stay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of connected time, charging time and delivered energy."""
    return estimates.stay_percentiles(_read_facts(spark, folder))


def approx_heavy_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: accounts with a large share of a site's identified sessions."""
    return estimates.heavy_drivers(_read_facts(spark, folder))


def site_roaming_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group sites that share drivers, so that their capacity can be planned together."""
    return roaming.roaming_groups(_read_facts(spark, folder))
