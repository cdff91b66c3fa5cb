"""Entry points that train and apply each model on the sessions table in an input folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from voltledger.learning import faults, forecast, mixture, predictions, shapes
from voltledger.marts.facts import with_fact_columns
from voltledger.marts.load import local_load
from voltledger.sources.tables import SESSIONS

TRAINING_END = datetime(2024, 3, 1, tzinfo=UTC)
FORECAST_START = datetime(2024, 3, 18, tzinfo=UTC)


def _read_facts(spark: SparkSession, folder: str) -> DataFrame:
    return with_fact_columns(SESSIONS.read(spark, folder))


def predict_stay(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return each session's stay duration as predicted at plug-in, with the actual duration."""
    return predictions.predict_stay(_read_facts(spark, folder), cutoff)


def predict_energy(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return each session's energy as predicted at plug-in, with the actual energy delivered."""
    return predictions.predict_energy(_read_facts(spark, folder), cutoff)


def predict_unmet_request(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return the risk at plug-in that an energy request is not met, with the actual outcome."""
    return predictions.predict_unmet_request(_read_facts(spark, folder), cutoff)


def predict_overstay(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return the risk at plug-in that a car overstays after charging, with the actual outcome."""
    return predictions.predict_overstay(_read_facts(spark, folder), cutoff)


def impute_charging_hours(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Estimate charging hours for sessions that lack a charging end time."""
    return predictions.impute_charging_hours(_read_facts(spark, folder), cutoff)


def forecast_site_load(
    spark: SparkSession, folder: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Return each site's forecast and actual hourly energy for the week from ``start``."""
    return forecast.forecast_site_load(_read_facts(spark, folder), start)


def site_load_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Group sites into four clusters by daily load shape."""
    return shapes.site_load_shapes(local_load(_read_facts(spark, folder)))


def session_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a four-component Gaussian mixture over arrival time, stay duration and energy."""
    return mixture.session_mixture(_read_facts(spark, folder))


def station_fault_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how far each station's power and failure rate have drifted from its own baseline."""
    return faults.station_fault_scores(_read_facts(spark, folder))
