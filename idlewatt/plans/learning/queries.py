"""Named machine learning queries over the published outage events.

The default prediction ranges cover the final years of a snapshot that ends in 2021, so predictions
can be backtested against known outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idlewatt.plans.learning import (
    anomalies,
    distributions,
    forecast,
    peer_groups,
    predictions,
)
from idlewatt.sources.dataset import Dataset


def fit_uptime_weibull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each year's uptimes to distinguish early failures from wear-out."""
    return distributions.uptime_weibull(Dataset(spark, data_dir).outages())


def fit_duration_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model to outage durations to separate short trips from long planned outages."""
    return distributions.duration_mixture(Dataset(spark, data_dir).outages())


def predict_long_outage(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 1, 1),
    last_day: date = date(2021, 11, 30),
) -> DataFrame:
    """Predict, as of each outage's start date, the probability that it lasts at least two weeks."""
    return predictions.predict_long_outage_probability(
        Dataset(spark, data_dir).outages(), first_day, last_day
    )


def predict_return_to_service(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 1, 1),
    last_day: date = date(2021, 9, 1),
) -> DataFrame:
    """Predict the days remaining for each active outage as of the first of each month."""
    return predictions.predict_days_to_return(
        Dataset(spark, data_dir).outages(), first_day, last_day
    )


def predict_next_outage(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2021, 1, 1),
    last_day: date = date(2021, 12, 31),
    training_months: int = predictions.RISK_TRAINING_MONTHS,
) -> DataFrame:
    """Predict each unit's monthly probability of a new outage, training on the preceding months."""
    dataset = Dataset(spark, data_dir)
    return predictions.predict_monthly_outage_risk(
        dataset.outages(), dataset.plants(), first_day, last_day, training_months
    )


def forecast_units_out(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2021, 1, 1),
    last_day: date = date(2021, 12, 31),
) -> DataFrame:
    """Forecast the daily number of units out of service one year ahead."""
    return forecast.units_out_forecast(
        Dataset(spark, data_dir).outages(), first_day, last_day
    )


def cluster_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster units into four peer groups by outage frequency and duration."""
    return peer_groups.cluster_peer_groups(Dataset(spark, data_dir).outages())


def unusual_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all outages by deviation from their unit's typical season, spacing and duration."""
    dataset = Dataset(spark, data_dir)
    return anomalies.rank_anomalies(dataset.outages(), dataset.plants())
