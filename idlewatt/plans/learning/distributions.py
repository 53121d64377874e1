"""Fit distributions to the time between outages and to outage duration.

Both are whole days, so Spark aggregates the events into a frequency table whose size is bounded by
the date range, not the number of events. Fitting those counts is equivalent to fitting the events.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lead,
    log,
    year,
)

from idlewatt.plans.learning import likelihood
from idlewatt.plans.reports.spells import merge_unit_intervals

cloudpickle.register_pickle_by_value(likelihood)

_WEIBULL_SCHEMA = (
    "year int, completed bigint, censored bigint, shape double, scale_days double"
)
_MIXTURE_SCHEMA = (
    "component string, weight double, log_mean double, log_deviation double"
)


def uptime_weibull(outages: DataFrame) -> DataFrame:
    """Fit a Weibull distribution to the uptime intervals that start in each year.

    A shape below 1 indicates early failures, and above 1 wear-out. The uptime after a unit's last
    outage is right-censored at the end of the snapshot. Years with fewer than two distinct
    uncensored durations get null parameters.
    """
    snapshot_end = outages.agg(F.max("outage_end").cast("date")).scalar()
    next_start = lead("start_day").over(
        Window.partitionBy("plant_key").orderBy("start_day")
    )
    return (
        merge_unit_intervals(outages)
        .withColumn("next_start", next_start)
        .withColumn("days", datediff(coalesce("next_start", snapshot_end), "end_day"))
        .where(col("days") > 0)
        .groupBy(year("end_day").alias("year"), "days")
        .agg(
            count("next_start").alias("completed"),
            count_if(isnull("next_start")).alias("censored"),
        )
        .groupBy("year")
        .applyInPandas(likelihood.weibull, _WEIBULL_SCHEMA)
    )


def duration_mixture(outages: DataFrame) -> DataFrame:
    """Fit a two-component log-normal mixture to separate short trips from long planned outages."""
    return (
        outages.where(col("duration_hours") > 0)
        .groupBy(log("duration_hours").alias("log_hours"))
        .count()
        .groupBy()
        .applyInPandas(likelihood.lognormal_mixture, _MIXTURE_SCHEMA)
    )
