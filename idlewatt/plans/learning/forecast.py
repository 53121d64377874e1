"""Forecast the number of units out on each day."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    cos,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sin,
    stddev_pop,
    transform,
    unix_date,
)

from idlewatt.functions.dates import date_literal
from idlewatt.plans.reports.fleet import count_units_out_by_day
from idlewatt.session import materialize

# Harmonic orders per seasonal period in days: weekly, yearly and the two common refuelling cycles.
# The refuelling cycles omit harmonics that duplicate a yearly frequency.
HARMONICS = {
    7: (1,),
    365.25: (1, 2, 3, 4, 5, 6, 7, 8),
    365.25 * 1.5: (1, 2, 4, 5, 7, 8),
    365.25 * 2: (1, 3, 5, 7, 9),
}

# L2 regularization stabilizes the fit when the history is too short to separate the cycles.
RIDGE_PENALTY = 0.01


def _build_fourier_features(day: Column) -> Column:
    frequencies = [
        2 * math.pi * k / period for period, orders in HARMONICS.items() for k in orders
    ]
    angles = transform(lit(frequencies), lambda frequency: frequency * unix_date(day))
    return array_to_vector(concat(transform(angles, sin), transform(angles, cos)))


def units_out_forecast(
    outages: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the forecast and actual number of units out for each day in a date range.

    Events are aggregated to daily counts, and a ridge regression on Fourier features is trained on
    the days before the range.
    """
    forecast_start = date_literal(first_day)
    day = col("calendar_date")
    counts = materialize(count_units_out_by_day(outages))
    calendar = counts.agg(least(F.min(day), forecast_start).alias("since")).select(
        explode(sequence("since", date_literal(last_day))).alias("calendar_date")
    )
    daily_series = materialize(
        calendar.join(counts, "calendar_date", "left").fillna({"units_out": 0})
    )
    daily_series = daily_series.withColumn("features", _build_fourier_features(day))

    history = daily_series.where(day < forecast_start)
    horizon = daily_series.where(day >= forecast_start)
    label_mean, label_stddev = history.agg(
        avg("units_out"), stddev_pop("units_out")
    ).first()
    if label_stddev:
        # Spark divides the penalty by the label's standard deviation, which grows with fleet size,
        # so scale it up to compensate.
        regression = LinearRegression(
            labelCol="units_out",
            regParam=RIDGE_PENALTY * label_stddev,
            standardization=False,
        )
        horizon = regression.fit(history).transform(horizon)
    else:
        horizon = horizon.withColumn("prediction", lit(label_mean or 0.0))
    return horizon.select(
        day,
        col("units_out").alias("actual_units"),
        greatest(F.round("prediction", 3), lit(0.0)).alias("forecast_units"),
    )
