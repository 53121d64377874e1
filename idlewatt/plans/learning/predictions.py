"""Predict outage durations and the risk of future outages.

Each job trains on data before ``first_day`` and predicts from ``first_day`` to ``last_day``. The
output includes the actual outcome for each prediction, so it can be used to evaluate accuracy.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    dayofyear,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log2,
    percentile,
    sequence,
    trunc,
    weekday,
    when,
)

from idlewatt.functions.dates import date_literal
from idlewatt.operators.intervals import length_in_days
from idlewatt.operators.joins import lookup_join
from idlewatt.plans.learning.scorecard import BinnedFeature, Scorecard, bin_feature
from idlewatt.plans.learning.unit_record import (
    LONG_OUTAGE_DAYS,
    is_long,
    compute_unit_history,
)
from idlewatt.session import materialize
from idlewatt.sources.star import with_day_range

DAYS_PER_MONTH = 365.25 / 12

# Prediction horizon. Remaining days are capped at this value.
HORIZON_DAYS = 90

# Groups with fewer daily samples than this fall back to the median of a coarser group.
MIN_DAYS_PER_MEDIAN = 20

RISK_TRAINING_MONTHS = 36


def _build_start_rate_feature() -> BinnedFeature:
    """Bin a unit's annual outage rate on a log scale, smoothed with a prior of two starts in one year."""
    starts_per_year = (col("starts") + 2) / (col("days_observed") / 365 + 1)
    return bin_feature(log2(starts_per_year) * 2, 0, 8)


def _generate_month_starts(
    first_day: date, last_day: date, lookback_months: int = 0
) -> Column:
    """Return an array of the month start dates in a range, extended back by ``lookback_months``."""
    first_month = (
        first_day.year * 12 + first_day.month - (first_day.day == 1) - lookback_months
    )
    months = range(first_month, last_day.year * 12 + last_day.month)
    month_starts = [
        date(month // 12, month % 12 + 1, 1).isoformat() for month in months
    ]
    return lit(month_starts).cast("array<date>")


def _with_long_probability(outages: DataFrame, first_day: date) -> DataFrame:
    """Add unit history as of each event's start and the predicted ``probability`` of a long outage."""
    events = with_day_range(outages).withColumn("as_of", col("start_day"))
    projected_df = events.select(
        "outage_key", "plant_key", "as_of", "end_day", "duration_hours"
    )
    features_df = materialize(
        lookup_join(
            projected_df, compute_unit_history(outages, events), ["plant_key", "as_of"]
        )
    ).withColumnRenamed("as_of", "start_day")
    days_since_long = col("days_since_long")
    features = [
        bin_feature((dayofyear("start_day") - 1) * 24 / 366, 0, 23),
        bin_feature(weekday("start_day"), 0, 6),
        bin_feature(F.round(days_since_long / DAYS_PER_MONTH), 0, 26),
        bin_feature(
            F.abs(days_since_long - col("long_cycle_days")) / DAYS_PER_MONTH, 0, 3
        ),
        bin_feature(log2("days_since_end"), 0, 5),
        _build_start_rate_feature(),
    ]
    train_df = features_df.where(
        date_add("start_day", LONG_OUTAGE_DAYS) < date_literal(first_day)
    )
    model = Scorecard.fit(train_df, features, is_long())
    return features_df.withColumn("probability", model.probability())


def predict_long_outage_probability(
    outages: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Predict, as of each outage's start date, the probability that it lasts at least two weeks."""
    starts_in_range = col("start_day").between(
        date_literal(first_day), date_literal(last_day)
    )
    events = _with_long_probability(outages, first_day).where(starts_in_range)
    return events.select("outage_key", is_long().alias("is_long"), "probability")


def _with_outlook(active_outages: DataFrame) -> DataFrame:
    """Add an ``outlook`` category and a ``progress`` value in days to active outages.

    If an outage is expected to be long and its unit has had a long outage before, progress is its
    age minus the unit's average long outage duration. Otherwise, progress is its age.
    """
    age = col("days_so_far")
    is_expected_long = col("looked_long") | (age >= LONG_OUTAGE_DAYS)
    has_baseline = is_expected_long & isnotnull("usual_days")
    progress = when(has_baseline, age - col("usual_days")).otherwise(age)
    horizon = lit(HORIZON_DAYS)
    return active_outages.withColumns(
        {
            "outlook": when(has_baseline, "usual")
            .when(is_expected_long, "long")
            .otherwise("short"),
            "progress": greatest(least(progress, horizon), -horizon),
        }
    )


def _compute_median_days_remaining(events: DataFrame, first_day: date) -> DataFrame:
    """Compute the median days remaining by outlook and progress, and by outlook alone.

    Each day that begins with an outage active is a training sample, provided its prediction
    horizon ends before ``first_day``.
    """
    age_at_cutoff = datediff(
        date_sub(date_literal(first_day), HORIZON_DAYS + 1), "start_day"
    )
    daily_samples = (
        events.groupBy(
            "looked_long",
            "usual_days",
            length_in_days().alias("days"),
            least(length_in_days() - 1, age_at_cutoff).alias("last_age"),
        )
        .count()
        .where(col("last_age") >= 1)
        .withColumn("days_so_far", explode(sequence(lit(1), "last_age")))
    )
    days_remaining = least(col("days") - col("days_so_far"), lit(HORIZON_DAYS))
    return materialize(
        _with_outlook(daily_samples)
        .groupingSets([["outlook", "progress"], ["outlook"]], "outlook", "progress")
        .agg(
            percentile(days_remaining, 0.5, col("count")).alias("median"),
            F.sum("count").alias("examples"),
        )
        .where((col("examples") >= MIN_DAYS_PER_MEDIAN) | isnull("progress"))
        .drop("examples")
    )


def predict_days_to_return(
    outages: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Predict the days remaining for each active outage as of the first of each month."""
    events = _with_long_probability(outages, first_day).withColumns(
        {
            "looked_long": col("probability") >= 0.5,
            "usual_days": F.round("long_days").cast("int"),
        }
    )
    medians = _compute_median_days_remaining(events, first_day)
    fallback_medians = medians.where(isnull("progress")).select(
        "outlook", col("median").alias("broad")
    )

    as_of = col("as_of")
    active_outages = (
        events.where(F.last_day("start_day") < date_sub("end_day", 1))
        .withColumn("as_of", explode(_generate_month_starts(first_day, last_day)))
        .where((col("start_day") < as_of) & (as_of < col("end_day")))
        .withColumn("days_so_far", datediff(as_of, "start_day"))
    )
    # Safe to broadcast: there are only three outlooks, and progress is clamped to +/- HORIZON_DAYS.
    return (
        _with_outlook(active_outages)
        .join(broadcast(medians), ["outlook", "progress"], "left")
        .join(broadcast(fallback_medians), "outlook", "left")
        .select(
            as_of,
            "outage_key",
            "days_so_far",
            least(datediff("end_day", as_of), lit(HORIZON_DAYS)).alias("actual_days"),
            coalesce("median", "broad", lit(1.0)).alias("predicted_days"),
        )
    )


def predict_monthly_outage_risk(
    outages: DataFrame,
    plants: DataFrame,
    first_day: date,
    last_day: date,
    training_months: int = RISK_TRAINING_MONTHS,
) -> DataFrame:
    """Predict each unit's monthly probability of a new outage, using only data from before the month.

    The model trains on all units over the ``training_months`` before ``first_day``. Earlier events
    still contribute to the unit history features, which need several years of data to stabilize.
    """
    join_keys = ["plant_key", "as_of"]
    months = _generate_month_starts(first_day, last_day, training_months)
    unit_months = plants.select("plant_key", explode(months).alias("as_of"))
    outage_months = outages.select(
        "plant_key",
        trunc(col("outage_start").cast("date"), "month").alias("as_of"),
        lit(True).alias("had_outage"),
    ).distinct()
    history_df = compute_unit_history(outages, unit_months).join(
        outage_months, join_keys, "left"
    )
    features_df = materialize(history_df.fillna({"had_outage": False}))

    days_since_long = col("days_since_long")
    features = [
        bin_feature(F.month("as_of"), 1, 12),
        bin_feature(days_since_long / DAYS_PER_MONTH, 14, 26),
        bin_feature((days_since_long - col("long_cycle_days")) / DAYS_PER_MONTH, -3, 1),
        bin_feature(when(~col("is_out"), log(4.0, "days_since_end")), 0, 4),
        _build_start_rate_feature(),
    ]
    train_df = features_df.where(F.last_day("as_of") < date_literal(first_day))
    model = Scorecard.fit(train_df, features, col("had_outage"))
    return features_df.where(col("as_of") >= date_literal(first_day)).select(
        "plant_key",
        col("as_of").alias("month_start"),
        "had_outage",
        model.probability().alias("probability"),
    )
