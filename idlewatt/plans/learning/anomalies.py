"""Rank outages by how far they deviate from their unit's baseline.

Short trips and long planned outages behave differently, so each unit has a baseline per outage
type. Unit baselines are leave-one-out: an event is compared with the unit's *other* events of the
same type, so an outlier can't mask itself by skewing the baseline. The fleet baseline acts as a
prior for units with little history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    desc,
    element_at,
    exp,
    greatest,
    lag,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from idlewatt.operators.joins import lookup_join
from idlewatt.operators.numbering import add_row_numbers
from idlewatt.plans.learning.unit_record import is_long
from idlewatt.session import materialize
from idlewatt.sources.star import with_day_range

# Weight of the fleet prior, as an equivalent number of the unit's own events.
FLEET_PRIOR_WEIGHT = 4

# Lower bound on a baseline's standard deviation, on the log scale (about 10%).
MIN_STDDEV = 0.1

_BASELINE_KEY = ["plant_key", "is_long"]
_METRIC_COLUMNS = ("log_hours", "log_spacing")
_MONTHS = range(1, 13)


def _compute_event_metrics(outages: DataFrame) -> DataFrame:
    events = with_day_range(outages).select(
        "outage_key",
        "plant_key",
        "start_day",
        "duration_hours",
        is_long().alias("is_long"),
    )
    previous_start = lag("start_day").over(
        Window.partitionBy(*_BASELINE_KEY).orderBy("start_day")
    )
    spacings = (
        events.select(*_BASELINE_KEY, "start_day")
        .distinct()
        .withColumn("days_since_similar", datediff("start_day", previous_start))
    )
    return lookup_join(events, spacings, [*_BASELINE_KEY, "start_day"]).withColumns(
        {
            "log_hours": log("duration_hours"),
            "log_spacing": log("days_since_similar"),
            "month": F.month("start_day"),
        }
    )


def _with_baseline_stats(events: DataFrame, plants: DataFrame) -> DataFrame:
    """Add the unit IDs and the sufficient statistics of the ``unit`` and ``fleet`` baselines."""
    agg_exprs = {f"month_{month}": count_if(col("month") == month) for month in _MONTHS}
    agg_exprs["events"] = count("*")
    for metric in _METRIC_COLUMNS:
        value = col(metric)
        agg_exprs[f"{metric}_count"] = count(value)
        agg_exprs[f"{metric}_sum"] = F.sum(value)
        agg_exprs[f"{metric}_squares"] = F.sum(value * value)

    unit_stats = events.groupBy(*_BASELINE_KEY).agg(
        struct(*[expr.alias(name) for name, expr in agg_exprs.items()]).alias("unit")
    )
    fleet_stats = unit_stats.groupBy("is_long").agg(
        struct(*[F.sum(f"unit.{name}").alias(name) for name in agg_exprs]).alias(
            "fleet"
        )
    )
    unit_stats_with_ids = lookup_join(
        unit_stats,
        plants.select("plant_key", "facility_id", "generator"),
        ["plant_key"],
    )
    # Broadcast the fleet statistics, which have only one row for each of the two outage types.
    return lookup_join(events, unit_stats_with_ids, _BASELINE_KEY).join(
        broadcast(fleet_stats), "is_long"
    )


def _estimate_mean_and_stddev(metric: str) -> tuple[Column, Column]:
    """Return a metric's leave-one-out mean and standard deviation, shrunk toward the fleet's."""
    value = col(metric)
    other_count = col(f"unit.{metric}_count") - value.isNotNull().cast("int")

    def smoothed_mean(stat_name: str, event_value: Column) -> Column:
        fleet_mean = try_divide(f"fleet.{metric}_{stat_name}", f"fleet.{metric}_count")
        other_sum = zeroifnull(f"unit.{metric}_{stat_name}") - zeroifnull(event_value)
        return (other_sum + FLEET_PRIOR_WEIGHT * fleet_mean) / (
            other_count + FLEET_PRIOR_WEIGHT
        )

    mean = smoothed_mean("sum", value)
    variance = smoothed_mean("squares", value * value) - mean * mean
    return mean, sqrt(greatest(variance, lit(MIN_STDDEV**2)))


def _gaussian_anomaly_score(metric: str) -> Column:
    mean, stddev = _estimate_mean_and_stddev(metric)
    return zeroifnull(F.pow((col(metric) - mean) / stddev, 2) / 2)


def _seasonal_anomaly_score() -> Column:
    """Score how much rarer the event's month is for the unit than an average month."""

    def count_others_in_month(baseline: str) -> Column:
        return (
            array(*[f"{baseline}.month_{month}" for month in _MONTHS])[col("month") - 1]
            - 1
        )

    fleet_share = (count_others_in_month("fleet") + 1) / (
        col("fleet.events") - 1 + len(_MONTHS)
    )
    unit_share = (count_others_in_month("unit") + FLEET_PRIOR_WEIGHT * fleet_share) / (
        col("unit.events") - 1 + FLEET_PRIOR_WEIGHT
    )
    return greatest(-log(unit_share * len(_MONTHS)), lit(0.0))


def rank_anomalies(outages: DataFrame, plants: DataFrame) -> DataFrame:
    """Score every event and rank by descending anomaly score.

    Each ``*_surprise`` column is the negative log-likelihood ratio of the event to a typical one,
    for duration, time since the previous event of the same type, or season. ``score`` is their sum
    and ``main_reason`` names the largest.
    """
    component_scores = {
        "duration": _gaussian_anomaly_score("log_hours"),
        "spacing": _gaussian_anomaly_score("log_spacing"),
        "season": _seasonal_anomaly_score(),
    }
    score_columns = [f"{reason}_surprise" for reason in component_scores]
    max_score_position = array_position(
        array(*score_columns), greatest(*score_columns)
    ).cast("int")
    scored = (
        _with_baseline_stats(materialize(_compute_event_metrics(outages)), plants)
        .select(
            "outage_key",
            "plant_key",
            "facility_id",
            "generator",
            "start_day",
            "duration_hours",
            exp(_estimate_mean_and_stddev("log_hours")[0]).alias("usual_hours"),
            "days_since_similar",
            exp(_estimate_mean_and_stddev("log_spacing")[0]).alias(
                "usual_days_between"
            ),
            *[
                score.alias(f"{reason}_surprise")
                for reason, score in component_scores.items()
            ],
        )
        .withColumn("score", F.round(sum(map(col, score_columns)), 6))
        .withColumn(
            "main_reason", element_at(lit(list(component_scores)), max_score_position)
        )
    )
    return add_row_numbers(scored, [desc("score"), "outage_key"], "place").select(
        "place", *scored.columns
    )
