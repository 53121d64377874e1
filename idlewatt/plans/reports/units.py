"""Unit-level availability and reliability reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from idlewatt.functions.dates import days_to_hours, days_in_year
from idlewatt.operators.intervals import length_in_days, split_by_period
from idlewatt.operators.joins import lookup_join
from idlewatt.plans.reports.spells import merge_unit_intervals
from idlewatt.sources.star import StarSchema, with_day_range


def compute_yearly_availability(star: StarSchema) -> DataFrame:
    """Compute each unit's outage days and availability for every year in the date dimension."""
    years = star.dim_date.agg(collect_set("year")).scalar()
    days_by_year_df = (
        split_by_period(merge_unit_intervals(star.fact_outage), "year")
        .groupBy("plant_key", F.year("period_start").cast("long").alias("year"))
        .agg(F.sum(length_in_days()).cast("int").alias("days"))
        .groupBy("plant_key")
        .agg(
            map_from_entries(collect_list(struct("year", "days"))).alias("days_by_year")
        )
    )

    def get_outage_days(year: Column) -> Column:
        return zeroifnull(try_element_at("days_by_year", year))

    year = col("year")
    yoy_change = when(
        array_contains("years", year - 1),
        get_outage_days(year) - get_outage_days(year - 1),
    )
    return (
        star.dim_plant.join(days_by_year_df, "plant_key", "left")
        .withColumn("years", years)
        .withColumn("year", explode("years"))
        .select(
            "plant_key",
            "facility_id",
            "generator",
            year,
            get_outage_days(year).alias("days_out"),
            (1 - get_outage_days(year) / days_in_year(year)).alias("availability"),
            yoy_change.alias("days_out_change"),
        )
    )


def compute_reliability_metrics(outages: DataFrame) -> DataFrame:
    """Compute each unit's mean and maximum time to restore, and mean time between outages."""
    outage_count = count("*")
    uptime_days = datediff(F.max("end_day"), F.min("start_day")) - F.sum(
        length_in_days()
    )
    return (
        merge_unit_intervals(outages)
        .groupBy("plant_key")
        .agg(
            outage_count.alias("outage_count"),
            days_to_hours(avg(length_in_days())).alias("mean_down_hours"),
            days_to_hours(F.max(length_in_days())).alias("max_down_hours"),
            try_divide(days_to_hours(uptime_days), outage_count - 1).alias(
                "mean_up_hours"
            ),
        )
    )


def compute_trailing_outage_stats(
    outages: DataFrame, window_days: int = 365
) -> DataFrame:
    """Compute the unit's outage statistics over the trailing window before each event's start.

    Each start day is attributed the outage days between it and the unit's next start day. A
    window's outage days are the sum over its start days, plus any carryover from earlier events.
    """
    events_df = with_day_range(outages).select(
        "outage_key",
        "plant_key",
        unix_date("start_day").alias("start"),
        unix_date("end_day").alias("end"),
    )
    start = col("start")
    unit_window = Window.partitionBy("plant_key").orderBy(start)
    trailing_window = unit_window.rangeBetween(-window_days, -1)
    history_window = unit_window.rangeBetween(
        Window.unboundedPreceding, -window_days - 1
    )

    attributed_days = (
        least(F.max("end").over(unit_window), lead(start).over(unit_window)) - start
    )
    window_start = start - window_days
    carryover_end = least(
        greatest(F.max("end").over(history_window), window_start),
        F.min(start).over(trailing_window),
        start,
    )
    outage_days = (
        zeroifnull(F.sum("credited").over(trailing_window))
        + carryover_end
        - window_start
    )
    stats_df = (
        events_df.groupBy("plant_key", start)
        .agg(count("*").alias("events"), F.max("end").alias("end"))
        .withColumn("credited", attributed_days)
        .select(
            "plant_key",
            start,
            zeroifnull(F.sum("events").over(trailing_window)).alias("prior_events"),
            outage_days.cast("int").alias("prior_days_out"),
            (start - lag(start).over(unit_window)).alias("days_since_previous"),
        )
    )
    return lookup_join(events_df, stats_df, ["plant_key", "start"]).select(
        "outage_key",
        "plant_key",
        "prior_events",
        "prior_days_out",
        "days_since_previous",
    )
