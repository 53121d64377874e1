"""Facility-level reports, aggregated across units. Events of unknown units are excluded.

The data can be skewed, with one facility holding a large share of all events. Such a facility's
events are pre-aggregated by day before sorting, and events are never self-joined pairwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from idlewatt.functions.dates import days_to_hours
from idlewatt.operators.intervals import (
    compute_boundary_counts,
    count_overlaps,
    length_in_days,
    split_by_period,
)
from idlewatt.operators.rows import union_by_name
from idlewatt.plans.reports.spells import (
    merge_intervals_with_facility,
    compute_unit_totals,
    with_facility,
)
from idlewatt.session import materialize
from idlewatt.sources.star import with_day_range


def compute_monthly_hours(outages: DataFrame, plants: DataFrame) -> DataFrame:
    """Prorate each facility's outage hours across the months in which they occurred.

    A unit's overlapping events count once in ``outage_hours`` but separately in ``active_events``.
    """
    intervals = union_by_name(
        [
            merge_intervals_with_facility(outages, plants).withColumn(
                "is_spell", lit(True)
            ),
            with_facility(with_day_range(outages), plants).withColumn(
                "is_spell", lit(False)
            ),
        ]
    )
    return (
        split_by_period(intervals, "month")
        .groupBy("facility_id", col("period_start").alias("month_start"))
        .agg(
            days_to_hours(F.sum(when(col("is_spell"), length_in_days()))).alias(
                "outage_hours"
            ),
            count_if(~col("is_spell")).alias("active_events"),
        )
    )


def get_longest_events(
    outages: DataFrame, plants: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each facility's longest events with their share of its outage hours.

    Ties go to the more recent event. Only each unit's top ``limit`` events can qualify, so only
    those are joined to their facility. Spark applies each limit on ``place`` both before and after
    the shuffle.
    """

    def get_longest_per_group(events: DataFrame, partition_col: str) -> DataFrame:
        rank_window = Window.partitionBy(partition_col).orderBy(
            desc("duration_hours"), desc("outage_start"), "outage_key"
        )
        ranked = events.withColumn("place", row_number().over(rank_window))
        return ranked.where(col("place") <= limit)

    candidates = with_facility(
        get_longest_per_group(outages, "plant_key"), plants, "generator"
    )
    facility_totals = (
        with_facility(compute_unit_totals(outages), plants)
        .groupBy("facility_id")
        .agg(F.sum("total_hours").alias("facility_hours"))
    )
    return (
        get_longest_per_group(candidates, "facility_id")
        .join(facility_totals, "facility_id")
        .select(
            "facility_id",
            "place",
            "outage_key",
            "generator",
            "outage_start",
            "duration_hours",
            try_divide("duration_hours", "facility_hours").alias("hours_share"),
        )
    )


def compute_outage_spans(outages: DataFrame, plants: DataFrame) -> DataFrame:
    """Return each span of consecutive days on which a facility had at least one unit offline.

    ``peak_units`` is the maximum number of units offline at once, and ``total_loss_days`` counts
    the days on which all of the facility's units were offline.
    """
    unit_intervals = merge_intervals_with_facility(outages, plants)
    preceding_window = (
        Window.partitionBy("facility_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    active_segments = (
        compute_boundary_counts(unit_intervals, ["facility_id"], ["event_count"])
        .withColumn("span", count_if(col("active") == 0).over(preceding_window))
        .where(col("active") > 0)
    )
    unit_counts = plants.groupBy("facility_id").agg(count("*").alias("units"))
    full_outage_days = when(col("active") == col("units"), datediff("next_day", "day"))
    return (
        active_segments.join(unit_counts, "facility_id")
        .groupBy("facility_id", "span")
        .agg(
            F.min("day").alias("first_day"),
            date_sub(F.max("next_day"), 1).alias("last_day"),
            F.sum("event_count").alias("event_count"),
            F.max("active").alias("peak_units"),
            zeroifnull(F.sum(full_outage_days)).cast("int").alias("total_loss_days"),
        )
        .drop("span")
    )


def count_sibling_unit_overlaps(outages: DataFrame, plants: DataFrame) -> DataFrame:
    """For each event, count the overlapping and same-start events of the facility's other units.

    Each count is the facility-wide count minus the count within the event's own unit.
    """
    intervals = with_day_range(outages).select(
        "outage_key", "plant_key", "start_day", "end_day"
    )
    events = materialize(with_facility(intervals, plants))
    site_overlaps = count_overlaps(events, events, ["facility_id"], "site", whole=True)
    return count_overlaps(
        site_overlaps, events, ["plant_key"], "unit", whole=True
    ).select(
        "outage_key",
        "facility_id",
        (col("site.overlapping") - col("unit.overlapping")).alias("overlapping_events"),
        (col("site.same_start") - col("unit.same_start")).alias("same_start_events"),
    )
