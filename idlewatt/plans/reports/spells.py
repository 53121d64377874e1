"""Shared report helpers: facility lookups, unit totals and merged outage intervals (spells)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from idlewatt.operators.intervals import merge_intervals
from idlewatt.operators.joins import lookup_join
from idlewatt.sources.star import with_day_range


def with_facility(df: DataFrame, plants: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``facility_id`` and ``extra_cols`` from the unit dimension, dropping unmatched rows."""
    return lookup_join(
        df,
        plants.select("plant_key", "facility_id", *extra_cols),
        ["plant_key"],
        "inner",
    )


def compute_unit_totals(outages: DataFrame) -> DataFrame:
    """Aggregate ``total_hours`` and ``outage_events`` per unit."""
    return outages.groupBy("plant_key").agg(
        F.sum("duration_hours").alias("total_hours"), count("*").alias("outage_events")
    )


def merge_unit_intervals(outages: DataFrame) -> DataFrame:
    """Merge each unit's overlapping or adjacent events into intervals with an ``event_count``.

    Duplicate daily rows split some published events into two overlapping events. Merging them
    avoids double-counting a unit's outage days.
    """
    events = with_day_range(outages).withColumn("event_count", lit(1))
    return merge_intervals(events, ["plant_key"], {"event_count": F.sum})


def merge_intervals_with_facility(
    outages: DataFrame, plants: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return each unit's merged outage intervals with its ``facility_id``.

    The number of intervals per unit is bounded by the date range, so a plain join is safe from
    skew and can reuse their partitioning.
    """
    return merge_unit_intervals(outages).join(
        plants.select("plant_key", "facility_id"), "plant_key", how
    )
