"""Integrity checks for a published star schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from idlewatt.operators.joins import lookup_join, find_duplicate_keys
from idlewatt.operators.rows import union_by_name
from idlewatt.sources.star import StarSchema


def _find_unmerged_events(outages: DataFrame) -> DataFrame:
    """Return events that start at or before the end of an earlier event of the same unit.

    Among events with the same unit and start, only the one with the lowest key can be valid.
    """
    unit_start_cols = ["plant_key", "outage_start"]
    preceding_window = (
        Window.partitionBy("plant_key")
        .orderBy("outage_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    conflicting_starts = (
        outages.groupBy(*unit_start_cols)
        .agg(
            F.min("outage_key").alias("first_key"),
            F.max("outage_end").alias("last_end"),
            count("*").alias("events"),
        )
        .withColumn(
            "is_reached",
            col("outage_start") <= F.max("last_end").over(preceding_window),
        )
        .where(col("is_reached") | (col("events") > 1))
    )
    return lookup_join(outages, conflicting_starts, unit_start_cols, "inner").where(
        col("is_reached") | (col("outage_key") > col("first_key"))
    )


def find_integrity_violations(star: StarSchema) -> DataFrame:
    """Return one row per event and violated rule. An empty result means all checks passed."""
    outages = star.fact_outage
    duplicate_ids = find_duplicate_keys(outages, ["outage_id"])
    violations_by_rule = {
        "no_plant": lookup_join(outages, star.dim_plant, ["plant_key"], "left_anti"),
        "no_date": lookup_join(outages, star.dim_date, ["date_key"], "left_anti"),
        "repeated_id": lookup_join(outages, duplicate_ids, ["outage_id"], "left_semi"),
        "not_collapsed": _find_unmerged_events(outages),
    }
    return union_by_name(
        events.select("outage_key", "plant_key", lit(rule).alias("problem"))
        for rule, events in violations_by_rule.items()
    )
