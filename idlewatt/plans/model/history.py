"""Merge outage events across snapshots and late-arriving reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    date_sub,
    flatten,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from idlewatt.functions.labels import build_event_columns, outage_id
from idlewatt.operators.intervals import length_in_days, merge_intervals
from idlewatt.operators.joins import lookup_join, prefilter_by_keys
from idlewatt.operators.rows import union_by_name
from idlewatt.plans.model.events import build_unit_intervals
from idlewatt.schemas import UNIT_KEY, UNIT_EVENT_SCHEMA
from idlewatt.session import materialize
from idlewatt.sources.keyed_table import KeyedTable
from idlewatt.sources.star import with_day_range


def open_event_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the event table, keyed by unit so that an upsert replaces all of a unit's events."""
    return KeyedTable(spark, path, UNIT_EVENT_SCHEMA, UNIT_KEY)


def merge_event_history(
    outages: DataFrame, plants: DataFrame, reports: DataFrame
) -> DataFrame:
    """Merge published events and current reports into one event per unit and contiguous outage.

    ``origin`` records the source of an event's days: ``star``, ``raw`` or ``both``.
    """
    units = plants.select(
        "plant_key", col("facility_id").alias("facility"), "generator"
    )
    published = lookup_join(with_day_range(outages), units, ["plant_key"], "inner")
    intervals = union_by_name(
        [
            published.select(
                *UNIT_KEY, "start_day", "end_day", lit(True).alias("in_star")
            ),
            build_unit_intervals(reports).withColumn("in_raw", lit(True)),
        ]
    )
    origin = (
        when(isnull("in_raw"), "star").when(isnull("in_star"), "raw").otherwise("both")
    )
    return merge_intervals(
        intervals, UNIT_KEY, {"in_star": F.max, "in_raw": F.max}
    ).select(
        col("facility").alias("facility_id"),
        "generator",
        *build_event_columns(),
        origin.alias("origin"),
    )


def _get_affected_unit_intervals(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the stored events of the units present in ``intervals``, as day intervals."""
    candidates = prefilter_by_keys(events, intervals, UNIT_KEY, intervals.count())
    affected = candidates.join(
        intervals.select(*UNIT_KEY).distinct(), list(UNIT_KEY), "left_semi"
    )
    return with_day_range(affected).select(
        *UNIT_KEY, "start_day", "end_day", "outage_id"
    )


def compute_event_changes(events: DataFrame, late_reports: DataFrame) -> DataFrame:
    """Return the events created, extended or merged by valid late reports, with the replaced ids.

    Only the stored events of the affected units are needed, not the underlying raw rows.
    """

    def concat_arrays(column: str) -> Column:
        return flatten(collect_list(column))

    late = materialize(build_unit_intervals(late_reports))
    existing = _get_affected_unit_intervals(events, late).withColumns(
        {
            "old_days": length_in_days(),
            "old_events": array(struct("start_day", "outage_id")),
        }
    )
    merged = merge_intervals(
        union_by_name([existing, late]),
        UNIT_KEY,
        {"old_days": F.sum, "old_events": concat_arrays},
    )
    num_replaced = size("old_events")
    change_type = (
        when(num_replaced == 0, "new")
        .when(num_replaced == 1, "extended")
        .otherwise("merged")
    )
    return merged.select(
        *UNIT_KEY,
        col("start_day").alias("first_day"),
        date_sub("end_day", 1).alias("last_day"),
        outage_id(col("facility"), col("generator"), col("start_day")).alias(
            "outage_id"
        ),
        (length_in_days() - zeroifnull("old_days")).cast("int").alias("days_added"),
        sort_array("old_events")["outage_id"].alias("replaced_ids"),
        change_type.alias("change_type"),
    ).where(col("days_added") > 0)


def apply_event_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Upsert changed events, replacing the stored events they contain. This is idempotent."""
    changed = changes.select(
        *UNIT_KEY,
        col("first_day").alias("start_day"),
        date_add("last_day", 1).alias("end_day"),
    )
    existing = _get_affected_unit_intervals(table.read(), changed)
    merged = merge_intervals(union_by_name([existing, changed]), UNIT_KEY)
    table.upsert(merged.select(*UNIT_KEY, *build_event_columns()))


def merge_late_reports(table: KeyedTable, late_reports: DataFrame) -> DataFrame:
    """Merge valid late-arriving reports into the event table and return the changes."""
    changes = materialize(compute_event_changes(table.read(), late_reports))
    apply_event_changes(table, changes)
    return changes
