"""Exact daily counts of units and facilities with an outage, updated as late reports arrive.

The counts are committed atomically with an index of the days already counted for each unit and
facility. A batch adds only the keys missing from the index, so updates are idempotent and the
result doesn't depend on batch order or timing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from idlewatt.operators.day_runs import build_day_masks, mark_known_days
from idlewatt.schemas import DATE, LONG, build_schema
from idlewatt.session import materialize
from idlewatt.sources.day_index import DayIndex
from idlewatt.sources.raw_table import normalize, filter_valid_reports
from idlewatt.sources.tables import empty_table
from idlewatt.sources.versioned import Version, VersionedFolder
from idlewatt.streaming.runner import start_foreach_batch

_TABLE_NAME = "counts"
_COUNTS_SCHEMA = build_schema(period=DATE, units_out=LONG, facilities_out=LONG)

# Identifies a counted entity: either a unit, or a facility (with an empty generator).
_ENTITY_KEY = ("facility", "is_unit", "generator")


def _read_counts(folder: VersionedFolder, version: Version) -> DataFrame:
    return (
        folder.read(_TABLE_NAME, version)
        if version.number
        else empty_table(folder.spark, _COUNTS_SCHEMA)
    )


def update_daily_counts(reports: DataFrame, counts_path: str) -> None:
    """Add valid reports to the stored counts, ignoring any that were already counted."""
    folder = VersionedFolder(reports.sparkSession, counts_path)
    base_version = folder.latest()
    counted_index = DayIndex(folder, base_version, _ENTITY_KEY)
    is_unit = col("is_unit")
    new_keys = materialize(
        reports.withColumn("is_unit", explode(lit([True, False])))
        .withColumn("generator", when(is_unit, col("generator")).otherwise(""))
        .select("period", *_ENTITY_KEY)
        .distinct()
    )
    if counted_index.exists:
        flagged_keys = mark_known_days(
            new_keys, counted_index.masks(), _ENTITY_KEY, "period", "is_counted"
        )
        new_keys = materialize(flagged_keys.where(~col("is_counted")))
    if new_keys.isEmpty():
        return
    totals = (
        _read_counts(folder, base_version)
        .union(new_keys.select("period", is_unit.cast("long"), (~is_unit).cast("long")))
        .groupBy("period")
        .agg(*[F.sum(name).alias(name) for name in _COUNTS_SCHEMA.names[1:]])
    )
    index_parts = counted_index.extended(
        build_day_masks(new_keys, _ENTITY_KEY, "period")
    )
    folder.commit(
        base_version, {_TABLE_NAME: [folder.stage(_TABLE_NAME, totals)], **index_parts}
    )


def keep_daily_counts_current(
    arrivals: DataFrame, counts_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains daily distinct counts of units and facilities."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_daily_counts(batch_df, counts_path)

    return start_foreach_batch(
        filter_valid_reports(normalize(arrivals)), process_batch, counts_path, every
    )


def read_daily_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Read the current counts for every day that has a report."""
    folder = VersionedFolder(spark, counts_path)
    return _read_counts(folder, folder.latest())
