"""Display names, ids and timestamps for units and outage events."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, datediff, lit

from idlewatt.functions.dates import days_to_hours, date_key, start_of_day


def unit_name(generator: Column) -> Column:
    """Return a generator's display label, such as ``Unit 2``."""
    return concat(lit("Unit "), generator)


def outage_id(facility: Column, generator: Column, start_day: Column) -> Column:
    """Return the event id, ``facility-generator-YYYYMMDD``, which is stable across builds."""
    dash = lit("-")
    return concat(facility, dash, generator, dash, date_key(start_day).cast("string"))


def build_event_columns() -> list[Column]:
    """Build outage event columns from ``facility``, ``generator``, ``start_day`` and ``end_day``.

    The end is exclusive: it is the midnight after the last day of the outage.
    """
    start, end = col("start_day"), col("end_day")
    return [
        start_of_day(start).alias("outage_start"),
        start_of_day(end).alias("outage_end"),
        days_to_hours(datediff(end, start)).alias("duration_hours"),
        outage_id(col("facility"), col("generator"), start).alias("outage_id"),
    ]
