"""Point-in-time unit history features, as of the start of a given day.

Facts about an event become known in stages: its start on the first day, that it is long on the
fourteenth, and its end on the first day without a report. Each fact is dated when it becomes known,
and features aggregate only facts from earlier days, which prevents data leakage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    last,
    lit,
    struct,
    when,
)

from idlewatt.functions.dates import HOURS_PER_DAY
from idlewatt.operators.intervals import length_in_days
from idlewatt.operators.rows import union_by_name
from idlewatt.sources.star import with_day_range

# Outages of two weeks or more are nearly always planned, such as for refuelling.
LONG_OUTAGE_DAYS = 14


def is_long() -> Column:
    """Return a boolean column that is true for events lasting at least two weeks."""
    return col("duration_hours") >= LONG_OUTAGE_DAYS * HOURS_PER_DAY


def _facts(outages: DataFrame) -> DataFrame:
    def build_fact(kind: str, day: Column) -> Column:
        return struct(lit(kind).alias("kind"), day.alias("day"))

    facts = array(
        build_fact("started", col("start_day")),
        build_fact(
            "turned_long", when(is_long(), date_add("start_day", LONG_OUTAGE_DAYS - 1))
        ),
        build_fact("ended", col("end_day")),
    )
    long_days = when(is_long(), length_in_days()).alias("long_days")
    return (
        with_day_range(outages)
        .select("plant_key", long_days, inline(facts))
        .dropna(subset="day")
    )


def compute_unit_history(outages: DataFrame, as_of_df: DataFrame) -> DataFrame:
    """Compute history features for each distinct ``plant_key`` and ``as_of`` date in ``as_of_df``.

    The features below are null when there is no history to derive them from:

    - ``starts``: number of distinct days on which an event started.
    - ``days_observed``: days since the first event started.
    - ``days_since_end``: days since an event last ended.
    - ``is_out``: whether an outage is active.
    - ``days_since_long``: days since the last long event started.
    - ``long_cycle_days``: days between the starts of the last two long events.
    - ``long_days``: mean duration of completed long events.
    """
    kind = col("kind")
    day = col("day")
    as_of = col("as_of")
    running_window = (
        Window.partitionBy("plant_key")
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    start_day = when(col("started") > 0, day)
    long_start = when(col("turned_long") > 0, date_sub(day, LONG_OUTAGE_DAYS - 1))

    cutoff_day = date_sub(as_of, 1).alias("day")
    cutoff_markers = as_of_df.select("plant_key", cutoff_day, lit("eve").alias("kind"))
    return (
        union_by_name([_facts(outages), cutoff_markers])
        .groupBy("plant_key", day)
        .agg(
            *[
                count_if(kind == k).alias(k)
                for k in ("started", "turned_long", "ended", "eve")
            ],
            F.max(when(kind == "ended", col("long_days"))).alias("long_days"),
        )
        .withColumn("as_of", date_add(day, 1))
        .withColumn(
            "cycle", datediff(long_start, F.max(long_start).over(preceding_window))
        )
        .select(
            "plant_key",
            as_of,
            "eve",
            count(start_day).over(running_window).alias("starts"),
            datediff(as_of, F.min(start_day).over(running_window)).alias(
                "days_observed"
            ),
            datediff(
                as_of, F.max(when(col("ended") > 0, day)).over(running_window)
            ).alias("days_since_end"),
            (F.sum(col("started") - col("ended")).over(running_window) > 0).alias(
                "is_out"
            ),
            datediff(as_of, F.max(long_start).over(running_window)).alias(
                "days_since_long"
            ),
            last("cycle", ignorenulls=True)
            .over(running_window)
            .alias("long_cycle_days"),
            avg("long_days").over(running_window).alias("long_days"),
        )
        .where(col("eve") > 0)
        .drop("eve")
    )
