"""Operators on half-open date intervals, stored as ``start_day`` and an exclusive ``end_day``.

None of them uses a pairwise self-join. Unless a key is known to have few intervals, they are first
aggregated by day, so the date range bounds each window partition regardless of the interval count.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    month,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from idlewatt.operators.joins import lookup_join
from idlewatt.operators.partitions import aggregate_by_day, plan_shuffle

Reducer = Callable[[str], Column]

_MONTHS_PER_PERIOD = {"month": 1, "year": 12}


def length_in_days() -> Column:
    """Return the number of days that an interval covers."""
    return datediff("end_day", "start_day")


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    reducers: Mapping[str, Reducer] | None = None,
) -> DataFrame:
    """Transitively merge each key's overlapping or adjacent intervals.

    ``reducers`` maps additional columns to their aggregate functions. Aggregation runs in two
    stages, so each function must be valid on its own partial results, like ``sum`` and ``max``.
    """
    extra_aggs = [
        reducer(name).alias(name) for name, reducer in (reducers or {}).items()
    ]
    latest_end = F.max("end_day").alias("end_day")
    start_window = Window.partitionBy(*keys).orderBy("start_day")
    previous_max_end = F.max("end_day").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = start_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        aggregate_by_day(intervals_df, keys, "start_day", latest_end, *extra_aggs)
        .withColumn("_after_gap", col("start_day") > previous_max_end)
        .withColumn("_merged", count_if("_after_gap").over(running_window))
        .groupBy(*keys, "_merged")
        .agg(F.min("start_day").alias("start_day"), latest_end, *extra_aggs)
        .drop("_merged")
    )


def _explode_boundaries() -> Column:
    """Explode an interval into two boundary rows with columns ``day`` and ``is_start``."""
    start = struct(col("start_day").alias("day"), lit(True).alias("is_start"))
    end = struct(col("end_day").alias("day"), lit(False).alias("is_start"))
    return inline(array(start, end))


def compute_boundary_counts(
    intervals_df: DataFrame, keys: Sequence[str], sum_at_start: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key and ``day`` on which an interval starts or ends.

    ``active`` is the number of intervals covering that day, and is constant until ``next_day``.
    Columns in ``sum_at_start`` are summed over the intervals that start on that day.
    """
    is_start = col("is_start")
    day_window = Window.partitionBy(*keys).orderBy("day")
    return (
        aggregate_by_day(
            intervals_df.select(*keys, *sum_at_start, _explode_boundaries()),
            keys,
            "day",
            F.sum(when(is_start, 1).otherwise(-1)).alias("change"),
            *[
                F.sum(when(is_start, col(c)).otherwise(0)).alias(c)
                for c in sum_at_start
            ],
        )
        .withColumn("active", F.sum("change").over(day_window))
        .withColumn("next_day", lead("day").over(day_window))
        .drop("change")
    )


def compute_running_counts(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and ``day`` on which an interval starts or ends.

    Each row counts the intervals ``starting`` on, ``started_before`` and ``ended_by`` that day.
    """
    is_start = col("is_start")
    running_window = Window.partitionBy(*keys).orderBy("day")
    return (
        intervals_df.select(*keys, _explode_boundaries())
        .groupBy(*keys, "day")
        .agg(count_if(is_start).alias("starting"), count_if(~is_start).alias("ending"))
        .select(
            *keys,
            "day",
            "starting",
            (F.sum("starting").over(running_window) - col("starting")).alias(
                "started_before"
            ),
            F.sum("ending").over(running_window).alias("ended_by"),
        )
    )


def _overlap_counts_struct(overlapping: Column, same_start: Column) -> Column:
    return struct(overlapping.alias("overlapping"), same_start.alias("same_start"))


def _count_overlaps_by_lookup(
    df: DataFrame, intervals_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count overlaps by joining each row's start and end to running counts. Safe for hot keys."""
    counts_df = compute_running_counts(intervals_df, keys)
    for day_col in ("start_day", "end_day"):
        day_counts = struct("starting", "started_before", "ended_by").alias(
            f"_at_{day_col}"
        )
        df = lookup_join(
            df,
            counts_df.select(*keys, col("day").alias(day_col), day_counts),
            [*keys, day_col],
        )
    overlapping = col("_at_end_day.started_before") - col("_at_start_day.ended_by")
    overlap_counts = _overlap_counts_struct(overlapping, col("_at_start_day.starting"))
    return df.withColumn(output_col, overlap_counts).drop(
        "_at_start_day", "_at_end_day"
    )


def _count_overlaps_by_sweep(
    intervals_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count overlaps with a sweep line. Avoids a join, but each key must fit in one task."""

    def when_not_null(count: Column, *day_cols: str) -> Column:
        return when(reduce(and_, map(isnotnull, [*keys, *day_cols])), count)

    # Ends sort before starts on the same day, so adjacent intervals don't count as overlapping.
    day_window = Window.partitionBy(*keys).orderBy("_day", "_is_start")
    ties_window = day_window.rangeBetween(Window.currentRow, Window.currentRow)
    interval_window = Window.partitionBy(*keys).orderBy("_interval", "_is_start")
    is_start = col("_is_start")
    window_counts = {
        "_started": count_if(is_start).over(day_window),
        "_ended": count_if(~is_start).over(day_window),
        "_tied": F.count("*").over(ties_window),
    }
    overlapping = lag("_started").over(interval_window) - col("_ended")
    overlap_counts = _overlap_counts_struct(
        when_not_null(overlapping, "start_day", "end_day"),
        when_not_null(col("_tied"), "start_day"),
    )
    return (
        intervals_df.withColumn("_interval", monotonically_increasing_id())
        .select("*", _explode_boundaries().alias("_day", "_is_start"))
        .withColumns(window_counts)
        .withColumn(output_col, overlap_counts)
        .where(is_start)
        .drop("_interval", "_day", "_is_start", *window_counts)
    )


def count_overlaps(
    df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    *,
    whole: bool = False,
) -> DataFrame:
    """Add a struct of per-key overlap counts to ``df``, a subset of ``intervals_df``.

    ``overlapping`` is the number of intervals that start before the row ends, minus those that end
    on or before its start. ``same_start`` is the number with the same start day. Both include the
    row itself. A count is null if the key or a day it depends on is null.

    Set ``whole`` when ``df`` contains all of ``intervals_df``. Overlaps are then counted after a
    single shuffle, and only rows with hot keys are joined to daily counts.
    """
    if not whole:
        return _count_overlaps_by_lookup(df, intervals_df, keys, output_col)
    num_tasks, is_hot = plan_shuffle(intervals_df, keys)
    hot_df = _count_overlaps_by_lookup(
        df.where(is_hot), intervals_df.where(is_hot), keys, output_col
    )
    non_hot_df = _count_overlaps_by_sweep(
        df.where(~is_hot).repartition(num_tasks, *keys), keys, output_col
    )
    return hot_df.unionByName(non_hot_df)


def split_by_period(intervals_df: DataFrame, period: str) -> DataFrame:
    """Split intervals at ``"month"`` or ``"year"`` boundaries, adding a ``period_start`` column."""
    period_months = _MONTHS_PER_PERIOD[period]
    first_period = trunc("start_day", period)
    last_period = trunc(date_sub("end_day", 1), period)
    months_apart = (
        (year(last_period) - year(first_period)) * 12
        + month(last_period)
        - month(first_period)
    )
    month_offsets = sequence(lit(0), months_apart, lit(period_months))
    return (
        intervals_df.where(length_in_days() > 0)
        .withColumn("_months", explode(month_offsets))
        .withColumn("period_start", add_months(first_period, "_months"))
        .withColumns(
            {
                "start_day": greatest("start_day", "period_start"),
                "end_day": least("end_day", add_months("period_start", period_months)),
            }
        )
        .drop("_months")
    )
