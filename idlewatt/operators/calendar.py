"""Daily time series, whose size depends on the date range rather than the input volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    lead,
    posexplode,
    sequence,
    when,
)


def days_between(start_day: Column, end_day: Column) -> Column:
    """Return the array of dates in ``[start_day, end_day)``. The end must be after the start."""
    return sequence(start_day, date_sub(end_day, 1))


def fill_missing_days(daily_counts_df: DataFrame, day_col: str) -> DataFrame:
    """Add a zero-filled row for each missing day between the first and last day."""
    count_cols = [name for name in daily_counts_df.columns if name != day_col]
    next_day = coalesce(
        lead(day_col).over(Window.orderBy(day_col)), date_add(day_col, 1)
    )
    return (
        daily_counts_df.withColumn("_next", next_day)
        .select(
            *count_cols,
            posexplode(days_between(col(day_col), col("_next"))).alias("_gap", day_col)
        )
        .select(
            day_col,
            *[when(col("_gap") == 0, col(c)).otherwise(0).alias(c) for c in count_cols]
        )
    )
