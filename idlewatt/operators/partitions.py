"""Shuffles that scale the partition count with the input to keep task size bounded.

Spark sizes tasks by compressed bytes. Reports and events take about ten bytes per row in Parquet
but over a hundred in a hash table or sort, so Spark's default tasks are far too large for them.
"""

import math
from collections.abc import Sequence
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from idlewatt.sources.files import Location

FILE_BYTES_PER_TASK = 4 << 20
ROWS_PER_TASK = 50_000

_MAX_SAMPLED_FILES = 64
_MAX_HOT_KEYS = 10_000


def _estimate_task_count(rows: DataFrame) -> int | None:
    """Estimate the task count from input file sizes, or return None if one per core is enough."""
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    if not files:
        return None
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    estimated_bytes = len(files) * fmean(
        Location(spark, unquote(file)).size() for file in sampled_files
    )
    num_tasks = math.ceil(estimated_bytes / FILE_BYTES_PER_TASK)
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def range_partition(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition rows by key, choosing the partition count from the input file sizes."""
    num_tasks = _estimate_task_count(rows)
    return (
        rows.repartitionByRange(num_tasks, *keys)
        if num_tasks
        else rows.repartitionByRange(*keys)
    )


def plan_shuffle(rows: DataFrame, keys: Sequence[str]) -> tuple[int, Column]:
    """Return the number of shuffle tasks needed and a predicate matching rows with hot keys.

    A hot key has more than one task's share of the rows. Only the 10,000 largest are flagged, to
    bound what is collected to the driver; any hot key left out has under 1/10,000 of the rows.
    """
    row_count = rows.count()
    key_hash = xxhash64(*keys)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, math.ceil(row_count / ROWS_PER_TASK))
    hot_keys_df = (
        rows.groupBy(key_hash.alias("hash"))
        .count()
        .where(col("count") > row_count / num_tasks)
    )
    top_hot_keys = hot_keys_df.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    return num_tasks, key_hash.isin([row["hash"] for row in top_hot_keys])


def aggregate_by_day(
    rows: DataFrame, keys: Sequence[str], day: str, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key and day, in preparation for a per-key window over days.

    Large inputs are repartitioned first, because map-side aggregation would keep nearly every
    scanned row in a hash table. That shuffle includes the day, so a hot key is spread across tasks
    and reaches the window with one row per day. Without keys, the date range bounds the hash table.
    """
    num_tasks = _estimate_task_count(rows) if keys else None
    if not num_tasks:
        return rows.groupBy(*keys, day).agg(*aggregates)
    daily_df = (
        rows.repartition(num_tasks, *keys, day).groupBy(*keys, day).agg(*aggregates)
    )
    return daily_df.repartition(num_tasks, *keys)
