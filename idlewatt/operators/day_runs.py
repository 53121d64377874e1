"""Collapse daily rows into runs of consecutive days (gaps and islands).

A window over every row would shuffle the whole input twice, once to deduplicate days and once to
sort them. Instead, days are aggregated into bitmasks before the first shuffle, so duplicate and
nearby days are combined map-side into one row. Each key's masks are then unpacked into one sorted
array of distinct days, whose size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zip_with,
)

from idlewatt.operators.joins import lookup_join

_BLOCK_BITS = 6


def _block(day: Column | str) -> Column:
    return shiftright(unix_date(day), _BLOCK_BITS)


def _bit_position(day: Column | str) -> Column:
    return unix_date(day).bitwiseAND(2**_BLOCK_BITS - 1)


def _aggregate_packed_days(first_col: str, last_col: str, bits: Column) -> Column:
    return struct(
        F.min(first_col).alias("first"),
        F.max(last_col).alias("last"),
        bit_or(bits).alias("mask"),
    ).alias("packed_days")


def pack_days(df: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Aggregate to one row per key and 64-day ``block``.

    ``packed_days`` holds the ``first`` and ``last`` day and a bitmask of all days present.
    ``packed_rows`` is the number of input rows aggregated.
    """
    day_bit = call_function("shiftleft", lit(1).cast("long"), _bit_position(day_col))
    return df.groupBy(*keys, _block(day_col).alias("block")).agg(
        _aggregate_packed_days(day_col, day_col, day_bit),
        count("*").alias("packed_rows"),
    )


def merge_packed_days() -> Column:
    """Return an aggregate that rolls up one block's ``packed_days`` to fewer grouping keys."""
    return _aggregate_packed_days(
        "packed_days.first", "packed_days.last", col("packed_days.mask")
    )


def unpack_days(packed_days: Column) -> Column:
    """Convert an array of ``packed_days`` to a sorted array of distinct days."""

    def unpack_block(packed: Column) -> Column:
        first_day = packed["first"]
        last_day = packed["last"]
        mask = packed["mask"]
        day_range = sequence(first_day, last_day)
        present_days = F.filter(
            day_range, lambda day: bit_get(mask, _bit_position(day)) == 1
        )
        return when(
            bit_count(mask) > datediff(last_day, first_day), day_range
        ).otherwise(present_days)

    return sort_array(array_distinct(flatten(transform(packed_days, unpack_block))))


def distinct_days(df: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Return distinct day and key pairs, excluding null days.

    Tasks hold bitmasks rather than individual days.
    """
    candidate_day = explode(sequence("packed_days.first", "packed_days.last")).alias(
        day_col
    )
    return (
        pack_days(df, keys, day_col)
        .select(candidate_day, *keys, col("packed_days.mask").alias("_mask"))
        .where(bit_get("_mask", _bit_position(day_col)) == 1)
        .drop("_mask")
    )


def collect_day_sets(df: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Return one row per key, with its distinct days in the sorted array ``days``."""
    days = unpack_days(collect_list("packed_days")).alias("days")
    # Repartition first, since partial aggregation of collect_list doesn't reduce the data.
    return pack_days(df, keys, day_col).repartition(*keys).groupBy(*keys).agg(days)


def build_day_masks(df: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Build an index with the ``mask`` and ``last_day`` of each key and 64-day ``block``."""
    last_day = col("packed_days.last").alias("last_day")
    return pack_days(df, keys, day_col).select(
        *keys, "block", "packed_days.mask", last_day
    )


def merge_day_masks(masks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge several :func:`build_day_masks` results into one row per key and block."""
    return masks_df.groupBy(*keys, "block").agg(
        bit_or("mask").alias("mask"), F.max("last_day").alias("last_day")
    )


def mark_known_days(
    batch_df: DataFrame,
    masks_df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    output_col: str,
) -> DataFrame:
    """Flag each batch row whose key and day appear in a :func:`build_day_masks` index.

    Only masks for the blocks present in the batch are read, however far apart those blocks are.
    """
    batch_blocks = batch_df.agg(collect_set(_block(day_col))).first()[0]
    batch_masks_df = merge_day_masks(
        masks_df.where(col("block").isin(sorted(batch_blocks))), keys
    ).select(*keys, col("block").alias("_block"), col("mask").alias("_mask"))
    joined_df = lookup_join(
        batch_df.withColumn("_block", _block(day_col)),
        batch_masks_df,
        [*keys, "_block"],
    )
    is_known = bit_get("_mask", _bit_position(day_col)).eqNullSafe(1)
    return joined_df.withColumn(output_col, is_known).drop("_block", "_mask")


def split_runs(days: Column, max_gap: int = 0) -> Column:
    """Split a sorted array of distinct days wherever more than ``max_gap`` days are missing."""
    boundaries = F.filter(
        sequence(lit(0), size(days)),
        lambda i: coalesce(
            datediff(get(days, i), get(days, i - 1)) > max_gap + 1, lit(True)
        ),
    )
    runs = zip_with(
        boundaries,
        F.slice(boundaries, 2, size(days)),
        lambda start, stop: F.slice(days, start + 1, stop - start),
    )
    return array_compact(runs)


def run_bounds(days: Column) -> Column:
    """Return ``(start_day, end_day)`` for each run of consecutive days. The end is exclusive."""
    first_days = F.filter(
        days, lambda day, i: ~get(days, i - 1).eqNullSafe(date_sub(day, 1))
    )
    last_days = F.filter(
        days, lambda day, i: ~get(days, i + 1).eqNullSafe(date_add(day, 1))
    )
    return zip_with(
        first_days,
        last_days,
        lambda first_day, last_day: struct(
            first_day.alias("start_day"), date_add(last_day, 1).alias("end_day")
        ),
    )


def collapse_days_to_intervals(
    df: DataFrame, keys: Sequence[str], day_col: str
) -> DataFrame:
    """Return one ``[start_day, end_day)`` interval per key and maximal run of consecutive days."""
    return collect_day_sets(df, keys, day_col).select(
        *keys, inline(run_bounds(col("days")))
    )


def label_day_runs(df: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Add ``previous_day``, ``run_number`` and ``day_of_run`` columns, computed per key.

    Each row is joined only to the runs that overlap its 64-day block, so the fan-out is at most 32.
    """

    def label_run(run: Column, index: Column) -> Column:
        previous_run_last_day = date_sub(get("runs", index - 1)["end_day"], 1)
        return run.withField("number", index + 1).withField(
            "day_before", previous_run_last_day
        )

    first_day = col("_run.start_day")
    last_day = date_sub("_run.end_day", 1)
    runs_df = (
        collect_day_sets(df, keys, day_col)
        .select(*keys, run_bounds(col("days")).alias("runs"))
        .select(*keys, explode(transform("runs", label_run)).alias("_run"))
        .withColumn("_block", explode(sequence(_block(first_day), _block(last_day))))
    )
    previous_day = when(col(day_col) > first_day, date_sub(day_col, 1)).otherwise(
        col("_run.day_before")
    )
    return (
        lookup_join(
            df.withColumn("_block", _block(day_col)),
            runs_df,
            [*keys, "_block"],
            "inner",
        )
        .where(col(day_col).between(first_day, last_day))
        .withColumns(
            {
                "previous_day": previous_day,
                "run_number": col("_run.number"),
                "day_of_run": datediff(day_col, first_day) + 1,
            }
        )
        .drop("_block", "_run")
    )
