"""Exclusive prefix aggregates over groups that may be too large for a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    struct,
    zeroifnull,
)

BLOCK_SIZE = 4096


def _preceding_rows_window(partition_cols: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[str, str], Column],
    block_size: int,
) -> DataFrame:
    """Combine each row's prefix aggregate within its block with that of all preceding blocks.

    One window is partitioned by block, and the other processes only one row per block.
    """
    block_keys = [*keys, "_block"]
    blocks_window = _preceding_rows_window(keys, "_block")
    rows_window = _preceding_rows_window(block_keys, position_col)
    blocked_df = df.withColumns(
        {"_block": floor(col(position_col) / block_size), **values}
    )
    block_prefix = struct(
        *[aggregate(name).over(blocks_window).alias(name) for name in values]
    )
    block_prefixes_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*[aggregate(name).alias(name) for name in values])
        .select(*block_keys, block_prefix.alias("_carried"))
    )
    return (
        blocked_df.withColumns(
            {name: aggregate(name).over(rows_window) for name in values}
        )
        .join(block_prefixes_df, block_keys)
        .withColumns({name: combine(name, f"_carried.{name}") for name in values})
        .drop("_block", "_carried")
    )


def exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    values: Mapping[str, Column],
    block_size: int = BLOCK_SIZE,
    longest_group: int | None = None,
) -> DataFrame:
    """Add the sum of each named value over the group's preceding rows, or 0 for the first row.

    Positions must be integers that are unique within a group. If ``longest_group`` is given and
    fits in one block, a single window is used.
    """
    if longest_group is not None and longest_group <= block_size:
        sums = {
            name: F.sum(value).over(_preceding_rows_window(keys, position_col))
            for name, value in values.items()
        }
        return df.withColumns(
            {name: coalesce(total, lit(0)) for name, total in sums.items()}
        )

    def null_safe_add(left_col: str, right_col: str) -> Column:
        return zeroifnull(left_col) + zeroifnull(right_col)

    return _prefix_aggregate(
        df, keys, position_col, values, F.sum, null_safe_add, block_size
    )


def exclusive_prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    values: Mapping[str, Column],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the maximum of each named value over the group's preceding rows, or null if none exist.

    For a struct whose first field is the position, this returns the previous row, like ``lag``.
    """
    return _prefix_aggregate(
        df, keys, position_col, values, F.max, greatest, block_size
    )
