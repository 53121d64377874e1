"""Assign global row numbers from 1 to N without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from idlewatt.session import materialize

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition id
# in the upper bits.
_ROW_INDEX_BITS = 33


def _partition(id_col: str) -> Column:
    return shiftright(id_col, _ROW_INDEX_BITS).cast("int")


def _position_in_partition(id_col: str) -> Column:
    return col(id_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1) + 1


def add_monotonic_id(rows: DataFrame, name: str) -> DataFrame:
    """Add an id column that records the current row order, with gaps only between partitions."""
    return rows.withColumn(name, monotonically_increasing_id())


def make_ids_consecutive(df: DataFrame, *id_cols: str) -> DataFrame:
    """Renumber :func:`add_monotonic_id` columns, added with no shuffle between them, as 1 to N.

    The ids are materialized before they are counted, so a recomputed task can't number rows
    differently. Only one count per partition and id column is collected to the driver.
    """
    df = materialize(df)
    partition_counts = (
        df.groupBy(_partition(id_cols[0]).alias("_partition"))
        .agg(
            *[F.max(_position_in_partition(id_col)).alias(id_col) for id_col in id_cols]
        )
        .collect()
    )
    consecutive_ids = {}
    for id_col in id_cols:
        sizes = {row["_partition"]: row[id_col] for row in partition_counts}
        preceding_sizes = (
            sizes.get(partition, 0) for partition in range(max(sizes, default=0))
        )
        offsets = lit(list(accumulate(preceding_sizes, initial=0)))
        consecutive_ids[id_col] = offsets[_partition(id_col)] + _position_in_partition(
            id_col
        )
    return df.withColumns(consecutive_ids)


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Number rows consecutively from 1 using a range-partitioned sort. The order must be total."""
    return make_ids_consecutive(add_monotonic_id(rows.orderBy(*order_by), name), name)


def rank_top_rows(
    rows: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows in sort order, with their 1-based rank in ``place``."""
    rank = row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(limit).select(rank.alias("place"), "*")
