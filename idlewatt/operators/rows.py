"""Validate, union, deduplicate and replicate rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    struct,
    xxhash64,
)

from idlewatt.errors import MissingColumnsError
from idlewatt.functions.text import quoted
from idlewatt.operators.partitions import range_partition

COPIES_PER_CHUNK = 10_000

# A key with about this many rows would turn its task into a straggler.
HOT_KEY_ROWS = 500_000
_SAMPLES_PER_HOT_KEY = 50


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` if it has the required columns, otherwise raise with the missing ones sorted."""
    missing_cols = sorted(set(required).difference(df.columns))
    if missing_cols:
        raise MissingColumnsError(
            f"{table_name} lacks the columns: {', '.join(missing_cols)}"
        )
    return df


def drop_incomplete_rows(rows: DataFrame, required: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any required column, ignoring columns not in the schema."""
    # Unlike ``dropna``, these predicates are pushed down to Parquet.
    not_null_predicates = [isnotnull(name) for name in required if name in rows.columns]
    return rows.where(
        reduce(lambda acc, predicate: acc & predicate, not_null_predicates, lit(True))
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def deduplicate_keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_col: str | None = None,
) -> DataFrame:
    """Keep the last row per key by ``order_by``, optionally adding the key's input row count.

    Nulls sort first. This uses an aggregation, so duplicates are dropped before the shuffle.
    """
    value_cols = [quoted(name) for name in rows.columns if name not in keys]
    count_cols = [count_col] if count_col else []
    return (
        rows.groupBy(*keys)
        .agg(
            max_by(struct(*value_cols), struct(*order_by)).alias("_kept"),
            *[count("*").alias(name) for name in count_cols],
        )
        .select(*keys, "_kept.*", *count_cols)
    )


def deduplicate_range_partitioned(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_col: str | None = None,
) -> DataFrame:
    """Apply :func:`deduplicate_keep_last` and range-partition by key in a single shuffle.

    When most keys are unique, map-side deduplication only adds a sort and widens the rows. It is
    therefore applied only to hot keys, detected by sampling, whose rows follow all the range
    partitions. Sampling does not affect which rows are kept.
    """
    key_hash = xxhash64(*keys)
    sample_df = rows.select(key_hash.alias("hash")).sample(
        _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, 0
    )
    hot_keys = (
        sample_df.groupBy("hash")
        .count()
        .where(col("count") >= _SAMPLES_PER_HOT_KEY)
        .collect()
    )
    is_hot = key_hash.isin([row["hash"] for row in hot_keys])
    split_dfs = [range_partition(rows.where(~is_hot), keys), rows.where(is_hot)]
    return union_by_name(
        deduplicate_keep_last(df, keys, order_by, count_col) for df in split_dfs
    )


def invert_sort_order(integer_col: str) -> Column:
    """Reverse an integer column's sort order for use in :func:`deduplicate_keep_last`."""
    return bitwise_not(integer_col)


def replicate_rows(
    rows: DataFrame, count_col: str, index_col: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row ``count_col`` times (at least once), indexed from 0 in ``index_col``.

    Each row is first split into chunks and repartitioned, so no single task writes all its copies.
    """
    last_index = col(count_col) - 1
    chunks_df = rows.withColumn(
        "_first", explode(sequence(lit(0), last_index, lit(chunk_size)))
    )
    chunk_last_index = least(col("_first") + chunk_size - 1, last_index)
    # An explicit partition count stops Spark from coalescing chunks, which are tiny until exploded.
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks_df.repartition(shuffle_partitions, *chunks_df.columns)
        .withColumn(index_col, explode(sequence("_first", chunk_last_index)))
        .drop("_first", count_col)
    )
