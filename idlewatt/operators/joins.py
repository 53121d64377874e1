"""Skew-tolerant many-to-one joins and join key uniqueness checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from idlewatt.errors import DuplicateKeyError

# Each hash takes 8 bytes regardless of key length, so this caps the broadcast data at 16 MB.
MAX_BROADCAST_HASHES = 2_000_000

# Roughly the same broadcast size, for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 300_000

MAX_KEYS_IN_MESSAGE = 20


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and the next operator doesn't rely on the join's partitioning. Neither holds next to an
    aggregate or window on the same keys. Adding the key hash as an extra join key gives the join
    its own partitioning, so it can always be split. Spark still broadcasts a small lookup table.
    """
    key_hash = F.hash(*keys)
    return (
        rows.withColumn("_route", key_hash)
        .join(lookup_df.withColumn("_route", key_hash), ["_route", *keys], how)
        .drop("_route")
    )


def broadcast_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    """Hint a broadcast join for a numeric table known to be small, otherwise a sort-merge join."""
    return df.hint("broadcast" if max_row_count <= MAX_BROADCAST_ROWS else "merge")


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str], batch_row_count: int
) -> DataFrame:
    """Filter a large table at scan time to rows that may match a batch, allowing false positives.

    This avoids shuffling the whole table to join a small batch. If the batch is too large to
    broadcast, the table is returned unchanged and the subsequent join shuffles it.
    """
    if batch_row_count > MAX_BROADCAST_HASHES:
        return df
    hashes_df = batch_df.select(xxhash64(*keys).alias("_hash"))
    return df.join(broadcast(hashes_df), xxhash64(*keys) == col("_hash"), "left_semi")


def prefilter_by_bitmap(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a table like :func:`prefilter_by_keys`, but for a batch of any size.

    Each batch key sets one bit in a broadcast bitmap of bounded size. Matching rows are always
    kept. The false positive rate is about one in thirteen for ten million keys.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(MAX_BROADCAST_HASHES))
    key_bit = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = batch_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_bit).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (key_bit.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap_df), is_bit_set, "left_semi")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row, with their row count in ``copies``."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).where(col("copies") > 1)


def format_keys(df: DataFrame, keys: Sequence[str]) -> str:
    """Format the first few keys for a message, or return an empty string if there are no rows."""
    key_rows = df.select(*keys).orderBy(*keys).take(MAX_KEYS_IN_MESSAGE + 1)
    formatted_keys = ", ".join(
        str(row.asDict()) for row in key_rows[:MAX_KEYS_IN_MESSAGE]
    )
    return formatted_keys + (" and more" if len(key_rows) > MAX_KEYS_IN_MESSAGE else "")


def raise_on_duplicate_keys(
    duplicates_df: DataFrame, keys: Sequence[str], message: str
) -> None:
    """Raise :class:`DuplicateKeyError` with the first few keys if ``duplicates_df`` has rows."""
    if formatted_keys := format_keys(duplicates_df, keys):
        raise DuplicateKeyError(f"{message}: {formatted_keys}")


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise if a table has duplicate keys, which would cause a join to fan out."""
    raise_on_duplicate_keys(
        find_duplicate_keys(df, keys), keys, f"{table_name} repeats keys"
    )
