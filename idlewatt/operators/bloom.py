"""A Bloom filter stored as a DataFrame, so its size is not limited to a single machine.

All bits for a key fall in one 64-bit word. Building the filter is therefore an aggregation by word,
and probing it is a single equi-join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from idlewatt.operators.joins import lookup_join

# Four keys per word and six bits per key give a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6


def _word(keys: Sequence[str], word_count: int) -> Column:
    return pmod(xxhash64(*keys), lit(word_count))


def _key_bitmask(keys: Sequence[str]) -> Column:
    """Build a bitmask with one bit set for each six-bit slice of a second hash."""
    key_hash = xxhash64(lit("bits"), *keys)
    bits = [
        call_function("shiftleft", lit(1).cast("long"), _hash_slice(key_hash, index))
        for index in range(BITS_PER_KEY)
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _hash_slice(key_hash: Column, index: int) -> Column:
    return shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    words: DataFrame
    word_count: int
    keys: Sequence[str]

    @classmethod
    def build(cls, df: DataFrame, keys: Sequence[str], capacity: int) -> "BloomFilter":
        """Build a filter from ``df``, which should have at most ``capacity`` distinct keys."""
        word_count = capacity // KEYS_PER_WORD + 1
        words_df = df.groupBy(_word(keys, word_count).alias("word")).agg(
            bit_or(_key_bitmask(keys)).alias("bits")
        )
        return cls(words_df, word_count, keys)

    def probe(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column that is false only if the row's key is definitely absent."""
        words_df = self.words.select(
            col("word").alias("_word"), col("bits").alias("_bits")
        )
        keyed_df = df.withColumn("_word", _word(self.keys, self.word_count))
        missing_bits = _key_bitmask(self.keys).bitwiseAND(
            bitwise_not(zeroifnull("_bits"))
        )
        return (
            lookup_join(keyed_df, words_df, ["_word"])
            .withColumn(output_col, missing_bits == 0)
            .drop("_word", "_bits")
        )
