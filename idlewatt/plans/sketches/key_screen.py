"""Check incoming keys against a persisted Bloom filter of the stored keys.

The filter uses a few bytes per key and has no false negatives, so only the keys that it matches
need to be looked up in the raw table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from idlewatt.operators.bloom import BloomFilter
from idlewatt.schemas import REPORT_KEY
from idlewatt.sources.raw_table import filter_valid_reports
from idlewatt.sources.versioned import VersionedFolder, replace_table

_TABLE_NAME = "stored_keys"


def save_key_sketch(raw_df: DataFrame, sketch_path: str) -> None:
    """Save a Bloom filter of the raw table's valid keys, overwriting any previous filter."""
    # The row count is an upper bound on the key count, and Parquet provides it without a scan.
    bloom_filter = BloomFilter.build(
        filter_valid_reports(raw_df), REPORT_KEY, capacity=raw_df.count()
    )
    sketch_df = bloom_filter.words.withColumn(
        "word_count", lit(bloom_filter.word_count).cast("long")
    )
    replace_table(sketch_df, sketch_path, _TABLE_NAME)


def screen_keys(arrivals: DataFrame, sketch_path: str) -> DataFrame:
    """Return distinct valid keys with a ``maybe_stored`` flag, using only the saved Bloom filter."""
    sketch_df = VersionedFolder(arrivals.sparkSession, sketch_path).read(_TABLE_NAME)
    first_row = sketch_df.first()
    bloom_filter = BloomFilter(
        sketch_df, first_row["word_count"] if first_row else 1, REPORT_KEY
    )
    return bloom_filter.probe(
        filter_valid_reports(arrivals).select(*REPORT_KEY).distinct(), "maybe_stored"
    )
