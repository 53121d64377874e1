"""Test helpers for building small synthetic corpora, splitting text and comparing results."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Synthetic texts covering unusual whitespace, scripts, combining marks and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  padded \t twice  \n\n",
    "no break em　wide \u0085next\x1cfile line   x",
    "we're they've I'll it's don't 'r ''re 'LL",
    "CAFÉ café İstanbul ΟΔΟΣ straße ﬁ K",
    "漢字とかな、한국어 한 🙂👩‍👩‍👧",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|endoftext| .<|endoftext|>.",
    "nul\x00byte 12345 3.14 ...!!!??? aaaaaaaaaaaaaaaaa",
    "windows\r\nline\r\nends\r\n",
]

# Names that collide with the operators' output and temporary columns, or that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "doc key host digest block content size copy origin slot place rank label example added ids "
    "kept score n_words n_lines n_tokens dropped fingerprint likeness _route Failure_Bits a.b c`d"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random lowercase words. The default vocabulary size makes repeated 5-grams rare."""
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    return " ".join(
        f"t{rng.randrange(vocabulary):03}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    full_rows = [
        (row[0], row[1], "en", (*row, "web")[2], len(row[1] or "")) for row in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.createDataFrame(spark.sparkContext.parallelize(full_rows, 2), schema)


def make_docs_with_ids(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row["doc_id"])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
