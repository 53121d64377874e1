"""Select documents that resemble a target corpus using importance resampling.

A generative model, a multinomial over hashed n-grams, is fitted to each of the target and raw
corpora. A document's importance weight is the ratio of its probabilities under the two models.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement,
in proportion to their weights. See Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023).

The features are unigrams and bigrams of both words and word *shapes*. Shapes capture all-caps text,
stray symbols and repeated words, even for words that never occur in the target corpus.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    log,
    nullifzero,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    xxhash64,
    zeroifnull,
)

from idlewatt.errors import ConfigurationError
from idlewatt.llm.arrays import (
    WordSpans,
    mix_hash,
    lengths_to_row_indices,
    mark_run_starts,
    to_struct_array,
    rolling_hashes,
)
from idlewatt.llm.documents import make_arrow_udf, pack, row_key, text_or_empty, unpack
from idlewatt.operators.joins import lookup_join
from idlewatt.operators.numbering import add_row_numbers
from idlewatt.session import limit_arrow_batch_size, materialize

NUM_BUCKETS = 1 << 16
SMOOTHING = 10.0

# Minimum average per-word likelihood ratio (target over raw) for a text to count as plausible.
PLAUSIBLE_RATIO = 0.5


def _build_byte_classes() -> np.ndarray:
    """Map letters to ``a`` or ``A`` and digits to ``0``. Punctuation maps to itself."""
    classes = np.arange(256, dtype=np.uint64)
    classes[128:] = ord("a")
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        classes[list(chars.encode())] = ord(chars[0])
    return classes


def _hash_ngrams(
    words: WordSpans, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket ids and row indices of a batch's n-grams, one feature type at a time."""
    [word_hashes] = words.hashes()
    row_indices = lengths_to_row_indices(words.counts)
    classes = _build_byte_classes()
    shapes = mark_run_starts(word_hashes, row_indices).astype(np.uint64)
    for positions in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << 8 | classes[words.data[positions]]
    is_same_row = row_indices[1:] == row_indices[:-1]
    for hashes in (word_hashes, mix_hash(shapes)):
        yield (hashes % n_buckets).view(np.int64), row_indices
        bigrams = rolling_hashes(hashes, 2)[is_same_row]
        yield (bigrams % n_buckets).view(np.int64), row_indices[1:][is_same_row]


def count_ngrams(docs: DataFrame, n_buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count hashed n-grams across all texts. Each task emits at most one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for bucket_ids, _ in _hash_ngrams(WordSpans(batch["text"]), n_buckets):
                counts += np.bincount(bucket_ids, minlength=n_buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratio of the probability in the target corpus to that in the raw corpus."""

    log_ratios: np.ndarray

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_words`` and ``log_weight``, which is null if it has no words."""
        words = WordSpans(texts)
        totals = np.zeros(len(texts))
        for bucket_ids, row_indices in _hash_ngrams(words, len(self.log_ratios)):
            totals += np.bincount(row_indices, self.log_ratios[bucket_ids], len(texts))
        log_weights = pa.array(totals, mask=words.counts == 0)
        return to_struct_array(n_words=words.counts, log_weight=log_weights)


def fit_importance_model(
    target: DataFrame,
    raw: DataFrame,
    n_buckets: int = NUM_BUCKETS,
    smoothing: float = SMOOTHING,
) -> ImportanceModel:
    """Fit the target and raw models on all input texts. If either has no words, all weights are 1.

    Raw counts are scaled to the target's total, then ``smoothing`` is added to every bucket of
    both. With a small target corpus, ratios therefore stay near 1 unless there is enough evidence.
    """
    if n_buckets < 1 or smoothing <= 0:
        raise ConfigurationError("buckets and smoothing must be positive")
    target_counts = count_ngrams(target, n_buckets)
    raw_counts = count_ngrams(raw, n_buckets)
    expected_counts = (
        raw_counts * (target_counts.sum() / raw_counts.sum())
        if raw_counts.any()
        else target_counts
    )
    return ImportanceModel(
        np.log((target_counts + smoothing) / (expected_counts + smoothing))
    )


def _plausible_count_and_mean_length(scored: DataFrame) -> tuple[int, float]:
    """Return the number of plausible texts and the mean ``n_words`` of all texts with words."""
    is_plausible = col("log_weight") >= col("n_words") * math.log(PLAUSIBLE_RATIO)
    mean_words = zeroifnull(avg(nullifzero("n_words")))
    return tuple(scored.agg(count_if(is_plausible), mean_words).first())


def _sample_gumbel_top_k(
    docs: DataFrame, model: ImportanceModel, k: int | None, seed: int
) -> DataFrame:
    """Return each row's ``key``, ``log_weight``, ``gumbel_key`` and ``kept`` flag."""
    if k is not None and k < 0:
        raise ConfigurationError("the sample size can't be negative")
    score_udf = make_arrow_udf(
        docs.sparkSession, model.weigh, "n_words long, log_weight double"
    )
    scored = docs.select(
        row_key("text").alias("key"), score_udf(text_or_empty()).alias("weighed")
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 12) + 0.5) / 2.0**52
    scored = materialize(scored.select("key", "weighed.*"))
    log_weight = col("log_weight")
    if k is None:
        # Normalize by length, or short low-quality texts would outrank long, slightly unusual ones.
        k, mean_words = _plausible_count_and_mean_length(scored)
        log_weight = try_divide(log_weight, "n_words") * mean_words
    perturbed = scored.withColumn("gumbel_key", log_weight - log(-log(uniform)))

    # Duplicate rows tie, so avoid skew by also sorting on the retry-stable checkpoint partition id.
    sort_keys = perturbed.select(
        "gumbel_key", spark_partition_id().alias("part")
    ).dropna()
    ranked = add_row_numbers(sort_keys, [desc("gumbel_key"), "part"], "rank")
    cutoff = ranked.where(col("rank") <= k).agg(F.min("gumbel_key")).first()[0]
    is_sampled = col("gumbel_key") >= lit(cutoff).cast("double")
    return perturbed.withColumn("kept", coalesce(is_sampled, lit(False)))


def flag_importance_sample(
    docs: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample ``k`` documents with Gumbel top-k and flag whether each row was selected.

    Returns ``doc_id``, ``log_weight``, the noise-perturbed ``gumbel_key`` and ``kept``. Other input
    columns are ignored. Every text with at least one word is eligible, and those with the ``k``
    highest keys are kept.

    By default, ``k`` is the number of documents whose per-word likelihood ratio makes them
    plausible as target text, so the sample shrinks as the share of low-quality text grows. In that
    case, each log weight is also normalized to the mean document length when computing its key.

    Null texts and texts without words have a null weight and are never sampled. The noise is a hash
    of the seed, id and text, so results are deterministic and null ids are supported. Duplicate
    rows tie, and all rows tied with the k-th are kept. Empty input returns no rows.
    """
    return _sample_gumbel_top_k(docs, model, k, seed).select(
        "key.doc_id", "log_weight", "gumbel_key", "kept"
    )


def resample(
    docs: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows selected by :func:`flag_importance_sample`, with all their input columns."""
    rejected_keys = (
        _sample_gumbel_top_k(docs, model, k, seed)
        .where(~col("kept"))
        .select("key")
        .distinct()
    )
    return unpack(
        lookup_join(
            pack(docs, key=row_key("text")), rejected_keys, ["key"], "left_anti"
        )
    )
