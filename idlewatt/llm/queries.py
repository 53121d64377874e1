"""Named queries that run the document operators on a whole dataset, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, octet_length, sha2

from idlewatt.llm import recipe
from idlewatt.llm.bpe import encode_and_decode
from idlewatt.llm.documents import text_or_empty, words
from idlewatt.llm.importance import flag_importance_sample
from idlewatt.llm.jaccard_join import jaccard_components
from idlewatt.llm.line_dedup import remove_boilerplate_lines
from idlewatt.llm.quality_rules import (
    BASE_POLICY,
    ablate_rules,
    apply_policy,
    build_ledger,
)
from idlewatt.llm.substring_dedup import remove_repeated_passages
from idlewatt.llm.token_counts import count_tokens
from idlewatt.llm.toxicity import fit_toxicity_model, score_toxicity
from idlewatt.llm.vocabulary import load_vocabulary


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipe.read_documents(spark, data_dir).select("doc_id", "text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its source's boilerplate lines removed."""
    docs = recipe.read_documents(spark, data_dir).select("doc_id", "source", "text")
    return remove_boilerplate_lines(docs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the training mixture uses from each document."""
    return recipe.build_training_mixture(recipe.read_documents(spark, data_dir)).usage()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, and return hashes of the token ids and the decoded text."""
    vocabulary = load_vocabulary(recipe.ENCODING_VOCABULARY)
    return encode_and_decode(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against documents labelled good; flag the Gumbel top-k sample."""
    docs = _read_texts(spark, data_dir)
    model = recipe.fit_quality_model(docs, recipe.read_labels(spark, data_dir))
    return flag_importance_sample(docs, model)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and ``kept`` flag under the standard policy."""
    ledger = apply_policy(build_ledger(_read_texts(spark, data_dir)))
    ledger = ledger.withColumn("base_failed", BASE_POLICY.failures() != 0).drop("text")
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return ledger.select(
        *dict.fromkeys([*leading_columns, "base_failed", "kept", *ledger.columns])
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per policy, how much each rule rejects and how much disabling it would recover."""
    return ablate_rules(build_ledger(_read_texts(spark, data_dir)))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's tokens and report how much of it fits in a 2,048-token context window."""
    vocabulary = load_vocabulary(recipe.TOKEN_COUNT_VOCABULARY)
    return count_tokens(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        "over_limit",
        "chars_in_limit",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 20 or more words, and hash the remaining words."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(concat_ws(" ", words()), 256).alias("kept_sha256"),
        "removed_spans",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of exact and near-duplicates."""
    return jaccard_components(_read_texts(spark, data_dir))


def jaccard_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and the exact number of documents linked to it."""
    return jaccard_components(_read_texts(spark, data_dir), count_links=True)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for toxicity, with supporting evidence. Holds out 20% of the labels."""
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity_model(
        docs, recipe.read_labels(spark, data_dir).where(~_is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        "terms",
        "neighbours",
    )
