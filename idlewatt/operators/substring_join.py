"""Match texts to the search terms they contain, using an n-gram index instead of a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    substring,
    xxhash64,
)

from idlewatt.operators.joins import lookup_join
from idlewatt.session import materialize

# Each term is looked up by one of its n-grams, using the longest of these byte lengths that fits.
NGRAM_LENGTHS = (1, 2, 4, 8)


def _add_text_ids(texts_df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Deduplicate texts and add a hash id, so n-gram rows don't have to carry the full text."""
    return texts_df.select(text_col).distinct().withColumn(id_col, xxhash64(text_col))


def _hash_byte_ngrams(
    texts_df: DataFrame, text_col: str, id_col: str, lengths: Column
) -> DataFrame:
    """Explode each text into the hashes of all its UTF-8 byte n-grams of the given lengths."""
    ngram_count = F.length("_bytes") - col("_length") + 1
    ngram = substring(col("_bytes"), col("_start"), col("_length"))
    return (
        texts_df.select(
            id_col,
            col(text_col).cast("binary").alias("_bytes"),
            lengths.alias("_lengths"),
        )
        .withColumn("_length", explode("_lengths"))
        .where(ngram_count > 0)
        .withColumn("_start", explode(sequence(lit(1), ngram_count)))
        .select(id_col, xxhash64(ngram).alias("_piece"))
    )


def substring_join(
    texts_df: DataFrame, text_col: str, terms_df: DataFrame, term_col: str
) -> DataFrame:
    """Return the distinct (text, term) pairs where the term is a non-empty substring of the text.

    Builds an inverted index from n-grams to texts. A text that contains a term contains all its
    n-grams, so each term is compared only with the texts that have its rarest n-gram. Candidates
    are verified against the actual strings, so hash collisions can't produce false matches.
    """
    texts_df = _add_text_ids(texts_df, text_col, "_text")
    terms_df = _add_text_ids(terms_df, term_col, "_term")
    eligible_lengths = F.filter(
        lit(list(NGRAM_LENGTHS)), lambda length: length <= octet_length(term_col)
    )
    ngram_length = array_max(eligible_lengths)
    lengths_used = lit(terms_df.agg(collect_set(ngram_length)).first()[0]).cast(
        "array<int>"
    )

    term_ngrams_df = _hash_byte_ngrams(terms_df, term_col, "_term", array(ngram_length))
    text_ngrams_df = _hash_byte_ngrams(texts_df, text_col, "_text", lengths_used)
    query_ngrams_df = term_ngrams_df.select("_piece").distinct()
    index_df = materialize(
        lookup_join(text_ngrams_df, query_ngrams_df, ["_piece"], "left_semi").distinct()
    )
    rarest_ngrams_df = (
        lookup_join(term_ngrams_df, index_df.groupBy("_piece").count(), ["_piece"])
        .groupBy("_term")
        .agg(min_by("_piece", struct("count", "_piece")).alias("_piece"))
        .join(terms_df, "_term")
    )
    candidates_df = lookup_join(
        lookup_join(index_df, rarest_ngrams_df, ["_piece"], "inner"),
        texts_df,
        ["_text"],
        "inner",
    )
    return candidates_df.where(col(text_col).contains(col(term_col))).select(
        text_col, term_col
    )
