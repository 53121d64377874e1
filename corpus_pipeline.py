"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory. All but
the last return the ``documents`` schema; extra input columns are dropped. Every stage returns an
empty DataFrame for empty input, and long texts are never truncated.

Usage: ``spark-submit corpus_pipeline.py DATASET OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, size, zeroifnull

from idlewatt.llm import recipe
from idlewatt.llm.bpe import encode_and_verify
from idlewatt.llm.importance import resample
from idlewatt.llm.jaccard_join import drop_near_duplicates
from idlewatt.llm.line_dedup import remove_boilerplate_lines
from idlewatt.llm.vocabulary import load_vocabulary
from idlewatt.session import build_session, make_scratch_path


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*recipe.DOCUMENT_COLUMNS)


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled good as the target set.

    Texts that are null or have no words are dropped. Duplicate rows are kept or dropped together.
    If no document is labelled good, all remaining documents are kept.
    """
    docs = _select_document_columns(docs)
    return resample(
        docs, recipe.fit_quality_model(docs, recipe.read_labels(spark, sf_dir))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and recompute ``n_chars``.

    Rows are kept even if all their lines are removed. Null text stays null, and rows with a null
    source form their own group.
    """
    cleaned_df = remove_boilerplate_lines(_select_document_columns(docs))
    return _select_document_columns(
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Null ids sort last. Texts with no words never match other documents. Duplicate rows are
    collapsed into one.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to the mixture weights, in training order.

    A document sampled twice keeps its id. Texts with no words are dropped, a null source is
    weighted last, and duplicate rows are treated as separate documents.
    """
    docs = _select_document_columns(docs)
    return recipe.build_training_mixture(docs).documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ``ids`` and token count. Null text has no tokens.

    ``round_trips`` indicates whether decoding the ids reproduces the text exactly. Rows that fail
    this check are still kept.
    """
    encoded_df = encode_and_verify(
        _select_document_columns(docs), load_vocabulary(recipe.ENCODING_VOCABULARY)
    )
    return encoded_df.drop("text").withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", select_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on a dataset's documents and return the final stage's output.

    Each stage is checkpointed as Parquet in a subdirectory named after it, so losing an executor
    only recomputes the current stage. ``output_dir`` must not already contain those subdirectories,
    and defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = recipe.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    options = parser.parse_args()
    encoded_df = run(build_session(), options.dataset, options.output)
    doc_count, token_count = encoded_df.agg(
        count("*"), zeroifnull(F.sum("n_tokens"))
    ).first()
    print(f"{doc_count} documents, {token_count} tokens")


if __name__ == "__main__":
    main()
