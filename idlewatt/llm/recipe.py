"""Input tables and production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from idlewatt.llm.importance import ImportanceModel, fit_importance_model
from idlewatt.llm.labels import sample_labelled_docs
from idlewatt.llm.mixing import DataMixture, assign_cyclic_weights, mix_sources
from idlewatt.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

ENCODING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_COUNT_VOCABULARY = "word_bpe_49k.json"

MAX_TARGET_DOCS = 100_000

WEIGHT_CYCLE = (5, 2, 1)
MIX_RATIO = 1.5
MAX_EPOCHS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return read_table(spark, f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary ``quality`` and ``toxic`` labels, which cover a subset of ``doc_id``s."""
    return read_table(spark, f"{data_dir}/labels.parquet")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_target_docs: int = MAX_TARGET_DOCS
) -> ImportanceModel:
    """Fit an importance model of up to ``max_target_docs`` high-quality docs against all docs."""
    positives = labels.where(col("quality") == 1)
    return fit_importance_model(
        sample_labelled_docs(docs, positives, "quality", max_target_docs), docs
    )


def build_training_mixture(docs: DataFrame) -> DataMixture:
    """Build a mixture of 1.5 times the corpus word count, with at most two epochs per source."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), MIX_RATIO, MAX_EPOCHS
    )
