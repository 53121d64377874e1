"""Sampling of labelled documents for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from idlewatt.llm.documents import text_or_empty


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a binary ``label`` for at most ``max_docs`` labelled ids.

    Ids are sampled by hash, so the result is deterministic. The sample is bounded, so it can be
    broadcast to avoid shuffling the corpus. Null ids and labels are ignored. An id labelled both
    0 and 1 resolves to 1.
    """
    sampled_labels = (
        labels.where(isnotnull("doc_id") & col(label_col).cast("int").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col(label_col).cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.join(broadcast(sampled_labels), "doc_id")
