"""Tests for importance resampling: held-out accuracy, sampling distribution and edge cases."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc

from idlewatt.llm import queries, recipe
from idlewatt.llm.importance import (
    ImportanceModel,
    count_ngrams,
    fit_importance_model,
    flag_importance_sample,
    resample,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    make_docs_with_ids,
    random_text,
    split_words,
    with_conflicting_columns,
)


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark, sample_dir):
    docs = recipe.read_documents(spark, sample_dir)
    labels = recipe.read_labels(spark, sample_dir)
    model = recipe.fit_quality_model(docs, labels.where("doc_id % 2 = 0"))
    flagged_df = flag_importance_sample(docs, model)
    for predictions_df in (flagged_df, queries.quality_resampling(spark, sample_dir)):
        confusion_matrix = row_multiset(
            predictions_df.join(labels.where("doc_id % 2 = 1"), "doc_id"),
            "quality",
            "kept",
        )
        assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_samples_documents_in_proportion_to_weight(spark):
    # One word yields two n-grams and two words yield six, so longer texts have 3x the weight.
    model = ImportanceModel(np.full(8, math.log(3) / 4))
    docs = make_docs_with_ids(spark, ["one", "one two"] * 10_000)
    sampled_ids = row_multiset(resample(docs, model, k=400), "doc_id")
    assert sampled_ids.total() == 400
    assert sum(doc_id % 2 for (doc_id,) in sampled_ids) == pytest.approx(300, abs=30)
    assert (
        row_multiset(resample(docs.repartition(3), model, k=400), "doc_id")
        == sampled_ids
    )
    assert row_multiset(resample(docs, model, k=400, seed=1), "doc_id") != sampled_ids


def test_default_size_sample_selects_top_gumbel_keys(spark):
    # Per word, short texts score just above the plausibility threshold and long texts just below.
    model = ImportanceModel(np.full(8, -0.3))
    docs = make_docs_with_ids(spark, ["one", "one two"] * 100)
    samples = []
    for seed in (0, 1):
        rows = (
            flag_importance_sample(docs, model, seed=seed)
            .orderBy(desc("gumbel_key"))
            .collect()
        )
        assert [row["kept"] for row in rows] == [True] * 100 + [False] * 100
        samples.append({row["doc_id"] for row in rows[:100]})
        assert 20 < sum(doc_id % 2 for doc_id in samples[-1]) < 50
    assert samples[0] != samples[1]


def test_long_plausible_text_outranks_short_junk(spark):
    # The junk text is synthetic.
    long_text, junk = random_text(random.Random(19), 5000), "#$% @@! ^&*"
    junk_counts = count_ngrams(make_docs_with_ids(spark, [junk]))
    model = ImportanceModel(np.where(junk_counts > 0, -2.0, -0.01))
    docs = make_docs_with_ids(spark, [long_text, junk])
    plausible, implausible = (
        flag_importance_sample(docs, model).orderBy("doc_id").collect()
    )
    assert plausible["log_weight"] < implausible["log_weight"]
    assert plausible["gumbel_key"] > implausible["gumbel_key"]
    assert (plausible["kept"], implausible["kept"]) == (True, False)
    assert row_multiset(resample(docs, model), "doc_id") == {(0,): 1}


def test_counts_all_ngrams_within_document_boundaries(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(12), 200_000), "same", "same"]
    expected = sum(max(4 * len(split_words(text)) - 2, 0) for text in texts)
    assert count_ngrams(make_docs_with_ids(spark, texts)).sum() == expected
    model = ImportanceModel(np.random.default_rng(13).normal(size=1000))
    unbatched_weights = [
        model.weigh(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]
    assert model.weigh(pa.array(texts)).to_pylist() == unbatched_weights


def test_empty_target_keeps_all_non_blank_documents(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (99, "twice"), (99, "twice")]
    docs = with_conflicting_columns(documents(spark, rows))
    sampled_df = resample(docs, fit_importance_model(docs.limit(0), docs))
    assert row_multiset(sampled_df, "*") == row_multiset(
        docs.where(col("text").rlike(r"\S")), "*"
    )


def test_handles_ties_zero_sample_size_and_empty_input(spark):
    model = ImportanceModel(np.zeros(8))
    duplicates_df = documents(spark, [(1, "twice")] * 2)
    assert row_multiset(flag_importance_sample(duplicates_df, model, k=1), "kept") == {
        (True,): 2
    }
    assert row_multiset(flag_importance_sample(duplicates_df, model, k=0), "kept") == {
        (False,): 2
    }
    empty_df = documents(spark, [])
    assert (
        flag_importance_sample(
            empty_df, fit_importance_model(empty_df, empty_df)
        ).collect()
        == []
    )
