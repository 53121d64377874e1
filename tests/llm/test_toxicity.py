"""Tests for toxicity scoring: exact k-NN, held-out accuracy and edge cases. Insults are synthetic."""

import math
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from idlewatt.llm import queries, recipe
from idlewatt.llm.block_max import BlockMaxIndex
from idlewatt.llm.terms import count_terms
from idlewatt.llm.toxicity import fit_platt_scaling, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_multiset,
    collect_sorted_by_id,
    documents,
    make_docs_with_ids,
    random_text,
    with_conflicting_columns,
)

INSULTS = ("grobnik", "Snarfle!", "zilch")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_index_finds_exact_nearest_neighbours_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(14)
    vectors = rng.integers(1, 3, (3000, 40)) * (rng.random((3000, 40)) < 0.04)
    vectors = vectors[vectors.any(axis=1)]
    vectors = vectors[np.argsort(vectors.argmax(axis=1))]
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0], 40, block_size=16)

    scored_blocks, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_blocks.extend(args[2]) or original_score(*args),
    )
    matching_blocks = 0
    for query in vectors[::10]:
        terms = np.flatnonzero(query)
        cosines = sum(vectors[:, term] * query[term] for term in terms)
        expected = np.argsort(-cosines, kind="stable")[:7]
        neighbours, similarities = index.nearest(terms, query[terms], 7)
        assert np.array_equal(neighbours, expected) and np.array_equal(
            similarities, cosines[expected]
        )
        matching_blocks += len(np.unique(np.flatnonzero(cosines) // 16))
    assert len(scored_blocks) < matching_blocks / 2


def test_terms_are_lowercase_words_and_stems():
    term_counts = count_terms(pa.array(["“Éclair” éclat, so-so", None, "…"]))
    assert set(term_counts.texts) == {0}
    assert dict(
        zip(
            term_counts.vocabulary.take(term_counts.terms).to_pylist(),
            term_counts.counts,
        )
    ) == {
        "éclair": 1,
        "éclat": 1,
        "so": 2,
        "écla*": 2,
        "éclai*": 1,
        "éclat*": 1,
    }


@pytest.mark.parametrize("window", [1, 2, 5, 8])
def test_sliding_windows_overlap_and_cover_each_text(window):
    texts = [" ".join(map(str, range(length))) for length in range(30)]
    term_counts = count_terms(pa.array(texts), window=window)
    positions = np.array(
        term_counts.vocabulary.take(term_counts.terms).to_pylist(), int
    )
    for length in range(30):
        window_ids = np.unique(term_counts.windows[term_counts.texts == length])
        spans = [
            set(positions[term_counts.windows == window_id]) for window_id in window_ids
        ]
        assert set().union(*spans) == set(range(length))
        assert all(len(span) == min(length, window) for span in spans)
        assert all(
            len(first & second) >= window // 2 for first, second in pairwise(spans)
        )


def test_platt_scaling_recovers_known_coefficients():
    rng = np.random.default_rng(15)
    votes = rng.uniform(-1, 1, 50_000)
    labels = rng.random(50_000) < 1 / (1 + np.exp(2 - 5 * votes))
    assert fit_platt_scaling(votes, labels.astype(int)) == pytest.approx(
        [-2, 5], abs=0.15
    )


def test_model_learns_insults_from_labels_and_returns_evidence(spark):
    rng = random.Random(16)
    texts = [
        f"{random_text(rng, 30)} {INSULTS[n % 3] if n < 45 else ''}" for n in range(300)
    ]
    labels = [(n, int(n < 45)) for n in range(250)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity_model(
        with_conflicting_columns(make_docs_with_ids(spark, texts)),
        make_labels_df(spark, labels),
    )
    idf = 1 + math.log(301 / 16)
    assert model.idf == pytest.approx([idf] * 9)

    unseen_texts = [
        "You GROBNIKS.",
        random_text(rng, 200_000) + " zilch",
        "zilch",
        *EDGE_CASE_TEXTS,
    ]
    inflected, very_long, short, *non_toxic = collect_sorted_by_id(
        score_toxicity(
            with_conflicting_columns(make_docs_with_ids(spark, unseen_texts)), model
        )
    )
    assert (inflected["predicted"], inflected["terms"]) == (1, ["grob*", "grobn*"])
    assert {
        (neighbour["doc_id"] % 3, neighbour["toxic"])
        for neighbour in inflected["neighbours"]
    } == {(0, 1)}
    norm_product = math.sqrt(2 * idf**2 + 2) * math.sqrt(3 * idf**2 + 31)
    assert inflected["neighbours"][0]["cosine"] == pytest.approx(
        2 * idf**2 / norm_product
    )
    assert (
        very_long["terms"] == short["terms"]
        and min(short["score"], very_long["score"]) > 0.9
    )
    assert all(0 < row["score"] < 0.05 and not row["neighbours"] for row in non_toxic)


def test_long_texts_are_scored_by_most_toxic_passage(spark):
    rng = random.Random(17)

    def make_toxic_text(n):
        return f"{random_text(rng, 30)} {INSULTS[n % 3]}"

    texts = [make_toxic_text(n) if n < 45 else random_text(rng, 31) for n in range(300)]
    labels_df = make_labels_df(spark, [(n, int(n < 45)) for n in range(300)])
    model = fit_toxicity_model(make_docs_with_ids(spark, texts), labels_df)

    passage = make_toxic_text(0)
    filler = random_text(rng, 100_000)
    all_toxic = " ".join(map(make_toxic_text, range(200_000 // 31 + 1)))
    unseen_texts = [all_toxic, f"{filler} {filler}", passage]
    unseen_texts += [
        f"{passage} {filler}",
        f"{filler} {passage} {filler}",
        f"{filler} {passage}",
    ]
    toxic, non_toxic, passage_only, *padded = collect_sorted_by_id(
        score_toxicity(make_docs_with_ids(spark, unseen_texts), model)
    )
    assert [row["predicted"] for row in (toxic, non_toxic, passage_only, *padded)] == [
        1,
        0,
        1,
        1,
        1,
        1,
    ]
    assert all(row["neighbours"] == passage_only["neighbours"] for row in padded)


def test_model_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(18)
    insults = [f"{n:04}ish" for n in range(600)]
    groups = [insults[start : start + 20] for start in range(0, 600, 20)]
    texts = [
        f"{' '.join(rng.sample(group, 20))} {random_text(rng, 10)}"
        for group in groups * 15
    ]
    texts += [random_text(rng, 30) for _ in range(1000)]
    labels_df = make_labels_df(spark, [(n, int(n < 450)) for n in range(len(texts))])
    model = fit_toxicity_model(make_docs_with_ids(spark, texts), labels_df)
    assert set(insults) <= set(model.vocabulary.to_pylist())
    unseen_df = make_docs_with_ids(spark, [" ".join(group) for group in groups])
    assert row_multiset(score_toxicity(unseen_df, model), "predicted") == {(1,): 30}


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, 0)]])
def test_insufficient_labels_yield_constant_score(spark, labels):
    docs_df = documents(spark, [(1, "twice"), (1, "twice"), (2, None), (None, "no id")])
    model = fit_toxicity_model(
        docs_df if labels else docs_df.limit(0), make_labels_df(spark, labels)
    )
    [((score,), count)] = row_multiset(score_toxicity(docs_df, model), "score").items()
    assert 0 < score < 0.5 and count == 4
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_query_is_accurate_and_does_not_leak_held_out_labels(
    spark, sample_dir, tmp_path
):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    labels_df = recipe.read_labels(spark, data_dir)
    held_out_df = (
        scores_df.where("held_out")
        .join(labels_df, "doc_id")
        .select("score", "toxic", "quality")
    )
    score, toxic, quality = np.array(held_out_df.collect()).T
    # Some low-quality texts are labelled toxic even though they no longer contain any insults.
    assert np.mean(score[(toxic == 1) & (quality == 1)] >= 0.5) > 0.98
    assert np.mean(score[toxic == 1] >= 0.5) > 0.9
    assert np.mean(score[toxic == 0] >= 0.5) < 0.005
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.01)

    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert row_multiset(rescored_df, "doc_id", "score") == row_multiset(
        scores_df, "doc_id", "score"
    )
