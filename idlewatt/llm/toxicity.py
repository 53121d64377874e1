"""Toxicity scoring with a k-nearest-neighbour classifier over labelled examples.

Toxicity depends on only a few words, so neighbours found using all words would just share a topic.
Features are therefore limited to terms associated with the toxic label; there is no fixed word
list. The search is exact in that feature space. Votes are weighted by cosine similarity and
calibrated to probabilities with Platt scaling, fitted on the examples' leave-one-out votes.

Cosine similarity decreases with text length, so each text is split into sliding windows of the
median example length. The window with the highest vote is used for both calibration and scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    log,
    median,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from idlewatt.errors import ConfigurationError
from idlewatt.llm.arrays import mark_run_starts, find_run_offsets
from idlewatt.llm.block_max import BlockMaxIndex
from idlewatt.llm.documents import (
    make_arrow_udf,
    checkpoint_and_release_shuffles,
    text_or_empty,
    with_struct_fields,
)
from idlewatt.llm.jaccard_tiles import build_shingle_sets
from idlewatt.llm.labels import sample_labelled_docs
from idlewatt.llm.terms import count_terms

MAX_EXAMPLES = 20_000
NUM_NEIGHBOURS = 25

# A term must be at least this many times as frequent in toxic examples as in clean ones, with a
# G statistic that is significant at p = 0.0001.
_MIN_LIFT = 3
_MIN_G_STATISTIC = 15.1

_SCORE_SCHEMA = pa.struct(
    {
        "score": pa.float64(),
        "predicted": pa.int32(),
        "terms": pa.list_(pa.string()),
        "neighbours": pa.list_(
            pa.struct(
                {"doc_id": pa.int64(), "toxic": pa.int32(), "cosine": pa.float64()}
            )
        ),
    }
)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression of labels on votes and return its intercept and slope.

    Targets are smoothed as in Platt, "Probabilistic Outputs for Support Vector Machines" (1999),
    which keeps the slope finite when the classes are perfectly separable. An extra clean example
    with a zero vote represents texts that have no neighbours.
    """
    votes = np.append(votes, 0)
    labels = np.append(labels, 0)
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([np.ones(len(votes)), votes])

    def log_loss(params: np.ndarray) -> float:
        logits = features @ params
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    params = np.zeros(2)
    while True:
        probs = _sigmoid(features @ params)
        hessian = features.T * (probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + 1e-9 * np.eye(2), features.T @ (targets - probs)
        )
        while log_loss(params + step) > log_loss(params):
            step /= 2
        if log_loss(params) - log_loss(params + step) < 1e-9:
            return params + step
        params += step


@dataclass(frozen=True)
class ToxicityModel:
    """A nearest-neighbour index of examples, their ids and labels, and calibration parameters.

    ``window`` is the sliding window size in words, and ``curve`` holds the Platt scaling intercept
    and slope.
    """

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    window: int
    curve: np.ndarray

    def vote(self, example_indices: np.ndarray, cosines: np.ndarray) -> float:
        """Return a vote from -1 (clean) to 1 (toxic); few or distant neighbours keep it near 0."""
        return (
            float(np.sum(cosines * (2 * self.labels[example_indices] - 1)))
            / self.neighbours
        )

    def strongest_windows(
        self, texts: pa.Array, excluded_indices: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each text's index and terms, and its most toxic window's neighbours and cosines.

        Texts without vocabulary terms are skipped. ``excluded_indices`` holds one example index
        per text to exclude from its neighbours, for leave-one-out voting.
        """
        term_counts = count_terms(texts, self.vocabulary, self.window)
        terms = term_counts.terms
        weights = term_counts.unit_weights(self.idf)

        def find_neighbours(row: int, entries: slice) -> tuple[np.ndarray, np.ndarray]:
            if excluded_indices is None:
                return self.index.nearest(
                    terms[entries], weights[entries], self.neighbours
                )
            example_indices, cosines = self.index.nearest(
                terms[entries], weights[entries], self.neighbours + 1
            )
            included = np.flatnonzero(example_indices != excluded_indices[row])[
                : self.neighbours
            ]
            return example_indices[included], cosines[included]

        for start, end in pairwise(find_run_offsets(term_counts.texts).tolist()):
            row, offsets = int(term_counts.texts[start]), start + find_run_offsets(
                term_counts.windows[start:end]
            )
            window_neighbours = (
                find_neighbours(row, slice(*bounds))
                for bounds in pairwise(offsets.tolist())
            )
            example_indices, cosines = max(
                window_neighbours, key=lambda neighbours: self.vote(*neighbours)
            )
            yield row, np.unique(terms[start:end]), example_indices, cosines

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's score, predicted label, matched terms and nearest neighbours."""
        term_names = self.vocabulary.to_numpy(zero_copy_only=False)

        def predict(
            terms: np.ndarray, example_indices: np.ndarray, cosines: np.ndarray
        ) -> tuple:
            score = float(
                _sigmoid(
                    self.curve[0] + self.curve[1] * self.vote(example_indices, cosines)
                )
            )
            neighbour_columns = (
                self.doc_ids[example_indices],
                self.labels[example_indices],
                cosines,
            )
            neighbours = list(zip(*(values.tolist() for values in neighbour_columns)))
            return score, int(score >= 0.5), term_names[terms].tolist(), neighbours

        empty = np.zeros(0, np.int64)
        predictions = [predict(empty, empty, empty)] * len(texts)
        for row, *evidence in self.strongest_windows(texts):
            predictions[row] = predict(*evidence)
        return pa.array(predictions, _SCORE_SCHEMA)


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    shingles, offsets = build_shingle_sets(texts, 5)
    min_hashes = np.append(shingles.view(np.int64), 0)[offsets[:-1]]
    return pa.array(min_hashes, mask=np.diff(offsets) == 0)


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash, so duplicates don't inflate term significance."""
    min_hash = make_arrow_udf(sample.sparkSession, _compute_min_hashes, "long")("text")
    return (
        sample.groupBy("label", min_hash)
        .agg(F.min(struct("doc_id", "text")).alias("example"))
        .select("label", "example.*")
    )


def _g_statistic(
    toxic_freq: Column, clean_freq: Column, n_toxic: int, n_clean: int
) -> Column:
    """Compute the G statistic for term-label independence from per-class document frequencies."""
    term_rate = (toxic_freq + clean_freq) / (n_toxic + n_clean)
    cells = []
    for freq, total in ((toxic_freq, n_toxic), (clean_freq, n_clean)):
        cells += [(freq, total * term_rate), (total - freq, total * (1 - term_rate))]
    return 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )


def _select_terms(examples: DataFrame) -> pa.Array:
    """Return all terms associated with the toxic label, sorted by descending G statistic."""

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_counts = count_terms(batch["text"])
            cells = 2 * term_counts.terms + batch["label"].to_numpy()[term_counts.texts]
            clean_freq, toxic_freq = (
                np.bincount(cells, minlength=2 * len(term_counts.vocabulary))
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {
                    "term": term_counts.vocabulary,
                    "clean": clean_freq,
                    "toxic": toxic_freq,
                }
            )

    n_toxic, n_total = examples.agg(count_if(col("label") == 1), count("*")).first()
    if n_toxic in (0, n_total):
        return pa.array([], pa.string())
    toxic_freq = col("toxic")
    clean_freq = col("clean")
    n_clean = n_total - n_toxic
    return (
        examples.mapInArrow(count_by_label, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("g", _g_statistic(toxic_freq, clean_freq, n_toxic, n_clean))
        .where(
            (toxic_freq * n_clean >= _MIN_LIFT * clean_freq * n_toxic)
            & (col("g") >= _MIN_G_STATISTIC)
        )
        .orderBy(desc("g"), "term")
        .toArrow()["term"]
        .combine_chunks()
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over the whole corpus."""

    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, n = np.unique(
                count_terms(batch["text"], vocabulary).terms, return_counts=True
            )
            yield pa.record_batch({"term": terms, "n": n})

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_docs_per_term, "term long, n long"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(len(vocabulary))
    frequencies[totals["term"].to_numpy()] = totals["n"].to_numpy()
    return 1 + np.log((1 + docs.count()) / (1 + frequencies))


def _median_word_count(examples: DataFrame, vocabulary: pa.Array) -> int:
    """Return the median word count of examples with vocabulary terms, or 1 if there are none."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_counts = count_terms(batch["text"], vocabulary)
            yield pa.record_batch(
                {"n_words": term_counts.n_words[mark_run_starts(term_counts.texts)]}
            )

    word_counts = examples.mapInArrow(count_words, "n_words long")
    return int(word_counts.agg(median("n_words")).first()[0] or 1)


def _collect_tfidf_vectors(
    examples: DataFrame, vocabulary: pa.Array, idf: np.ndarray, window: int
) -> pa.Table:
    """Collect the TF-IDF ``weight`` values to the driver, sorted by ``example`` and ``term``.

    Long examples keep all their terms, but their length is capped at ``window`` for normalization.
    Otherwise they would have low similarity to every text.
    """

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_counts = count_terms(batch["text"], vocabulary)
            weights = replace(
                term_counts, n_words=np.minimum(term_counts.n_words, window)
            ).unit_weights(idf)
            columns = [
                batch["example"].take(term_counts.texts),
                term_counts.terms,
                weights,
            ]
            yield pa.record_batch(columns, ["example", "term", "weight"])

    vectors = examples.mapInArrow(
        compute_weights, "example long, term long, weight double"
    ).toArrow()
    return vectors.sort_by([("example", "ascending"), ("term", "ascending")])


def _compute_leave_one_out_votes(
    examples: DataFrame,
    model: ToxicityModel,
    keys: np.ndarray,
    index_positions: np.ndarray,
) -> np.ndarray:
    """Return the leave-one-out vote for each example's most toxic window, in ``keys`` order.

    ``keys`` holds the sorted ``example`` values, and ``index_positions`` their positions in the
    model's index.
    """

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excluded_indices = index_positions[
                np.searchsorted(keys, batch["example"].to_numpy())
            ]
            votes = np.zeros(len(batch))
            for row, _, example_indices, cosines in model.strongest_windows(
                batch["text"], excluded_indices
            ):
                votes[row] = model.vote(example_indices, cosines)
            yield pa.record_batch({"example": batch["example"], "vote": votes})

    vote_table = examples.mapInArrow(
        compute_votes, "example long, vote double"
    ).toArrow()
    return vote_table.sort_by("example")["vote"].to_numpy()


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    neighbours: int = NUM_NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on the documents with a binary ``toxic`` label, joined on ``doc_id``.

    The examples are a hash-based sample of at most ``max_examples`` labelled ids. The model is
    shipped to every task and contains all terms associated with toxicity in that sample. Document
    frequencies are computed over all of ``docs``.

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. Unless
    both classes are present, the vocabulary is empty and every text scores approximately the
    fraction of toxic examples.
    """
    if min(max_examples, neighbours) < 1:
        raise ConfigurationError("examples and neighbours must be positive")
    sample = _deduplicate_examples(
        sample_labelled_docs(docs, labels, "toxic", max_examples)
    )
    examples = checkpoint_and_release_shuffles(
        sample.withColumn("example", xxhash64("doc_id", "text"))
    )
    vocabulary = _select_terms(examples)
    idf = _compute_idf(docs, vocabulary)
    window = _median_word_count(examples, vocabulary)

    metadata = examples.drop("text").toArrow().sort_by("example")
    vectors = _collect_tfidf_vectors(examples, vocabulary, idf, window)
    example_rows = np.searchsorted(
        metadata["example"].to_numpy(), vectors["example"].to_numpy()
    )
    terms = vectors["term"].to_numpy()
    weights = vectors["weight"].to_numpy()

    # Cluster examples by their most significant term so that searches can skip most index blocks.
    is_first_term = mark_run_starts(example_rows)
    order = example_rows[is_first_term][np.argsort(terms[is_first_term], kind="stable")]
    index_positions = np.zeros(len(metadata), np.int64)
    index_positions[order] = np.arange(len(order))
    index = BlockMaxIndex(
        index_positions[example_rows], terms, weights, len(vocabulary)
    )
    doc_ids = metadata["doc_id"].to_numpy()
    is_toxic = metadata["label"].to_numpy()
    model = ToxicityModel(
        vocabulary,
        idf,
        index,
        doc_ids[order],
        is_toxic[order],
        neighbours,
        window,
        np.zeros(2),
    )
    votes = _compute_leave_one_out_votes(
        examples, model, metadata["example"].to_numpy(), index_positions
    )
    return replace(model, curve=fit_platt_scaling(votes, is_toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``predicted``, which is 1 when ``score >= 0.5``.

    Texts are never truncated; each gets the score of its most toxic window. To explain the score,
    ``terms`` lists all matched terms in the text, and ``neighbours`` lists that window's nearest
    examples with their ``doc_id``, ``toxic`` label and ``cosine``. Ties between examples are broken
    by index order, and ties between windows go to the first.

    The score depends only on the text, so duplicate rows get the same score. A text with no matched
    terms, including null or empty text, has no neighbours and scores like the examples without
    terms. No shuffle is needed, and empty input returns no rows.
    """
    score_udf = make_arrow_udf(
        docs.sparkSession, model.score, from_arrow_type(_SCORE_SCHEMA)
    )
    return with_struct_fields(docs, score_udf(text_or_empty()))
