"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from idlewatt.llm import jaccard_join, queries
from idlewatt.llm.arrays import mix_hash
from idlewatt.llm.jaccard_join import drop_near_duplicates, jaccard_components
from idlewatt.llm.jaccard_tiles import build_bitmap_signatures
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    make_docs_with_ids,
    random_text,
    split_words,
    with_conflicting_columns,
)


def brute_force_jaccard_join(
    rows: list[tuple], shingle_size: int = 5, threshold: Fraction = Fraction(3, 4)
) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {b" ".join(words[start : start + shingle_size]) for start in starts}
        )
    components, n_links = list(range(len(rows))), Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            n_links.update((i, j))
            if components[i] != components[j]:
                components = [
                    components[i] if component == components[j] else component
                    for component in components
                ]
    min_doc_ids = {}
    for component, (doc_id, _) in zip(components, rows):
        if doc_id is not None:
            min_doc_ids[component] = min(doc_id, min_doc_ids.get(component, doc_id))
    return Counter(
        (
            row[0],
            len(shingle_sets[index]),
            min_doc_ids.get(components[index]),
            n_links[index],
        )
        for index, row in enumerate(rows)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(3)] = random_text(
            rng, rng.randrange(3)
        ).split()
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Generate near-duplicates: a dense cluster, a long chain, varied prefixes and a shared passage."""
    rng = random.Random(4)
    cluster_text = random_text(rng, 100)
    passage = random_text(rng, 40)
    long_text = random_text(rng, 30_000)
    words = random_text(rng, 400).split()
    texts = EDGE_CASE_TEXTS * 2 + [
        "ONE",
        "One two",
        "one  TWO",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
    ]
    texts += [
        apply_random_edits(rng, cluster_text, rng.randrange(5)) for _ in range(150)
    ]
    texts += [" ".join(words[start : start + 60]) for start in range(100, 340, 7)]
    texts += [
        " ".join(words[:length])
        for length in (*range(1, 14), 16, 20, 26, 33, 43, 56, 74)
    ]
    texts += [f"{passage} {random_text(rng, rng.randrange(25))}" for _ in range(40)]
    texts += [long_text, apply_random_edits(rng, long_text, 50)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return rows + [
        rows[-1],
        (rows[-1][0], "same id"),
        (None, cluster_text),
        *[(None, "no id")] * 2,
    ]


@pytest.mark.parametrize(
    "size, threshold, cell_sets",
    [(5, "0.75", 128), (5, "0.75", 8), (2, "0.9", 32), (1, "1", 8)],
)
def test_components_and_link_counts_match_brute_force(
    spark, size, threshold, cell_sets
):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    expected = brute_force_jaccard_join(rows, size, Fraction(threshold))
    link_counts_df = jaccard_components(
        docs, size, float(threshold), cell_sets, 20_000, count_links=True
    )
    assert row_multiset(link_counts_df, "*") == expected
    components_df = jaccard_components(docs, size, float(threshold), cell_sets)
    assert row_multiset(components_df, "*") == Counter(
        row[:3] for row in expected.elements()
    )


def test_tile_count_scales_linearly_with_near_duplicate_cluster_size(
    spark, monkeypatch
):
    rng = random.Random(18)
    original = random_text(rng, 200)
    texts = [apply_random_edits(rng, original, 1) for _ in range(4000)]
    # Only one near-duplicate meets the threshold with the last text: the one sharing part of its suffix.
    suffix_words = random_text(rng, 110).split()
    texts += [" ".join([original, *suffix_words[:length]]) for length in (40, 110)]
    tile_counts = []
    original_compare = jaccard_join._compare

    def compare_spy(sets, tiles, *args):
        tile_counts.append(tiles.count())
        return original_compare(sets, tiles, *args)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    result = jaccard_components(make_docs_with_ids(spark, texts), cell_sets=16)
    assert row_multiset(result, "component_id") == {(0,): len(texts)}
    assert sum(tile_counts) < 10 * len(texts) / 16


def test_heavily_duplicated_row_links_to_all_duplicates(spark):
    rng = random.Random(22)
    text = random_text(rng, 80)
    null_id_text = random_text(rng, 80)
    rows = [(9, text), (None, null_id_text)] * 200 + [
        (2, f"{text} more"),
        (1, random_text(rng, 80)),
    ]
    result = jaccard_components(
        documents(spark, rows), block_bytes=5000, count_links=True
    )
    assert row_multiset(result, "*") == brute_force_jaccard_join(rows)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    # Sharing 3 of 4 shingles is exactly at the threshold; sharing 2 of 3 is below it.
    rows = [
        (5, "a b c d e f g h"),
        (3, "a b c d e f g"),
        (4, "a b c d e f"),
        (None, "a b c d e f"),
    ]
    rows += [
        (6, None),
        (7, None),
        (8, "twice"),
        (8, "twice"),
        (8, "other"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        set(rows) - {rows[0], rows[3]}
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_signature_hamming_distance_is_bounded_by_symmetric_difference():
    rng = np.random.default_rng(5)
    shingle_sets = [
        mix_hash(rng.choice(300, 200, replace=False).astype(np.uint64))
        for _ in range(20)
    ]
    signatures = build_bitmap_signatures(np.concatenate(shingle_sets), np.full(20, 200))
    for i, j in combinations(range(20), 2):
        hamming_distance = np.bitwise_count(signatures[i] ^ signatures[j]).sum()
        assert (
            0.5
            < hamming_distance / len(np.setxor1d(shingle_sets[i], shingle_sets[j]))
            <= 1
        )


def test_queries_match_brute_force_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_jaccard_join(list(zip(table["doc_id"], table["text"])))
    assert row_multiset(queries.jaccard_link_counts(spark, sample_dir), "*") == expected
    assert row_multiset(queries.jaccard_join(spark, sample_dir), "*") == Counter(
        row[:3] for row in expected
    )
