"""Tests for substring deduplication against a brute-force reference, and its count-min sketch."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from idlewatt.llm import queries, substring_dedup, varints
from idlewatt.llm.arrays import mix_hash
from idlewatt.llm.count_min import (
    MAX_BLOCK_BYTES,
    MIN_BLOCK_BYTES,
    DocumentBlocks,
    SketchShape,
    choose_block_size,
)
from idlewatt.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_executed_plan,
    random_text,
    split_words,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows: list[tuple], window_size: int) -> Counter:
    """Return the expected multiset of ``(doc_id, n_words, n_removed, deduplicated text)`` rows."""

    def iter_windows(doc_id, words):
        for start in range(len(words) - window_size + 1):
            yield tuple(words[start : start + window_size]), (
                doc_id is None,
                doc_id or 0,
                start,
            )

    docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_seen = {}
    for doc in docs:
        for window, position in iter_windows(*doc):
            first_seen[window] = min(position, first_seen.get(window, position))
    results = Counter()
    for doc_id, words in docs:
        duplicate_starts = [
            position[2]
            for window, position in iter_windows(doc_id, words)
            if first_seen[window] < position
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), deduped_text] += 1
    return results


def outcome(result_df) -> Counter:
    return Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            " ".join(split_words(row["text"])),
        )
        for row in result_df.collect()
    )


@pytest.mark.parametrize("size", [1, 3, 20])
def test_dedup_matches_brute_force_on_edge_cases(spark, size):
    rng = random.Random(size)
    passages = [random_text(rng, length) for length in (19, 20, 21, 60)]
    texts = EDGE_CASE_TEXTS * 2 + ["x " * 45, random_text(rng, 30_000, vocabulary=2)]
    for _ in range(150):
        texts.append(
            "\n".join([random_text(rng, rng.randrange(9)), *rng.choices(passages, k=2)])
        )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    duplicate_text = random_text(rng, 25)
    rows += [
        (700, duplicate_text),
        (700, duplicate_text),
        (700, "shifted " + duplicate_text),
    ]
    rows += [(None, duplicate_text), (None, "a " * 30)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert outcome(
        remove_repeated_passages(docs_df, size, 4096)
    ) == brute_force_substring_dedup(rows, size)


def make_skewed_rows() -> list[tuple]:
    """Build skewed rows: a third are copies of one row, and another third of a null-ID row."""
    rng = random.Random(21)
    rows = [(doc_id, random_text(rng, 30)) for doc_id in range(1000)]
    return rows + [(500, f"{rows[3][1]} {rows[900][1]}"), (None, rows[7][1])] * 1000


def test_duplicate_rows_do_not_skew_block_sizes(spark):
    blocks = DocumentBlocks(
        with_conflicting_columns(documents(spark, make_skewed_rows())), 20_000
    )
    counts_df = blocks.meet(
        spark.range(0).toDF("block"),
        lambda block, _: pa.table({"n": [len(block)]}),
        "n long",
    )
    sizes = [size for (size,) in counts_df.collect()]
    assert sum(sizes) == 3000 and max(sizes) < 2 * 3000 / blocks.count


def test_dedup_matches_brute_force_on_skewed_rows(spark):
    rows = make_skewed_rows()
    result_df = remove_repeated_passages(documents(spark, rows), block_bytes=20_000)
    assert outcome(result_df) == brute_force_substring_dedup(rows, 20)


def test_block_emits_candidate_windows_once_for_duplicate_rows():
    block = pa.table(
        {"block": [0] * 100, "doc_id": [4, None] * 50, "text": ["a b c", "d e"] * 50}
    )
    candidates = substring_dedup._find_candidate_windows(
        block, lambda hashes: np.full(len(hashes), 2), 2, 3
    )
    assert len(pc.list_flatten(candidates["high"])) == 3


def test_block_size_scales_with_sqrt_of_corpus_size_within_bounds():
    assert choose_block_size(1) == choose_block_size(30 << 30) == MIN_BLOCK_BYTES
    assert choose_block_size(4 << 40) == pytest.approx(2 * choose_block_size(1 << 40))
    assert choose_block_size(100 << 40) == MAX_BLOCK_BYTES


def test_keeps_first_occurrence_and_preserves_whitespace(spark):
    rows = [
        (2, " new\ta b c\nd  end\n"),
        (1, "a b c d"),
        (3, "A b c"),
        (4, "more a b c "),
    ]
    first, second, different_case, last = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, rows), 3)
    )
    assert (first["text"], first["removed_spans"]) == ("a b c d", [])
    assert (second["text"], second["removed_spans"]) == (" new\tend\n", [(1, 5)])
    assert different_case["n_removed"] == 0
    assert last["text"] == "more "


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    rows = [(1, None), (2, "short")]
    assert outcome(
        remove_repeated_passages(documents(spark, rows))
    ) == brute_force_substring_dedup(rows, 20)


def test_query_matches_brute_force_and_shuffles_texts_once(spark, sample_dir):
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = sorted(
        brute_force_substring_dedup(list(zip(columns["doc_id"], columns["text"])), 20)
    )
    result_df = queries.substring_dedup(spark, sample_dir)
    assert [row[:4] for row in collect_sorted_by_id(result_df)] == [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert get_executed_plan(result_df).split("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize("shard_width, most_false_alarms", [(16, 1.0), (16_000, 0.03)])
def test_merged_sketches_never_underestimate(shard_width, most_false_alarms):
    rng = np.random.default_rng(3)
    blocks = [mix_hash(rng.zipf(1.05, 3000).astype(np.uint64)) for _ in range(4)]
    shape = SketchShape(4, shard_width)
    sketches = pa.concat_tables(shape.sketch(*block) for block in enumerate(blocks))
    merged = pa.concat_tables(
        shape.merge(sketches.filter(pc.field("shard") == shard))
        for shard in reversed(range(8))
    )
    exact_counts = Counter(np.concatenate(blocks).tolist())
    for block_id, hashes in enumerate(blocks):
        estimates = shape.estimate(merged.filter(pc.field("block") == block_id), hashes)
        counts = np.array([exact_counts[value] for value in hashes.tolist()])
        assert (estimates >= counts).all()
        assert np.mean(estimates[counts == 1] > 1) <= most_false_alarms


@pytest.mark.parametrize(
    ("pack", "unpack"),
    [
        (varints.pack_numbers, varints.unpack_numbers),
        (varints.pack_ascending, varints.unpack_ascending),
    ],
)
def test_varint_encoding_round_trips(pack, unpack):
    numbers = [0, 127, 128, 1, 16383, 16384, 2**62]
    offsets = [0, 0, 3, 7, 7]
    unpacked = unpack(pack(np.array(numbers), np.array(offsets)))
    assert [values.tolist() for values in unpacked] == [numbers, offsets]
