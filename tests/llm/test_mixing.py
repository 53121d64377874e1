"""Tests for source mixing: per-source targets, block packing and even interleaving."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from idlewatt.llm import queries, recipe
from idlewatt.llm.mixing import mix_sources
from idlewatt.session import temporary_settings
from tests.llm.support import (
    row_multiset,
    documents,
    get_executed_plan,
    split_words,
    with_conflicting_columns,
)


def compute_capped_targets(source_sizes: Counter) -> dict:
    """Allocate 150% of the total size across sources using the repeating weights 5, 2, 1.

    Each source is capped at two epochs, and any excess is redistributed to the other sources.
    """
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        tokens_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * tokens_per_weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * tokens_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_source_usage(rows: list) -> None:
    source_sizes = Counter()
    sampled_tokens = Counter()
    for row in rows:
        source_sizes[row["source"]] += row["size"]
        sampled_tokens[row["source"]] += row["taken"]
    targets = compute_capped_targets(source_sizes)
    for row in rows:
        source = row["source"]
        assert row["source_size"] == source_sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert sampled_tokens[source] == pytest.approx(targets[source], abs=0.501)
        full_epochs = sampled_tokens[source] // max(source_sizes[source], 1)
        assert (
            full_epochs * row["size"]
            <= row["taken"]
            <= min(full_epochs + 1, 2) * row["size"]
        )


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_query_meets_source_targets(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert len(rows) == recipe.read_documents(spark, sample_dir).count()
    assert_source_usage(rows)


def test_edge_cases_meet_source_targets(spark):
    rows = [(n, "w " * n, source) for n in range(20) for source in ("é", "Z", "", None)]
    rows += [(None, "no id", "Z"), (30, None, "empty"), (31, "w\n" * 200_000, "a")]
    rows += [(32, "thrice the same", "copies")] * 3
    usage = (
        recipe.build_training_mixture(with_conflicting_columns(documents(spark, rows)))
        .usage()
        .collect()
    )
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert Counter(row[:2] for row in usage) == expected_sizes
    assert_source_usage(usage)


def test_empty_input_returns_empty_mixture(spark):
    assert recipe.build_training_mixture(documents(spark, [])).usage().collect() == []


def test_blocks_are_fixed_size_evenly_interleaved_and_deterministic(spark):
    rng = random.Random(11)
    docs = documents(
        spark, [(n, "x" * rng.randrange(90), "abcd"[n % 4]) for n in range(800)]
    )

    def build_mixture(df):
        weights_df = make_weights_df(spark, a=5, b=2, c=1)
        return mix_sources(df, weights_df, 0.7, 2, col("n_chars"), block_tokens=32)

    mixture = build_mixture(docs)
    pieces = mixture.pieces.orderBy("slot", "offset").collect()
    block_by_slot = {}
    slot_sizes = Counter()
    token_positions = defaultdict(list)
    for piece in pieces:
        slot = piece["slot"]
        block = (piece["source"], piece["block"])
        assert (
            block_by_slot.setdefault(slot, block) == block
            and piece["offset"] == slot_sizes[slot]
        )
        slot_sizes[slot] += piece["length"]
        start = piece["start"]
        token_positions[piece["key"], piece["epoch"]] += range(
            start, start + piece["length"]
        )
    assert (
        max(slot_sizes.values()) == 32
        and sum(size < 32 for size in slot_sizes.values()) <= 3
    )
    assert all(
        positions == list(range(len(positions)))
        for positions in token_positions.values()
    )

    block_counts = Counter()
    for count, (source, block) in enumerate(block_by_slot.values(), 1):
        assert block == block_counts[source]
        block_counts[source] += 1
        assert all(
            abs(block_counts[s] - count * w / 8) < 4
            for s, w in zip("abcd", (5, 2, 1, 0))
        )

    doc_sizes = {piece["key"]: piece["size"] for piece in pieces}
    expected_ids = [
        key[0]
        for (key, _), positions in token_positions.items()
        if 2 * len(positions) >= doc_sizes[key]
    ]
    assert [row["doc_id"] for row in mixture.documents(docs).collect()] == expected_ids
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert row_multiset(build_mixture(docs.repartition(5)).pieces, "*") == Counter(
            map(tuple, pieces)
        )


def test_heavily_duplicated_row_triggers_skew_join(spark):
    rows = [(0, "again", "web")] * 3000 + [(n, "once", "web") for n in range(1, 100)]
    docs = documents(spark, rows)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    mixture = mix_sources(
        docs, spark.createDataFrame([("web", 1)], "source string, weight int")
    )
    with temporary_settings(spark, skew_join_conf):
        mixed_df = mixture.documents(docs)
        assert sorted(row["doc_id"] for row in mixed_df.collect()) == [
            row[0] for row in rows
        ]
    last_join = next(
        line for line in get_executed_plan(mixed_df).splitlines() if "Join" in line
    )
    assert "skew=true" in last_join
