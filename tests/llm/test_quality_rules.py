"""Test the quality ledger against a Python reference, along with its policies and ablations."""

import random
from collections import Counter

import pytest

from idlewatt.errors import ConfigurationError
from idlewatt.llm import queries, recipe
from idlewatt.llm.quality_rules import (
    POLICIES,
    RULES,
    STRICT_POLICY,
    QualityPolicy,
    ablate_rules,
    apply_policy,
    build_ledger,
    build_rule_mask,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_multiset,
    collect_sorted_by_id,
    documents,
    make_docs_with_ids,
    get_executed_plan,
    random_text,
    split_words,
    with_conflicting_columns,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def make_failing_texts() -> dict[str, str]:
    """Map each rule name to a synthetic text that fails only that rule."""
    words = random_text(random.Random(6), 100).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 100, 10)]
    return {
        "few_words": " ".join(words[:49]),
        "repeated_words": " ".join(words * 2),
        "short_words": " ".join(word[-2:] for word in words),
        "long_words": " ".join(word * 3 for word in words),
        "symbols": "# ".join(words),
        "few_letters": " 1984 ".join(words),
        "capitals": " ".join(words).upper(),
        "bullets": "\n".join(f"- {line}" for line in lines),
        "ellipses": "…\n".join(lines),
        "repeated_lines": "\nagain\n".join(lines),
        "many_words": random_text(random.Random(7), 100_001),
    }


def test_metrics_match_python_reference_on_edge_cases(spark):
    rng = random.Random(8)
    texts = EDGE_CASE_TEXTS + [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n\nx\n x\n \n \nx\r",
        "#*$%&|<>@",
    ]
    texts += [random_text(rng, length, vocabulary=3) for length in range(30)] + [
        random_text(rng, 300_000, 200)
    ]
    rows = [*enumerate(texts), (None, "no id"), (99, "twice"), (99, "twice")]
    ledger = apply_policy(
        build_ledger(with_conflicting_columns(documents(spark, rows)))
    )
    assert row_multiset(ledger, "doc_id", *BASE_METRICS) == Counter(
        (n, *compute_reference_metrics(text)) for n, text in rows
    )
    assert ledger.where("text IS NULL").first()["failed_rules"] == ["few_words"]
    assert ledger.where("kept").count() == 1


def test_each_rule_sets_a_distinct_failure_bit(spark):
    failing_texts = make_failing_texts()
    words = random_text(random.Random(9), 60).split()
    boundary_texts = [" ".join(words[:50]), " ".join(words + words[:20])]
    ledger = build_ledger(
        make_docs_with_ids(spark, [*failing_texts.values(), *boundary_texts])
    )
    rows = collect_sorted_by_id(apply_policy(ledger, STRICT_POLICY))
    assert list(failing_texts) == list(RULES)
    assert [row["failed_rules"] for row in rows] == [[rule] for rule in RULES] + [
        [],
        [],
    ]
    assert [row["failure_bits"] for row in rows] == [
        1 << bit for bit in range(len(RULES))
    ] + [0, 0]
    assert [row["kept"] for row in rows] == [False] * len(RULES) + [True, True]


def test_ablations_match_policy_with_rule_removed(spark):
    rng = random.Random(10)
    rows = [
        (build_rule_mask(rng.sample(list(RULES), rng.randrange(3))), n)
        for n in range(300)
    ]
    ledger = spark.createDataFrame(rows, "failure_bits long, n_words long")
    report = {
        (row["policy"], row["rule"]): row for row in ablate_rules(ledger).collect()
    }

    def get_passing_word_counts(rules):
        return [
            n_words
            for failure_bits, n_words in rows
            if not failure_bits & build_rule_mask(rules)
        ]

    for policy in POLICIES:
        for rule in policy.rules:
            row, ablated_word_counts = report.pop(
                (policy.version, rule)
            ), get_passing_word_counts(set(policy.rules) - {rule})
            assert row["docs_kept"] == len(get_passing_word_counts(policy.rules))
            assert row["docs_failing"] == len(rows) - len(
                get_passing_word_counts([rule])
            )
            assert row["docs_regained"] == len(ablated_word_counts) - row["docs_kept"]
            assert row["words_regained"] == sum(ablated_word_counts) - sum(
                get_passing_word_counts(policy.rules)
            )
            assert row["implied_bits"] == build_rule_mask([rule])
    assert not report


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    ledger = build_ledger(documents(spark, []))
    assert apply_policy(ledger).collect() == ablate_rules(ledger).collect() == []
    with pytest.raises(ConfigurationError, match="typo"):
        apply_policy(ledger, QualityPolicy("v9", ("typo",)))


def test_query_matches_labels_without_python_udfs_or_shuffle(spark, sample_dir):
    ledger = queries.quality_ledger(spark, sample_dir)
    assert "Python" not in get_executed_plan(
        ledger
    ) and "Exchange" not in get_executed_plan(ledger)
    texts = recipe.read_documents(spark, sample_dir).select("doc_id", "text")
    labels = recipe.read_labels(spark, sample_dir)
    for row in ledger.join(texts, "doc_id").join(labels, "doc_id", "left").collect():
        n_words, *_, n_repeated = expected = compute_reference_metrics(row["text"])
        assert tuple(row[name] for name in BASE_METRICS) == expected
        assert row["base_failed"] == (n_words < 50 or 2 * n_repeated > n_words)
        if row["quality"] is not None:
            assert row["kept"] == (row["quality"] == 1 and not row["base_failed"])
    standard_policy_df = queries.quality_rule_ablations(spark, sample_dir).where(
        "policy = 'v2'"
    )
    assert standard_policy_df.first()["docs_kept"] == ledger.where("kept").count()
