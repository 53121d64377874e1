"""Heuristic document quality rules, implemented using only Spark built-ins.

Texts are scanned once to build a *ledger*: a table of metrics and a bitmask of failed rules for
each document. A *policy* is a mask of the rules to enforce. Filtering under any policy, and
ablating any rule, then requires only the stored ledger. Most thresholds follow Rae et al.,
"Scaling Language Models" (2021).
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_and,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from idlewatt.errors import ConfigurationError
from idlewatt.llm.documents import WORD_PATTERN, let, pack, text_or_empty, unpack, words

REPEAT_WINDOW = 3

# Failure condition for each rule. A rule's position is its bit index in stored ledgers, so new
# rules must be appended at the end.
RULES: Mapping[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "bullets": "100 * n_bullet_lines > 90 * n_lines",
    "ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_words": "n_words > 100000",
}


def build_rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    rules = set(rules)
    if unknown := rules.difference(RULES):
        raise ConfigurationError(f"unknown quality rules: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass to be kept."""

    version: str
    rules: tuple[str, ...]

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to the rules that this policy enforces."""
        return col("failure_bits").bitwiseAND(build_rule_mask(self.rules))


BASE_POLICY = QualityPolicy("v1", ("few_words", "repeated_words"))
STANDARD_POLICY = QualityPolicy(
    "v2",
    (
        *BASE_POLICY.rules,
        "short_words",
        "long_words",
        "symbols",
        "few_letters",
        "capitals",
        "bullets",
        "ellipses",
    ),
)
STRICT_POLICY = QualityPolicy(
    "v3", (*STANDARD_POLICY.rules, "repeated_lines", "many_words")
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def _filter_duplicate_elements(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Sort an array and keep only the elements whose key occurs more than once."""

    def keep_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, index: (key(value) == key(get(sorted_values, index + 1)))
            | (key(value) == key(get(sorted_values, index - 1))),
        )

    return let(sort_array(values), keep_duplicates)


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    N-grams are first sorted as integers, with a hash in the high bits and the start index in the
    low bits. Only those with a duplicate hash are then compared by their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(REPEAT_WINDOW)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32) + start

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(all_words) - REPEAT_WINDOW)
    candidates = _filter_duplicate_elements(
        transform(starts, encode_ngram), lambda c: shiftright(c, 32)
    )
    duplicates = _filter_duplicate_elements(
        transform(candidates, decode_ngram), lambda w: w["words"]
    )
    covered_indices = transform(
        duplicates, lambda w: sequence(w["start"], w["start"] + REPEAT_WINDOW - 1)
    )
    n_covered = size(array_distinct(flatten(covered_indices)))
    return when(size(all_words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _compute_text_metrics(text: Column) -> Column:
    def count_matching(values: Column, pattern: str) -> Column:
        return size(F.filter(values, lambda value: value.rlike(pattern)))

    def build_metrics(all_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(all_words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": regexp_count(text, lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
            "n_bullet_lines": count_matching(lines, r"^\s*+[-*•]\s"),
            "n_ellipsis_lines": regexp_count(text, lit(r"(\.\.\.|…)[ \t\r]*+(\n|\z)")),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda all_words: let(
            non_blank_lines, lambda lines: build_metrics(all_words, lines)
        ),
    )


def build_ledger(docs: DataFrame) -> DataFrame:
    """Add text metrics and ``failure_bits``, a bitmask of the :data:`RULES` that each row fails.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``#*$%&|<>``
    and ``n_capitals`` the uppercase letters. ``n_lines`` counts the lines that contain a word, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by repeated trigrams, including the first occurrence.

    For null or empty text, every metric is 0 and only ``few_words`` fails. A metric equal to its
    threshold passes. Rows are evaluated independently with no shuffle, so duplicate rows get
    identical results. Empty input returns no rows.
    """
    # Use a generator so Spark doesn't inline the metrics into each downstream filter and projection.
    with_metrics = pack(docs).select(
        "doc", inline(array(_compute_text_metrics(text_or_empty("doc.text"))))
    )
    bits = [
        shiftleft(expr(rule).cast("long"), bit)
        for bit, rule in enumerate(RULES.values())
    ]
    metric_columns = {name: col(name) for name in with_metrics.columns[1:]}
    return unpack(
        with_metrics,
        **metric_columns,
        failure_bits=reduce(lambda a, b: a.bitwiseOR(b), bits),
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and the list of ``failed_rules`` to each row."""
    failed_rules = [
        when(policy.failures().bitwiseAND(build_rule_mask([rule])) != 0, lit(rule))
        for rule in RULES
    ]
    return ledger.withColumns(
        {
            "kept": policy.failures() == 0,
            "policy": lit(policy.version),
            "failed_rules": array_compact(array(*failed_rules)),
        }
    )


def ablate_rules(
    ledger: DataFrame, policies: Iterable[QualityPolicy] = POLICIES
) -> DataFrame:
    """Report the impact of each ``rule`` in each ``policy``. An empty ledger returns no rows.

    ``docs_kept`` counts the documents that pass the policy and ``docs_failing`` those that fail
    the rule. ``docs_regained`` and ``words_regained`` cover the documents that fail no other rule
    in the policy, and would be recovered by disabling this one. ``implied_bits`` is the bitmask of
    policy rules failed by every document that fails this rule, or null if no document fails it.
    """
    pattern_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            lit(build_rule_mask([rule])).cast("long").alias("bit"),
            policy.failures().alias("failures"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    failures = col("failures")
    fails_rule = failures.bitwiseAND(col("bit")) != 0
    is_only_failure = failures == col("bit")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        pattern_counts.select("docs", "words", inline(array(*policy_rules)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("docs", failures == 0).alias("docs_kept"),
            sum_if("docs", fails_rule).alias("docs_failing"),
            sum_if("docs", is_only_failure).alias("docs_regained"),
            sum_if("words", is_only_failure).alias("words_regained"),
            bit_and(when(fails_rule, failures)).alias("implied_bits"),
        )
    )
