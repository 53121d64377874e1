"""Test the generic operators against brute-force results on generated data."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from idlewatt.errors import MissingColumnsError, DuplicateKeyError
from idlewatt.operators import day_runs, intervals, joins, prefix, rows
from idlewatt.operators.bloom import BloomFilter
from idlewatt.operators.calendar import fill_missing_days
from idlewatt.operators.components import connected_components
from idlewatt.operators.numbering import add_row_numbers
from idlewatt.operators.substring_join import substring_join
from idlewatt.session import temporary_settings
from tests.support import day, make_df, collect_sorted_rows

hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)
keys = st.integers(0, 2)

ONE_DAY = timedelta(days=1)
DAYS_SCHEMA = "key string, day date"
INTERVALS_SCHEMA = "key int, start_day date, end_day date"


def find_consecutive_runs(days):
    starts = sorted(d for d in days if d - ONE_DAY not in days)
    ends = sorted(d + ONE_DAY for d in days if d + ONE_DAY not in days)
    return list(zip(starts, ends, strict=True))


def random_days(seed, count):
    """Generate (key, date) pairs on both sides of the epoch, with skewed keys and duplicates."""
    rng = random.Random(seed)
    keys = rng.choices(["", "a", "b", "c"], weights=[30, 8, 2, 0.2], k=count)
    return [
        (key, date(1970, 1, 1) + rng.randrange(-140, 140) * ONE_DAY) for key in keys
    ]


def test_days_collapse_into_maximal_runs(spark):
    input_rows = random_days(0, 1500)
    days_by_key = defaultdict(set)
    for key, d in input_rows:
        days_by_key[key].add(d)
    collapsed_df = day_runs.collapse_days_to_intervals(
        make_df(spark, input_rows, DAYS_SCHEMA), ["key"], "day"
    )
    assert collect_sorted_rows(collapsed_df) == sorted(
        (k, *run) for k in days_by_key for run in find_consecutive_runs(days_by_key[k])
    )


def test_mark_known_days_flags_only_stored_days(spark):
    stored_rows = random_days(1, 600)
    batch_rows = [*random_days(2, 600), (None, day(1)), ("a", None)]
    stored_dfs = [
        make_df(spark, stored_rows[offset::2], DAYS_SCHEMA) for offset in (0, 1)
    ]
    first_masks_df, second_masks_df = (
        day_runs.build_day_masks(df, ["key"], "day") for df in stored_dfs
    )
    marked_rows = day_runs.mark_known_days(
        make_df(spark, batch_rows, DAYS_SCHEMA),
        first_masks_df.union(second_masks_df),
        ["key"],
        "day",
        "known",
    ).collect()
    assert len(marked_rows) == len(batch_rows)
    assert all(
        is_known == ((key, d) in stored_rows) for key, d, is_known in marked_rows
    )


@hypothesis_settings
@given(st.lists(st.tuples(keys, st.integers(0, 60), st.integers(1, 9)), min_size=25))
def test_interval_merges_and_overlap_counts_match_brute_force(spark, interval_specs):
    spans = [
        (key, day(start), day(start + length)) for key, start, length in interval_specs
    ]
    df = make_df(spark, spans, INTERVALS_SCHEMA)
    days_by_key = defaultdict(set)
    for key, start, length in interval_specs:
        days_by_key[key].update(day(start + offset) for offset in range(length))
    expected_merged = sorted(
        (key, *run)
        for key in days_by_key
        for run in find_consecutive_runs(days_by_key[key])
    )
    assert (
        collect_sorted_rows(intervals.merge_intervals(df, ["key"])) == expected_merged
    )

    def compute_expected_counts(key, start, end):
        key_spans = [span[1:] for span in spans if span[0] == key]
        overlap_count = sum(other[0] < end and other[1] > start for other in key_spans)
        return overlap_count, sum(other[0] == start for other in key_spans)

    expected_counts = sorted((*span, compute_expected_counts(*span)) for span in spans)
    counts_df = intervals.count_overlaps(df, df, ["key"], "counts")
    assert collect_sorted_rows(counts_df, *df.columns, "counts") == expected_counts
    boundaries = {(span[0], d) for span in spans for d in span[1:]}
    assert collect_sorted_rows(
        intervals.compute_running_counts(df, ["key"]), "key", "day"
    ) == sorted(boundaries)


@pytest.mark.parametrize("tasks", ["1", "3"], ids=["no_hot_key", "one_hot_key"])
def test_edge_case_overlap_counts_match_with_and_without_joins(spark, tasks):
    days = [None, day(1), day(2), day(3)]
    spans = [
        (key, start, end) for key in (None, 1, 2, 2) for start in days for end in days
    ]
    df = make_df(spark, spans, INTERVALS_SCHEMA)
    expected_df = intervals.count_overlaps(df, df, ["key"], "counts")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        actual_df = intervals.count_overlaps(df, df, ["key"], "counts", whole=True)
    assert collect_sorted_rows(
        actual_df, *df.columns, "counts.*"
    ) == collect_sorted_rows(expected_df, *df.columns, "counts.*")


def test_interval_ending_on_month_boundary_excludes_next_month(spark):
    empty_interval = (2, date(2024, 5, 1), date(2024, 5, 1))
    df = make_df(
        spark,
        [(1, date(2023, 12, 31), date(2024, 3, 1)), empty_interval],
        INTERVALS_SCHEMA,
    )
    split_df = intervals.split_by_period(df, "month")
    assert collect_sorted_rows(
        split_df.select("period_start", intervals.length_in_days())
    ) == [
        (date(2023, 12, 1), 1),
        (date(2024, 1, 1), 31),
        (date(2024, 2, 1), 29),
    ]


def test_missing_days_are_filled_with_zeros(spark):
    filled_df = fill_missing_days(
        make_df(spark, [(day(4), 7), (day(1), 5)], "day date, n long"), "day"
    )
    assert collect_sorted_rows(filled_df) == [
        (day(1), 5),
        (day(2), 0),
        (day(3), 0),
        (day(4), 7),
    ]


@hypothesis_settings
@given(
    st.dictionaries(
        st.tuples(keys, st.integers(0, 40)), st.integers(-9, 9), min_size=30
    )
)
def test_prefix_aggregates_accumulate_across_blocks(spark, values):
    input_rows = [(*key_pos, value) for key_pos, value in values.items()]
    df = make_df(spark, input_rows, "key int, at int, value int")
    sum_df = prefix.exclusive_prefix_sum(
        df, ["key"], "at", {"sum": col("value")}, block_size=4
    )
    result_df = prefix.exclusive_prefix_max(
        sum_df, ["key"], "at", {"max": col("value")}, block_size=4
    )

    def compute_expected_row(key, position):
        preceding_values = [
            value
            for key_pos, value in values.items()
            if (key, -1) < key_pos < (key, position)
        ]
        return key, position, sum(preceding_values), max(preceding_values, default=None)

    assert collect_sorted_rows(result_df, "key", "at", "sum", "max") == [
        compute_expected_row(*key_pos) for key_pos in sorted(values)
    ]


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_rows_are_numbered_without_gaps_across_partitions(spark, count):
    names_df = spark.range(count).select(col("id").cast("string").alias("name"))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_numbers(names_df, ["name"], "number")
    assert collect_sorted_rows(numbered_df, "number", "name") == list(
        enumerate(sorted(map(str, range(count))), 1)
    )


def test_prefilter_keeps_all_matches_and_is_skipped_for_large_batch(spark):
    df = spark.range(1000)
    batch_df = spark.range(990, 1010)
    assert collect_sorted_rows(joins.prefilter_by_keys(df, batch_df, ["id"], 20)) == [
        (n,) for n in range(990, 1000)
    ]
    assert (
        joins.prefilter_by_keys(df, batch_df, ["id"], joins.MAX_BROADCAST_HASHES + 1)
        is df
    )


def test_require_unique_error_lists_duplicate_keys(spark):
    joins.require_unique(spark.range(5), ["id"], "units")
    with pytest.raises(
        DuplicateKeyError, match=r"units repeats keys: \{'id': 3\}, \{'id': 4\}$"
    ):
        joins.require_unique(spark.range(5).union(spark.range(3, 9)), ["id"], "units")


def test_require_columns_error_lists_missing_columns_sorted(spark):
    with pytest.raises(MissingColumnsError, match="facility, period$"):
        rows.require_columns(spark.range(1), ["period", "id", "facility"], "the table")


def test_drop_incomplete_rows_checks_only_existing_required_columns(spark):
    df = make_df(spark, [(1, None), (None, 2)], "a int, b int")
    assert collect_sorted_rows(rows.drop_incomplete_rows(df, ["a", "absent"])) == [
        (1, None)
    ]
    assert rows.drop_incomplete_rows(df, ["absent"]).count() == 2


def test_deduplicate_keeps_entire_last_row_including_nulls(spark):
    duplicates = [("k", 1, 9, "first batch"), ("k", 2, 1, "early"), ("k", 2, 2, None)]
    df = make_df(spark, duplicates, "key string, batch int, place int, `a.note` string")
    assert collect_sorted_rows(
        rows.deduplicate_keep_last(df, ["key"], ["batch", "place"], "n")
    ) == [(*duplicates[2], 3)]
    assert collect_sorted_rows(
        rows.deduplicate_keep_last(df, ["key"], [rows.invert_sort_order("batch")])
    ) == [duplicates[0]]


def test_replicate_rows_spreads_hot_row_across_partitions(spark):
    df = make_df(spark, [("hot", 1001), ("cold", 1)], "key string, times long")
    replicated_df = rows.replicate_rows(df, "times", "copy", chunk_size=10)
    assert collect_sorted_rows(replicated_df) == [
        ("cold", 0),
        *[("hot", copy) for copy in range(1001)],
    ]
    assert replicated_df.select(spark_partition_id()).distinct().count() == 8


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    nodes = list(range(600))
    random.Random(0).shuffle(nodes)
    chain = nodes[:300]
    hub = nodes[300:550]
    cycle = nodes[550:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(hub[0], node) for node in hub],
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
    ]
    components_df = connected_components(
        make_df(spark, edges, "a int, b int"), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, hub, cycle)
        for node in component
    ]
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abя湾", k=rng.randrange(14))) for _ in range(150)]
    texts.append("a" * 200_000 + "at the very end")
    terms = {"".join(rng.choices("abя湾z", k=rng.randint(1, 6))) for _ in range(80)} | {
        "very end"
    }
    matches_df = substring_join(
        make_df(spark, zip([*texts, None]), "text string"),
        "text",
        make_df(spark, zip([*terms, "", None]), "term string"),
        "term",
    )
    expected = {(text, term) for text in texts for term in terms if term in text}
    assert collect_sorted_rows(matches_df) == sorted(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.build(spark.range(20_000), ["id"], capacity=20_000)
    candidates_df = bloom_filter.probe(spark.range(40_000), "maybe").where("maybe")
    assert candidates_df.where("id < 20000").count() == 20_000
    assert candidates_df.where("id >= 20000").count() < 200
