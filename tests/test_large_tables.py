"""Tests for large-table query plans, triggered on small inputs by lowering per-task size limits."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from idlewatt.operators import joins, partitions, rows
from idlewatt.plans.ingest import duckdb_sql as ingest_sql
from idlewatt.plans.ingest import queries as ingest
from idlewatt.plans.ingest import steps as ingest_steps
from idlewatt.plans.model import duckdb_sql as model_sql
from idlewatt.plans.model import queries as model
from idlewatt.plans.model.events import build_keyed_units_and_intervals
from idlewatt.plans.reports import duckdb_sql as reports_sql
from idlewatt.plans.reports import queries as reports
from idlewatt.schemas import REPORT_SCHEMA
from idlewatt.session import temporary_settings
from tests.support import (
    NOON,
    assert_matches_sql,
    day,
    make_df,
    collect_operator_metrics,
    to_midnight,
    make_outage_rows,
    find_plan_nodes,
    make_plant_row,
    recorded_plans,
    collect_sorted_rows,
    write_dataset,
)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "FILE_BYTES_PER_TASK", 500)


@pytest.fixture
def long_outage_dir(tmp_path) -> str:
    """Write a dataset with one unit on a 2,000-day outage and three arrivals that rename it."""
    raw_rows = [(n, day(n).isoformat(), "A", "Old", "1") for n in range(2000)]
    arrival_rows = [
        (n, 1, NOON, to_midnight(day(n)), "A", "New", "1") for n in (1998, 1999, 2000)
    ]
    return write_dataset(
        tmp_path, {"raw_outages": raw_rows, "outage_arrivals": arrival_rows}
    )


def get_raw_write_partitionings(plans: list[str]) -> set[str]:
    (write_plan,) = [
        plan for plan in plans if "WriteFiles" in plan and "/data/raw-" in plan
    ]
    return {
        re.search(r"Arguments: (\w+)", node)[1]
        for node in find_plan_nodes([write_plan], "Exchange")
    }


def collect_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute a DataFrame and return the number of rows written by each shuffle."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    shuffles = [node for node in nodes if node.nodeName() == "Exchange"]
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles]


def get_scaled_shuffle_keys(plans: list[str]) -> set[str]:
    """Return the keys of shuffles with more partitions than the session default of eight."""
    pattern = r"hashpartitioning\(([^()]*), (\d+)\), REPARTITION_BY_NUM"
    matches = re.findall(pattern, "\n".join(plans))
    return {
        re.sub(r"#\w+", "", keys)
        for keys, num_partitions in matches
        if int(num_partitions) > 8
    }


def test_partition_count_scales_with_input_files(spark, tmp_path, small_tasks):
    partition_counts = []
    for _ in range(2):
        spark.range(5000, numPartitions=1).write.parquet(
            str(tmp_path / "a b"), "append"
        )
        df = spark.read.parquet(str(tmp_path / "a b"))
        partition_counts.append(
            partitions.range_partition(df, ["id"]).rdd.getNumPartitions()
        )
    assert partition_counts[0] > 8 and partition_counts[1] == pytest.approx(
        2 * partition_counts[0], abs=1
    )


def test_hot_key_is_deduplicated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(rows, "HOT_KEY_ROWS", 1000)
    df = spark.range(20_000, numPartitions=4).withColumn(
        "key", expr("if(id < 99, id, null)")
    )
    deduplicated_df = rows.deduplicate_range_partitioned(df, ["key"], ["id"], "copies")
    assert collect_sorted_rows(deduplicated_df) == [
        (None, 19_999, 19_901),
        *[(n, n, 1) for n in range(99)],
    ]
    assert sorted(
        collect_operator_metrics(deduplicated_df, "Exchange", "shuffleRecordsWritten")
    ) == [4, 99]


def test_backfill_uses_single_shuffle(spark, messy_dir, small_tasks):
    with recorded_plans(spark) as plans:
        merged_df = ingest.ingest_backfill(spark, messy_dir)
    assert get_raw_write_partitionings(plans) == {"rangepartitioning"}
    assert_matches_sql(merged_df, ingest_sql.BACKFILLED_TABLE, messy_dir)


def test_history_merge_scales_partitions_with_input_size(spark, messy_dir, small_tasks):
    with recorded_plans(spark) as plans:
        merged_df = model.merge_star_history(spark, messy_dir)
    assert get_scaled_shuffle_keys(plans) == {
        "facility, generator, start_day",
        "facility, generator",
    }
    assert_matches_sql(merged_df, model_sql.MERGED_HISTORY, messy_dir)


def test_batch_over_broadcast_limit_still_prefilters_stored_rows(
    spark, long_outage_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 2)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        revisions_df = ingest.ignored_revisions(spark, long_outage_dir)
        assert max(collect_shuffle_row_counts(revisions_df)) < 200
    assert collect_sorted_rows(revisions_df, "record_id", "stored_name") == [
        (1998, "Old"),
        (1999, "Old"),
    ]


def test_facility_outage_spans_scale_partitions_with_input_size(
    spark, messy_dir, small_tasks
):
    with recorded_plans(spark) as plans:
        spans_df = reports.facility_outage_spans(spark, messy_dir)
        assert_matches_sql(spans_df, reports_sql.OUTAGE_SPANS, messy_dir)
    assert get_scaled_shuffle_keys(plans) >= {
        "plant_key",
        "facility_id, day",
        "facility_id",
    }


def test_compaction_uses_single_shuffle(spark, messy_dir, small_tasks):
    with recorded_plans(spark) as plans:
        compacted_df = ingest.compact_keep_last(spark, messy_dir)
    assert get_raw_write_partitionings(plans) == {"rangepartitioning"}
    assert_matches_sql(compacted_df, ingest_sql.COMPACTED_TABLE, messy_dir)


def test_fact_split_at_duplicates_scales_partitions_with_input_size(
    spark, messy_dir, small_tasks
):
    with recorded_plans(spark) as plans:
        fact_df = model.build_fact_split_repeats(spark, messy_dir)
    assert get_scaled_shuffle_keys(plans) == {
        "facility, generator, period",
        "facility, generator",
    }
    assert_matches_sql(fact_df, model_sql.FACT_SPLIT_AT_DUPLICATES, messy_dir)


def test_merged_keys_are_aggregated_as_bitmasks(spark, long_outage_dir):
    keys_df = ingest_steps.key_set(spark, long_outage_dir)
    assert collect_sorted_rows(keys_df) == [(day(n), "A", "1") for n in range(2001)]
    assert sum(collect_shuffle_row_counts(keys_df)) < 40


def test_stored_keys_are_aggregated_as_bitmasks(spark, long_outage_dir):
    keys_df = ingest_steps.scan_existing_state(spark, long_outage_dir)
    assert collect_sorted_rows(keys_df) == [(day(n), "A", "1") for n in range(2000)]
    assert sum(collect_shuffle_row_counts(keys_df)) < 40


def write_facilities_dataset(directory, facilities: list[str]) -> str:
    """Write a star schema with one unit per entry in ``facilities`` and twenty events per unit."""
    plants = [
        make_plant_row(key, facility, str(key))
        for key, facility in enumerate(facilities)
    ]
    events = [
        (key, day(9 * n + key % 4), 2) for key in range(len(plants)) for n in range(20)
    ]
    return write_dataset(
        directory, {"star_plants": plants, "star_outages": make_outage_rows(events)}
    )


def test_overlaps_shuffle_once_by_facility_and_once_by_unit(spark, tmp_path):
    data_dir = write_facilities_dataset(tmp_path, [str(key // 2) for key in range(40)])
    assert collect_shuffle_row_counts(
        reports.concurrent_site_outages(spark, data_dir)
    ) == [800, 800]


def test_only_hot_facility_events_are_joined_to_daily_counts(spark, tmp_path):
    data_dir = write_facilities_dataset(
        tmp_path, ["large"] * 20 + [str(key // 2) for key in range(20)]
    )
    overlaps_df = reports.concurrent_site_outages(spark, data_dir)
    assert collect_operator_metrics(overlaps_df, "Join", "numOutputRows") == [400, 400]
    assert_matches_sql(overlaps_df, reports_sql.SIBLING_UNIT_OVERLAPS, data_dir)


def test_shuffle_partitions_scale_with_row_count(spark):
    df = spark.range(20 * partitions.ROWS_PER_TASK).withColumn("key", col("id") % 100)
    num_partitions, is_hot = partitions.plan_shuffle(df, ["key"])
    assert num_partitions == 20 and df.where(is_hot).isEmpty()


def test_incremental_load_deduplicates_and_partitions_in_single_shuffle(
    spark, messy_dir
):
    with recorded_plans(spark) as plans:
        inserted_df = ingest.ingest_incremental(spark, messy_dir)
    non_index_plans = [plan for plan in plans if "/data/day_index-" not in plan]
    assert get_raw_write_partitionings(non_index_plans) == {"rangepartitioning"}
    assert_matches_sql(inserted_df, ingest_sql.INCREMENTAL_LOAD, messy_dir)


@pytest.mark.parametrize(("tasks", "is_hot"), [("1", False), ("20", True)])
def test_name_aggregation_uses_extra_shuffle_only_for_hot_units(spark, tasks, is_hot):
    names_by_facility = {
        "kept": {1: "Old", 2: "Old", 100: "Old"},
        "lost": {1: "Old", 2: None},
        "lost later": {1: "Old", 100: None},
        "nameless": {1: None, 100: None},
        "renamed": {1: "New", 2: "Old", 100: "Old"},
        "renamed later": {1: "New", 100: "Old"},
    }
    report_rows = [
        (day(n), facility, name, "1")
        for facility in names_by_facility
        for n, name in names_by_facility[facility].items()
    ]
    settings = {"spark.sql.shuffle.partitions": tasks}
    with temporary_settings(spark, settings), recorded_plans(spark) as plans:
        units_df, events_df = build_keyed_units_and_intervals(
            make_df(spark, report_rows * 2, REPORT_SCHEMA)
        )
    block_shuffle_pattern = r"hashpartitioning\(facility#\d+, generator#\d+, block#"
    assert any(re.search(block_shuffle_pattern, plan) for plan in plans) == is_hot
    assert collect_sorted_rows(
        units_df, "plant_key", "plant_name", "has_several_names", "report_count"
    ) == [
        (1, "Old", False, 6),
        (2, "Old", True, 4),
        (3, "Old", True, 4),
        (4, None, False, 4),
        (5, "Old", True, 6),
        (6, "Old", True, 4),
    ]
    assert collect_sorted_rows(events_df, "outage_key") == [
        (key,) for key in range(1, 12)
    ]
