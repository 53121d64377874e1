"""Tests for the query plan properties that determine performance at scale."""

import contextlib
import io
import re
import string
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from idlewatt.operators import numbering
from idlewatt.operators.joins import lookup_join
from idlewatt.plans.feed import queries as feed
from idlewatt.plans.ingest import queries as ingest
from idlewatt.plans.ingest.merges import insert_unseen
from idlewatt.plans.model import queries as model
from idlewatt.plans.reports import queries as reports
from idlewatt.plans.serving import batch, scopes
from idlewatt.plans.serving import queries as serving
from idlewatt.plans.serving.service import OutageService
from idlewatt.plans.serving.view import OutageFilter
from idlewatt.schemas import (
    ARRIVAL_SCHEMA,
    DIM_PLANT_SCHEMA,
    FACT_OUTAGE_SCHEMA,
    REQUEST_SCHEMA,
)
from idlewatt.session import materialize, temporary_settings
from idlewatt.sources.dataset import Dataset
from idlewatt.sources.raw_table import RawTable, normalize
from idlewatt.sources.star import StarFolder
from idlewatt.sources.tables import read_landing_stream
from idlewatt.streaming.ingest import start_raw_ingest_stream
from tests.support import (
    NOON,
    day,
    make_df,
    collect_operator_metrics,
    to_midnight,
    make_outage_rows,
    find_plan_nodes,
    make_plant_row,
    recorded_plans,
    collect_sorted_rows,
    create_raw_table,
    write_table,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def explain_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = explain_plan(serving.filter_facility_outages(spark, sample_dir), "formatted")
    assert "EqualTo(facility_id,7305)" in plan
    assert "GreaterThanOrEqual(outage_start,2018-01-01" in plan
    assert "LessThan(outage_start,2020-01-01" in plan
    plan = explain_plan(reports.top_plants(spark, sample_dir), "formatted")
    assert "ReadSchema: struct<plant_key:bigint,duration_hours:double>" in plan


def test_merge_scans_only_index_blocks_for_incoming_days(spark, tmp_path):
    def merge_days(*days):
        rows = [
            (day_number, 1, NOON, to_midnight(day(day_number)), "A", None, "1")
            for day_number in days
        ]
        return collect_sorted_rows(
            insert_unseen(normalize(make_df(spark, rows, ARRIVAL_SCHEMA)), raw_path),
            "period",
        )

    raw_path = create_raw_table(spark, tmp_path, range(-1200, 0, 2))
    assert merge_days(0) == [(day(0),)]
    with recorded_plans(spark) as plans:
        assert (
            RawTable(spark, raw_path).keys().newest_day
            == (day(0) - date(1970, 1, 1)).days
        )
    assert not plans

    with recorded_plans(spark) as plans:
        assert merge_days(-1101, -1100, 0, 1) == [(day(-1101),), (day(1),)]
    scans = find_plan_nodes(plans, "Scan parquet")
    assert not any("stored.parquet" in scan for scan in scans)
    index_scans = [scan for scan in scans if "day_index" in scan]
    assert index_scans and all("In(block, [296,313])" in scan for scan in index_scans)


def test_only_first_micro_batch_scans_source_table(spark, tmp_path):
    raw_path = create_raw_table(spark, tmp_path, [1])
    scan_counts = []
    for batch_number in (1, 2):
        arrival = (
            batch_number,
            batch_number,
            NOON,
            to_midnight(day(batch_number)),
            "A",
            None,
            "1",
        )
        write_table(
            tmp_path / "landing" / f"{batch_number}.parquet", [arrival], ARRIVAL_SCHEMA
        )
        with recorded_plans(spark) as plans:
            stream_df = read_landing_stream(
                spark, str(tmp_path / "landing"), ARRIVAL_SCHEMA
            )
            start_raw_ingest_stream(stream_df, raw_path).awaitTermination()
        scan_counts.append(sum("stored.parquet" in plan for plan in plans))
    assert scan_counts == [1, 0]


@pytest.mark.parametrize("query", [ingest.ingest_full, ingest.ingest_incremental])
def test_load_parses_response_bodies_once_without_shuffling_them(
    spark, sample_dir, query
):
    with recorded_plans(spark) as plans:
        query(spark, sample_dir)
    (parse_plan,) = [plan for plan in plans if "feed_pages.parquet" in plan]
    assert parse_plan.count('{"parts":[') == 1
    assert not any("body#" in node for node in find_plan_nodes(plans, r"\w*Exchange"))
    assert sum("raw_outages.parquet" in plan for plan in plans) <= 1


def test_date_filter_prunes_other_years_of_published_fact_table(
    spark, sample_dir, tmp_path
):
    folder = StarFolder(spark, str(tmp_path))
    fact_files = folder.publish(
        Dataset(spark, sample_dir).star()
    ).fact_outage.inputFiles()
    date_filter = OutageFilter(start_date="2019-03-01", end_date="2019-09-30")
    files_per_scan = collect_operator_metrics(
        OutageService(folder, cache=False).view(date_filter), "Scan", "numFiles"
    )
    assert len(fact_files) >= 8 and files_per_scan == [1, 1, 1]


def test_second_query_skips_key_validation(spark, sample_dir):
    serving.query_outages(spark, sample_dir)
    with recorded_plans(spark) as plans:
        serving.query_outages(spark, sample_dir)
    assert len(plans) == 1


def test_broad_searches_do_not_cause_join_fan_out(spark, monkeypatch):
    names = ["abcdefghijklm", "hijklmnopqrst", "nopqrstuvwxyz"]
    plants = [
        make_plant_row(key, str(key), name=names[key % 3]) for key in range(1, 61)
    ]
    events = make_outage_rows(
        (key, day(-9 * n - key), 1) for key in range(1, 61) for n in range(300)
    )
    requests = [
        (ord(letter), 1, 10, *[None] * 5, letter) for letter in string.ascii_lowercase
    ]
    join_row_counts = []

    def materialize_with_join_metrics(df):
        join_row_counts.extend(collect_operator_metrics(df, "Join", "numOutputRows"))
        return materialize(df)

    for module in (batch, scopes, numbering):
        monkeypatch.setattr(module, "materialize", materialize_with_join_metrics)
    tables = [
        (requests, REQUEST_SCHEMA),
        (events, FACT_OUTAGE_SCHEMA),
        (plants, DIM_PLANT_SCHEMA),
    ]
    pages_df = materialize_with_join_metrics(
        batch.build_request_pages(*[make_df(spark, *table) for table in tables])
    )
    assert pages_df.count() == 260
    assert max(join_row_counts) <= len(events)


def test_periods_and_response_bodies_are_parsed_once(spark, sample_dir):
    assert explain_plan(model.bridged_outages(spark, sample_dir)).count("RLIKE") == 1
    for query in (
        feed.flatten_pages,
        feed.fetch_pages_with_retry,
        feed.discover_feed_fields,
    ):
        assert explain_plan(query(spark, sample_dir)).count('{"parts":[') == 1


@pytest.mark.parametrize(
    "query", [feed.fetch_pages_with_retry, reports.longest_outages_per_facility]
)
def test_window_group_limit_applies_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", explain_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        model.label_outage_days,
        model.plant_name_history,
        reports.concurrent_site_outages,
        reports.facility_outage_spans,
        reports.prorated_monthly_hours,
        reports.star_integrity_audit,
        reports.trailing_year_burden,
        serving.search_plant_name,
    ],
)
def test_plan_has_no_single_partition_broadcast_cartesian_or_python_nodes(
    spark, sample_dir, query
):
    with temporary_settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = explain_plan(query(spark, sample_dir))
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python", plan)


def test_lookup_join_splits_skewed_partition_between_aggregations(spark):
    skew_join_conf = {
        **NO_AUTO_BROADCAST_CONF,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(50_000, numPartitions=8).withColumn(
        "key", expr("if(id % 4 > 0, 0, id)")
    )
    with temporary_settings(spark, skew_join_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        totals_df = joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        totals_df.collect()
    assert "skew=true" in explain_plan(totals_df)
