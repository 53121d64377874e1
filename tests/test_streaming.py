"""Tests that streams match batch results across any order, batching, redelivery and restarts."""

import random
from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds

from idlewatt import schemas
from idlewatt.plans.ingest.duckdb_sql import INSERTED_ARRIVALS
from idlewatt.plans.model.history import open_event_table
from idlewatt.plans.reports.fleet import rank_facilities_by_hours
from idlewatt.sources.dataset import Dataset
from idlewatt.sources.raw_table import RawTable
from idlewatt.sources.star import StarFolder
from idlewatt.sources.tables import read_landing_stream
from idlewatt.sources.versioned import VersionedFolder
from idlewatt.streaming import (
    answers,
    daily_counts,
    duckdb_sql,
    ingest,
    queries,
    run_state,
    units,
)
from tests.support import (
    NOON,
    RAW_SCHEMA,
    make_response_rows,
    assert_matches_sql,
    day,
    to_midnight,
    page,
    record,
    collect_sorted_rows,
    write_table,
)

INSERTED_KEYS_SQL = f"SELECT period, facility, generator FROM ({INSERTED_ARRIVALS})"


@contextmanager
def stop_after_next_commit():
    """Fail the stream after the next table commit, before Spark marks the batch as complete."""
    original_commit = VersionedFolder.commit

    def commit_and_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "commit", commit_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            yield


def stream_in_batches(df, base_dir, start_query, *, interrupt=True):
    """Write the shuffled rows as three landing files, restarting the stream for each file."""
    rows = df.collect()
    random.Random(0).shuffle(rows)

    def write_batch(batch_id):
        write_table(
            base_dir / "landing" / f"{batch_id}.parquet", rows[batch_id::3], df.schema
        )

    def run_stream():
        stream_df = read_landing_stream(
            df.sparkSession, str(base_dir / "landing"), df.schema, 1
        )
        start_query(stream_df).awaitTermination()

    write_batch(0)
    run_stream()
    write_batch(1)
    if interrupt:
        with stop_after_next_commit():
            run_stream()
    write_batch(2)
    run_stream()


@pytest.fixture
def arrivals(spark, messy_dir):
    return spark.read.parquet(f"{messy_dir}/outage_arrivals.parquet")


@pytest.mark.parametrize(
    ("table", "keep_current", "read", "sql"),
    [
        (
            "outage_arrivals",
            units.keep_events_current,
            lambda spark, path: open_event_table(spark, path).read(),
            duckdb_sql.ARRIVED_EVENTS,
        ),
        (
            "outage_arrivals",
            units.keep_status_current,
            units.read_status_board,
            duckdb_sql.STATUS_BOARD,
        ),
        (
            "outage_arrivals",
            daily_counts.keep_daily_counts_current,
            daily_counts.read_daily_counts,
            duckdb_sql.DAILY_COUNTS,
        ),
        (
            "feed_pages",
            answers.keep_health_current,
            lambda spark, path: answers.open_health_table(spark, path).read(),
            duckdb_sql.HOURLY_HEALTH,
        ),
    ],
    ids=["events", "status", "daily_counts", "health"],
)
def test_streaming_table_recovers_after_failure(
    spark, messy_dir, tmp_path, table, keep_current, read, sql
):
    source_df = spark.read.parquet(f"{messy_dir}/{table}.parquet")
    output_path = str(tmp_path / "output")
    stream_in_batches(
        source_df, tmp_path, lambda stream_df: keep_current(stream_df, output_path)
    )
    assert_matches_sql(read(spark, output_path), sql, messy_dir)


def test_daily_counts_stay_exact_when_clock_moves_backward(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_path = tmp_path / "counts"
    for batch_id, days in enumerate([[1], [2], [1, 2]]):
        rows = [
            (day_num, batch_id, NOON, to_midnight(day(day_num)), "A", None, "1")
            for day_num in days
        ]
        write_table(landing_dir / f"{batch_id}.parquet", rows, schemas.ARRIVAL_SCHEMA)
        stream_df = read_landing_stream(spark, str(landing_dir), schemas.ARRIVAL_SCHEMA)
        # Mock the clock so each batch appears to run one minute before the previous one.
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                F, "current_timestamp", partial(timestamp_seconds, lit(-60 * batch_id))
            )
            daily_counts.keep_daily_counts_current(
                stream_df, str(output_path)
            ).awaitTermination()
    counts_df = daily_counts.read_daily_counts(spark, str(output_path))
    assert collect_sorted_rows(counts_df) == [(day(1), 1, 1), (day(2), 1, 1)]


def test_running_stream_merges_events_when_gap_day_arrives(spark, tmp_path):
    def write_arrivals(*days):
        rows = [
            (day_num, 1, NOON, to_midnight(day(day_num)), "A", None, "1")
            for day_num in days
        ]
        staging_path = write_table(
            tmp_path / "outbox.parquet", rows, schemas.ARRIVAL_SCHEMA
        )
        Path(staging_path).rename(landing_dir / f"{days[0]}.parquet")

    def collect_events():
        # Wait twice: the first call may return on a listing that started before the file landed.
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_sorted_rows(
            open_event_table(spark, output_path).read(), "outage_id", "duration_hours"
        )

    landing_dir = tmp_path / "landing"
    output_path = str(tmp_path / "events")
    landing_dir.mkdir()
    arrivals_df = read_landing_stream(spark, str(landing_dir), schemas.ARRIVAL_SCHEMA)
    query = units.keep_events_current(arrivals_df, output_path, every="1 second")
    try:
        write_arrivals(1, 3)
        assert collect_events() == [("A-1-20250101", 24.0), ("A-1-20250103", 24.0)]
        write_arrivals(2)
        assert collect_events() == [("A-1-20250101", 72.0)]
    finally:
        query.stop()


@given(st.lists(st.lists(st.integers(-20, 20), min_size=1)))
def test_merge_runs_is_independent_of_order_and_batching(batches):
    runs = ([], [])
    days = {day_num for batch in batches for day_num in batch}
    for batch in batches:
        runs = run_state.merge_runs(*runs, np.array(batch, np.int32))
    next_days = {day_num + 1 for day_num in days}
    assert runs == (sorted(days - next_days), sorted(next_days - days))


def test_long_outage_state_is_small_and_unchanged_by_duplicates(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_path = tmp_path / "events"
    days = [day(1) + timedelta(offset) for offset in range(25_000)]
    rows = [
        (1, 1, NOON, to_midnight(report_date), "A", None, "1") for report_date in days
    ]
    state_update_counts = []
    for batch_id in range(2):
        write_table(landing_dir / f"{batch_id}.parquet", rows, schemas.ARRIVAL_SCHEMA)
        arrivals_df = read_landing_stream(
            spark, str(landing_dir), schemas.ARRIVAL_SCHEMA
        )
        query = units.keep_events_current(arrivals_df, str(output_path))
        query.awaitTermination()
        state_update_counts.append(query.lastProgress.stateOperators[0].numRowsUpdated)
    assert state_update_counts == [1, 0]
    assert (
        0 < sum(file.stat().st_size for file in output_path.rglob("*.changelog")) < 5000
    )
    assert collect_sorted_rows(
        open_event_table(spark, str(output_path)).read(), "duration_hours"
    ) == [(24 * len(days),)]


def count_state_updates(spark, base_dir, batch_id, reports):
    """Stream ``(facility, generator, day)`` into events, and count the changed state entries."""
    rows = [
        (
            1,
            batch_id,
            NOON,
            day_num and to_midnight(day(day_num)),
            facility,
            None,
            generator,
        )
        for facility, generator, day_num in reports
    ]
    write_table(
        base_dir / "landing" / f"{batch_id}.parquet", rows, schemas.ARRIVAL_SCHEMA
    )
    arrivals_df = read_landing_stream(
        spark, str(base_dir / "landing"), schemas.ARRIVAL_SCHEMA
    )
    query = units.keep_events_current(arrivals_df, str(base_dir / "events"))
    query.awaitTermination()
    return query.lastProgress.stateOperators[0].numRowsUpdated


def test_units_share_state_rows_but_large_facility_is_sharded(spark, tmp_path):
    reports = [("A", str(generator), 1) for generator in range(300)]
    assert count_state_updates(spark, tmp_path, 0, reports) == 30
    assert open_event_table(spark, str(tmp_path / "events")).read().count() == 300


def test_units_of_same_facility_stay_distinct_and_only_changed_unit_is_rewritten(
    spark, tmp_path
):
    generators = ["", " ", "1", "2", "é", "1 ", "1.0", "10"]
    reports = [
        ("A", generator, day_num) for generator in generators for day_num in (1, 3, 3)
    ]
    null_key_reports = [(None, "1", 2), ("A", None, 2), ("A", "1", None)]
    count_state_updates(spark, tmp_path, 0, reports + null_key_reports)
    assert count_state_updates(spark, tmp_path, 1, [*reports, ("A", "2", 2)]) == 1

    output_path = str(tmp_path / "events")
    unchanged_events = [
        (generator, 24.0) for generator in generators if generator != "2"
    ]
    events = collect_sorted_rows(
        open_event_table(spark, output_path).read(), "generator", "duration_hours"
    )
    assert sorted(events) == sorted([*unchanged_events, *unchanged_events, ("2", 72.0)])
    folder = VersionedFolder(spark, output_path)
    assert collect_sorted_rows(
        folder.read_parts(folder.parts("rows")[1:]), "generator"
    ) == [("2",)]


def test_unit_days_are_aggregated_over_bounded_number_of_arrow_batches():
    reports = [
        {"facility": ["A"], "generator": ["1"], "day": [day_num]}
        for day_num in range(25)
    ]
    aggregated = pa.Table.from_batches(
        run_state.gather_days(map(pa.record_batch, reports))
    )
    day_chunks = [sorted(chunk) for chunk in aggregated["days"].to_pylist()]
    assert day_chunks == [list(range(10)), list(range(10, 20)), list(range(20, 25))]


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (queries.stream_ingest, 0),
        (queries.stream_landed_pages, 0),
        (queries.stream_unit_status, 0),
        (queries.stream_refresh_star, 1),
    ],
)
def test_stream_handles_empty_landing_dir(spark, tmp_path, query, row_count):
    write_table(
        tmp_path / "raw_outages.parquet",
        [(1, "2025-01-01", "A", None, "1")],
        RAW_SCHEMA,
    )
    (tmp_path / "outage_arrivals.parquet").mkdir()
    (tmp_path / "feed_pages.parquet").mkdir()
    assert query(spark, str(tmp_path)).count() == row_count


def test_replayed_batch_does_not_insert_duplicate_keys(
    spark, messy_dir, tmp_path, arrivals
):
    raw_path = Dataset(spark, messy_dir).raw_working_copy()
    stream_in_batches(
        arrivals,
        tmp_path,
        lambda stream_df: ingest.start_raw_ingest_stream(stream_df, raw_path),
    )
    inserted_df = RawTable(spark, raw_path).read().where("record_id IS NOT NULL")
    assert_matches_sql(
        inserted_df.select(*schemas.REPORT_KEY), INSERTED_KEYS_SQL, messy_dir
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "messy_dir", "empty_dir"])
def test_each_inserted_row_matches_a_source_row(spark, request, caplog, dataset):
    data_dir = request.getfixturevalue(dataset)
    arrivals_df = Dataset(spark, data_dir).arrivals()
    with caplog.at_level("INFO", "idlewatt"):
        inserted_df = queries.stream_ingest(spark, data_dir)
    assert_matches_sql(
        inserted_df.select(*schemas.REPORT_KEY), INSERTED_KEYS_SQL, data_dir
    )
    assert set(collect_sorted_rows(inserted_df)) <= set(
        collect_sorted_rows(arrivals_df, *inserted_df.columns)
    )
    invalid_count = sum(
        None in key for key in collect_sorted_rows(arrivals_df, *schemas.REPORT_KEY)
    )
    assert (
        f"added {inserted_df.count()} rows and dropped {invalid_count} invalid"
        in caplog.text
    )


def test_restart_publishes_after_failure_between_load_and_publish(
    spark, messy_dir, tmp_path
):
    dataset = Dataset(spark, messy_dir)
    star_path = str(tmp_path)
    raw_path = dataset.raw_working_copy()
    star_folder = StarFolder(spark, star_path)
    with stop_after_next_commit():
        ingest.start_star_refresh_stream(
            dataset.arrival_stream(), raw_path, star_path
        ).awaitTermination()
    assert RawTable(spark, raw_path).read().count() > dataset.raw_rows().count()
    assert not star_folder.exists

    ingest.start_star_refresh_stream(
        dataset.arrival_stream(), raw_path, star_path
    ).awaitTermination()
    star = star_folder.read()
    top_facilities_df = rank_facilities_by_hours(star.fact_outage, star.dim_plant)
    assert_matches_sql(top_facilities_df, duckdb_sql.TOP_FACILITIES, messy_dir)


def test_records_are_written_exactly_once_across_restarts(spark, messy_dir, tmp_path):
    output_path = str(tmp_path / "output")
    stream_in_batches(
        Dataset(spark, messy_dir).answers(),
        tmp_path,
        lambda stream_df: answers.keep_records_current(stream_df, output_path),
        interrupt=False,
    )
    records_df = answers.read_records(spark, output_path).drop("extra_fields")
    assert_matches_sql(records_df, duckdb_sql.VALID_RECORDS, messy_dir)


def test_invalid_records_and_malformed_bodies_are_quarantined_once(spark, tmp_path):
    # The second response body simulates an HTML error page.
    responses = [
        (200, page(record(1, facility=None), record(2))),
        (200, "<html>"),
        (200, page()),
    ]
    rows = make_response_rows(
        *[(1, 0, status, body) for status, body in [*responses, (500, "oops")]]
    )
    landing_path = write_table(
        tmp_path / "answers.parquet", rows, schemas.RESPONSE_SCHEMA
    )
    output_path = str(tmp_path / "output")
    for _ in range(2):
        stream_df = read_landing_stream(spark, landing_path, schemas.RESPONSE_SCHEMA)
        answers.keep_records_current(stream_df, output_path).awaitTermination()
    assert collect_sorted_rows(
        answers.read_records(spark, output_path), "fetch_id", "pos"
    ) == [(1, 1)]
    assert collect_sorted_rows(
        answers.read_quarantine(spark, output_path), "fetch_id", "pos", "body", "reason"
    ) == [
        (1, 0, None, "null_facility"),
        (2, None, "<html>", "unreadable_body"),
    ]
