"""Tests for table storage: read isolation during and after writes, and file compatibility."""

import time
from datetime import date
from threading import Barrier
from unittest.mock import Mock

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from idlewatt import errors, schemas
from idlewatt.session import make_scratch_path, side_by_side
from idlewatt.sources import day_index
from idlewatt.sources.keyed_table import KeyedTable
from idlewatt.sources.raw_table import RawTable
from idlewatt.sources.versioned import VersionedFolder
from tests.support import (
    RAW_SCHEMA,
    day,
    list_files,
    make_df,
    collect_sorted_rows,
    write_table,
)


def fake_cluster_session(conf):
    """Return a mock cluster session with just enough state to resolve a scratch directory."""
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(conf=conf, sparkContext=context)


def test_scratch_paths_use_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs://cluster/shared/"})
    first_path = make_scratch_path(session, "raw")
    second_path = make_scratch_path(session, "raw")
    assert first_path.startswith("hdfs://cluster/shared/idlewatt/raw-")
    assert first_path != second_path


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(errors.ConfigurationError, match="spark.checkpoint.dir"):
        make_scratch_path(fake_cluster_session({}), "raw")


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    context = spark.sparkContext
    start_barrier = Barrier(2, timeout=30)

    def run_step(row_count):
        start_barrier.wait()
        return spark.range(row_count).count(), context.getLocalProperty("owner")

    context.setLocalProperty("owner", "nightly")
    try:
        results = side_by_side(spark, lambda: run_step(3), lambda: run_step(2))
    finally:
        context.setLocalProperty("owner", None)
    assert results == [(3, "nightly"), (2, "nightly")]


def test_waits_for_all_steps_before_raising_failure(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished


def test_partially_failed_publish_is_not_visible_to_readers(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.publish({"first": spark.range(1), "second": spark.range(2)})
    snapshot_df = folder.read("second")

    with pytest.raises(Exception, match="out of luck"):
        failing_df = spark.range(1).where(raise_error("out of luck").isNull())
        folder.publish({"first": spark.range(10), "second": failing_df})
    assert (folder.read("first").count(), folder.read("second").count()) == (1, 2)

    folder.publish({"first": spark.range(100), "second": spark.range(200)})
    assert (folder.read("first").count(), folder.read("second").count()) == (100, 200)
    assert snapshot_df.count() == 2


def test_superseded_paths_are_listed_but_not_deleted(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    versions = [folder.publish({"rows": spark.range(1)}) for _ in range(3)]
    assert folder.superseded_paths() == [folder.path_of(versions[0].tables["rows"][0])]
    assert folder.read("rows", versions[0]).count() == 1


def test_versioned_folder_is_readable_after_move(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path / "here")).publish({"rows": spark.range(3)})
    new_path = (tmp_path / "here").rename(tmp_path / "over there")
    assert VersionedFolder(spark, str(new_path)).read("rows").count() == 3


def test_unpublished_table_raises_not_found(spark, tmp_path):
    with pytest.raises(errors.TableNotFoundError):
        VersionedFolder(spark, str(tmp_path)).read("rows")


def test_unmanaged_files_are_not_listed_as_superseded(spark, tmp_path):
    write_table(tmp_path / "data" / "theirs.parquet", [], RAW_SCHEMA)
    with pytest.raises(errors.TableNotFoundError):
        VersionedFolder(spark, str(tmp_path)).superseded_paths()


def test_publish_to_wrong_folder_does_not_overwrite_existing_tables(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.publish({"rows": spark.range(3)})
    with pytest.raises(errors.ConfigurationError, match="holds other tables"):
        folder.publish({"audit": spark.range(1)})
    assert folder.read("rows").count() == 3


@pytest.mark.parametrize(("max_parts", "untouched_rows"), [(16, 1), (2, 1), (2, 100)])
def test_upsert_replaces_all_rows_for_matching_keys(
    spark, tmp_path, max_parts, untouched_rows
):
    schema = schemas.build_schema(key=schemas.TEXT, value=schemas.INT)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_parts)
    assert table.read().isEmpty()
    untouched = [("b", 3)] * untouched_rows
    updates = [
        [("a", 1), ("a", 2), *untouched],
        [("a", 4), ("c", 5)],
        [],
        [("c", 6), ("c", 7)],
    ]
    for update in updates:
        table.upsert(make_df(spark, update, schema))
    assert collect_sorted_rows(table.read()) == [
        ("a", 4),
        *untouched,
        ("c", 6),
        ("c", 7),
    ]


LATE_EVENING_TIMESTAMPS = pd.to_datetime(
    ["2025-01-02 23:59:59.999999", "1969-12-31 23:00:00.000000", None]
)


@pytest.mark.parametrize(
    "periods",
    [
        pa.array(["2025-01-02T23:59", "1969-12-31", "n/a"]),
        pa.array([date(2025, 1, 2), date(1969, 12, 31), None]),
        pa.array(LATE_EVENING_TIMESTAMPS, pa.timestamp("us")),
        pa.array(LATE_EVENING_TIMESTAMPS, pa.timestamp("us", "UTC")),
        pa.array(LATE_EVENING_TIMESTAMPS, pa.timestamp("ns")),
    ],
    ids=lambda periods: str(periods.type),
)
def test_normalizes_externally_written_raw_tables(spark, tmp_path, periods):
    columns = {"period": periods, "facility": [46, 204, None], "generator": [1, 2, 3]}
    pq.write_table(
        pa.table({**columns, "facilityName": ["x", "y", "z"]}), tmp_path / "raw.parquet"
    )
    source_table = RawTable(spark, str(tmp_path / "raw.parquet"))
    for table in (
        source_table,
        RawTable.working_copy(spark, source_table.path, str(tmp_path / "copy")),
    ):
        assert collect_sorted_rows(table.read_for_model(), *schemas.REPORT_COLUMNS) == [
            (None, None, "z", "3"),
            (date(1969, 12, 31), "204", "y", "2"),
            (date(2025, 1, 2), "46", "x", "1"),
        ]


def test_missing_raw_table_is_empty_but_corrupt_table_raises(spark, tmp_path):
    missing_table = RawTable(spark, str(tmp_path / "absent"))
    assert missing_table.read().schema == schemas.REPORT_SCHEMA
    assert missing_table.read().isEmpty()
    with pytest.raises(errors.TableNotFoundError):
        missing_table.read_for_model()

    # This file is corrupted on purpose.
    (tmp_path / "broken.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="broken.parquet"):
        RawTable(spark, str(tmp_path / "broken.parquet")).read()


def test_append_to_working_copy_does_not_modify_source(spark, tmp_path):
    write_table(
        tmp_path / "source" / "part.parquet",
        [(1, "2025-01-01", "A", "x", "1")],
        RAW_SCHEMA,
    )
    source_path = str(tmp_path / "source")
    original_files = list_files(tmp_path / "source")
    report_df = make_df(
        spark, [(day(2), "A", "x", "1")], schemas.REPORT_SCHEMA
    ).withColumn("mw", lit(9))

    with pytest.raises(errors.ConfigurationError, match="working copy"):
        RawTable(spark, source_path).append(report_df)
    RawTable.working_copy(spark, source_path, str(tmp_path / "copy")).append(report_df)

    reopened = RawTable.working_copy(spark, source_path, str(tmp_path / "copy"))
    assert collect_sorted_rows(reopened.read(), "period", "mw") == [
        (day(1), None),
        (day(2), 9),
    ]
    assert list_files(tmp_path / "source") == original_files


def test_rejects_concurrent_write(spark, tmp_path):
    report_df = make_df(spark, [(day(1), "A", "x", "1")], schemas.REPORT_SCHEMA)
    first_writer = RawTable(spark, str(tmp_path))
    second_writer = RawTable(spark, str(tmp_path))
    first_writer.append(report_df)
    with pytest.raises(errors.ConcurrentWriteError):
        second_writer.append(report_df)
    assert RawTable(spark, str(tmp_path)).read().count() == 1


def test_key_index_is_compacted_on_append_and_reset_on_replace(
    spark, tmp_path, monkeypatch
):
    def make_reports(*days):
        return make_df(
            spark,
            [(day(day_num), "A", "x", "1") for day_num in days],
            schemas.REPORT_SCHEMA,
        )

    def get_unseen_periods():
        return collect_sorted_rows(
            RawTable(spark, str(tmp_path)).keys().unseen(make_reports(1, 2, 3, 4)),
            "period",
        )

    monkeypatch.setattr(day_index, "MAX_PARTS", 2)
    for day_num in (1, 2, 3):
        RawTable(spark, str(tmp_path)).append(make_reports(day_num))
    assert len(VersionedFolder(spark, str(tmp_path)).parts(day_index.TABLE_NAME)) == 2
    assert get_unseen_periods() == [(day(4),)]
    RawTable(spark, str(tmp_path)).replace(make_reports(2, 3, 4))
    assert get_unseen_periods() == [(day(1),)]
