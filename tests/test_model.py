"""Tests for building and refreshing the star schema, with hand-computed expected results."""

import pytest

from idlewatt import errors, schemas
from idlewatt.plans.ingest.feed_loads import load_incremental
from idlewatt.plans.model import build, dimensions, events, history, identity
from idlewatt.plans.reports.integrity import find_integrity_violations
from idlewatt.plans.serving.service import OutageService
from idlewatt.session import temporary_settings
from idlewatt.sources.dataset import Dataset
from idlewatt.sources.raw_table import filter_valid_reports
from idlewatt.sources.star import TABLE_SCHEMAS, StarFolder
from tests.support import (
    RAW_SCHEMA,
    day,
    make_df,
    make_landed_feed,
    to_midnight,
    page,
    record,
    collect_sorted_rows,
    create_raw_table,
    write_table,
)


def make_reports_df(spark, *days, facility="100", name="Plant A", generator="1"):
    return make_df(
        spark,
        [(day(n), facility, name, generator) for n in days],
        schemas.REPORT_SCHEMA,
    )


def test_consecutive_days_collapse_into_one_event_with_exclusive_end(spark):
    second_plant_df = make_reports_df(
        spark, 2, facility="200", name="Plant B", generator="2"
    )
    star = build.model_star(
        second_plant_df.union(make_reports_df(spark, 1, 2, 3, 5))
    ).star
    assert collect_sorted_rows(star.dim_plant) == [
        (1, "100", "Plant A", "Unit 1", "1"),
        (2, "200", "Plant B", "Unit 2", "2"),
    ]
    assert collect_sorted_rows(star.dim_date, "calendar_date") == [
        (day(n),) for n in (1, 2, 3, 5)
    ]
    assert collect_sorted_rows(star.fact_outage) == [
        (
            1,
            1,
            20250101,
            to_midnight(day(1)),
            to_midnight(day(4)),
            72.0,
            "100-1-20250101",
        ),
        (
            2,
            1,
            20250105,
            to_midnight(day(5)),
            to_midnight(day(6)),
            24.0,
            "100-1-20250105",
        ),
        (
            3,
            2,
            20250102,
            to_midnight(day(2)),
            to_midnight(day(3)),
            24.0,
            "200-2-20250102",
        ),
    ]


def test_duplicate_day_counts_once_unless_splitting_at_duplicates(spark):
    reports_df = make_reports_df(spark, 1, 2, 2, 2, 3)
    assert collect_sorted_rows(
        events.build_outage_fact(reports_df), "duration_hours"
    ) == [(72.0,)]
    split_df = events.build_outage_fact_split_at_duplicates(reports_df)
    assert collect_sorted_rows(
        split_df, "outage_key", "date_key", "duration_hours"
    ) == [
        (1, 20250101, 48.0),
        (2, 20250102, 24.0),
        (3, 20250102, 48.0),
    ]


def test_reverted_name_starts_new_version_but_date_gap_does_not(spark):
    day_name_pairs = [
        (1, "Old"),
        (200, "Old"),
        (400, "Old"),
        (400, "New"),
        (401, None),
        (600, "Old"),
    ]
    reports_df = make_df(
        spark,
        [(day(n), "A", name, "1") for n, name in day_name_pairs],
        schemas.REPORT_SCHEMA,
    )
    assert collect_sorted_rows(
        dimensions.build_name_versions(reports_df).drop(*schemas.UNIT_KEY)
    ) == [
        (1, "Old", day(1), day(400)),
        (2, "New", day(400), day(600)),
        (3, "Old", day(600), None),
    ]


def test_surrogate_keys_follow_lexicographic_order(spark):
    reports_df = make_df(
        spark,
        [(day(1), f, None, "1") for f in ("46", "204", "1715")],
        schemas.REPORT_SCHEMA,
    )
    keys = collect_sorted_rows(
        dimensions.build_unit_dimension(reports_df), "plant_key", "facility_id"
    )
    assert keys == [(1, "1715"), (2, "204"), (3, "46")]


def test_model_star_on_multiple_partitions_matches_per_table_builds(spark, messy_dir):
    dataset = Dataset(spark, messy_dir)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        model = build.model_star(dataset.raw_rows().repartition(5))
    star, reports_df = model.star, dataset.reports()
    assert collect_sorted_rows(star.dim_plant) == collect_sorted_rows(
        dimensions.build_unit_dimension(reports_df)
    )
    assert collect_sorted_rows(star.dim_date) == collect_sorted_rows(
        dimensions.build_date_dimension(reports_df)
    )
    assert collect_sorted_rows(star.fact_outage) == collect_sorted_rows(
        events.build_outage_fact(reports_df)
    )
    assert model.dropped_rows == dataset.raw_rows().count() - reports_df.count()
    assert collect_sorted_rows(model.renamed_units) == collect_sorted_rows(
        build.check_unit_names(reports_df), *schemas.UNIT_KEY
    )
    assert find_integrity_violations(star).isEmpty()


@pytest.mark.parametrize("job", [build.model_star, build.check_unit_names])
@pytest.mark.parametrize("other_name", ["PLANT A", None])
def test_strict_mode_error_lists_units_with_multiple_names(spark, job, other_name):
    job(make_reports_df(spark, 1, 2), strict=True)
    with pytest.raises(
        errors.DuplicateKeyError, match="'facility': '100', 'generator': '1'"
    ):
        job(
            make_reports_df(spark, 1).union(make_reports_df(spark, 2, name=other_name)),
            strict=True,
        )


def test_rebuild_replaces_star_only_on_success(spark, tmp_path):
    def rebuild(name, rows, schema=RAW_SCHEMA):
        raw_path = write_table(tmp_path / name, rows, schema)
        build.rebuild_star(spark, raw_path, str(tmp_path / "star"))

    rebuild(
        "first.parquet",
        [(1, "2025-01-01", "A", "x", "1"), (2, "2025-01-01", "B", "y", "1")],
    )
    rebuild("second.parquet", [(1, "2025-01-09", "C", "z", "1")])
    with pytest.raises(errors.MissingColumnsError, match="facility_name, generator"):
        rebuild("third.parquet", [(1, "2025-01-09", "C")], RAW_SCHEMA[:3])

    published_star = StarFolder(spark, str(tmp_path / "star")).read()
    assert collect_sorted_rows(published_star.fact_outage, "outage_id") == [
        ("C-1-20250109",)
    ]
    assert {
        name: df.schema for name, df in published_star.tables().items()
    } == TABLE_SCHEMAS


def test_rerun_completes_refresh_interrupted_after_load(spark, tmp_path):
    raw_path = create_raw_table(spark, tmp_path, [1, 3])
    star_path = str(tmp_path / "star")
    build.rebuild_star(spark, raw_path, star_path)
    service = OutageService(StarFolder(spark, star_path))
    feed = make_landed_feed(spark, [page(record(2))])

    load_incremental(feed, raw_path)
    assert service.query().total == 2
    result = build.refresh_star(
        feed, raw_path, star_path, incremental=True, preview_rows=2
    )
    assert result.load.written == 0
    assert result.row_counts == {"dim_plant": 1, "dim_date": 3, "fact_outage": 1}
    assert result.preview.count() == 4
    assert collect_sorted_rows(service.query().rows, "duration_hours") == [(72.0,)]
    service.close()


def test_empty_feed_does_not_overwrite_published_star(spark, tmp_path):
    star_path = str(tmp_path / "star")
    build.publish_star(make_reports_df(spark, 1), star_path)
    with pytest.raises(errors.TableNotFoundError):
        build.refresh_star(
            make_landed_feed(spark, [page()]), str(tmp_path / "raw"), star_path
        )
    assert StarFolder(spark, star_path).read().fact_outage.count() == 1


def test_merging_late_reports_matches_full_rebuild(spark, messy_dir, tmp_path):
    dataset = Dataset(spark, messy_dir)
    late_df = filter_valid_reports(dataset.arrivals())
    expected = collect_sorted_rows(
        events.build_unit_events(dataset.reports().unionByName(late_df, True))
    )
    table = history.open_event_table(spark, str(tmp_path))
    table.upsert(events.build_unit_events(dataset.reports()))

    changes_df = history.merge_late_reports(table, late_df)
    assert collect_sorted_rows(table.read()) == expected
    history.apply_event_changes(table, changes_df)
    assert collect_sorted_rows(table.read()) == expected
    assert history.compute_event_changes(table.read(), late_df).isEmpty()


def test_facility_grouping_ignores_case_and_blank_names(spark):
    names = [
        ("9", "Mühle"),
        ("5", " MÜHLE "),
        ("5", "Elm"),
        ("10", "elm"),
        ("7", " "),
        ("8", ""),
    ]
    raw_df = make_df(
        spark,
        [(None, *pair) for pair in [*names, (None, "Elm")]],
        schemas.REPORT_SCHEMA,
    )
    assert collect_sorted_rows(identity.group_facilities_by_shared_name(raw_df)) == [
        ("10", "10", 3),
        ("5", "10", 3),
        ("7", "7", 1),
        ("8", "8", 1),
        ("9", "10", 3),
    ]
