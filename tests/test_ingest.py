"""Tests for loads and merges, covering the rows they retain and the files they write."""

from datetime import date

import pytest

from idlewatt import errors, schemas
from idlewatt.operators import joins, prefix
from idlewatt.plans.feed.diagnostics import feed_fields
from idlewatt.plans.feed.pages import flatten_responses
from idlewatt.plans.feed.rules import RecordRules
from idlewatt.plans.ingest import feed_loads, merges, quality
from idlewatt.sources.raw_table import RawTable, normalize
from tests.support import (
    NOON,
    RAW_SCHEMA,
    day,
    list_files,
    make_df,
    make_landed_feed,
    to_midnight,
    page,
    record,
    collect_sorted_rows,
    create_raw_table,
    write_table,
)


def stored_rows(spark, path, *columns):
    return collect_sorted_rows(RawTable(spark, str(path)).read(), *columns)


def test_full_load_drops_invalid_records_and_keeps_unknown_fields(spark, tmp_path):
    first_page = page(
        {"period": "2025-01", "facility": "A", "generator": 1, "capacityMw": 9.5},
        {"period": "2025-01", "facility": None, "generator": 2},
    )
    feed = make_landed_feed(
        spark,
        [first_page, page({"period": "2025-02", "facility": "B", "generator": 3})],
    )
    for _ in range(2):
        result = feed_loads.load_full(feed, str(tmp_path), strict=True)
    assert (result.written, result.dropped, result.endings) == (2, 1, {"short": 1})
    assert stored_rows(spark, tmp_path, *schemas.REPORT_KEY, "extra_fields") == [
        (date(2025, 1, 1), "A", "1", {"capacityMw": "9.5"}),
        (date(2025, 2, 1), "B", "3", {}),
    ]


def test_full_load_counts_invalid_records_towards_cap(spark, tmp_path, caplog):
    pages = [page(record(1), record(2, facility=None)), page(record(3), record(4)), 401]
    result = feed_loads.load_full(
        make_landed_feed(spark, pages, max_records=3), str(tmp_path), strict=True
    )
    assert collect_sorted_rows(result.rows, "period") == [(day(1),), (day(3),)]
    assert "stopped at their record cap" in caplog.text


def test_numeric_literals_are_preserved_in_all_fields(spark, tmp_path):
    payload = (
        '{"period":"2025","facility":-0,"generator":1e3,"facilityName":12345678.5,'
        '"mw":0.12345678901234567890,"meta":{"facility":1.50}},{"period":2025.10}'
    )
    feed = make_landed_feed(spark, ['{"response":{"data":[' + payload + "]}}", page()])
    assert collect_sorted_rows(flatten_responses(feed.answers), "period") == [
        ("2025",),
        ("2025.10",),
    ]
    loaded_df = feed_loads.load_full(feed, str(tmp_path)).rows
    assert collect_sorted_rows(
        loaded_df, *schemas.REPORT_COLUMNS[1:], "extra_fields"
    ) == [
        (
            "-0",
            "12345678.5",
            "1e3",
            {"mw": "0.12345678901234567890", "meta": '{"facility":1.50}'},
        )
    ]


def test_load_applies_custom_record_rules(spark, tmp_path):
    source_path = write_table(
        tmp_path / "stored.parquet", [(1, "01/01/2025", "A", "x", "1")], RAW_SCHEMA
    )
    raw_path = RawTable.working_copy(spark, source_path, str(tmp_path / "raw")).path
    rules = RecordRules(
        ("MM/dd/yyyy",), ("facilityName", "kind"), (*schemas.REPORT_KEY, "kind")
    )
    pages = [
        page(
            record(2, kind="planned"),
            {**record(2, kind="forced"), "period": "01/02/2025"},
        ),
        page(record(1, kind="stored"), record(3)),
        page(record(4, name=None, kind="nameless")),
    ]
    result = feed_loads.load_incremental(
        make_landed_feed(spark, pages, rules), raw_path
    )
    assert (result.written, result.dropped) == (2, 2)
    assert stored_rows(spark, raw_path, "period", "extra_fields.kind") == [
        (day(1), None),
        (day(2), "forced"),
        (day(2), "planned"),
    ]


@pytest.mark.parametrize("key_fields", [("period", "kind"), ("kind", "period")])
def test_deduplication_treats_missing_key_fields_as_equal(spark, tmp_path, key_fields):
    pages = [
        page(record(2, "A"), record(2, "B", name=None)),
        page(record(2, "C", kind="forced"), record(2, "C", kind="forced")),
    ]
    feed = make_landed_feed(spark, pages, RecordRules(key_fields=key_fields))
    inserted_df = feed_loads.load_incremental(
        feed, create_raw_table(spark, tmp_path, [1])
    ).rows
    assert collect_sorted_rows(inserted_df, "facility", "pos") == [("B", 1), ("C", 1)]


def test_numeric_period_is_not_parsed_as_nanoseconds(spark, tmp_path):
    schema = schemas.build_schema(**dict.fromkeys(schemas.REPORT_COLUMNS, schemas.LONG))
    path = write_table(
        tmp_path / "raw.parquet", [(20230105, 1, 1, 1), (2024, 1, 1, 1)], schema
    )
    clean_df, quarantine_df = quality.split_clean_and_quarantine(
        RawTable(spark, path), str(tmp_path / "split")
    )
    assert collect_sorted_rows(clean_df, "period") == [(date(2024, 1, 1),)]
    assert collect_sorted_rows(quarantine_df, "period_text", "reason") == [
        ("20230105", "bad_period")
    ]
    custom_format_df = RawTable(spark, path, ["yyyyMMdd"]).read()
    assert collect_sorted_rows(custom_format_df, "period") == [
        (date(2023, 1, 5),),
        (date(2024, 1, 1),),
    ]


def test_loads_run_exceeding_window_block_size_and_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    page_numbers = range(prefix.BLOCK_SIZE + 10)
    pages = [
        page(record(2, f"site {number}"), record(2, None)) for number in page_numbers
    ]
    feed = make_landed_feed(spark, pages, max_records=len(page_numbers) - 3)
    result = feed_loads.load_incremental(feed, create_raw_table(spark, tmp_path, [1]))
    assert collect_sorted_rows(result.rows, "page_offset") == [
        (2 * number,) for number in page_numbers[:-3]
    ]
    assert (result.written, result.dropped) == (
        len(page_numbers) - 3,
        len(page_numbers) - 4,
    )


def test_empty_feed_writes_nothing(spark, tmp_path):
    assert (
        feed_loads.load_full(make_landed_feed(spark, [page()]), str(tmp_path)).written
        == 0
    )
    assert not list_files(tmp_path)


@pytest.mark.parametrize(
    ("status", "error", "kept"),
    [(500, errors.IncompleteFeedError, 2), (403, errors.AccessDeniedError, 0)],
)
def test_incomplete_feed_raises_only_in_strict_mode(
    spark, tmp_path, status, error, kept
):
    feed = make_landed_feed(
        spark, [page(record(1), record(2)), status, page(record(5))]
    )
    with pytest.raises(error):
        feed_loads.load_full(feed, str(tmp_path), strict=True)
    assert not list_files(tmp_path)
    assert feed_loads.load_full(feed, str(tmp_path)).written == kept


def test_incremental_load_inserts_each_new_key_once(spark, tmp_path):
    raw_path = create_raw_table(spark, tmp_path, [1])
    pages = [
        page(record(2, name="first"), record(2, name="last in its page")),
        page(record(2, name="on a later page"), record(3, generator=None)),
        page(record(1, name="renamed")),
    ]
    result = feed_loads.load_incremental(make_landed_feed(spark, pages), raw_path)
    assert (result.written, result.dropped) == (1, 1)
    assert stored_rows(spark, raw_path, "period", "facility_name") == [
        (day(1), "Alder Point"),
        (day(2), "last in its page"),
    ]

    files_before = list_files(tmp_path)
    assert (
        feed_loads.load_incremental(make_landed_feed(spark, pages), raw_path).written
        == 0
    )
    assert list_files(tmp_path) == files_before


def test_backfill_loads_old_key_missed_by_early_stop(spark, tmp_path):
    raw_path = create_raw_table(spark, tmp_path, [8, 9, 9])
    feed = make_landed_feed(spark, [page(record(9), record(8)), page(record(1))])
    assert feed_loads.load_incremental(feed, raw_path).endings == {"early_stop": 1}
    for _ in range(2):
        merged_df = feed_loads.backfill(feed, raw_path)
        assert collect_sorted_rows(merged_df, "period", "run_id") == [
            (day(1), 1),
            (day(8), None),
            (day(9), None),
        ]


def test_incremental_load_falls_back_to_full_load_when_table_is_missing(
    spark, tmp_path
):
    feed = make_landed_feed(spark, [page(record(1), record(1)), page()])
    assert feed_loads.load_incremental(feed, str(tmp_path)).written == 2


def test_missing_key_columns_raise_without_modifying_table(spark, tmp_path):
    path = write_table(tmp_path / "raw.parquet", [(1, "2025-01-01")], RAW_SCHEMA[:2])
    with pytest.raises(errors.MissingColumnsError, match="facility, generator"):
        feed_loads.load_incremental(make_landed_feed(spark, [page(record(2))]), path)
    assert list_files(tmp_path) == {tmp_path / "raw.parquet"}


def test_audit_rerun_overwrites_previous_output(spark, tmp_path):
    feed = make_landed_feed(
        spark, [page(record(1), record(2)), page(record(2), "junk")]
    )
    stored_keys = RawTable(spark, create_raw_table(spark, tmp_path, [1])).keys()
    for _ in range(2):
        audit_df = feed_loads.audit_runs(feed, stored_keys, str(tmp_path / "audit"))
    assert [row.asDict() for row in audit_df.collect()] == [
        dict(
            run_id=1,
            collected=4,
            dropped=1,
            valid=3,
            repeats=1,
            stored_keys=1,
            new_keys=1,
        )
    ]


def test_field_type_inference_uses_last_value_and_ignores_string_contents(spark):
    element = (
        '{"a": 1, "a": "true", "": [], "A": {"nested": null}, "q\\"": false, "n": null}'
    )
    feed = make_landed_feed(
        spark, ['{"response": {"data": [' + element + ', "{\\"b\\": 1}"]}}']
    )
    assert collect_sorted_rows(
        feed_fields(feed.answers), "field_name", "json_type", "record_count"
    ) == [
        ("", "array", 1),
        ("A", "object", 1),
        ("a", "string", 1),
        ("n", "null", 1),
        ('q"', "boolean", 1),
    ]


def make_arrivals_df(spark, *arrivals):
    """Build a normalized arrivals DataFrame from ``(record_id, batch_id, day_number, name)`` tuples."""
    rows = [
        (record_id, batch_id, NOON, to_midnight(day(day_number)), "A", name, "1", 900.0)
        for record_id, batch_id, day_number, name in arrivals
    ]
    return normalize(make_df(spark, rows, schemas.ARRIVAL_SCHEMA))


def test_insert_unseen_is_idempotent(spark, tmp_path):
    raw_path = create_raw_table(spark, tmp_path, [5, 5])
    arrivals_df = make_arrivals_df(
        spark, (1, 1, 5, "renamed"), (2, 1, -900, "very late")
    )
    assert merges.insert_unseen(arrivals_df, raw_path).count() == 1

    files_before = list_files(tmp_path)
    assert merges.insert_unseen(arrivals_df, raw_path).isEmpty()
    assert list_files(tmp_path) == files_before
    assert stored_rows(spark, raw_path, "facility_name", "capacity_mw") == [
        ("Alder Point", None),
        ("Alder Point", None),
        ("very late", 900.0),
    ]


def test_compaction_is_idempotent_and_preserves_reader_snapshots(spark, tmp_path):
    raw_path = create_raw_table(spark, tmp_path, [1, 1, 2])
    snapshot_df = RawTable(spark, raw_path).read()
    arrivals_df = make_arrivals_df(spark, (9, 1, 2, "earlier batch"), (3, 2, 2, None))
    for _ in range(2):
        compacted_df = merges.upsert_and_compact(arrivals_df, raw_path)
        assert collect_sorted_rows(
            compacted_df, "period", "facility_name", "row_id", "record_id"
        ) == [
            (day(1), "Alder Point", 2, None),
            (day(2), None, None, 3),
        ]
    assert snapshot_df.count() == 3


def test_every_row_is_either_clean_or_quarantined(spark, tmp_path):
    rows = [
        (1, "2025-01-02T13:00", "", None, ""),
        (2, "2025-02-30", None),
        (3,),
        (4, "2025", "A"),
    ]
    table = RawTable(spark, write_table(tmp_path / "raw.parquet", rows, RAW_SCHEMA))
    clean_df, quarantine_df = quality.split_clean_and_quarantine(
        table, str(tmp_path / "split")
    )
    assert collect_sorted_rows(clean_df, "row_id", "period") == [(1, day(2))]
    assert collect_sorted_rows(quarantine_df, "row_id", "period_text", "reason") == [
        (2, "2025-02-30", "bad_period"),
        (3, None, "null_period"),
        (4, "2025", "null_generator"),
    ]


def test_missing_table_has_empty_state(spark, tmp_path):
    state_df = quality.summarize_state(RawTable(spark, str(tmp_path / "absent")).read())
    assert collect_sorted_rows(state_df) == [(0, 0, 0, None)]
