"""Tests for the star schema serving layer: filters, pagination, caching, previews and exports."""

import json
import os
from pathlib import Path

import pandas as pd
import pytest

from idlewatt import errors, schemas
from idlewatt.plans.model import steps as model_steps
from idlewatt.plans.serving import exports, inspection, paging, queries, steps
from idlewatt.plans.serving.service import OutageService
from idlewatt.plans.serving.view import OutageFilter, build_joined_view
from idlewatt.sources.dataset import Dataset
from idlewatt.sources.star import TABLE_SCHEMAS, StarFolder
from tests.support import (
    date_row,
    day,
    connect_duckdb,
    make_df,
    make_outage_rows,
    make_plant_row,
    collect_sorted_rows,
    write_dataset,
    write_table,
)

TABLES = {
    "dim_plant": [
        make_plant_row(1, "100", "1", "St. Mary"),
        make_plant_row(2, "200", "2", "Stone"),
    ],
    "dim_date": [date_row(day(1)), date_row(day(5))],
    "fact_outage": make_outage_rows([(1, day(1), 9), (2, day(5), 1), (3, day(3), 1)]),
}


def write_star(folder, **overrides):
    for name, rows in {**TABLES, **overrides}.items():
        write_table(folder / f"{name}.parquet", rows, TABLE_SCHEMAS[name])


@pytest.fixture
def service(spark, tmp_path):
    write_star(tmp_path)
    outage_service = OutageService(StarFolder(spark, str(tmp_path)))
    yield outage_service
    outage_service.close()


@pytest.mark.parametrize(
    ("filters", "outage_keys"),
    [
        ({}, [2, 3, 1]),
        ({"facility_id": "", "plant_name": "", "start_date": ""}, [2, 3, 1]),
        ({"facility_id": 100}, [1]),
        ({"generator": "2"}, [2]),
        ({"plant_key": 3}, [3]),
        ({"plant_name": "ST."}, [1]),
        ({"plant_name": "ST.", "name_is_regex": True}, [2, 1]),
        ({"start_date": "2025-01-05", "end_date": "2025-01-05"}, [2]),
        ({"end_date": day(1)}, [1]),
        ({"facility_id": "100", "generator": "2"}, []),
    ],
)
def test_filters(service, filters, outage_keys):
    response = service.query(OutageFilter(**filters)).to_response()
    assert [event["outage_key"] for event in response["data"]] == outage_keys
    assert (response["page"], response["limit"], response["total"]) == (
        1,
        100,
        len(outage_keys),
    )


@pytest.mark.parametrize(
    "filters",
    [
        {"plant_key": 0},
        {"start_date": "2025-02-30"},
        {"end_date": "20250105"},
        {"end_date": "soon"},
    ],
)
def test_rejects_invalid_filters(filters):
    with pytest.raises(errors.InvalidRequestError):
        OutageFilter(**filters)


def test_rejects_invalid_regex_but_accepts_it_as_literal(service):
    assert service.query(OutageFilter(plant_name="(")).total == 0
    with pytest.raises(errors.InvalidRequestError):
        service.query(OutageFilter(plant_name="(", name_is_regex=True))


@pytest.mark.parametrize(("page", "limit"), [(0, 10), (1, 0), (1, 1001)])
def test_rejects_invalid_pagination_params(service, page, limit):
    with pytest.raises(errors.InvalidRequestError):
        service.query(page=page, limit=limit)


def test_out_of_range_page_still_returns_total(service):
    response = service.query(page=3_000_000, limit=1000).to_response()
    assert (response["total"], response["data"]) == (3, [])


@pytest.mark.parametrize("max_top_rows", [paging.MAX_TOP_ROWS, 0])
def test_pages_cover_all_rows_in_order(spark, messy_dir, max_top_rows):
    view = build_joined_view(Dataset(spark, messy_dir).star())
    pages = [
        paging.paginate(view, page, 450, max_top_rows).rows for page in (1, 2, 3, 4)
    ]
    paged_rows = [
        row
        for page_df in pages
        for row in collect_sorted_rows(page_df, "place", "outage_key")
    ]
    assert paged_rows == collect_sorted_rows(
        paging.assign_page_numbers(view), "place", "outage_key"
    )


def test_cache_is_invalidated_only_when_snapshot_changes(service, tmp_path):
    assert service.query().total == 3
    fact_path = tmp_path / "fact_outage.parquet"
    original_stat = fact_path.stat()
    # Corrupt the file but preserve its size and mtime to prove the next query doesn't read it.
    fact_path.write_bytes(b"\0" * original_stat.st_size)
    os.utime(fact_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert service.query().total == 3

    write_star(tmp_path, fact_outage=TABLES["fact_outage"][:1])
    assert service.query().total == 1


def test_reloads_table_directory_overwritten_in_place(spark, tmp_path):
    service = OutageService(StarFolder(spark, str(tmp_path)))
    for name in ("dim_date", "fact_outage"):
        write_table(tmp_path / f"{name}.parquet", TABLES[name], TABLE_SCHEMAS[name])
    for name in ("Ash", "Elm"):
        plants_df = make_df(
            spark, [make_plant_row(1, "100", name=name)], schemas.DIM_PLANT_SCHEMA
        )
        plants_df.write.mode("overwrite").parquet(str(tmp_path / "dim_plant.parquet"))
        assert collect_sorted_rows(
            service.query(OutageFilter(plant_key=1)).rows, "plant_name"
        ) == [(name,)]
    service.close()


def test_missing_tables_raise_not_found(spark, tmp_path):
    write_table(tmp_path / "dim_date.parquet", [], schemas.DIM_DATE_SCHEMA)
    with pytest.raises(errors.TableNotFoundError, match="dim_plant, fact_outage"):
        OutageService(StarFolder(spark, str(tmp_path))).query()


@pytest.mark.parametrize("dimension", ["dim_plant", "dim_date"])
def test_rejects_duplicate_dimension_keys(service, tmp_path, dimension):
    write_star(tmp_path, **{dimension: TABLES[dimension] * 2})
    with pytest.raises(errors.DuplicateKeyError, match=dimension):
        service.view()


@pytest.mark.parametrize(
    "read",
    [
        queries.export_all_pages,
        queries.export_json_records,
        queries.filter_facility_outages,
        steps.join_star_view,
        model_steps.write_star,
    ],
)
def test_duplicate_key_fails_all_readers_and_publish(spark, tmp_path, read):
    data_dir = write_dataset(tmp_path, {"star_plants": TABLES["dim_plant"] * 2})
    with pytest.raises(errors.DuplicateKeyError, match="dim_plant"):
        read(spark, data_dir)


def test_view_omits_missing_columns(service, tmp_path):
    write_table(
        tmp_path / "dim_plant.parquet",
        TABLES["dim_plant"],
        schemas.DIM_PLANT_SCHEMA[:3],
    )
    expected_columns = [
        name for name in schemas.VIEW_COLUMNS if name not in ("unit_name", "generator")
    ]
    assert service.view().columns == expected_columns


def test_serves_pandas_written_tables_with_warehouse_column_names(spark, tmp_path):
    for name, rows in TABLES.items():
        pdf = pd.DataFrame(rows, columns=TABLE_SCHEMAS[name].names)
        datetime_columns = pdf.columns.intersection(
            ["calendar_date", "outage_start", "outage_end"]
        )
        pdf = pdf.astype(dict.fromkeys(datetime_columns, "datetime64[ns]"))
        pdf.rename(columns=schemas.WAREHOUSE_NAMES).to_parquet(
            tmp_path / f"{name}.parquet"
        )
    service = OutageService(StarFolder(spark, str(tmp_path)), cache=False)
    page = service.query(OutageFilter(start_date="2025-01-04"))
    assert page.to_response(warehouse_names=True)["data"] == [
        {
            "OutageKey": 2,
            "EIA_OutageID": "2-1-20250105",
            "PlantKey": 2,
            "EIA_FacilityID": "200",
            "PlantName": "Stone",
            "Generator": "2",
            "UnitName": "Unit 2",
            "DateKey": 20250105,
            "Date": "2025-01-05",
            "OutageStartTimestamp": "2025-01-05T00:00:00",
            "OutageEndTimestamp": "2025-01-06T00:00:00",
            "OutageDurationHours": 24.0,
        }
    ]


def test_preview_returns_first_rows_as_stored(spark, messy_dir):
    preview_rows = queries.preview_tables(spark, messy_dir).orderBy("place").collect()
    with connect_duckdb(messy_dir) as connection:
        for table in ("raw_outages", "star_plants", "star_dates", "star_outages"):
            relation = connection.sql(f"FROM {table} ORDER BY 1")
            rows = relation.fetchall()
            json_rows = json.loads(
                json.dumps(rows[:5], default=lambda value: value.isoformat())
            )
            assert [
                (*row[1:4], json.loads(row.record))
                for row in preview_rows
                if row[0] == table
            ] == [
                (
                    row_number,
                    row[0],
                    len(rows),
                    dict(zip(relation.columns, row, strict=True)),
                )
                for row_number, row in enumerate(json_rows, 1)
            ]


@pytest.mark.parametrize("length", [0, 101])
def test_rejects_out_of_range_preview_length(length):
    with pytest.raises(errors.InvalidRequestError):
        inspection.preview({}, length)


def test_export_replaces_previous_export_and_keeps_null_fields(
    spark, service, tmp_path
):
    export_path = str(tmp_path / "export")
    exports.export_json(service.view(), export_path)
    output_dir = exports.export_json(
        OutageFilter(plant_key=3).apply(service.view()), export_path
    )
    assert exports.get_current_export_path(spark, export_path) == output_dir
    files = Path(output_dir.removeprefix("file:")).glob("*.json")
    (orphan_row,) = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert tuple(orphan_row) == schemas.VIEW_COLUMNS
    assert (orphan_row["facility_id"], orphan_row["outage_start"]) == (
        None,
        "2025-01-03T00:00:00",
    )
