"""End-to-end CLI tests, from feed ingestion to query results. Feed records are synthetic."""

import json

import pandas as pd
import pytest

from idlewatt import cli, schemas
from idlewatt.cli import commands
from idlewatt.sources.feed import PagedFeed
from idlewatt.streaming.answers import open_health_table, read_records
from idlewatt.streaming.units import read_status_board
from tests.support import (
    NOON,
    make_response_rows,
    day,
    to_midnight,
    page,
    record,
    make_run_row,
    write_table,
)


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Return a helper that runs a CLI command in the test session and parses its JSON output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        assert cli.main([str(arg) for arg in args]) == 0, capsys.readouterr().err
        return json.loads(capsys.readouterr().out)

    return run_command


def patch_feed(monkeypatch, days, **extra_fields):
    """Replace the live feed with a stub that serves one unit's records for the given days."""
    records = [record(day_number, **extra_fields) for day_number in days]

    def fake_transport(request, attempt):
        data = records[request["page_offset"] :][: request["max_limit"]]
        return 200, json.dumps({"response": {"data": data}})

    monkeypatch.setattr(
        commands, "live_feed", lambda settings, **_: PagedFeed(fake_transport, settings)
    )


def test_pipeline_runs_end_to_end(run, tmp_path, monkeypatch):
    star_args = ["--star", tmp_path / "star"]
    ingest_args = [
        "--raw",
        tmp_path / "raw",
        "--landing",
        tmp_path / "landing",
        "--max-limit",
        2,
    ]
    patch_feed(monkeypatch, [5, 3, 1])
    assert run("ingest", *ingest_args) == {
        "written": 3,
        "dropped": 0,
        "runs_ended_by": {"short": 1},
    }
    assert run("model", "--raw", tmp_path / "raw", *star_args)["fact_outage"] == 3

    patch_feed(monkeypatch, [6, 5, 3, 2, 1])
    refresh_result = run(
        "refresh", *ingest_args, *star_args, "--incremental", "--preview", 1
    )
    assert (refresh_result["written"], refresh_result["fact_outage"]) == (2, 2)
    assert refresh_result["preview"]["dim_plant"][0]["unit_name"] == "Unit 1"

    query_result = run(
        "query", *star_args, "--plant-name", "alder", "--page", 2, "--limit", 1
    )
    assert (query_result["total"], query_result["data"][0]["outage_id"]) == (
        2,
        "A-1-20250101",
    )
    assert run("report", *star_args)["top_plants"][0]["total_hours"] == 120
    assert (
        "export" in run("export", *star_args, "--output", tmp_path / "export")["folder"]
    )
    assert len(run("superseded", tmp_path / "star", "--keep", 1)) == 3


def test_ingest_loads_entire_large_feed_by_default(run, tmp_path, monkeypatch):
    patch_feed(monkeypatch, range(12_000))
    ingest_result = run(
        "ingest", "--raw", tmp_path / "raw", "--landing", tmp_path / "landing"
    )
    assert ingest_result == {
        "written": 12_000,
        "dropped": 0,
        "runs_ended_by": {"short": 1},
    }


def test_backfill_and_watch_read_ingest_landing_directory(
    spark, run, tmp_path, monkeypatch
):
    patch_feed(monkeypatch, [3, 2, 1], mw=1.5)
    landing_dir = tmp_path / "landing"
    run("ingest", "--raw", tmp_path / "raw", "--landing", landing_dir, "--max-limit", 2)
    assert run("backfill", "--raw", tmp_path / "other", "--answers", landing_dir) == {
        "raw_rows": 3
    }

    def run_watch(table_name):
        options = [
            "--landing",
            landing_dir,
            "--output",
            tmp_path / table_name,
            "--files-per-batch",
            3,
        ]
        return run("watch", table_name, *options)["folder"]

    records = read_records(spark, run_watch("records")).collect()
    assert [row["extra_fields"] for row in records] == [{"mw": "1.5"}] * 3
    assert (
        sum(
            row["good"]
            for row in open_health_table(spark, run_watch("health")).read().collect()
        )
        >= 2
    )


def test_copy_writes_parquet_readable_by_spark_and_pandas(spark, run, tmp_path):
    response_rows = make_response_rows(
        (1, 0, 200, page(record(1, **{"net.mw": 9.5, "Period": "x"}), record(2)))
    )
    responses_path = write_table(
        tmp_path / "answers.parquet", response_rows, schemas.RESPONSE_SCHEMA
    )
    raw_args = ["--raw", tmp_path / "raw"]
    star_args = ["--star", tmp_path / "star"]
    output_dir = tmp_path / "out"
    run("refresh", *raw_args, *star_args, "--answers", responses_path)
    paths = run("copy", *raw_args, "--output", output_dir) + run(
        "copy", *star_args, "--output", output_dir
    )
    assert [spark.read.parquet(path).count() for path in paths] == [2, 1, 2, 1]

    first_row = (
        pd.read_parquet(output_dir / "raw_outages.parquet")
        .sort_values("period")
        .iloc[0]
    )
    assert (first_row["facilityName"], first_row["net.mw"]) == ("Alder Point", "9.5")
    assert first_row["extra_fields"] == [("Period", "x")]
    assert pd.read_parquet(output_dir / "fact_outage.parquet")[
        "OutageDurationHours"
    ].tolist() == [48]
    assert cli.main(["copy", *map(str, star_args), "--output", str(output_dir)]) == 1


def test_loads_landed_responses_and_arrivals_without_live_feed(spark, run, tmp_path):
    response_rows = make_response_rows((1, 0, 200, page(record(1), record(1))))
    responses_args = [
        "--answers",
        write_table(
            tmp_path / "answers.parquet", response_rows, schemas.RESPONSE_SCHEMA
        ),
    ]
    runs_args = [
        "--runs",
        write_table(tmp_path / "runs.parquet", [make_run_row()], schemas.RUN_SCHEMA),
    ]
    arrival_rows = [
        (1, 1, NOON, to_midnight(day(2)), "A", None, "1"),
        (2, 1, NOON, None, "A", None, "1"),
    ]
    write_table(
        tmp_path / "arrivals" / "0.parquet", arrival_rows, schemas.ARRIVAL_SCHEMA
    )
    raw_args = ["--raw", tmp_path / "raw"]
    landing_dir = tmp_path / "arrivals"

    assert run("ingest", *raw_args, *responses_args)["written"] == 2
    assert run("follow", *raw_args, "--arrivals", landing_dir) == {"raw_rows": 3}
    assert run("merge", *raw_args, "--arrivals", landing_dir) == {"written": 0}
    assert run("merge", *raw_args, "--arrivals", landing_dir, "--compact") == {
        "written": 2
    }
    assert run("backfill", *raw_args, *responses_args, *runs_args) == {"raw_rows": 2}
    assert run("preview", *raw_args, "--rows", 1)["raw"][0]["period"] == "2025-01-01"

    validation_counts = run(
        "validate", "--raw", landing_dir, "--output", tmp_path / "split"
    )
    assert validation_counts == {"clean": 1, "null_period": 1}
    status_result = run(
        "watch", "status", "--landing", landing_dir, "--output", tmp_path / "board"
    )
    assert read_status_board(spark, status_result["folder"]).count() == 1


def test_lists_and_runs_named_queries(spark, run, sample_dir, tmp_path):
    assert (
        run("run")["top_plants"] == "Report the ten plants with the most outage hours."
    )
    assert len(run("run", "recent_months", "--data", sample_dir, "--show", 3)) == 3
    write_result = run(
        "run", "top_plants", "--data", sample_dir, "--output", tmp_path / "top"
    )
    assert spark.read.parquet(write_result["folder"]).count() == 10


def test_expected_error_prints_message_and_returns_nonzero_exit_code(
    run, tmp_path, capsys
):
    assert cli.main(["query", "--star", str(tmp_path)]) == 1
    assert "build the star first" in capsys.readouterr().err
