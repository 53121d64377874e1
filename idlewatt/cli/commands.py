"""CLI command handlers. Each returns a JSON-serializable summary."""

import argparse
import json
import logging
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from idlewatt import schemas
from idlewatt.catalog import get_named_queries
from idlewatt.errors import ConfigurationError
from idlewatt.functions.text import to_json_record
from idlewatt.operators.rows import require_columns
from idlewatt.plans.feed.fetch import fetch_feed
from idlewatt.plans.feed.landing import LandingZone
from idlewatt.plans.feed.pages import LandedFeed
from idlewatt.plans.feed.rules import RecordRules
from idlewatt.plans.ingest import feed_loads, merges, quality
from idlewatt.plans.model import build
from idlewatt.plans.reports import fleet
from idlewatt.plans.serving import exports, inspection
from idlewatt.plans.serving.service import OutageService
from idlewatt.plans.serving.view import OutageFilter
from idlewatt.sources import plain_copies
from idlewatt.sources.feed import FeedSettings, live_feed
from idlewatt.sources.raw_table import RawTable, normalize
from idlewatt.sources.star import StarFolder
from idlewatt.sources.tables import read_landing_stream, read_table
from idlewatt.sources.versioned import VersionedFolder
from idlewatt.streaming.answers import keep_health_current, keep_records_current
from idlewatt.streaming.daily_counts import keep_daily_counts_current
from idlewatt.streaming.ingest import start_raw_ingest_stream, start_star_refresh_stream
from idlewatt.streaming.units import keep_events_current, keep_status_current

logger = logging.getLogger(__name__)

Options = argparse.Namespace

# Maps each live table to the streaming job that maintains it and the schema of its input files.
LIVE_TABLES = {
    "events": (keep_events_current, schemas.ARRIVAL_SCHEMA),
    "status": (keep_status_current, schemas.ARRIVAL_SCHEMA),
    "daily-counts": (keep_daily_counts_current, schemas.ARRIVAL_SCHEMA),
    "records": (keep_records_current, schemas.RESPONSE_SCHEMA),
    "health": (keep_health_current, schemas.RESPONSE_SCHEMA),
}


def _settings_from_options(settings_class: type, options: Options) -> Any:
    kwargs = {
        field.name: getattr(options, field.name) for field in fields(settings_class)
    }
    return settings_class(**kwargs)


def _collect_records(small_df: DataFrame) -> list[dict[str, Any]]:
    return [
        json.loads(row[0])
        for row in small_df.select(to_json_record(small_df.columns)).collect()
    ]


def _summarize_load(load_result: feed_loads.LoadResult) -> dict[str, Any]:
    return {
        "written": load_result.written,
        "dropped": load_result.dropped,
        "runs_ended_by": load_result.endings,
    }


def _format_preview(preview_df: DataFrame) -> dict[str, list]:
    records_by_table = {}
    for row in sorted(preview_df.collect()):
        records_by_table.setdefault(row["table_name"], []).append(
            json.loads(row["record"])
        )
    return records_by_table


def _summarize_star_schema(
    build_result: build.StarBuildResult,
    counts: dict[str, int],
    preview_df: DataFrame | None,
) -> dict[str, Any]:
    return {
        **counts,
        "invalid_raw_rows": build_result.dropped_rows,
        "units_with_several_names": build_result.renamed_units.count(),
        **({} if preview_df is None else {"preview": _format_preview(preview_df)}),
    }


def _open_raw_table(spark: SparkSession, options: Options) -> RawTable:
    if getattr(options, "start_from", None):
        return RawTable.working_copy(
            spark, options.start_from, options.raw, options.period_formats
        )
    return RawTable(spark, options.raw, options.period_formats)


def _open_landed_feed(
    spark: SparkSession, options: Options, settings: FeedSettings | None
) -> LandedFeed:
    """Open a landing zone, which has its own run metadata, or fall back to a response table."""
    landing_zone = LandingZone(spark, options.answers)
    rules = _settings_from_options(RecordRules, options)
    runs_df = read_table(spark, options.runs) if options.runs else None
    if landing_zone.exists:
        return landing_zone.feed(runs_df, rules)
    responses_df = read_table(spark, options.answers)
    require_columns(responses_df, schemas.RESPONSE_SCHEMA.names, "the table of answers")
    if runs_df is None:
        if settings is None:
            raise ConfigurationError("a plain table of answers needs --runs")
        runs_df = responses_df.select("run_id").distinct()
    return LandedFeed(
        responses_df.to(schemas.RESPONSE_SCHEMA),
        runs_df,
        settings or FeedSettings(),
        rules,
    )


def _open_or_fetch_feed(spark: SparkSession, options: Options) -> LandedFeed:
    """Open the stored responses if ``--answers`` is set, or fetch one run from the remote feed."""
    settings = _settings_from_options(FeedSettings, options)
    raw_table = _open_raw_table(spark, options)
    if options.answers:
        return _open_landed_feed(spark, options, settings)

    feed = live_feed(
        settings, endpoint=options.endpoint, parallel_requests=options.parallel
    )
    run_id = options.resume_run or LandingZone(spark, options.landing).next_run_id()
    logger.info("fetching as run %d", run_id)
    load_rule = feed_loads.get_load_rule(raw_table, incremental=options.incremental)
    runs_df = settings.single_run(spark, run_id)
    return fetch_feed(
        feed,
        runs_df,
        options.landing,
        load_rule,
        _settings_from_options(RecordRules, options),
    )


def ingest(spark: SparkSession, options: Options) -> Any:
    """Load the feed into the raw table."""
    load_fn = (
        feed_loads.load_incremental if options.incremental else feed_loads.load_full
    )
    landed_feed = _open_or_fetch_feed(spark, options)
    return _summarize_load(
        load_fn(landed_feed, options.raw, strict=not options.keep_partial)
    )


def backfill(spark: SparkSession, options: Options) -> Any:
    """Backfill the raw table from the full feed of every landed run, deduplicating by key."""
    landed_feed = _open_landed_feed(spark, options, settings=None)
    return {
        "raw_rows": feed_loads.backfill(
            landed_feed, _open_raw_table(spark, options).path
        ).count()
    }


def merge(spark: SparkSession, options: Options) -> Any:
    """Merge a table of landed reports into the raw table."""
    landed_df = read_table(spark, options.arrivals)
    arrivals_df = normalize(
        landed_df, merges.ARRIVAL_COLUMNS, period_formats=options.period_formats
    )
    merge_fn = merges.upsert_and_compact if options.compact else merges.insert_unseen
    return {
        "written": merge_fn(arrivals_df, _open_raw_table(spark, options).path).count()
    }


def validate(spark: SparkSession, options: Options) -> Any:
    """Split a raw table into clean and quarantined rows, and count quarantined rows by reason."""
    clean_df, quarantine_df = quality.split_clean_and_quarantine(
        _open_raw_table(spark, options), options.output
    )
    return {
        "clean": clean_df.count(),
        **dict(quarantine_df.groupBy("reason").count().collect()),
    }


def model(spark: SparkSession, options: Options) -> Any:
    """Build the star schema from the raw table and publish it."""
    build_result = build.rebuild_star(
        spark,
        options.raw,
        options.star,
        strict=options.strict,
        period_formats=options.period_formats,
    )
    tables = build_result.star.tables()
    preview_df = (
        inspection.preview(tables, options.preview) if options.preview else None
    )
    return _summarize_star_schema(
        build_result, inspection.row_counts(tables), preview_df
    )


def refresh(spark: SparkSession, options: Options) -> Any:
    """Load the feed, then rebuild and publish the star schema."""
    result = build.refresh_star(
        _open_or_fetch_feed(spark, options),
        options.raw,
        options.star,
        incremental=options.incremental,
        require_whole_feed=not options.keep_partial,
        preview_rows=options.preview,
    )
    return _summarize_load(result.load) | _summarize_star_schema(
        result.model, result.row_counts, result.preview
    )


def follow(spark: SparkSession, options: Options) -> Any:
    """Stream new report files into the raw table, and optionally republish the star schema."""
    raw_path = _open_raw_table(spark, options).path
    arrivals_df = read_landing_stream(
        spark, options.arrivals, schemas.ARRIVAL_SCHEMA, options.files_per_batch
    )
    if options.star:
        streaming_query = start_star_refresh_stream(
            arrivals_df, raw_path, options.star, options.every
        )
    else:
        streaming_query = start_raw_ingest_stream(arrivals_df, raw_path, options.every)
    streaming_query.awaitTermination()
    return {"raw_rows": RawTable(spark, raw_path).read().count()}


def watch(spark: SparkSession, options: Options) -> Any:
    """Incrementally update a live table as report files or feed response files arrive."""
    start_stream, schema = LIVE_TABLES[options.table]
    if (
        schema == schemas.RESPONSE_SCHEMA
        and (landing_zone := LandingZone(spark, options.landing)).exists
    ):
        stream_df = landing_zone.answer_stream(options.files_per_batch)
    else:
        stream_df = read_landing_stream(
            spark, options.landing, schema, options.files_per_batch
        )
    start_stream(stream_df, options.output, options.every).awaitTermination()
    return {"folder": options.output}


def preview(spark: SparkSession, options: Options) -> Any:
    """Print the first rows of a raw table or of the three star schema tables."""
    if options.raw:
        tables = {"raw": _open_raw_table(spark, options).require().read()}
    else:
        tables = StarFolder(spark, options.star).read().tables()
    return _format_preview(inspection.preview(tables, options.rows))


def query(spark: SparkSession, options: Options) -> Any:
    """Print one page of filtered outage events, newest first, with the total count."""
    service = OutageService(StarFolder(spark, options.star), cache=False)
    page = service.query(
        _settings_from_options(OutageFilter, options), options.page, options.limit
    )
    return page.to_response(warehouse_names=options.warehouse_names)


def export(spark: SparkSession, options: Options) -> Any:
    """Export all events that match the filters as JSON Lines or numbered pages."""
    service = OutageService(StarFolder(spark, options.star), cache=False)
    export_fn = (
        exports.export_json if options.format == "json" else exports.export_pages
    )
    return {
        "folder": export_fn(
            service.view(_settings_from_options(OutageFilter, options)), options.output
        )
    }


def copy(spark: SparkSession, options: Options) -> Any:
    """Copy a raw table or star schema to plain Parquet tables that external tools can read."""
    if options.raw:
        return plain_copies.export_raw_table(
            _open_raw_table(spark, options), options.output
        )
    return plain_copies.export_star(
        StarFolder(spark, options.star).read(), options.output
    )


def report(spark: SparkSession, options: Options) -> Any:
    """Print the top plants by outage hours and the event counts for recent months."""
    star = StarFolder(spark, options.star).read()
    return {
        "top_plants": _collect_records(
            fleet.rank_plants_by_hours(star.fact_outage, star.dim_plant)
        ),
        "recent_months": _collect_records(
            fleet.get_latest_monthly_counts(star.fact_outage, star.dim_date)
        ),
    }


def run(spark: SparkSession, options: Options) -> Any:
    """Run a named query on a dataset directory, or list the queries if no name is given."""
    queries = get_named_queries()
    if options.name is None:
        return {
            name: query_fn.__doc__.splitlines()[0] for name, query_fn in queries.items()
        }
    if options.name not in queries or not options.data:
        raise ConfigurationError(
            "name one of the queries that `run` lists, and give --data"
        )
    result_df = queries[options.name](spark, options.data)
    if options.output is None:
        return _collect_records(result_df.limit(options.show))
    result_df.write.parquet(options.output)
    return {"folder": options.output}


def superseded(spark: SparkSession, options: Options) -> Any:
    """List the data directories that a table's latest versions no longer reference."""
    return VersionedFolder(spark, options.folder).superseded_paths(options.keep)
