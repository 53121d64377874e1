"""Named queries that stream a dataset's table to completion and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from idlewatt.plans.model.build import rebuild_star
from idlewatt.plans.model.history import open_event_table
from idlewatt.plans.reports.fleet import rank_facilities_by_hours
from idlewatt.schemas import REPORT_KEY
from idlewatt.session import make_scratch_path
from idlewatt.sources.dataset import Dataset
from idlewatt.sources.raw_table import RawTable
from idlewatt.sources.star import StarFolder
from idlewatt.streaming import answers, daily_counts, ingest, units


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed reports into a working copy of the raw table and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    baseline = RawTable(spark, dataset.raw_working_copy())
    ingest.start_raw_ingest_stream(
        dataset.arrival_stream(), baseline.path
    ).awaitTermination()
    inserted_df = RawTable(spark, baseline.path).added_since(
        baseline, dataset.arrivals().schema
    )
    return inserted_df.select(*REPORT_KEY, "record_id", "facility_name")


def stream_refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the star schema as reports land, then rank facilities in the latest snapshot."""
    dataset = Dataset(spark, data_dir)
    star_path = make_scratch_path(spark, "star")
    raw_path = dataset.raw_working_copy()
    folder = StarFolder(spark, star_path)
    ingest.start_star_refresh_stream(
        dataset.arrival_stream(), raw_path, star_path
    ).awaitTermination()
    # If there were no input files, no batch ran and nothing has been published.
    star = (
        folder.read()
        if folder.exists
        else rebuild_star(spark, raw_path, star_path).star
    )
    return rank_facilities_by_hours(star.fact_outage, star.dim_plant)


def stream_outage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain outage events as reports arrive, extending and merging them for late data."""
    path = make_scratch_path(spark, "events")
    units.keep_events_current(
        Dataset(spark, data_dir).arrival_stream(), path
    ).awaitTermination()
    return open_event_table(spark, path).read()


def stream_unit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a status table of each unit's latest outage and whether it is ongoing."""
    path = make_scratch_path(spark, "status")
    units.keep_status_current(
        Dataset(spark, data_dir).arrival_stream(), path
    ).awaitTermination()
    return units.read_status_board(spark, path)


def stream_daily_units_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units and facilities with an outage per day, handling late and duplicate reports."""
    arrivals = Dataset(spark, data_dir).arrival_stream()
    path = make_scratch_path(spark, "daily-counts")
    daily_counts.keep_daily_counts_current(arrivals, path).awaitTermination()
    return daily_counts.read_daily_counts(spark, path)


def stream_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed responses into typed records as they land, quarantining invalid data."""
    path = make_scratch_path(spark, "records")
    answers.keep_records_current(
        Dataset(spark, data_dir).answer_stream(), path
    ).awaitTermination()
    return answers.read_records(spark, path).drop("extra_fields")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor connector health by counting hourly requests per response category."""
    path = make_scratch_path(spark, "health")
    answers.keep_health_current(
        Dataset(spark, data_dir).answer_stream(), path
    ).awaitTermination()
    return answers.open_health_table(spark, path).read()
