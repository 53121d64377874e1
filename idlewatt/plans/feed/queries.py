"""Named queries on the connector's runs and their landed responses."""

from pyspark.sql import DataFrame, SparkSession

from idlewatt.plans.feed import diagnostics
from idlewatt.plans.feed.fetch import fetch_feed
from idlewatt.plans.feed.loads import full_load
from idlewatt.plans.feed.pages import LandedFeed, flatten_responses
from idlewatt.schemas import REPORT_COLUMNS
from idlewatt.session import make_scratch_path
from idlewatt.sources.dataset import Dataset
from idlewatt.sources.feed import PAGE_KEY, RecordedFeed


def open_landed_feed(dataset: Dataset) -> LandedFeed:
    """Build a landed feed from a dataset's responses and runs."""
    return LandedFeed(dataset.answers(), dataset.runs())


def fetch_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land every run's feed, and report each run's stop reason and record count.

    This query replays recorded responses instead of calling the service. ``idlewatt ingest`` runs
    the same job against the remote feed.
    """
    dataset = Dataset(spark, data_dir)
    landed_feed = fetch_feed(
        RecordedFeed(dataset.answers()),
        dataset.runs(),
        make_scratch_path(spark, "landing"),
    )
    return full_load(landed_feed).runs.select("run_id", "reason", "collected")


def fetch_pages_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's outcome, attempt count and backoff time under its run's retry policy."""
    outcomes = open_landed_feed(Dataset(spark, data_dir)).outcomes()
    return outcomes.select(
        *PAGE_KEY, "outcome", "attempts", "fetch_id", "status", "wait_seconds"
    )


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every successful response into raw records, keeping their lineage columns."""
    records = flatten_responses(Dataset(spark, data_dir).answers())
    return records.select("fetch_id", "pos", *PAGE_KEY, *REPORT_COLUMNS)


def discover_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's record fields, with their JSON types and when they were first seen."""
    return diagnostics.feed_fields(Dataset(spark, data_dir).answers())


def end_of_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each run's feed ended, to detect truncated loads."""
    return diagnostics.feed_end_report(open_landed_feed(Dataset(spark, data_dir)))


def early_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where early stop would end each run, the pages saved and the new keys missed."""
    dataset = Dataset(spark, data_dir)
    return diagnostics.early_stop_effects(
        open_landed_feed(dataset), dataset.raw_table().keys()
    )


def resume_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page ranges that each run must refetch."""
    return diagnostics.pages_to_refetch(open_landed_feed(Dataset(spark, data_dir)))


def feed_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's records are ordered newest first and that its pages don't overlap."""
    return diagnostics.paging_assumptions(open_landed_feed(Dataset(spark, data_dir)))
