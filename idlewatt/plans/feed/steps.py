"""Queries that expose individual steps of fetching and reading the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from idlewatt.operators.joins import lookup_join
from idlewatt.plans.feed.loads import full_load, plan_incremental_load
from idlewatt.plans.feed.pages import is_requested_offset
from idlewatt.plans.feed.queries import open_landed_feed
from idlewatt.sources.dataset import Dataset
from idlewatt.sources.feed import PAGE_KEY, RecordedFeed


def _replay_attempts(dataset: Dataset) -> DataFrame:
    page_requests = lookup_join(
        dataset.answers().select(*PAGE_KEY).distinct(),
        dataset.runs(),
        ["run_id"],
        "inner",
    )
    return RecordedFeed(dataset.answers()).request(
        page_requests.where(is_requested_offset()), stop_at_end=False
    )


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request every recorded page through the source and return the response to each attempt."""
    return _replay_attempts(Dataset(spark, data_dir)).select(
        *PAGE_KEY, "attempt", "status", "body"
    )


def paged_source_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count, retry count and total wait time for each run's recorded pages."""
    return (
        _replay_attempts(Dataset(spark, data_dir))
        .groupBy("run_id")
        .agg(
            count_if(col("attempt") == 1).alias("pages"),
            count_if(col("attempt") > 1).alias("retries"),
            F.sum("waited_seconds").alias("wait_seconds"),
        )
    )


def record_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records each run collects up to its record cap, including invalid ones."""
    return full_load(open_landed_feed(Dataset(spark, data_dir))).records.drop(
        "extra_fields"
    )


def early_stop_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop offset and record count of each run that an incremental load stops early."""
    dataset = Dataset(spark, data_dir)
    runs = plan_incremental_load(
        open_landed_feed(dataset), dataset.raw_table().keys()
    ).runs
    stop_offset = ((col("next_page") - 1) * col("max_limit")).alias("stop_offset")
    return runs.where(col("reason") == "early_stop").select(
        "run_id", stop_offset, "collected"
    )
