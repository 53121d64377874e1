"""Named queries that load and validate the raw table.

Queries that write do so in the shared folder, on a working copy of the dataset's raw table.
"""

from pyspark.sql import DataFrame, SparkSession

from idlewatt.operators.rows import union_by_name
from idlewatt.plans.feed.queries import open_landed_feed
from idlewatt.plans.ingest import feed_loads, merges, quality
from idlewatt.schemas import REPORT_COLUMNS, REPORT_KEY
from idlewatt.session import make_scratch_path
from idlewatt.sources.dataset import Dataset


def ingest_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run's landed pages into a new raw table and return its rows."""
    result = feed_loads.load_full(
        open_landed_feed(Dataset(spark, data_dir)), make_scratch_path(spark, "raw")
    )
    return result.rows.select("run_id", "page_offset", "pos", *REPORT_COLUMNS)


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new keys from the landed pages into the raw table and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    result = feed_loads.load_incremental(
        open_landed_feed(dataset), dataset.raw_working_copy()
    )
    return result.rows.select(*REPORT_KEY, "facility_name", "run_id", "page_offset")


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every run's full feed into the raw table and return the deduplicated table."""
    dataset = Dataset(spark, data_dir)
    merged = feed_loads.backfill(open_landed_feed(dataset), dataset.raw_working_copy())
    return merged.select(*REPORT_KEY, "facility_name", "run_id")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's collected, dropped, valid and duplicate records, and stored and new keys."""
    dataset = Dataset(spark, data_dir)
    stored_keys = dataset.raw_table().keys()
    return feed_loads.audit_runs(
        open_landed_feed(dataset), stored_keys, make_scratch_path(spark, "audit")
    )


def validate_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw rows into clean and quarantine tables and return their union, with reasons."""
    table = Dataset(spark, data_dir).raw_table()
    validated = union_by_name(
        quality.split_clean_and_quarantine(table, make_scratch_path(spark, "validated"))
    )
    return validated.select("row_id", "period_text", *REPORT_COLUMNS, "reason")


def stored_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize an incremental load's starting state: row and key counts and high-water mark."""
    return quality.summarize_state(Dataset(spark, data_dir).raw_table().read())


def merge_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new keys from the landed batches into the raw table and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    inserted = merges.insert_unseen(dataset.arrivals(), dataset.raw_working_copy())
    return inserted.select(
        *REPORT_KEY, "facility_name", "capacity_mw", "remark", "batch_id", "record_id"
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored rows with landed batches, whose columns and period types differ."""
    dataset = Dataset(spark, data_dir)
    return union_by_name([dataset.raw_rows(), dataset.arrivals()]).select(
        "row_id",
        "record_id",
        "batch_id",
        "arrived_at",
        *REPORT_COLUMNS,
        "capacity_mw",
        "remark"
    )


def compact_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed batches and compact the raw table to the latest row per key."""
    dataset = Dataset(spark, data_dir)
    compacted = merges.upsert_and_compact(
        dataset.arrivals(), dataset.raw_working_copy()
    )
    return compacted.select(
        *REPORT_KEY, "facility_name", "row_id", "record_id", "copies"
    )


def ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals that change a stored key's facility name, which insert-only merges ignore."""
    dataset = Dataset(spark, data_dir)
    revisions = merges.find_discarded_revisions(dataset.arrivals(), dataset.raw_rows())
    return revisions.select(
        "record_id", *REPORT_KEY, "row_id", "stored_name", "arrived_name"
    )


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily coverage, to identify missing or partial loads that need a backfill."""
    return quality.compute_daily_coverage(Dataset(spark, data_dir).reports())


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lag statistics for new reports, grouped by arrival date."""
    dataset = Dataset(spark, data_dir)
    return merges.compute_lag_by_arrival_date(
        dataset.arrivals(), dataset.raw_table().require().keys()
    )
