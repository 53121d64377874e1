"""Queries that expose individual steps of reading, validating and writing the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from idlewatt.operators import rows
from idlewatt.operators.day_runs import distinct_days
from idlewatt.plans.feed.pages import flatten_responses
from idlewatt.plans.ingest.merges import get_insertion_order_columns
from idlewatt.schemas import REPORT_COLUMNS, REPORT_KEY, UNIT_KEY
from idlewatt.session import make_scratch_path
from idlewatt.sources.dataset import Dataset
from idlewatt.sources.raw_table import RawTable, filter_valid_reports
from idlewatt.sources.tables import read_table


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table without normalizing it."""
    return read_table(spark, Dataset(spark, data_dir).path("raw_outages"))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four columns the model requires, or raise an error listing the missing ones."""
    validated = rows.require_columns(
        scan_raw(spark, data_dir), REPORT_COLUMNS, "the raw table"
    )
    return validated.select(*REPORT_COLUMNS)


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date and row count for each distinct period string."""
    stored = Dataset(spark, data_dir).raw_table().read(keep_period_text=True)
    return stored.groupBy("period_text", "period").agg(count("*").alias("row_count"))


def id_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed records per unit, with both string and numeric IDs read as strings."""
    records = flatten_responses(Dataset(spark, data_dir).answers())
    return records.groupBy(*UNIT_KEY).agg(count("*").alias("record_count"))


def normalize_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with the period parsed to a date and the IDs cast to strings."""
    return Dataset(spark, data_dir).raw_rows()


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a non-null parsed period, facility and generator."""
    return Dataset(spark, data_dir).reports()


def scan_existing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored keys an incremental load checks against; empty if there is no table."""
    stored = filter_valid_reports(Dataset(spark, data_dir).raw_table().read())
    return distinct_days(stored, UNIT_KEY, "period")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored period, or null if there is none."""
    stored = Dataset(spark, data_dir).raw_table().read()
    return stored.agg(F.max("period").alias("high_water_mark"))


def key_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys the raw table will contain after merging the landed batches."""
    dataset = Dataset(spark, data_dir)
    all_reports = rows.union_by_name(
        [dataset.reports(), filter_valid_reports(dataset.arrivals())]
    )
    return distinct_days(all_reports, UNIT_KEY, "period")


def anti_join_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid arrivals whose key is not in the raw table, including duplicates."""
    dataset = Dataset(spark, data_dir)
    return dataset.raw_table().require().keys().unseen(dataset.arrivals())


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently inserted row for each key."""
    reports = Dataset(spark, data_dir).reports()
    return rows.deduplicate_keep_last(
        reports, REPORT_KEY, get_insertion_order_columns(reports)
    ).select(*reports.columns)


def write_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a raw table from the valid arrivals and return the written rows."""
    arrivals = filter_valid_reports(Dataset(spark, data_dir).arrivals())
    return RawTable(spark, make_scratch_path(spark, "raw")).replace(arrivals)
