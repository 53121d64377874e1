"""Streaming jobs that extract records and connector health metrics from feed responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    posexplode_outer,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import MapType

from idlewatt.functions.dates import hour_start
from idlewatt.functions.feed_json import is_valid_json
from idlewatt.plans.feed.pages import extract_response_records, build_record_columns
from idlewatt.plans.ingest.quality import get_rejection_reason
from idlewatt.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    REPORT_COLUMNS,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from idlewatt.sources.http import STATUS_OK, AUTH_ERROR_STATUSES
from idlewatt.sources.keyed_table import KeyedTable
from idlewatt.sources.raw_table import normalize
from idlewatt.sources.tables import read_table
from idlewatt.streaming.runner import start, start_foreach_batch

RESPONSE_CATEGORIES = ("good", "unreadable", "denied", "network_errors", "http_errors")

_HEALTH_SCHEMA = build_schema(
    hour_start=TIMESTAMP, requests=LONG, **dict.fromkeys(RESPONSE_CATEGORIES, LONG)
)

_CLASSIFIED_RECORDS_SCHEMA = build_schema(
    fetch_id=LONG,
    pos=INT,
    fetched_at=TIMESTAMP,
    period=DATE,
    facility=TEXT,
    facility_name=TEXT,
    generator=TEXT,
    extra_fields=MapType(TEXT, TEXT),
    period_text=TEXT,
    body=TEXT,
    reason=TEXT,
    quarantined=BOOLEAN,
)


def keep_records_current(
    answers: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends valid records and quarantines invalid ones and malformed bodies.

    The two outputs are partitions of one file sink, so Spark commits a batch to both exactly once.
    """
    is_malformed = isnull("records")
    records = (
        answers.where(col("status") == STATUS_OK)
        .withColumn("records", extract_response_records())
        .withColumns(
            {"is_unreadable": is_malformed, "body": when(is_malformed, col("body"))}
        )
        .select("*", posexplode_outer("records").alias("pos", "record"))
        .where(col("is_unreadable") | isnotnull("pos"))
        .select("*", *build_record_columns(col("record")))
    )
    reason = when(col("is_unreadable"), "unreadable_body").otherwise(
        get_rejection_reason()
    )
    writer = (
        normalize(records, keep_period_text=True)
        .withColumn("reason", reason)
        .withColumn("quarantined", isnotnull("reason"))
        .select(*_CLASSIFIED_RECORDS_SCHEMA.names)
        .writeStream.format("parquet")
        .partitionBy("quarantined")
        .option("path", output_path)
    )
    return start(answers.sparkSession, writer, output_path, every)


def read_records(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the valid records written by :func:`keep_records_current`."""
    valid_df = read_table(spark, output_path, _CLASSIFIED_RECORDS_SCHEMA).where(
        ~col("quarantined")
    )
    return valid_df.select(
        "fetch_id", "pos", "fetched_at", *REPORT_COLUMNS, "extra_fields"
    )


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the rows quarantined by :func:`keep_records_current`, with raw text and ``reason``."""
    return (
        read_table(spark, output_path, _CLASSIFIED_RECORDS_SCHEMA)
        .where("quarantined")
        .drop("quarantined")
    )


def _classify_response() -> Column:
    status = col("status")
    body_category = when(is_valid_json(col("body")), "good").otherwise("unreadable")
    return (
        when(status.isNull(), "network_errors")
        .when(status.isin(*AUTH_ERROR_STATUSES), "denied")
        .when(status == STATUS_OK, body_category)
        .otherwise("http_errors")
    )


def open_health_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of hourly request counts."""
    return KeyedTable(spark, path, _HEALTH_SCHEMA, ["hour_start"])


def keep_health_current(
    answers: DataFrame, health_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts request counts per clock hour, by response category."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_health_table(batch_df.sparkSession, health_path).upsert(batch_df)

    hourly_counts = (
        answers.withColumn("kind", _classify_response())
        .groupBy(hour_start(col("fetched_at")).alias("hour_start"))
        .agg(
            count("*").alias("requests"),
            *[
                count_if(col("kind") == category).alias(category)
                for category in RESPONSE_CATEGORIES
            ],
        )
    )
    return start_foreach_batch(hourly_counts, upsert_batch, health_path, every)
