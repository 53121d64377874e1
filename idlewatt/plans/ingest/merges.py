"""Merge batches of landed reports into the raw table.

Arrivals are normalized reports, ordered by their ``batch_id`` and ``record_id``.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, lit

from idlewatt.operators.joins import lookup_join, prefilter_by_bitmap
from idlewatt.operators.rows import (
    deduplicate_keep_last,
    deduplicate_range_partitioned,
    invert_sort_order,
    union_by_name,
)
from idlewatt.schemas import REPORT_KEY
from idlewatt.session import materialize, side_by_side
from idlewatt.sources.raw_table import RawTable, StoredKeys, filter_valid_reports

logger = logging.getLogger(__name__)

ARRIVAL_COLUMNS = ("batch_id", "record_id", *REPORT_KEY)

# Lineage columns of stored rows, in order of sort precedence.
_ORDER_COLUMNS = ("batch_id", "record_id", "run_id", "page_offset", "pos", "row_id")


def get_insertion_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that sort a raw table's rows in insertion order.

    Spark doesn't guarantee row order when reading files, so the order comes from the lineage
    columns, with ``facility_name`` as the final tiebreaker.
    """
    return [name for name in (*_ORDER_COLUMNS, "facility_name") if name in df.columns]


def deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Deduplicate arrivals by key, keeping the last record of the earliest batch."""
    return deduplicate_keep_last(
        arrivals, REPORT_KEY, [invert_sort_order("batch_id"), "record_id"]
    )


def insert_unseen(
    arrivals: DataFrame, raw_path: str, *, keep_index: bool = False
) -> DataFrame:
    """Insert one row per new key into the raw table, regardless of age, and return those rows.

    Existing rows are never updated, and read as null in any new column the arrivals add. Nothing
    is written if there are no new keys, so the merge is idempotent.

    The first merge that inserts rows saves the table's key index, and later merges read only the
    part of it near their dates. With ``keep_index``, it is saved even if nothing is inserted.
    """
    spark = arrivals.sparkSession
    table = RawTable(spark, raw_path)
    stored_keys, candidates = side_by_side(
        spark,
        table.keys,
        lambda: materialize(deduplicate_arrivals(filter_valid_reports(arrivals))),
    )
    new_rows = materialize(stored_keys.unseen(candidates))
    if new_rows.isEmpty():
        logger.info("no key is new; %s is unchanged", raw_path)
        if keep_index:
            table.save_index()
        return new_rows
    return table.append(new_rows)


def upsert_and_compact(arrivals: DataFrame, raw_path: str) -> DataFrame:
    """Upsert arrivals and rewrite the raw table with the latest valid row per key.

    Arrivals take precedence over stored rows. ``copies`` is the number of rows merged into each
    output row. The previous table version stays readable during the rewrite.
    """
    table = RawTable(arrivals.sparkSession, raw_path)
    candidates = union_by_name(
        [table.read().drop("copies"), arrivals.withColumn("_new", lit(True))]
    )
    order_by = ["_new", *get_insertion_order_columns(candidates)]
    deduplicated = deduplicate_range_partitioned(
        filter_valid_reports(candidates), REPORT_KEY, order_by, "copies"
    )
    return table.replace(deduplicated.drop("_new"), in_day_order=True)


def find_discarded_revisions(arrivals: DataFrame, stored: DataFrame) -> DataFrame:
    """Return arrivals that change a stored key's facility name, which insert-only merges ignore."""
    incoming = filter_valid_reports(arrivals).select(
        "record_id", *REPORT_KEY, col("facility_name").alias("arrived_name")
    )
    prefiltered = prefilter_by_bitmap(
        filter_valid_reports(stored), incoming, REPORT_KEY
    )
    order_by = get_insertion_order_columns(stored)
    matched = lookup_join(
        prefiltered, incoming.select(*REPORT_KEY).distinct(), REPORT_KEY, "left_semi"
    )
    latest = deduplicate_keep_last(
        matched.select(*REPORT_KEY, *order_by), REPORT_KEY, order_by
    )
    return (
        lookup_join(incoming, latest, REPORT_KEY, "inner")
        .withColumnRenamed("facility_name", "stored_name")
        .where(~col("stored_name").eqNullSafe(col("arrived_name")))
        .distinct()
    )


def compute_lag_by_arrival_date(
    arrivals: DataFrame, stored_keys: StoredKeys
) -> DataFrame:
    """Compute lag statistics for new keys, grouped by arrival date.

    ``behind_mark`` counts the late-arriving keys that a load filtered on the high-water mark
    would miss.
    """
    lag_days = datediff("arrival_date", "period")
    arrival_date = F.min("arrived_at").cast("date").alias("arrival_date")
    first_arrivals = materialize(
        filter_valid_reports(arrivals).groupBy(*REPORT_KEY).agg(arrival_date)
    )
    return (
        stored_keys.unseen(first_arrivals)
        .withColumn("is_behind", col("period") <= stored_keys.high_water_mark())
        .groupBy("arrival_date")
        .agg(
            count("*").alias("new_keys"),
            avg(lag_days).alias("mean_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
            count_if("is_behind").alias("behind_mark"),
        )
    )
