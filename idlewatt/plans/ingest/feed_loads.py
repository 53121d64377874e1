"""Jobs that load landed feed pages into the raw table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from idlewatt.errors import AccessDeniedError, IncompleteFeedError
from idlewatt.operators.rows import (
    deduplicate_keep_last,
    deduplicate_range_partitioned,
    invert_sort_order,
    union_by_name,
)
from idlewatt.plans.feed import loads
from idlewatt.plans.feed.pages import LandedFeed
from idlewatt.plans.feed.rules import RecordRules
from idlewatt.plans.ingest.merges import get_insertion_order_columns
from idlewatt.schemas import REPORT_KEY
from idlewatt.session import materialize, observe_aggregate, side_by_side
from idlewatt.sources.raw_table import (
    RawTable,
    StoredKeys,
    is_valid,
    filter_valid_reports,
)
from idlewatt.sources.versioned import replace_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of a load into the raw table.

    Attributes:
        rows: The rows written.
        written: The number of rows written.
        dropped: The number of records dropped for missing a required field.
        endings: The number of runs per stop reason.
    """

    rows: DataFrame
    written: int
    dropped: int
    endings: Mapping[str, int]


def _check_stop_reasons(
    load: loads.FeedLoad, strict: bool
) -> tuple[dict[str, int], int]:
    """Return the run count per stop reason and the total number of records collected.

    Denied or incomplete runs log a warning, or in strict mode raise before anything is written.
    Runs that reached their record cap also log a warning, since their feeds may have more records.
    """
    reason_stats = (
        load.runs.groupBy("reason").agg(count("*"), F.sum("collected")).collect()
    )
    runs_by_reason = {reason: run_count for reason, run_count, _ in reason_stats}
    denied_runs = runs_by_reason.get("denied", 0)
    incomplete_runs = runs_by_reason.get("failed", 0) + runs_by_reason.get("missing", 0)
    if strict and denied_runs:
        raise AccessDeniedError(
            f"the feed refused the access key in {denied_runs} run(s)"
        )
    if strict and incomplete_runs:
        raise IncompleteFeedError(
            f"{incomplete_runs} run(s) ended at a failed or missing page"
        )
    if denied_runs or incomplete_runs:
        logger.warning(
            "%d run(s) were denied and %d cut short", denied_runs, incomplete_runs
        )
    if "cap" in runs_by_reason:
        logger.warning(
            "%d run(s) stopped at their record cap; the rest is unread",
            runs_by_reason["cap"],
        )
    return runs_by_reason, sum(record_count for _, _, record_count in reason_stats)


def _open_raw_table(feed: LandedFeed, raw_path: str) -> RawTable:
    return RawTable(feed.runs.sparkSession, raw_path, feed.rules.period_formats)


def load_full(feed: LandedFeed, raw_path: str, *, strict: bool = False) -> LoadResult:
    """Overwrite the raw table with the valid records of every run, including duplicates.

    Unknown record fields are preserved in ``extra_fields``. If no records were collected, the
    table is left unchanged.
    """
    table = _open_raw_table(feed, raw_path)
    load = loads.full_load(feed)
    runs_by_reason, collected = _check_stop_reasons(load, strict)
    rows = (
        table.replace(feed.rules.complete(load.records))
        if collected
        else load.records.limit(0)
    )
    written = table.rows_written
    logger.info("full load wrote %d rows and dropped %d", written, collected - written)
    return LoadResult(rows, written, collected - written, runs_by_reason)


def _append_deduplicated(
    table: RawTable, records: DataFrame, rules: RecordRules
) -> DataFrame:
    """Append one complete record per key and return the written rows.

    If the key starts with ``period``, the deduplication shuffle also range-partitions the output
    files by day.
    """
    key_exprs = rules.key()
    order_by = [invert_sort_order("run_id"), "pos"]
    candidates = rules.complete(records).withColumns(key_exprs)
    in_day_order = rules.key_fields[0] == "period"
    if in_day_order:
        deduplicated = deduplicate_range_partitioned(
            materialize(candidates), list(key_exprs), order_by
        )
    else:
        deduplicated = deduplicate_keep_last(candidates, list(key_exprs), order_by)
    return table.append(
        deduplicated.select(*loads.RECORD_COLUMNS), in_day_order=in_day_order
    )


def load_incremental(
    feed: LandedFeed, raw_path: str, *, strict: bool = False
) -> LoadResult:
    """Append one row per new key to the raw table, or run a full load if it doesn't exist.

    Existing rows are never updated. Duplicates of a new key are resolved by lowest run ID, then
    last position in the page. The append is atomic, so a restart can't insert a key twice.
    """
    table = _open_raw_table(feed, raw_path)
    if not table.exists:
        logger.info("no table is stored at %s, so the load is a full one", raw_path)
        return load_full(feed, raw_path, strict=strict)

    stored_keys, _ = side_by_side(
        feed.runs.sparkSession, table.keys, lambda: feed.parsed.pages
    )
    load = loads.plan_incremental_load(feed, stored_keys)
    runs_by_reason, collected = _check_stop_reasons(load, strict)
    is_incomplete = ~feed.rules.is_complete()
    records, get_incomplete_count = observe_aggregate(
        load.records, count_if(is_incomplete)
    )
    rows = (
        _append_deduplicated(table, records, feed.rules)
        if collected
        else load.records.limit(0)
    )
    written = table.rows_written
    dropped = (
        get_incomplete_count() if written else load.records.where(is_incomplete).count()
    )
    logger.info("incremental load added %d rows and dropped %d", written, dropped)
    return LoadResult(rows, written, dropped, runs_by_reason)


def get_load_rule(table: RawTable, *, incremental: bool) -> loads.LoadRule:
    """Return the full or incremental load rule for this table, which tells a fetch when to stop."""
    if incremental and table.exists:
        stored_keys = table.keys()
        return lambda feed: loads.plan_incremental_load(feed, stored_keys)
    return loads.full_load


def backfill(feed: LandedFeed, raw_path: str) -> DataFrame:
    """Rewrite the raw table with one row per key, merging its valid rows with each run's full feed.

    Record caps and early stopping are ignored. Stored rows take precedence over feed records.
    Duplicate records are resolved by lowest run ID, then earliest page, then last position in it.
    """
    table = _open_raw_table(feed, raw_path)
    stored = filter_valid_reports(table.read())
    fetched = feed.rules.complete(loads.get_uncapped_records(feed))
    fetch_order = [invert_sort_order("run_id"), invert_sort_order("page_offset"), "pos"]
    candidates = union_by_name([stored.withColumn("_stored", lit(True)), fetched])
    stored_order = when(col("_stored"), struct(*get_insertion_order_columns(stored)))
    deduplicated = deduplicate_range_partitioned(
        candidates, REPORT_KEY, [stored_order, *fetch_order]
    )
    return table.replace(deduplicated.drop("_stored"), in_day_order=True)


def audit_runs(feed: LandedFeed, stored_keys: StoredKeys, audit_path: str) -> DataFrame:
    """Write one audit row per run with a breakdown of the records that a full load collects."""
    key_counts = materialize(
        loads.full_load(feed).records.groupBy("run_id", *REPORT_KEY).count()
    )
    run_stats = (
        stored_keys.mark(key_counts)
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("collected"),
            F.sum(when(~is_valid(), col("count"))).alias("dropped"),
            F.sum(when(is_valid(), col("count"))).alias("valid"),
            F.sum(when(is_valid(), col("count") - 1)).alias("repeats"),
            count_if("is_stored").alias("stored_keys"),
            count_if(is_valid() & ~col("is_stored")).alias("new_keys"),
        )
    )
    audit = feed.runs.select("run_id").join(run_stats, "run_id", "left").fillna(0)
    return replace_table(audit, audit_path, "ingest_audit")
