"""Feed diagnostics: field discovery, where runs ended, and possible data loss from pagination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    get,
    isnull,
    lit,
    map_keys,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from idlewatt.functions.feed_json import describe_tagged_field, tagged_records
from idlewatt.operators.joins import lookup_join
from idlewatt.operators.prefix import exclusive_prefix_max
from idlewatt.plans.feed.loads import diff_feed_against_stored
from idlewatt.plans.feed.pages import (
    RUN_PAGE_KEY,
    LandedFeed,
    get_end_reason,
    is_page_successful,
)
from idlewatt.schemas import FEED_FIELDS, REPORT_KEY
from idlewatt.session import materialize
from idlewatt.sources.http import STATUS_OK
from idlewatt.sources.raw_table import StoredKeys, filter_valid_reports


def feed_fields(responses: DataFrame) -> DataFrame:
    """Count the records and runs that contain each top-level field, grouped by JSON type."""
    return (
        responses.where(col("status") == STATUS_OK)
        .withColumn("record", explode(tagged_records(col("body"))))
        .withColumn("key", explode(array_distinct(map_keys("record"))))
        .select(
            "run_id", "fetched_at", *describe_tagged_field(col("record"), col("key"))
        )
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("record_count"),
            count_distinct("run_id").alias("run_count"),
            F.min("fetched_at").alias("first_seen"),
        )
        .withColumn("is_modelled", col("field_name").isin(*FEED_FIELDS.values()))
    )


def _join_to_all_runs(feed: LandedFeed, *tables: DataFrame) -> DataFrame:
    """Left join per-run tables onto the full list of runs, so that every run has a row."""
    joined = feed.runs.select("run_id")
    for table in tables:
        joined = joined.join(table, "run_id", "left")
    return joined


def feed_end_report(feed: LandedFeed) -> DataFrame:
    """Report where and why each run's feed ended, with record counts up to and after that page."""
    is_reached = col("is_reached")
    record_count = col("record_count")
    feed_ends = feed.pages.groupBy("run_id").agg(
        F.sum(when(is_reached & col("is_full"), col("max_limit"))).alias("end_offset"),
        F.max(when(is_reached, get_end_reason())).alias("reason"),
        F.sum(when(is_reached, record_count)).alias("record_count"),
        F.sum(when(~is_reached, record_count)).alias("records_beyond"),
    )
    return _join_to_all_runs(feed, feed_ends).fillna(0).fillna({"reason": "missing"})


def early_stop_effects(feed: LandedFeed, stored_keys: StoredKeys) -> DataFrame:
    """Report where early stop would end each run, the pages saved and the new keys missed."""
    diff = diff_feed_against_stored(feed, stored_keys)
    new_keys = diff.new.groupBy(*RUN_PAGE_KEY).agg(
        count_distinct(*REPORT_KEY).alias("new_keys")
    )
    is_skipped = col("old_before") > 0
    effects = (
        diff.pages.join(new_keys, RUN_PAGE_KEY, "left")
        .groupBy("run_id")
        .agg(
            F.min(when(col("is_old_news"), col("page_offset"))).alias("stop_offset"),
            F.sum(when(~is_skipped, col("new_keys"))).alias("keys_found"),
            count_if(is_skipped & is_page_successful()).alias("pages_saved"),
            F.sum(when(is_skipped, col("new_keys"))).alias("keys_missed"),
        )
    )
    return _join_to_all_runs(feed, effects).fillna(
        0, ["keys_found", "pages_saved", "keys_missed"]
    )


def pages_to_refetch(feed: LandedFeed) -> DataFrame:
    """List each run's contiguous ranges of required pages that are missing, failed or denied.

    A run requires every page before its first short page. Without a short page the end of the feed
    is unknown, so the last range is open-ended and its ``page_count`` is null.
    """
    page_number = col("page_number")
    delivered_pages = feed.pages.where(is_page_successful()).select(
        *RUN_PAGE_KEY, "is_full"
    )
    page_bounds = delivered_pages.groupBy("run_id").agg(
        F.min(when(~col("is_full"), page_number)).alias("first_short"),
        F.max(page_number).alias("last_delivered"),
    )
    runs = feed.runs.select("run_id", "max_limit").join(page_bounds, "run_id", "left")

    def build_range_columns(
        previous_page_col: str, end_page: Column
    ) -> list[Column | str]:
        start_page = zeroifnull(col(previous_page_col) + 1)
        return [
            "run_id",
            (start_page * col("max_limit")).alias("first_offset"),
            (end_page - start_page).alias("page_count"),
        ]

    with_previous = exclusive_prefix_max(
        delivered_pages, ["run_id"], "page_number", {"previous": page_number}
    )
    gaps = (
        lookup_join(with_previous, runs, ["run_id"], "inner")
        .where(isnull("first_short") | (page_number <= col("first_short")))
        .select(*build_range_columns("previous", page_number))
        .where(col("page_count") > 0)
    )
    open_ended_runs = runs.where(isnull("first_short"))
    return gaps.union(
        open_ended_runs.select(
            *build_range_columns("last_delivered", lit(None).cast("long"))
        )
    )


def paging_assumptions(feed: LandedFeed) -> DataFrame:
    """Count each run's violations of newest-first order and its keys duplicated across pages."""
    records = filter_valid_reports(
        feed.parsed.records(feed.parsed.pages, *RUN_PAGE_KEY)
    )

    days = col("days")
    out_of_order_days = F.filter(days, lambda day, index: day > get(days, index - 1))
    page_summaries = (
        records.groupBy(*RUN_PAGE_KEY)
        .agg(sort_array(collect_list(struct("pos", "period")))["period"].alias("days"))
        .select(
            *RUN_PAGE_KEY,
            size(days).alias("records"),
            size(out_of_order_days).alias("inner_breaks"),
            days[0].alias("first_day"),
            element_at(days, -1).alias("last_day"),
        )
    )
    page_end = {"previous": struct("page_number", "last_day")}
    cross_page_violations = count_if(col("first_day") > col("previous.last_day"))
    order_stats = (
        exclusive_prefix_max(
            materialize(page_summaries), ["run_id"], "page_number", page_end
        )
        .groupBy("run_id")
        .agg(
            F.sum("records").alias("valid_records"),
            (F.sum("inner_breaks") + cross_page_violations).alias("order_breaks"),
        )
    )
    overlap_stats = (
        records.groupBy("run_id", *REPORT_KEY)
        .agg((F.min("page_number") < F.max("page_number")).alias("on_several_pages"))
        .groupBy("run_id")
        .agg(count_if("on_several_pages").alias("overlap_keys"))
    )
    return order_stats.join(overlap_stats, "run_id")
