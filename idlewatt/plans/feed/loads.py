"""Full and incremental load rules: how far each run reads its feed and which records it keeps.

A sequential connector stops at the end of the feed, at its record limit, or at the first stale page
(one with no new data). Here all pages are processed in parallel, so those stop conditions are
expressed as aggregates and running totals over the pages.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, rank, when, zeroifnull

from idlewatt.operators.joins import lookup_join
from idlewatt.operators.rows import union_by_name
from idlewatt.plans.feed.pages import RUN_PAGE_KEY, LandedFeed, get_end_reason
from idlewatt.schemas import REPORT_COLUMNS, REPORT_KEY
from idlewatt.session import materialize
from idlewatt.sources.feed import PAGE_KEY
from idlewatt.sources.raw_table import StoredKeys, is_valid, filter_valid_reports

RECORD_COLUMNS = (*PAGE_KEY, "pos", *REPORT_COLUMNS, "extra_fields")


@dataclass(frozen=True)
class FeedLoad:
    """The result of applying a load rule to a set of runs.

    Attributes:
        runs: One row per run, with its first unread page (``next_page``), its ``collected`` record
            count, and its stop ``reason``: ``cap``, ``early_stop``, ``missing`` or the end reason
            of its last page.
        records: The collected records, plus any invalid records read along with them. A run that
            reached a denied page has no records.
    """

    runs: DataFrame
    records: DataFrame


LoadRule = Callable[[LandedFeed], FeedLoad]


def _is_below_record_limit(count: Column) -> Column:
    """Check whether ``count`` is below the run's ``max_records``, where 0 means unlimited."""
    return (col("max_records") == 0) | (count < col("max_records"))


def _summarize_runs(
    feed: LandedFeed, pages_read: DataFrame, count_col: str, stop_reason: Column
) -> DataFrame:
    """Aggregate the pages read into each run's next page, collected count and stop reason."""
    run_totals = pages_read.groupBy("run_id").agg(
        F.count("*").alias("next_page"),
        F.sum(count_col).alias("collected"),
        F.max(stop_reason).alias("reason"),
    )
    total = zeroifnull("collected")
    return feed.runs.join(feed.for_join(run_totals), "run_id", "left").withColumns(
        {
            "next_page": zeroifnull("next_page"),
            "collected": when(col("reason") == "denied", 0)
            .when(_is_below_record_limit(total), total)
            .otherwise(col("max_records")),
            "reason": coalesce(
                when(~_is_below_record_limit(total), "cap"), "reason", lit("missing")
            ),
        }
    )


def _exclude_denied_runs(feed: LandedFeed, pages_read: DataFrame) -> DataFrame:
    denied_runs = pages_read.where(col("outcome") == "denied").select("run_id")
    return lookup_join(pages_read, feed.for_join(denied_runs), ["run_id"], "left_anti")


def full_load(feed: LandedFeed) -> FeedLoad:
    """Load each run's records up to its limit, counting invalid records and keeping duplicates."""
    feed = feed.parsed
    records_before = col("records_before")
    pages = feed.pages.where(col("is_reached") & _is_below_record_limit(records_before))
    records = feed.records(
        _exclude_denied_runs(feed, pages), *PAGE_KEY, "records_before", "max_records"
    )
    return FeedLoad(
        _summarize_runs(feed, pages, "record_count", get_end_reason()),
        records.where(_is_below_record_limit(records_before + col("pos"))).select(
            *RECORD_COLUMNS
        ),
    )


def get_uncapped_records(feed: LandedFeed) -> DataFrame:
    """Return records up to each feed's end, ignoring record limits and excluding denied runs."""
    pages = _exclude_denied_runs(feed.parsed, feed.parsed.pages.where("is_reached"))
    return feed.parsed.records(pages, *PAGE_KEY).select(*RECORD_COLUMNS)


@dataclass(frozen=True)
class FeedDiff:
    """The difference between each run's feed, up to its end, and the stored table.

    Attributes:
        new: Valid records whose key is neither stored nor on an earlier page of the same run.
        invalid: Records without a valid key.
        pages: The pages, with their ``new_records`` count and its running total over earlier pages
            (``new_before``). ``is_old_news`` flags a stale page: one with valid records, none of
            them new or later than the high-water mark. ``old_before`` counts the stale pages
            earlier in the run.
    """

    new: DataFrame
    invalid: DataFrame
    pages: DataFrame


def diff_feed_against_stored(feed: LandedFeed, stored_keys: StoredKeys) -> FeedDiff:
    """Compare each run's feed with the stored keys, independently of the other runs."""
    feed = feed.parsed
    reached_pages = feed.pages.where("is_reached")
    records = feed.records(reached_pages, "page_offset", *RUN_PAGE_KEY)
    unseen = stored_keys.unseen(records)
    if feed.earlier_keys is not None:
        unseen = lookup_join(
            unseen, feed.earlier_keys.distinct(), ["run_id", *REPORT_KEY], "left_anti"
        )

    # Spark also applies the rank limit before the shuffle, so duplicate keys don't cause skew.
    page_rank = rank().over(
        Window.partitionBy("run_id", *REPORT_KEY).orderBy("page_number")
    )
    new_records = materialize(
        unseen.withColumn("_rank", page_rank).where("_rank = 1").drop("_rank")
    )

    page_stats = (
        union_by_name(
            [filter_valid_reports(records), new_records.withColumn("is_new", lit(True))]
        )
        .groupBy(*RUN_PAGE_KEY)
        .agg(
            F.count("is_new").alias("new_records"), F.max("period").alias("newest_day")
        )
    )
    is_stale = (col("new_records") == 0) & (
        col("newest_day") <= stored_keys.high_water_mark()
    )
    pages_with_stats = reached_pages.join(
        feed.for_join(page_stats), RUN_PAGE_KEY, "left"
    )
    sum_exprs = {
        "new_before": col("new_records"),
        "old_before": col("is_old_news").cast("int"),
    }
    pages = feed.sum_earlier_pages(
        pages_with_stats.withColumn("is_old_news", is_stale), sum_exprs
    )
    return FeedDiff(new_records, records.where(~is_valid()), materialize(pages))


def plan_incremental_load(feed: LandedFeed, stored_keys: StoredKeys) -> FeedLoad:
    """Select each run's new records, up to its limit or, with early stop, its first stale page.

    Only new records count toward the limit. Duplicates within a page each count, and an unseen key
    is loaded regardless of how old its period is.
    """
    feed = feed.parsed
    diff = diff_feed_against_stored(feed, stored_keys)
    stopped_early = col("early_stop") & (col("old_before") > 0)
    pages = diff.pages.where(~stopped_early & _is_below_record_limit(col("new_before")))
    stop_reason = when(col("early_stop") & col("is_old_news"), "early_stop").otherwise(
        get_end_reason()
    )

    preceding_rows_window = (
        Window.partitionBy(*RUN_PAGE_KEY)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pages_to_load = _exclude_denied_runs(feed, pages).select(
        *RUN_PAGE_KEY, "new_before", "max_records"
    )
    records = (
        diff.new.unionByName(diff.invalid)
        .join(feed.for_join(pages_to_load), RUN_PAGE_KEY)
        .withColumn("new_in_page", count_if(is_valid()).over(preceding_rows_window))
        .where(_is_below_record_limit(col("new_before") + col("new_in_page")))
        .select(*RECORD_COLUMNS)
    )
    return FeedLoad(_summarize_runs(feed, pages, "new_records", stop_reason), records)
