"""Batch processing of a table of requests, without cross joining requests and events.

Requests that select the same units share a scope. A cumulative count of a scope's events, newest
first, converts date bounds into *ranks* in the serving order. A request's total is then the
difference between two ranks, and a page is a range of ranks.

Event counts are pre-aggregated by unit group before they are joined to scopes, and each scope sums
its groups by block of days. Daily counts are used only for blocks that contain a date bound or a
page, and individual events only for the days that pages cover.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    lower,
    nullif,
    shiftleft,
    shiftright,
    unix_date,
    when,
    zeroifnull,
)

from idlewatt.functions.dates import parse_iso_date
from idlewatt.operators.joins import lookup_join
from idlewatt.operators.numbering import add_row_numbers
from idlewatt.operators.rows import replicate_rows, union_by_name
from idlewatt.plans.serving.paging import DEFAULT_LIMIT, MAX_LIMIT
from idlewatt.plans.serving.scopes import resolve_scopes
from idlewatt.plans.serving.view import get_serving_order
from idlewatt.session import materialize

_EVENT_COLUMNS = ("outage_key", "outage_id", "outage_start", "duration_hours")

# Sentinel for an unset date bound, in days since the epoch. It lies beyond any valid date.
_UNBOUNDED = 10**9

_BLOCK_BITS = 8


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a validation ``verdict`` to each request, apply defaults and null out empty strings."""

    def empty_to_null(col_name: str) -> Column:
        return nullif(col(col_name), lit(""))

    def is_invalid_date(col_name: str) -> Column:
        return (
            empty_to_null(col_name).isNotNull() & parse_iso_date(col(col_name)).isNull()
        )

    def to_epoch_day(col_name: str, default: int) -> Column:
        return coalesce(unix_date(parse_iso_date(col(col_name))), lit(default))

    page, limit = col("page"), col("page_limit")
    out_of_range = (page < 1) | (col("plant_key") < 1) | ~limit.between(1, MAX_LIMIT)
    return requests.select(
        "request_id",
        when(out_of_range, "out_of_range")
        .when(is_invalid_date("start_date") | is_invalid_date("end_date"), "bad_date")
        .otherwise("ok")
        .alias("verdict"),
        coalesce(page, lit(1)).cast("long").alias("page"),
        coalesce(limit, lit(DEFAULT_LIMIT)).alias("page_limit"),
        to_epoch_day("start_date", -_UNBOUNDED).alias("first_day"),
        to_epoch_day("end_date", _UNBOUNDED).alias("last_day"),
        empty_to_null("facility_id").alias("facility_id"),
        empty_to_null("generator").alias("generator"),
        "plant_key",
        lower(empty_to_null("plant_name")).alias("search"),
    )


def _block(day: Column | str) -> Column:
    return shiftright(day, _BLOCK_BITS).alias("block")


def _count_newer_events(*partition_cols: str, by: str) -> Column:
    return F.sum("events").over(
        Window.partitionBy(*partition_cols).orderBy(desc(by))
    ) - col("events")


class _ScopeRanks:
    """Event ranks for the scopes of valid requests. ``newer`` counts the events ranked earlier."""

    def __init__(self, requests: DataFrame, outages: DataFrame, plants: DataFrame):
        scopes = resolve_scopes(requests.where(col("verdict") == "ok"), outages, plants)
        self._calls = scopes.calls
        self._members = scopes.members
        start_day = unix_date(col("outage_start").cast("date")).alias("day")
        events_df = outages.select(
            "plant_key", *_EVENT_COLUMNS, start_day, _block(start_day)
        )
        self._events = lookup_join(events_df, scopes.units, ["plant_key"], "inner")
        self._daily = materialize(
            self._events.groupBy("group", "block", "day").agg(
                count("*").alias("events")
            )
        )

        # Date bounds are unioned into the counts as zero-event rows so that they are ranked too.
        bound_day = explode(array("first_day", col("last_day") + 1)).alias("day")
        self._bounds = self._calls.select("scope", bound_day).select("*", _block("day"))
        self.blocks = materialize(self._ranked_blocks())

    def _ranked_blocks(self) -> DataFrame:
        """Count each scope's events by block, within the date range that its requests span."""
        block_ranges_df = self._bounds.groupBy("scope").agg(
            F.min("block").alias("oldest"), F.max("block").alias("newest")
        )
        members_df = lookup_join(self._members, block_ranges_df, ["scope"], "inner")
        group_counts_df = self._daily.groupBy("group", "block").agg(
            F.sum("events").alias("events")
        )
        member_counts_df = lookup_join(members_df, group_counts_df, ["group"], "inner")
        return (
            union_by_name(
                [
                    member_counts_df.where("block BETWEEN oldest AND newest"),
                    self._bounds,
                ]
            )
            .groupBy("scope", "block")
            .agg(zeroifnull(F.sum("events")).alias("events"))
            .withColumn("newer", _count_newer_events("scope", by="block"))
        )

    def _ranked_days(self, days_df: DataFrame) -> DataFrame:
        """Rank all days in the blocks containing the given (``scope``, ``block``, ``day``) rows."""
        blocks_df = days_df.select("scope", "block").distinct()
        groups_df = lookup_join(self._members, blocks_df, ["scope"], "inner")
        return (
            union_by_name(
                [
                    lookup_join(groups_df, self._daily, ["group", "block"], "inner"),
                    days_df,
                ]
            )
            .groupBy("scope", "block", "day")
            .agg(zeroifnull(F.sum("events")).alias("events"))
            .join(self.blocks.drop("events"), ["scope", "block"])
            .withColumn(
                "newer", col("newer") + _count_newer_events("scope", "block", by="day")
            )
        )

    def bounded_calls(self) -> DataFrame:
        """Add each request's matching rank range: ``before`` exclusive to ``through`` inclusive."""
        cumulative_count = (col("newer") + col("events")).alias("through")
        days_df = materialize(
            self._ranked_days(self._bounds).select("scope", "day", cumulative_count)
        )
        first_day_ranks_df = days_df.withColumnRenamed("day", "first_day")
        last_day_ranks_df = days_df.select(
            "scope", (col("day") - 1).alias("last_day"), col("through").alias("before")
        )
        bounded_df = lookup_join(
            self._calls, first_day_ranks_df, ["scope", "first_day"]
        )
        return lookup_join(bounded_df, last_day_ranks_df, ["scope", "last_day"])

    def events_around(self, rank_ranges_df: DataFrame) -> DataFrame:
        """Return the events on the days spanned by the given rank ranges, per scope and block."""
        rank_bounds_df = rank_ranges_df.groupBy("scope", "block").agg(
            F.min("first_rank").alias("first_rank"),
            F.max("last_rank").alias("last_rank"),
        )
        block_starts_df = rank_bounds_df.select(
            "scope", "block", shiftleft("block", _BLOCK_BITS).alias("day")
        )
        day_ranges_df = (
            self._ranked_days(block_starts_df)
            .join(rank_bounds_df, ["scope", "block"])
            .where(_overlaps_rank_range())
            .groupBy("scope", "block")
            .agg(
                F.min("day").alias("oldest"),
                F.max("day").alias("newest"),
                F.min("newer").alias("newer"),
            )
        )
        groups_df = materialize(
            lookup_join(self._members, day_ranges_df, ["scope"], "inner")
        )
        return (
            lookup_join(self._events, groups_df, ["group", "block"], "inner")
            .where("day BETWEEN oldest AND newest")
            .select("scope", "block", "newer", "plant_key", *_EVENT_COLUMNS)
        )


def _overlaps_rank_range() -> Column:
    """Check whether a block or day has an event ranked from ``first_rank`` to ``last_rank``."""
    newer_count = col("newer")
    event_count = col("events")
    return (
        (event_count > 0)
        & (newer_count < col("last_rank"))
        & (newer_count + event_count >= col("first_rank"))
    )


def compute_request_totals(
    requests: DataFrame, outages: DataFrame, plants: DataFrame
) -> DataFrame:
    """Return each request's ``verdict`` and, if it is valid, its ``total`` of matching events."""
    validated_df = validate_requests(requests)
    ranks_df = (
        _ScopeRanks(validated_df, outages, plants)
        .bounded_calls()
        .select("request_id", "before", "through")
    )
    match_count = greatest(col("through") - col("before"), lit(0))
    return validated_df.join(ranks_df, "request_id", "left").select(
        "request_id",
        "verdict",
        when(col("verdict") == "ok", match_count).alias("total"),
    )


def build_request_pages(
    requests: DataFrame, outages: DataFrame, plants: DataFrame
) -> DataFrame:
    """Return each valid request's page of events, with their position (``place``) in its results.

    A single scope, or even one day within it, may be very large. To avoid skew, the events on the
    days that pages cover are numbered by one range-partitioned sort across all scopes, and each
    page is mapped to ranges of those row numbers.
    """
    ranks = _ScopeRanks(validate_requests(requests), outages, plants)
    page_end = col("before") + col("page") * col("page_limit")
    pages_df = ranks.bounded_calls().select(
        "request_id",
        "scope",
        "before",
        (page_end - col("page_limit") + 1).alias("first_rank"),
        least(page_end, "through").alias("last_rank"),
    )
    clamped_ranks = {
        "first_rank": greatest("first_rank", col("newer") + 1),
        "last_rank": least("last_rank", col("newer") + col("events")),
    }
    rank_ranges_df = materialize(
        lookup_join(
            pages_df.where("first_rank <= last_rank"), ranks.blocks, ["scope"], "inner"
        )
        .where(_overlaps_rank_range())
        .withColumns(clamped_ranks)
    )
    numbered_df = add_row_numbers(
        ranks.events_around(rank_ranges_df), ["scope", *get_serving_order()], "slot"
    )
    offset = F.min(col("slot") - col("newer") - 1).alias("shift")
    offsets_df = numbered_df.groupBy("scope", "block").agg(offset)

    sized_ranges_df = lookup_join(
        rank_ranges_df, offsets_df, ["scope", "block"], "inner"
    ).withColumn("rows", col("last_rank") - col("first_rank") + 1)
    rank = col("first_rank") + col("row")
    page_rows_df = replicate_rows(sized_ranges_df, "rows", "row").withColumns(
        {"place": rank - col("before"), "slot": rank + col("shift")}
    )
    events_df = numbered_df.select("slot", *_EVENT_COLUMNS)
    return lookup_join(page_rows_df, events_df, ["slot"]).select(
        "request_id", "place", *_EVENT_COLUMNS
    )
