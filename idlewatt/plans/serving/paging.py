"""Pagination of outage events."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, expr, lit, unix_date

from idlewatt.errors import InvalidRequestError
from idlewatt.functions.text import to_json_record
from idlewatt.operators.numbering import add_row_numbers, rank_top_rows
from idlewatt.plans.serving.view import get_serving_order
from idlewatt.sources.star import with_warehouse_names

DEFAULT_LIMIT = 100
MAX_LIMIT = 1000

# Top-k holds every row up to the end of the page in each task, so it only suits small offsets.
MAX_TOP_ROWS = 10_000


@dataclass(frozen=True)
class Page:
    """A page of events with 1-based positions (``place``) and the ``total`` before pagination."""

    page: int
    limit: int
    total: int
    rows: DataFrame

    def to_response(self, *, warehouse_names: bool = False) -> dict[str, Any]:
        """Collect the page as plain JSON values: ``page``, ``limit``, ``total`` and ``data``."""
        df = with_warehouse_names(self.rows) if warehouse_names else self.rows
        record = to_json_record([name for name in df.columns if name != "place"])
        data = [
            json.loads(json_str)
            for _, json_str in sorted(df.select("place", record).collect())
        ]
        return {
            "page": self.page,
            "limit": self.limit,
            "total": self.total,
            "data": data,
        }


def validate_pagination(page: int, limit: int) -> None:
    """Raise ``InvalidRequestError`` if the page is below 1 or the limit is outside 1 to 1000."""
    if page < 1:
        raise InvalidRequestError("page must be 1 or more")
    if not 1 <= limit <= MAX_LIMIT:
        raise InvalidRequestError(f"limit must be from 1 to {MAX_LIMIT}")


def paginate(
    events: DataFrame,
    page: int = 1,
    limit: int = DEFAULT_LIMIT,
    max_top_rows: int = MAX_TOP_ROWS,
) -> Page:
    """Return one page of events in serving order. A page past the end has the total but no rows.

    Event counts per start day provide the total and identify the days that the page covers. Only
    those days are then sorted, so a deep page costs no more than the first.
    """
    validate_pagination(page, limit)
    offset = (page - 1) * limit
    page_end = page * limit
    start_day = col("outage_start").cast("date")
    daily_counts = events.groupBy(unix_date(start_day)).count().collect()

    total, page_days, newer_count = 0, [], 0
    for day, count in sorted(daily_counts, reverse=True):
        if total + count <= offset:
            newer_count += count
        elif total < page_end:
            page_days.append(day)
        total += count
    if not page_days:
        null_position = lit(None).cast("long").alias("place")
        return Page(page, limit, total, events.select(null_position, "*").limit(0))

    min_date, max_date = (
        date_from_unix_date(lit(day)) for day in (page_days[-1], page_days[0])
    )
    candidates_df = events.where(start_day.between(min_date, max_date))
    if page_end - newer_count <= max_top_rows:
        numbered_df = rank_top_rows(
            candidates_df, get_serving_order(), page_end - newer_count
        )
    else:
        numbered_df = add_row_numbers(candidates_df, get_serving_order(), "place")
    ranked_df = numbered_df.select(
        (col("place").cast("long") + newer_count).alias("place"), *events.columns
    )
    return Page(
        page, limit, total, ranked_df.where(col("place").between(offset + 1, page_end))
    )


def assign_page_numbers(events: DataFrame, page_size: int = MAX_LIMIT) -> DataFrame:
    """Add each event's row number in serving order (``place``) and its ``page`` number."""
    validate_pagination(1, page_size)
    numbered_df = add_row_numbers(events, get_serving_order(), "place")
    page = expr(f"(place - 1) div {page_size:d} + 1")
    return numbered_df.select(page.alias("page"), "place", *events.columns)
