"""Derive page outcomes, feed ends and records from landed responses.

A run's page offsets are multiples of ``max_limit``, starting at 0. A page is *delivered* or
*denied* according to its first attempt that either succeeds (status 200 with well-formed JSON) or
returns an auth error. It is *failed* if there is no such attempt, and *missing* if it has no
responses. A run's feed ends at its first page that is not delivered or not full.

Each body is parsed once, in the scan stage, and is never shuffled. Page-level results are computed
on a narrow table with one row per page and then joined to the parsed records.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_size,
    call_function,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    nullifzero,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
    zeroifnull,
)

from idlewatt.functions import feed_json
from idlewatt.operators.joins import broadcast_if_small, lookup_join
from idlewatt.operators.prefix import exclusive_prefix_sum
from idlewatt.plans.feed.rules import DEFAULT_RULES, RecordRules
from idlewatt.schemas import FEED_FIELDS
from idlewatt.session import materialize, observe_aggregate
from idlewatt.sources.feed import (
    DEFAULT_SETTINGS,
    PAGE_KEY,
    FeedSettings,
    collect_earliest_responses,
)
from idlewatt.sources.http import STATUS_OK, AUTH_ERROR_STATUSES
from idlewatt.sources.raw_table import normalize
from idlewatt.sources.tables import materialize_to_parquet, parallelize_scan

RUN_PAGE_KEY = ["run_id", "page_number"]

_RESPONSE_COLUMNS = ("fetch_id", *PAGE_KEY, "status", "record_count")
_LOAD_SETTINGS = ("max_limit", "max_records", "early_stop")


def extract_response_records() -> Column:
    """Return the records of a successful response, or null for any other response."""
    return when(col("status") == STATUS_OK, feed_json.page_records(col("body")))


def _with_record_counts(answers: DataFrame) -> DataFrame:
    """Add ``record_count`` for successful responses, unless the column already exists."""
    if "record_count" in answers.columns:
        return answers
    record_count = feed_json.record_count(col("body"))
    return answers.withColumn(
        "record_count", when(col("status") == STATUS_OK, record_count)
    )


def build_record_columns(record: Column) -> list[Column]:
    """Extract the report columns as strings, with all remaining fields in ``extra_fields``."""
    return [
        *[
            feed_json.get_record_field(record, field).alias(name)
            for name, field in FEED_FIELDS.items()
        ],
        feed_json.get_extra_fields(record, FEED_FIELDS.values()).alias("extra_fields"),
    ]


def flatten_responses(answers: DataFrame) -> DataFrame:
    """Explode successful responses into one row per record, with its ``pos`` and raw values."""
    passthrough_cols = [
        name for name in answers.columns if name not in ("status", "body")
    ]
    records = answers.select(
        *passthrough_cols, posexplode(extract_response_records()).alias("pos", "record")
    )
    return records.select(
        *passthrough_cols, "pos", *build_record_columns(col("record"))
    )


def parse_responses(answers: DataFrame) -> DataFrame:
    """Parse each response body into one row per record, with the response's ``record_count``.

    A response without records produces a single row with a null ``pos``.
    """
    return (
        # The explode stops Spark from re-parsing the body for each reference to its records.
        answers.select(
            "fetch_id", *PAGE_KEY, "status", explode(array(extract_response_records()))
        )
        .select("*", array_size("col").alias("record_count"))
        .select(*_RESPONSE_COLUMNS, posexplode_outer("col").alias("pos", "record"))
        .select(*_RESPONSE_COLUMNS, "pos", *build_record_columns(col("record")))
    )


def get_response_metadata(parsed_records: DataFrame) -> DataFrame:
    """Return one metadata row per response from the output of :func:`parse_responses`."""
    return parsed_records.where(isnull("pos") | (col("pos") == 0)).select(
        *_RESPONSE_COLUMNS
    )


def page_number() -> Column:
    """Return the zero-based index of a page within its run."""
    return expr("page_offset div max_limit")


def is_requested_offset() -> Column:
    """Check whether the offset is one the run requests: a non-negative multiple of its page size."""
    offset = col("page_offset")
    return (offset >= 0) & (page_number() * col("max_limit") == offset)


def resolve_page_outcomes(answers: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply each run's retry policy to the landed responses for each of its pages.

    Returns one row per page with its ``outcome``, the number of ``attempts``, the last attempt's
    ``fetch_id`` and ``status``, the total backoff in ``wait_seconds`` and, for a delivered page,
    its ``record_count``. The run's load settings are also included.
    """

    def is_terminal(response: Column) -> Column:
        return response["record_count"].isNotNull() | response["status"].isin(
            *AUTH_ERROR_STATUSES
        )

    def get_backoff_seconds(response: Column, index: Column) -> Column:
        needs_backoff = response["status"].isNull() | (response["status"] == STATUS_OK)
        exponential_delay = call_function(
            "shiftleft", col("retry_delay").cast("long"), index
        )
        return when(needs_backoff, exponential_delay).otherwise(0)

    earliest_responses = collect_earliest_responses(
        _with_record_counts(answers), runs, "status", "record_count"
    )
    settings = runs.select("run_id", "max_retries", "retry_delay", *_LOAD_SETTINGS)
    pages = lookup_join(earliest_responses, settings, ["run_id"], "inner")
    terminal_attempt = nullifzero(
        array_position(transform("answers", is_terminal), True)
    )
    attempt_count = least(terminal_attempt, size("answers"), col("max_retries")).cast(
        "int"
    )
    last_response = element_at("answers", col("attempts"))
    delays = transform(F.slice("answers", 1, col("attempts") - 1), get_backoff_seconds)
    return (
        pages.where(is_requested_offset())
        .withColumn("attempts", attempt_count)
        .select(
            *PAGE_KEY,
            page_number().alias("page_number"),
            when(last_response["record_count"].isNotNull(), "delivered")
            .when(last_response["status"].isin(*AUTH_ERROR_STATUSES), "denied")
            .otherwise("failed")
            .alias("outcome"),
            "attempts",
            last_response["fetch_id"].alias("fetch_id"),
            last_response["status"].alias("status"),
            aggregate(delays, lit(0).cast("long"), lambda acc, x: acc + x).alias(
                "wait_seconds"
            ),
            last_response["record_count"].alias("record_count"),
            (zeroifnull(last_response["record_count"]) >= col("max_limit")).alias(
                "is_full"
            ),
            *_LOAD_SETTINGS,
        )
    )


def get_end_reason() -> Column:
    """Return why a page ends its feed (``short``, ``empty``, ``denied``, ``failed``), or null."""
    size_reason = when(col("record_count") == 0, "empty").when(
        col("record_count") > 0, "short"
    )
    return when(~col("is_full"), coalesce(size_reason, "outcome"))


def is_page_successful() -> Column:
    """Check whether a page was delivered, even if it is empty."""
    return col("outcome") == "delivered"


class LandedFeed:
    """A page-level view of the landed responses for a set of runs.

    ``settings`` supplies defaults for any settings a run leaves unset. Pass ``parsed_records`` if
    the responses were already parsed on landing. If the runs continue from pages that are not
    included, ``earlier_keys`` holds the ``run_id`` and key of the records collected from them.
    """

    def __init__(
        self,
        answers: DataFrame,
        runs: DataFrame,
        settings: FeedSettings = DEFAULT_SETTINGS,
        rules: RecordRules = DEFAULT_RULES,
        *,
        parsed_records: DataFrame | None = None,
        earlier_keys: DataFrame | None = None,
    ):
        self.answers = answers
        self.runs = settings.fill_in(runs)
        self.rules = rules
        self.parsed_records = parsed_records
        self.earlier_keys = earlier_keys

    @cached_property
    def parsed(self) -> "LandedFeed":
        """This feed with its bodies parsed and materialized, as required by jobs that read records."""
        if self.parsed_records is not None:
            return self
        records = materialize_to_parquet(
            parse_responses(parallelize_scan(self.answers, "fetch_id")), "records"
        )
        kwargs = {"rules": self.rules, "earlier_keys": self.earlier_keys}
        return LandedFeed(
            get_response_metadata(records), self.runs, parsed_records=records, **kwargs
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome of each page with a response; see :func:`resolve_page_outcomes`."""
        return resolve_page_outcomes(self.answers, self.runs)

    @cached_property
    def pages(self) -> DataFrame:
        """The materialized page outcomes, with ``is_reached`` and ``records_before`` added.

        A page ``is_reached`` if all earlier pages are full, i.e. the number of earlier full pages
        equals its page number. ``records_before`` is the total record count of the earlier pages.
        """
        sum_exprs = {
            "_full": col("is_full").cast("int"),
            "records_before": col("record_count"),
        }
        pages_with_totals = self.sum_earlier_pages(
            self._measured_outcomes[0], sum_exprs
        )
        is_reached = col("_full") == col("page_number")
        return materialize(
            pages_with_totals.withColumn("is_reached", is_reached).drop("_full")
        )

    def records(self, pages: DataFrame, *page_columns: str) -> DataFrame:
        """Return the given pages' normalized records, valid or not, with ``page_columns`` added."""
        records = self.parsed.parsed_records.where(isnotnull("pos")).drop(
            *_RESPONSE_COLUMNS[1:]
        )
        delivered_pages = pages.where(is_page_successful()).select(
            "fetch_id", *page_columns
        )
        joined = records.join(self.for_join(delivered_pages), "fetch_id").drop(
            "fetch_id"
        )
        return normalize(joined, period_formats=self.rules.period_formats)

    def for_join(self, pages: DataFrame) -> DataFrame:
        """Broadcast a table with at most one row per page, unless the feed has too many pages."""
        return broadcast_if_small(pages, self._measured_outcomes[1])

    def sum_earlier_pages(
        self, pages: DataFrame, values: Mapping[str, Column]
    ) -> DataFrame:
        """Add an exclusive prefix sum of each named value, per run and ordered by page number."""
        max_pages_per_run = self._measured_outcomes[2]
        return exclusive_prefix_sum(
            pages, ["run_id"], "page_number", values, longest_group=max_pages_per_run
        )

    @cached_property
    def _measured_outcomes(self) -> tuple[DataFrame, int, int]:
        """The page outcomes, their row count, and an upper bound on the pages per run."""
        size_metrics = array(count("*"), zeroifnull(F.max("page_number")) + 1)
        outcomes, get_metrics = observe_aggregate(self.outcomes(), size_metrics)
        outcomes = materialize(outcomes.drop("attempts", "status", "wait_seconds"))
        return outcomes, *(get_metrics() or (0, 0))
