"""The paginated feed source: executors fetch a DataFrame of pages and return the responses."""

import os
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    least,
    lit,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from idlewatt import schemas
from idlewatt.errors import ConfigurationError
from idlewatt.operators.joins import prefilter_by_keys
from idlewatt.session import limit_arrow_batch_size, materialize
from idlewatt.sources import http

cloudpickle.register_pickle_by_value(http)

API_KEY_ENV_VAR = "EIA_API_KEY"
PAGE_KEY = ("run_id", "page_offset")

_ATTEMPT_SCHEMA = from_arrow_schema(
    http.ATTEMPT_ARROW_SCHEMA, prefer_timestamp_ntz=True
)


@dataclass(frozen=True)
class FeedSettings:
    """Pagination and retry settings for an ingestion run.

    Attributes:
        max_limit: Records per page.
        max_records: Maximum number of records to load; 0 means unlimited.
        max_retries: Maximum attempts per page, including the first.
        retry_delay: Initial backoff in seconds after a network error.
        early_stop: Whether an incremental load may stop at the first page of old, known reports.
    """

    max_limit: int = 5000
    max_records: int = 0
    max_retries: int = 3
    retry_delay: int = 5
    early_stop: bool = True

    def __post_init__(self) -> None:
        minimums = {
            "max_limit": 1,
            "max_records": 0,
            "max_retries": 1,
            "retry_delay": 0,
        }
        for name, minimum in minimums.items():
            if getattr(self, name) < minimum:
                raise ConfigurationError(f"{name} must be {minimum} or more")

    def fill_in(self, runs: DataFrame) -> DataFrame:
        """Fill missing or null setting columns in ``runs``, using these settings as defaults."""
        columns = {}
        for name, value in asdict(self).items():
            overrides = [col(name)] if name in runs.columns else []
            columns[name] = coalesce(*overrides, lit(value)).cast(
                schemas.RUN_SCHEMA[name].dataType
            )
        return runs.withColumns(columns)

    def single_run(self, spark: SparkSession, run_id: int) -> DataFrame:
        """Return a one-row DataFrame for a run over the whole feed with these settings."""
        return self.fill_in(
            spark.range(run_id, run_id + 1, numPartitions=1).toDF("run_id")
        )


DEFAULT_SETTINGS = FeedSettings()


def collect_earliest_responses(
    answers: DataFrame, runs: DataFrame, *columns: str
) -> DataFrame:
    """Collect each page's earliest responses, in fetch order, into the array column ``answers``.

    Each array is capped at the highest ``max_retries`` of any run. Spark applies that limit before
    the shuffle, so a repeatedly fetched page does not cause skew.
    """
    max_retries_row = runs.select("max_retries").orderBy(desc("max_retries")).first()
    max_attempts = (max_retries_row and max_retries_row[0]) or 1
    page_window = Window.partitionBy(*PAGE_KEY).orderBy("fetch_id")
    return (
        answers.select(*PAGE_KEY, "fetch_id", *columns)
        .withColumn("_attempt", row_number().over(page_window))
        .where(col("_attempt") <= max_attempts)
        .groupBy(*PAGE_KEY)
        .agg(sort_array(collect_list(struct("fetch_id", *columns))).alias("answers"))
    )


class PagedFeed:
    """Requests pages in parallel through a transport.

    ``parallel_requests`` limits the load on the service and defaults to ``defaultParallelism``.
    """

    def __init__(
        self,
        transport: http.Transport,
        settings: FeedSettings = DEFAULT_SETTINGS,
        parallel_requests: int | None = None,
        sleep: Callable[[float], None] = time.sleep,
    ):
        self.settings = settings
        self._transport = transport
        self._parallel_requests = parallel_requests
        self._sleep = sleep

    def request(self, pages: DataFrame, *, stop_at_end: bool = True) -> DataFrame:
        """Fetch the pages, keyed by ``run_id`` and ``page_offset``, returning one row per attempt.

        Every action on the result resends the requests, so write it to storage before using it.
        """
        num_partitions = (
            self._parallel_requests
            or pages.sparkSession.sparkContext.defaultParallelism
        )
        return (
            self.settings.fill_in(pages)
            .repartition(num_partitions, *PAGE_KEY)
            .sortWithinPartitions(*PAGE_KEY)
            .mapInArrow(
                http.PageRequester(self._transport, self._sleep, stop_at_end),
                _ATTEMPT_SCHEMA,
            )
        )


def live_feed(
    settings: FeedSettings = DEFAULT_SETTINGS,
    *,
    api_key: str | None = None,
    endpoint: str = http.DEFAULT_ENDPOINT,
    parallel_requests: int | None = None,
) -> PagedFeed:
    """Create a client for the remote feed. The API key defaults to the ``EIA_API_KEY`` env var."""
    api_key = api_key or os.environ.get(API_KEY_ENV_VAR)
    if not api_key:
        raise ConfigurationError(f"set {API_KEY_ENV_VAR} to the feed's access key")
    if not endpoint.startswith(("https://", "http://")):
        raise ConfigurationError("the feed's endpoint must be an HTTP or HTTPS address")
    return PagedFeed(http.HttpTransport(api_key, endpoint), settings, parallel_requests)


class RecordedFeed(PagedFeed):
    """Replays the recorded response for each attempt, without backoff delays.

    This runs the connector offline. Attempts per page are capped at the number of recorded
    responses, and a page with none fails as a network error.
    """

    def __init__(self, answers: DataFrame, settings: FeedSettings = DEFAULT_SETTINGS):
        def replay(page: http.PageRequest, attempt: int) -> http.Response:
            response = page["answers"][attempt - 1] if page["answers"] else {}
            return response.get("status"), response.get("body")

        super().__init__(replay, settings, sleep=lambda seconds: None)
        self._answers = answers

    def request(self, pages: DataFrame, *, stop_at_end: bool = True) -> DataFrame:
        """Join each page to its recorded responses, then replay them through the transport."""
        limit_arrow_batch_size(pages.sparkSession)
        pages = materialize(self.settings.fill_in(pages))
        prefiltered_df = prefilter_by_keys(
            self._answers, pages, PAGE_KEY, pages.count()
        )
        recorded_df = collect_earliest_responses(
            prefiltered_df, pages, "status", "body"
        )
        available_attempts = coalesce(array_size("answers"), lit(1))
        # Use a sort-merge join: compressed bodies look small enough that Spark would broadcast them.
        replay_df = pages.join(
            recorded_df.hint("merge"), list(PAGE_KEY), "left"
        ).withColumn("max_retries", least("max_retries", available_attempts))
        return super().request(replay_df, stop_at_end=stop_at_end)
