"""Fetch feeds of unknown length in waves (batches of parallel page requests)."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from idlewatt.operators.joins import lookup_join
from idlewatt.plans.feed.landing import LandingZone
from idlewatt.plans.feed.loads import LoadRule, full_load
from idlewatt.plans.feed.pages import LandedFeed, is_page_successful
from idlewatt.plans.feed.rules import DEFAULT_RULES, RecordRules
from idlewatt.schemas import REPORT_KEY
from idlewatt.session import materialize
from idlewatt.sources.feed import PAGE_KEY, PagedFeed

logger = logging.getLogger(__name__)

# Pages requested per run in each wave. Waves start small because early stop may end a run
# immediately, then grow exponentially so that a long feed needs only a few of them.
FIRST_WAVE_SIZE = 8
WAVE_GROWTH_FACTOR = 4
MAX_WAVE_SIZE = 2**17


@dataclass(frozen=True)
class _Progress:
    """Fetch state carried between waves.

    Attributes:
        runs: The runs that need more pages, each with its ``next_page``, its ``collected`` record
            count, and the ``last_page`` of its feed if a short page has landed out of order.
        least_offset: The minimum next-page offset across those runs, or None if no runs remain.
        keys: The keys collected by each run, or None if no wave has been evaluated yet.
    """

    runs: DataFrame
    least_offset: int | None
    keys: DataFrame | None

    @classmethod
    def at_start(cls, runs: DataFrame) -> "_Progress":
        """Create the initial state for runs that have not read any pages."""
        counters = {"next_page": 0, "collected": 0, "last_page": None}
        columns = {name: lit(value).cast("long") for name, value in counters.items()}
        return cls(runs.withColumns(columns), 0, None)

    def next_pages(self, wave_size: int) -> DataFrame:
        """Plan the next wave. A run that has dropped no records requests only up to its limit."""
        max_records = col("max_records")
        page_size = col("max_limit")
        collected = col("collected")
        kept_all_records = collected >= col("next_page") * page_size
        page_count = least(
            lit(wave_size),
            when(
                (max_records > 0) & kept_all_records,
                ceil((max_records - collected) / page_size),
            ),
            col("last_page") - col("next_page") + 1,
        )
        return (
            self.runs.withColumn("_ahead", explode(sequence(lit(0), page_count - 1)))
            .withColumn("page_offset", (col("next_page") + col("_ahead")) * page_size)
            .drop("_ahead")
        )

    def advance(self, landed_feed: LandedFeed, load_rule: LoadRule) -> "_Progress":
        """Apply the load rule to the unread pages, rebased to offset 0, and return the new state."""
        unread_feed = self._rest_of(landed_feed)
        load = load_rule(unread_feed)
        increments = load.runs.where(col("reason") == "missing").select(
            "run_id", struct("next_page", "collected").alias("_gain")
        )
        end_pages = (
            unread_feed.pages.where(is_page_successful() & ~col("is_full"))
            .groupBy("run_id")
            .agg(F.min("page_number").alias("_end"))
        )
        counters = {
            name: col(name) + col("_gain")[name] for name in ("next_page", "collected")
        }
        runs = materialize(
            self.runs.join(increments, "run_id")
            .join(end_pages, "run_id", "left")
            .withColumns({**counters, "last_page": col("next_page") + col("_end")})
            .drop("_gain", "_end")
        )
        min_offset = runs.agg(F.min(col("next_page") * col("max_limit"))).first()[0]
        keys = load.records.select("run_id", *REPORT_KEY)
        return _Progress(
            runs, min_offset, keys if self.keys is None else self.keys.union(keys)
        )

    def _rest_of(self, landed_feed: LandedFeed) -> LandedFeed:
        start_offsets = self.runs.select(
            "run_id", expr("next_page * max_limit AS _start")
        )
        may_be_unread = col("page_offset") >= self.least_offset
        responses = (
            lookup_join(
                landed_feed.answers.where(may_be_unread),
                start_offsets,
                ["run_id"],
                "inner",
            )
            .withColumn("page_offset", col("page_offset") - col("_start"))
            .drop("_start")
        )
        remaining_limit = greatest(col("max_records") - col("collected"), lit(0))
        return LandedFeed(
            responses,
            self.runs.withColumn("max_records", remaining_limit).drop(
                "next_page", "collected"
            ),
            rules=landed_feed.rules,
            parsed_records=landed_feed.parsed.parsed_records.where(may_be_unread),
            earlier_keys=self.keys,
        )


def fetch_feed(
    feed: PagedFeed,
    runs: DataFrame,
    landing_path: str,
    load_rule: LoadRule = full_load,
    rules: RecordRules = DEFAULT_RULES,
) -> LandedFeed:
    """Fetch the pages each run needs for a load into the landing zone, and return them.

    The load rule is applied to each wave after it lands. Runs that stop at a missing page continue
    in the next wave.

    A run already in the landing zone resumes with its original settings. Its delivered pages are
    never requested again, and its failed or denied pages are retried with a reset attempt count.
    """
    landing = LandingZone(runs.sparkSession, landing_path)
    is_resumed = not landing.runs().join(runs, "run_id", "left_semi").isEmpty()
    runs = landing.begin(feed.settings.fill_in(runs))
    progress = _Progress.at_start(runs)
    if is_resumed:
        landing.retire_undelivered(runs)
        progress = progress.advance(landing.feed(runs, rules), load_rule)

    wave_size = FIRST_WAVE_SIZE
    while progress.least_offset is not None:
        logger.info("requesting up to %d pages for each open run", wave_size)
        landed = landing.feed(runs).answers.where(
            col("page_offset") >= progress.least_offset
        )
        landing.add(
            feed.request(
                progress.next_pages(wave_size).join(landed, list(PAGE_KEY), "left_anti")
            )
        )
        progress = progress.advance(landing.feed(runs, rules), load_rule)
        wave_size = min(wave_size * WAVE_GROWTH_FACTOR, MAX_WAVE_SIZE)
    return landing.feed(runs, rules)
