"""Jobs that build the star schema from the raw table and publish it."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode

from idlewatt.operators.calendar import days_between
from idlewatt.operators.joins import raise_on_duplicate_keys, format_keys
from idlewatt.plans.feed.pages import LandedFeed
from idlewatt.plans.ingest.feed_loads import LoadResult, load_full, load_incremental
from idlewatt.plans.model import dimensions, events
from idlewatt.plans.serving.inspection import (
    validate_preview_length,
    preview,
    row_counts,
)
from idlewatt.schemas import UNIT_KEY
from idlewatt.session import side_by_side
from idlewatt.sources.raw_table import RawTable, filter_valid_reports
from idlewatt.sources.star import StarSchema, StarFolder

logger = logging.getLogger(__name__)

_MULTIPLE_NAMES_MESSAGE = "units are reported under several names"


@dataclass(frozen=True)
class StarBuildResult:
    """A star schema and the data quality issues found while building it.

    Attributes:
        star: The fact table and its two dimension tables.
        dropped_rows: The number of rows dropped for a missing date, facility or generator.
        renamed_units: The units that were reported under multiple names.
    """

    star: StarSchema
    dropped_rows: int
    renamed_units: DataFrame


@dataclass(frozen=True)
class RefreshResult:
    """The load and publish results of a refresh. ``preview`` is None unless requested."""

    load: LoadResult
    model: StarBuildResult
    row_counts: dict[str, int]
    preview: DataFrame | None


def check_unit_names(reports: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the units with multiple names. In strict mode, raise if there are any."""
    conflicts = dimensions.units_with_several_names(reports)
    if strict:
        raise_on_duplicate_keys(conflicts, UNIT_KEY, _MULTIPLE_NAMES_MESSAGE)
    return conflicts


def model_star(raw_rows: DataFrame, *, strict: bool = False) -> StarBuildResult:
    """Build all three star schema tables in one pass over normalized raw rows.

    Invalid rows are dropped. A unit with multiple names uses the latest, or raises if ``strict``.
    """
    (units, keyed_intervals), total_count = side_by_side(
        raw_rows.sparkSession,
        lambda: events.build_keyed_units_and_intervals(filter_valid_reports(raw_rows)),
        raw_rows.count,
    )
    renamed_units = units.where("has_several_names").select(*UNIT_KEY)
    if strict:
        raise_on_duplicate_keys(renamed_units, UNIT_KEY, _MULTIPLE_NAMES_MESSAGE)
    valid_count, renamed_count = units.agg(
        F.sum("report_count"), count_if("has_several_names")
    ).first()
    dropped_count = total_count - (valid_count or 0)
    logger.info("dropped %d invalid rows", dropped_count)
    if renamed_count and logger.isEnabledFor(logging.INFO):
        logger.info(
            "%d %s: %s",
            renamed_count,
            _MULTIPLE_NAMES_MESSAGE,
            format_keys(renamed_units, UNIT_KEY),
        )

    # Only the longest event per start date needs exploding, since it covers the others' dates.
    longest_intervals = keyed_intervals.groupBy("start_day").agg(
        F.max("end_day").alias("end_day")
    )
    outage_days = explode(days_between(col("start_day"), col("end_day")))
    star = StarSchema(
        dim_plant=dimensions.to_plant_dimension_rows(units),
        dim_date=dimensions.build_date_dimension(
            longest_intervals.select(outage_days.alias("period"))
        ),
        fact_outage=events.to_fact_rows(keyed_intervals),
    )
    return StarBuildResult(star, dropped_count, renamed_units)


def publish_star(
    raw_rows: DataFrame,
    star_path: str,
    *,
    strict: bool = False,
    on_written: Callable[[str], None] | None = None,
) -> StarBuildResult:
    """Build and publish the star schema. Readers see the previous version until all writes finish.

    ``on_written`` is called with each table's name once that table is staged. If it raises, the
    job aborts.
    """
    build_result = model_star(raw_rows, strict=strict)
    folder = StarFolder(raw_rows.sparkSession, star_path)
    return replace(
        build_result,
        star=folder.publish(build_result.star, check_keys=False, on_written=on_written),
    )


def rebuild_star(
    spark: SparkSession,
    raw_path: str,
    star_path: str,
    *,
    strict: bool = False,
    period_formats: Sequence[str] = (),
) -> StarBuildResult:
    """Rebuild the star schema from the table at ``raw_path``, replacing the one at ``star_path``."""
    raw_rows = RawTable(spark, raw_path, period_formats).read_for_model()
    return publish_star(raw_rows, star_path, strict=strict)


def refresh_star(
    feed: LandedFeed,
    raw_path: str,
    star_path: str,
    *,
    incremental: bool = False,
    require_whole_feed: bool = False,
    preview_rows: int | None = None,
) -> RefreshResult:
    """Load landed pages into the raw table, then rebuild and publish the star schema.

    The star schema is rebuilt even if the load adds no rows, so a refresh that failed between the
    two steps can be recovered by rerunning it.
    """
    spark = feed.runs.sparkSession
    if preview_rows is not None:
        validate_preview_length(preview_rows)
    load_pages = load_incremental if incremental else load_full
    load_result = load_pages(feed, raw_path, strict=require_whole_feed)

    raw_table = RawTable(spark, raw_path, feed.rules.period_formats)
    if StarFolder(spark, star_path).exists:
        # An empty feed may initialize an empty star schema, but must not overwrite a published one.
        raw_table.require()
    build_result = publish_star(raw_table.read(), star_path)
    tables = build_result.star.tables()
    counts = row_counts(tables)
    logger.info("published %s", counts)
    return RefreshResult(
        load_result,
        build_result,
        counts,
        preview(tables, preview_rows) if preview_rows else None,
    )
