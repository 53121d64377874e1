"""Data quality checks for the raw table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    datediff,
    get,
    inline,
    isnull,
    lead,
    struct,
    transform,
    when,
    zeroifnull,
)

from idlewatt.operators.calendar import fill_missing_days
from idlewatt.operators.day_runs import collect_day_sets, pack_days
from idlewatt.schemas import REPORT_COLUMNS, UNIT_KEY
from idlewatt.sources.raw_table import RawTable, is_valid
from idlewatt.sources.versioned import VersionedFolder


def get_rejection_reason() -> Column:
    """Return the first validation failure of a normalized report, or null if it is valid.

    Requires the ``period_text`` column.
    """
    return (
        when(isnull("period_text"), "null_period")
        .when(isnull("period"), "bad_period")
        .when(isnull("facility"), "null_facility")
        .when(isnull("generator"), "null_generator")
    )


def split_clean_and_quarantine(
    table: RawTable, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to ``clean`` and invalid rows to ``quarantine``, and return both tables."""
    rows = table.require().read(REPORT_COLUMNS, keep_period_text=True)
    folder = VersionedFolder(rows.sparkSession, output_path)
    version = folder.publish(
        {
            "clean": rows.where(is_valid()),
            "quarantine": rows.where(~is_valid()).withColumn(
                "reason", get_rejection_reason()
            ),
        }
    )
    return folder.read("clean", version), folder.read("quarantine", version)


def summarize_state(stored: DataFrame) -> DataFrame:
    """Return one row with the total row, valid row and distinct key counts and the high-water mark.

    The high-water mark is the latest period of any row, including invalid ones.
    """
    day_bitmaps = pack_days(stored, UNIT_KEY, "period").withColumn(
        "period", col("packed_days.last")
    )
    return day_bitmaps.agg(
        zeroifnull(F.sum("packed_rows")).alias("stored_rows"),
        zeroifnull(F.sum(when(is_valid(), col("packed_rows")))).alias("valid_rows"),
        zeroifnull(F.sum(when(is_valid(), bit_count("packed_days.mask")))).alias(
            "key_count"
        ),
        F.max("period").alias("high_water_mark"),
    )


def compute_daily_coverage(reports: DataFrame) -> DataFrame:
    """Count the units reported and the units skipped on each day.

    A unit is skipped if it is missing that day but reported on both adjacent days. Many skipped
    units suggest a missed load that split their outages in two.
    """

    def pair_with_previous_day(day: Column, index: Column) -> Column:
        return struct(day.alias("period"), get("days", index - 1).alias("previous"))

    daily_counts = (
        collect_day_sets(reports, UNIT_KEY, "period")
        .select(inline(transform("days", pair_with_previous_day)))
        .groupBy("period")
        .agg(
            count("*").alias("units_reported"),
            count_if(datediff("period", "previous") == 2).alias("back_after_one_day"),
        )
    )
    units_skipped = lead("back_after_one_day", default=0).over(Window.orderBy("period"))
    return fill_missing_days(daily_counts, "period").select(
        "period", "units_reported", units_skipped.alias("units_skipped")
    )
