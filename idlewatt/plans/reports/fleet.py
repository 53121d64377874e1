"""Fleet-level reports across all plants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    isnotnull,
    lit,
    product,
    row_number,
    stddev_samp,
    when,
    year,
)

from idlewatt.operators.calendar import days_between, fill_missing_days
from idlewatt.operators.intervals import compute_boundary_counts, merge_intervals
from idlewatt.operators.joins import lookup_join
from idlewatt.operators.numbering import rank_top_rows
from idlewatt.plans.reports.spells import (
    merge_intervals_with_facility,
    merge_unit_intervals,
    compute_unit_totals,
    with_facility,
)
from idlewatt.session import materialize


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def sum_hours_by_plant(outages: DataFrame, plants: DataFrame) -> DataFrame:
    """Sum outage hours by facility and plant name, excluding units with a null name."""
    named_plants = plants.where(isnotnull("plant_name"))
    unit_totals = with_facility(
        compute_unit_totals(outages), named_plants, "plant_name"
    )
    return unit_totals.groupBy("facility_id", "plant_name").agg(
        *_sum_columns("total_hours")
    )


def rank_plants_by_hours(
    outages: DataFrame, plants: DataFrame, limit: int = 10
) -> DataFrame:
    """Rank plants by outage hours, breaking ties by ascending facility id and then name."""
    order_by = [desc("total_hours"), "facility_id", "plant_name"]
    return rank_top_rows(sum_hours_by_plant(outages, plants), order_by, limit)


def rank_facilities_by_hours(
    outages: DataFrame, plants: DataFrame, limit: int = 10
) -> DataFrame:
    """Rank facilities by outage hours, regardless of the plant names on their units."""
    unit_totals = with_facility(compute_unit_totals(outages), plants)
    facility_totals = unit_totals.groupBy("facility_id").agg(
        *_sum_columns("total_hours", "outage_events")
    )
    return rank_top_rows(facility_totals, [desc("total_hours"), "facility_id"], limit)


def count_monthly_events(outages: DataFrame, dates: DataFrame) -> DataFrame:
    """Count events by start year and month, excluding those with no date dimension row."""
    daily_counts = outages.groupBy("date_key").agg(F.count("*").alias("outage_events"))
    return (
        daily_counts.join(dates, "date_key")
        .groupBy("year", "month")
        .agg(*_sum_columns("outage_events"))
    )


def get_latest_monthly_counts(
    outages: DataFrame, dates: DataFrame, limit: int = 24
) -> DataFrame:
    """Return event counts for the latest ``limit`` months with events, numbered oldest first."""
    latest = (
        count_monthly_events(outages, dates)
        .orderBy(desc("year"), desc("month"))
        .limit(limit)
    )
    return latest.select(
        row_number().over(Window.orderBy("year", "month")).alias("place"), "*"
    )


def roll_up_hours(outages: DataFrame, plants: DataFrame) -> DataFrame:
    """Aggregate events, units and hours by facility and start year, with subtotals and a total."""
    unit_years = outages.groupBy("plant_key", year("outage_start").alias("year")).agg(
        F.count("*").alias("events"), F.sum("duration_hours").alias("hours")
    )
    grains = lit(["facility_year", "facility", "year", "fleet"])
    return (
        with_facility(unit_years, plants)
        .cube("facility_id", "year")
        .agg(
            grains[grouping_id()].alias("grain"),
            F.sum("events").alias("outage_events"),
            count_distinct("plant_key").alias("unit_count"),
            F.sum("hours").alias("total_hours"),
        )
        .select(
            "grain", "facility_id", "year", "outage_events", "unit_count", "total_hours"
        )
    )


def _count_daily_active(intervals: DataFrame, output_col: str) -> DataFrame:
    """Count the active intervals on each day, from the first covered day to the last."""
    calendar_date = explode(days_between(col("day"), col("next_day"))).alias(
        "calendar_date"
    )
    return compute_boundary_counts(intervals, []).select(
        calendar_date, col("active").alias(output_col)
    )


def _count_daily_starts(outages: DataFrame) -> DataFrame:
    by_day = outages.groupBy(col("outage_start").cast("date").alias("calendar_date"))
    return by_day.agg(F.count("*").alias("events_started"))


def count_units_out_by_day(outages: DataFrame) -> DataFrame:
    """Count the units offline on each day, from the first outage day to the last."""
    return _count_daily_active(merge_unit_intervals(outages), "units_out")


def compute_daily_outage_counts(outages: DataFrame, plants: DataFrame) -> DataFrame:
    """Count the units offline, facilities affected and events started on each day."""
    unit_intervals = materialize(merge_intervals_with_facility(outages, plants, "left"))
    facility_intervals = merge_intervals(
        unit_intervals.dropna(subset="facility_id"), ["facility_id"]
    )
    return (
        _count_daily_active(unit_intervals, "units_out")
        .join(
            _count_daily_active(facility_intervals, "facilities_out"),
            "calendar_date",
            "left",
        )
        .join(_count_daily_starts(outages), "calendar_date", "left")
        .fillna(0)
    )


def score_start_spikes(outages: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute the z-score of each day's outage starts against the preceding ``baseline_days``."""
    starts = col("events_started")
    baseline_window = Window.orderBy("calendar_date").rowsBetween(-baseline_days, -1)
    has_variance = F.min(starts).over(baseline_window) < F.max(starts).over(
        baseline_window
    )
    mean = avg(starts).over(baseline_window)
    return (
        fill_missing_days(_count_daily_starts(outages), "calendar_date")
        .withColumns(
            {
                "baseline_mean": mean,
                "z_score": (starts - mean)
                / when(has_variance, stddev_samp(starts).over(baseline_window)),
                "_days_before": F.count("*").over(baseline_window),
            }
        )
        .where(col("_days_before") == baseline_days)
        .drop("_days_before")
    )


def compute_start_profile(outages: DataFrame, dates: DataFrame) -> DataFrame:
    """Summarize events by start month and weekday, with exact duration percentiles.

    Percentiles use cumulative counts per distinct duration, which avoids sorting individual events.
    """
    group_cols = ["month", "day_of_week", "is_weekend"]
    hours = col("duration_hours")
    count = col("count")
    group_window = Window.partitionBy(*group_cols)

    def exact_percentile(percent: int) -> Column:
        return F.min(when(col("at_most") * 100 >= col("in_all") * percent, hours))

    return (
        lookup_join(outages, dates, ["date_key"], "inner")
        .groupBy(*group_cols, hours)
        .count()
        .withColumn("at_most", F.sum(count).over(group_window.orderBy(hours)))
        .withColumn("in_all", F.sum(count).over(group_window))
        .groupBy(*group_cols)
        .agg(
            F.sum(count).alias("outage_events"),
            (F.sum(hours * count) / F.sum(count)).alias("mean_hours"),
            exact_percentile(50).alias("median_hours"),
            exact_percentile(90).alias("p90_hours"),
        )
    )


def compute_survival_curves(outages: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of outage duration for each start year.

    Events that reach the end of the snapshot were still ongoing and are right-censored: they count
    as at risk, but not as finished.
    """
    snapshot_end = outages.agg(F.max("outage_end")).scalar()
    survival_window = Window.partitionBy("year").orderBy("duration_hours")
    at_risk_window = Window.partitionBy("year").orderBy(desc("duration_hours"))
    hazard = col("finished") / col("at_risk")
    return (
        outages.withColumn("is_running", col("outage_end") == snapshot_end)
        .groupBy(year("outage_start").alias("year"), "duration_hours")
        .agg(
            count_if(~col("is_running")).alias("finished"),
            count_if("is_running").alias("unfinished"),
        )
        .withColumn(
            "at_risk", F.sum(col("finished") + col("unfinished")).over(at_risk_window)
        )
        .withColumn("survival", product(1 - hazard).over(survival_window))
        .select(
            "year", "duration_hours", "at_risk", "finished", "unfinished", "survival"
        )
    )
