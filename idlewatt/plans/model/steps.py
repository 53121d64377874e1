"""Individual steps of the star schema build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub

from idlewatt.functions import labels
from idlewatt.operators.joins import lookup_join
from idlewatt.plans.feed.queries import open_landed_feed
from idlewatt.plans.model import build, events, queries
from idlewatt.plans.serving.inspection import compute_table_sizes
from idlewatt.schemas import UNIT_KEY
from idlewatt.session import make_scratch_path
from idlewatt.sources.dataset import Dataset
from idlewatt.sources.star import StarFolder, with_warehouse_names


def distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct facility, name and generator combinations in the valid reports."""
    reports = Dataset(spark, data_dir).reports()
    return reports.select("facility", "facility_name", "generator").distinct()


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct units and names, with columns renamed to match the unit dimension."""
    return distinct_units(spark, data_dir).toDF(
        "facility_id", "plant_name", "generator"
    )


def plant_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unit a surrogate key, starting at 1, in lexicographic order of its ids."""
    plants = queries.build_dim_plant(spark, data_dir)
    return plants.select(col("facility_id").alias("facility"), "generator", "plant_key")


def unit_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label of each unit."""
    units = Dataset(spark, data_dir).reports().select(*UNIT_KEY).distinct()
    label = labels.unit_name(col("generator")).alias("unit_name")
    return units.select(col("facility").alias("facility_id"), "generator", label)


def dim_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unit dimension with warehouse column names."""
    return with_warehouse_names(queries.build_dim_plant(spark, data_dir))


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates that have a valid report."""
    return Dataset(spark, data_dir).reports().select("period").distinct()


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``YYYYMMDD`` key of each observed date."""
    return queries.build_dim_date(spark, data_dir).select("calendar_date", "date_key")


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and month of each observed date."""
    return queries.build_dim_date(spark, data_dir).select(
        "calendar_date", "year", "month"
    )


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday name of each observed date."""
    return queries.build_dim_date(spark, data_dir).select(
        "calendar_date", "day_of_week"
    )


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each observed date is a Saturday or Sunday."""
    return queries.build_dim_date(spark, data_dir).select("calendar_date", "is_weekend")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with warehouse column names."""
    return with_warehouse_names(queries.build_dim_date(spark, data_dir))


def join_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the published surrogate key of each report's unit, dropping unmatched reports."""
    dataset = Dataset(spark, data_dir)
    units = dataset.plants().withColumnRenamed("facility_id", "facility")
    return lookup_join(dataset.reports(), units, UNIT_KEY, "inner").select(
        "row_id", "period", "plant_key"
    )


def join_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the natural key of each published event's unit, with nulls for unknown units."""
    dataset = Dataset(spark, data_dir)
    joined = lookup_join(dataset.outages(), dataset.plants(), ["plant_key"])
    return joined.select("outage_key", "facility_id", "generator")


def previous_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each report, return the latest earlier date on which its unit was reported."""
    return queries.label_outage_days(spark, data_dir).select(
        "row_id", "period", "previous_period"
    )


def gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since the unit's previous report. Any value other than 1 starts an event."""
    return queries.label_outage_days(spark, data_dir).select("row_id", "gap_days")


def event_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence number of each report's event within its unit."""
    return queries.label_outage_days(spark, data_dir).select(
        "row_id", *UNIT_KEY, "event_number"
    )


def event_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last day of each run of consecutive outage days per unit."""
    return events.build_unit_intervals(Dataset(spark, data_dir).reports()).select(
        *UNIT_KEY,
        col("start_day").alias("first_day"),
        date_sub("end_day", 1).alias("last_day")
    )


def _select_event_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    unit_events = events.build_unit_events(Dataset(spark, data_dir).reports())
    return unit_events.select(*UNIT_KEY, "outage_start", column)


def exclusive_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's exclusive end, the midnight after its last day."""
    return _select_event_column(spark, data_dir, "outage_end")


def duration_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's duration in hours, counting 24 hours per day."""
    return _select_event_column(spark, data_dir, "duration_hours")


def outage_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's id, which is stable across builds."""
    return _select_event_column(spark, data_dir, "outage_id")


def outage_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a surrogate key, starting at 1, ordered by unit and then start date."""
    keyed_intervals = events.build_keyed_intervals(Dataset(spark, data_dir).reports())
    return keyed_intervals.select(*UNIT_KEY, "start_day", "outage_key")


def fact_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the outage fact table with warehouse column names."""
    return with_warehouse_names(queries.build_fact_outage(spark, data_dir))


def write_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset's star schema to a new directory and read back the table sizes."""
    folder = StarFolder(spark, make_scratch_path(spark, "star"))
    return compute_table_sizes(folder.publish(Dataset(spark, data_dir).star()).tables())


def refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw table with the landed pages, republish, and return the new table sizes."""
    dataset = Dataset(spark, data_dir)
    star_path = make_scratch_path(spark, "star")
    result = build.refresh_star(
        open_landed_feed(dataset), dataset.raw_working_copy(), star_path
    )
    return compute_table_sizes(result.model.star.tables())
