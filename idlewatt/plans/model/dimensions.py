"""Build the unit and date dimensions and resolve unit names. Input reports must be valid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    month,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
    year,
)

from idlewatt.functions.dates import date_key, day_name, is_weekend
from idlewatt.functions.labels import unit_name
from idlewatt.operators.numbering import add_row_numbers
from idlewatt.schemas import UNIT_KEY


def latest_name(date_column: str) -> Column:
    """Return an aggregate for the latest non-null name, breaking ties by ascending name."""
    name = col("facility_name")
    sort_key = when(
        name.isNotNull(), struct((-unix_date(date_column)).alias("age"), name)
    )
    return F.min(sort_key)["facility_name"].alias("plant_name")


def to_plant_dimension_rows(units: DataFrame) -> DataFrame:
    """Project units with surrogate keys and resolved names to the unit dimension schema."""
    return units.select(
        "plant_key",
        col("facility").alias("facility_id"),
        "plant_name",
        unit_name(col("generator")).alias("unit_name"),
        "generator",
    )


def build_unit_dimension(reports: DataFrame) -> DataFrame:
    """Return one row per unit with its latest name, keyed 1 to N in lexicographic ID order."""
    units = (
        reports.groupBy(*UNIT_KEY, "facility_name")
        .agg(F.max("period").alias("last_used"))
        .groupBy(*UNIT_KEY)
        .agg(latest_name("last_used"))
    )
    return to_plant_dimension_rows(add_row_numbers(units, UNIT_KEY, "plant_key"))


def build_date_dimension(reports: DataFrame) -> DataFrame:
    """Return one row per distinct ``period``. Dates without a report are not filled in."""
    day = col("period")
    return (
        reports.select(day)
        .distinct()
        .select(
            date_key(day).alias("date_key"),
            day.alias("calendar_date"),
            year(day).cast("long").alias("year"),
            month(day).cast("long").alias("month"),
            day_name(day).alias("day_of_week"),
            is_weekend(day).alias("is_weekend"),
        )
    )


def units_with_several_names(reports: DataFrame) -> DataFrame:
    """Return the units reported under more than one name. Null counts as a distinct name."""
    return (
        reports.groupBy(*UNIT_KEY, "facility_name")
        .count()
        .groupBy(*UNIT_KEY)
        .agg(
            count("*").alias("name_count"),
            sort_array(collect_list("facility_name")).alias("names"),
            F.sum("count").alias("row_count"),
        )
        .where(col("name_count") > 1)
    )


def build_name_versions(reports: DataFrame) -> DataFrame:
    """Build each unit's SCD Type 2 name history, breaking same-day ties by ascending name."""
    unit_window = Window.partitionBy(*UNIT_KEY).orderBy("period")
    name = col("plant_name")
    return (
        reports.where(isnotnull("facility_name"))
        .groupBy(*UNIT_KEY, "period")
        .agg(F.min("facility_name").alias("plant_name"))
        .withColumn("is_change", ~name.eqNullSafe(lag(name).over(unit_window)))
        .where("is_change")
        .select(
            *UNIT_KEY,
            row_number().over(unit_window).alias("version_number"),
            name,
            col("period").alias("valid_from"),
            lead("period").over(unit_window).alias("valid_to"),
        )
    )


def remap_plant_keys(old_plants: DataFrame, new_plants: DataFrame) -> DataFrame:
    """Map each unit's old surrogate key and name to its new ones, as every build reassigns keys."""
    join_keys = ["facility_id", "generator"]

    def prefix_columns(plants: DataFrame, prefix: str) -> DataFrame:
        key = col("plant_key")
        name = col("plant_name")
        return plants.select(
            *join_keys, key.alias(f"{prefix}_key"), name.alias(f"{prefix}_name")
        )

    change_type = (
        when(isnull("old_key"), "added")
        .when(isnull("new_key"), "removed")
        .when(col("old_name").eqNullSafe(col("new_name")), "kept")
        .otherwise("renamed")
    )
    return (
        prefix_columns(old_plants, "old")
        .join(prefix_columns(new_plants, "new"), join_keys, "full")
        .select(
            *join_keys,
            "old_key",
            "new_key",
            "old_name",
            "new_name",
            change_type.alias("change_type"),
        )
    )
