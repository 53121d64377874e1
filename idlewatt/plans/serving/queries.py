"""Named serving queries on the published star schema. Exports go to the shared directory."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    from_json,
    json_object_keys,
    lit,
    size,
    when,
)

from idlewatt.functions.text import name_matches
from idlewatt.operators.joins import lookup_join
from idlewatt.plans.serving import batch, exports, inspection
from idlewatt.plans.serving.service import OutageService
from idlewatt.plans.serving.view import OutageFilter
from idlewatt.session import make_scratch_path
from idlewatt.sources.dataset import Dataset
from idlewatt.sources.tables import read_table

CREEK_GENERATOR_1_FILTER = OutageFilter(
    plant_name="creek", generator="1", start_date="2016-01-01", end_date="2020-12-31"
)
FACILITY_EXTRACT_FILTER = OutageFilter(
    facility_id="7305", start_date="2018-01-01", end_date="2019-12-31"
)

_EXPORT_SCHEMA = """
    outage_key bigint, facility_id string, plant_name string, calendar_date string,
    outage_start string, outage_end string, duration_hours double
"""


@lru_cache(maxsize=8)
def standing_service(data: Dataset, *, cache: bool = False) -> OutageService:
    """Return the service shared by a dataset's queries, so each snapshot is opened only once."""
    return OutageService(data.star_folder(), cache=cache)


def outage_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table joined to both dimensions, cached until the snapshot changes."""
    return standing_service(Dataset(spark, data_dir), cache=True).view()


def query_outages(
    spark: SparkSession,
    data_dir: str,
    where: OutageFilter = CREEK_GENERATOR_1_FILTER,
    page: int = 2,
    limit: int = 10,
) -> DataFrame:
    """Return one page of matching events, sorted newest first, with the total match count."""
    result = standing_service(Dataset(spark, data_dir)).query(where, page, limit)
    return result.rows.select(
        lit(result.page).alias("page"),
        lit(result.limit).alias("page_limit"),
        lit(result.total).cast("long").alias("total"),
        "*",
    )


def filter_facility_outages(
    spark: SparkSession, data_dir: str, where: OutageFilter = FACILITY_EXTRACT_FILTER
) -> DataFrame:
    """Extract all of one facility's events that start in a date range."""
    return standing_service(Dataset(spark, data_dir)).view(where)


def search_plant_name(
    spark: SparkSession, data_dir: str, search: str = "st."
) -> DataFrame:
    """Search events by plant name, case-insensitively, both as a literal and as a regex."""
    data = Dataset(spark, data_dir)
    plant_name = col("plant_name")
    match_modes = array(
        when(name_matches(plant_name, search), "literal"),
        when(name_matches(plant_name, search, regex=True), "regex"),
    )
    matched_plants_df = data.plants().withColumn(
        "match_mode", explode(array_compact(match_modes))
    )
    return lookup_join(
        data.outages(), matched_plants_df, ["plant_key"], "inner"
    ).select(
        "match_mode",
        "outage_key",
        "facility_id",
        "plant_name",
        "outage_start",
        "duration_hours",
    )


def preview_tables(
    spark: SparkSession, data_dir: str, num_rows: int = inspection.DEFAULT_PREVIEW_ROWS
) -> DataFrame:
    """Return the row count and first rows of the raw and star schema tables, as stored."""
    data = Dataset(spark, data_dir)
    table_names = ("raw_outages", "star_plants", "star_dates", "star_outages")
    return inspection.preview(
        {name: read_table(spark, data.path(name)) for name in table_names}, num_rows
    )


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the joined view as JSON Lines and read the exported records back."""
    view_df = standing_service(Dataset(spark, data_dir)).view()
    lines_df = spark.read.text(
        exports.export_json(view_df, make_scratch_path(spark, "export"))
    )
    return lines_df.select(
        from_json("value", _EXPORT_SCHEMA).alias("fields"),
        size(json_object_keys("value")).alias("field_count"),
    ).select("fields.*", "field_count")


def export_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the joined view as numbered pages in serving order and read them back."""
    view_df = standing_service(Dataset(spark, data_dir)).view()
    return read_table(
        spark, exports.export_pages(view_df, make_scratch_path(spark, "export"))
    )


def answer_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request in the batch and count the events that match its filters."""
    data = Dataset(spark, data_dir)
    return batch.compute_request_totals(data.requests(), data.outages(), data.plants())


def answer_request_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered, sorted page of events for each valid request in the batch."""
    data = Dataset(spark, data_dir)
    return batch.build_request_pages(data.requests(), data.outages(), data.plants())
