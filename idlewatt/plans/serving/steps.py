"""Individual steps of serving a request. Defaults are examples; override them as needed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from idlewatt.functions.dates import parse_iso_date
from idlewatt.functions.text import to_json_record
from idlewatt.operators.numbering import add_row_numbers
from idlewatt.operators.rows import union_by_name
from idlewatt.plans.serving import paging, queries
from idlewatt.plans.serving.inspection import compute_table_sizes
from idlewatt.plans.serving.view import OutageFilter, get_serving_order
from idlewatt.sources.dataset import Dataset
from idlewatt.sources.star import with_warehouse_names


def scan_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three tables of one snapshot, tagging each row with its ``table_name``."""
    tables = Dataset(spark, data_dir).star_folder().read().tables()
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published table's row count and key range."""
    return compute_table_sizes(Dataset(spark, data_dir).star().tables())


def join_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to both dimensions directly from the files, without caching."""
    return queries.standing_service(Dataset(spark, data_dir)).view()


def project_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view columns present in the stored tables, renamed to their warehouse names."""
    return with_warehouse_names(join_star_view(spark, data_dir))


def cached_view(
    spark: SparkSession, data_dir: str, name: str = "served_outages"
) -> DataFrame:
    """Register the cached view as a Spark SQL temporary view and read it back."""
    queries.outage_view(spark, data_dir).createOrReplaceTempView(name)
    return spark.table(name)


def filter_combined(
    spark: SparkSession,
    data_dir: str,
    where: OutageFilter = queries.CREEK_GENERATOR_1_FILTER,
) -> DataFrame:
    """Return the events that match all specified filters."""
    return where.apply(join_star_view(spark, data_dir))


def filter_facility(
    spark: SparkSession, data_dir: str, facility_id: str = "7305"
) -> DataFrame:
    """Return the events for one facility."""
    return filter_combined(spark, data_dir, OutageFilter(facility_id=facility_id))


def filter_generator(
    spark: SparkSession, data_dir: str, generator: str = "2"
) -> DataFrame:
    """Return the events for one generator ID, across all facilities."""
    return filter_combined(spark, data_dir, OutageFilter(generator=generator))


def filter_plant_key(
    spark: SparkSession, data_dir: str, plant_key: int = 4
) -> DataFrame:
    """Return the events for one unit."""
    return filter_combined(spark, data_dir, OutageFilter(plant_key=plant_key))


def filter_plant_name(
    spark: SparkSession, data_dir: str, plant_name: str = "creek"
) -> DataFrame:
    """Return the events whose plant name contains the given substring, case-insensitively."""
    return filter_combined(spark, data_dir, OutageFilter(plant_name=plant_name))


def filter_start_date(
    spark: SparkSession, data_dir: str, day: str = "2019-07-01"
) -> DataFrame:
    """Return the events that start on or after the given date."""
    return filter_combined(spark, data_dir, OutageFilter(start_date=day))


def filter_end_date(
    spark: SparkSession, data_dir: str, day: str = "2019-06-30"
) -> DataFrame:
    """Return the events that start on or before the given date."""
    return filter_combined(spark, data_dir, OutageFilter(end_date=day))


def parse_date_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's date bounds, returning null for unset or malformed values."""
    first_day = parse_iso_date(col("start_date"))
    last_day = parse_iso_date(col("end_date"))
    requests = Dataset(spark, data_dir).requests()
    return requests.select(
        "request_id", first_day.alias("first_day"), last_day.alias("last_day")
    )


def filtered_total(
    spark: SparkSession,
    data_dir: str,
    where: OutageFilter = queries.CREEK_GENERATOR_1_FILTER,
) -> DataFrame:
    """Count the events that match all specified filters."""
    return filter_combined(spark, data_dir, where).agg(count("*").alias("total"))


def sort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each event's row number in serving order (``place``)."""
    events_df = (
        Dataset(spark, data_dir)
        .outages()
        .select("outage_key", "plant_key", "outage_start")
    )
    return add_row_numbers(events_df, get_serving_order(), "place")


def paginate(
    spark: SparkSession, data_dir: str, page: int = 3, limit: int = paging.DEFAULT_LIMIT
) -> DataFrame:
    """Return one page of the unfiltered events in serving order."""
    return paging.paginate(join_star_view(spark, data_dir), page, limit).rows


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each event to the JSON object that clients receive."""
    view_df = join_star_view(spark, data_dir)
    return view_df.select("outage_key", to_json_record(view_df.columns).alias("record"))
