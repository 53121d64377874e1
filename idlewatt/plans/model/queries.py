"""Named queries that model the raw table. Any writes go to the shared scratch directory."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from idlewatt.operators.rows import union_by_name
from idlewatt.plans.feed.queries import open_landed_feed
from idlewatt.plans.model import build, dimensions, events, history, identity
from idlewatt.plans.serving.inspection import compute_table_sizes
from idlewatt.plans.serving.view import build_joined_view
from idlewatt.schemas import UNIT_KEY
from idlewatt.session import make_scratch_path
from idlewatt.sources.dataset import Dataset
from idlewatt.sources.raw_table import filter_valid_reports
from idlewatt.sources.star import StarFolder
from idlewatt.sources.versioned import replace_table


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the star schema, then read back each table's row count and key range."""
    raw_path = Dataset(spark, data_dir).path("raw_outages")
    model = build.rebuild_star(spark, raw_path, make_scratch_path(spark, "star"))
    return compute_table_sizes(model.star.tables())


def refresh_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed pages, rebuild and publish the star schema, and return its joined view."""
    feed = open_landed_feed(Dataset(spark, data_dir))
    result = build.refresh_star(
        feed, make_scratch_path(spark, "raw"), make_scratch_path(spark, "star")
    )
    return build_joined_view(result.model.star)


def refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new records to the raw table, republish the star schema, and return its events."""
    dataset = Dataset(spark, data_dir)
    result = build.refresh_star(
        open_landed_feed(dataset),
        dataset.raw_working_copy(),
        make_scratch_path(spark, "star"),
        incremental=True,
    )
    return build_joined_view(result.model.star).select(
        "outage_key",
        "plant_key",
        "facility_id",
        "generator",
        "date_key",
        "outage_start",
        "outage_end",
        "duration_hours",
        "outage_id",
    )


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted rebuild and a restart, returning visible row counts at each stage."""
    dataset = Dataset(spark, data_dir)
    star_path = make_scratch_path(spark, "star")
    folder = StarFolder(spark, star_path)

    def interrupt_publish(table: str) -> None:
        raise InterruptedError(f"stopped after writing {table}")

    def read_row_counts(stage: str) -> DataFrame:
        sizes = compute_table_sizes(folder.read().tables())
        return sizes.select(lit(stage).alias("stage"), "table_name", "row_count")

    folder.publish(dataset.star())
    initial_counts = read_row_counts("initial")
    with suppress(InterruptedError):
        build.publish_star(dataset.raw_rows(), star_path, on_written=interrupt_publish)
    interrupted_counts = read_row_counts("stopped")
    build.publish_star(dataset.raw_rows(), star_path)
    return union_by_name(
        [initial_counts, interrupted_counts, read_row_counts("restarted")]
    )


def build_dim_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unit dimension with dense surrogate keys."""
    return dimensions.build_unit_dimension(Dataset(spark, data_dir).reports())


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the dates observed in the raw table."""
    return dimensions.build_date_dimension(Dataset(spark, data_dir).reports())


def build_fact_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each unit's consecutive daily reports into events with dense surrogate keys."""
    return events.build_outage_fact(Dataset(spark, data_dir).reports())


def build_fact_split_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, splitting events at duplicate days to reconcile with old snapshots."""
    return events.build_outage_fact_split_at_duplicates(
        Dataset(spark, data_dir).reports()
    )


def label_outage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid raw row with its event and the gap since the unit's previous report."""
    return events.label_reports(Dataset(spark, data_dir).reports()).select(
        "row_id",
        *UNIT_KEY,
        "period",
        "previous_period",
        "gap_days",
        "event_number",
        "day_of_event",
    )


def bridged_outages(
    spark: SparkSession, data_dir: str, max_gap_days: int = 2
) -> DataFrame:
    """Collapse reports into outages, bridging short gaps from missed loads or failed restarts."""
    return events.bridge_gaps(Dataset(spark, data_dir).reports(), max_gap_days)


def check_many_to_one(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the units reported under multiple names. An empty result means the check passed."""
    return build.check_unit_names(Dataset(spark, data_dir).reports(), strict=strict)


def plant_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's name history as effective-dated versions."""
    return dimensions.build_name_versions(Dataset(spark, data_dir).reports())


def plant_key_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the published plant keys to the keys that the next build will assign."""
    dataset = Dataset(spark, data_dir)
    return dimensions.remap_plant_keys(
        dataset.plants(), dimensions.build_unit_dimension(dataset.reports())
    )


def merge_star_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge published events and current reports, then write and return the history table."""
    dataset = Dataset(spark, data_dir)
    merged = history.merge_event_history(
        dataset.outages(), dataset.plants(), dataset.reports()
    )
    return replace_table(merged, make_scratch_path(spark, "history"), "outage_history")


def late_row_event_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw table's events, merge in the landed batches, and return the changes."""
    dataset = Dataset(spark, data_dir)
    table = history.open_event_table(spark, make_scratch_path(spark, "events"))
    table.upsert(events.build_unit_events(dataset.reports()))
    return history.merge_late_reports(table, filter_valid_reports(dataset.arrivals()))


def facility_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the facility ids that belong to the same site, across renames and id changes."""
    return identity.group_facilities_by_shared_name(Dataset(spark, data_dir).raw_rows())
