"""Named report queries on the published star schema."""

from pyspark.sql import DataFrame, SparkSession

from idlewatt.plans.reports import fleet, integrity, sites, units
from idlewatt.sources.dataset import Dataset


def top_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten plants with the most outage hours."""
    dataset = Dataset(spark, data_dir)
    return fleet.rank_plants_by_hours(dataset.outages(), dataset.plants())


def recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts for the latest 24 months that have events."""
    dataset = Dataset(spark, data_dir)
    return fleet.get_latest_monthly_counts(dataset.outages(), dataset.dates())


def hours_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total outage hours per plant."""
    dataset = Dataset(spark, data_dir)
    return fleet.sum_hours_by_plant(dataset.outages(), dataset.plants())


def events_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts for every month that has events."""
    dataset = Dataset(spark, data_dir)
    return fleet.count_monthly_events(dataset.outages(), dataset.dates())


def outage_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours and event counts by facility and year, with subtotals and a fleet total."""
    dataset = Dataset(spark, data_dir)
    return fleet.roll_up_hours(dataset.outages(), dataset.plants())


def daily_units_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the units and facilities with an outage on each day."""
    dataset = Dataset(spark, data_dir)
    return fleet.compute_daily_outage_counts(dataset.outages(), dataset.plants())


def outage_start_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily outage starts against the previous four weeks to detect fleet-wide incidents."""
    return fleet.score_start_spikes(Dataset(spark, data_dir).outages())


def start_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outage counts and duration statistics by start month and weekday."""
    dataset = Dataset(spark, data_dir)
    return fleet.compute_start_profile(dataset.outages(), dataset.dates())


def duration_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an outage exceeds a given duration, by start year."""
    return fleet.compute_survival_curves(Dataset(spark, data_dir).outages())


def prorated_monthly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each facility's outage hours across the months in which they occurred."""
    dataset = Dataset(spark, data_dir)
    return sites.compute_monthly_hours(dataset.outages(), dataset.plants())


def longest_outages_per_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's three longest events and their share of its outage hours."""
    dataset = Dataset(spark, data_dir)
    return sites.get_longest_events(dataset.outages(), dataset.plants())


def facility_outage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge unit events into facility-level spans, with peak units offline and full-outage days."""
    dataset = Dataset(spark, data_dir)
    return sites.compute_outage_spans(dataset.outages(), dataset.plants())


def concurrent_site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sibling-unit outages that overlap each event, an indicator of a common cause."""
    dataset = Dataset(spark, data_dir)
    return sites.count_sibling_unit_overlaps(dataset.outages(), dataset.plants())


def unit_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's yearly availability and year-over-year change in outage days."""
    return units.compute_yearly_availability(Dataset(spark, data_dir).star())


def unit_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's mean time to restore and mean time between outages."""
    return units.compute_reliability_metrics(Dataset(spark, data_dir).outages())


def trailing_year_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing-year outage statistics for each event's unit to detect recurring failures."""
    return units.compute_trailing_outage_stats(Dataset(spark, data_dir).outages())


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema for orphaned fact rows, duplicate ids and unmerged events."""
    return integrity.find_integrity_violations(Dataset(spark, data_dir).star())
