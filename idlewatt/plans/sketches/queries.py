"""Named queries that compute approximate results from sketches."""

from pyspark.sql import DataFrame, SparkSession

from idlewatt.plans.sketches import estimates, key_screen
from idlewatt.session import make_scratch_path
from idlewatt.sources.dataset import Dataset


def approx_units_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many units and facilities had outages per month, per year and overall."""
    return estimates.estimate_distinct_units(Dataset(spark, data_dir).reports())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 outage duration for every facility."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_duration_quantiles(dataset.outages(), dataset.plants())


def approx_heavy_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the facilities that send the most daily reports, with approximate counts."""
    return estimates.find_heavy_hitter_facilities(Dataset(spark, data_dir).raw_rows())


def approx_new_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored keys, and check the incoming keys against it."""
    dataset = Dataset(spark, data_dir)
    sketch_path = make_scratch_path(spark, "key-summary")
    key_screen.save_key_sketch(dataset.raw_rows(), sketch_path)
    return key_screen.screen_keys(dataset.arrivals(), sketch_path)
