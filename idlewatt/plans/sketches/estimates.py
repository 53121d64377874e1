"""Distinct counts, quantiles and heavy hitters from Spark's mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    substring,
    trunc,
    xxhash64,
)

from idlewatt.plans.reports.spells import with_facility
from idlewatt.schemas import UNIT_KEY

# 2**14 registers give a standard error of about 0.8%.
HLL_PRECISION = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A frequent-items sketch with 16,384 counters overcounts by less than 1/4,600 of all rows. Spark
# allocates that many counters when tracking 10,000 items.
TRACKED_FACILITIES = 10_000
HEAVY_HITTER_DIVISOR = 1000

# Per-partition sketches are pre-merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def estimate_distinct_units(reports: DataFrame) -> DataFrame:
    """Estimate distinct unit and facility counts per month, per year and overall.

    HyperLogLog sketches are built once per month, then unioned for the yearly and overall counts.
    """

    def build_sketch(*key_columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*key_columns), HLL_PRECISION)

    def estimate_count(sketch_column: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_column))

    month = col("month").cast("string")
    time_spans = array(substring(month, 1, 7), substring(month, 1, 4), lit("all"))
    return (
        reports.groupBy(trunc("period", "month").alias("month"))
        .agg(
            build_sketch(*UNIT_KEY).alias("units"),
            build_sketch("facility").alias("facilities"),
        )
        .withColumn("time_span", explode(time_spans))
        .groupBy("time_span")
        .agg(
            estimate_count("units").alias("unit_count"),
            estimate_count("facilities").alias("facility_count"),
        )
    )


def estimate_duration_quantiles(outages: DataFrame, plants: DataFrame) -> DataFrame:
    """Estimate each facility's median, 90th and 99th percentile of outage duration."""
    quantiles = percentile_approx("duration_hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        with_facility(outages, plants)
        .groupBy("facility_id")
        .agg(
            count("*").alias("outage_events"),
            quantiles[0].alias("p50_hours"),
            quantiles[1].alias("p90_hours"),
            quantiles[2].alias("p99_hours"),
        )
    )


def find_heavy_hitter_facilities(raw_df: DataFrame) -> DataFrame:
    """Find every facility with at least 0.1% of the rows, along with its estimated row count.

    The sketch never undercounts, so there are no false negatives. Any false positive has more
    than 0.075% of the rows.
    """
    max_tracked = lit(TRACKED_FACILITIES)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("facility"), max_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * HEAVY_HITTER_DIVISOR)
    )
    return (
        raw_df.where(isnotnull("facility"))
        .groupBy(pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("merge_group"))
        .agg(partial_sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(inline(top_k).alias("facility", "estimated_rows"), "total_rows")
        .where(col("estimated_rows") * HEAVY_HITTER_DIVISOR >= col("total_rows"))
    )
