"""Tests that approximate results stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, rand

from idlewatt.plans.sketches import estimates, queries
from idlewatt.sources.duckdb_sql import ARRIVAL_CTES, STORED_CTES
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return sorted(
            connection.sql(f"WITH {STORED_CTES}, {ARRIVAL_CTES} {sql}").fetchall()
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_exact_query(
        data_dir,
        """SELECT span, count(DISTINCT (facility, generator)), count(DISTINCT facility)
           FROM (SELECT *, unnest([strftime(period, '%Y-%m'), strftime(period, '%Y'), 'all']) span
                 FROM reports) GROUP BY span""",
    )
    estimated = collect_sorted_rows(queries.approx_units_by_month(spark, data_dir))
    assert estimated == [
        (span, *[pytest.approx(count, rel=0.05, abs=2) for count in counts])
        for span, *counts in exact
    ]


def test_duration_quantiles_are_within_rank_error(spark, data_dir):
    exact = run_exact_query(
        data_dir,
        """SELECT facility_id, list_sort(list(duration_hours))
           FROM star_outages JOIN star_plants USING (plant_key) GROUP BY ALL""",
    )
    estimated = collect_sorted_rows(queries.approx_duration_quantiles(spark, data_dir))
    for (facility, count, *quantiles), (expected_facility, durations) in zip(
        estimated, exact, strict=True
    ):
        assert (facility, count) == (expected_facility, len(durations))
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            assert (
                quantile
                in durations[min_rank - 1 : math.ceil((probability + 0.005) * count)]
            )


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    assert {row.facility for row in heavy_hitters} >= {
        f for f, n in exact_counts.items() if n >= total / 1000
    }
    for facility, estimate, total_rows in heavy_hitters:
        assert total_rows == total
        assert (
            total / 2000
            <= exact_counts[facility]
            <= estimate
            <= exact_counts[facility] + total / 2000
        )


def test_finds_heavy_hitter_facilities(spark, data_dir):
    exact = run_exact_query(
        data_dir,
        "SELECT facility, count(*) FROM raw_rows WHERE facility NOTNULL GROUP BY ALL",
    )
    assert_heavy_hitters(
        queries.approx_heavy_facilities(spark, data_dir).collect(), dict(exact)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_facility = floor(F.pow(1e7, rand(seed=1))).cast("string")
    raw_df = spark.range(400_000, numPartitions=6).select(
        skewed_facility.alias("facility")
    )
    exact_counts = dict(raw_df.groupBy("facility").count().collect())
    assert len(exact_counts) > 10 * estimates.TRACKED_FACILITIES
    assert_heavy_hitters(
        estimates.find_heavy_hitter_facilities(raw_df).collect(), exact_counts
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    stored_keys = set(run_exact_query(data_dir, "FROM stored_keys"))
    incoming_keys = run_exact_query(
        data_dir, "SELECT DISTINCT period, facility, generator FROM arrivals"
    )
    results = collect_sorted_rows(queries.approx_new_key_screen(spark, data_dir))
    assert [row[:3] for row in results] == incoming_keys
    assert all(row[3] for row in results if row[:3] in stored_keys)
    false_positive_flags = [row[3] for row in results if row[:3] not in stored_keys]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags)
