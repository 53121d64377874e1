"""Tests for model fits against brute force, and for holdout accuracy and data leakage in predictions."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, datediff, when

from idlewatt import schemas
from idlewatt.functions.dates import days_to_hours, date_literal, start_of_day
from idlewatt.plans.learning import (
    anomalies,
    distributions,
    forecast,
    predictions,
    queries,
)
from idlewatt.plans.learning.peer_groups import cluster_peer_groups
from idlewatt.sources.dataset import Dataset
from tests.support import (
    day,
    connect_duckdb,
    make_df,
    make_outage_rows,
    make_plant_row,
    collect_sorted_rows,
)

ALL_QUERIES = [
    queries.fit_uptime_weibull,
    queries.fit_duration_mixture,
    queries.predict_long_outage,
    queries.predict_return_to_service,
    queries.predict_next_outage,
    queries.forecast_units_out,
    queries.cluster_units,
    queries.unusual_outages,
]


def make_outages_df(spark, events):
    return make_df(spark, make_outage_rows(events), schemas.FACT_OUTAGE_SCHEMA)


def collect_numpy_columns(df, *columns):
    return np.array(df.select(*columns).collect(), dtype=float).T


def run_duckdb_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return sorted(connection.sql(sql).fetchall())


def perturb_future_outages(outages_df, cutoff_date):
    """Drop outages starting on or after the cutoff and make ongoing ones end a year after it."""
    cutoff_ts = start_of_day(date_literal(cutoff_date))
    extended_end = start_of_day(date_literal(cutoff_date + timedelta(days=365)))
    outage_end = when(col("outage_end") > cutoff_ts, extended_end).otherwise(
        col("outage_end")
    )
    return (
        outages_df.where(col("outage_start") < cutoff_ts)
        .withColumn("outage_end", outage_end)
        .withColumn(
            "duration_hours", days_to_hours(datediff("outage_end", "outage_start"))
        )
    )


def assert_same_predictions(actual_df, expected_df, *columns):
    expected_rows = collect_sorted_rows(expected_df, *columns)
    assert expected_rows
    assert collect_sorted_rows(actual_df, *columns) == [
        (*row[:-1], pytest.approx(row[-1], abs=1e-7)) for row in expected_rows
    ]


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_or_zero_forecast(spark, empty_dir, query):
    rows = query(spark, empty_dir).collect()
    expected = [(0, 0.0)] * 365 if query is queries.forecast_units_out else []
    assert [row[1:] for row in rows] == expected


def uptimes_by_year(events):
    outage_days = defaultdict(set)
    uptimes = defaultdict(list)
    for event in events:
        span = range(event.outage_start.toordinal(), event.outage_end.toordinal())
        outage_days[event.plant_key].update(span)
    snapshot_end = max(map(max, outage_days.values())) + 1
    for days in map(sorted, outage_days.values()):
        for prev_day, next_day in zip(days, [*days[1:], snapshot_end], strict=True):
            if next_day > prev_day + 1:
                year = date.fromordinal(prev_day + 1).year
                uptimes[year].append(
                    (next_day - prev_day - 1, next_day != snapshot_end)
                )
    return uptimes


def test_weibull_fit_maximizes_likelihood(spark, messy_dir):
    uptimes = uptimes_by_year(Dataset(spark, messy_dir).outages().collect())
    fits = collect_sorted_rows(queries.fit_uptime_weibull(spark, messy_dir))
    assert [fit[0] for fit in fits] == sorted(uptimes)
    for year, completed, censored, shape, scale in fits:
        days, is_completed = np.array(uptimes[year], dtype=float).T
        assert (completed, censored) == (
            is_completed.sum(),
            len(days) - is_completed.sum(),
        )
        if len(set(days[is_completed == 1])) < 2:
            assert (shape, scale) == (None, None)
            continue
        log_ratios = np.log(days / scale)
        cumulative_hazards = (days / scale) ** shape
        scale_gradient = (cumulative_hazards - is_completed).sum()
        shape_gradient = (
            is_completed * (1 / shape + log_ratios) - cumulative_hazards * log_ratios
        ).sum()
        assert (scale_gradient, shape_gradient) == pytest.approx((0, 0), abs=1e-7)


def test_weibull_fit_requires_two_distinct_completed_uptimes(spark):
    outages_df = make_outages_df(
        spark, [(1, day(1), 1), (1, day(5), 1), (1, day(9), 1), (2, day(1), 2)]
    )
    assert collect_sorted_rows(distributions.uptime_weibull(outages_df)) == [
        (2025, 2, 1, None, None)
    ]


def test_mixture_matches_reference_expectation_maximization(spark, messy_dir):
    x = np.log(
        collect_numpy_columns(Dataset(spark, messy_dir).outages(), "duration_hours")[0]
    )
    components = [(0.5, math.log(720), 1.0), (0.5, math.log(48), 1.0)]
    for _ in range(30):
        densities = [
            w / s * np.exp(-(((x - m) / s) ** 2) / 2) for w, m, s in components
        ]
        components = []
        for responsibility in (density / sum(densities) for density in densities):
            mean = np.average(x, weights=responsibility)
            stddev = math.sqrt(np.average((x - mean) ** 2, weights=responsibility))
            components.append((responsibility.mean(), mean, max(stddev, 0.1)))
    expected = [("long", *components[0]), ("short", *components[1])]
    fitted_df = queries.fit_duration_mixture(spark, messy_dir)
    assert collect_sorted_rows(fitted_df) == [
        pytest.approx(component) for component in expected
    ]


def test_mixture_applies_stddev_floor_for_identical_durations(spark):
    fitted_df = distributions.duration_mixture(
        make_outages_df(spark, [(1, day(1), 2), (1, day(9), 2)])
    )
    assert (
        collect_sorted_rows(fitted_df, "log_mean", "log_deviation")
        == [pytest.approx((math.log(48), 0.1))] * 2
    )


def test_long_outage_model_beats_constant_baseline(spark, sample_dir):
    predictions_df = queries.predict_long_outage(spark, sample_dir)
    assert collect_sorted_rows(
        predictions_df, "outage_key", "is_long"
    ) == run_duckdb_query(
        sample_dir,
        """SELECT outage_key, duration_hours >= 336 FROM star_outages
           WHERE outage_start BETWEEN '2020-01-01' AND '2021-11-30'""",
    )
    y_true, y_prob = collect_numpy_columns(predictions_df, "is_long", "probability")
    assert np.mean((y_prob - y_true) ** 2) <= 0.4 * y_true.var()


def test_return_to_service_model_beats_median_baseline(spark, sample_dir):
    predictions_df = queries.predict_return_to_service(spark, sample_dir)
    assert collect_sorted_rows(
        predictions_df.drop("predicted_days")
    ) == run_duckdb_query(
        sample_dir,
        """SELECT range::DATE AS as_of, outage_key, as_of - outage_start::DATE,
                  least(outage_end::DATE - as_of, 90)
           FROM star_outages JOIN range(DATE '2020-01-01', DATE '2021-10-01', INTERVAL 1 MONTH)
             ON outage_start < range AND range < outage_end""",
    )
    y_true, y_pred = collect_numpy_columns(
        predictions_df, "actual_days", "predicted_days"
    )
    assert (
        np.abs(y_pred - y_true).mean()
        <= 0.8 * np.abs(np.median(y_true) - y_true).mean()
    )


def test_outage_risk_model_meets_auc_and_brier_thresholds(spark, sample_dir):
    predictions_df = queries.predict_next_outage(spark, sample_dir)
    assert collect_sorted_rows(predictions_df.drop("probability")) == run_duckdb_query(
        sample_dir,
        """SELECT plant_key, month::DATE, EXISTS (
               FROM star_outages o
               WHERE o.plant_key = p.plant_key AND date_trunc('month', outage_start) = month)
           FROM (SELECT *, unnest(range(DATE '2021-01-01', DATE '2022-01-01', INTERVAL 1 MONTH))
                           AS month FROM star_plants) p""",
    )
    y_true, y_prob = collect_numpy_columns(predictions_df, "had_outage", "probability")
    pairwise_diffs = y_prob[y_true == 1, None] - y_prob[y_true == 0]
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 >= 0.7
    assert np.mean((y_prob - y_true) ** 2) <= 0.9 * y_true.var()


def test_forecast_beats_historical_mean_baseline(spark, sample_dir):
    daily_counts = run_duckdb_query(
        sample_dir,
        """SELECT day::DATE, count(DISTINCT plant_key)
           FROM (SELECT *, unnest(range(outage_start, outage_end, INTERVAL 1 DAY)) AS day
                 FROM star_outages) GROUP BY ALL""",
    )
    forecast_df = queries.forecast_units_out(spark, sample_dir)
    assert (
        collect_sorted_rows(forecast_df, "calendar_date", "actual_units")
        == daily_counts[-365:]
    )
    y_true, y_pred = collect_numpy_columns(
        forecast_df, "actual_units", "forecast_units"
    )
    historical_mean = np.mean([count for _, count in daily_counts[:-365]])
    assert (
        np.abs(y_pred - y_true).mean() <= 0.35 * np.abs(historical_mean - y_true).mean()
    )


def test_long_outage_probability_has_no_target_or_future_leakage(spark, sample_dir):
    outages_df = Dataset(spark, sample_dir).outages()
    end_date = date(2020, 3, 28)
    actual_df, expected_df = (
        predictions.predict_long_outage_probability(
            events_df, date(2020, 3, 25), end_date
        )
        for events_df in (
            outages_df,
            perturb_future_outages(outages_df, end_date + timedelta(days=1)),
        )
    )
    assert_same_predictions(actual_df, expected_df, "outage_key", "probability")


def test_predictions_use_only_data_before_as_of_date(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    as_of = date(2020, 4, 1)
    outage_dfs = (dataset.outages(), perturb_future_outages(dataset.outages(), as_of))
    days_to_return_dfs = [
        predictions.predict_days_to_return(events_df, as_of, as_of)
        for events_df in outage_dfs
    ]
    assert_same_predictions(*days_to_return_dfs, "outage_key", "predicted_days")
    risk_dfs = [
        predictions.predict_monthly_outage_risk(
            events_df, dataset.plants(), as_of, as_of
        )
        for events_df in outage_dfs
    ]
    assert_same_predictions(*risk_dfs, "plant_key", "probability")
    forecast_dfs = [
        forecast.units_out_forecast(events_df, as_of, date(2020, 9, 1))
        for events_df in outage_dfs
    ]
    assert_same_predictions(*forecast_dfs, "calendar_date", "forecast_units")


def test_predictions_handle_cold_start(spark):
    outages_df = make_outages_df(spark, [(1, day(20), 30)])
    plants_df = make_df(
        spark,
        [make_plant_row(1, "A"), make_plant_row(2, "B")],
        schemas.DIM_PLANT_SCHEMA,
    )
    assert collect_sorted_rows(
        predictions.predict_long_outage_probability(outages_df, day(1), day(59))
    ) == [(1, True, 0.5)]
    days_to_return_df = predictions.predict_days_to_return(outages_df, day(1), day(59))
    assert collect_sorted_rows(days_to_return_df) == [(day(32), 1, 12, 18, 1)]
    (risks,) = collect_numpy_columns(
        predictions.predict_monthly_outage_risk(outages_df, plants_df, day(1), day(59)),
        "probability",
    )
    assert len(risks) == 4
    assert all(0 < risk < 0.5 for risk in risks)


def test_peer_group_clustering_converges_with_low_inertia(spark, sample_dir):
    units_df = queries.cluster_units(spark, sample_dir)
    assert collect_sorted_rows(units_df.drop("peer_group")) == run_duckdb_query(
        sample_dir,
        "SELECT plant_key, count(*), avg(duration_hours) FROM star_outages GROUP BY 1",
    )
    *features, labels = collect_numpy_columns(
        units_df, "outage_events", "mean_hours", "peer_group"
    )
    points = np.log(features).T
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels.astype(int)]) ** 2).sum() <= 0.35 * (
        points**2
    ).sum()


def test_identical_units_share_peer_group(spark):
    units_df = cluster_peer_groups(
        make_outages_df(spark, [(key, day(key), 3) for key in range(1, 8)])
    )
    assert len(set(collect_sorted_rows(units_df, "peer_group"))) == 1


def test_unit_with_zero_outage_hours_is_assigned_peer_group(spark):
    units_df = cluster_peer_groups(
        make_outages_df(spark, [(1, day(1), 0), (2, day(1), 2), (3, day(1), 50)])
    )
    assert len(set(collect_sorted_rows(units_df, "peer_group"))) == 3


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng = random.Random(0)
    yearly_refuelling = [
        (key, date(year, 4, rng.randint(2, 28)), rng.randint(28, 34))
        for key in range(1, 41)
        for year in range(2010, 2021)
    ]
    injected_anomalies = {
        "duration": (1, date(2021, 4, 15), 200),
        "spacing": (2, date(2024, 4, 15), 30),
        "season": (3, date(2021, 5, 2), 30),
    }
    outages_df = make_outages_df(
        spark, [*injected_anomalies.values(), *yearly_refuelling]
    )
    ranked_df = anomalies.rank_anomalies(
        outages_df, make_df(spark, [make_plant_row(1, "A")], schemas.DIM_PLANT_SCHEMA)
    )
    assert collect_sorted_rows(ranked_df, "place") == [
        (i + 1,) for i in range(outages_df.count())
    ]
    top_anomalies = collect_sorted_rows(
        ranked_df.where("place <= 3"), "outage_key", "main_reason"
    )
    assert top_anomalies == list(enumerate(injected_anomalies, 1))
