"""Test reports and batched requests against hand-computed results for seven outage events.

The events cover adjacent and overlapping intervals, ties, a year boundary, a leap day,
and missing plant or date dimension rows.
"""

import math
from datetime import date

import pytest

from idlewatt.plans.reports import queries as reports
from idlewatt.plans.serving import queries as serving
from tests.support import (
    assert_same_rows,
    date_row,
    make_outage_rows,
    make_plant_row,
    collect_sorted_rows,
    write_dataset,
)

DEC_30 = date(2023, 12, 30)
JAN_2 = date(2024, 1, 2)
FEB_27 = date(2024, 2, 27)
MAR_1 = date(2024, 3, 1)
MAR_2 = date(2024, 3, 2)

PLANTS = [
    make_plant_row(1, "A", "1", "Alder"),
    make_plant_row(2, "A", "2", "Alder"),
    make_plant_row(3, "B", "1", "Birch"),
    make_plant_row(4, "C", "1", None),
]

# Outage key -> (plant key, start date, duration in days). Plant 9 and January 2 have no dimension row.
EVENTS = {
    1: (1, FEB_27, 3),
    2: (1, MAR_1, 1),
    3: (2, FEB_27, 1),
    4: (2, MAR_2, 1),
    5: (3, DEC_30, 4),
    6: (3, JAN_2, 2),
    7: (9, MAR_1, 2),
}

REQUEST_PARAMETERS = (
    "page page_limit start_date end_date facility_id generator plant_key plant_name"
)

# Each case is (request parameters, validation status, total, {position: outage key} for the page).
REQUEST_CASES = [
    ({}, "ok", 7, {1: 4, 2: 2, 3: 7, 4: 1, 5: 3, 6: 6, 7: 5}),
    ({"page": 2, "page_limit": 2, "facility_id": ""}, "ok", 7, {3: 7, 4: 1}),
    ({"page": 5, "page_limit": 2}, "ok", 7, {}),
    ({"start_date": "2024-02-29", "end_date": "2024-03-01"}, "ok", 2, {1: 2, 2: 7}),
    ({"start_date": "2024-03-01", "end_date": "2024-02-27"}, "ok", 0, {}),
    ({"plant_name": "R", "generator": "1"}, "ok", 4, {1: 2, 2: 1, 3: 6, 4: 5}),
    (
        {"plant_name": "r", "facility_id": "B", "end_date": "2024-01-01"},
        "ok",
        1,
        {1: 5},
    ),
    ({"plant_name": "LD", "plant_key": 2}, "ok", 2, {1: 4, 2: 3}),
    ({"plant_key": 9}, "ok", 1, {1: 7}),
    ({"plant_key": 9, "generator": "1"}, "ok", 0, {}),
    ({"plant_key": 1, "facility_id": "B"}, "ok", 0, {}),
    ({"facility_id": " A"}, "ok", 0, {}),
    ({"start_date": "2023-02-29"}, "bad_date", None, {}),
    ({"page_limit": 1001, "end_date": "soon"}, "out_of_range", None, {}),
]

EXPECTED = {
    reports.top_plants: [(1, "A", "Alder", 144.0), (2, "B", "Birch", 144.0)],
    reports.hours_by_plant: [("A", "Alder", 144.0), ("B", "Birch", 144.0)],
    reports.recent_months: [(1, 2023, 12, 1), (2, 2024, 2, 2), (3, 2024, 3, 3)],
    reports.events_by_month: [(2023, 12, 1), (2024, 2, 2), (2024, 3, 3)],
    reports.outage_hours_rollup: [
        ("facility_year", "A", 2024, 4, 2, 144.0),
        ("facility_year", "B", 2023, 1, 1, 96.0),
        ("facility_year", "B", 2024, 1, 1, 48.0),
        ("facility", "A", None, 4, 2, 144.0),
        ("facility", "B", None, 2, 1, 144.0),
        ("year", None, 2023, 1, 1, 96.0),
        ("year", None, 2024, 5, 3, 192.0),
        ("fleet", None, None, 6, 3, 288.0),
    ],
    reports.start_weekday_profile: [
        (12, "Saturday", True, 1, 96.0, 96.0, 96.0),
        (2, "Tuesday", False, 2, 48.0, 24.0, 72.0),
        (3, "Friday", False, 2, 36.0, 24.0, 48.0),
        (3, "Saturday", True, 1, 24.0, 24.0, 24.0),
    ],
    reports.duration_survival: [
        (2023, 96.0, 1, 1, 0, 0.0),
        (2024, 24.0, 6, 2, 1, 2 / 3),
        (2024, 48.0, 3, 1, 1, 4 / 9),
        (2024, 72.0, 1, 1, 0, 0.0),
    ],
    reports.prorated_monthly_hours: [
        ("A", date(2024, 2, 1), 96.0, 2),
        ("A", date(2024, 3, 1), 48.0, 2),
        ("B", date(2023, 12, 1), 48.0, 1),
        ("B", date(2024, 1, 1), 72.0, 2),
    ],
    reports.facility_outage_spans: [
        ("A", FEB_27, MAR_2, 4, 2, 1),
        ("B", DEC_30, date(2024, 1, 3), 2, 1, 5),
    ],
    reports.concurrent_site_outages: [
        (1, "A", 1, 1),
        (2, "A", 0, 0),
        (3, "A", 1, 1),
        (4, "A", 0, 0),
        (5, "B", 0, 0),
        (6, "B", 0, 0),
    ],
    reports.unit_availability: [
        (1, "A", "1", 2023, 0, 1.0, None),
        (1, "A", "1", 2024, 4, 362 / 366, 4),
        (2, "A", "2", 2023, 0, 1.0, None),
        (2, "A", "2", 2024, 2, 364 / 366, 2),
        (3, "B", "1", 2023, 2, 363 / 365, None),
        (3, "B", "1", 2024, 3, 363 / 366, 1),
        (4, "C", "1", 2023, 0, 1.0, None),
        (4, "C", "1", 2024, 0, 1.0, 0),
    ],
    reports.unit_reliability: [
        (1, 1, 96.0, 96.0, None),
        (2, 2, 24.0, 24.0, 72.0),
        (3, 1, 120.0, 120.0, None),
        (9, 1, 48.0, 48.0, None),
    ],
    reports.trailing_year_burden: [
        (1, 1, 0, 0, None),
        (2, 1, 1, 3, 3),
        (3, 2, 0, 0, None),
        (4, 2, 1, 1, 4),
        (5, 3, 0, 0, None),
        (6, 3, 1, 3, 3),
        (7, 9, 0, 0, None),
    ],
    reports.star_integrity_audit: [
        (2, 1, "not_collapsed"),
        (6, 3, "not_collapsed"),
        (6, 3, "no_date"),
        (7, 9, "no_plant"),
    ],
    serving.answer_request_totals: [
        (request_id, *case[1:3]) for request_id, case in enumerate(REQUEST_CASES)
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    requests = [
        (request_id, *map(case[0].get, REQUEST_PARAMETERS.split()))
        for request_id, case in enumerate(REQUEST_CASES)
    ]
    tables = {
        "star_plants": PLANTS,
        "star_dates": map(date_row, (DEC_30, FEB_27, MAR_1, MAR_2)),
        "star_outages": make_outage_rows(EVENTS.values()),
        "data_requests": requests,
    }
    return write_dataset(tmp_path_factory.mktemp("by-hand"), tables)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir).collect(), EXPECTED[query])


def test_daily_counts_include_days_without_outages(spark, data_dir):
    daily_rows = collect_sorted_rows(reports.daily_units_out(spark, data_dir))
    assert len(daily_rows) == 2 + 31 + 29 + 2
    assert [row[1:] for row in daily_rows[:5]] == [
        (1, 1, 1),
        (1, 1, 0),
        (1, 1, 0),
        (1, 1, 1),
        (1, 1, 0),
    ]
    assert {row[1:] for row in daily_rows[5:-5]} == {(0, 0, 0)}
    assert [row[1:] for row in daily_rows[-5:]] == [
        (2, 1, 2),
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 2),
        (2, 1, 1),
    ]


def test_spike_z_score_requires_nonzero_baseline_variance(spark, data_dir):
    stats_by_day = {
        row[0]: row[1:]
        for row in collect_sorted_rows(reports.outage_start_spikes(spark, data_dir))
    }
    assert (min(stats_by_day), max(stats_by_day)) == (date(2024, 1, 27), MAR_2)
    assert stats_by_day[date(2024, 1, 27)] == pytest.approx(
        (0, 1 / 14, -1 / 14 / math.sqrt(13 / 189))
    )
    assert stats_by_day[FEB_27] == (2, 0.0, None)


def test_longest_outages_break_ties_by_latest_start(spark, data_dir):
    longest_df = reports.longest_outages_per_facility(spark, data_dir)
    assert collect_sorted_rows(
        longest_df, "facility_id", "place", "outage_key", "hours_share"
    ) == [
        ("A", 1, 1, 1 / 2),
        ("A", 2, 4, 1 / 6),
        ("A", 3, 2, 1 / 6),
        ("B", 1, 5, 2 / 3),
        ("B", 2, 6, 1 / 3),
    ]


def test_each_request_returns_expected_page(spark, data_dir):
    pages_df = serving.answer_request_pages(spark, data_dir)
    assert collect_sorted_rows(pages_df, "request_id", "place", "outage_key") == [
        (request_id, *entry)
        for request_id, case in enumerate(REQUEST_CASES)
        for entry in case[3].items()
    ]
