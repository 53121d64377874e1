"""Test that each named query returns the same rows and schema as its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from idlewatt.plans.feed import duckdb_sql as feed_sql
from idlewatt.plans.feed import queries as feed
from idlewatt.plans.feed import steps as feed_steps
from idlewatt.plans.ingest import duckdb_sql as ingest_sql
from idlewatt.plans.ingest import queries as ingest
from idlewatt.plans.ingest import steps as ingest_steps
from idlewatt.plans.model import duckdb_sql as model_sql
from idlewatt.plans.model import queries as model
from idlewatt.plans.model import steps as model_steps
from idlewatt.plans.reports import duckdb_sql as reports_sql
from idlewatt.plans.reports import queries as reports
from idlewatt.plans.serving import duckdb_sql as serving_sql
from idlewatt.plans.serving import queries as serving
from idlewatt.plans.serving import steps as serving_steps
from idlewatt.streaming import duckdb_sql as streaming_sql
from idlewatt.streaming import queries as streaming
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    feed.fetch_live_feed: feed_sql.FETCHED_RUNS,
    feed.fetch_pages_with_retry: feed_sql.PAGE_OUTCOMES,
    feed.flatten_pages: feed_sql.RECORDS_AS_SENT,
    feed.discover_feed_fields: feed_sql.FEED_FIELDS,
    feed.end_of_feed: feed_sql.FEED_ENDS,
    feed.early_stop_report: feed_sql.EARLY_STOP_EFFECTS,
    feed.resume_fetch_plan: feed_sql.PAGES_TO_REFETCH,
    feed.feed_order_check: feed_sql.PAGING_ASSUMPTIONS,
    ingest.ingest_full: ingest_sql.FULL_LOAD,
    ingest.ingest_incremental: ingest_sql.INCREMENTAL_LOAD,
    ingest.ingest_backfill: ingest_sql.BACKFILLED_TABLE,
    ingest.ingest_audit: ingest_sql.RUN_AUDIT,
    ingest.validate_raw: ingest_sql.VALIDATED_ROWS,
    ingest.stored_state: ingest_sql.STORED_STATE,
    ingest.merge_arrivals: ingest_sql.INSERTED_ARRIVALS,
    ingest.union_batches: ingest_sql.STACKED_ROWS,
    ingest.compact_keep_last: ingest_sql.COMPACTED_TABLE,
    ingest.ignored_revisions: ingest_sql.DISCARDED_REVISIONS,
    ingest.feed_coverage_gaps: ingest_sql.DAILY_COVERAGE,
    ingest.arrival_lag: ingest_sql.ARRIVAL_LAG,
    model.build_star: model_sql.STAR_SIZES,
    model.refresh_full: model_sql.FULLY_REFRESHED_VIEW,
    model.refresh_incremental: model_sql.INCREMENTALLY_REFRESHED_EVENTS,
    model.publish_snapshot: model_sql.SERVED_SIZES_BY_STAGE,
    model.build_dim_plant: model_sql.UNIT_DIMENSION,
    model.build_dim_date: model_sql.DATE_DIMENSION,
    model.build_fact_outage: model_sql.OUTAGE_FACT,
    model.build_fact_split_repeats: model_sql.FACT_SPLIT_AT_DUPLICATES,
    model.label_outage_days: model_sql.LABELLED_REPORTS,
    model.bridged_outages: model_sql.BRIDGED_OUTAGES,
    model.check_many_to_one: model_sql.UNITS_WITH_MULTIPLE_NAMES,
    model.plant_name_history: model_sql.NAME_VERSIONS,
    model.plant_key_remap: model_sql.PLANT_KEY_MAP,
    model.merge_star_history: model_sql.MERGED_HISTORY,
    model.late_row_event_changes: model_sql.EVENT_CHANGES,
    model.facility_identity_groups: model_sql.SITE_GROUPS,
    serving.outage_view: serving_sql.JOINED_VIEW,
    serving.query_outages: serving_sql.SECOND_CREEK_PAGE,
    serving.filter_facility_outages: serving_sql.FACILITY_EXTRACT,
    serving.search_plant_name: serving_sql.NAME_SEARCH,
    serving.export_json_records: serving_sql.EXPORTED_RECORDS,
    serving.export_all_pages: serving_sql.NUMBERED_PAGES,
    serving.answer_request_totals: serving_sql.REQUEST_TOTALS,
    serving.answer_request_pages: serving_sql.REQUEST_PAGES,
    reports.top_plants: reports_sql.TOP_PLANTS,
    reports.recent_months: reports_sql.RECENT_MONTHS,
    reports.hours_by_plant: reports_sql.PLANT_HOURS,
    reports.events_by_month: reports_sql.MONTHLY_EVENTS,
    reports.outage_hours_rollup: reports_sql.HOURS_ROLLUP,
    reports.daily_units_out: reports_sql.DAILY_COUNTS,
    reports.outage_start_spikes: reports_sql.START_SPIKES,
    reports.start_weekday_profile: reports_sql.START_PROFILE,
    reports.duration_survival: reports_sql.SURVIVAL_CURVES,
    reports.prorated_monthly_hours: reports_sql.MONTHLY_HOURS,
    reports.longest_outages_per_facility: reports_sql.LONGEST_EVENTS,
    reports.facility_outage_spans: reports_sql.OUTAGE_SPANS,
    reports.concurrent_site_outages: reports_sql.SIBLING_UNIT_OVERLAPS,
    reports.unit_availability: reports_sql.YEARLY_AVAILABILITY,
    reports.unit_reliability: reports_sql.RELIABILITY,
    reports.trailing_year_burden: reports_sql.TRAILING_OUTAGE_STATS,
    reports.star_integrity_audit: reports_sql.INTEGRITY_VIOLATIONS,
    streaming.stream_refresh_star: streaming_sql.TOP_FACILITIES,
    streaming.stream_outage_events: streaming_sql.ARRIVED_EVENTS,
    streaming.stream_unit_status: streaming_sql.STATUS_BOARD,
    streaming.stream_daily_units_out: streaming_sql.DAILY_COUNTS,
    streaming.stream_landed_pages: streaming_sql.VALID_RECORDS,
    streaming.stream_fetch_health: streaming_sql.HOURLY_HEALTH,
}

SQL_BY_STEP = {
    feed_steps.paged_source: feed_sql.ATTEMPTS,
    feed_steps.paged_source_retry: feed_sql.RETRIES_BY_RUN,
    feed_steps.record_cap: feed_sql.RECORDS_WITHIN_CAP,
    feed_steps.early_stop_page: feed_sql.RUNS_STOPPED_EARLY,
    ingest_steps.scan_raw: ingest_sql.RAW_ROWS,
    ingest_steps.require_columns: ingest_sql.RAW_REPORT_COLUMNS,
    ingest_steps.parse_period: ingest_sql.PERIOD_TEXT_COUNTS,
    ingest_steps.id_to_string: ingest_sql.RECORDS_BY_UNIT,
    ingest_steps.normalize_raw: ingest_sql.NORMALIZED_ROWS,
    ingest_steps.drop_invalid_rows: ingest_sql.VALID_ROWS,
    ingest_steps.scan_existing_state: ingest_sql.STORED_KEYS,
    ingest_steps.high_water_mark: ingest_sql.HIGH_WATER_MARK,
    ingest_steps.key_set: ingest_sql.MERGED_KEYS,
    ingest_steps.anti_join_new_rows: ingest_sql.NEW_ARRIVALS,
    ingest_steps.dedup_keep_last: ingest_sql.LATEST_STORED_ROWS,
    ingest_steps.write_raw: ingest_sql.VALID_ARRIVALS,
    model_steps.distinct_units: model_sql.REPORTED_UNITS,
    model_steps.project_rename: model_sql.RENAMED_UNITS,
    model_steps.plant_key: model_sql.PLANT_KEYS,
    model_steps.unit_name: model_sql.UNIT_NAMES,
    model_steps.dim_plant: model_sql.WAREHOUSE_UNITS,
    model_steps.distinct_dates: model_sql.REPORTED_DAYS,
    model_steps.date_key: model_sql.DATE_KEYS,
    model_steps.year_month: model_sql.YEARS_AND_MONTHS,
    model_steps.day_name: model_sql.DAY_NAMES,
    model_steps.is_weekend: model_sql.WEEKEND_FLAGS,
    model_steps.dim_date: model_sql.WAREHOUSE_DATES,
    model_steps.join_surrogate_key: model_sql.REPORTS_WITH_PLANT_KEYS,
    model_steps.join_natural_key: model_sql.EVENTS_WITH_UNIT_IDS,
    model_steps.previous_period: model_sql.PREVIOUS_PERIODS,
    model_steps.gap_days: model_sql.GAPS,
    model_steps.event_numbers: model_sql.EVENT_NUMBERS,
    model_steps.event_bounds: model_sql.EVENT_BOUNDS,
    model_steps.exclusive_end: model_sql.EVENT_ENDS,
    model_steps.duration_hours: model_sql.EVENT_DURATIONS,
    model_steps.outage_id: model_sql.EVENT_IDS,
    model_steps.outage_key: model_sql.EVENT_KEYS,
    model_steps.fact_outage: model_sql.WAREHOUSE_FACT,
    model_steps.write_star: serving_sql.PUBLISHED_SIZES,
    model_steps.refresh: model_sql.REFRESHED_STAR_SIZES,
    serving_steps.scan_star: serving_sql.STACKED_STAR,
    serving_steps.table_counts: serving_sql.PUBLISHED_SIZES,
    serving_steps.join_star_view: serving_sql.JOINED_VIEW,
    serving_steps.project_view: serving_sql.WAREHOUSE_VIEW,
    serving_steps.cached_view: serving_sql.JOINED_VIEW,
    serving_steps.filter_combined: serving_sql.CREEK_GENERATOR_1_EVENTS,
    serving_steps.filter_facility: serving_sql.EVENTS_FOR_FACILITY,
    serving_steps.filter_generator: serving_sql.EVENTS_FOR_GENERATOR,
    serving_steps.filter_plant_key: serving_sql.EVENTS_FOR_UNIT,
    serving_steps.filter_plant_name: serving_sql.EVENTS_MATCHING_CREEK,
    serving_steps.filter_start_date: serving_sql.EVENTS_FROM_JULY_2019,
    serving_steps.filter_end_date: serving_sql.EVENTS_BEFORE_JULY_2019,
    serving_steps.parse_date_bound: serving_sql.DATE_BOUNDS,
    serving_steps.filtered_total: serving_sql.CREEK_TOTAL,
    serving_steps.sort_events: serving_sql.ROW_POSITIONS,
    serving_steps.paginate: serving_sql.THIRD_PAGE,
    serving_steps.json_records: serving_sql.JSON_RECORDS,
}

CASES = [
    *[
        (query, fixture_name)
        for fixture_name in ("sample_dir", "messy_dir", "empty_dir")
        for query in SQL_BY_QUERY
    ],
    *[(step, "messy_dir") for step in SQL_BY_STEP],
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""

    def compare(query, data_dir):
        assert_matches_sql(
            query(spark, data_dir), (SQL_BY_QUERY | SQL_BY_STEP)[query], data_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (query, fixture_name): pool.submit(
                compare, query, request.getfixturevalue(fixture_name)
            )
            for query, fixture_name in (
                test.callspec.params["case"] for test in selected_tests
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0].__name__}-{case[1]}"
)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
