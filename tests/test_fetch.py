"""Tests for page fetching. No test opens a connection; the API key and all responses are fake."""

import io
import json
import re
from http.client import IncompleteRead
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest

from idlewatt import schemas
from idlewatt.errors import ConfigurationError
from idlewatt.plans.feed.fetch import FIRST_WAVE_SIZE, fetch_feed
from idlewatt.plans.feed.landing import LandingZone
from idlewatt.plans.feed.loads import full_load, plan_incremental_load
from idlewatt.sources import http
from idlewatt.sources.feed import FeedSettings, PagedFeed, live_feed
from idlewatt.sources.raw_table import StoredKeys
from tests.support import (
    day,
    make_df,
    page,
    find_plan_nodes,
    record,
    recorded_plans,
    collect_sorted_rows,
)

API_KEY = "made-up-key"
PAGE_REQUEST = {
    "run_id": 1,
    "page_offset": 10,
    "max_limit": 25,
    "max_retries": 4,
    "retry_delay": 5,
}
GOOD, DOWN = (200, page(record(1))), (None, None)


def test_settings_apply_defaults_and_validate_bounds(spark):
    runs = make_df(spark, [(1, None), (2, 7)], "run_id long, max_limit int")
    assert collect_sorted_rows(FeedSettings().fill_in(runs)) == [
        (1, 5000, 0, 3, 5, True),
        (2, 7, 0, 3, 5, True),
    ]
    with pytest.raises(ConfigurationError, match="max_retries"):
        FeedSettings(max_retries=0)


def test_live_feed_requires_api_key(monkeypatch):
    monkeypatch.delenv("EIA_API_KEY", raising=False)
    with pytest.raises(ConfigurationError, match="EIA_API_KEY"):
        live_feed()
    monkeypatch.setenv("EIA_API_KEY", API_KEY)
    assert live_feed().settings == FeedSettings()


def test_transport_sends_request_params_and_redacts_api_key(monkeypatch):
    def echo_urlopen(url, timeout):
        params = dict(parse_qsl(urlsplit(url).query))
        assert (params["api_key"], timeout) == (API_KEY, 30)
        response = io.BytesIO(json.dumps(params).encode())
        response.status = 200
        return response

    monkeypatch.setattr(http, "urlopen", echo_urlopen)
    transport = http.HttpTransport(API_KEY)
    status, body = transport({**PAGE_REQUEST, "parameters": [("start", "2025")]}, 1)
    assert status == 200
    assert json.loads(body) == dict(
        start="2025", api_key="withheld", offset="10", length="25"
    )
    assert API_KEY not in repr(transport)


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (HTTPError("", 503, "busy", None, None), 503),
        (URLError("no route"), None),
        (TimeoutError(), None),
        (IncompleteRead(b"{"), None),
    ],
)
def test_transport_converts_errors_to_responses(monkeypatch, error, status):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr(http, "urlopen", failing_urlopen)
    assert http.HttpTransport(API_KEY)(PAGE_REQUEST, 1) == (status, None)


@pytest.mark.parametrize(
    ("answers", "attempts", "waits"),
    [
        ([GOOD], 1, []),
        ([(401, None), GOOD], 1, []),
        ([(403, None), GOOD], 1, []),
        ([(500, None)] * 5, 4, []),
        ([DOWN] * 5, 4, [5, 10, 20]),
        ([(429, None), (200, "<html>"), DOWN, GOOD], 4, [10, 20]),
    ],
)
def test_retries_and_backoff(answers, attempts, waits):
    sleep_calls = []
    requester = http.PageRequester(
        lambda _, attempt: answers[attempt - 1], sleep_calls.append
    )
    attempt_log, _ = requester.request(PAGE_REQUEST)
    assert [(attempt["status"], attempt["body"]) for attempt in attempt_log] == answers[
        :attempts
    ]
    assert sleep_calls == waits


def test_zero_max_retries_raises_instead_of_leaving_page_unfetched():
    with pytest.raises(ValueError, match="no attempt"):
        http.PageRequester(lambda *_: GOOD).request({**PAGE_REQUEST, "max_retries": 0})


def make_fake_feed(records, log_path, break_at=None, statuses=None, **settings):
    """Build a feed that serves two records per page and logs each requested offset to a file."""

    def fake_transport(request, attempt):
        offset = request["page_offset"]
        if offset == break_at:
            raise RuntimeError("the executor is gone")
        with open(log_path, "a") as log_file:
            log_file.write(f"{offset}\n")
        body = json.dumps({"response": {"data": records[offset : offset + 2]}})
        return (statuses or {}).get(offset, 200), body

    return PagedFeed(
        fake_transport, FeedSettings(max_limit=2, **settings), parallel_requests=2
    )


def read_requested_offsets(log_path):
    return sorted(map(int, log_path.read_text().split()))


def make_stored_keys(spark, day_numbers):
    return StoredKeys.of(
        make_df(
            spark, [(day(n), "A", "x", "1") for n in day_numbers], schemas.REPORT_SCHEMA
        )
    )


RECORDS_NEWEST_FIRST = [record(number) for number in range(45, 0, -1)]


def test_interrupted_fetch_resumes_and_lands_each_page_once(spark, tmp_path):
    runs = spark.range(1, 2).toDF("run_id")
    landing_dir = str(tmp_path / "landing")
    with pytest.raises(Exception, match="the executor is gone"):
        fetch_feed(
            make_fake_feed(RECORDS_NEWEST_FIRST, tmp_path / "first", break_at=30),
            runs,
            landing_dir,
        )
    assert LandingZone(spark, landing_dir).answers().count() == FIRST_WAVE_SIZE

    landed = fetch_feed(
        make_fake_feed(RECORDS_NEWEST_FIRST, tmp_path / "second"), runs, landing_dir
    )
    assert collect_sorted_rows(full_load(landed).runs, "reason", "collected") == [
        ("short", 45)
    ]
    resumed_offsets = read_requested_offsets(tmp_path / "second")
    assert resumed_offsets[:15] == list(range(2 * FIRST_WAVE_SIZE, 46, 2))
    assert (
        len(resumed_offsets) <= 16
    ), "each task asks for at most one page past the end"

    fetch_ids, offsets = zip(
        *collect_sorted_rows(landed.answers, "fetch_id", "page_offset"), strict=True
    )
    assert len(set(fetch_ids)) == len(set(offsets)) == len(fetch_ids)
    fetch_feed(
        make_fake_feed(RECORDS_NEWEST_FIRST, tmp_path / "third"), runs, landing_dir
    )
    assert not (tmp_path / "third").exists()


def test_capped_fetch_requests_only_required_pages(spark, tmp_path):
    feed = make_fake_feed(RECORDS_NEWEST_FIRST, tmp_path / "log", max_records=21)
    fetch_feed(feed, feed.settings.single_run(spark, 1), str(tmp_path / "landing"))
    assert read_requested_offsets(tmp_path / "log") == list(range(0, 22, 2))


def test_early_stop_ends_fetch(spark, tmp_path):
    stored_keys = make_stored_keys(spark, range(1, 43))
    feed = make_fake_feed(RECORDS_NEWEST_FIRST, tmp_path / "log")
    runs = feed.settings.single_run(spark, 1)
    landing_dir = str(tmp_path / "landing")
    fetch_feed(
        feed,
        runs,
        landing_dir,
        lambda landed: plan_incremental_load(landed, stored_keys),
    )
    assert len(read_requested_offsets(tmp_path / "log")) == FIRST_WAVE_SIZE


@pytest.mark.parametrize(
    ("status", "ending"), [(503, ("failed", 4)), (401, ("denied", 0))]
)
def test_resume_requests_only_missing_pages(spark, tmp_path, status, ending):
    runs = spark.range(1, 2).toDF("run_id")
    landing_dir = str(tmp_path / "landing")
    failing_feed = make_fake_feed(
        RECORDS_NEWEST_FIRST[:9], tmp_path / "first", statuses={4: status}
    )
    load = full_load(fetch_feed(failing_feed, runs, landing_dir))
    assert collect_sorted_rows(load.runs, "reason", "collected") == [ending]

    healthy_feed = make_fake_feed(
        RECORDS_NEWEST_FIRST[:9], tmp_path / "second", max_records=1
    )
    load = full_load(fetch_feed(healthy_feed, runs, landing_dir))
    assert collect_sorted_rows(load.runs, "reason", "collected") == [("short", 9)]
    assert collect_sorted_rows(load.records, "period") == [
        (day(number),) for number in range(37, 46)
    ]
    assert set(read_requested_offsets(tmp_path / "first")) & set(
        read_requested_offsets(tmp_path / "second")
    ) == {4}


def test_deduplicates_across_waves_without_rescanning_bodies(spark, tmp_path):
    # The second wave holds only duplicates of the first, which must not count towards the cap.
    first_wave = RECORDS_NEWEST_FIRST[: 2 * FIRST_WAVE_SIZE]
    records = first_wave * 5 + RECORDS_NEWEST_FIRST
    feed = make_fake_feed(records, tmp_path / "log", max_records=20, early_stop=False)
    runs = feed.settings.single_run(spark, 1)
    landing_dir = str(tmp_path / "landing")
    stored_keys = make_stored_keys(spark, [])
    with recorded_plans(spark) as plans:
        landed = fetch_feed(
            feed,
            runs,
            landing_dir,
            lambda wave: plan_incremental_load(wave, stored_keys),
        )
    assert collect_sorted_rows(
        plan_incremental_load(landed, stored_keys).runs, "reason", "collected"
    ) == [("cap", 20)]

    body_scans = [
        scan for scan in find_plan_nodes(plans, "Scan parquet") if "body#" in scan
    ]
    scanned_waves = re.findall(r"answers-\w+", " ".join(body_scans))
    assert len(scanned_waves) == len(set(scanned_waves)) == 3
