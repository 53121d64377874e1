"""Tests for column expressions, using pure-Python reference implementations and edge cases."""

import itertools
import json
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, array_size, col, lit, struct, transform

from idlewatt.functions import dates, feed_json, labels, text
from tests.support import make_df, page, record


def value():
    return col("value")


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, enumerate(values), f"place int, value {data_type}")
    return [result for _, result in sorted(df.select("place", expression).collect())]


def parse_date_or_none(date_str):
    try:
        return date.fromisoformat(date_str)
    except ValueError:
        return None


def reference_parse_day(period):
    stripped = period.strip(" ")
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ].*)?|\d{4}(-\d\d)?", stripped, re.ASCII | re.DOTALL
    ):
        return parse_date_or_none((stripped + "-01-01")[:10])
    return None


def make_date_candidates():
    """Return every combination of valid and invalid date string fragments."""
    fragments = (
        ["", " ", "\t", "+"],
        ["2024", "2023", "0000", "024", "02024", "２０２４"],
        ["", "-02", "-2", "-13", "02", "/02", "- 2"],
        ["", "-29", "-9", "-00", "-9T"],
        ["", " ", "\n", "T", "T23:30-05:00", " 1\n2", "Z", "-"],
    )
    return ["".join(combination) for combination in itertools.product(*fragments)]


def test_parse_period_matches_reference(spark):
    periods = make_date_candidates()
    expected = [reference_parse_day(period) for period in periods]
    assert evaluate(spark, dates.parse_period(value()), [*periods, None]) == [
        *expected,
        None,
    ]


def test_parse_iso_date_requires_exact_format(spark):
    candidates = make_date_candidates()
    expected = [
        parse_date_or_none(s) if re.fullmatch(r"\d{4}-\d\d-\d\d", s) else None
        for s in candidates
    ]
    assert evaluate(spark, dates.parse_iso_date(value()), candidates) == expected


def test_parse_period_accepts_extra_formats(spark):
    parsed = dates.parse_period(value(), ["yyyyMMdd", "MM/dd/yyyy"])
    periods = ["20250102", " 01/02/2025", "2025-01-02", "junk"]
    assert evaluate(spark, parsed, periods) == [date(2025, 1, 2)] * 3 + [None]


def test_calendar_attributes(spark):
    date_col = value()
    attributes = struct(
        dates.date_key(date_col), dates.day_name(date_col), dates.is_weekend(date_col)
    )
    days = [date(2025, 3, 28), date(2025, 3, 29), date(2025, 3, 30), date(2025, 3, 31)]
    assert evaluate(spark, attributes, days, "date") == [
        (20250328, "Friday", False),
        (20250329, "Saturday", True),
        (20250330, "Sunday", True),
        (20250331, "Monday", False),
    ]


def test_timestamps_are_unaffected_by_session_timezone_dst_gap(spark):
    gap_start = datetime(2018, 11, 4)
    assert evaluate(spark, dates.start_of_day(value()), [gap_start.date()], "date") == [
        gap_start
    ]
    times_in_gap = [gap_start.replace(minute=40)]
    assert evaluate(
        spark, dates.hour_start(value()), times_in_gap, "timestamp_ntz"
    ) == [gap_start]


def test_labels_preserve_empty_ids_and_propagate_nulls(spark):
    outage_id = labels.outage_id(
        lit("100"), value(), dates.date_literal(date(2025, 1, 5))
    )
    assert evaluate(
        spark, array(labels.unit_name(value()), outage_id), ["1", "", None]
    ) == [
        ["Unit 1", "100-1-20250105"],
        ["Unit ", "100--20250105"],
        [None, None],
    ]


@pytest.mark.parametrize(
    ("search", "regex", "expected"),
    [
        ("st.", False, [True, False, False, None]),
        ("st.", True, [True, True, False, None]),
        ("ОЗЕРО", False, [False, False, True, None]),
        ("^ОЗЕ.О", True, [False, False, True, None]),
    ],
)
def test_name_search(spark, search, regex, expected):
    names = ["St. Mary", "Stone", "Озеро East", None]
    assert (
        evaluate(spark, text.name_matches(value(), search, regex=regex), names)
        == expected
    )


def reference_record_count(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None
    for key in ("response", "data"):
        parsed = parsed.get(key) if isinstance(parsed, dict) else None
    return len(parsed) if isinstance(parsed, list) else 0


def make_malformed_bodies():
    # These response bodies are synthetic, and most are deliberately corrupted.
    complex_body = page(
        record(1, name='a "b" \\'),
        5,
        {"data": [{}], "x": None},
        [1],
        '{"period":"2025"}',
    )
    simple_body = page(record(1, mw=10.5), record(2, share=-1e-07))
    rng = random.Random(0)
    bodies = ["", " ", "null", "5", '"s"', "[]", "5,6", "NaN", "{'a':1}"]
    bodies += [
        "1.5",
        "{1.5:2}",
        "{1.5}",
        "[01.5]",
        "[1.]",
        "[-]",
        "[1.5.5]",
        "[1.5 2.5]",
        "[-0]",
    ]
    bodies += [
        f"[{simple_body}]",
        '{"response":[]}',
        '{"response":{"data":{}}}',
        '{"response":""}',
    ]
    for body in (complex_body, simple_body):
        bodies += [body[:length] for length in range(len(body) + 1)]
        suffixes = (" \n", "}", "]", "]}", ",", ",1", "{}", '],"a":[1', "x")
        bodies += [body + suffix for suffix in suffixes]
        for _ in range(600):
            pos = rng.randrange(len(body))
            bodies.append(
                body[:pos]
                + rng.choice('{}[]",:\\\t0 ')
                + body[pos + rng.randrange(2) :]
            )
    return bodies


@pytest.mark.parametrize("read", [feed_json.page_records, feed_json.tagged_records])
def test_records_are_parsed_only_from_valid_json(spark, read):
    bodies = make_malformed_bodies()
    counts = evaluate(spark, array_size(read(value())), bodies)
    for body, count in zip(bodies, counts, strict=True):
        assert count == reference_record_count(body), body


def test_record_fields_preserve_source_text(spark):
    expected_by_element = {
        '{"facility": "caf\\u00e9\\n"}': "café\n",
        '{"facility": 412}': "412",
        '{"facility" : 1.10}': "1.10",
        '{"facility": 12345678.5e0}': "12345678.5e0",
        '{"facility": -0}': "-0",
        '{"facilit\\u0079": 1.10}': "1.10",
        '{"facility": {"facility": 1.50, "a": [1e3, -0.0]}}': '{"facility":1.50,"a":[1e3,-0.0]}',
        '{"note": "\\" 1.5, \\\\", "facility": "x: 1.10, y"}': "x: 1.10, y",
        '{"facility": true}': "true",
        '{"facility": [1, "a"]}': '[1,"a"]',
        '{"facility": "first", "facility": "last"}': "last",
        '{"facility": "first", "facility": null}': None,
        '{"Facility": "1", "origin": {"facility": "2"}}': None,
        '"{\\"facility\\": \\"inside a string\\"}"': None,
        '[{"facility": "1"}]': None,
        "null": None,
    }
    records = feed_json.page_records(value())
    facilities = transform(records, lambda x: feed_json.get_record_field(x, "facility"))
    bodies = [
        '{"response":{"data":[' + payload + "]}}"
        for payload in [",".join(expected_by_element), *expected_by_element]
    ]
    combined_result, *individual_results = evaluate(spark, facilities, bodies)
    assert combined_result == list(expected_by_element.values())
    assert individual_results == [
        [expected] for expected in expected_by_element.values()
    ]
