"""Generate a small dataset that is far dirtier and denser than real data, so edge cases overlap.

All names, IDs and malformed response bodies are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import (
    NOON,
    date_row,
    to_midnight,
    make_outage_rows,
    page,
    make_run_row,
)

FACILITIES = [
    "7305",
    "7305",
    "7305",
    "1203",
    "87",
    " 412",
    "1.0",
    "",
    "None",
    "é",
    "😀",
    "～",
]
GENERATORS = ["1", "1", "2", "10", "1.0", "", "g-1"]
NAMES = [
    None,
    "",
    " ",
    "Elm Creek",
    "ELM CREEK ",
    "St. Ives",
    "Stone Station",
    'Озеро "2" \\',
]
BAD_PERIODS = [
    None,
    "",
    "n/a",
    "20240105",
    "01/05/2024",
    "2023-02-29",
    "2024-1-5",
    "2024-13",
]
FIRST_DAY = date(2023, 12, 20)


def _random_period(rng: random.Random, num_days: int) -> str | None:
    period = FIRST_DAY + timedelta(days=rng.randrange(num_days))
    format_variants = [
        f"{period}T23:30-05:00",
        f" {period} ",
        f"{period} 7am",
        f"{period:%Y-%m}",
        f"{period:%Y}",
    ]
    dirty_period = rng.choice([*format_variants, *BAD_PERIODS])
    return dirty_period if rng.random() < 0.12 else str(period)


def _random_unit(rng: random.Random) -> tuple[str | None, str | None, str | None]:
    """Return a random ``(facility, name, generator)``. Only some facilities share a name."""
    index = rng.randrange(len(FACILITIES))
    is_blank = rng.random() < 0.3
    name = (
        rng.choice(NAMES[:3]) if is_blank else f"Site {(index + rng.randrange(2)) // 3}"
    )
    facility = None if rng.random() < 0.03 else FACILITIES[index]
    return facility, name, None if rng.random() < 0.03 else rng.choice(GENERATORS)


def _generate_raw_rows(rng: random.Random) -> list[tuple]:
    return [
        (3 * index, _random_period(rng, 75), *_random_unit(rng))
        for index in range(4000)
    ]


def _generate_arrivals(rng: random.Random) -> list[tuple]:
    rows = []
    for record_id in range(900):
        batch_id = rng.randrange(6)
        period = to_midnight(FIRST_DAY) + timedelta(
            days=rng.randrange(90), hours=rng.choice([0, 23])
        )
        arrived_at = datetime(2024, 3, 1 + batch_id, rng.randrange(24))
        extra_values = rng.choice([(None, None), (912.5, "valve\nrepair")])
        nullable_period = period if rng.random() > 0.03 else None
        rows.append(
            (
                record_id,
                batch_id,
                arrived_at,
                nullable_period,
                *_random_unit(rng),
                *extra_values,
            )
        )
    return rows + [row for row in rows if row[1] == 2]


def _generate_response_body(
    rng: random.Random,
    num_records: int,
    existing_rows: list[tuple],
    previous_records: list[dict],
) -> str:
    use_existing_rows = rng.random() < 0.2
    records = []
    for _ in range(num_records):
        if use_existing_rows:
            values = rng.choice(existing_rows)[1:]
        elif previous_records and rng.random() < 0.25:
            records.append(
                {**rng.choice(previous_records), "facilityName": rng.choice(NAMES)}
            )
            continue
        else:
            values = (_random_period(rng, 90), *_random_unit(rng))
        record = dict(
            zip(
                ["period", "facility", "facilityName", "generator"], values, strict=True
            )
        )
        record.update(
            rng.choice(
                [{}, {}, {"generator": 2}, {"Period": [1], "ok": True, "mw": 1.5}]
            )
        )
        previous_records.append(record)
        records.append(
            rng.choice([7, None, "text", [record]]) if rng.random() < 0.03 else record
        )
    return page(*records)


def _generate_feed(
    rng: random.Random, existing_rows: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    runs, responses = [], []
    for run_id in range(1, 121):
        page_size = rng.choice([1, 2, 3, 5])
        max_records = rng.choice([0, 0, 1, 2, 4, 6, 9, 10000])
        runs.append(
            make_run_row(
                run_id, page_size, max_records, rng.randint(1, 4), 5, rng.random() < 0.7
            )
        )
        previous_records = []
        for offset in [
            *range(0, page_size * rng.randrange(9), page_size),
            rng.choice([-page_size, 7, 90]),
        ]:
            for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 3, 3, 3, 4, 5, 5, 5, 5, 5])):
                num_records = rng.choice(
                    [0, page_size - 1, page_size + 2, page_size + 1, *[page_size] * 18]
                )
                body = _generate_response_body(
                    rng, num_records, existing_rows, previous_records
                )
                no_data_body = json.dumps(
                    rng.choice([{}, [], {"response": {"data": None}}])
                )
                malformed_responses = [(200, body[:-2]), (200, None), (200, "<html>")]
                common_failures = [(None, None), (500, body), *malformed_responses]
                rare_responses = [(401, None), (403, body), (200, no_data_body)]
                status, response_body = rng.choice(
                    [
                        *common_failures,
                        *common_failures,
                        *rare_responses,
                        *[(200, body)] * 30,
                    ]
                )
                responses.append(
                    (rng.choice([run_id] * 60 + [999]), offset, status, response_body)
                )
    rng.shuffle(responses)
    return runs, [
        (2 * index, run_id, offset, NOON + timedelta(minutes=index), status, body)
        for index, (run_id, offset, status, body) in enumerate(responses)
    ]


def _star(rng: random.Random) -> tuple[list[tuple], list[tuple], list[tuple]]:
    units = sorted(
        {(rng.choice(FACILITIES), rng.choice(GENERATORS)) for _ in range(40)}
    )
    plants = [
        (2 * key, facility, rng.choice(NAMES), f"Unit {generator}", generator)
        for key, (facility, generator) in enumerate(units, 1)
    ]
    days = [date(2016, 1, 1) + timedelta(days=offset) for offset in range(2190)]
    dates = [date_row(day) for day in days if day.year != 2017 and rng.random() > 0.05]
    peak_days = days[700:760] + days[1020:1050] + days[1500:1530]
    plant_keys = [plant[0] for plant in plants[1:]] + [1, 3]
    events = [
        (
            rng.choice(plant_keys),
            rng.choice(rng.choice([days, peak_days])),
            (
                rng.choice([1, 1, 1, 2, 2, 3, 5, 13, 14, 31])
                if rng.random() > 0.01
                else 400
            ),
        )
        for _ in range(1200)
    ]
    return plants, dates, make_outage_rows(events + events[:40])


def _generate_requests(rng: random.Random) -> list[tuple]:
    def choose_or_none(probability: float, *values):
        return rng.choice(values) if rng.random() < probability else None

    dates = [
        "2017-12-15",
        "2018-10-20",
        "2020-02-29",
        "2016-01-01",
        "9999-12-31",
        "1900-01-01",
    ]
    invalid_dates = ["", "2019-02-29", "2019-1-5", " 2019-01-05", "2019-01-5T"]
    search_terms = [
        "",
        " ",
        "e",
        "st.",
        "ST",
        "CREEK",
        "ОЗЕРО",
        "%",
        "one station",
        "elm x",
    ]
    return [
        (
            request_id,
            choose_or_none(0.5, 1, 1, 2, 2, 3, 40, 0, 2**31 - 1),
            choose_or_none(0.8, 1, 3, 3, 10, 10, 25, 130, 1000, 0, 1001),
            choose_or_none(0.4, *dates, *dates, *invalid_dates),
            choose_or_none(0.4, *dates, *dates, *invalid_dates),
            choose_or_none(0.4, *FACILITIES, "412"),
            choose_or_none(0.3, *GENERATORS),
            choose_or_none(0.25, 0, 1, 2, 3, 4, 6, 8, 20, 999),
            choose_or_none(0.4, *search_terms),
        )
        for request_id in range(700)
    ]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    raw_rows = _generate_raw_rows(rng)
    runs, responses = _generate_feed(rng, raw_rows)
    plants, dates, outages = _star(rng)
    return {
        "raw_outages": raw_rows,
        "outage_arrivals": _generate_arrivals(rng),
        "ingest_runs": runs,
        "feed_pages": responses,
        "star_plants": plants,
        "star_dates": dates,
        "star_outages": outages,
        "data_requests": _generate_requests(rng),
    }
