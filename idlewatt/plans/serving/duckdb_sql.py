"""DuckDB SQL reference implementations of the serving queries."""

SERVING_ORDER_BY = "ORDER BY outage_start DESC, plant_key, outage_key"

JOINED_VIEW = """
SELECT outage_key, outage_id, plant_key, facility_id, plant_name, generator, unit_name, date_key,
       calendar_date, outage_start, outage_end, duration_hours
FROM star_outages LEFT JOIN star_plants USING (plant_key) LEFT JOIN star_dates USING (date_key)
"""

CREEK_GENERATOR_1_EVENTS = f"""
SELECT * FROM ({JOINED_VIEW})
WHERE plant_name ILIKE '%creek%' AND generator = '1' AND year(outage_start) BETWEEN 2016 AND 2020
"""

SECOND_CREEK_PAGE = f"""
SELECT 2 AS page, 10 AS page_limit, count(*) OVER () AS total,
       row_number() OVER ({SERVING_ORDER_BY}) AS place, *
FROM ({CREEK_GENERATOR_1_EVENTS}) QUALIFY place BETWEEN 11 AND 20
"""

FACILITY_EXTRACT = f"""
SELECT * FROM ({JOINED_VIEW}) WHERE facility_id = '7305' AND year(outage_start) IN (2018, 2019)
"""

NAME_SEARCH = f"""
SELECT match_mode, outage_key, facility_id, plant_name, outage_start, duration_hours
FROM (SELECT *, unnest(['literal', 'regex']) AS match_mode FROM ({JOINED_VIEW}))
WHERE CASE match_mode WHEN 'literal' THEN plant_name ILIKE '%st.%'
                      ELSE regexp_matches(plant_name, 'st.', 'i') END
"""

EXPORTED_RECORDS = f"""
SELECT outage_key, facility_id, plant_name, calendar_date::VARCHAR AS calendar_date,
       strftime(outage_start, '%Y-%m-%dT%H:%M:%S') AS outage_start,
       strftime(outage_end, '%Y-%m-%dT%H:%M:%S') AS outage_end, duration_hours, 12 AS field_count
FROM ({JOINED_VIEW})
"""

NUMBERED_PAGES = f"""
SELECT (place + 999) // 1000 AS page, *
FROM (SELECT row_number() OVER ({SERVING_ORDER_BY}) AS place, * FROM ({JOINED_VIEW}))
"""

# CTEs for the validated requests and their matches, found by checking every request-unit pair.
_MATCHES_CTES = r"""
given AS (
    SELECT request_id, coalesce(page, 1)::BIGINT AS page, coalesce(page_limit, 100) AS page_limit,
           plant_key, nullif(COLUMNS('_date|facility_id|generator|plant_name'), '')
    FROM data_requests
),
calls AS (
    SELECT *, try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS first_day,
           try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS last_day,
           CASE WHEN page < 1 OR plant_key < 1 OR page_limit NOT BETWEEN 1 AND 1000
                THEN 'out_of_range'
                WHEN start_date IS NOT NULL AND first_day IS NULL
                  OR end_date IS NOT NULL AND last_day IS NULL THEN 'bad_date'
                ELSE 'ok' END AS verdict
    FROM given
),
units AS (
    SELECT * FROM (SELECT DISTINCT plant_key FROM star_outages)
    LEFT JOIN star_plants USING (plant_key)
),
selected AS MATERIALIZED (
    SELECT request_id, page, page_limit, first_day, last_day, u.plant_key
    FROM calls c JOIN units u
      ON (c.plant_key IS NULL OR c.plant_key = u.plant_key)
     AND (c.facility_id IS NULL OR c.facility_id = u.facility_id)
     AND (c.generator IS NULL OR c.generator = u.generator)
     AND (c.plant_name IS NULL OR contains(lower(u.plant_name), lower(c.plant_name)))
    WHERE verdict = 'ok'
),
matches AS (
    SELECT * FROM selected JOIN star_outages USING (plant_key)
    WHERE coalesce(outage_start::DATE >= first_day, true)
      AND coalesce(outage_start::DATE <= last_day, true)
)
"""

REQUEST_TOTALS = f"""
WITH {_MATCHES_CTES}
SELECT request_id, verdict, CASE WHEN verdict = 'ok' THEN count(outage_key) END AS total
FROM calls LEFT JOIN matches USING (request_id) GROUP BY request_id, verdict
"""

REQUEST_PAGES = f"""
WITH {_MATCHES_CTES}
SELECT request_id, row_number() OVER (PARTITION BY request_id {SERVING_ORDER_BY}) AS place,
       outage_key, outage_id, outage_start, duration_hours
FROM matches QUALIFY place > (page - 1) * page_limit AND place <= page * page_limit
"""

STACKED_STAR = """
SELECT 'dim_plant' AS table_name, * FROM star_plants
UNION ALL BY NAME SELECT 'dim_date' AS table_name, * FROM star_dates
UNION ALL BY NAME SELECT 'fact_outage' AS table_name, * FROM star_outages
"""

PUBLISHED_SIZES = """
SELECT 'dim_plant' AS table_name, count(*) AS row_count, min(plant_key) AS min_key,
       max(plant_key) AS max_key
FROM star_plants
UNION ALL SELECT 'dim_date', count(*), min(date_key), max(date_key) FROM star_dates
UNION ALL SELECT 'fact_outage', count(*), min(outage_key), max(outage_key) FROM star_outages
"""

WAREHOUSE_VIEW = f"""
SELECT * FROM ({JOINED_VIEW}) served(
    OutageKey, EIA_OutageID, PlantKey, EIA_FacilityID, PlantName, Generator, UnitName, DateKey,
    "Date", OutageStartTimestamp, OutageEndTimestamp, OutageDurationHours
)
"""

EVENTS_FOR_FACILITY = f"{JOINED_VIEW} WHERE facility_id = '7305'"

EVENTS_FOR_GENERATOR = f"{JOINED_VIEW} WHERE generator = '2'"

EVENTS_FOR_UNIT = f"{JOINED_VIEW} WHERE plant_key = 4"

EVENTS_MATCHING_CREEK = f"{JOINED_VIEW} WHERE plant_name ILIKE '%creek%'"

EVENTS_FROM_JULY_2019 = f"{JOINED_VIEW} WHERE outage_start >= '2019-07-01'"

EVENTS_BEFORE_JULY_2019 = f"{JOINED_VIEW} WHERE outage_start < '2019-07-01'"

DATE_BOUNDS = f"WITH {_MATCHES_CTES} SELECT request_id, first_day, last_day FROM calls"

CREEK_TOTAL = f"SELECT count(*) AS total FROM ({CREEK_GENERATOR_1_EVENTS})"

ROW_POSITIONS = (
    f"SELECT outage_key, plant_key, outage_start, place FROM ({NUMBERED_PAGES})"
)

THIRD_PAGE = (
    f"SELECT * EXCLUDE (page) FROM ({NUMBERED_PAGES}) WHERE place BETWEEN 201 AND 300"
)

JSON_RECORDS = f"""
SELECT outage_key, to_json(served)::VARCHAR AS record
FROM (SELECT * REPLACE (strftime(outage_start, '%Y-%m-%dT%H:%M:%S') AS outage_start,
                        strftime(outage_end, '%Y-%m-%dT%H:%M:%S') AS outage_end)
      FROM ({JOINED_VIEW})) served
"""
