"""DuckDB reference queries for each stream's expected output once all input is processed."""

from idlewatt.plans.feed.duckdb_sql import RESPONSES_CTE
from idlewatt.plans.model.duckdb_sql import build_events_sql
from idlewatt.sources.duckdb_sql import ARRIVAL_CTES, IS_VALID, STORED_CTES

TOP_FACILITIES = f"""
WITH {STORED_CTES}, {ARRIVAL_CTES},
everything AS (FROM reports UNION ALL BY NAME FROM arrivals)
SELECT row_number() OVER (ORDER BY sum(duration_hours) DESC, facility)::INT AS place,
       facility AS facility_id, sum(duration_hours) AS total_hours, count(*) AS outage_events
FROM ({build_events_sql("everything")}) GROUP BY facility QUALIFY place <= 10
"""

ARRIVED_EVENTS = f"""
WITH {ARRIVAL_CTES}
SELECT facility, generator, outage_start, outage_end, duration_hours, outage_id
FROM ({build_events_sql("arrivals")})
"""

STATUS_BOARD = f"""
WITH {ARRIVAL_CTES}
SELECT facility, generator, first_day AS out_since, last_day,
       (duration_hours / 24)::INT AS days_out, last_day = max(last_day) OVER () AS still_out
FROM ({build_events_sql("arrivals")}) QUALIFY last_day = max(last_day) OVER (PARTITION BY plant_key)
"""

DAILY_COUNTS = f"""
WITH {ARRIVAL_CTES}
SELECT period, count(DISTINCT (facility, generator)) AS units_out,
       count(DISTINCT facility) AS facilities_out
FROM arrivals GROUP BY period
"""

VALID_RECORDS = f"""
WITH {RESPONSES_CTE}
SELECT fetch_id, pos, fetched_at, period, facility, facility_name, generator
FROM records WHERE {IS_VALID}
"""

HOURLY_HEALTH = f"""
WITH {RESPONSES_CTE}
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (answers.good) AS good,
       count(*) FILTER (status = 200 AND NOT answers.good) AS unreadable,
       count(*) FILTER (status IN (401, 403)) AS denied,
       count(*) FILTER (status IS NULL) AS network_errors,
       count(*) FILTER (status NOT IN (200, 401, 403)) AS http_errors
FROM answers GROUP BY ALL
"""
