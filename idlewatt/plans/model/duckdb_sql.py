"""DuckDB SQL reference implementations of the model queries."""

from idlewatt.plans.feed.duckdb_sql import COLLECTED_CTE
from idlewatt.plans.ingest.duckdb_sql import ADDED_RECORDS_CTES
from idlewatt.sources.duckdb_sql import ARRIVAL_CTES, IS_VALID, STORED_CTES


def build_events_sql(reports_table: str) -> str:
    """Return SQL that groups valid reports into events with surrogate keys.

    Uses gaps and islands: date minus row number is constant within a run of consecutive days.
    """
    return f"""
    SELECT row_number() OVER (ORDER BY facility, generator, min(period)) AS outage_key,
           dense_rank() OVER (ORDER BY facility, generator) AS plant_key,
           facility, generator, min(period) AS first_day, max(period) AS last_day,
           strftime(first_day, '%Y%m%d')::BIGINT AS date_key,
           first_day::TIMESTAMP AS outage_start, (last_day + 1)::TIMESTAMP AS outage_end,
           24 * count(*)::DOUBLE AS duration_hours,
           facility || '-' || generator || '-' || date_key AS outage_id
    FROM (SELECT *, period - row_number() OVER (PARTITION BY facility, generator
                                                ORDER BY period)::INT AS run
          FROM (SELECT DISTINCT period, facility, generator FROM {reports_table}))
    GROUP BY facility, generator, run
    """


def build_plants_sql(reports_table: str) -> str:
    """Return SQL that builds the unit dimension from valid reports."""
    return f"""
    SELECT row_number() OVER (ORDER BY facility, generator) AS plant_key, facility AS facility_id,
           first(facility_name ORDER BY period DESC, facility_name)
               FILTER (facility_name IS NOT NULL) AS plant_name,
           'Unit ' || generator AS unit_name, generator
    FROM {reports_table} GROUP BY facility, generator
    """


def build_star_sizes_sql(reports_table: str) -> str:
    """Return SQL for the row count and key range of each star schema table, given valid reports."""
    return f"""
    SELECT 'dim_plant' AS table_name, count(*) AS row_count, min(plant_key) AS min_key,
           max(plant_key) AS max_key
    FROM ({build_plants_sql(reports_table)})
    UNION ALL SELECT 'dim_date', count(*), min(date_key), max(date_key)
    FROM (SELECT DISTINCT strftime(period, '%Y%m%d')::BIGINT AS date_key FROM {reports_table})
    UNION ALL SELECT 'fact_outage', count(*), min(outage_key), max(outage_key)
    FROM ({build_events_sql(reports_table)})
    """


_FACT_COLUMNS = "outage_key, plant_key, date_key, outage_start, outage_end, duration_hours, outage_id"

UNIT_DIMENSION = f"WITH {STORED_CTES} {build_plants_sql('reports')}"

DATE_DIMENSION = f"""
WITH {STORED_CTES}
SELECT DISTINCT strftime(period, '%Y%m%d')::BIGINT AS date_key, period AS calendar_date,
       year(period) AS year, month(period) AS month, dayname(period) AS day_of_week,
       isodow(period) >= 6 AS is_weekend
FROM reports
"""

OUTAGE_FACT = (
    f"WITH {STORED_CTES} SELECT {_FACT_COLUMNS} FROM ({build_events_sql('reports')})"
)

STAR_SIZES = f"WITH {STORED_CTES} {build_star_sizes_sql('reports')}"

SERVED_SIZES_BY_STAGE = f"""
WITH published AS (
    SELECT 'dim_plant' AS table_name, count(*) AS row_count FROM star_plants
    UNION ALL SELECT 'dim_date', count(*) FROM star_dates
    UNION ALL SELECT 'fact_outage', count(*) FROM star_outages
)
SELECT unnest(['initial', 'stopped']) AS stage, * FROM published
UNION ALL SELECT 'restarted', table_name, row_count FROM ({STAR_SIZES})
"""

FULLY_REFRESHED_VIEW = f"""
WITH {COLLECTED_CTE}, loaded AS (FROM collected WHERE {IS_VALID})
SELECT outage_key, outage_id, plant_key, facility_id, plant_name, p.generator, unit_name, date_key,
       first_day AS calendar_date, outage_start, outage_end, duration_hours
FROM ({build_events_sql("loaded")}) JOIN ({build_plants_sql("loaded")}) p USING (plant_key)
"""

INCREMENTALLY_REFRESHED_EVENTS = f"""
WITH {ADDED_RECORDS_CTES}, loaded AS (FROM reports UNION ALL BY NAME FROM added)
SELECT outage_key, plant_key, facility AS facility_id, generator, date_key, outage_start,
       outage_end, duration_hours, outage_id
FROM ({build_events_sql("loaded")})
"""

FACT_SPLIT_AT_DUPLICATES = f"""
WITH {STORED_CTES},
flagged AS (
    SELECT *, period - lag(period) OVER (PARTITION BY facility, generator ORDER BY period, row_id)
              IS DISTINCT FROM 1 AS opens
    FROM reports
),
numbered AS (
    SELECT *, count(*) FILTER (opens)
              OVER (PARTITION BY facility, generator ORDER BY period, row_id) AS event
    FROM flagged
)
SELECT row_number() OVER (ORDER BY facility, generator, event) AS outage_key,
       dense_rank() OVER (ORDER BY facility, generator) AS plant_key,
       strftime(min(period), '%Y%m%d')::BIGINT AS date_key, min(period)::TIMESTAMP AS outage_start,
       (max(period) + 1)::TIMESTAMP AS outage_end, 24 * count(*)::DOUBLE AS duration_hours,
       facility || '-' || generator || '-' || date_key AS outage_id
FROM numbered GROUP BY facility, generator, event
"""

LABELLED_REPORTS = f"""
WITH {STORED_CTES},
events AS (
    SELECT *, row_number() OVER (PARTITION BY plant_key ORDER BY first_day) AS event_number
    FROM ({build_events_sql("reports")})
),
days AS (
    SELECT *, lag(period) OVER (PARTITION BY facility, generator ORDER BY period) AS previous_period
    FROM stored_keys
)
SELECT row_id, facility, generator, period, previous_period,
       (period - previous_period)::INT AS gap_days, event_number,
       (period - first_day + 1)::INT AS day_of_event
FROM reports JOIN days USING (period, facility, generator) JOIN events USING (facility, generator)
WHERE period BETWEEN first_day AND last_day
"""

BRIDGED_OUTAGES = f"""
WITH {STORED_CTES},
steps AS (
    SELECT *, period - lag(period) OVER (PARTITION BY facility, generator ORDER BY period) AS step
    FROM stored_keys
),
numbered AS (
    SELECT *, count(*) FILTER (step > 3)
              OVER (PARTITION BY facility, generator ORDER BY period) AS outage
    FROM steps
)
SELECT facility, generator, min(period) AS first_day, max(period) AS last_day,
       count(*)::INT AS reported_days, count(*) FILTER (step IN (2, 3))::INT AS gap_count,
       24 * (last_day - first_day + 1)::DOUBLE AS duration_hours
FROM numbered GROUP BY facility, generator, outage
"""

UNITS_WITH_MULTIPLE_NAMES = f"""
WITH {STORED_CTES}
SELECT facility, generator, count(DISTINCT [facility_name]) AS name_count,
       list_sort(list_distinct(list(facility_name))) AS names, count(*) AS row_count
FROM reports GROUP BY facility, generator HAVING name_count > 1
"""

NAME_VERSIONS = f"""
WITH {STORED_CTES},
changes AS (
    SELECT facility, generator, period, min(facility_name) AS plant_name
    FROM reports WHERE facility_name IS NOT NULL GROUP BY facility, generator, period
    QUALIFY plant_name IS DISTINCT FROM
            lag(plant_name) OVER (PARTITION BY facility, generator ORDER BY period)
)
SELECT facility, generator, (row_number() OVER unit)::INT AS version_number, plant_name,
       period AS valid_from, lead(period) OVER unit AS valid_to
FROM changes WINDOW unit AS (PARTITION BY facility, generator ORDER BY period)
"""

PLANT_KEY_MAP = f"""
SELECT facility_id, generator, o.plant_key AS old_key, n.plant_key AS new_key,
       o.plant_name AS old_name, n.plant_name AS new_name,
       CASE WHEN old_key IS NULL THEN 'added' WHEN new_key IS NULL THEN 'removed'
            WHEN old_name IS DISTINCT FROM new_name THEN 'renamed' ELSE 'kept' END AS change_type
FROM star_plants o FULL JOIN ({UNIT_DIMENSION}) n USING (facility_id, generator)
"""

MERGED_HISTORY = f"""
WITH {STORED_CTES},
days AS (
    SELECT unnest(range(outage_start, outage_end, INTERVAL 1 DAY))::DATE AS period,
           facility_id AS facility, generator, 'star' AS source
    FROM star_outages JOIN star_plants USING (plant_key)
    UNION ALL SELECT *, 'raw' FROM stored_keys
)
SELECT facility AS facility_id, generator, outage_start, outage_end, duration_hours, outage_id,
       CASE WHEN count(DISTINCT source) = 2 THEN 'both' ELSE min(source) END AS origin
FROM ({build_events_sql("days")}) JOIN days USING (facility, generator)
WHERE period BETWEEN first_day AND last_day GROUP BY ALL
"""

EVENT_CHANGES = f"""
WITH {STORED_CTES}, {ARRIVAL_CTES},
everything AS (FROM reports UNION ALL BY NAME FROM arrivals)
SELECT c.facility, c.generator, c.first_day, c.last_day, c.outage_id,
       ((c.duration_hours - coalesce(sum(o.duration_hours), 0)) / 24)::INT AS days_added,
       coalesce(list(o.outage_id ORDER BY o.first_day) FILTER (o.outage_id IS NOT NULL), [])
           AS replaced_ids,
       CASE count(o.outage_id) WHEN 0 THEN 'new' WHEN 1 THEN 'extended' ELSE 'merged' END
           AS change_type
FROM ({build_events_sql("everything")}) c
LEFT JOIN ({build_events_sql("reports")}) o ON o.facility = c.facility AND o.generator = c.generator
                                    AND o.first_day BETWEEN c.first_day AND c.last_day
GROUP BY c.facility, c.generator, c.first_day, c.last_day, c.outage_id, c.duration_hours
HAVING days_added > 0
"""

SITE_GROUPS = """
WITH RECURSIVE named AS (
    SELECT DISTINCT facility, nullif(lower(trim(facility_name, ' ')), '') AS name
    FROM raw_outages WHERE facility IS NOT NULL
),
reach(facility, reached) AS (
    SELECT facility, facility FROM named
    UNION
    SELECT reach.facility, far.facility
    FROM reach JOIN named near ON near.facility = reached JOIN named far USING (name)
)
SELECT facility, min(reached) AS site_id, count(*) AS group_size FROM reach GROUP BY facility
"""

_EVENTS_SUBQUERY = f"(WITH {STORED_CTES} {build_events_sql('reports')})"

REPORTED_UNITS = f"WITH {STORED_CTES} SELECT DISTINCT facility, facility_name, generator FROM reports"

RENAMED_UNITS = (
    f"SELECT * FROM ({REPORTED_UNITS}) units(facility_id, plant_name, generator)"
)

PLANT_KEYS = (
    f"SELECT facility_id AS facility, generator, plant_key FROM ({UNIT_DIMENSION})"
)

UNIT_NAMES = f"SELECT facility_id, generator, unit_name FROM ({UNIT_DIMENSION})"

WAREHOUSE_UNITS = f"""
SELECT * FROM ({UNIT_DIMENSION}) units(PlantKey, EIA_FacilityID, PlantName, UnitName, Generator)
"""

REPORTED_DAYS = f"SELECT calendar_date AS period FROM ({DATE_DIMENSION})"

DATE_KEYS = f"SELECT calendar_date, date_key FROM ({DATE_DIMENSION})"

YEARS_AND_MONTHS = f"SELECT calendar_date, year, month FROM ({DATE_DIMENSION})"

DAY_NAMES = f"SELECT calendar_date, day_of_week FROM ({DATE_DIMENSION})"

WEEKEND_FLAGS = f"SELECT calendar_date, is_weekend FROM ({DATE_DIMENSION})"

WAREHOUSE_DATES = f"""
SELECT * FROM ({DATE_DIMENSION}) dates(DateKey, "Date", "Year", "Month", DayOfWeek, IsWeekend)
"""

REPORTS_WITH_PLANT_KEYS = f"""
WITH {STORED_CTES}
SELECT row_id, period, plant_key
FROM reports r JOIN star_plants p ON p.facility_id = r.facility AND p.generator = r.generator
"""

EVENTS_WITH_UNIT_IDS = """
SELECT outage_key, facility_id, generator FROM star_outages LEFT JOIN star_plants USING (plant_key)
"""

PREVIOUS_PERIODS = f"SELECT row_id, period, previous_period FROM ({LABELLED_REPORTS})"

GAPS = f"SELECT row_id, gap_days FROM ({LABELLED_REPORTS})"

EVENT_NUMBERS = (
    f"SELECT row_id, facility, generator, event_number FROM ({LABELLED_REPORTS})"
)

EVENT_BOUNDS = (
    f"SELECT facility, generator, first_day, last_day FROM {_EVENTS_SUBQUERY}"
)

EVENT_ENDS = (
    f"SELECT facility, generator, outage_start, outage_end FROM {_EVENTS_SUBQUERY}"
)

EVENT_DURATIONS = (
    f"SELECT facility, generator, outage_start, duration_hours FROM {_EVENTS_SUBQUERY}"
)

EVENT_IDS = (
    f"SELECT facility, generator, outage_start, outage_id FROM {_EVENTS_SUBQUERY}"
)

EVENT_KEYS = f"SELECT facility, generator, first_day AS start_day, outage_key FROM {_EVENTS_SUBQUERY}"

WAREHOUSE_FACT = f"""
SELECT * FROM ({OUTAGE_FACT}) fact(OutageKey, PlantKey, DateKey, OutageStartTimestamp,
                                   OutageEndTimestamp, OutageDurationHours, EIA_OutageID)
"""

REFRESHED_STAR_SIZES = f"""
WITH {COLLECTED_CTE}, {STORED_CTES},
loaded AS (
    FROM collected WHERE {IS_VALID}
    UNION ALL BY NAME FROM reports WHERE NOT EXISTS (FROM collected)
)
{build_star_sizes_sql("loaded")}
"""
