"""DuckDB SQL that defines the expected results of the ingest queries."""

from idlewatt.plans.feed.duckdb_sql import (
    RESPONSES_CTE,
    COLLECTED_CTE,
    NEW_KEYS_CTE,
    PAGES_CTE,
)
from idlewatt.sources.duckdb_sql import ARRIVAL_CTES, IS_VALID, STORED_CTES

# CTEs for the new records an incremental load collects and the deduplicated rows it inserts.
ADDED_RECORDS_CTES = f"""
{NEW_KEYS_CTE},
offered AS (
    SELECT marked.*, max_records, reason, early_stop AND stop_offset IS NOT NULL AS stopped_early,
           row_number() OVER (PARTITION BY run_id ORDER BY page_offset, pos) AS nth,
           count(*) OVER (PARTITION BY run_id) AS in_all
    FROM marked JOIN ingest_runs USING (run_id) JOIN ends USING (run_id)
    LEFT JOIN stops USING (run_id)
    WHERE is_new AND NOT (early_stop AND coalesce(page_offset > stop_offset, false))
),
taken AS (
    SELECT * FROM offered
    WHERE (max_records = 0 OR nth <= max_records)
      AND (reason <> 'denied' OR stopped_early OR (max_records > 0 AND in_all >= max_records))
),
added AS (
    SELECT DISTINCT ON (period, facility, generator)
           period, facility, generator, facility_name, run_id, page_offset
    FROM taken ORDER BY run_id, pos DESC
)
"""

FULL_LOAD = f"""
WITH {COLLECTED_CTE}
SELECT run_id, page_offset, pos, period, facility, facility_name, generator
FROM collected WHERE {IS_VALID}
"""

INCREMENTAL_LOAD = f"WITH {ADDED_RECORDS_CTES} SELECT * FROM added"

BACKFILLED_TABLE = f"""
WITH {PAGES_CTE}, {STORED_CTES}
SELECT period, facility, generator, facility_name, NULL::BIGINT AS run_id FROM reports
QUALIFY row_id = max(row_id) OVER (PARTITION BY period, facility, generator)
UNION ALL
SELECT period, facility, generator, facility_name, run_id
FROM feed_records JOIN ends USING (run_id) ANTI JOIN stored_keys USING (period, facility, generator)
WHERE reason <> 'denied' AND {IS_VALID}
QUALIFY row_number()
    OVER (PARTITION BY period, facility, generator ORDER BY run_id, page_offset, pos DESC) = 1
"""

RUN_AUDIT = f"""
WITH {COLLECTED_CTE}, {STORED_CTES},
classified AS (
    SELECT run_id, (period, facility, generator) AS report_key, {IS_VALID} AS is_valid,
           EXISTS (FROM stored_keys s WHERE s.period = c.period AND s.facility = c.facility
                   AND s.generator = c.generator) AS is_stored
    FROM collected c
)
SELECT run_id, count(is_valid) AS collected, count(*) FILTER (NOT is_valid) AS dropped,
       count(*) FILTER (is_valid) AS valid,
       valid - count(DISTINCT report_key) FILTER (is_valid) AS repeats,
       count(DISTINCT report_key) FILTER (is_stored) AS stored_keys,
       count(DISTINCT report_key) FILTER (is_valid AND NOT is_stored) AS new_keys
FROM ingest_runs LEFT JOIN classified USING (run_id) GROUP BY run_id
"""

VALIDATED_ROWS = f"""
WITH {STORED_CTES}
SELECT row_id, o.period AS period_text, r.period, r.facility, r.facility_name, r.generator,
       CASE WHEN o.period IS NULL THEN 'null_period' WHEN r.period IS NULL THEN 'bad_period'
            WHEN r.facility IS NULL THEN 'null_facility'
            WHEN r.generator IS NULL THEN 'null_generator' END AS reason
FROM raw_rows r JOIN raw_outages o USING (row_id)
"""

STORED_STATE = f"""
WITH {STORED_CTES}
SELECT count(*) AS stored_rows, (SELECT count(*) FROM reports) AS valid_rows,
       (SELECT count(*) FROM stored_keys) AS key_count, max(period) AS high_water_mark
FROM raw_rows
"""

INSERTED_ARRIVALS = f"""
WITH {STORED_CTES}, {ARRIVAL_CTES}
SELECT period, facility, generator, facility_name, capacity_mw, remark, batch_id, record_id
FROM arrivals ANTI JOIN stored_keys USING (period, facility, generator)
QUALIFY row_number()
    OVER (PARTITION BY period, facility, generator ORDER BY batch_id, record_id DESC) = 1
"""

STACKED_ROWS = f"""
WITH {STORED_CTES}, {ARRIVAL_CTES}
SELECT row_id, record_id, batch_id, arrived_at, period, facility, facility_name, generator,
       capacity_mw, remark
FROM (FROM raw_rows UNION ALL BY NAME FROM arrival_rows)
"""

COMPACTED_TABLE = f"""
WITH {STORED_CTES}, {ARRIVAL_CTES}
SELECT period, facility, generator, facility_name, row_id, record_id,
       count(*) OVER (PARTITION BY period, facility, generator) AS copies
FROM (FROM reports UNION ALL BY NAME FROM arrivals)
QUALIFY row_number() OVER (PARTITION BY period, facility, generator
                           ORDER BY batch_id DESC NULLS LAST, record_id DESC, row_id DESC) = 1
"""

DISCARDED_REVISIONS = f"""
WITH {STORED_CTES}, {ARRIVAL_CTES},
latest AS (
    FROM reports QUALIFY row_id = max(row_id) OVER (PARTITION BY period, facility, generator)
)
SELECT DISTINCT record_id, period, facility, generator, row_id,
       latest.facility_name AS stored_name, arrivals.facility_name AS arrived_name
FROM arrivals JOIN latest USING (period, facility, generator)
WHERE stored_name IS DISTINCT FROM arrived_name
"""

DAILY_COVERAGE = f"""
WITH {STORED_CTES},
calendar AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 DAY))::DATE AS period
    FROM reports
),
skipped AS (
    SELECT period + 1 AS period, facility, generator FROM stored_keys
    INTERSECT SELECT period - 1, facility, generator FROM stored_keys
    EXCEPT FROM stored_keys
)
SELECT period,
       (SELECT count(*) FROM stored_keys k WHERE k.period = c.period) AS units_reported,
       (SELECT count(*) FROM skipped s WHERE s.period = c.period) AS units_skipped
FROM calendar c
"""

ARRIVAL_LAG = f"""
WITH {STORED_CTES}, {ARRIVAL_CTES},
unseen AS (
    SELECT period, min(arrived_at)::DATE AS arrival_date
    FROM arrivals ANTI JOIN stored_keys USING (period, facility, generator)
    GROUP BY period, facility, generator
)
SELECT arrival_date, count(*) AS new_keys, avg(arrival_date - period) AS mean_lag_days,
       max(arrival_date - period)::INT AS max_lag_days,
       count(*) FILTER (period <= (SELECT max(period) FROM raw_rows)) AS behind_mark
FROM unseen GROUP BY arrival_date
"""

RAW_ROWS = "SELECT * FROM raw_outages"

RAW_REPORT_COLUMNS = (
    "SELECT period, facility, facility_name, generator FROM raw_outages"
)

PERIOD_TEXT_COUNTS = f"""
SELECT period_text, period, count(*) AS row_count FROM ({VALIDATED_ROWS}) GROUP BY ALL
"""

RECORDS_BY_UNIT = f"""
WITH {RESPONSES_CTE} SELECT facility, generator, count(*) AS record_count FROM sent GROUP BY ALL
"""

NORMALIZED_ROWS = f"WITH {STORED_CTES} SELECT * FROM raw_rows"

VALID_ROWS = f"WITH {STORED_CTES} SELECT * FROM reports"

STORED_KEYS = f"WITH {STORED_CTES} SELECT * FROM stored_keys"

HIGH_WATER_MARK = f"SELECT high_water_mark FROM ({STORED_STATE})"

MERGED_KEYS = f"SELECT period, facility, generator FROM ({COMPACTED_TABLE})"

NEW_ARRIVALS = f"""
WITH {STORED_CTES}, {ARRIVAL_CTES}
SELECT * FROM arrivals ANTI JOIN stored_keys USING (period, facility, generator)
"""

LATEST_STORED_ROWS = f"""
{VALID_ROWS} QUALIFY row_id = max(row_id) OVER (PARTITION BY period, facility, generator)
"""

VALID_ARRIVALS = f"WITH {ARRIVAL_CTES} SELECT * FROM arrivals"
