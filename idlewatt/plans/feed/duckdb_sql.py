"""DuckDB SQL reference implementations of the feed queries."""

from idlewatt.sources.duckdb_sql import IS_VALID, STORED_CTES, build_period_to_date_sql

# Defines the responses, their raw records, and the same records with the period parsed as a date.
RESPONSES_CTE = f"""
parsed AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS page
    FROM feed_pages
),
answers AS (
    SELECT *, page IS NOT NULL AS good, json_extract(page, '$.response.data[*]') AS elements
    FROM parsed
),
elements AS (
    SELECT fetch_id, run_id, page_offset, fetched_at, unnest(elements) AS element,
           (generate_subscripts(elements, 1) - 1)::INT AS pos
    FROM answers
),
sent AS (
    SELECT fetch_id, pos, run_id, page_offset, fetched_at,
           element ->> 'period' AS period, element ->> 'facility' AS facility,
           element ->> 'facilityName' AS facility_name, element ->> 'generator' AS generator
    FROM elements
),
records AS (SELECT * REPLACE ({build_period_to_date_sql("period")} AS period) FROM sent)
"""

# Adds each page's outcome, where each run's feed ends, and the pages and records up to that point.
PAGES_CTE = f"""
{RESPONSES_CTE},
tries AS (
    SELECT run_id, page_offset, fetch_id, status, body, good, len(elements) AS size, retry_delay,
           row_number() OVER page AS attempt
    FROM answers JOIN ingest_runs USING (run_id)
    WHERE page_offset >= 0 AND page_offset % max_limit = 0
    WINDOW page AS (PARTITION BY run_id, page_offset ORDER BY fetch_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY attempt <= max_retries
        AND count(*) FILTER (good OR status IN (401, 403)) OVER page = 0
),
pages AS (
    SELECT *, CASE WHEN good THEN 'delivered' WHEN status IN (401, 403) THEN 'denied'
                   ELSE 'failed' END AS outcome
    FROM tries
    QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id, page_offset)
),
slots AS (
    SELECT run_id, max_limit,
           unnest(range((SELECT count(*) FROM pages p WHERE p.run_id = r.run_id) + 1)) * max_limit
               AS page_offset
    FROM ingest_runs r
),
ends AS (
    SELECT DISTINCT ON (run_id) run_id, page_offset AS end_offset,
           CASE WHEN size = 0 THEN 'empty' WHEN size > 0 THEN 'short'
                ELSE coalesce(outcome, 'missing') END AS reason
    FROM slots LEFT JOIN pages USING (run_id, page_offset)
    WHERE coalesce(size, 0) < max_limit
    ORDER BY run_id, page_offset
),
feed AS (SELECT * FROM pages JOIN ends USING (run_id) WHERE good AND page_offset <= end_offset),
feed_records AS (SELECT * FROM records SEMI JOIN feed USING (fetch_id))
"""

# Adds each run's stop reason and collected records for a full load.
COLLECTED_CTE = f"""
{PAGES_CTE},
full_endings AS (
    SELECT run_id, max_records,
           CASE WHEN max_records > 0
                 AND (SELECT count(*) FROM feed_records f WHERE f.run_id = e.run_id) >= max_records
                THEN 'cap' ELSE reason END AS reason
    FROM ends e JOIN ingest_runs USING (run_id)
),
collected AS (
    SELECT feed_records.* FROM feed_records JOIN full_endings USING (run_id)
    WHERE reason <> 'denied'
    QUALIFY max_records = 0
         OR row_number() OVER (PARTITION BY run_id ORDER BY page_offset, pos) <= max_records
)
"""

# Adds an is_new flag to each valid record, and the page at which early stop would end each run.
NEW_KEYS_CTE = f"""
{PAGES_CTE}, {STORED_CTES},
marked AS (
    SELECT f.*, s.period IS NULL AND page_offset = min(page_offset)
                OVER (PARTITION BY run_id, f.period, f.facility, f.generator) AS is_new
    FROM (FROM feed_records WHERE {IS_VALID}) f
    LEFT JOIN stored_keys s USING (period, facility, generator)
),
old_pages AS (
    SELECT run_id, page_offset FROM marked GROUP BY ALL
    HAVING NOT bool_or(is_new) AND max(period) <= (SELECT max(period) FROM raw_rows)
),
stops AS (SELECT run_id, min(page_offset) AS stop_offset FROM old_pages GROUP BY ALL)
"""

# A fetch never leaves a page missing: a page with no recorded response is requested and fails.
FETCHED_RUNS = f"""
WITH {COLLECTED_CTE}
SELECT run_id, replace(reason, 'missing', 'failed') AS reason,
       (SELECT count(*) FROM collected c WHERE c.run_id = e.run_id) AS collected
FROM full_endings e
"""

PAGE_OUTCOMES = f"""
WITH {PAGES_CTE}
SELECT run_id, page_offset, outcome, attempt::INT AS attempts, fetch_id, status,
       (SELECT coalesce(sum(t.retry_delay * 2 ** (t.attempt - 1)), 0)::BIGINT FROM tries t
        WHERE t.run_id = p.run_id AND t.page_offset = p.page_offset AND t.attempt < p.attempt
          AND coalesce(t.status, 200) = 200) AS wait_seconds
FROM pages p
"""

RECORDS_AS_SENT = f"WITH {RESPONSES_CTE} SELECT * EXCLUDE (fetched_at) FROM sent"

FEED_FIELDS = f"""
WITH {RESPONSES_CTE},
fields AS (
    SELECT *, unnest(json_keys(element)) AS field_name
    FROM elements WHERE json_type(element) = 'OBJECT'
),
typed AS (SELECT *, json_type(element, '/' || field_name) AS found FROM fields)
SELECT field_name,
       CASE WHEN found = 'VARCHAR' THEN 'string'
            WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found) END AS json_type,
       count(*) AS record_count, count(DISTINCT run_id) AS run_count,
       min(fetched_at) AS first_seen,
       field_name IN ('period', 'facility', 'facilityName', 'generator') AS is_modelled
FROM typed GROUP BY ALL
"""

FEED_ENDS = f"""
WITH {PAGES_CTE}
SELECT run_id, end_offset, reason,
       coalesce(sum(size) FILTER (page_offset <= end_offset), 0)::BIGINT AS record_count,
       coalesce(sum(size) FILTER (page_offset > end_offset), 0)::BIGINT AS records_beyond
FROM ends LEFT JOIN pages USING (run_id) GROUP BY run_id, end_offset, reason
"""

EARLY_STOP_EFFECTS = f"""
WITH {NEW_KEYS_CTE},
new_keys AS (SELECT DISTINCT run_id, page_offset, period, facility, generator
             FROM marked WHERE is_new)
SELECT run_id, stop_offset,
       (SELECT count(*) FROM new_keys k WHERE k.run_id = r.run_id
        AND (stop_offset IS NULL OR page_offset < stop_offset)) AS keys_found,
       (SELECT count(*) FROM feed f WHERE f.run_id = r.run_id
        AND page_offset > stop_offset) AS pages_saved,
       (SELECT count(*) FROM new_keys k WHERE k.run_id = r.run_id
        AND page_offset > stop_offset) AS keys_missed
FROM ingest_runs r LEFT JOIN stops USING (run_id)
"""

PAGES_TO_REFETCH = f"""
WITH {PAGES_CTE},
extents AS (
    SELECT run_id, max_limit, min(page_offset) FILTER (size < max_limit) AS first_short,
           coalesce(max(page_offset), 0) + max_limit AS past_all
    FROM ingest_runs LEFT JOIN pages USING (run_id) GROUP BY run_id, max_limit
),
needed AS (
    SELECT *, unnest(generate_series(0, coalesce(first_short, past_all), max_limit)) AS page_offset
    FROM extents
),
lacking AS (
    SELECT *, page_offset - max_limit * row_number() OVER (PARTITION BY run_id ORDER BY page_offset)
              AS stretch
    FROM needed ANTI JOIN (FROM pages WHERE good) USING (run_id, page_offset)
)
SELECT run_id, min(page_offset) AS first_offset,
       CASE WHEN max(page_offset) < max(past_all) THEN count(*) END AS page_count
FROM lacking GROUP BY run_id, stretch
"""

PAGING_ASSUMPTIONS = f"""
WITH {PAGES_CTE},
ordered AS (
    SELECT *, period > lag(period) OVER (PARTITION BY run_id ORDER BY page_offset, pos) AS rises,
           count(DISTINCT page_offset) OVER (PARTITION BY run_id, period, facility, generator) > 1
               AS on_several
    FROM records SEMI JOIN pages USING (fetch_id) WHERE {IS_VALID}
)
SELECT run_id, count(*) AS valid_records, count(*) FILTER (rises) AS order_breaks,
       count(DISTINCT (period, facility, generator)) FILTER (on_several) AS overlap_keys
FROM ordered GROUP BY run_id
"""

ATTEMPTS = f"""
WITH {PAGES_CTE} SELECT run_id, page_offset, attempt::INT AS attempt, status, body FROM tries
"""

RETRIES_BY_RUN = f"""
SELECT run_id, count(*) AS pages, sum(attempts - 1)::BIGINT AS retries,
       sum(wait_seconds)::BIGINT AS wait_seconds
FROM ({PAGE_OUTCOMES}) GROUP BY run_id
"""

RECORDS_WITHIN_CAP = f"""
WITH {COLLECTED_CTE}
SELECT run_id, page_offset, pos, period, facility, facility_name, generator FROM collected
"""

RUNS_STOPPED_EARLY = f"""
WITH {NEW_KEYS_CTE}
SELECT run_id, stop_offset,
       (SELECT count(*) FROM marked m
        WHERE m.run_id = s.run_id AND is_new AND page_offset < stop_offset) AS collected
FROM stops s JOIN ingest_runs USING (run_id)
WHERE early_stop AND (max_records = 0 OR collected < max_records)
"""
