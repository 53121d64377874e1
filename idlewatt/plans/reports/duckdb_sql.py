"""Reference DuckDB SQL for the reports, using per-day expansion and pairwise joins."""

# event_days has one row per event and covered day; unit_days has one row per unit and outage day.
EVENT_DAYS_CTES = """
event_days AS (
    SELECT outage_key, plant_key, facility_id, outage_start,
           unnest(range(outage_start, outage_end, INTERVAL 1 DAY))::DATE AS day
    FROM star_outages LEFT JOIN star_plants USING (plant_key)
),
unit_days AS (SELECT DISTINCT plant_key, facility_id, day FROM event_days)
"""

PLANT_HOURS = """
SELECT facility_id, plant_name, sum(duration_hours) AS total_hours
FROM star_outages JOIN star_plants USING (plant_key) WHERE plant_name IS NOT NULL GROUP BY ALL
"""

TOP_PLANTS = f"""
SELECT row_number() OVER (ORDER BY total_hours DESC, facility_id, plant_name)::INT AS place, *
FROM ({PLANT_HOURS}) QUALIFY place <= 10
"""

MONTHLY_EVENTS = """
SELECT year, month, count(*) AS outage_events
FROM star_outages JOIN star_dates USING (date_key) GROUP BY ALL
"""

RECENT_MONTHS = f"""
SELECT row_number() OVER (ORDER BY year, month)::INT AS place, *
FROM ({MONTHLY_EVENTS} ORDER BY year DESC, month DESC LIMIT 24)
"""

HOURS_ROLLUP = """
SELECT CASE WHEN facility_id IS NULL AND year IS NULL THEN 'fleet'
            WHEN facility_id IS NULL THEN 'year' WHEN year IS NULL THEN 'facility'
            ELSE 'facility_year' END AS grain,
       facility_id, year, count(*) AS outage_events, count(DISTINCT plant_key) AS unit_count,
       sum(duration_hours) AS total_hours
FROM (SELECT *, year(outage_start)::INT AS year FROM star_outages)
JOIN star_plants USING (plant_key)
GROUP BY CUBE (facility_id, year) HAVING outage_events > 0
"""

DAILY_COUNTS = f"""
WITH {EVENT_DAYS_CTES},
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM unit_days
)
SELECT day AS calendar_date, count(DISTINCT plant_key) AS units_out,
       count(DISTINCT facility_id) AS facilities_out,
       count(*) FILTER (outage_start::DATE = day) AS events_started
FROM calendar LEFT JOIN event_days USING (day) GROUP BY day
"""

START_SPIKES = """
WITH calendar AS (
    SELECT unnest(generate_series(min(outage_start), max(outage_start), INTERVAL 1 DAY))::DATE
           AS day
    FROM star_outages
),
daily AS (
    SELECT day, count(outage_key) AS starts
    FROM calendar LEFT JOIN star_outages ON outage_start::DATE = day GROUP BY day
)
SELECT d.day AS calendar_date, d.starts AS events_started, avg(b.starts) AS baseline_mean,
       (d.starts - baseline_mean) / nullif(stddev_samp(b.starts), 0) AS z_score
FROM daily d JOIN daily b ON b.day BETWEEN d.day - 28 AND d.day - 1
GROUP BY d.day, d.starts HAVING count(*) = 28
"""

START_PROFILE = """
SELECT month, day_of_week, is_weekend, count(*) AS outage_events, avg(duration_hours) AS mean_hours,
       list_sort(list(duration_hours))[(count(*) + 1) // 2] AS median_hours,
       list_sort(list(duration_hours))[(9 * count(*) + 9) // 10] AS p90_hours
FROM star_outages JOIN star_dates USING (date_key) GROUP BY ALL
"""

SURVIVAL_CURVES = """
WITH lengths AS (
    SELECT year(outage_start)::INT AS year, duration_hours, count(*) AS events,
           count(*) FILTER (outage_end = (SELECT max(outage_end) FROM star_outages)) AS unfinished
    FROM star_outages GROUP BY 1, 2
),
risks AS (
    SELECT year, duration_hours,
           (SELECT sum(events)::BIGINT FROM lengths o
            WHERE o.year = l.year AND o.duration_hours >= l.duration_hours) AS at_risk,
           events - unfinished AS finished, unfinished
    FROM lengths l
)
SELECT *, product(1 - finished / at_risk) OVER (PARTITION BY year ORDER BY duration_hours)
          AS survival
FROM risks
"""

MONTHLY_HOURS = f"""
WITH {EVENT_DAYS_CTES}
SELECT facility_id, date_trunc('month', day)::DATE AS month_start,
       24 * count(DISTINCT (plant_key, day))::DOUBLE AS outage_hours,
       count(DISTINCT outage_key) AS active_events
FROM event_days WHERE facility_id IS NOT NULL GROUP BY ALL
"""

LONGEST_EVENTS = """
SELECT facility_id,
       row_number() OVER (PARTITION BY facility_id
                          ORDER BY duration_hours DESC, outage_start DESC, outage_key)::INT
           AS place,
       outage_key, generator, outage_start, duration_hours,
       duration_hours / sum(duration_hours) OVER (PARTITION BY facility_id) AS hours_share
FROM star_outages JOIN star_plants USING (plant_key) QUALIFY place <= 3
"""

OUTAGE_SPANS = f"""
WITH {EVENT_DAYS_CTES},
site_days AS (
    SELECT facility_id, day, count(DISTINCT plant_key) AS units_out,
           count(*) FILTER (outage_start::DATE = day) AS starts,
           day - row_number() OVER (PARTITION BY facility_id ORDER BY day)::INT AS span
    FROM event_days GROUP BY facility_id, day
),
sizes AS (SELECT facility_id, count(*) AS units FROM star_plants GROUP BY ALL)
SELECT facility_id, min(day) AS first_day, max(day) AS last_day, sum(starts)::BIGINT AS event_count,
       max(units_out) AS peak_units, count(*) FILTER (units_out = units)::INT AS total_loss_days
FROM site_days JOIN sizes USING (facility_id) GROUP BY facility_id, span
"""

SIBLING_UNIT_OVERLAPS = """
WITH events AS (FROM star_outages JOIN star_plants USING (plant_key)),
pairs AS (
    SELECT e.outage_key, e.outage_start = s.outage_start AS same_start
    FROM events e JOIN events s USING (facility_id)
    WHERE s.plant_key <> e.plant_key
      AND s.outage_start < e.outage_end AND s.outage_end > e.outage_start
)
SELECT outage_key, facility_id, count(same_start) AS overlapping_events,
       count(*) FILTER (same_start) AS same_start_events
FROM events LEFT JOIN pairs USING (outage_key) GROUP BY ALL
"""

YEARLY_AVAILABILITY = f"""
WITH {EVENT_DAYS_CTES},
unit_years AS (
    SELECT plant_key, facility_id, generator,
           unnest((SELECT list(DISTINCT year) FROM star_dates)) AS year
    FROM star_plants
),
counted AS (
    SELECT *, (SELECT count(*)::INT FROM unit_days d
               WHERE d.plant_key = u.plant_key AND year(day) = u.year) AS days_out
    FROM unit_years u
)
SELECT c.*, 1 - c.days_out / dayofyear(make_date(c.year, 12, 31)) AS availability,
       c.days_out - p.days_out AS days_out_change
FROM counted c LEFT JOIN counted p ON p.plant_key = c.plant_key AND p.year = c.year - 1
"""

RELIABILITY = f"""
WITH {EVENT_DAYS_CTES},
runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY plant_key ORDER BY day)::INT AS run
    FROM unit_days
),
spells AS (
    SELECT plant_key, 24 * count(*)::DOUBLE AS down,
           24 * (lead(min(day)) OVER (PARTITION BY plant_key ORDER BY run) - max(day) - 1) AS up
    FROM runs GROUP BY plant_key, run
)
SELECT plant_key, count(*) AS outage_count, avg(down) AS mean_down_hours,
       max(down) AS max_down_hours, avg(up) AS mean_up_hours
FROM spells GROUP BY plant_key
"""

TRAILING_OUTAGE_STATS = f"""
WITH {EVENT_DAYS_CTES},
events AS (SELECT outage_key, plant_key, outage_start::DATE AS start FROM star_outages)
SELECT outage_key, plant_key,
       (SELECT count(*) FROM events p WHERE p.plant_key = e.plant_key
        AND p.start BETWEEN e.start - 365 AND e.start - 1) AS prior_events,
       (SELECT count(*)::INT FROM unit_days d WHERE d.plant_key = e.plant_key
        AND day BETWEEN e.start - 365 AND e.start - 1) AS prior_days_out,
       (start - (SELECT max(p.start) FROM events p WHERE p.plant_key = e.plant_key
                 AND p.start < e.start))::INT AS days_since_previous
FROM events e
"""

INTEGRITY_VIOLATIONS = """
SELECT outage_key, plant_key, 'no_plant' AS problem
FROM star_outages ANTI JOIN star_plants USING (plant_key)
UNION ALL
SELECT outage_key, plant_key, 'no_date' FROM star_outages ANTI JOIN star_dates USING (date_key)
UNION ALL
SELECT outage_key, plant_key, 'repeated_id' FROM star_outages
QUALIFY count(*) OVER (PARTITION BY outage_id) > 1
UNION ALL
SELECT DISTINCT e.outage_key, plant_key, 'not_collapsed'
FROM star_outages e JOIN star_outages p USING (plant_key)
WHERE (p.outage_start, p.outage_key) < (e.outage_start, e.outage_key)
  AND e.outage_start <= p.outage_end
"""
