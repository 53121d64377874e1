"""DuckDB SQL fragments for reading reports, shared by the reference queries used in tests."""


def build_period_to_date_sql(period_expr: str) -> str:
    """Return a SQL expression that parses a period string into a date."""
    trimmed = f"trim({period_expr}, ' ')"
    return rf"""try_cast(CASE
        WHEN starts_with({trimmed}, '0000') THEN NULL
        WHEN regexp_full_match({trimmed}, '(?s)\d{{4}}-\d\d-\d\d([T ].*)?') THEN {trimmed}[1:10]
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d') THEN {trimmed} || '-01'
        WHEN regexp_full_match({trimmed}, '\d{{4}}') THEN {trimmed} || '-01-01'
    END AS DATE)"""


IS_VALID = "period IS NOT NULL AND facility IS NOT NULL AND generator IS NOT NULL"

# Defines the CTEs raw_rows, reports (the valid rows) and stored_keys (their distinct keys).
STORED_CTES = f"""
raw_rows AS (SELECT * REPLACE ({build_period_to_date_sql("period")} AS period) FROM raw_outages),
reports AS (SELECT * FROM raw_rows WHERE {IS_VALID}),
stored_keys AS (SELECT DISTINCT period, facility, generator FROM reports)
"""

# Defines the CTEs arrival_rows and arrivals (the valid rows).
ARRIVAL_CTES = f"""
arrival_rows AS (SELECT * REPLACE (period::DATE AS period) FROM outage_arrivals),
arrivals AS (SELECT * FROM arrival_rows WHERE {IS_VALID})
"""
