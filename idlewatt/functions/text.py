"""Name matching and JSON serialization helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, struct, to_json

# JSON output format: null fields are kept, and dates and timestamps use ISO 8601.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def name_matches(name: Column, search_term: str, *, regex: bool = False) -> Column:
    """Return whether a name contains a literal substring or a regex match, ignoring case."""
    if regex:
        return name.rlike(f"(?iu){search_term}")
    return lower(name).contains(lower(lit(search_term)))


def to_json_record(columns: Sequence[str]) -> Column:
    """Serialize columns as a single JSON object using :data:`JSON_OPTIONS`."""
    return to_json(struct(*map(quoted, columns)), JSON_OPTIONS)


def quoted(column_name: str) -> str:
    """Quote a column name from source data, which may contain dots or backticks."""
    return "`" + column_name.replace("`", "``") + "`"
