"""Row counts and previews for tables whose first column is the key."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number

from idlewatt.errors import InvalidRequestError
from idlewatt.functions.text import to_json_record, quoted
from idlewatt.operators.rows import union_by_name

DEFAULT_PREVIEW_ROWS = 5
MAX_PREVIEW_ROWS = 100


def compute_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's row count and its minimum and maximum key."""
    return union_by_name(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(df.columns[0]).alias("min_key"),
            F.max(df.columns[0]).alias("max_key"),
        )
        for name, df in tables.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table."""
    return dict(compute_table_sizes(tables).select("table_name", "row_count").collect())


def validate_preview_length(num_rows: int) -> None:
    """Raise ``InvalidRequestError`` unless the preview length is between 1 and 100."""
    if not 1 <= num_rows <= MAX_PREVIEW_ROWS:
        raise InvalidRequestError(
            f"a preview must have from 1 to {MAX_PREVIEW_ROWS} rows"
        )


def preview(
    tables: Mapping[str, DataFrame], num_rows: int = DEFAULT_PREVIEW_ROWS
) -> DataFrame:
    """Return each table's first rows in key order as JSON objects, with the table's row count."""
    validate_preview_length(num_rows)

    def preview_table(name: str, df: DataFrame) -> DataFrame:
        key = col(quoted(df.columns[0]))
        return (
            df.orderBy(key)
            .limit(num_rows)
            .select(
                lit(name).alias("table_name"),
                row_number().over(Window.orderBy(key)).alias("place"),
                key.alias("row_key"),
                df.agg(count("*")).scalar().alias("table_rows"),
                to_json_record(df.columns).alias("record"),
            )
        )

    return union_by_name(preview_table(name, df) for name, df in tables.items())
