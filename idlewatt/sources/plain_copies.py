"""Export the stored tables as plain Parquet, which any tool can read without a manifest.

Exports are written to new paths and never overwrite existing data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, map_keys

from idlewatt.errors import ConfigurationError
from idlewatt.functions.feed_json import get_extra_fields, get_record_field
from idlewatt.functions.text import quoted
from idlewatt.schemas import FEED_FIELDS
from idlewatt.sources.files import Location
from idlewatt.sources.raw_table import RawTable
from idlewatt.sources.star import PLAIN_PARQUET_FILES, StarSchema, with_warehouse_names

RAW_FILE = "raw_outages.parquet"
MAX_EXTRA_COLUMNS = 500


def expand_extra_fields(
    df: DataFrame, max_columns: int = MAX_EXTRA_COLUMNS
) -> DataFrame:
    """Flatten the ``extra_fields`` map of unknown feed fields into string columns.

    A field stays in the map if its name is empty, collides with another column (ignoring case), or
    is not among the ``max_columns`` most frequent. The map is dropped if no fields remain.
    """
    if "extra_fields" not in df.columns:
        return df
    extra_fields = col("extra_fields")
    field_counts = (
        df.select(explode(map_keys(extra_fields)).alias("name")).groupBy("name").count()
    )
    field_names = [
        name
        for name, _ in field_counts.orderBy(desc("count"), "name").take(max_columns + 1)
    ]
    reserved_names = {"", *map(str.lower, df.columns)}
    expanded_names = []
    for name in field_names[:max_columns]:
        if name.lower() not in reserved_names:
            reserved_names.add(name.lower())
            expanded_names.append(name)
    remaining = (
        [get_extra_fields(extra_fields, expanded_names).alias("extra_fields")]
        if expanded_names != field_names
        else []
    )
    return df.select(
        *[quoted(name) for name in df.columns if name != "extra_fields"],
        *[get_record_field(extra_fields, name).alias(name) for name in expanded_names],
        *remaining,
    )


def _write_new_files(tables: dict[str, DataFrame], output_dir: str) -> list[str]:
    targets = [
        (Location(df.sparkSession, output_dir) / filename, df)
        for filename, df in tables.items()
    ]
    if existing_paths := [str(target) for target, _ in targets if target.exists()]:
        raise ConfigurationError(
            f"choose a new folder; these exist: {', '.join(existing_paths)}"
        )
    for target, df in targets:
        df.write.parquet(str(target))
    return [str(target) for target, _ in targets]


def export_star(star: StarSchema, output_dir: str) -> list[str]:
    """Write ``dim_plant.parquet`` and the other two under warehouse names; give their paths."""
    tables = {
        PLAIN_PARQUET_FILES[name]: with_warehouse_names(df)
        for name, df in star.tables().items()
    }
    return _write_new_files(tables, output_dir)


def export_raw_table(table: RawTable, output_dir: str) -> list[str]:
    """Write ``raw_outages.parquet`` with a column for each field, as the feed names it."""
    df = table.require().read().withColumnsRenamed(FEED_FIELDS)
    return _write_new_files({RAW_FILE: expand_extra_fields(df)}, output_dir)
