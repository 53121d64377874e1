"""Bulk exports of outage events. Rerunning an export replaces the previous one."""

from pyspark.sql import DataFrame, SparkSession

from idlewatt.functions.text import JSON_OPTIONS
from idlewatt.plans.serving.paging import MAX_LIMIT, assign_page_numbers
from idlewatt.sources.versioned import VersionedFolder

_TABLE_NAME = "outages"


def _write_export(
    rows: DataFrame, export_path: str, file_format: str, **options: str
) -> str:
    folder = VersionedFolder(rows.sparkSession, export_path)
    current_version = folder.latest()
    part = folder.stage(_TABLE_NAME, rows, file_format, **options)
    folder.commit(current_version, {_TABLE_NAME: [part]})
    return folder.path_of(part)


def export_json(events: DataFrame, export_path: str) -> str:
    """Write the events as UTF-8 JSON Lines and return the output directory."""
    return _write_export(events, export_path, "json", **JSON_OPTIONS)


def export_pages(
    events: DataFrame, export_path: str, page_size: int = MAX_LIMIT
) -> str:
    """Write the events as Parquet with page and row numbers, and return the output directory.

    The files are sorted by page, so a reader that filters on one page skips nearly all of them.
    """
    return _write_export(assign_page_numbers(events, page_size), export_path, "parquet")


def get_current_export_path(spark: SparkSession, export_path: str) -> str:
    """Return the output directory of the latest committed export."""
    folder = VersionedFolder(spark, export_path)
    (part,) = folder.parts(_TABLE_NAME)
    return folder.path_of(part)
