"""Test helpers for building small tables, comparing results and inspecting query plans."""

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from idlewatt import schemas
from idlewatt.plans.feed.pages import LandedFeed
from idlewatt.plans.feed.rules import DEFAULT_RULES
from idlewatt.schemas import LONG, TEXT, build_schema
from idlewatt.session import temporary_settings
from idlewatt.sources.raw_table import RawTable

RAW_SCHEMA = build_schema(
    row_id=LONG, period=TEXT, facility=TEXT, facility_name=TEXT, generator=TEXT
)

TABLE_SCHEMAS = {
    "raw_outages": RAW_SCHEMA,
    "outage_arrivals": schemas.ARRIVAL_SCHEMA,
    "ingest_runs": schemas.RUN_SCHEMA,
    "feed_pages": schemas.RESPONSE_SCHEMA,
    "star_plants": schemas.DIM_PLANT_SCHEMA,
    "star_dates": schemas.DIM_DATE_SCHEMA,
    "star_outages": schemas.FACT_OUTAGE_SCHEMA,
    "data_requests": schemas.REQUEST_SCHEMA,
}

NOON = datetime(2025, 7, 1, 12)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 1 January 2025."""
    return date(2024, 12, 31) + timedelta(days=day_number)


def to_midnight(when: date) -> datetime:
    return datetime(when.year, when.month, when.day)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Iterable[Sequence], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write one Parquet file per table. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def record(
    day_number: int, facility="A", generator="1", name="Alder Point", **extra_fields
) -> dict:
    period = day(day_number).isoformat()
    return dict(
        period=period,
        facility=facility,
        facilityName=name,
        generator=generator,
        **extra_fields,
    )


def page(*records) -> str:
    return json.dumps({"response": {"data": records}})


def make_run_row(
    run_id=1, max_limit=2, max_records=0, max_retries=3, retry_delay=5, early_stop=True
):
    return (run_id, NOON, max_limit, max_records, max_retries, retry_delay, early_stop)


def make_response_rows(
    *responses: tuple[int, int, int | None, str | None]
) -> list[tuple]:
    """Build response rows with sequential IDs from ``(run_id, page_offset, status, body)``."""
    return [
        (fetch_id, run_id, offset, NOON, status, body)
        for fetch_id, (run_id, offset, status, body) in enumerate(responses, 1)
    ]


def make_landed_feed(
    spark: SparkSession, pages: Sequence[str | int], rules=DEFAULT_RULES, **run_settings
) -> LandedFeed:
    """Build a single-run feed with a page size of two from response bodies or HTTP error codes."""
    responses = [
        (
            (body_or_status, None)
            if isinstance(body_or_status, int)
            else (200, body_or_status)
        )
        for body_or_status in pages
    ]
    rows = make_response_rows(
        *[
            (1, 2 * page_index, *response)
            for page_index, response in enumerate(responses)
        ]
    )
    runs_df = make_df(spark, [make_run_row(**run_settings)], schemas.RUN_SCHEMA)
    return LandedFeed(
        make_df(spark, rows, schemas.RESPONSE_SCHEMA), runs_df, rules=rules
    )


def create_raw_table(spark: SparkSession, base_dir: Path, days: Sequence[int]) -> str:
    """Create a raw table with one unit's records for the given days and return its path."""
    rows = [
        (row_id, *record(day_number).values())
        for row_id, day_number in enumerate(days, 1)
    ]
    source_path = write_table(base_dir / "stored.parquet", rows, RAW_SCHEMA)
    return RawTable.working_copy(spark, source_path, str(base_dir / "raw")).path


def make_plant_row(
    plant_key: int, facility: str, generator="1", name="Alder Point"
) -> tuple:
    return (plant_key, facility, name, f"Unit {generator}", generator)


def date_row(when: date) -> tuple:
    date_key = int(when.strftime("%Y%m%d"))
    return (
        date_key,
        when,
        when.year,
        when.month,
        when.strftime("%A"),
        when.weekday() >= 5,
    )


def make_outage_rows(events: Iterable[tuple[int, date, int]]) -> list[tuple]:
    """Build outage fact rows with sequential keys from ``(plant_key, start_date, duration_days)``."""
    return [
        (
            outage_key,
            plant_key,
            int(start_date.strftime("%Y%m%d")),
            to_midnight(start_date),
            to_midnight(start_date) + timedelta(days=duration_days),
            24.0 * duration_days,
            f"{plant_key}-1-{start_date:%Y%m%d}",
        )
        for outage_key, (plant_key, start_date, duration_days) in enumerate(events, 1)
    ]


def _sort_key(row: Sequence) -> list:
    return [
        (v is not None, float(f"{v:.6g}") if isinstance(v, float) else v) for v in row
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting a subset of columns."""
    return sorted(map(tuple, df.select(*(columns or "*")).collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal, ignoring order and comparing floats with a tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


_DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the result of ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} != {expected_dtypes}"
        assert_same_rows(result_df.collect(), expected.fetchall())


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of all queries executed inside the ``with`` block."""

    def get_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        scala_executions = (
            spark._jsparkSession.sharedState().statusStore().executionsList()
        )
        java_executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            scala_executions
        )
        return {execution.executionId(): execution for execution in java_executions}

    plans, prior_executions = [], get_executions()
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution_id, execution in get_executions().items()
        if execution_id not in prior_executions
    ]


def find_plan_nodes(plans: Iterable[str], name: str) -> list[str]:
    """Return the descriptions of the plan nodes that match the operator ``name``."""
    nodes = (node for plan in plans for node in plan.split("\n\n"))
    return [node for node in nodes if re.match(rf"\s*\(\d+\) {name}", node)]


def collect_operator_metrics(df: DataFrame, node_name: str, metric: str) -> list[int]:
    """Execute ``df`` and return ``metric`` for each operator whose name contains ``node_name``."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    values = []
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node_name in node.nodeName():
            values.append(node.metrics().apply(metric).value())
    return values
