"""Streaming tables of each unit's outage events and latest outage status.

A unit's state holds a start and an end for each run of consecutive days, regardless of run length.
Runs are unaffected by out-of-order or duplicate records, so the tables are too. Each micro-batch
upserts only the units it changes.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    left,
    length,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from idlewatt.functions.labels import build_event_columns
from idlewatt.operators.intervals import length_in_days
from idlewatt.plans.model.history import open_event_table
from idlewatt.schemas import DATE, INT, TEXT, UNIT_KEY, build_schema
from idlewatt.sources.keyed_table import KeyedTable
from idlewatt.sources.raw_table import normalize, filter_valid_reports
from idlewatt.streaming import run_state
from idlewatt.streaming.runner import start_foreach_batch

cloudpickle.register_pickle_by_value(run_state)

STATUS_SCHEMA = build_schema(
    facility=TEXT, generator=TEXT, out_since=DATE, last_day=DATE, days_out=INT
)


def _compute_updated_unit_runs(arrivals: DataFrame) -> DataFrame:
    """Return all runs for each unit that receives a new day in the micro-batch.

    The Python call overhead per state key far exceeds the cost of merging a unit's days, so units
    in a facility share a key if their generator IDs differ only in the last character (e.g. ``1``
    and ``2``). Group size is bounded by the character set, however many units the facility has.
    """
    generator_prefix = left("generator", length("generator") - 1)
    # Records can arrive years late, so state must never expire.
    timeout = GroupStateTimeout.NoTimeout
    return (
        filter_valid_reports(normalize(arrivals))
        .select(*UNIT_KEY, unix_date("period").alias("day"))
        .mapInArrow(run_state.gather_days, run_state.UNIT_DAYS_SCHEMA)
        .withColumn("series", generator_prefix)
        .groupBy("facility", "series")
        .applyInPandasWithState(
            run_state.add_days,
            run_state.UNIT_RUNS_SCHEMA,
            run_state.RUN_STATE_SCHEMA,
            "update",
            timeout,
        )
        .select(
            *UNIT_KEY,
            date_from_unix_date("start").alias("start_day"),
            date_from_unix_date("end").alias("end_day"),
            (col("end") == col("latest_end")).alias("is_latest"),
        )
    )


def keep_events_current(
    arrivals: DataFrame, events_path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the outage event table, extending or merging events as late data arrives."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_event_table(batch_df.sparkSession, events_path).upsert(batch_df)

    events_df = _compute_updated_unit_runs(arrivals).select(
        *UNIT_KEY, *build_event_columns()
    )
    return start_foreach_batch(events_df, upsert_batch, events_path, every)


def _open_status_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, STATUS_SCHEMA, UNIT_KEY)


def keep_status_current(
    arrivals: DataFrame, status_path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per unit describing its latest run of consecutive outage days."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _open_status_table(batch_df.sparkSession, status_path).upsert(batch_df)

    status_df = (
        _compute_updated_unit_runs(arrivals)
        .where("is_latest")
        .select(
            *UNIT_KEY,
            col("start_day").alias("out_since"),
            date_sub("end_day", 1).alias("last_day"),
            length_in_days().alias("days_out"),
        )
    )
    return start_foreach_batch(status_df, upsert_batch, status_path, every)


def read_status_board(spark: SparkSession, status_path: str) -> DataFrame:
    """Read each unit's latest outage, flagged ``still_out`` if it reaches the fleet's latest day.

    The flag is computed at read time because a new day also changes it for units absent from the
    micro-batch.
    """
    status_df = _open_status_table(spark, status_path).read()
    return status_df.withColumn(
        "still_out", col("last_day") == status_df.agg(F.max("last_day")).scalar()
    )
