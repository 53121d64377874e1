"""Helpers for starting checkpointed, restartable streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from idlewatt.session import temporary_settings
from idlewatt.sources.versioned import PROGRESS_FOLDER

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# State is never evicted, so keep it on disk and checkpoint only each micro-batch's changes.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint location under ``output_path``.

    With a trigger interval such as ``"10 minutes"``, the query runs until stopped. Without one, it
    processes all available data and terminates. State is stored in RocksDB unless the session
    configures another state store provider.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = f"{output_path.rstrip('/')}/{PROGRESS_FOLDER}"
    has_custom_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None
    with temporary_settings(spark, {} if has_custom_provider else _ROCKSDB_STATE_CONF):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its ID to ``process_batch``.

    The callback must be idempotent because batches can be replayed.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(df.sparkSession, writer, output_path, trigger_interval)
