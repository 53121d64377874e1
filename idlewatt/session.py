"""Spark session helpers, and the shared directory for checkpoints and intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from idlewatt.errors import ConfigurationError

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with a hot key compress well, so the default threshold would split their partition late.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # With over 2,000 partitions Spark records only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default cache holds, and reuses them across waves.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

MAX_ARROW_BATCH_BYTES = 8 << 20

_ARROW_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SETTINGS_LOCK = threading.RLock()
_SHARED_DIR_LOCK = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the library's settings. Master and sizing are left to spark-submit."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("idlewatt")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`MAX_ARROW_BATCH_BYTES`, unless a limit is already configured.

    A Python task uses about 20 times its batch size in memory, so this bounds its memory usage.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONFIG_KEY, MAX_ARROW_BATCH_BYTES)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SHARED_DIR_LOCK:
        shared_dir = (
            spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise ConfigurationError(
                    f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="idlewatt-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/idlewatt/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def side_by_side(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently in a thread pool, to make use of idle cores.

    Returns their results in order. All steps finish before the first failure, if any, is raised.
    In pinned thread mode (the PySpark default), their jobs inherit the caller's job group and are
    cancelled with it.
    """

    def inherit_job_group(step: Callable[[], Any]) -> Callable[[], Any]:
        # Without pinned thread mode, PySpark returns its argument instead of a decorator.
        decorator = inheritable_thread_target(spark)
        return step if decorator is spark else decorator(step)

    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_job_group(step)) for step in steps]
    return [future.result() for future in futures]


def observe_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Callable[[], Any]]:
    """Attach an aggregate to a DataFrame as an observed metric, computed in the same job.

    Returns the observed DataFrame and a getter to call after running an action on it. The getter
    returns None if Spark skipped execution because it could infer that the result is empty.
    """
    observation = Observation()
    observed_df = df.observe(observation, aggregate.alias("value"))
    return observed_df, lambda: (
        observation.get["value"] if observation._jo.getRow().size() else None
    )
