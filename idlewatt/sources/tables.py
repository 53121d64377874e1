"""Helpers for reading plain Parquet tables, including those written by other tools."""

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from idlewatt.errors import TableNotFoundError
from idlewatt.functions.dates import NANOSECONDS
from idlewatt.functions.text import quoted
from idlewatt.operators.rows import union_by_name
from idlewatt.session import make_scratch_path, temporary_settings
from idlewatt.sources.files import Location

# Spark doesn't support nanosecond timestamps and rejects them unless they are read as longs.
_NANOS_AS_LONG_CONF = {"spark.sql.legacy.parquet.nanosAsLong": "true"}

_MAX_READS_PER_SPLIT = 8


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def _read_with_nanoseconds(spark: SparkSession, path: str) -> DataFrame:
    """Read nanosecond timestamps as bigint, tagging them based on one file's Parquet footer."""
    with temporary_settings(spark, _NANOS_AS_LONG_CONF):
        df = spark.read.parquet(path)
    parquet_types = Location(spark, unquote(df.inputFiles()[0])).parquet_types()

    def tag_column(name: str) -> Column:
        is_timestamp = parquet_types.get(name, "").startswith("TIMESTAMP(NANOS")
        return col(quoted(name)).alias(
            name, metadata={NANOSECONDS: True} if is_timestamp else {}
        )

    return df.select(*map(tag_column, df.columns))


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema if none is given.

    Nanosecond timestamps, which pandas writes, are read as bigint and tagged in column metadata.
    """
    try:
        if schema is not None:
            return spark.read.schema(schema).parquet(path)
        with temporary_settings(spark, dict.fromkeys(_NANOS_AS_LONG_CONF, "false")):
            return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise TableNotFoundError(f"no table is stored at {path}") from None
        if error.getCondition() == "PARQUET_TYPE_ILLEGAL":
            return _read_with_nanoseconds(spark, path)
        raise


def parallelize_scan(df: DataFrame, key: str) -> DataFrame:
    """Increase a scan's parallelism toward the number of cores, without a shuffle.

    If there are too few input splits, several tasks read each split and each keeps one hash bucket
    of ``key``. This is worthwhile when processing a row costs far more than reading it.
    """
    num_splits = df.rdd.getNumPartitions() if df.inputFiles() else 0
    num_buckets = (
        df.sparkSession.sparkContext.defaultParallelism // num_splits
        if num_splits
        else 1
    )
    num_buckets = min(num_buckets, _MAX_READS_PER_SPLIT)
    if num_buckets < 2:
        return df
    return union_by_name(
        df.where(pmod(F.hash(key), num_buckets) == bucket)
        for bucket in range(num_buckets)
    )


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared scratch directory until Spark exits.

    Unlike a checkpoint, this allows column pruning and predicate pushdown in downstream steps.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, label)
    df.write.parquet(path)
    Location(spark, path).remove_on_exit()
    return read_table(spark, path, df.schema)


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet landing directory, or a single file, as a stream."""
    location = Location(spark, path)
    if location.is_file():
        # The file source needs a directory or a glob, so use a glob that matches only this file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", str(location))
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)
