"""Column expressions and session settings shared by the document operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.types import DataType

from idlewatt.session import limit_arrow_batch_size, materialize, temporary_settings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(text, lit(""))


def words(text: Column | str = "text") -> Column:
    """Split text into an array of words on ASCII whitespace."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text."""
    return size(words(text)).cast("long")


def row_key(*content_cols: Column | str) -> Column:
    """Build a join key from ``doc_id`` and a hash of the content columns.

    Joins on this key are null-safe and distinguish rows that share an id but differ in content.
    """
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(*content_cols).alias("content"),
    )


def pack(docs: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest all columns in a ``doc`` struct and add helper columns without name collisions."""
    aliased_cols = [column.alias(name) for name, column in helper_cols.items()]
    return docs.select(F.struct("*").alias("doc"), *aliased_cols)


def unpack(packed: DataFrame, **output_cols: Column) -> DataFrame:
    """Undo :func:`pack` and add output columns, replacing existing columns of the same name."""
    field_names = packed.schema["doc"].dataType.names
    columns = {name.lower(): col("doc")[name].alias(name) for name in field_names}
    columns.update({name: column.alias(name) for name, column in output_cols.items()})
    return packed.select(*columns.values())


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    packed = pack(docs, added=struct)
    field_names = packed.schema["added"].dataType.names
    return unpack(packed, **{name: col("added")[name] for name in field_names})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, so array lambdas don't recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    is_costly: bool = True,
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a vectorized UDF.

    Spark runs adjacent UDFs in one Python worker, but may re-evaluate a UDF for each filter or
    function that uses its result. ``is_costly`` marks the UDF as nondeterministic, so that it runs
    separately and is evaluated only once.
    """

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    limit_arrow_batch_size(spark)
    udf = arrow_udf(apply, return_type)
    return udf.asNondeterministic() if is_costly else udf


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up upstream shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df.select("*"))
