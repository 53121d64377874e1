"""A merge-on-read table that supports upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from idlewatt.sources.tables import empty_table
from idlewatt.sources.versioned import Part, VersionedFolder

_TABLE_NAME = "rows"
_FAIR_SHARE = 0.25


class KeyedTable:
    """A table in which an upsert replaces all existing rows for the keys that it contains.

    Each upsert writes a delta part, so its cost scales with the change rather than the table.
    Once there are more than ``max_parts`` parts, the deltas are compacted into one. The base part,
    which holds most rows, is included only when the deltas reach ``_FAIR_SHARE`` of its row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        max_parts: int = 16,
    ):
        self._folder = VersionedFolder(spark, root)
        self._schema = schema
        self._keys = list(keys)
        self._max_parts = max_parts

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written."""
        parts = self._folder.latest().tables.get(_TABLE_NAME)
        return (
            self._current_rows(parts)
            if parts
            else empty_table(self._folder.spark, self._schema)
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing all existing rows with the same keys. Idempotent."""
        current_version = self._folder.latest()
        version_col = lit(current_version.number + 1).cast("long").alias("_version")

        def stage_part(part_df: DataFrame) -> Part:
            return self._folder.stage(
                _TABLE_NAME, part_df.select(*self._schema.names, version_col)
            )

        parts = [*current_version.tables.get(_TABLE_NAME, []), stage_part(df)]
        if len(parts) > self._max_parts:
            row_counts = [
                self._folder.read_parts(group).count()
                for group in (parts[:1], parts[1:])
            ]
            compact_from = 1 if row_counts[1] < _FAIR_SHARE * row_counts[0] else 0
            parts = [
                *parts[:compact_from],
                stage_part(self._current_rows(parts[compact_from:])),
            ]
        self._folder.commit(current_version, {_TABLE_NAME: parts})

    def _current_rows(self, parts: Sequence[Part]) -> DataFrame:
        df = self._folder.read_parts(parts[:1])
        if len(parts) > 1:
            updates_df = self._folder.read_parts(parts[1:])
            max_version = F.max("_version").over(Window.partitionBy(*self._keys))
            latest_df = updates_df.withColumn("_newest", max_version).where(
                "_version = _newest"
            )
            unchanged_df = df.join(
                updates_df.select(*self._keys), self._keys, "left_anti"
            )
            df = unchanged_df.unionByName(latest_df.drop("_newest"))
        return df.select(*self._schema.names)
