"""The raw table: one row per daily unit outage report."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    isnotnull,
    lit,
    trunc,
    unix_date,
)
from pyspark.sql.types import StructType

from idlewatt.errors import ConfigurationError, TableNotFoundError
from idlewatt.functions.dates import period_to_date
from idlewatt.functions.text import quoted
from idlewatt.operators.day_runs import build_day_masks, mark_known_days
from idlewatt.operators.rows import drop_incomplete_rows, require_columns, union_by_name
from idlewatt.schemas import (
    FEED_FIELDS,
    REPORT_COLUMNS,
    REPORT_KEY,
    REPORT_SCHEMA,
    TEXT,
    UNIT_KEY,
)
from idlewatt.session import materialize, observe_aggregate
from idlewatt.sources import day_index
from idlewatt.sources.tables import empty_table, read_table
from idlewatt.sources.versioned import Part, VersionedFolder

_TABLE_NAME = "raw"

# Column metadata key that flags a date as parsed from a string rather than read directly.
_PARSED_FROM_TEXT = "parsed_from_text"


def _rename_feed_fields(rows: DataFrame) -> DataFrame:
    """Rename columns stored under the feed's field names to their standard names."""
    renames = {
        field: name for name, field in FEED_FIELDS.items() if name not in rows.columns
    }
    return rows.withColumnsRenamed(renames)


def normalize(
    rows: DataFrame,
    required: Sequence[str] = REPORT_KEY,
    *,
    keep_period_text: bool = False,
    period_formats: Sequence[str] = (),
) -> DataFrame:
    """Cast reports to their standard types: ``period`` to date, IDs and name to string.

    An unparseable period becomes null, null IDs stay null, and other columns pass through.
    ``period_formats`` are datetime patterns for string periods that aren't in ISO 8601.
    """
    rows = require_columns(_rename_feed_fields(rows), required, "the raw table")
    period = col("period")
    period_type = rows.schema["period"].dataType
    facility_name = (
        col("facility_name") if "facility_name" in rows.columns else lit(None)
    )
    columns = {
        "period": period_to_date(rows.schema["period"], period_formats),
        "facility": col("facility").cast("string"),
        "facility_name": facility_name.cast("string"),
        "generator": col("generator").cast("string"),
    }
    if keep_period_text:
        columns["period_text"] = period.cast("string")
    metadata = {_PARSED_FROM_TEXT: True} if period_type == TEXT else {}
    return rows.withColumns(columns).withMetadata("period", metadata)


def is_valid() -> Column:
    """Return a predicate for normalized reports with non-null period, facility and generator."""
    return isnotnull("facility") & isnotnull("generator") & isnotnull("period")


def _prevent_repeated_parsing(reports: DataFrame) -> DataFrame:
    """Block predicate pushdown on ``period`` if it is parsed from a string.

    Spark would push each filter below the parsing and evaluate the parse again for that filter.
    It can't push one below a generator expression such as ``explode``.
    """
    if _PARSED_FROM_TEXT in reports.schema["period"].metadata:
        return reports.withColumn("period", explode(array("period")))
    return reports


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Drop normalized reports with a null period, facility or generator."""
    return drop_incomplete_rows(_prevent_repeated_parsing(reports), REPORT_KEY)


def _partition_by_month(reports: DataFrame) -> DataFrame:
    """Rebalance by month to enable file skipping. A large month may span several files."""
    return (
        reports.withColumn("_month", trunc("period", "month"))
        .hint("rebalance", "_month")
        .drop("_month")
    )


def _latest_epoch_day() -> Column:
    return unix_date(F.max("last_day"))


@dataclass(frozen=True)
class StoredKeys:
    """The existing keys and high-water mark that a merge checks incoming reports against.

    Attributes:
        masks: Bitmasks of each unit's reported days; see :func:`build_day_masks`.
        newest_day: The latest date of any row, valid or not, in days since the epoch.
    """

    masks: DataFrame
    newest_day: int | None

    @classmethod
    def of(cls, reports: DataFrame) -> "StoredKeys":
        """Compute the keys and high-water mark of normalized reports in a single scan."""
        masks, get_latest_day = observe_aggregate(
            build_day_masks(reports, UNIT_KEY, "period"), _latest_epoch_day()
        )
        return cls(materialize(masks), get_latest_day())

    def high_water_mark(self) -> Column:
        """Return the latest stored date, or null if there is none."""
        return date_from_unix_date(lit(self.newest_day))

    def mark(self, reports: DataFrame) -> DataFrame:
        """Add an ``is_stored`` flag that is true if a valid stored row has the same key."""
        return mark_known_days(reports, self.masks, UNIT_KEY, "period", "is_stored")

    def unseen(self, reports: DataFrame) -> DataFrame:
        """Return the valid reports whose key is not already stored."""
        new_reports = self.mark(filter_valid_reports(reports)).where(~col("is_stored"))
        return new_reports.select(*map(quoted, reports.columns))


class RawTable:
    """A snapshot of the raw table at a path, taken when it is opened.

    Loads commit new versions. A plain Parquet file or directory is read-only; loads go into a
    :meth:`working_copy` of it. Writes use optimistic concurrency: they fail if another writer has
    committed since the table was opened, so two loads can't insert the same key.

    From the first append on, each version includes a key index and the latest date, so merges
    don't scan stored rows. ``period_formats`` are datetime patterns for periods that another tool
    stored in a format other than ISO 8601; they are persisted in the table metadata.
    ``rows_written`` is the row count of the most recent write through this instance.
    """

    def __init__(
        self, spark: SparkSession, path: str, period_formats: Sequence[str] = ()
    ):
        self.path = path
        self.rows_written = 0
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._version = self._folder.latest()
        self._is_plain = not self._version.number and self._folder.has_foreign_files()
        self._keys: StoredKeys | None = None
        stored_formats = self._version.facts.get("period_formats", [])
        self._period_formats = list(period_formats) or stored_formats
        if self._version.number and self._period_formats != stored_formats:
            tables_without_index = {**self._version.tables, day_index.TABLE_NAME: []}
            self._version = replace(self._version, tables=tables_without_index)

    @classmethod
    def working_copy(
        cls,
        spark: SparkSession,
        source_path: str,
        path: str,
        period_formats: Sequence[str] = (),
    ) -> "RawTable":
        """Open the table at ``path``, creating it as a shallow clone of ``source_path`` if needed.

        No rows are copied: the new table references the source's files and never modifies them.
        They must be retained until a full load, backfill or compaction has replaced them.
        """
        table = cls(spark, path, period_formats)
        if not table.exists:
            source_table = cls(spark, source_path, period_formats).require()
            table._period_formats = source_table._period_formats
            table._commit(source_table._full_parts())
        return table

    @property
    def exists(self) -> bool:
        """Whether the table exists, even if it is empty."""
        return self._is_plain or self._version.number > 0

    def require(self) -> "RawTable":
        """Return this table, or raise ``TableNotFoundError`` if it doesn't exist."""
        if not self.exists:
            raise TableNotFoundError(f"no raw table is stored at {self.path}")
        return self

    def read(
        self, required: Sequence[str] = REPORT_KEY, *, keep_period_text: bool = False
    ) -> DataFrame:
        """Return all rows, normalized, or an empty DataFrame if the table doesn't exist.

        Raises if the table is unreadable or lacks a required column. Treating it as missing
        would let the next load overwrite the history.
        """
        options = {
            "keep_period_text": keep_period_text,
            "period_formats": self._period_formats,
        }
        return union_by_name(
            normalize(scan, required, **options) for scan in self._scans()
        )

    def keys(self) -> StoredKeys:
        """Return the stored keys from the index, falling back to a single table scan."""
        if self._index.exists:
            return StoredKeys(self._index.masks(), self._version.facts["newest_day"])
        self._keys = self._keys or StoredKeys.of(self.read())
        return self._keys

    def save_index(self) -> None:
        """Persist the key index if it is missing, so that no-op merges don't scan the table."""
        if self._version.number and not self._index.exists:
            keys = self.keys()
            self._commit(
                self._parts(), self._index.extended(keys.masks), keys.newest_day
            )

    def read_for_model(self) -> DataFrame:
        """Return the normalized rows, requiring that the table and all report columns exist."""
        return self.require().read(REPORT_COLUMNS)

    def added_since(self, baseline: "RawTable", schema: StructType) -> DataFrame:
        """Return the rows written since the ``baseline`` snapshot, in the given schema."""
        baseline_parts = set(baseline._parts())
        scans = self._folder.scans(
            [part for part in self._parts() if part not in baseline_parts]
        )
        return union_by_name([empty_table(self._spark, schema), *scans]).select(
            *schema.names
        )

    def replace(self, reports: DataFrame, *, in_day_order: bool = False) -> DataFrame:
        """Overwrite the table and return the written rows. The input may derive from this table.

        Set ``in_day_order`` to skip the shuffle if the rows are already partitioned in date order.
        """
        part = self._stage(reports if in_day_order else _partition_by_month(reports))
        self._commit([part])
        return self._folder.read_parts([part])

    def append(self, reports: DataFrame, *, in_day_order: bool = False) -> DataFrame:
        """Atomically append rows and return them as written. They may add new columns.

        Set ``in_day_order`` to skip the shuffle if the rows are already partitioned in date order.
        """
        keys = self.keys()
        part = self._stage(reports if in_day_order else _partition_by_month(reports))
        written_df = self._folder.read_parts([part])
        if not self.rows_written:
            return written_df
        masks, get_latest_day = observe_aggregate(
            build_day_masks(written_df, UNIT_KEY, "period"), _latest_epoch_day()
        )
        index = self._index.extended(
            masks if self._index.exists else keys.masks.union(masks)
        )
        latest_days = [
            day for day in (keys.newest_day, get_latest_day()) if day is not None
        ]
        self._commit([*self._parts(), part], index, max(latest_days, default=None))
        return written_df

    @property
    def _index(self) -> day_index.DayIndex:
        return day_index.DayIndex(self._folder, self._version, UNIT_KEY)

    def _stage(self, reports: DataFrame) -> Part:
        if self._is_plain:
            raise ConfigurationError(
                f"{self.path} holds files that this library didn't write; "
                "load into a working copy of it"
            )
        df, get_row_count = observe_aggregate(
            reports.sortWithinPartitions("period"), count("*")
        )
        part = self._folder.stage(_TABLE_NAME, df)
        self.rows_written = get_row_count() or 0
        return part

    def _commit(
        self,
        parts: Sequence[Part],
        index: Mapping[str, Sequence[Part]] | None = None,
        latest_day: int | None = None,
    ) -> None:
        tables = {_TABLE_NAME: parts, **(index or {day_index.TABLE_NAME: []})}
        metadata = {"newest_day": latest_day, "period_formats": self._period_formats}
        self._version, self._keys = (
            self._folder.commit(self._version, tables, **metadata),
            None,
        )

    def _parts(self) -> Sequence[Part]:
        return (
            self._folder.parts(_TABLE_NAME, self._version)
            if self._version.number
            else []
        )

    def _full_parts(self) -> list[Part]:
        if self._is_plain:
            return [
                Part(
                    str(self._folder.root),
                    read_table(self._spark, self.path).schema.json(),
                )
            ]
        return [
            Part(self._folder.path_of(part), part.schema_json) for part in self._parts()
        ]

    def _scans(self) -> list[DataFrame]:
        if self._is_plain:
            return [read_table(self._spark, self.path)]
        return self._folder.scans(self._parts()) or [
            empty_table(self._spark, REPORT_SCHEMA)
        ]
