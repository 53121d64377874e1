"""The star schema: two dimensions and the outage fact table, stored and read as one snapshot."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, year
from pyspark.sql.types import DataType, StructField, StructType

from idlewatt import schemas
from idlewatt.errors import TableNotFoundError
from idlewatt.functions.dates import period_to_date
from idlewatt.operators.joins import require_unique
from idlewatt.operators.rows import require_columns
from idlewatt.session import side_by_side
from idlewatt.sources.tables import read_table
from idlewatt.sources.versioned import Version, VersionedFolder

# The first column of each table is its primary key.
TABLE_SCHEMAS = {
    "dim_plant": schemas.DIM_PLANT_SCHEMA,
    "dim_date": schemas.DIM_DATE_SCHEMA,
    "fact_outage": schemas.FACT_OUTAGE_SCHEMA,
}

PLAIN_PARQUET_FILES = {table: f"{table}.parquet" for table in TABLE_SCHEMAS}

# The published fact table is partitioned by event start year.
START_YEAR = "start_year"


@dataclass(frozen=True)
class StarSchema:
    """The dimension and fact tables, with one row per unit, date and outage event respectively."""

    dim_plant: DataFrame
    dim_date: DataFrame
    fact_outage: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the three tables keyed by name."""
        return {table: getattr(self, table) for table in TABLE_SCHEMAS}

    def require_unique_keys(self) -> None:
        """Raise if a dimension has duplicate keys, which would fan out events in a join."""
        side_by_side(
            self.dim_plant.sparkSession,
            lambda: require_unique(self.dim_plant, ["plant_key"], "dim_plant"),
            lambda: require_unique(self.dim_date, ["date_key"], "dim_date"),
        )


@dataclass(frozen=True)
class Snapshot:
    """Identifies the tables at a point in time. ``stamp`` changes whenever a table does."""

    version: Version
    stamp: str


def with_day_range(events: DataFrame) -> DataFrame:
    """Add each event's date range as ``start_day`` and an exclusive ``end_day``."""
    start = col("outage_start")
    end = col("outage_end")
    return events.withColumns(
        {"start_day": start.cast("date"), "end_day": end.cast("date")}
    )


def with_warehouse_names(df: DataFrame) -> DataFrame:
    """Rename columns to their warehouse names, e.g. ``PlantKey`` and ``OutageStartTimestamp``."""
    return df.withColumnsRenamed(schemas.WAREHOUSE_NAMES)


def _cast_to_declared_type(field: StructField, target_type: DataType) -> Column:
    needs_date_conversion = field.dataType != target_type and target_type in (
        schemas.DATE,
        schemas.TIMESTAMP,
    )
    return (period_to_date(field) if needs_date_conversion else col(field.name)).cast(
        target_type
    )


def _conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Rename and cast an external table's columns to match the schema, skipping missing ones."""
    renames = {
        warehouse_name: name for name, warehouse_name in schemas.WAREHOUSE_NAMES.items()
    }
    df = require_columns(df.withColumnsRenamed(renames), schema.names[:1], table)
    present_fields = [field for field in schema if field.name in df.columns]
    return df.select(
        *[
            _cast_to_declared_type(df.schema[field.name], field.dataType).alias(
                field.name
            )
            for field in present_fields
        ]
    )


class StarFolder:
    """The directory that stores a star schema.

    Until a snapshot is published, reads fall back to the three plain Parquet tables named in
    ``plain_files``, so a star schema built by another tool can be queried in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        plain_files: Mapping[str, str] = PLAIN_PARQUET_FILES,
    ):
        self.versions = VersionedFolder(spark, root)
        self._spark = spark
        self._plain = {
            table: self.versions.root / name for table, name in plain_files.items()
        }

    @property
    def exists(self) -> bool:
        """Whether the directory contains a star schema."""
        is_published = self.versions.latest().number > 0
        return is_published or all(
            location.exists() for location in self._plain.values()
        )

    def snapshot(self) -> Snapshot:
        """Identify the current snapshot without reading any rows."""
        version = self.versions.latest()
        if version.number:
            paths = (part.path for parts in version.tables.values() for part in parts)
            return Snapshot(version, " ".join(paths))
        missing_tables = [
            table for table, location in self._plain.items() if not location.exists()
        ]
        if missing_tables:
            raise TableNotFoundError(
                f"{', '.join(missing_tables)} not found in {self.versions.root}; build the star first"
            )
        return Snapshot(
            version,
            " ".join(location.fingerprint() for location in self._plain.values()),
        )

    def read(self, snapshot: Snapshot | None = None) -> StarSchema:
        """Read the three tables of a snapshot, by default the current one."""
        return self._read((snapshot or self.snapshot()).version)

    def read_for_joins(self, snapshot: Snapshot) -> StarSchema:
        """Read a snapshot whose dimension keys are guaranteed to be unique.

        A published snapshot was validated on write, and its fact table keeps :data:`START_YEAR`
        for partition pruning. Externally written files are validated on read.
        """
        star = StarSchema(
            **{
                table: self._read_table(table, snapshot.version)
                for table in TABLE_SCHEMAS
            }
        )
        if not snapshot.version.number:
            star.require_unique_keys()
        return star

    def publish(
        self,
        star: StarSchema,
        *,
        check_keys: bool = True,
        on_written: Callable[[str], None] | None = None,
    ) -> StarSchema:
        """Atomically replace all three tables and return them as written.

        Readers rely on unique dimension keys, so disable ``check_keys`` only if the keys are
        unique by construction.
        """
        if check_keys:
            star.require_unique_keys()
        typed_tables = {
            table: df.to(TABLE_SCHEMAS[table]) for table, df in star.tables().items()
        }
        fact_df = typed_tables["fact_outage"].withColumn(
            START_YEAR, year("outage_start")
        )
        typed_tables["fact_outage"] = fact_df.sortWithinPartitions(
            START_YEAR, "outage_start"
        )
        return self._read(
            self.versions.publish(typed_tables, {"fact_outage": START_YEAR}, on_written)
        )

    def _read(self, version: Version) -> StarSchema:
        tables = {table: self._read_table(table, version) for table in TABLE_SCHEMAS}
        return StarSchema(
            **{table: df.drop(START_YEAR) for table, df in tables.items()}
        )

    def _read_table(self, table: str, version: Version) -> DataFrame:
        if version.number:
            return self.versions.read(table, version)
        df = read_table(self._spark, str(self._plain[table]))
        return _conform_to_schema(df, TABLE_SCHEMAS[table], table)
