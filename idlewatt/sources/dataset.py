"""Access to the directory of input tables that the named queries read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from idlewatt import schemas
from idlewatt.session import make_scratch_path
from idlewatt.sources.raw_table import RawTable, normalize, filter_valid_reports
from idlewatt.sources.star import StarSchema, StarFolder
from idlewatt.sources.tables import read_landing_stream, read_table

_STAR_FILES = {
    "dim_plant": "star_plants.parquet",
    "dim_date": "star_dates.parquet",
    "fact_outage": "star_outages.parquet",
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables stored at ``<folder>/<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table, which may be a file or a directory."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def raw_table(self) -> RawTable:
        """Open the stored raw table."""
        return RawTable(self.spark, self.path("raw_outages"))

    def raw_working_copy(self) -> str:
        """Return a scratch path holding a working copy of the raw table, if that table exists."""
        source_table = self.raw_table()
        copy_path = make_scratch_path(self.spark, "raw")
        if source_table.exists:
            RawTable.working_copy(self.spark, source_table.path, copy_path)
        return copy_path

    def raw_rows(self) -> DataFrame:
        """Read and normalize all stored reports."""
        return self.raw_table().read_for_model()

    def reports(self) -> DataFrame:
        """Read the stored reports with a non-null period, facility and generator."""
        return filter_valid_reports(self.raw_rows())

    def arrivals(self) -> DataFrame:
        """Read and normalize the landed batches of reports that have not been merged yet."""
        return normalize(self._read("outage_arrivals", schemas.ARRIVAL_SCHEMA))

    def arrival_stream(self) -> DataFrame:
        """Read the landed reports as a stream."""
        return read_landing_stream(
            self.spark, self.path("outage_arrivals"), schemas.ARRIVAL_SCHEMA
        )

    def runs(self) -> DataFrame:
        """Read the ingestion runs with their settings."""
        return self._read("ingest_runs", schemas.RUN_SCHEMA)

    def answers(self) -> DataFrame:
        """Read the feed's response to each page request."""
        return self._read("feed_pages", schemas.RESPONSE_SCHEMA)

    def answer_stream(self) -> DataFrame:
        """Read the feed's responses as a stream."""
        return read_landing_stream(
            self.spark, self.path("feed_pages"), schemas.RESPONSE_SCHEMA
        )

    def plants(self) -> DataFrame:
        """Read the published plant dimension, which has one row per unit."""
        return self._read("star_plants", schemas.DIM_PLANT_SCHEMA)

    def dates(self) -> DataFrame:
        """Read the published date dimension."""
        return self._read("star_dates", schemas.DIM_DATE_SCHEMA)

    def outages(self) -> DataFrame:
        """Read the published outage fact table."""
        return self._read("star_outages", schemas.FACT_OUTAGE_SCHEMA)

    def star(self) -> StarSchema:
        """Read the three published star schema tables."""
        return StarSchema(self.plants(), self.dates(), self.outages())

    def star_folder(self) -> StarFolder:
        """Open the published tables for serving."""
        return StarFolder(self.spark, self.folder, _STAR_FILES)

    def requests(self) -> DataFrame:
        """Read the client requests for pages of outage events."""
        return self._read("data_requests", schemas.REQUEST_SCHEMA)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path(table), schema)
