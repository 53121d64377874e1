"""Atomic multi-table commits, which plain Parquet directories don't support.

Spark stages each table in its own directory. A small manifest listing those directories is
written last, and readers use the latest manifest::

    <root>/data/<table>-<random>/...
    <root>/_versions/0000000007.json

Partial writes are never visible, and nothing is overwritten or deleted, so a reader can always
finish reading the version it started with.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from idlewatt.errors import ConcurrentWriteError, ConfigurationError, TableNotFoundError
from idlewatt.operators.rows import union_by_name
from idlewatt.session import side_by_side
from idlewatt.sources.files import Location

DATA_FOLDER = "data"
MANIFEST_FOLDER = "_versions"
PROGRESS_FOLDER = "_stream"

_METADATA = "_facts"


@dataclass(frozen=True)
class Part:
    """The output of a single write. A relative path is resolved against the root."""

    path: str
    schema_json: str


@dataclass(frozen=True)
class Version:
    """The parts of each table as of one commit, plus the commit metadata in ``facts``.

    Version 0 means that nothing has been published.
    """

    number: int = 0
    tables: Mapping[str, Sequence[Part]] = field(default_factory=dict)
    facts: Mapping[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A directory of tables that one writer at a time atomically overwrites or appends to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def has_foreign_files(self) -> bool:
        """Return whether the root contains files written by another tool."""
        managed_folders = (DATA_FOLDER, MANIFEST_FOLDER, PROGRESS_FOLDER)
        return any(name not in managed_folders for name in self.root.names())

    def latest(self) -> Version:
        """Return the latest committed version."""
        name = (self.root / MANIFEST_FOLDER).last_name("*.json")
        return self._version(int(name.removesuffix(".json"))) if name else Version()

    def stage(
        self,
        table: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
        **options: str,
    ) -> Part:
        """Write rows to a new part, which is invisible to readers until it is committed."""
        part = Part(f"{DATA_FOLDER}/{table}-{uuid.uuid4().hex}", rows.schema.json())
        rows.write.save(
            self.path_of(part), file_format, partitionBy=partition_by, **options
        )
        return part

    def staged_pattern(self, table: str) -> str:
        """Return a glob pattern matching all of a table's parts, committed or not."""
        return f"{self.root}/{DATA_FOLDER}/{table}-*"

    def commit(
        self,
        base_version: Version,
        tables: Mapping[str, Sequence[Part]],
        **metadata: Any,
    ) -> Version:
        """Commit the parts as a new version. Raises if ``base_version`` is no longer the latest."""
        if not set(tables).issuperset(base_version.tables):
            raise ConfigurationError(
                f"{self.root} holds other tables: {sorted(base_version.tables)}"
            )
        version = Version(base_version.number + 1, tables, metadata)
        manifest = {
            table: [asdict(part) for part in parts] for table, parts in tables.items()
        }
        manifest_json = json.dumps({**manifest, _METADATA: metadata}, indent=1)
        if not self._manifest(version.number).create_text(manifest_json):
            raise ConcurrentWriteError(
                f"version {version.number} of {self.root} already exists"
            )
        return version

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
        on_written: Callable[[str], None] | None = None,
    ) -> Version:
        """Atomically replace all tables.

        Tables are staged concurrently, or sequentially if an ``on_written`` callback is given.
        """

        def stage_table(table: str) -> list[Part]:
            part = self.stage(
                table, tables[table], partition_by=(partition_by or {}).get(table)
            )
            if on_written:
                on_written(table)
            return [part]

        base_version = self.latest()
        tasks = [partial(stage_table, table) for table in tables]
        staged_parts = (
            [task() for task in tasks]
            if on_written
            else side_by_side(self.spark, *tasks)
        )
        return self.commit(base_version, dict(zip(tables, staged_parts)))

    def parts(self, table: str, version: Version | None = None) -> Sequence[Part]:
        """Return a table's parts at the given version, by default the latest."""
        parts = (version or self.latest()).tables.get(table)
        if not parts:
            raise TableNotFoundError(f"no table {table} is published in {self.root}")
        return parts

    def read(self, table: str, version: Version | None = None) -> DataFrame:
        """Read a table at the given version, by default the latest."""
        return self.read_parts(self.parts(table, version))

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read Parquet parts as a single DataFrame."""
        return union_by_name(self.scans(parts))

    def scans(self, parts: Sequence[Part]) -> list[DataFrame]:
        """Read Parquet parts with one scan per distinct schema."""
        paths_by_schema = defaultdict(list)
        for part in parts:
            paths_by_schema[part.schema_json].append(self.path_of(part))
        return [
            self.spark.read.schema(
                StructType.fromJson(json.loads(schema_json))
            ).parquet(*paths)
            for schema_json, paths in paths_by_schema.items()
        ]

    def path_of(self, part: Part) -> str:
        """Return the full path of a part, which any reader can open."""
        return str(self.root / part.path)

    def superseded_paths(self, retained_versions: int = 2) -> list[str]:
        """List the data directories not referenced by the latest ``retained_versions`` versions.

        Deletion is left to the caller, who must ensure no job or working copy still needs them.
        """
        if retained_versions < 1:
            raise ConfigurationError("at least the newest version must be kept")
        latest_number = self.latest().number
        if not latest_number:
            raise TableNotFoundError(f"nothing is published in {self.root}")
        referenced_paths = {
            part.path
            for number in range(
                latest_number, max(latest_number - retained_versions, 0), -1
            )
            for parts in self._version(number).tables.values()
            for part in parts
        }
        data_paths = (
            f"{DATA_FOLDER}/{name}" for name in (self.root / DATA_FOLDER).names()
        )
        return [
            str(self.root / path)
            for path in sorted(data_paths)
            if path not in referenced_paths
        ]

    def _manifest(self, number: int) -> Location:
        return self.root / f"{MANIFEST_FOLDER}/{number:010d}.json"

    def _version(self, number: int) -> Version:
        manifest = json.loads(self._manifest(number).read_text())
        metadata = manifest.pop(_METADATA, {})
        tables = {
            table: [Part(**part) for part in parts] for table, parts in manifest.items()
        }
        return Version(number, tables, metadata)


def replace_table(rows: DataFrame, root: str, table: str) -> DataFrame:
    """Publish rows as the only table under ``root`` and return them as written."""
    folder = VersionedFolder(rows.sparkSession, root)
    return folder.read(table, folder.publish({table: rows}))
