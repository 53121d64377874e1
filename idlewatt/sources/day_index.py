"""A persisted index of the days present per key, kept in sync with a table in the same folder."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from idlewatt.operators.day_runs import merge_day_masks
from idlewatt.sources.versioned import Part, Version, VersionedFolder

TABLE_NAME = "day_index"

MAX_PARTS = 16


@dataclass(frozen=True)
class DayIndex:
    """The day bitmasks in one version of a folder; see ``operators.day_runs.build_day_masks``."""

    folder: VersionedFolder
    version: Version
    keys: Sequence[str]

    @property
    def exists(self) -> bool:
        """Whether the version has an index."""
        return bool(self.version.tables.get(TABLE_NAME))

    def masks(self) -> DataFrame:
        """Read the day bitmasks. There may be multiple rows per key and block."""
        return self.folder.read(TABLE_NAME, self.version)

    def extended(self, masks: DataFrame) -> dict[str, list[Part]]:
        """Stage additional masks and return the index's parts for the next commit.

        The first part holds the history and is never rewritten. Later parts are compacted into
        one whenever the total exceeds ``MAX_PARTS``.
        """
        parts = [*self.version.tables.get(TABLE_NAME, []), self._stage(masks)]
        if len(parts) > MAX_PARTS:
            parts[1:] = [
                self._stage(
                    merge_day_masks(self.folder.read_parts(parts[1:]), self.keys)
                )
            ]
        return {TABLE_NAME: parts}

    def _stage(self, masks: DataFrame) -> Part:
        # Cluster by block so that lookups filtering on it can skip other files and Parquet pages.
        clustered_df = masks.hint("rebalance", "block").sortWithinPartitions("block")
        return self.folder.stage(TABLE_NAME, clustered_df)
