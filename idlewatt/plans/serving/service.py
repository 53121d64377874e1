"""Query service for individual requests against a published star schema."""

import threading

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from idlewatt.plans.serving.paging import (
    DEFAULT_LIMIT,
    Page,
    validate_pagination,
    paginate,
)
from idlewatt.plans.serving.view import OutageFilter, build_joined_view
from idlewatt.sources.star import Snapshot, StarSchema, StarFolder

NO_FILTER = OutageFilter()


class OutageService:
    """Serves the joined view of a folder's star schema, reloading it when it is republished.

    With ``cache``, the view is persisted on the executors until the snapshot changes, which suits
    repeated queries on data that fits there. Without it, each query pushes its filters down to the
    file scan. In both modes, a snapshot is opened and its keys are validated only once.
    """

    def __init__(self, folder: StarFolder, *, cache: bool = True):
        self._folder = folder
        self._cache = cache
        self._lock = threading.RLock()
        self._snapshot: Snapshot | None = None
        self._star: StarSchema | None = None
        self._cached: DataFrame | None = None

    def view(self, where: OutageFilter = NO_FILTER) -> DataFrame:
        """Return the joined view of the current snapshot, optionally filtered."""
        with self._lock:
            snapshot = self._folder.snapshot()
            if snapshot != self._snapshot:
                star = self._folder.read_for_joins(snapshot)
                self.close()
                self._snapshot, self._star = snapshot, star
            view_df = (
                self._cached_view()
                if self._cache
                else build_joined_view(where.prune(self._star))
            )
        return where.apply(view_df)

    def query(
        self, where: OutageFilter = NO_FILTER, page: int = 1, limit: int = DEFAULT_LIMIT
    ) -> Page:
        """Return one page of matching events, sorted newest first, with the total match count."""
        validate_pagination(page, limit)
        return paginate(self.view(where), page, limit)

    def close(self) -> None:
        """Unpersist the cached view. Previously returned results remain readable from the files."""
        with self._lock:
            if self._cached is not None:
                self._cached.unpersist()
            self._snapshot = self._star = self._cached = None

    def _cached_view(self) -> DataFrame:
        if self._cached is None:
            # Spark matches cached plans by path. The stamp distinguishes files rewritten in place.
            stamp = lit(self._snapshot.stamp)
            self._cached = build_joined_view(self._star).withColumn("_snapshot", stamp)
        if not self._cached.storageLevel.useMemory:
            self._cached.persist()
        return self._cached.drop("_snapshot")
