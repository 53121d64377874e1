"""Streaming jobs that ingest reports into the raw table and refresh the star schema."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from idlewatt.plans.ingest.merges import insert_unseen
from idlewatt.plans.model.build import publish_star
from idlewatt.session import side_by_side
from idlewatt.sources.raw_table import RawTable, is_valid, normalize
from idlewatt.streaming.runner import start_foreach_batch

logger = logging.getLogger(__name__)


def _merge_batch(batch_df: DataFrame, batch_id: int, raw_path: str) -> None:
    inserted_count, invalid_count = side_by_side(
        batch_df.sparkSession,
        lambda: insert_unseen(batch_df, raw_path, keep_index=True).count(),
        batch_df.where(~is_valid()).count,
    )
    logger.info(
        "batch %d added %d rows and dropped %d invalid ones",
        batch_id,
        inserted_count,
        invalid_count,
    )


def start_raw_ingest_stream(
    arrivals: DataFrame, raw_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that inserts each micro-batch's new keys into the raw table.

    The table is the only state, so replays are idempotent: existing keys are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_batch(batch_df, batch_id, raw_path)

    return start_foreach_batch(
        normalize(arrivals), process_batch, raw_path, trigger_interval
    )


def start_star_refresh_stream(
    arrivals: DataFrame,
    raw_path: str,
    star_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that inserts new keys into the raw table and republishes the star schema.

    Dense surrogate keys require a full rebuild per batch, so choose a trigger interval that allows
    for one. A batch that inserts nothing still publishes, because it may be the replay of a batch
    that failed between loading and publishing.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_batch(batch_df, batch_id, raw_path)
        publish_star(RawTable(batch_df.sparkSession, raw_path).read(), star_path)

    return start_foreach_batch(
        normalize(arrivals), process_batch, star_path, trigger_interval
    )
