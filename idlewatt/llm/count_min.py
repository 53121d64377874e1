"""A distributed count-min sketch of n-grams that scales with the corpus and is never broadcast.

A fixed-size sketch saturates as the corpus grows, until every n-gram appears to be a duplicate.
This sketch is sized to the corpus and stays distributed:

1. Documents are hash-partitioned into *blocks* of similar size. Each block sketches its own n-grams
   and sends its non-zero counters to the *shards* that own them, at about two bytes per counter.
2. Each shard sums the counters across blocks and returns to each block the totals of those it sent.
3. A block estimates an n-gram's count as the minimum of its counters, which never underestimates.

Counters are pre-aggregated within each block, so frequent n-grams do not cause shard skew.
The sketch is from Cormode and Muthukrishnan, "An Improved Data Stream Summary" (2005).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from idlewatt.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix_hash,
    find_run_offsets,
)
from idlewatt.llm.documents import get_shuffle_partitions, text_or_empty
from idlewatt.llm.varints import (
    pack_ascending,
    pack_numbers,
    unpack_ascending,
    unpack_numbers,
)
from idlewatt.operators.joins import broadcast_if_small, lookup_join
from idlewatt.operators.rows import replicate_rows
from idlewatt.session import materialize

MIN_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 64 << 20
DEPTH = 2

# This much text updates about 64 counters, enough to amortize the overhead of a shuffle record.
_TEXT_BYTES_PER_SHUFFLE_RECORD = 192

Estimator = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SketchShape:
    """Sketch layout: :data:`DEPTH` rows, each with ``shards`` shards of ``shard_width`` counters."""

    shards: int
    shard_width: int

    def counters(self, hashes: np.ndarray, row: int) -> np.ndarray:
        """Map each hash to its counter in ``row``, as a flat index across all sketch rows."""
        width = self.shards * self.shard_width
        return (mix_hash(hashes, row) % np.uint64(width)).view(np.int64) + row * width

    def sketch(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Count a block's hashes and return the non-zero counters as one record per shard."""
        tables = []
        for row in range(DEPTH):
            counters, counts = np.unique(self.counters(hashes, row), return_counts=True)
            shard_ids, local_indices = np.divmod(counters, self.shard_width)
            offsets = find_run_offsets(shard_ids)
            columns = {
                "shard": shard_ids[offsets[:-1]],
                "block": np.full(len(offsets) - 1, block_id),
                "places": pack_ascending(local_indices, offsets),
                "counts": pack_numbers(counts, offsets),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    def merge(self, sketches: pa.Table) -> pa.Table:
        """Sum one shard's counters and return each block's totals as one-byte ``ceil(log2)``."""
        local_indices, offsets = unpack_ascending(sketches["places"])
        _, inverse = np.unique(local_indices, return_inverse=True)
        totals = np.bincount(inverse, unpack_numbers(sketches["counts"])[0])
        log_counts = np.ceil(np.log2(totals)).astype(np.uint8)
        packed_log_counts = to_binary_array(log_counts[inverse], offsets)
        return sketches.select(["shard", "block"]).append_column(
            "levels", packed_log_counts
        )

    def estimate(self, merged_counts: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the corpus-wide count of each hash that a block sketched."""
        log_counts, _ = flatten_bytes(merged_counts.sort_by("shard")["levels"])
        min_log_counts = np.full(len(hashes), 62, np.uint8)
        for row in range(DEPTH):
            distinct_counters, inverse = np.unique(
                self.counters(hashes, row), return_inverse=True
            )
            min_log_counts = np.minimum(min_log_counts, log_counts[inverse])
            log_counts = log_counts[len(distinct_counters) :]
        return np.int64(1) << min_log_counts


def get_block_id(block: pa.Table) -> int:
    """Return the id of a block of documents."""
    return block["block"][0].as_py()


def choose_block_size(corpus_bytes: int) -> int:
    """Scale block size with the square root of corpus size, as each block writes to every shard."""
    target_bytes = math.isqrt(corpus_bytes * _TEXT_BYTES_PER_SHUFFLE_RECORD)
    return min(max(target_bytes, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES)


def _spread_duplicate_rows(texts: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Assign a distinct partition key (``lot``) to each duplicate row with a skewed key.

    Identical rows are indistinguishable, so a salt would not be stable across task retries. They
    are instead counted before any shuffle, then replicated with a copy number.
    """
    row_counts = (
        lookup_join(texts, skewed_keys, ["lot"], "left_semi")
        .groupBy(*texts.columns)
        .count()
    )
    copies = replicate_rows(materialize(row_counts), "count", "copy")
    rekeyed = copies.withColumn("lot", xxhash64("lot", "copy")).drop("copy")
    return lookup_join(texts, skewed_keys, ["lot"], "left_anti").unionByName(rekeyed)


class DocumentBlocks:
    """Documents hash-partitioned into blocks of about ``block_bytes`` of text, for multiple passes.

    All passes in a job reuse the same shuffle. Duplicate texts are distributed across blocks by
    document id, or by copy number if one row is repeated often enough to fill a block. Block
    assignment is deterministic. Each block has the columns ``block``, ``doc_id``, ``content`` (a
    hash of the text) and ``text``.

    A task needs about 30 times ``block_bytes`` of memory. The default block size comes from
    :func:`choose_block_size`.
    """

    def __init__(self, docs: DataFrame, block_bytes: int | None = None):
        texts = docs.select(
            col("doc_id").cast("long"),
            xxhash64("text").alias("content"),
            text_or_empty().alias("text"),
        ).withColumn("lot", xxhash64("doc_id", "content"))
        key_stats = texts.groupBy("lot").agg(
            count("*").alias("rows"), F.sum(octet_length("text") + 16).alias("bytes")
        )
        is_skewed = (col("rows") > 1) & (
            col("bytes") > (block_bytes or MIN_BLOCK_BYTES)
        )
        total_bytes_expr = coalesce(F.sum("bytes"), lit(1))
        total_bytes, n_skewed = key_stats.agg(
            total_bytes_expr, count_if(is_skewed)
        ).first()
        if n_skewed:
            skewed_keys = materialize(key_stats.where(is_skewed).select("lot"))
            texts = _spread_duplicate_rows(
                texts, broadcast_if_small(skewed_keys, n_skewed)
            )

        min_blocks = math.ceil(
            total_bytes / (block_bytes or choose_block_size(total_bytes))
        )
        self.count = max(min_blocks, get_shuffle_partitions(docs.sparkSession))
        self._rows = texts.select(
            pmod("lot", lit(self.count)).alias("block"), "*"
        ).drop("lot")
        # Each sketch row has one counter per byte of text, for a load factor of about 1/6.
        n_shards = math.ceil(self.count / DEPTH)
        self._shape = SketchShape(n_shards, math.ceil(total_bytes / n_shards))

    def meet(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``other`` on ``block`` and apply ``func`` to each group."""
        cogrouped = self._rows.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, other_rows: func(block, other_rows), schema
        )

    def with_estimates(
        self,
        hash_items: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, Estimator], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Sketch the hashes from ``hash_items`` across all blocks, then apply ``func`` per block.

        ``func`` also receives a count estimator, which must be called with the same set of hashes
        that ``hash_items`` returned for that block.
        """
        shape = self._shape
        sketches = self._rows.groupBy("block").applyInArrow(
            lambda block: shape.sketch(get_block_id(block), hash_items(block)),
            "shard long, block long, places binary, counts binary",
        )
        merged_counts = sketches.groupBy("shard").applyInArrow(
            lambda shard: shape.merge(shard), "shard long, block long, levels binary"
        )
        return self.meet(
            merged_counts,
            lambda block, counts: func(
                block, lambda hashes: shape.estimate(counts, hashes)
            ),
            schema,
        )
