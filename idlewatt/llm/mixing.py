"""Weighted mixing of data sources using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, and the resulting stream is split into
fixed-size blocks. Slot ``i`` of the mixture is assigned to the source whose cumulative weight
interval contains the ``i``-th van der Corput point, and a source's ``k``-th slot holds its ``k``-th
block. Any contiguous range of the mixture therefore matches each source's share to within a few
blocks.

All data stays distributed, including the table of sources.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    conv,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    reverse,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from idlewatt.errors import ConfigurationError
from idlewatt.llm.documents import (
    pack,
    row_key,
    get_shuffle_partitions,
    unpack,
    word_count,
)
from idlewatt.operators.joins import lookup_join
from idlewatt.operators.numbering import add_row_numbers
from idlewatt.operators.prefix import exclusive_prefix_sum
from idlewatt.operators.rows import replicate_rows
from idlewatt.session import materialize

BLOCK_TOKENS = 2048

_POINTS_PER_BUCKET = 256

# Duplicate rows share a join key. Above this count, splitting the skewed key is worth an extra
# shuffle.
_MANY_COPIES = 1000


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _key() -> Column:
    return row_key("text", isnull("text"), "source")


@dataclass(frozen=True)
class DataMixture:
    """A block schedule and the tables it was derived from.

    ``pieces`` has one row per document segment in a block: the block's ``slot``, the segment's
    ``offset`` in the block, the document's ``key`` and ``copy``, the ``epoch``, and the segment's
    ``start`` and ``length`` in tokens. Slots define the block order and are not contiguous.
    """

    pieces: DataFrame
    sizes: DataFrame
    sources: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and tokens used (``taken``), with its source's totals."""
        token_usage = self.pieces.groupBy("key", "copy").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        doc_usage = self.sizes.join(token_usage, ["key", "copy"], "left")
        return lookup_join(doc_usage, self.sources, ["origin"], "inner").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "origin.source",
            "first_slot",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return whole documents in mixture order, once for each epoch that samples them.

        A document that crosses the end of its source's quota is included if at least half fits.
        """
        selected = (
            self.pieces.groupBy("key", "copy", "epoch", "size")
            .agg(
                F.sum("length").alias("taken"),
                F.min(struct("slot", "offset")).alias("place"),
            )
            .where(2 * col("taken") >= col("size"))
            .select("key", "place")
        )
        texts = pack(docs, key=_key()).dropDuplicates(["key"])
        is_balanced = self.sizes.where(col("copy") == _MANY_COPIES).isEmpty()
        mixed = (
            texts.join(selected, "key")
            if is_balanced
            else lookup_join(selected, texts, ["key"], "inner")
        )
        return unpack(mixed.orderBy("place"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    ranked = add_row_numbers(sources, [col("source").asc_nulls_last()], "rank")
    weight = lit([float(weight) for weight in cycle])[(col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def _allocate_token_budget(
    sources: DataFrame, total_ratio: float, max_epochs: float
) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess over a source's cap."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        remaining_budget = F.sum(
            col("source_size") * float(total_ratio) - when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def _schedule_blocks(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each source.

    The first 2^m van der Corput points, scaled by 2^m, are the bit-reversed integers below 2^m.
    Each source is assigned a range of those integers equal in length to its block count, so it
    gets exactly that many slots. Points beyond the last source's range leave their slots empty.
    """
    n_blocks = _integer_divide(col("quota") + block_tokens - 1, block_tokens)
    block_counts = sources.select("origin", n_blocks.alias("n")).where(col("n") > 0)
    ranked = add_row_numbers(block_counts, ["origin"], "rank")
    n_bits = max((ranked.agg(F.sum("n")).first()[0] or 0) - 1, 1).bit_length()
    source_ranges = exclusive_prefix_sum(ranked, [], "rank", {"low": col("n")})
    low = col("low")
    high = col("low") + col("n") - 1
    buckets = sequence(
        _integer_divide(low, _POINTS_PER_BUCKET),
        _integer_divide(high, _POINTS_PER_BUCKET),
    )

    point = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    slots = (
        sources.sparkSession.range(1 << n_bits)
        .select(col("id").alias("slot"), point.alias("point"))
        .withColumn("bucket", _integer_divide(col("point"), _POINTS_PER_BUCKET))
        .join(source_ranges.withColumn("bucket", explode(buckets)), "bucket")
        .where(col("point").between(low, high))
        .select("origin", "slot")
    )
    return exclusive_prefix_sum(
        slots, ["origin"], "slot", {"block": lit(1)}, 1 << (n_bits + 1) // 2
    )


def _split_into_blocks(
    sizes: DataFrame,
    sources: DataFrame,
    block_tokens: int,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Split each source's shuffled stream, up to its quota, into per-block document segments."""
    epoch_start = col("epoch") * col("source_size")
    epoch_docs = (
        lookup_join(sizes.where(col("size") > 0), sources, ["origin"], "inner")
        .withColumn("epoch", explode(sequence(lit(0), lit(math.ceil(max_epochs) - 1))))
        .where(epoch_start < col("quota"))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key", "copy"))
    )
    # Split each source's prefix sum into several hash ranges per shuffle partition.
    range_width = 2.0**64 / (4 * get_shuffle_partitions(sizes.sparkSession))
    doc_offsets = exclusive_prefix_sum(
        epoch_docs, ["origin", "epoch"], "draw", {"before": col("size")}, range_width
    )

    doc_start = epoch_start + col("before")
    doc_end = least(doc_start + col("size"), col("quota"))
    blocks = sequence(
        _integer_divide(doc_start, block_tokens),
        _integer_divide(doc_end - 1, block_tokens),
    )
    block_start = col("block") * block_tokens
    segment_start = greatest(doc_start, block_start)
    return (
        doc_offsets.where(doc_start < doc_end)
        .withColumn("block", explode(blocks))
        .select(
            "origin",
            "block",
            (segment_start - block_start).alias("offset"),
            "key",
            "copy",
            "size",
            "epoch",
            (segment_start - doc_start).alias("start"),
            (least(doc_end, block_start + block_tokens) - segment_start).alias(
                "length"
            ),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_ratio: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataMixture:
    """Build a mixture of ``total_ratio`` times the corpus's tokens, allocated by source weight.

    ``weights`` has the columns ``source`` and ``weight``. ``size`` is a document's token count and
    defaults to its word count. Each source is capped at ``max_epochs`` epochs, and any shortfall
    is redistributed to the other sources. Each source contributes its target rounded to whole
    tokens, so only its last block can be partial. The result is deterministic for a given seed,
    regardless of partitioning.

    A null source is treated like any other source. Sources without a positive weight and
    documents with a null or zero size contribute nothing. Rows with the same id, text and source
    are separate documents, distinguished by ``copy``. Empty input returns an empty mixture.
    """
    if total_ratio < 0 or max_epochs <= 0 or block_tokens < 1:
        raise ConfigurationError(
            "the ratio can't be negative; epochs and blocks must be positive"
        )
    n_tokens = greatest((word_count() if size is None else size).cast("long"), lit(0))
    distinct_rows = (
        docs.select(
            _key().alias("key"),
            _source_join_key().alias("origin"),
            n_tokens.alias("size"),
        )
        .groupBy("key", "origin")
        .agg(F.max("size").alias("size"), count("*").alias("copies"))
    )
    sizes = materialize(replicate_rows(distinct_rows, "copies", "copy"))

    source_weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    weighted_sources = materialize(
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    sources = _allocate_token_budget(weighted_sources, total_ratio, max_epochs).select(
        "origin", "source_size", "target", F.round("target").cast("long").alias("quota")
    )
    blocks = _split_into_blocks(sizes, sources, block_tokens, max_epochs, seed)
    segments = blocks.join(_schedule_blocks(sources, block_tokens), ["origin", "block"])
    return DataMixture(
        segments.withColumn("source", col("origin.source")).drop("origin"),
        sizes,
        sources,
    )
