"""Exact substring deduplication with a count-min sketch prefilter.

Most word windows are unique. The sketch rules out nearly all of those at a few bytes each, so only
the remaining candidates are shuffled with their digests and grouped exactly. A count-min sketch
never underestimates, so no duplicate is missed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from idlewatt.errors import ConfigurationError
from idlewatt.llm.arrays import (
    WordSpans,
    to_binary_array,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_run_offsets,
    to_struct_array,
    rolling_hashes,
)
from idlewatt.llm.count_min import DocumentBlocks, Estimator, get_block_id
from idlewatt.llm.varints import (
    pack_ascending,
    pack_numbers,
    unpack_ascending,
    unpack_numbers,
)

WINDOW_WORDS = 20

_CANDIDATE_SCHEMA = (
    "shard long, block long, high array<long>, low array<int>, doc_ids array<long>, "
    "starts binary, words binary, repeats binary"
)
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>"
)


def _mark_later_occurrences(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose digest also occurs at a smaller ``(doc_id, start)``."""
    order = np.lexsort((starts, doc_ids, low, high))
    group_offsets = find_run_offsets(high[order], low[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(order[group_offsets[:-1]], np.diff(group_offsets))
    return (doc_ids != doc_ids[first_indices]) | (starts != starts[first_indices])


def _deduplicate_rows(block: pa.Table) -> pa.Table:
    """Return the distinct rows of a block, with their occurrence counts in ``copies``.

    Rows are sorted so that word indices are stable across passes and task retries.
    """
    id_ranks, text_ranks = (
        pc.rank(block[name], tiebreaker="min").to_numpy() for name in ("doc_id", "text")
    )
    order = np.lexsort((text_ranks, id_ranks))
    run_offsets = find_run_offsets(id_ranks[order], text_ranks[order])
    return block.take(order[run_offsets[:-1]]).append_column(
        "copies", pa.array(np.diff(run_offsets))
    )


def _hash_windows(block: pa.Table, window_words: int) -> np.ndarray:
    words = WordSpans(block["text"])
    return rolling_hashes(words.hashes()[0], window_words)[
        words.windows(window_words)[0]
    ]


def _find_candidate_windows(
    block: pa.Table, estimate: Estimator, window_words: int, num_shards: int
) -> pa.Table:
    """Find candidate duplicate windows and assign them to shards by their 128-bit digests.

    Only the first occurrence of a digest in a block is emitted. Later ones are known duplicates,
    so they go in ``repeats`` without a digest, distributed evenly across the output rows.
    """
    block = _deduplicate_rows(block)
    words = WordSpans(block["text"])
    first_words, row_indices = words.windows(window_words)
    high, low = (
        rolling_hashes(lane, window_words)[first_words] for lane in words.hashes(2)
    )
    is_candidate = estimate(high) > 1
    first_words, row_indices, high, low = (
        values[is_candidate] for values in (first_words, row_indices, high, low)
    )
    doc_ids = pc.fill_null(block["doc_id"], np.iinfo(np.int64).max).to_numpy()[
        row_indices
    ]
    starts = first_words - words.offsets[row_indices]

    is_repeat = _mark_later_occurrences(high, low, doc_ids, starts)
    shard = ((low >> 32) % num_shards).view(np.int64)
    emitted = np.flatnonzero(~is_repeat)
    emitted = emitted[np.argsort(shard[emitted], kind="stable")]
    offsets = find_run_offsets(shard[emitted])
    repeat_offsets = np.linspace(0, is_repeat.sum(), len(offsets)).astype(np.int64)
    return pa.table(
        {
            "shard": shard[emitted[offsets[:-1]]],
            "block": np.full(len(offsets) - 1, get_block_id(block)),
            "high": to_list_array(high[emitted].view(np.int64), offsets),
            "low": to_list_array(low[emitted].astype(np.int32), offsets),
            "doc_ids": to_list_array(doc_ids[emitted], offsets),
            "starts": pack_numbers(starts[emitted], offsets),
            "words": pack_ascending(first_words[emitted], offsets),
            "repeats": pack_ascending(first_words[is_repeat], repeat_offsets),
        }
    )


def _confirm_repeats(shard: pa.Table) -> pa.Table:
    """Group a shard's windows by digest and return the start words of each block's duplicates."""
    columns = (flatten_lists(shard[name])[0] for name in ("high", "low", "doc_ids"))
    is_repeat = _mark_later_occurrences(*columns, unpack_numbers(shard["starts"])[0])
    first_words, offsets = unpack_ascending(shard["words"])
    confirmed = pack_ascending(
        first_words[is_repeat], lengths_to_offsets(is_repeat)[offsets]
    )
    local_repeats = shard["repeats"].cast(pa.binary()).combine_chunks()
    block_ids = shard["block"].to_numpy()
    return pa.table(
        {
            "block": np.tile(block_ids, 2),
            "repeats": pa.concat_arrays([confirmed, local_repeats]),
        }
    )


def _remove_repeated_spans(
    block: pa.Table, repeat_starts: np.ndarray, window_words: int
) -> pa.Table:
    """Remove the words covered by duplicate windows, along with their trailing whitespace."""
    words = WordSpans(block["text"])
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    coverage_deltas[repeat_starts] += 1
    coverage_deltas[repeat_starts + window_words] -= 1
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0

    word_rows = lengths_to_row_indices(words.counts)
    run_offsets = find_run_offsets(is_removed, word_rows)
    is_removed_run = is_removed[run_offsets[:-1]]
    span_starts = run_offsets[:-1][is_removed_run]
    span_ends = run_offsets[1:][is_removed_run]
    span_rows = word_rows[span_starts]
    span_offsets = np.searchsorted(span_rows, np.arange(len(block) + 1))
    spans = to_struct_array(
        start=span_starts - words.offsets[span_rows],
        end=span_ends - words.offsets[span_rows],
    )

    byte_starts = words.starts[span_starts]
    next_word_starts = np.append(words.starts, len(words.data))[span_ends]
    byte_ends = np.minimum(next_word_starts, words.text_offsets[span_rows + 1])
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    output_offsets = (
        words.text_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": to_binary_array(words.data[keep_mask], output_offsets).view(
                pa.string()
            ),
            "n_words": words.counts,
            "n_removed": np.diff(
                lengths_to_offsets(span_ends - span_starts)[span_offsets]
            ),
            "removed_spans": to_list_array(spans, span_offsets),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int | None = None
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by word position. Duplicates are detected on the
    original input, before any removal. The result has ``doc_id``, the remaining ``text`` with its
    whitespace preserved, the original ``n_words``, ``n_removed``, and ``removed_spans`` as
    half-open ranges of word indices. Other columns are ignored.

    Null text becomes an empty string, and text shorter than a window is unchanged. Null ids sort
    last. Identical rows do not count as earlier than each other, so they get the same result.
    Empty input returns no rows.
    """
    if window_words < 1:
        raise ConfigurationError("a window needs at least one word")
    blocks = DocumentBlocks(docs, block_bytes)
    num_shards = blocks.count
    candidates = blocks.with_estimates(
        lambda block: _hash_windows(block, window_words),
        lambda block, estimate: _find_candidate_windows(
            block, estimate, window_words, num_shards
        ),
        _CANDIDATE_SCHEMA,
    )
    repeats = candidates.groupBy("shard").applyInArrow(
        _confirm_repeats, "block long, repeats binary"
    )

    def remove_block_repeats(block: pa.Table, block_repeats: pa.Table) -> pa.Table:
        distinct_rows = _deduplicate_rows(block)
        results = _remove_repeated_spans(
            distinct_rows, unpack_ascending(block_repeats["repeats"])[0], window_words
        )
        return results.take(lengths_to_row_indices(distinct_rows["copies"].to_numpy()))

    return blocks.meet(repeats, remove_block_repeats, _RESULT_SCHEMA)
