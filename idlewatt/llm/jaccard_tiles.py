"""Executor-side logic for the Jaccard join: building shingle sets and comparing them per tile."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from idlewatt.llm.arrays import (
    WordSpans,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    mark_run_starts,
    rolling_hashes,
)
from idlewatt.llm.count_min import Estimator

SHINGLE_SET_SCHEMA = (
    "doc_id long, content long, n_shingles long, digest binary, band int, home long, "
    "shared array<long>, n_probed int, n_indexed int"
)
LINK_SCHEMA = "digest binary, anchor binary, n_links long"

# Two bits per shingle give unrelated sets enough Hamming distance to be filtered out.
_BITS_PER_SHINGLE = 2


def build_shingle_sets(
    texts: pa.ChunkedArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with row offsets."""
    words = WordSpans(pc.ascii_lower(texts))
    # Pad short texts to one full shingle.
    lengths = np.where(words.counts > 0, np.maximum(words.counts, size), 0)
    starts = lengths_to_offsets(lengths)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()[0]

    counts = np.maximum(lengths - size + 1, 0)
    shingles = rolling_hashes(padded, size)[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = mark_run_starts(shingles, lengths_to_row_indices(counts))
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def build_bitmap_signatures(shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap per set: a row of 64-bit words in which each shingle flips one bit.

    Shingles common to two sets cancel out, so the Hamming distance between their signatures is a
    lower bound on the size of their symmetric difference.
    """
    width = int(lengths.max(initial=0)) * _BITS_PER_SHINGLE // 64 + 1
    signatures = np.zeros(len(lengths) * width, np.uint64)
    word_indices = lengths_to_row_indices(lengths) * width + (
        (shingles >> 6) % width
    ).view(np.int64)
    np.bitwise_xor.at(signatures, word_indices, np.uint64(1) << (shingles & 63))
    return signatures.reshape(-1, width)


def _intersection_sizes(probe: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
    """Return the overlap of sorted ``probe`` with each candidate. All arrays must be non-empty."""
    values = np.concatenate(candidates)
    found = probe.take(np.searchsorted(probe, values), mode="clip") == values
    return np.add.reduceat(
        found,
        lengths_to_offsets([len(array) for array in candidates])[:-1],
        dtype=np.int64,
    )


def _choose_blocking_shingle(shared: np.ndarray, frequencies: np.ndarray) -> np.uint64:
    """Choose a blocking key that near-duplicates are likely to share.

    Returns the minimum hash among the shingles within a factor of two of the median frequency,
    which avoids selecting boilerplate. Inputs must be sorted by ascending frequency.
    """
    median = frequencies[len(frequencies) // 2]
    return shared[(2 * frequencies >= median) & (frequencies <= 2 * median)].min()


@dataclass(frozen=True)
class SimilarityCriteria:
    """Match criteria: Jaccard similarity >= ``threshold`` on ``shingle_words``-word shingles."""

    shingle_words: int
    threshold: Fraction

    def least_overlap(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets to match, given the sum of their sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-total_sizes * numerator // (numerator + denominator))

    def least_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can match a set of each given size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-sizes * numerator // denominator)

    def bands(self, sizes: np.ndarray) -> np.ndarray:
        """Bucket set sizes so that matching sets fall in the same or adjacent bands."""
        edges = [1]
        while edges[-1] <= sizes.max(initial=0):
            edges.append(edges[-1] // self.threshold + 1)
        return np.searchsorted(edges, sizes, side="right").astype(np.int32)

    def describe(self, block: pa.Table, estimate: Estimator) -> pa.Table:
        """Return one :data:`SHINGLE_SET_SCHEMA` row for each document in a block.

        With shingles sorted by ascending frequency, two matching sets share at least one shingle
        between the first ``n_indexed`` of the smaller set and the first ``n_probed`` of the
        larger. Shingles unique to a document are excluded from ``shared`` and from both prefix
        lengths. If they fill the entire prefix, the document cannot match and ``digest`` is null.
        """
        shingles, offsets = build_shingle_sets(block["text"], self.shingle_words)
        frequencies = estimate(shingles)
        sizes = np.diff(offsets)
        n_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
        n_probed = np.clip(n_shared - self.least_partner(sizes) + 1, 0, n_shared)
        n_indexed = np.clip(n_shared - self.least_overlap(2 * sizes) + 1, 0, n_shared)

        digests = np.full(len(block), None)
        blocking_keys = np.zeros(len(block), np.uint64)
        shared = [shingles[:0]]
        for row in np.flatnonzero(n_probed):
            row_slice = slice(offsets[row], offsets[row + 1])
            frequency_order = np.argsort(frequencies[row_slice], kind="stable")[
                -n_shared[row] :
            ]
            shared.append(shingles[row_slice][frequency_order])
            digests[row] = xxhash.xxh3_128_digest(shingles[row_slice])
            blocking_keys[row] = _choose_blocking_shingle(
                shared[-1], frequencies[row_slice][frequency_order]
            )
        shared_offsets = lengths_to_offsets(np.where(n_probed > 0, n_shared, 0))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "content": block["content"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "band": self.bands(sizes),
                "home": blocking_keys.view(np.int64),
                "shared": to_list_array(
                    np.concatenate(shared).view(np.int64), shared_offsets
                ),
                "n_probed": n_probed.astype(np.int32),
                "n_indexed": n_indexed.astype(np.int32),
            }
        )

    def compare(self, tile: pa.Table, every_link: bool) -> pa.Table:
        """Find the links between a tile's two cells, or within the cell of a single-cell tile.

        Returns one :data:`LINK_SCHEMA` row per linked set, with the number of documents it links
        to in this tile and an ``anchor`` that identifies its connected component within the tile.
        Pairs that are already connected are skipped unless ``every_link`` is true.
        """
        shingles, offsets = flatten_lists(tile["shared"])
        lengths = np.diff(offsets)
        signatures = build_bitmap_signatures(shingles.view(np.uint64), lengths)
        sets = [np.sort(values) for values in np.split(shingles, offsets[1:-1])]
        sizes, copies, cells = (
            tile[name].to_numpy() for name in ("n_shingles", "copies", "cell")
        )
        left_cell = tile["left"][0].as_py()
        right_cell = tile["right"][0].as_py()
        right_rows = np.flatnonzero(cells == right_cell)

        n_links = np.zeros(len(tile), np.int64)
        anchors = np.arange(len(tile))
        for row in np.flatnonzero(cells == left_cell):
            candidates = (
                right_rows[right_rows > row] if left_cell == right_cell else right_rows
            )
            if not every_link:
                candidates = candidates[anchors[candidates] != anchors[row]]
            min_overlaps = self.least_overlap(sizes[row] + sizes[candidates])
            hamming_distances = np.bitwise_count(
                signatures[candidates] ^ signatures[row]
            ).sum(1, np.int64)
            passes_filter = (
                lengths[row] + lengths[candidates] - hamming_distances
            ) // 2 >= min_overlaps
            if not passes_filter.any():
                continue
            candidates = candidates[passes_filter]
            overlaps = _intersection_sizes(
                sets[row], [sets[candidate] for candidate in candidates]
            )
            matches = candidates[overlaps >= min_overlaps[passes_filter]]
            n_links[row] += copies[matches].sum()
            n_links[matches] += copies[row]
            should_merge = np.zeros(len(tile), bool)
            should_merge[anchors[matches]] = True
            anchors[should_merge[anchors]] = anchors[row]

        digests = tile["digest"]
        links = pa.table(
            {"digest": digests, "anchor": digests.take(anchors), "n_links": n_links}
        )
        return links.filter(n_links > 0)
