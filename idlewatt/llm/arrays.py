"""Flat NumPy representations of text batches, for vectorized processing without per-word loops.

Ragged data uses the Arrow layout: one array with the values of all rows, and an *offsets* array
with the start of each row followed by the end of the last row.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    return np.append(np.flatnonzero(mark_run_starts(*columns)), len(columns[0]))


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating nulls as empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values as Python objects, and each input value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


def mix_hash(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 mixer, using a different bijection for each salt."""
    mixed = values + np.uint64((salt + 1) * int(_GOLDEN_GAMMA) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window by repeatedly combining smaller, possibly overlapping windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix_hash(hashes[:-step] * _GOLDEN_GAMMA + hashes[step:])
        current_size += step
    return hashes


class WordSpans:
    """Start and end byte offsets of the words in a batch of texts, grouped by text."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, is_separator: np.ndarray = IS_SPACE
    ):
        self.data, self.text_offsets = flatten_bytes(texts)
        self._inside = ~is_separator[self.data]
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        return to_binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self, num_hashes: int = 1) -> list[np.ndarray]:
        """Compute one or two independent 64-bit hashes for each word."""
        unique_words, word_indices = factorize(self.spellings())
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, unique_words)), "<u8"
        )
        return [digests[i::2][word_indices] for i in range(num_hashes)]

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every word n-gram within a text."""
        ngram_counts = np.maximum(self.counts - ngram_size + 1, 0)
        return concat_ranges(self.offsets[:-1], ngram_counts), lengths_to_row_indices(
            ngram_counts
        )
