"""Base-128 varint encoding for rows of small integers, which shuffles far less data than arrays."""

import numpy as np
import pyarrow as pa

from idlewatt.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets


def pack_numbers(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each row of non-negative integers into one binary value."""
    lengths = np.ones(len(numbers), np.uint8)
    for shift in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        lengths += numbers >= 1 << shift
    starts = lengths_to_offsets(lengths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(positions):
        has_more = numbers > 127
        data[positions] = numbers.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        numbers = numbers[has_more] >> 7
    return to_binary_array(data, starts[offsets])


def unpack_numbers(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_numbers` into flat values and row offsets."""
    data, byte_offsets = flatten_bytes(rows)
    starts = np.append(0, np.flatnonzero(data < 128) + 1)
    lengths = np.diff(starts)
    numbers = (data[starts[:-1]] & 127).astype(np.int64)
    for byte_index in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > byte_index)
        numbers[pending] |= (data[starts[pending] + byte_index] & 127).astype(
            np.int64
        ) << 7 * byte_index
    return numbers, np.searchsorted(starts, byte_offsets)


def pack_ascending(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each row of ascending non-negative integers as varints."""
    deltas = np.diff(numbers, prepend=0)
    row_starts = offsets[offsets < len(numbers)]
    deltas[row_starts] = numbers[row_starts]
    return pack_numbers(deltas, offsets)


def unpack_ascending(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_ascending` into flat values and row offsets."""
    deltas, offsets = unpack_numbers(rows)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
