"""Vectorized BPE encoding, using an index of pair occurrences, and decoding.

Instead of merging word by word, each task concatenates the distinct words in its batch and indexes
the positions of every mergeable pair. Merges are then applied in ascending rank order, each at all
of its positions at once, and only the pairs adjacent to a merge are reindexed.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from idlewatt.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    find_run_offsets,
    to_struct_array,
)
from idlewatt.llm.documents import make_arrow_udf, text_or_empty, with_struct_fields
from idlewatt.llm.vocabulary import Vocabulary, split_segments

_NO_SYMBOL = -1


class PairIndex:
    """Index from pending merge ranks to pair positions, with pieces stored as linked symbol lists.

    Deletion is lazy: positions invalidated by a merge are skipped when their rank is applied.
    """

    def __init__(
        self, merges: np.ndarray, symbols: np.ndarray, piece_offsets: np.ndarray
    ):
        self._merges = merges
        pairs = merges[:, 0].astype(np.int64) << 32 | merges[:, 1]
        self._ranks = np.argsort(pairs)
        self._pairs = np.append(pairs[self._ranks], np.iinfo(np.int64).max)

        # Both ends of every piece link to a shared sentinel position that holds no symbol.
        sentinel = len(symbols)
        self._symbols = np.append(symbols.astype(np.int64), _NO_SYMBOL)
        self._next = np.minimum(np.arange(1, sentinel + 2), sentinel)
        self._next[piece_offsets[1:] - 1] = sentinel
        self._previous = np.arange(-1, sentinel)
        self._previous[piece_offsets[:-1]] = sentinel

        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._index(np.arange(sentinel))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the token id at each position, or -1 inside a token."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        return self._symbols[:-1]

    def _index(self, positions: np.ndarray) -> None:
        pairs = self._symbols[positions] << 32 | self._symbols[self._next[positions]]
        order = np.argsort(pairs)
        pairs, positions = pairs[order], positions[order]
        run_offsets = find_run_offsets(pairs)
        distinct_pairs = pairs[run_offsets[:-1]]
        pair_idx = np.searchsorted(self._pairs, distinct_pairs)
        mergeable = np.flatnonzero(self._pairs[pair_idx] == distinct_pairs)
        ranks = self._ranks[pair_idx[mergeable]]
        starts = run_offsets[mergeable]
        ends = run_offsets[mergeable + 1]
        for rank, start, end in zip(ranks.tolist(), starts.tolist(), ends.tolist()):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])

    def _apply(self, rank: int) -> None:
        left, right, merged = self._merges[rank].tolist()
        symbols = self._symbols
        positions = np.concatenate(self._positions.pop(rank))
        is_current = (symbols[positions] == left) & (
            symbols[self._next[positions]] == right
        )
        positions = positions[is_current]
        if not len(positions):
            return
        if left == right:
            positions = self._every_other(np.sort(positions))
        right_positions = self._next[positions]
        symbols[positions], symbols[right_positions] = merged, _NO_SYMBOL
        self._next[positions] = next_positions = self._next[right_positions]
        self._previous[next_positions] = positions
        prev_positions = self._previous[positions]
        self._index(
            np.concatenate(
                [prev_positions[symbols[prev_positions] != merged], positions]
            )
        )

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlaps in runs of a repeated symbol by keeping the 1st, 3rd, ... pair."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _build_initial_symbols(
    vocabulary: Vocabulary, segments: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unmerged symbols of all segments, with the piece and segment offsets."""
    # Represent each special token as a single placeholder character outside the byte alphabet.
    placeholders = {
        name: chr(0x200 + i) for i, name in enumerate(vocabulary.special_ids)
    }
    pieces, segment_piece_offsets = [], [0]
    for segment in segments:
        if plain_piece := vocabulary.plain_piece(segment):
            pieces.append(plain_piece)
        else:
            for part in vocabulary.split_specials(segment):
                if part in placeholders:
                    pieces.append(placeholders[part])
                else:
                    pieces += [
                        piece
                        for piece, _ in vocabulary.pieces(vocabulary.normalize(part))
                    ]
        segment_piece_offsets.append(len(pieces))

    placeholder_ids = {
        placeholders[name]: token_id
        for name, token_id in vocabulary.special_ids.items()
    }
    inner_lookup, final_lookup = np.zeros((2, 0x200 + len(placeholder_ids)), np.int32)
    for lookup, ids in (
        (inner_lookup, vocabulary.letter_ids),
        (final_lookup, vocabulary.final_letter_ids),
    ):
        for char, token_id in (ids | placeholder_ids).items():
            lookup[ord(char)] = token_id

    code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
    piece_offsets = lengths_to_offsets(
        np.fromiter(map(len, pieces), np.int64, len(pieces))
    )
    symbols = inner_lookup[code_points]
    symbols[piece_offsets[1:] - 1] = final_lookup[code_points[piece_offsets[1:] - 1]]
    return symbols, piece_offsets, piece_offsets[segment_piece_offsets]


def encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode a batch of texts as lists of token ids."""
    segments, segment_indices, text_offsets = split_segments(texts)
    symbols, piece_offsets, segment_offsets = _build_initial_symbols(
        vocabulary, segments
    )
    tokens = PairIndex(vocabulary.merges, symbols, piece_offsets).merge_all()
    is_token = tokens != _NO_SYMBOL
    encoded = to_list_array(
        tokens[is_token].astype(np.int32), lengths_to_offsets(is_token)[segment_offsets]
    )
    ids, offsets = flatten_lists(encoded.take(segment_indices))
    return to_list_array(ids, offsets[text_offsets])


def decode_batch(token_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode lists of token ids to texts, given the bytes of each token."""
    ids, offsets = flatten_lists(id_lists)
    is_known = (ids >= 0) & (ids < len(token_bytes))
    known_ids = pc.if_else(is_known, pc.list_flatten(id_lists), None)
    data, byte_offsets = flatten_bytes(token_bytes.take(known_ids))
    utf8_texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in utf8_texts], pa.string())


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, output_col: str = "ids"
) -> DataFrame:
    """Add a column of token ids that matches the output of the ``tokenizers`` library.

    No tokens are inserted, and there is no truncation or padding. Special tokens that appear in
    the text are encoded as their ids. When identical pairs overlap, the leftmost is merged. Null
    or empty text yields an empty list. No shuffle is needed. Duplicate rows get the same ids, and
    empty input returns no rows.
    """
    encode_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: encode_batch(vocabulary, texts), "array<int>"
    )
    return docs.withColumn(output_col, encode_udf(text_or_empty()))


def decode_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the text decoded from each list of token ids, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. End-of-word markers are decoded as spaces.
    """
    token_bytes = vocabulary.spellings
    decode_udf = make_arrow_udf(
        docs.sparkSession,
        lambda id_lists: decode_batch(token_bytes, id_lists),
        "string",
    )
    return docs.withColumn(output_col, decode_udf(ids_col))


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add token ``ids`` and a ``round_trips`` flag for whether they decode to the original text.

    The flag is false when normalization changes the text. Null text is treated as empty. Encoding,
    decoding and comparison run in one Python worker, so the decoded text is never sent to the JVM.
    """

    def verify_batch(texts: pa.Array) -> pa.Array:
        id_lists = encode_batch(vocabulary, texts)
        decoded = decode_batch(vocabulary.spellings, id_lists)
        return to_struct_array(ids=id_lists, round_trips=pc.equal(decoded, texts))

    schema = "ids array<int>, round_trips boolean"
    return with_struct_fields(
        docs, make_arrow_udf(docs.sparkSession, verify_batch, schema)(text_or_empty())
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Round-trip texts as :func:`encode_texts` and :func:`decode_ids` do, in one Python worker.

    Adds ``n_tokens``, ``packed_ids`` (the ids as little-endian 32-bit integers) and ``decoded``.
    """

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        id_lists = encode_batch(vocabulary, texts)
        ids, offsets = flatten_lists(id_lists)
        return to_struct_array(
            n_tokens=np.diff(offsets),
            packed_ids=to_binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets),
            decoded=decode_batch(vocabulary.spellings, id_lists),
        )

    schema = "n_tokens long, packed_ids binary, decoded string"
    return with_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, round_trip_batch, schema)(text_or_empty()),
    )
