"""Exact token counts for every prefix of a text, using dynamic programming instead of encoding.

Dropping the last token of a BPE encoding gives the encoding of the remaining text. It is therefore
enough to know the last token of each prefix: the prefix's count is one more than the count where
that token starts. The last token is found by starting from the last byte and repeatedly merging
it with the last tokens of shorter prefixes.

Counts are not monotonic in prefix length: ``informatio`` takes more tokens than ``information``.
Truncating a list of token ids therefore doesn't give the longest text that fits a token budget.
"""

import re
import unicodedata
from array import array
from itertools import accumulate, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    get,
    least,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from idlewatt.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from idlewatt.llm.documents import make_arrow_udf, text_or_empty, with_struct_fields
from idlewatt.llm.vocabulary import Vocabulary, split_segments

TOKEN_LIMIT = 2048

# The characters with the Unicode property White_Space.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_WORD_PATTERN = re.compile(
    f"(?=.)([{_WHITESPACE_CHARS}]*)([^{_WHITESPACE_CHARS}]*)", re.DOTALL
)

# Without its last letter, each of these is pre-tokenized as an apostrophe and a separate letter.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

# A task clears both caches when either exceeds its size limit.
_MEMO_CODE_POINTS = 3_000_000
_JOIN_CACHE_SIZE = 500_000


class PrefixTokenCounter:
    """Computes prefix token counts for one vocabulary, caching the results for recent segments."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        merges = vocabulary.merges.tolist()
        self._merged = {left << 32 | right: merged for left, right, merged in merges}
        self._right_part = {merged: right for _, right, merged in merges}
        self._length = [1] * len(vocabulary.spellings)
        for left, right, merged in merges:
            self._length[merged] = self._length[left] + self._length[right]
        self._joins: dict[int, int] = {}
        self._memo: dict[str, bytes] = {}
        self._memo_size = 0
        # DP tables for each prefix of the most recent piece: its last token, its token count inside
        # a longer piece, and its token count as a standalone piece.
        self._piece = ""
        self._last = [-1]
        self._inner = [0]
        self._final = [0]

    def count_prefixes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count after each code point of each text, and the per-text offsets."""
        segments, segment_indices, text_offsets = split_segments(texts)
        if self._memo_size > _MEMO_CODE_POINTS or len(self._joins) > _JOIN_CACHE_SIZE:
            self._memo, self._memo_size, self._joins = {}, 0, {}
        # Sort so that each piece can reuse most of the previous piece's DP tables.
        for segment in sorted(
            segment for segment in segments if segment not in self._memo
        ):
            self._memo[segment] = array("i", self._count_segment(segment)).tobytes()
            self._memo_size += len(segment)

        segment_counts = np.frombuffer(
            b"".join(map(self._memo.get, segments)), np.int32
        )
        segment_offsets = lengths_to_offsets(
            np.fromiter(map(len, segments), np.int64, len(segments))
        )
        counts, offsets = flatten_lists(
            to_list_array(segment_counts, segment_offsets).take(segment_indices)
        )
        cumulative = lengths_to_offsets(counts[offsets[1:] - 1])
        base_counts = cumulative[:-1] - np.repeat(
            cumulative[text_offsets[:-1]], np.diff(text_offsets)
        )
        return (
            counts + np.repeat(base_counts.astype(np.int32), np.diff(offsets)),
            offsets[text_offsets],
        )

    def _count_segment(self, segment: str) -> list[int]:
        """Count tokens at each code point, treating incomplete special tokens as ordinary text."""
        if piece := self._vocabulary.plain_piece(segment):
            counts_by_byte = self._count_piece(piece)
            if segment.isascii():
                return counts_by_byte[-len(segment) :]
            encoded_chars = map(self._vocabulary.plain_letters.get, map(ord, segment))
            return [counts_by_byte[end] for end in accumulate(map(len, encoded_chars))]

        counts, base_count = [], 0
        parts = self._vocabulary.split_specials(segment)
        for part, special in zip_longest(parts[::2], parts[1::2], fillvalue=""):
            part_end = len(counts) + len(part)
            for whitespace, chars in _SPACED_WORD_PATTERN.findall(part + special[:-1]):
                word_counts = self._count_word(whitespace, chars)
                counts += (
                    [base_count + count for count in word_counts]
                    if base_count
                    else word_counts
                )
                base_count = counts[-1]
            if special:
                base_count = counts[part_end - 1] + 1 if part_end else 1
                counts.append(base_count)
        return counts

    def _count_word(self, whitespace: str, chars: str) -> list[int]:
        """Count tokens at each code point of a word, including its leading whitespace."""
        word = whitespace + chars
        normalized = self._vocabulary.normalize(word)
        counts = self._count_normalized(normalized)
        if (
            len(whitespace) <= 1
            and len(normalized) == len(word)
            and normalized in (word, word.lower())
        ):
            return counts
        # Whitespace at the end of a prefix is split differently from whitespace before a word.
        normalized_space = self._vocabulary.normalize(whitespace)
        space_counts = self._count_normalized(normalized_space)
        space_counts += space_counts[-1:] * (len(whitespace) - len(space_counts))
        return space_counts + [
            counts[end - 1]
            for end in self._align(chars, normalized, len(normalized_space))
        ]

    def _align(self, chars: str, normalized: str, end: int) -> list[int]:
        """Map each code point to the end offset of its character in the normalized text."""
        ends: list[int] = []
        for position in range(1, len(chars)):
            n_pending = position - len(ends)
            if n_pending > 1 and unicodedata.combining(chars[position]):
                continue
            normalized_char = self._vocabulary.normalize(chars[len(ends) : position])
            if normalized.startswith(normalized_char, end):
                end += len(normalized_char)
                ends += [end] * n_pending
        return ends + [len(normalized)] * (len(chars) - len(ends))

    def _count_normalized(self, normalized: str) -> list[int]:
        """Count tokens at each code point of normalized text."""
        counts, base_count = [], 0
        for piece, (start, end) in self._vocabulary.pieces(normalized):
            counts_by_byte = self._count_piece(piece)
            byte_ends = accumulate(len(char.encode()) for char in normalized[start:end])
            piece_counts = [counts_by_byte[byte_end] for byte_end in byte_ends]
            if piece in _LONG_CONTRACTIONS:
                piece_counts[1] = 2
            counts += [base_count] * (start - len(counts))
            counts += (
                [base_count + count for count in piece_counts]
                if base_count
                else piece_counts
            )
            base_count = counts[-1]
        return counts + [base_count] * (len(normalized) - len(counts))

    def _count_piece(self, piece: str) -> list[int]:
        """Return token counts indexed by prefix byte length. The next call mutates the list."""
        common_length = 0
        for char, previous_char in zip(piece, self._piece):
            if char != previous_char:
                break
            common_length += 1
        self._piece, last_tokens, inner_counts, final_counts = (
            piece,
            self._last,
            self._inner,
            self._final,
        )
        del (
            last_tokens[common_length + 1 :],
            inner_counts[common_length + 1 :],
            final_counts[common_length + 1 :],
        )
        char_ids = self._vocabulary.letter_ids
        final_char_ids = self._vocabulary.final_letter_ids
        for char in piece[common_length:]:
            final_counts.append(inner_counts[self._grow(final_char_ids[char])[1]] + 1)
            token, start = self._grow(char_ids[char])
            last_tokens.append(token)
            inner_counts.append(inner_counts[start] + 1)
        return final_counts

    def _grow(self, token: int) -> tuple[int, int]:
        """Merge the next byte's token leftwards; return the prefix's last token and its start."""
        last_tokens, merge_cache = self._last, self._joins
        end = len(last_tokens)
        start = end - 1
        while start:
            pair = last_tokens[start] << 32 | token
            merged = merge_cache.get(pair)
            if merged is None:
                merged = merge_cache[pair] = self._join(last_tokens[start], token)
            if not merged:
                break
            token, start = merged, end - self._length[merged]
        return token, start

    def _join(self, left: int, right: int) -> int:
        """Return the token ``right`` merges into after a prefix ending in ``left``, or 0 if none.

        ``left`` is the last token of the prefix when encoded on its own. As merges are applied, the
        prefix ends in successively longer right children of ``left``. The result comes from the
        first child that merges with ``right`` before merging into its parent. Token ids increase
        with merge rank.
        """
        result, parent = 0, len(self._length)
        while left is not None:
            merged = self._merged.get(left << 32 | right, parent)
            if merged < parent:
                result = merged
            left, parent = self._right_part.get(left), left
        return result


def prefix_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``prefix_tokens``, the token count of the text up to and including each code point.

    Once stored, the column supports :func:`tokens_in_prefix` and :func:`longest_prefix_within` for
    any length or budget without the vocabulary. Code points that normalize to a single character
    share its count, so truncation never splits them. Null or empty text gives an empty list.
    """
    counter = PrefixTokenCounter(vocabulary)
    count_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: to_list_array(*counter.count_prefixes(texts)),
        "array<int>",
    )
    return docs.withColumn("prefix_tokens", count_udf(text_or_empty()))


def tokens_in_prefix(code_points: Column | int) -> Column:
    """Look up the token count of the first ``code_points`` code points in ``prefix_tokens``."""
    length = least(lit(code_points), size("prefix_tokens")).cast("int")
    return zeroifnull(get("prefix_tokens", length - 1))


def longest_prefix_within(budget: Column | int) -> Column:
    """Use ``prefix_tokens`` to find the longest prefix within ``budget``, in code points."""
    valid_lengths = transform(
        "prefix_tokens", lambda count, index: when(count <= budget, index + 1)
    )
    return zeroifnull(array_max(valid_lengths))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Add ``n_tokens``, ``over_limit`` and ``chars_in_limit`` (longest prefix within ``limit``).

    Counts match the ``tokenizers`` library with no tokens added; a special token appearing in the
    text counts as one token. They are derived from the prefix counts inside the UDF, so the prefix
    arrays are never serialized back to Spark.

    A count equal to ``limit`` is not over the limit. Null or empty text has zero tokens. No shuffle
    is needed. Duplicate rows get the same counts, and empty input returns no rows.
    """
    counter = PrefixTokenCounter(vocabulary)

    def summarize_counts(texts: pa.Array) -> pa.Array:
        counts, offsets = counter.count_prefixes(texts)
        prefix_lengths = np.diff(offsets)
        totals = np.zeros(len(texts), np.int64)
        totals[prefix_lengths > 0] = counts[offsets[1:][prefix_lengths > 0] - 1]
        for row in np.flatnonzero(totals > limit):
            within_limit = counts[offsets[row] : offsets[row + 1]] <= limit
            prefix_lengths[row] = np.flatnonzero(within_limit).max(initial=-1) + 1
        return to_struct_array(
            n_tokens=totals, over_limit=totals > limit, chars_in_limit=prefix_lengths
        )

    schema = "n_tokens long, over_limit boolean, chars_in_limit long"
    return with_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, summarize_counts, schema)(text_or_empty()),
    )
