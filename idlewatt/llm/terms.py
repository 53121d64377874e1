"""Term extraction for TF-IDF, using lowercased words and their prefix stems."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from idlewatt.llm.arrays import WordSpans, lengths_to_row_indices, concat_ranges

# A stem is a fixed-length prefix followed by "*". It matches inflections not seen in the examples.
STEM_LENGTHS = (4, 5)

_SEPARATORS = string.whitespace + string.punctuation
_OUTER_PUNCTUATION = "‘’‚“”„«»‹›¡¿…–—"


@dataclass(frozen=True)
class TermCounts:
    """Sparse term frequencies per text window, sorted by window and term.

    For each entry, ``texts`` holds the index of the source text and ``n_words`` the window length.
    Window indices are global across all texts.
    """

    vocabulary: pa.Array
    texts: np.ndarray
    windows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        """Return ``(1 + log tf) * idf`` weights, L2-normalized per window.

        Each word in a window also adds 1 to the squared norm. The same terms therefore weigh less
        in a longer window, and only windows of similar length are comparable.
        """
        weights = (1 + np.log(self.counts)) * idf[self.terms]
        return weights / np.sqrt(
            np.bincount(self.windows, weights**2)[self.windows] + self.n_words
        )


def _build_sliding_windows(
    words: WordSpans, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start word and length of half-overlapping windows covering all words.

    The last window of a text is shifted back to keep its full length. A text shorter than
    ``window`` forms a single window.
    """
    stride = (window + 1) // 2
    lengths = np.minimum(words.counts, window)
    last_starts = words.counts - lengths
    window_counts = 1 + (last_starts + stride - 1) // stride
    text_indices = lengths_to_row_indices(window_counts)
    starts = np.minimum(
        stride * concat_ranges(np.zeros_like(window_counts), window_counts),
        last_starts[text_indices],
    )
    return text_indices, words.offsets[text_indices] + starts, lengths[text_indices]


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None, window: int | None = None
) -> TermCounts:
    """Count vocabulary terms in sliding windows of ``window`` words over each text.

    By default, the vocabulary is every term in ``texts`` and each text is a single window.
    """
    words = WordSpans(texts, np.isin(np.arange(256), list(_SEPARATORS.encode())))
    encoded = words.spellings().dictionary_encode()
    normalized = pc.utf8_lower(
        pc.utf8_trim(encoded.dictionary.view(pa.string()), _OUTER_PUNCTUATION)
    )
    lengths = pc.utf8_length(normalized).to_numpy()
    forms = [pc.if_else(lengths > 0, normalized, None)]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, length), "*", ""
        )
        forms.append(pc.if_else(lengths >= length, stems, None))
    if vocabulary is None:
        vocabulary = pa.concat_arrays(forms).drop_null().unique()

    text_indices, starts, n_words = _build_sliding_windows(
        words, window or words.counts.max(initial=1)
    )
    word_ids, matches = encoded.indices.to_numpy(), []
    for form in forms:
        terms = pc.fill_null(pc.index_in(form, vocabulary), -1).to_numpy()[word_ids]
        positions = np.flatnonzero(terms >= 0)
        first, end = np.searchsorted(positions, [starts, starts + n_words])
        matches.append(
            lengths_to_row_indices(end - first) << 32
            | terms[positions][concat_ranges(first, end - first)]
        )
    pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
    windows, terms = pairs >> 32, pairs & 0xFFFFFFFF
    return TermCounts(
        vocabulary, text_indices[windows], windows, terms, counts, n_words[windows]
    )
