"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library.

Only normalization and pre-tokenization into *pieces* are delegated to that library, because they
must match its Unicode tables. It is never used to apply merges.
"""

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from idlewatt.errors import ConfigurationError
from idlewatt.llm.arrays import IS_SPACE, to_binary_array, factorize, flatten_bytes

# Split pattern for vocabularies with an end-of-word suffix. Others use the byte-level default.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Steps known never to produce a piece that crosses a ``split_segments`` boundary.
_SUPPORTED_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)

# Safe as a sentinel: this character is not in the byte alphabet, so no piece contains it.
_NON_PLAIN_MARKER = "\0"


def _build_byte_alphabet() -> list[str]:
    """Return the character that encodes each byte: itself if printable, else one from U+0100 up."""
    printable_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable_bytes else next(fallback_codes))
        for byte in range(256)
    ]


def split_segments(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split texts into roughly word-sized segments that can be tokenized independently.

    Returns the distinct segments, each segment's index into them, and each text's segment offset.
    Texts are split before a run of whitespace and before punctuation that follows a letter.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)

    def lookbehind(positions: np.ndarray, distance: int) -> np.ndarray:
        return data.take(positions - distance, mode="clip")

    spaces = np.flatnonzero(IS_SPACE[data])
    # Non-ASCII whitespace is two bytes with lead byte C2, or three with lead byte E1 to E3.
    may_follow_space = (
        (lookbehind(spaces, 1) <= 0x20)
        | (lookbehind(spaces, 2) == 0xC2)
        | (lookbehind(spaces, 3) - 0xE1 < 3)
    )
    is_boundary[spaces[~may_follow_space]] = True
    punctuation = np.flatnonzero(np.isin(np.arange(256), list(b".,;:!?"))[data])
    is_boundary[punctuation[(lookbehind(punctuation, 1) | 0x20) - ord("a") < 26]] = True
    is_boundary[text_offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    distinct_segments, segment_indices = factorize(to_binary_array(data, boundaries))
    segments = [segment.decode(errors="replace") for segment in distinct_segments]
    return segments, segment_indices, np.searchsorted(boundaries, text_offsets)


def _get_stage_steps(stage: dict | None) -> list[dict]:
    return (
        stage.get("normalizers") or stage.get("pretokenizers") or [stage]
        if stage
        else []
    )


def _build_merge_table(model: dict) -> np.ndarray:
    token_ids = model["vocab"]
    pairs = (
        pair.split() if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        (token_ids[left], token_ids[right], token_ids[left + right])
        for left, right in pairs
    ]
    return np.array(merges, np.int32).reshape(-1, 3)


def _find_unsupported_features(spec: dict) -> Iterator[str]:
    model = spec["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        yield "a model other than plain BPE"
        return
    left, right, merged = _build_merge_table(model).T
    if (np.diff(merged) <= 0).any() or (np.maximum(left, right) >= merged).any():
        yield "merges that don't make ascending ids out of earlier ones"
    pre_tokenizer_steps = _get_stage_steps(spec["pre_tokenizer"])
    for step in _get_stage_steps(spec["normalizer"]) + pre_tokenizer_steps:
        if not any(supported.items() <= step.items() for supported in _SUPPORTED_STEPS):
            yield step["type"]
    step_types = [(step["type"], step.get("use_regex")) for step in pre_tokenizer_steps]
    if step_types not in (
        [("ByteLevel", True)],
        [("Split", None), ("ByteLevel", False)],
    ):
        yield "its way of splitting"
    for token in spec["added_tokens"]:
        is_split = len(split_segments(pa.array([token["content"]]))[1]) > 1
        if is_split or any(
            map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
        ):
            yield token["content"]


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each entry on first access."""

    def __init__(self, translate: Callable[[str], str]):
        self._translate = translate

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._translate(chr(code_point)))


class Vocabulary:
    """Lookup tables for a BPE vocabulary, small enough to serialize with every task.

    ``merges`` holds the left, right and merged token id for each rank. ``letter_ids`` maps byte
    alphabet characters to token ids, and ``final_letter_ids`` does so for a piece's last character.
    ``spellings`` holds the bytes of each token id, with the end-of-word suffix decoded as a space.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        token_ids = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        self.merges = _build_merge_table(spec["model"])

        alphabet = _build_byte_alphabet()
        self.letter_ids = {char: token_ids[char] for char in alphabet}
        self.final_letter_ids = {
            char: token_ids[char + word_suffix] for char in alphabet
        }
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        bytes_by_id = {}
        for token, token_id in token_ids.items():
            if word_suffix and token.endswith(word_suffix):
                token = token.removesuffix(word_suffix) + " "
            bytes_by_id[token_id] = token.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        bytes_by_id.update(
            {token_id: name.encode() for name, token_id in self.special_ids.items()}
        )
        self.spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)]
        )

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.plain_letters = _LazyTranslationTable(self._spell_letter)

    def split_specials(self, text: str) -> list[str]:
        """Split text into alternating ordinary parts (possibly empty) and special tokens."""
        return self._specials.split(text)

    def normalize(self, text: str) -> str:
        """Normalize text that contains no special tokens."""
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def pieces(self, normalized_text: str) -> list[tuple[str, tuple[int, int]]]:
        """Pre-tokenize text into pieces (one character per byte) with their code point ranges."""
        return self._splitter.pre_tokenize_str(normalized_text)

    def plain_piece(self, segment: str) -> str | None:
        """Return the single piece for a segment that is a plain alphabetic word, otherwise None.

        This fast path covers most segments: translating them character by character is several
        times faster than normalizing and pre-tokenizing them.
        """
        word = segment.removeprefix(" ")
        if not word.isalpha() or self._specials.search(word):
            return None
        piece = segment.translate(self.plain_letters)
        return (
            piece
            if unicodedata.is_normalized("NFC", word) and _NON_PLAIN_MARKER not in piece
            else None
        )

    def _spell_letter(self, char: str) -> str:
        """Return the tokenizer's byte-level encoding of a mid-word letter or a leading space."""
        prefix = "" if char == " " else "q"
        pieces = self.pieces(self.normalize(f"{prefix}{char}q"))
        return pieces[0][0][len(prefix) : -1] if len(pieces) == 1 else _NON_PLAIN_MARKER


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a vocabulary on the submitting machine. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename)
    if not path.is_file():
        raise ConfigurationError(
            f"there is no vocabulary at {path}; is TOKENIZER_DIR set?"
        )
    tokenizer_json = path.read_text(encoding="utf-8")
    if unsupported := ", ".join(_find_unsupported_features(json.loads(tokenizer_json))):
        raise ConfigurationError(f"{path} has unsupported features: {unsupported}")
    return Vocabulary(tokenizer_json)
