"""Diffable document fingerprints based on invertible Bloom lookup tables (IBLTs) of paragraphs.

A paragraph is a non-empty line, and its digest matches Spark's ``xxhash64``. Each distinct digest
is inserted into one cell in each of four subtables. Subtracting two tables cancels out any number
of shared paragraphs. A cell left with a single digest is *pure*: the digest can be recovered and
removed from its other cells, which may become pure in turn. This *peeling* succeeds as long as the
number of differing paragraphs is at most about half the number of cells.

See Eppstein et al., "What's the Difference? Efficient Set Reconciliation" (2011).
"""

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from idlewatt.errors import ConfigurationError
from idlewatt.llm.arrays import (
    WordSpans,
    to_list_array,
    mix_hash,
    lengths_to_row_indices,
    mark_run_starts,
    to_struct_array,
)
from idlewatt.llm.documents import make_arrow_udf, text_or_empty, with_struct_fields

DEFAULT_CELLS = 32

_NUM_SUBTABLES = 4
_SPARK_SEED = 42

# Count overflow is harmless: counts only indicate which side a pure cell's digest came from.
_CELL_DTYPE = np.dtype([("count", "i1"), ("digest", "<u8"), ("check", "<u4")])

_DIFF_SCHEMA = "likeness double, removed array<long>, added array<long>"


@dataclass(frozen=True)
class Entries:
    """Paragraph digests, each with its row index and a sign of 1 or -1."""

    rows: np.ndarray
    digests: np.ndarray
    signs: np.ndarray

    def take(self, selection: np.ndarray) -> "Entries":
        """Select entries by index array or boolean mask."""
        return Entries(
            self.rows[selection], self.digests[selection], self.signs[selection]
        )

    def distinct(self) -> "Entries":
        """Sort and deduplicate the entries by row and digest."""
        sorted_entries = self.take(np.lexsort((self.digests, self.rows)))
        return sorted_entries.take(
            mark_run_starts(sorted_entries.rows, sorted_entries.digests)
        )

    def of_rows(self, rows: np.ndarray) -> "Entries":
        """Filter entries to ``rows``, which must be ascending, and reindex those rows from 0."""
        selected = self.take(np.isin(self.rows, rows))
        return Entries(
            np.searchsorted(rows, selected.rows), selected.digests, selected.signs
        )


def _concat_entries(parts: list[Entries]) -> Entries:
    empty = Entries(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int8))
    fields = zip(*((part.rows, part.digests, part.signs) for part in [empty, *parts]))
    return Entries(*map(np.concatenate, fields))


def _hash_paragraphs(texts: pa.Array) -> Entries:
    line_spans = WordSpans(texts, np.isin(np.arange(256), list(b"\r\n")))
    lines = line_spans.spellings().to_numpy(zero_copy_only=False)
    digests = np.array(
        [xxhash.xxh64_intdigest(line, _SPARK_SEED) for line in lines], np.uint64
    )
    return Entries(
        lengths_to_row_indices(line_spans.counts),
        digests,
        np.ones(len(digests), np.int8),
    ).distinct()


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return mix_hash(digests, _NUM_SUBTABLES).astype(np.uint32)


def _insert_entries(
    tables: np.ndarray, entries: Entries
) -> tuple[np.ndarray, np.ndarray]:
    """Insert each entry into its row's table and return the updated row and cell indices."""
    width = tables.shape[1] // _NUM_SUBTABLES
    cell_indices = [
        mix_hash(entries.digests, i) % width + i * width for i in range(_NUM_SUBTABLES)
    ]
    indices = np.tile(entries.rows, _NUM_SUBTABLES), np.concatenate(cell_indices).view(
        np.int64
    )
    np.add.at(tables["count"], indices, np.tile(entries.signs, _NUM_SUBTABLES))
    np.bitwise_xor.at(
        tables["digest"], indices, np.tile(entries.digests, _NUM_SUBTABLES)
    )
    np.bitwise_xor.at(
        tables["check"],
        indices,
        np.tile(_compute_checksums(entries.digests), _NUM_SUBTABLES),
    )
    return indices


def _sketch_dtype(cells: int) -> np.dtype:
    return np.dtype([("paragraphs", "<u4"), ("table", _CELL_DTYPE, (cells,))])


def _build_sketches(paragraphs: Entries, n_rows: int, cells: int) -> np.ndarray:
    sketches = np.zeros(n_rows, _sketch_dtype(cells))
    sketches["paragraphs"] = np.bincount(paragraphs.rows, minlength=n_rows)
    _insert_entries(sketches["table"], paragraphs)
    return sketches


def _encode_base64(sketches: np.ndarray) -> pa.Array:
    rows = sketches.view(np.uint8).reshape(len(sketches), sketches.itemsize)
    return pa.array([base64.b64encode(row) for row in rows], pa.string())


def _peel_differences(old: np.ndarray, new: np.ndarray) -> tuple[Entries, np.ndarray]:
    """Subtract sketches and return the differences of fully peeled rows, with a mask of them."""
    tables = old["table"].copy()
    tables["count"] -= new["table"]["count"]
    tables["digest"] ^= new["table"]["digest"]
    tables["check"] ^= new["table"]["check"]

    recovered = []
    row_indices, cell_indices = np.nonzero(tables["count"])
    # Each round permanently empties at least one cell, so a table that needs more is corrupt.
    for _ in range(tables.shape[1]):
        candidates = tables[row_indices, cell_indices]
        is_pure = (np.abs(candidates["count"]) == 1) & (
            candidates["check"] == _compute_checksums(candidates["digest"])
        )
        if not is_pure.any():
            break
        pure = (
            Entries(row_indices, candidates["digest"], candidates["count"])
            .take(is_pure)
            .distinct()
        )
        recovered.append(pure)
        row_indices, cell_indices = _insert_entries(
            tables, Entries(pure.rows, pure.digests, -pure.signs)
        )

    is_peeled = ~tables.view(np.uint8).any(axis=1)
    differences = _concat_entries(recovered)
    return differences.take(is_peeled[differences.rows]), is_peeled


def _build_diff_fields(
    differences: Entries, n_old_paragraphs: np.ndarray
) -> dict[str, pa.Array]:
    """Build one array for each field of ``_DIFF_SCHEMA``."""
    differences = differences.distinct()
    row_bounds = np.arange(len(n_old_paragraphs) + 1)
    digest_lists, counts = {}, {}
    for name, sign in (("removed", 1), ("added", -1)):
        entries = differences.take(differences.signs == sign)
        offsets = np.searchsorted(entries.rows, row_bounds)
        digest_lists[name] = to_list_array(entries.digests.view(np.int64), offsets)
        counts[name] = np.diff(offsets)
    intersection = n_old_paragraphs - counts["removed"]
    union = n_old_paragraphs + counts["added"]
    return {
        "likeness": pa.array(np.where(union, intersection / np.maximum(union, 1), 1.0)),
        **digest_lists,
    }


def _diff_texts(old_texts: pa.Array, new_texts: pa.Array, cells: int) -> pa.Array:
    versions = _hash_paragraphs(old_texts), _hash_paragraphs(new_texts)
    pending = np.arange(len(old_texts))
    sketches = old, new = [
        _build_sketches(version, len(pending), cells) for version in versions
    ]
    recovered = []
    cells_needed = np.zeros(len(pending), np.int64)
    while len(pending):
        differences, is_peeled = _peel_differences(*sketches)
        recovered.append(
            Entries(pending[differences.rows], differences.digests, differences.signs)
        )
        cells_needed[pending] = cells
        pending, cells = pending[~is_peeled], 2 * cells
        sketches = [
            _build_sketches(version.of_rows(pending), len(pending), cells)
            for version in versions
        ]
    return to_struct_array(
        old_fingerprint=_encode_base64(old),
        new_fingerprint=_encode_base64(new),
        **_build_diff_fields(_concat_entries(recovered), old["paragraphs"]),
        cells_needed=cells_needed,
    )


def _diff_fingerprints(
    old_fingerprints: pa.Array, new_fingerprints: pa.Array, cells: int
) -> pa.Array:
    dtype = _sketch_dtype(cells)
    empty_fingerprint = base64.b64encode(bytes(dtype.itemsize)).decode()
    base64_pattern = f"^[A-Za-z0-9+/]*{'=' * empty_fingerprint.count('=')}$"
    is_valid = np.ones(len(old_fingerprints), bool)
    for fingerprints in (
        pc.fill_null(old_fingerprints, ""),
        pc.fill_null(new_fingerprints, ""),
    ):
        is_valid &= pc.binary_length(fingerprints).to_numpy() == len(empty_fingerprint)
        is_valid &= pc.match_substring_regex(fingerprints, base64_pattern).to_numpy(
            zero_copy_only=False
        )

    def decode_sketches(fingerprints: pa.Array) -> np.ndarray:
        sanitized = pc.if_else(is_valid, fingerprints, empty_fingerprint).to_pylist()
        return np.frombuffer(b"".join(map(base64.b64decode, sanitized)), dtype)

    old = decode_sketches(old_fingerprints)
    differences, is_peeled = _peel_differences(old, decode_sketches(new_fingerprints))
    fields = _build_diff_fields(differences, old["paragraphs"])
    null_mask = pa.array(~(is_valid & is_peeled))
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=null_mask
    )


def _validate_cell_count(cells: int) -> None:
    if cells < _NUM_SUBTABLES or cells % _NUM_SUBTABLES:
        raise ConfigurationError(
            f"the number of cells must be a positive multiple of {_NUM_SUBTABLES}"
        )


def fingerprint_texts(docs: DataFrame, cells: int = DEFAULT_CELLS) -> DataFrame:
    """Add a Base64 ``fingerprint`` column whose length depends only on ``cells``.

    Texts with the same set of paragraphs, including duplicate rows, get the same fingerprint. Null
    text is treated as empty. No shuffle is needed, and empty input returns no rows.
    """
    _validate_cell_count(cells)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return _encode_base64(
            _build_sketches(_hash_paragraphs(texts), len(texts), cells)
        )

    fingerprint_udf = make_arrow_udf(docs.sparkSession, fingerprint_batch, "string")
    return docs.withColumn("fingerprint", fingerprint_udf(text_or_empty()))


def diff_fingerprints(
    pairs: DataFrame, old_col: str, new_col: str, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Diff two columns of stored fingerprints without reading the original texts.

    Adds the ``removed`` and ``added`` paragraph digests, and ``likeness``, the Jaccard similarity
    of the paragraph sets (1 for two empty texts). All three are null if too many paragraphs differ,
    or if either fingerprint is null, invalid Base64 or the wrong size for ``cells``.
    """
    _validate_cell_count(cells)
    diff_udf = make_arrow_udf(
        pairs.sparkSession,
        lambda *arrays: _diff_fingerprints(*arrays, cells),
        _DIFF_SCHEMA,
    )
    return with_struct_fields(pairs, diff_udf(old_col, new_col))


def diff_versions(
    pairs: DataFrame, old_col: str, new_col: str, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Fingerprint and diff two text columns, doubling the cell count until peeling succeeds.

    Adds ``old_fingerprint`` and ``new_fingerprint`` at the requested size, the output columns of
    :func:`diff_fingerprints` (never null here) and ``cells_needed``. Null text is treated as empty.
    No shuffle is needed. Duplicate rows get the same result, and empty input returns no rows.
    """
    _validate_cell_count(cells)
    diff_udf = make_arrow_udf(
        pairs.sparkSession,
        lambda *arrays: _diff_texts(*arrays, cells),
        f"old_fingerprint string, new_fingerprint string, {_DIFF_SCHEMA}, cells_needed long",
        is_costly=False,
    )
    return with_struct_fields(
        pairs, diff_udf(text_or_empty(old_col), text_or_empty(new_col))
    )
