"""Test that subtracting and decoding fingerprints recovers the exact paragraph-level diff."""

import random
import re

import pytest
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from idlewatt.errors import ConfigurationError
from idlewatt.llm.fingerprints import (
    DEFAULT_CELLS,
    diff_fingerprints,
    diff_versions,
    fingerprint_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_docs_with_ids,
    with_conflicting_columns,
)


def paragraphs(text: str | None) -> set[str]:
    return set(re.findall(r"[^\r\n]+", text or ""))


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def versions(spark, pairs: list[tuple]):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, old string, new string")
    )


def test_diff_recovers_added_and_removed_paragraphs(spark):
    rng = random.Random(17)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS] + [
        ("a\na\nb", "b\n\na")
    ] * 2
    for size in range(200):
        pairs.append(
            tuple(make_paragraphs(rng.sample(range(2 * size), size)) for _ in range(2))
        )
    pairs.append(
        (make_paragraphs(range(50_000)), make_paragraphs(range(30_000, 60_000)))
    )

    def build_hash_struct(text_col: str, digests_col: str):
        lines = regexp_extract_all(coalesce(text_col, lit("")), lit(r"[^\r\n]+"), 0)
        return struct(lines, transform(lines, lambda line: xxhash64(line)), digests_col)

    diff_df = diff_versions(versions(spark, pairs), "old", "new").withColumns(
        {
            "removed": build_hash_struct("old", "removed"),
            "added": build_hash_struct("new", "added"),
        }
    )
    for row in diff_df.collect():
        old, new = paragraphs(row["old"]), paragraphs(row["new"])
        for column, expected_paragraphs in (
            ("removed", old - new),
            ("added", new - old),
        ):
            lines, hashes, digests = row[column]
            assert sorted(digests) == sorted(
                map(dict(zip(lines, hashes)).get, expected_paragraphs)
            )
        assert row["likeness"] == (len(old & new) / len(old | new) if old | new else 1)
        assert (row["old_fingerprint"] == row["new_fingerprint"]) == (old == new)
        assert row["cells_needed"] >= max(DEFAULT_CELLS, len(old ^ new))


def test_stored_fingerprints_detect_small_changes_in_long_texts(spark):
    texts = [
        make_paragraphs(range(10_000)),
        make_paragraphs(range(2, 10_001)),
        make_paragraphs(range(500)),
        None,
        "",
    ]
    fingerprints = [
        row["fingerprint"]
        for row in collect_sorted_by_id(
            fingerprint_texts(make_docs_with_ids(spark, texts))
        )
    ]
    assert len(set(map(len, fingerprints))) == 1 and fingerprints[3] == fingerprints[4]

    pairs = [
        (fingerprints[0], other)
        for other in (fingerprints[1], fingerprints[2], None, "too short")
    ]
    small_diff, *undecodable_diffs = collect_sorted_by_id(
        diff_fingerprints(versions(spark, pairs), "old", "new")
    )
    assert (len(small_diff["removed"]), len(small_diff["added"])) == (2, 1)
    assert small_diff["likeness"] == 9998 / 10_001
    assert {
        (row["likeness"], row["removed"], row["added"]) for row in undecodable_diffs
    } == {(None,) * 3}
    text_diff = diff_versions(versions(spark, [texts[:2]]), "old", "new").first()
    assert [text_diff["old_fingerprint"], text_diff["new_fingerprint"]] == fingerprints[
        :2
    ]


def test_corrupt_fingerprint_does_not_affect_other_rows(spark):
    valid = fingerprint_texts(
        make_docs_with_ids(spark, [make_paragraphs(range(5))])
    ).first()["fingerprint"]
    # Synthetic fingerprints with the correct length but invalid Base64.
    corrupt = ["?" + valid[1:], "é" + valid[2:], valid[:-2] + "==", valid[:-1] + "\n"]
    pairs_df = versions(
        spark, [(valid, other) for other in (valid, *corrupt)]
    ).coalesce(1)
    similarities = [
        row["likeness"]
        for row in collect_sorted_by_id(diff_fingerprints(pairs_df, "old", "new"))
    ]
    assert similarities == [1.0, None, None, None, None]


def test_handles_empty_input_and_rejects_invalid_cell_count(spark):
    assert (
        fingerprint_texts(with_conflicting_columns(documents(spark, []))).collect()
        == []
    )
    assert diff_versions(versions(spark, []), "old", "new").collect() == []
    with pytest.raises(ConfigurationError, match="multiple of 4"):
        fingerprint_texts(documents(spark, []), cells=30)
