"""End-to-end tests that each corpus pipeline stage builds on the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from idlewatt.llm.recipe import (
    TOKEN_COUNT_VOCABULARY,
    DOCUMENT_COLUMNS,
    ENCODING_VOCABULARY,
)
from tests.llm import test_jaccard_join, test_line_dedup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_docs_with_ids,
    split_words,
    with_conflicting_columns,
)


def run_and_check_stages(
    spark, data_dir: str, output_dir, tokenizer_dir
) -> list[list[dict]]:
    """Run the pipeline, validate each stage against its input, and return each stage's rows."""
    result = corpus_pipeline.run(spark, data_dir, str(output_dir))
    tables = [pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES]
    assert all(tuple(table.column_names) == DOCUMENT_COLUMNS for table in tables[:-1])
    stages = selected, cleaned, deduplicated, mixed, encoded = [
        t.to_pylist() for t in tables
    ]

    def select_columns(rows, *columns):
        return [tuple(row[column] for column in columns) for row in rows]

    expected_cleaned = test_line_dedup.brute_force_line_dedup(
        select_columns(selected, "doc_id", "text", "source"), 0.02, 3
    )
    assert Counter(select_columns(cleaned, "doc_id", "text")) == Counter(
        r[:2] for r in expected_cleaned.elements()
    )
    assert all(row["n_chars"] == len(row["text"]) for row in cleaned)

    components = test_jaccard_join.brute_force_jaccard_join(
        select_columns(cleaned, "doc_id", "text")
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        {row[2] for row in components}
    )

    sample_counts = Counter(select_columns(mixed, *DOCUMENT_COLUMNS))
    assert set(sample_counts) <= set(
        select_columns(deduplicated, *DOCUMENT_COLUMNS)
    ) and set(sample_counts.values()) <= {1, 2}

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / ENCODING_VOCABULARY))
    assert Counter((row["doc_id"], tuple(row["ids"])) for row in encoded) == Counter(
        (row["doc_id"], tuple(tokenizer.encode(row["text"]).ids)) for row in mixed
    )
    assert result.count() == len(mixed)
    return stages


def test_pipeline_cleans_mixes_and_encodes_sample_data(
    spark, sample_dir, tmp_path, tokenizer_dir
):
    stages = run_and_check_stages(spark, sample_dir, tmp_path, tokenizer_dir)
    selected, cleaned, deduplicated, mixed, _ = stages
    selected_ids = {row["doc_id"] for row in selected}
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    assert sum(
        (row["doc_id"] in selected_ids) != row["quality"] for row in labels
    ) <= 0.01 * len(labels)

    def count_words(rows):
        return sum(len(split_words(row["text"])) for row in rows)

    assert count_words(selected) > count_words(cleaned) > count_words(deduplicated)
    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(deduplicated), rel=0.02
    )


def test_tokenize_stage_flags_whether_text_round_trips(
    spark, tokenizer_dir, monkeypatch
):
    def get_round_trip_flags(texts):
        encoded_df = corpus_pipeline.tokenize(
            spark, make_docs_with_ids(spark, texts), ""
        )
        return [row["round_trips"] for row in collect_sorted_by_id(encoded_df)]

    texts = [*EDGE_CASE_TEXTS, "long " * 100_000]
    assert get_round_trip_flags(texts) == [True] * len(texts)
    # This vocabulary lowercases its input, so uppercase text cannot round-trip.
    monkeypatch.setattr(
        corpus_pipeline.recipe, "ENCODING_VOCABULARY", TOKEN_COUNT_VOCABULARY
    )
    assert get_round_trip_flags(["loud ", "LOUD "]) == [True, False]


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_cases_and_empty_input(
    spark, tmp_path, tokenizer_dir, is_empty
):
    rows = [(n, text, [None, "web"][n % 2]) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id"), (50, "twice"), (50, "twice"), (51, "long " * 100_000)]
    rows += [(60 + n, "only boilerplate", "menus") for n in range(3)]
    docs = with_conflicting_columns(documents(spark, [] if is_empty else rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(3, None), (None, 1)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    selected, *_, encoded = run_and_check_stages(
        spark, str(tmp_path), tmp_path / "out", tokenizer_dir
    )
    assert len(selected) == (
        0 if is_empty else sum(bool(split_words(row[1])) for row in rows)
    )
    assert bool(encoded) != is_empty
