"""Compare the deduplication queries with reference DuckDB SQL on sample and edge-case data."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from idlewatt.llm import duckdb_sql, queries
from tests.llm.support import EDGE_CASE_TEXTS, random_text

SQL_BY_QUERY = {
    queries.line_dedup: duckdb_sql.TEXTS_WITHOUT_BOILERPLATE,
    queries.substring_dedup: duckdb_sql.TEXTS_WITHOUT_REPEATED_PASSAGES,
    queries.jaccard_join: duckdb_sql.NEAR_DUPLICATE_GROUPS,
    queries.jaccard_link_counts: duckdb_sql.NEAR_DUPLICATE_LINK_COUNTS,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    """Write synthetic documents with null and duplicate IDs, duplicate rows and chained near-duplicates."""
    words = random_text(random.Random(5), 200).split()
    chained_texts = [" ".join(words[start : start + 100]) for start in range(0, 50, 10)]
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    rows += [
        (100 - n, f"menu\n{text}\n\n menu\r", "web")
        for n, text in enumerate(chained_texts)
    ]
    rows += [
        (None, chained_texts[0].upper(), "web"),
        (None, chained_texts[1], None),
        (100, "ha " * 60, "web"),
    ]
    rows += [(200, chained_texts[4], "")] * 3
    data_dir = tmp_path_factory.mktemp("odd_documents")
    table = pa.table(list(map(list, zip(*rows))), ["doc_id", "text", "source"])
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize("dataset", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, dataset):
    data_dir = request.getfixturevalue(dataset)
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        sql_result = connection.sql(SQL_BY_QUERY[query])
        expected = [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()]
    actual = [row.asDict(recursive=True) for row in query(spark, data_dir).collect()]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
