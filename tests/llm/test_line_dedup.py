"""Test line deduplication on handcrafted sites and against a brute-force reference."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from idlewatt.llm import queries
from idlewatt.llm.line_dedup import remove_boilerplate_lines, extract_url_host
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_multiset,
    collect_sorted_by_id,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)


def brute_force_line_dedup(rows: list[tuple], ratio: float, min_pages: int) -> Counter:
    def split_lines(text):
        raw_lines = [] if text is None else text.split("\n")
        return [(line, line.strip(" \t\v\f\r")) for line in raw_lines]

    pages_per_site = Counter(site for _, _, site in rows)
    pages_per_line = Counter(
        (site, trimmed)
        for _, text, site in rows
        for trimmed in {trimmed for _, trimmed in split_lines(text)}
        if trimmed
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= min_pages and n / pages_per_site[key[0]] > ratio
    }
    results = Counter()
    for doc_id, text, site in rows:
        retained_lines = [
            line
            for line, trimmed in split_lines(text)
            if (site, trimmed) not in boilerplate
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(split_lines(text)) - len(retained_lines),
        ] += 1
    return results


def test_boilerplate_ratio_is_computed_per_site(spark):
    small_site = [(n, f"menu\nsmall {n}\n\n menu \r", "small") for n in range(3)]
    large_site = [
        (10 + n, f"{'menu' if n < 5 else 'hello'}\nlarge {n}", "large")
        for n in range(10)
    ]
    single_page_site = [(30, "echo\necho\necho", "lonely")]
    result = collect_sorted_by_id(
        remove_boilerplate_lines(
            documents(spark, small_site + large_site + single_page_site), ratio=0.5
        )
    )
    assert [row["text"] for row in result[:3]] == [
        "small 0\n",
        "small 1\n",
        "small 2\n",
    ]
    assert (result[0]["n_lines"], result[0]["n_lines_removed"]) == (4, 2)
    assert [row["text"] for row in result[3:]] == [
        row[1] for row in large_site + single_page_site
    ]


def test_edge_cases_match_brute_force(spark):
    long_text = "\n".join(f"line {number}" for number in range(50_000))
    rows = [
        (n, text, site)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for site in (None, None, "")
    ]
    rows += [
        (None, long_text, "long"),
        (None, long_text + "\nown", "long"),
        (50, "own", None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = remove_boilerplate_lines(docs, ratio=0.05, min_pages=2)
    assert row_multiset(
        result, "doc_id", "text", "n_lines_removed"
    ) == brute_force_line_dedup(rows, 0.05, 2)
    assert result.columns == [*docs.columns, "n_lines_removed"]
    assert remove_boilerplate_lines(docs.limit(0)).collect() == []


def test_groups_pages_by_url_host(spark):
    urls = [
        "https://WWW.Example.org/a",
        "http://example.org:80/b?c",
        "http://example.net",
        "::",
    ]
    docs = documents(spark, [(n, f"footer\n{n}", url) for n, url in enumerate(urls)])
    result = remove_boilerplate_lines(docs, extract_url_host(col("source")), 0.5, 2)
    assert [row["n_lines_removed"] for row in collect_sorted_by_id(result)] == [
        1,
        1,
        0,
        0,
    ]


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_line_dedup(
        list(zip(table["doc_id"], table["text"], table["source"])), 0.02, 3
    )
    result = queries.line_dedup(spark, sample_dir)
    assert row_multiset(result, "doc_id", "text", "n_lines_removed") == expected
    assert "Python" not in get_executed_plan(result)
