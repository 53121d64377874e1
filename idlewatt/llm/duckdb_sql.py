"""Brute-force DuckDB reference SQL for the deduplication queries, without hash-based matching."""

from string import ascii_lowercase, ascii_uppercase

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, string_split(text, chr(10)) AS lines,
           count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT doc, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM texts
), trimmed AS (
    SELECT *, regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS core FROM lines
), counted AS (
    SELECT *, count(DISTINCT doc) OVER (PARTITION BY source, core) AS n_pages FROM trimmed
), judged AS (
    SELECT *, core <> '' AND n_pages >= 3 AND 100 * n_pages > 2 * site_pages AS goes FROM counted
), cleaned AS (
    SELECT doc, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
           count(*) AS n_lines, count(*) FILTER (goes) AS n_removed
    FROM judged GROUP BY doc
)
SELECT doc_id, source, text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_lines_removed
FROM texts LEFT JOIN cleaned USING (doc)
"""


def _build_words_cte(text_expr: str, ngram_size: int) -> str:
    """Build CTEs for numbered rows (``texts``) and the n-gram starting at each word (``words``)."""
    return rf"""
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+') AS all_words
    FROM documents
), placed AS (
    SELECT doc, doc_id, len(all_words) AS n_words, unnest(all_words) AS word,
           generate_subscripts(all_words, 1) - 1 AS place
    FROM texts
), words AS MATERIALIZED (
    SELECT *, place + {ngram_size} <= n_words AS is_whole, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING
    ) AS run
    FROM placed
)"""


TEXTS_WITHOUT_REPEATED_PASSAGES = f"""
WITH {_build_words_cte("text", 20)}, repeats AS (
    SELECT doc, place FROM words WHERE is_whole
    QUALIFY rank() OVER (PARTITION BY run ORDER BY doc_id NULLS LAST, place) > 1
), removed AS (
    SELECT DISTINCT doc, unnest(range(place, place + 20)) AS place FROM repeats
), stretches AS (
    SELECT *, place - row_number() OVER (PARTITION BY doc ORDER BY place) AS stretch FROM removed
), spans AS (
    SELECT doc, count(*) AS n, {{'start': min(place), 'end': max(place) + 1}} AS span
    FROM stretches GROUP BY doc, stretch
), cuts AS (
    SELECT doc, sum(n)::BIGINT AS n, list(span ORDER BY span) AS spans FROM spans GROUP BY doc
), kept AS (
    SELECT doc, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc, place) GROUP BY doc
)
SELECT doc_id, len(all_words) AS n_words, coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256, coalesce(spans, []) AS removed_spans
FROM texts LEFT JOIN cuts USING (doc) LEFT JOIN kept USING (doc)
"""

_LOWERCASE_TEXT = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"

NEAR_DUPLICATE_LINK_COUNTS = f"""
WITH RECURSIVE {_build_words_cte(_LOWERCASE_TEXT, 5)}, shingles AS MATERIALIZED (
    SELECT doc, run, count(*) OVER (PARTITION BY doc) AS size
    FROM words WHERE is_whole OR place = 0 GROUP BY doc, run
), links AS MATERIALIZED (
    SELECT one.doc, other.doc AS partner
    FROM shingles one JOIN shingles other ON one.run = other.run AND one.doc <> other.doc
    GROUP BY one.doc, other.doc, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached(doc, id) AS (
    SELECT doc, doc_id FROM texts
    UNION
    SELECT partner, id FROM reached JOIN links USING (doc)
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE doc = texts.doc) AS n_shingles,
       (SELECT min(id) FROM reached WHERE doc = texts.doc) AS component_id,
       (SELECT count(*) FROM links WHERE doc = texts.doc) AS n_links
FROM texts
"""

NEAR_DUPLICATE_GROUPS = (
    f"SELECT doc_id, n_shingles, component_id FROM ({NEAR_DUPLICATE_LINK_COUNTS})"
)
