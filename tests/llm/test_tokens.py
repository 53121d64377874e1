"""Tests for BPE encoding, decoding and prefix counts, with ``tokenizers`` as the reference."""

import hashlib
import json
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array
from tokenizers import Tokenizer

from idlewatt.errors import ConfigurationError
from idlewatt.llm import queries, token_counts
from idlewatt.llm.bpe import decode_ids, encode_and_decode, encode_batch, encode_texts
from idlewatt.llm.recipe import TOKEN_COUNT_VOCABULARY, ENCODING_VOCABULARY
from idlewatt.llm.token_counts import (
    PrefixTokenCounter,
    count_tokens,
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)
from idlewatt.llm.vocabulary import load_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_multiset,
    collect_sorted_by_id,
    documents,
    make_docs_with_ids,
    get_executed_plan,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aaeinrstvlIΣİßé漢🙂0٣½'''.,!<|-_ \n\t\r\x00\x1c\x85\xa0 　K",
    *(
        "  ",
        " ",
        " the",
        "tion",
        "'re",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "ー",
        "€",
    ),
]
COMPOSING_CHARS = ["́", "̣", "̸", "ᄒ", "ᅡ", "ᆫ"]


def make_fuzz_texts(fragments: list[str], count: int) -> list[str]:
    """Generate fuzz texts by concatenating edge-case fragments in random order."""
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


def count_per_text(counter: PrefixTokenCounter, texts: list[str]) -> list[list[int]]:
    counts, offsets = counter.count_prefixes(pa.array(texts))
    return [counts[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def test_token_ids_match_reference(vocabulary, library_ids):
    texts = EDGE_CASE_TEXTS + make_fuzz_texts(FRAGMENTS + COMPOSING_CHARS, 5000)
    texts += [char * count for char in "a =\n0" for count in range(1, 70)]
    assert encode_batch(vocabulary, pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_prefix_counts_match_reference(vocabulary, library_ids):
    texts = make_fuzz_texts(FRAGMENTS, 2000) + [
        "information retrieval",
        "a" * 200,
        " " * 80 + "x",
    ]
    for text, counts in zip(
        texts, count_per_text(PrefixTokenCounter(vocabulary), texts)
    ):
        assert counts == [
            len(library_ids(text[: end + 1])) for end in range(len(text))
        ], text


def test_encoding_matches_reference_across_unicode_scripts(vocabulary, library_ids):
    letters = [
        chr(code_point) for code_point in range(0x30000) if chr(code_point).isalpha()
    ]
    rng = random.Random(3)
    texts = [
        f"{a}{b} {b}{a}" for a, b in zip(letters[:6000], rng.sample(letters, 6000))
    ]
    expected = list(map(library_ids, texts))
    assert encode_batch(vocabulary, pa.array(texts)).to_pylist() == expected
    totals = [
        counts[-1] for counts in count_per_text(PrefixTokenCounter(vocabulary), texts)
    ]
    assert totals == list(map(len, expected))


def test_prefix_counts_match_reference_at_composed_character_boundaries(
    vocabulary, library_ids
):
    texts = [
        text + "é" for text in make_fuzz_texts(FRAGMENTS + COMPOSING_CHARS * 4, 2000)
    ]
    for text, counts in zip(
        texts, count_per_text(PrefixTokenCounter(vocabulary), texts)
    ):
        for end in range(1, len(text) + 1):
            if text[end : end + 1] not in COMPOSING_CHARS:
                assert counts[end - 1] == len(library_ids(text[:end])), text


def test_counts_are_stable_when_cache_is_full(vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "_MEMO_CODE_POINTS", 10)
    counter = PrefixTokenCounter(vocabulary)
    texts = make_fuzz_texts(FRAGMENTS, 50)
    assert count_per_text(counter, texts) == count_per_text(counter, texts)


def test_long_texts_and_words_are_not_truncated(vocabulary, library_ids):
    texts = ["ab" * 100_000, "word, " * 100_000, " " * 100_000 + "x", "é" * 30_000]
    expected = list(map(library_ids, texts))
    assert encode_batch(vocabulary, pa.array(texts)).to_pylist() == expected
    totals = [
        counts[-1] for counts in count_per_text(PrefixTokenCounter(vocabulary), texts)
    ]
    assert totals == list(map(len, expected))


def test_precomputed_prefix_counts_support_any_token_budget(
    spark, vocabulary, library_ids
):
    texts = [None, "", "informatio", "information theory's limits", "🙂🙂 naïve"]
    counts_df = count_tokens(
        prefix_token_counts(make_docs_with_ids(spark, texts), vocabulary), vocabulary, 2
    )
    result_df = counts_df.withColumns(
        {
            "fits": array(*[longest_prefix_within(budget) for budget in range(5)]),
            "costs": array(*[tokens_in_prefix(length) for length in (0, 10, 11, 99)]),
        }
    )
    for text, row in zip(
        [text or "" for text in texts], collect_sorted_by_id(result_df)
    ):
        prefix_counts = [len(library_ids(text[:end])) for end in range(len(text) + 1)]
        max_prefix_lengths = [
            max(end for end, n_tokens in enumerate(prefix_counts) if n_tokens <= budget)
            for budget in range(5)
        ]
        assert row["fits"] == max_prefix_lengths
        assert row["costs"] == [
            len(library_ids(text[:length])) for length in (0, 10, 11, 99)
        ]
        assert (row["n_tokens"], row["over_limit"]) == (
            prefix_counts[-1],
            prefix_counts[-1] > 2,
        )
        assert row["chars_in_limit"] == max_prefix_lengths[2]


def test_edge_case_tables_round_trip_without_shuffle(spark, tokenizer_dir):
    vocabulary = load_vocabulary(ENCODING_VOCABULARY, str(tokenizer_dir))
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (99, "twice"), (99, "twice")]
    for input_rows in (rows, []):
        docs_df = count_tokens(
            with_conflicting_columns(documents(spark, input_rows)), vocabulary
        )
        result_df = decode_ids(encode_texts(docs_df, vocabulary), vocabulary)
        expected_df = documents(
            spark, [(doc_id, text or "") for doc_id, text in input_rows]
        )
        assert row_multiset(result_df, "doc_id", "decoded") == row_multiset(
            expected_df, "doc_id", "text"
        )
        assert all(
            len(row["ids"]) == row["n_tokens"] and row["a.b"]
            for row in result_df.collect()
        )
        assert "Exchange" not in get_executed_plan(result_df)
        single_pass_df = encode_and_decode(docs_df, vocabulary)
        assert row_multiset(single_pass_df, "n_tokens", "decoded") == row_multiset(
            result_df, "n_tokens", "decoded"
        )


def test_decoding_invalid_id_lists_matches_reference(spark, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / ENCODING_VOCABULARY))
    rng = random.Random(2)
    id_lists = [[rng.randrange(400) for _ in range(12)] for _ in range(200)] + [
        [31373, 10**6, 50256]
    ]
    rows = [*enumerate(id_lists), (1000, None), (1001, [None, -1, 31373])]
    ids_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded_rows = collect_sorted_by_id(
        decode_ids(ids_df, load_vocabulary(ENCODING_VOCABULARY))
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "hello"]
    assert [row["decoded"] for row in decoded_rows] == expected


def test_rejects_unsupported_or_missing_vocabulary(tmp_path, tokenizer_dir):
    spec = json.loads((tokenizer_dir / ENCODING_VOCABULARY).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ConfigurationError, match="NFKD"):
        load_vocabulary("other.json", str(tmp_path))
    with pytest.raises(ConfigurationError, match="no vocabulary"):
        load_vocabulary("absent.json", str(tmp_path))


def test_queries_match_reference_on_sample_data(spark, sample_dir, tokenizer_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )

    def encode_with_reference(filename: str) -> list[list[int]]:
        tokenizer = Tokenizer.from_file(str(tokenizer_dir / filename))
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    round_trip_df = queries.bpe_round_trip(spark, sample_dir)
    assert get_executed_plan(round_trip_df).count("apply(coalesce(text") == 1
    encoded_rows = collect_sorted_by_id(round_trip_df)
    for row, text, ids in zip(
        encoded_rows, texts, encode_with_reference(ENCODING_VOCABULARY), strict=True
    ):
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    count_rows = collect_sorted_by_id(queries.token_counts(spark, sample_dir))
    for row, text, ids in zip(
        count_rows, texts, encode_with_reference(TOKEN_COUNT_VOCABULARY), strict=True
    ):
        assert row[1:4] == (len(text.encode()), len(ids), len(ids) > 2048)
