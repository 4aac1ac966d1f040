"""Test suffix arrays and benchmark contamination detection against brute-force Python references."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthframe.llm import queries
from growthframe.llm.decontamination import (
    SENTINEL_TOKEN,
    drop_contaminated,
    find_contamination,
    build_suffix_array,
)
from growthframe.runtime import create_small_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    read_table_rows,
    make_ngrams,
    with_conflicting_columns,
    tokenize,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SUMMARY_COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")


def make_items_df(spark, rows):
    return create_small_df(spark, rows, "item_id BIGINT, text STRING")


def brute_force(docs: list[tuple], items: list[tuple], ngram_size: int) -> list[tuple]:
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text, WORD_PATTERN, lower=True):
            for ngram in make_ngrams(words, min(ngram_size, len(words))):
                items_by_ngram[ngram] |= {str(item_id)} - {"None"}
    results = []
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text, WORD_PATTERN, lower=True)
        matches = [
            (i, ngram)
            for size in ngram_sizes
            for i, ngram in enumerate(make_ngrams(words, size))
            if ngram in items_by_ngram
        ]
        n_matched_words = len(
            {i for start, ngram in matches for i in range(start, start + len(ngram))}
        )
        item_ids = sorted(
            {item_id for _, ngram in matches for item_id in items_by_ngram[ngram]}
        )
        results.append(
            (
                doc_id,
                len(words),
                n_matched_words,
                item_ids,
                n_matched_words > 0 and 20 * n_matched_words >= len(words),
            )
        )
    return results


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([SENTINEL_TOKEN, 1, 1, 1, 1, 2, 2, 3]), max_size=80))
def test_suffix_array_sorts_suffixes_up_to_next_sentinel(tokens):
    tokens = [SENTINEL_TOKEN, *tokens, SENTINEL_TOKEN]
    suffix_array = build_suffix_array(np.array(tokens)).tolist()
    suffixes = [
        tokens[start : tokens.index(SENTINEL_TOKEN, start)] for start in suffix_array
    ]
    assert sorted(suffix_array) == [
        i for i, token in enumerate(tokens) if token != SENTINEL_TOKEN
    ] and suffixes == sorted(suffixes)


@pytest.mark.parametrize("block_bytes", [150, 10_000])
def test_finds_dense_matches_regardless_of_block_size(spark, block_bytes):
    rng = Random(0)

    def generate_rows(n_rows: int, min_words: int, max_words: int) -> list[tuple]:
        return [
            (row_id, " ".join(rng.choices("aAbc", k=rng.randint(min_words, max_words))))
            for row_id in range(n_rows)
        ]

    docs = generate_rows(300, 0, 40)
    items = generate_rows(20, 4, 14)
    result_df = find_contamination(
        make_docs_df(spark, docs),
        make_items_df(spark, items),
        window=7,
        block_bytes=block_bytes,
    )
    assert_rows_equal(result_df.select(*SUMMARY_COLUMNS), brute_force(docs, items, 7))


def test_reports_maximal_matches_with_offsets(spark):
    items_df = make_items_df(
        spark,
        [(10, "One two three four five six"), (9, "four, five; seven!"), (8, "café")],
    )
    docs_df = make_docs_df(
        spark, [(1, "So TWO-three (four) five seven CAFÉ one two; café")]
    )
    expected_matches = [(1, 4, "10", 1), (3, 3, "9", 0), (9, 1, "8", 0)]
    result_df = find_contamination(docs_df, items_df, window=3).select(
        "matches", "longest_match", "n_hit", "items"
    )
    assert_rows_equal(result_df, [(expected_matches, 4, 6, ["10", "8", "9"])])


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    benchmark_text = " ".join(f"q{i}" for i in range(13))
    clean_rows = [
        (2, f"{benchmark_text} {generate_text(0, 248)}"),
        (3, benchmark_text[3:]),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(
            spark, [(1, f"{benchmark_text} {generate_text(0, 247)}"), *clean_rows]
        )
    )
    assert_rows_equal(
        drop_contaminated(docs_df, make_items_df(spark, [(1, benchmark_text)])),
        with_conflicting_columns(make_docs_df(spark, clean_rows)),
    )


def test_handles_edge_case_rows(spark):
    benchmark_text = generate_text(0, 400)
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, benchmark_text),
        (20, benchmark_text),
        (20, "again"),
        (None, "no id"),
        (21, "so " * 20),
    ]
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, benchmark_text),
        (20, "again no id"),
        (20, "again no id"),
        (21, "so " * 5_000),
    ]
    docs += [
        (22, f"{generate_text(1, 600_000)} {benchmark_text}"),
        (23, " ".join(benchmark_text.split()[:7])),
        (24, " ".join(benchmark_text.split()[7:14])),
    ]
    result_df = find_contamination(
        with_conflicting_columns(make_docs_df(spark, docs)),
        with_conflicting_columns(make_items_df(spark, items)),
    )
    assert_rows_equal(result_df.select(*SUMMARY_COLUMNS), brute_force(docs, items, 13))


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        find_contamination(
            make_docs_df(spark, []), make_items_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_docs_df(spark, [(1, "a b")]), make_items_df(spark, [])
    )
    assert_rows_equal(result_df.select(*SUMMARY_COLUMNS), [(1, 2, 0, [], False)])


def test_benchmark_contamination_matches_brute_force(spark, corpus_tables):
    docs = read_table_rows(corpus_tables, "documents", "doc_id", "text")
    expected = brute_force(
        docs, read_table_rows(corpus_tables, "benchmark", "item_id", "text"), 13
    )
    expected_with_digests = [
        (
            *row,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *row, item_ids, contaminated in expected
    ]
    assert any(contaminated for *_, contaminated in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, corpus_tables).drop("longest_match"),
        expected_with_digests,
    )
