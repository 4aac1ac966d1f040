"""Tests that chunked token counts match the result of tokenizing each text in full."""

import os
from functools import cache
from random import Random

import pytest
from tokenizers import Tokenizer

from growthframe.llm import queries
from growthframe.llm.token_counts import count_tokens
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# Inputs sensitive to chunk boundaries: special tokens, contractions, character runs and combining characters.
TOKENIZER_EDGE_CASES = [
    "<|endoftext|>",
    "<|",
    "'ll",
    "'",
    "the",
    "The",
    "7",
    "!!",
    " ",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\x1c",
]
TOKENIZER_EDGE_CASES += [
    "e",
    "\u0301",
    "\u0323",
    "ᄀ",
    "ᅡ",
    "ᆨ",
    "İ",
    "Σ",
    "語",
    "。",
    "\U0001f30d",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def compute_expected_counts(name: str, rows: list[tuple]) -> list[tuple]:
    encode = tokenizer(name).encode
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_chunk_boundaries_do_not_change_token_counts(spark, name):
    rng = Random(0)
    rows = [
        (doc_id, "".join(rng.choices(TOKENIZER_EDGE_CASES, k=rng.randrange(400))))
        for doc_id in range(600)
    ]
    actual = collect_rows(
        count_tokens(
            make_docs_df(spark, rows),
            get_tokenizer_path(name),
            chunk_chars=67,
            overlap=64,
        )
    )
    assert sorted(row[:3] for row in actual) == compute_expected_counts(name, rows)
    assert (
        sum(n_chunks > 2 for *_, n_chunks in actual) > 100
    ), "many texts must really have been spliced"


def test_overlap_widens_to_span_longest_word(spark):
    texts = [
        generate_text(0, 3_000),
        " ".join(["ab" * 300, generate_text(1, 40)] * 30),
        "ab" * 5_000,
    ]
    rows = list(enumerate(texts))
    actual = sorted(
        collect_rows(
            count_tokens(
                make_docs_df(spark, rows),
                get_tokenizer_path(WORD_BPE),
                chunk_chars=200,
                overlap=80,
            )
        )
    )
    assert [row[:3] for row in actual] == compute_expected_counts(WORD_BPE, rows)
    n_chunks_initial, n_chunks_widened, n_chunks_unsplit = (
        n_chunks for *_, n_chunks in actual
    )
    assert n_chunks_initial > 100 > n_chunks_widened > 1 == n_chunks_unsplit


def test_edge_case_rows(spark):
    long_text = generate_text(2, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (20, long_text),
        (20, long_text),
        (20, generate_text(3, 5_000)),
        (20, "short"),
    ]
    result_df = count_tokens(
        with_conflicting_columns(make_docs_df(spark, rows)),
        get_tokenizer_path(WORD_BPE),
    )
    assert_rows_equal(
        result_df.drop("n_chunks"), compute_expected_counts(WORD_BPE, rows)
    )


def test_empty_input(spark):
    assert (
        count_tokens(make_docs_df(spark, []), get_tokenizer_path(WORD_BPE)).collect()
        == []
    )


def test_token_counts_query_matches_tokenizer(spark, corpus_tables):
    expected = compute_expected_counts(
        WORD_BPE, read_table_rows(corpus_tables, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        queries.token_counts(spark, corpus_tables).drop("n_chunks"),
        [(*row, row[2] > 2048) for row in expected],
    )
