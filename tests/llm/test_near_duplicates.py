"""Test MinHash deduplication against exact pairwise Jaccard similarity."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from growthframe.llm import near_duplicates as dedup
from growthframe.llm import queries
from growthframe.llm.near_duplicates import MinHash
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    apply_random_edits,
    generate_text,
    reference_connected_components,
    read_table_rows,
    make_ngrams,
    with_conflicting_columns,
    tokenize,
)


def brute_force(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    token_lists = [tokenize(text, lower=True) for _, text in rows]
    shingle_sets = [
        set(make_ngrams(tokens, min(5, len(tokens)))) if tokens else set()
        for tokens in token_lists
    ]

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        min_size, max_size = sorted([len(left), len(right)])
        if not min_size or 100 * min_size < threshold_pct * max_size:
            return False
        return (100 + threshold_pct) * len(left & right) >= threshold_pct * (
            min_size + max_size
        )

    edges = [
        pair
        for pair in combinations(range(len(rows)), 2)
        if meets_jaccard_threshold(shingle_sets[pair[0]], shingle_sets[pair[1]])
    ]
    roots = reference_connected_components(range(len(rows)), edges)
    return [
        (doc_id, len(shingle_sets[i]), rows[roots[i]][0], doc_id == rows[roots[i]][0])
        for i, (doc_id, _) in enumerate(rows)
    ]


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash = MinHash(threshold=0.8)
    texts = [generate_text(seed, 184) for seed in range(2_000)]

    def count_retained_pairs(n_shared_shingles: int) -> int:
        variants = [
            " ".join(
                [
                    *text.split()[: n_shared_shingles + 4],
                    generate_text(-1, 180 - n_shared_shingles),
                ]
            )
            for text in texts
        ]
        *_, signatures = minhash.sketch([text.encode() for text in texts + variants])
        row_indices = np.arange(len(texts))
        return len(
            minhash.prune(
                minhash.minima(signatures), row_indices, row_indices + len(texts)
            )[0]
        )

    assert (count_retained_pairs(160), count_retained_pairs(120)) == (2_000, 0)


def test_lower_false_negative_rate_relaxes_pruning_and_narrows_bands():
    aggressive = MinHash(miss=1e-2)
    conservative = MinHash(miss=1e-8)
    assert conservative.band_width < aggressive.band_width
    assert all(
        0 < conservative.least_matches[n_compared] < min_matches < 0.8 * n_compared
        for n_compared, min_matches in aggressive.least_matches.items()
    )
    with pytest.raises(ValueError, match="too few"):
        MinHash(threshold=0.1, n_hashes=8)


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = generate_text(0, 104).split()
    token_lists = [
        words,
        words[:89],
        words[:77],
        words[16:],
        [word.upper() for word in words[16:]],
    ]
    rows = [(9 - i, " ".join(tokens)) for i, tokens in enumerate(token_lists)]
    expected = [
        (9, 100, 7, False),
        (8, 85, 7, False),
        (7, 73, 7, True),
        (6, 84, 5, False),
        (5, 84, 5, True),
    ]
    assert_rows_equal(
        dedup.near_duplicates(make_docs_df(spark, rows), MinHash(threshold=0.85)),
        expected,
    )


def test_large_cluster_near_threshold_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(dedup, "TEXTS_PER_SLICE", 16)
    rng = Random(0)
    texts = [apply_random_edits(generate_text(0, 200), seed, 3) for seed in range(150)]
    for seed in range(150, 300):
        texts.append(apply_random_edits(rng.choice(texts), seed, rng.randint(2, 4)))
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts))
    expected = brute_force(rows, 85)
    assert 50 < sum(is_representative for *_, is_representative in expected) < 250
    assert_rows_equal(
        dedup.near_duplicates(make_docs_df(spark, rows), MinHash(threshold=0.85)),
        expected,
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 150_000)
    duplicate_text = generate_text(1, 40)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (30, long_text),
        (31, apply_random_edits(long_text, 0, 500)),
        (None, duplicate_text),
        (None, "alone"),
    ]
    rows += [
        (40, "twice"),
        (40, "twice"),
        (40, duplicate_text),
        (41, "twice"),
        *((doc_id, duplicate_text) for doc_id in range(100, 400)),
    ]
    assert_rows_equal(
        dedup.near_duplicates(with_conflicting_columns(make_docs_df(spark, rows))),
        brute_force(rows, 80),
    )


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text = generate_text(0, 100)
    unique_rows = [
        (1, text, "en"),
        (3, "twice", "fr"),
        (3, "same id", "de"),
        (4, None, "es"),
        (5, "", None),
        (None, "no id"),
    ]
    duplicate_rows = [
        (2, apply_random_edits(text, 0, 1), "en"),
        (3, "twice", "fr"),
        (None, text, "en"),
    ]
    result_df = dedup.drop_near_duplicates(
        with_conflicting_columns(make_docs_df(spark, unique_rows + duplicate_rows))
    )
    assert_rows_equal(
        result_df, with_conflicting_columns(make_docs_df(spark, unique_rows))
    )


def test_deduplication_shuffles_texts_once_without_broadcast_joins(
    spark, without_broadcasts, capsys
):
    dedup.drop_near_duplicates(
        make_docs_df(
            spark, [(doc_id, generate_text(doc_id // 2, 20)) for doc_id in range(10)]
        )
    ).explain("formatted")
    assert (
        capsys.readouterr().out.count(") Exchange") == 2
    ), "one for the keys that stay, and one for the rows"


def test_handles_empty_input(spark):
    assert dedup.near_duplicates(make_docs_df(spark, [])).collect() == []


def test_near_duplicate_documents_matches_brute_force(spark, corpus_tables):
    expected = brute_force(
        read_table_rows(corpus_tables, "documents", "doc_id", "text"), 85
    )
    assert_rows_equal(queries.near_duplicate_documents(spark, corpus_tables), expected)
