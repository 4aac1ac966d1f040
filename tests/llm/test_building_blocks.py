"""Test tokenization, blocks, sampling, tiling and connected components against plain Python references."""

from collections import Counter
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from growthframe.llm import components
from growthframe.llm.arrays import find_component_roots, stable_argsort
from growthframe.llm.blocks import blocks
from growthframe.llm.rows import sample_ids
from growthframe.llm.scratch import scratch_tables
from growthframe.llm.tiles import assign_tiles
from growthframe.llm.words import LOWER_CASE, TokenizedTexts
from growthframe.runtime import SHARED_FOLDER_CONF_KEY, create_small_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import reference_connected_components, make_ngrams, tokenize

HYPOTHESIS_SETTINGS = settings(database=None, deadline=None)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "A", "é", " ", "\n", "\0", "12345678"])).map(
            "".join
        ),
        max_size=5,
    )
)
def test_ngram_hashes_match_iff_ngrams_match(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts], LOWER_CASE)
    token_lists = [tokenize(text, lower=True) for text in texts]
    assert [token.decode() for token in tokenized.strings().to_pylist()] == [
        token for tokens in token_lists for token in tokens
    ]
    expected = [
        (row_index, ngram)
        for row_index, tokens in enumerate(token_lists)
        if tokens
        for ngram in make_ngrams(tokens, min(3, len(tokens)))
    ]
    row_indices, _, hashes = tokenized.windows(3, short_texts=True)
    assert row_indices.tolist() == [row_index for row_index, _ in expected]
    ngrams = [ngram for _, ngram in expected]
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 5) | st.integers(2**64 - 5, 2**64 - 1)))
def test_stable_argsort_matches_builtin_sort(keys):
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_component_roots_match_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(find_component_roots(left, right, 20))
    ) == reference_connected_components(range(20), edges)


def test_blocks_respect_size_limits_and_cover_all_texts():
    texts = pa.array(["ab", "cd", "too long", None, "", "", "e"])
    assert [(block.start, block.stop) for block in blocks(texts, 4, 3)] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_connected_components_on_path_and_star_graphs_without_local_contraction(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_contract", lambda batches: batches)
    path_nodes = Random(0).sample(range(100), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 200)),
    ]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], components.LINKS
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables(spark, "test") as materialize:
        result_df = components.connected_components(edges_df, materialize)
        assert_rows_equal(
            result_df, [(node, root) for node, root in expected.items() if node != root]
        )


def test_tiling_splits_skewed_bucket_and_covers_each_pair_once(spark):
    members = [(1, node, node % 3 > 0, node % 2 > 0) for node in range(120)] + [
        (2, 500, True, True)
    ]
    members_df = create_small_df(
        spark, members, "bucket BIGINT, node BIGINT, is_left BOOLEAN, is_right BOOLEAN"
    )
    agg_exprs = [
        F.collect_list(F.when(F.col(side), F.col("node")))
        for side in ("is_left", "is_right")
    ]
    tiles = collect_rows(
        assign_tiles(members_df, F.lit(1 / 16))
        .groupBy("tile")
        .agg(*agg_exprs)
        .drop("tile")
    )
    pair_counts = Counter(pair for tile in tiles for pair in product(*tile))
    assert pair_counts == Counter(
        (left, right)
        for left, right in product(range(120), repeat=2)
        if left % 3 and right % 2
    )
    assert max(len(side) for tile in tiles for side in tile) <= 32


def test_sample_is_capped_per_group_and_independent_of_partitioning(spark):
    ids_df = spark.range(5_000).select(
        (F.col("id") < 7).alias("rare"), F.nullif("id", F.lit(0)).alias("id")
    )
    sample = collect_rows(sample_ids(ids_df.union(ids_df), 50, ["rare"]))
    assert Counter(rare for rare, _ in sample) == {True: 6, False: 50}
    assert_rows_equal(sample_ids(ids_df.repartition(3), 50, ["rare"]), sample)


def test_scratch_tables_use_shared_folder_and_are_cleaned_up_on_failure(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_CONF_KEY))
    with pytest.raises(InterruptedError), scratch_tables(
        spark, "doomed"
    ) as materialize:
        assert materialize(spark.range(3)).count() == 3 and list(
            shared_folder.glob("*/doomed-*/0/part-*")
        )
        raise InterruptedError
    assert not list(shared_folder.glob("*/doomed-*"))
