"""Test E8 decoding and lattice hashing against brute-force pairwise comparison of synthetic vectors."""

import math

import numpy as np
import pytest

from growthframe.llm import lattice, queries
from growthframe.llm.lattice import (
    ROOTS,
    LatticeHash,
    near_duplicate_vectors,
    nearest_e8,
)
from growthframe.runtime import create_small_df
from tests.builders import write_parquet
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    reference_connected_components,
    read_table_rows,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (
            vec_id,
            int(adjacency[vec_id].sum()) - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(len(vectors))
    ]


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5_000, 8))
    decoded = nearest_e8(points)
    assert len(ROOTS) == 240 and (decoded.sum(axis=1) % 2 == 0).all()
    assert (decoded % 1 == decoded[:, :1] % 1).all() and set(decoded[:, 0] % 1) == {
        0,
        0.5,
    }
    assert ((points - decoded) @ ROOTS.T).max() <= 1


def test_multi_probe_reduces_hash_table_count():
    assert (
        LatticeHash(n_blocks=4, n_probes=4).n_tables
        < LatticeHash(n_blocks=4, n_probes=0).n_tables / 2
    )


def test_block_count_grows_logarithmically_with_vector_count():
    assert [
        LatticeHash().sized_for(n_vectors).n_blocks
        for n_vectors in (0, 10**4, 10**7, 10**10)
    ] == [2, 4, 6, 8]


@pytest.mark.parametrize("n_blocks", [2, 7])
def test_finds_pairs_just_above_threshold_and_none_below(spark, n_blocks):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(2_000, 64)))
    perturbed = [
        make_vectors_at_cosine(originals[:1_000], 0.950001, rng),
        make_vectors_at_cosine(originals[1_000:], 0.949999, rng),
    ]
    vectors_df = create_small_df(
        spark, enumerate(np.vstack([originals, *perturbed]).tolist()), VECTORS_SCHEMA
    )
    n_links = np.array(
        sorted(
            collect_rows(
                near_duplicate_vectors(vectors_df, LatticeHash(n_blocks=n_blocks))
            )
        )
    )[:, 1]
    assert (
        n_links.max() == 1
        and n_links[:1_000].mean() >= 0.99
        and not n_links[1_000:2_000].any()
    )


def test_counts_each_edge_once_when_dense_cluster_spans_tiles(spark, monkeypatch):
    monkeypatch.setattr(lattice, "VECTORS_PER_SLICE", 64)
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(300, 32)))
    cluster = make_vectors_at_cosine(base_vectors[[0] * 250], 0.974, rng)
    chain = [base_vectors[1:2]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, cluster[[0] * 40], 3 * cluster[:5], *chain])
    )
    result_df = near_duplicate_vectors(
        create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
        LatticeHash(recall=1 - 1e-8),
    )
    assert_rows_equal(result_df, brute_force(vectors))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    duplicate_rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (22, [3e-300, 4e-300]),
        (None, [3.0, 4.1]),
    ]
    unique_rows = [
        (20, [-3.0, -4.0]),
        (30, [3.0, 4.0, 0.0]),
        (31, [1.0] * 5_000),
        (None, [7.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_small_df(
            spark,
            [*enumerate(invalid_vectors), *duplicate_rows, *unique_rows],
            VECTORS_SCHEMA,
        )
    )
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id, _ in [*enumerate(invalid_vectors), *unique_rows]
    ]
    assert_rows_equal(
        near_duplicate_vectors(vectors_df),
        expected + [(vec_id, 4, 20, vec_id == 20) for vec_id, _ in duplicate_rows],
    )


def test_handles_empty_input_and_rejects_invalid_recall(spark):
    assert (
        near_duplicate_vectors(create_small_df(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        LatticeHash(recall=1)


def test_near_duplicate_embeddings_finds_injected_duplicates(
    spark, corpus_tables, tmp_path
):
    originals = l2_normalize(
        np.array(
            [
                vector
                for (vector,) in read_table_rows(
                    corpus_tables, "embeddings", "embedding"
                )
            ]
        )
    )
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosine(originals[:50], 0.99, np.random.default_rng(2)),
        ]
    ).astype(np.float32)
    write_parquet(
        tmp_path / "embeddings.parquet",
        enumerate(vectors.tolist()),
        "vec_id BIGINT, embedding ARRAY<FLOAT>",
    )
    assert_rows_equal(
        queries.near_duplicate_embeddings(spark, str(tmp_path)),
        brute_force(vectors.astype(np.float64)),
    )
