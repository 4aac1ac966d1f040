"""Approximate nearest neighbour search over shapes by cosine similarity, avoiding an all-pairs comparison.

Shapes are sorted along a locality-preserving Z-order curve and compared only within blocks of consecutive points.
Blocks are assigned by row number, so they do not become skewed when many shapes are similar. A block boundary can
separate true neighbours, so the search repeats on randomly rotated curves until it reaches the target recall, measured
against the exact neighbours of a sample. Each additional pass also doubles the block size.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthframe.models.per_series import register_pickle_by_value
from growthframe.operators.joins import null_safe_join
from growthframe.operators.ordering import with_row_number
from growthframe.runtime import materialize

log = logging.getLogger(__name__)

CURVES_PER_PASS = 6
SAMPLE_SIZE = 256
# A block's similarity matrix must fit in a task's memory.
MAX_BLOCK_SIZE = 2048


def _to_unit_vectors(shapes: pa.Array) -> np.ndarray:
    """Convert a column of shapes to a matrix of L2-normalised rows."""
    matrix = shapes.flatten().to_numpy().reshape(len(shapes), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def z_order(vectors: np.ndarray, curve: int) -> list[bytes]:
    """Compute Z-order keys for unit vectors after a random rotation and shift, seeded by the ``curve`` number."""
    rng, (n_rows, n_dims) = np.random.default_rng(curve), vectors.shape
    rotated = vectors @ np.linalg.qr(rng.normal(size=(n_dims, n_dims))).Q + rng.uniform(
        1, 3, n_dims
    )
    quantized = (rotated / 4 * 65535).astype(">u2")
    bits = np.unpackbits(quantized.view(np.uint8).reshape(n_rows, n_dims, 2), axis=2)
    return [
        row.tobytes()
        for row in np.packbits(bits.transpose(0, 2, 1).reshape(n_rows, -1), axis=1)
    ]


def _assign_blocks(
    points: DataFrame, curves: range, n_points: int, block_size: int
) -> DataFrame:
    """Assign each point to one ``block`` per ``curve``. Blocks are evenly sized, with at most ``block_size`` points."""

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_unit_vectors(batch["shape"])
            for curve in curves:
                curve_batch = batch.append_column("curve", pa.repeat(curve, len(batch)))
                yield curve_batch.append_column("z", pa.array(z_order(vectors, curve)))

    keyed_df = points.mapInArrow(
        add_z_order_keys, "id BIGINT, shape ARRAY<DOUBLE>, curve BIGINT, z BINARY"
    )
    block = F.expr(f"(row - 1) * {math.ceil(n_points / block_size)} div {n_points}")
    return with_row_number(keyed_df, ["curve"], ["z", "id"], "row").select(
        "id", "shape", "curve", block.alias("block")
    )


def _search_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """Find each point's top ``k`` matches within each of its blocks."""

    def search_block(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        vectors = _to_unit_vectors(block["shape"].combine_chunks())
        cosines = vectors @ vectors.T
        np.fill_diagonal(cosines, -np.inf)
        n_matches = min(k, len(ids) - 1)
        top_idx = np.argpartition(-cosines, n_matches, axis=1)[:, :n_matches]
        similarity = np.minimum(np.take_along_axis(cosines, top_idx, axis=1), 1.0)
        return pa.table(
            {
                "id": ids.repeat(n_matches),
                "other": ids[top_idx].ravel(),
                "similarity": similarity.ravel(),
            }
        )

    return blocks.groupBy("curve", "block").applyInArrow(
        search_block, "id BIGINT, other BIGINT, similarity DOUBLE"
    )


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate and ``rank`` matches, keeping the top ``k`` per point. Each point has at most ``k`` per curve."""
    deduplicated = (
        matches.repartition("id")
        .groupBy("id", "other")
        .agg(F.max("similarity").alias("similarity"))
    )
    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    return deduplicated.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _sample_exact_thresholds(points: DataFrame, k: int) -> DataFrame:
    """Compute the exact similarity of the ``k``-th nearest neighbour for a fixed-size sample of points, in one scan."""
    sample = points.orderBy(F.xxhash64("id")).limit(SAMPLE_SIZE).toArrow()
    ids = sample["id"].to_numpy()
    query_vectors = _to_unit_vectors(sample["shape"].combine_chunks())

    def find_top_similarities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_similarities = np.full((len(ids), k + 1), -np.inf)
        for batch in batches:
            cosines = np.hstack(
                [top_similarities, query_vectors @ _to_unit_vectors(batch["shape"]).T]
            )
            top_similarities = np.partition(cosines, -k - 1, axis=1)[:, -k - 1 :]
        yield pa.record_batch(
            {"id": ids.repeat(k + 1), "threshold": top_similarities.ravel()}
        )

    # Each point's top match is itself, so its k-th neighbour has rank k + 1.
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("threshold")))
    ranked = points.mapInArrow(
        find_top_similarities, "id BIGINT, threshold DOUBLE"
    ).withColumn("place", rank)
    return materialize(ranked.filter(F.col("place") == k + 1))


def _search_curves(
    points: DataFrame, k: int, block_size: int, min_recall: float
) -> DataFrame:
    if not (n_points := points.count()):
        return points.selectExpr("id", "id AS other", "1.0D AS similarity", "1 AS rank")
    thresholds = F.broadcast(_sample_exact_thresholds(points, k))
    top_k = None
    previous_recall = -1.0
    is_true_match = (F.col("similarity") >= F.col("threshold") - 1e-9).cast("int")
    for first_curve in count(0, CURVES_PER_PASS):
        curves = range(first_curve, first_curve + CURVES_PER_PASS)
        matches = _search_blocks(
            _assign_blocks(points, curves, n_points, block_size), k
        )
        top_k = materialize(
            _keep_top_k(
                matches if top_k is None else matches.union(top_k.drop("rank")), k
            )
        )
        recall = (
            top_k.join(thresholds, "id")
            .select(F.coalesce(F.avg(is_true_match), F.lit(1.0)))
            .first()[0]
        )
        log.info(
            "After %d curves, %.1f%% of the sample's matches are true neighbours.",
            curves.stop,
            100 * recall,
        )
        if recall >= min_recall:
            return top_k
        if recall <= previous_recall and block_size == MAX_BLOCK_SIZE:
            raise RuntimeError(
                f"The search stalled at a recall of {recall:.1%}, below the {min_recall:.1%} asked for."
            )
        previous_recall = recall
        block_size = min(2 * block_size, MAX_BLOCK_SIZE)


def find_nearest_shapes(
    shapes: DataFrame,
    keys: Sequence[str],
    k: int = 5,
    block_size: int = 256,
    min_recall: float = 0.96,
) -> DataFrame:
    """Find ``k`` approximate neighbours (``neighbour_<key>``) per entity, ranked by exact cosine ``similarity``.

    The search runs until recall on the sample reaches ``min_recall``, and raises ``RuntimeError`` if it stalls first.
    """
    if not 2 * k < block_size <= MAX_BLOCK_SIZE:
        raise ValueError(
            f"A block must hold more than 2 * k shapes, and at most {MAX_BLOCK_SIZE}."
        )
    register_pickle_by_value()
    indexed_shapes = materialize(
        shapes.withColumn("id", F.monotonically_increasing_id())
    )
    matches = _search_curves(
        indexed_shapes.select("id", "shape"), k, block_size, min_recall
    )
    neighbour_cols = {key: f"neighbour_{key}" for key in keys}
    neighbour_lookup = indexed_shapes.select("id", *keys).withColumnsRenamed(
        {"id": "other", **neighbour_cols}
    )
    joined = null_safe_join(
        matches.join(indexed_shapes.select("id", *keys), "id"),
        neighbour_lookup,
        ["other"],
        "inner",
    )
    return joined.select(*keys, "rank", *neighbour_cols.values(), "similarity")
