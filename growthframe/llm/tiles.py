"""Pairwise comparison within arbitrarily large buckets, using tiles of bounded size.

Every left member of a bucket must be compared with every right member. Both sides are hash-partitioned into slices, and
each pair of slices forms a tile that one task compares in memory. Pairs are never materialized as rows, no member is
dropped, and a skewed bucket, even one holding a third of the corpus, is distributed across the whole cluster.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.llm.arrays import find_runs
from growthframe.operators.joins import null_safe_join

MIN_SLICE_FRACTION = 1 / 8


def assign_tiles(members: DataFrame, weight: Column) -> DataFrame:
    """Replicate each member ``(bucket, node, is_left, is_right, ...)`` once per ``tile`` it belongs to.

    ``weight`` is the fraction of a full slice that the member occupies. Large slices only reduce replication of the
    other side, so smaller ones are used when that side is small. Buckets with no pairs to compare produce no rows.
    """
    left_weight, right_weight = (
        F.sum(F.when(F.col(f"is_{side}"), weight)) for side in ("left", "right")
    )
    slice_size = F.greatest(
        F.least(4 * left_weight, 4 * right_weight, F.lit(1)), F.lit(MIN_SLICE_FRACTION)
    )
    n_slices = [
        F.ceil(left_weight / slice_size).alias("n_left"),
        F.ceil(right_weight / slice_size).alias("n_right"),
    ]
    grid_shapes = members.groupBy("bucket").agg(
        *n_slices, F.count("*").alias("n_members")
    )
    grid_shapes = grid_shapes.filter(
        "n_members > 1 AND n_left > 0 AND n_right > 0"
    ).drop("n_members")

    n_left = F.col("n_left")
    n_right = F.col("n_right")
    zero = F.lit(0).cast("long")
    row = F.pmod(F.xxhash64("node"), n_left)
    column = F.pmod(F.xxhash64("node"), n_right)
    row_tiles = F.when(
        F.col("is_left"), F.sequence(row * n_right, (row + 1) * n_right - 1)
    )
    column_tiles = F.when(
        F.col("is_right"),
        F.transform(F.sequence(zero, n_left - 1), lambda i: i * n_right + column),
    )
    tile_indices = F.coalesce(
        F.array_union(row_tiles, column_tiles), row_tiles, column_tiles
    )
    exploded_df = null_safe_join(members, grid_shapes, ["bucket"], "inner").withColumn(
        "place", F.explode(tile_indices)
    )
    tile_cols = {
        "tile": F.xxhash64("bucket", "place"),
        "is_left": F.col("is_left") & (F.expr("place div n_right") == row),
        "is_right": F.col("is_right") & (F.col("place") % n_right == column),
    }
    return exploded_df.withColumns(tile_cols).drop(
        "bucket", "place", "n_left", "n_right"
    )


def map_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to tables of complete tiles. Small tiles are batched; ``iter_tile_sides`` separates them."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered_batches, batch])
            tile_ids = table["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
            if last_tile_start:
                yield from compare(table[:last_tile_start])
            buffered_batches = table[last_tile_start:].to_batches()
        if buffered_batches:
            yield from compare(pa.Table.from_batches(buffered_batches))

    # Sort the members so that the output is deterministic across task retries.
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(compare_partition, schema)
    )


def iter_tile_sides(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each tile that has members on both sides."""
    is_left = table["is_left"].to_numpy()
    is_right = table["is_right"].to_numpy()
    for start, length in zip(*find_runs(table["tile"].to_numpy())):
        left, right = (
            start + np.flatnonzero(mask[start : start + length])
            for mask in (is_left, is_right)
        )
        if len(left) and len(right):
            yield left, right
