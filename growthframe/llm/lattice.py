"""Detect near-duplicate embeddings using locality-sensitive hashing (LSH) on the E8 lattice (Jégou et al., 2008).

Each hash table randomly projects a unit vector to a few 8-dimensional blocks and quantizes each block to its nearest
E8 point. Together these points identify the vector's home cell. The vector also probes the adjacent cells with the
nearest boundaries (multi-probe LSH), and is compared by exact cosine similarity with the vectors indexed in each cell.

Identical vectors are first collapsed into one node. A pair is counted only in the first table in which it collides, so
tasks can return counts and spanning forests instead of materializing every pair in a dense cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthframe.llm.arrays import mix, find_component_roots
from growthframe.llm.components import connected_components, with_component_id
from growthframe.llm.scratch import scratch_tables
from growthframe.llm.tiles import assign_tiles, map_tiles, iter_tile_sides
from growthframe.operators.joins import null_safe_join
from growthframe.runtime import materialize

VECTORS_PER_SLICE = 1024
PAIRS_PER_STEP = 500_000
SIMULATED_PAIRS = 4_000
# Target number of unrelated vectors per cell. Kept low so that most probes hit an empty cell and shuffle no vectors.
STRANGERS_PER_CELL = 0.05

# Vectors and projections are rounded to these grids so that their products are exact and reproducible across machines.
_VECTOR_GRID, _PROJECTION_GRID = 2.0**20, 2.0**12
_VISITS = "node long, bucket long, table int, is_right boolean"
_FOUND = "node long, root long, n_links long"

# The 240 E8 roots (points nearest the origin): squared norm 2, all-integer or all-half-integer, with an even sum.
ROOTS = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
ROOTS = ROOTS[((ROOTS**2).sum(axis=1) == 2) & (ROOTS.sum(axis=1) % 2 == 0)]


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Return the nearest D8 points (integer vectors with an even sum).

    If rounding gives an odd sum, the coordinate with the largest rounding error is rounded the other way.
    """
    rounded = np.rint(points)
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dim = np.abs(points[odd] - rounded[odd]).argmax(axis=1)
    rounded[odd, max_error_dim] += np.where(
        points[odd, max_error_dim] >= rounded[odd, max_error_dim], 1, -1
    )
    return rounded


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-dimensional row (Conway and Sloane, 1982)."""
    d8 = _nearest_d8(points)
    coset = _nearest_d8(points - 0.5) + 0.5
    return np.where(
        (((points - d8) ** 2 - (points - coset) ** 2).sum(axis=1) <= 0)[:, None],
        d8,
        coset,
    )


def _unit_vectors_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalized float64 vectors."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(rows), dimension)
        )
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe E8 LSH for linking vectors whose cosine similarity is at least ``threshold``.

    A cell is identified by ``n_blocks`` E8 points, and each vector probes ``n_probes`` cells besides its home cell. A
    pair at the threshold is projected about ``spread`` apart in each block, where adjacent lattice points are 1.41
    apart. The number of tables is chosen to find such a pair with probability ``recall``; more similar pairs have
    higher recall.
    """

    threshold: float = 0.95
    recall: float = 0.999
    n_blocks: int = 2
    n_probes: int = 4
    spread: float = 0.3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")

    def _meetings(self, cosine: float) -> np.ndarray:
        """Simulate pairs and flag which of one vector's home and probe cells collide with the other's home cell.

        A Gaussian projection separates a pair by Gaussian noise, regardless of the data distribution.
        """
        rng = np.random.default_rng(self.seed)
        shape = (SIMULATED_PAIRS, 8 * self.n_blocks)
        points = rng.uniform(0, 2, shape)
        perturbed = points + rng.normal(
            0, self.spread * math.sqrt((1 - cosine) / (1 - self.threshold) / 8), shape
        )
        return self._cells_at(points) == self._cells_at(perturbed)[:, :1]

    @cached_property
    def n_tables(self) -> int:
        collision_prob = self._meetings(self.threshold).any(axis=1).mean()
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-min(collision_prob, self.recall))
        )

    def sized_for(self, n_vectors: int) -> "LatticeHash":
        """Return a copy with enough blocks to keep collisions of unrelated vectors rare, avoiding quadratic work.

        With the default settings, each extra block makes these collisions 30x rarer and requires 1.7x as many tables.
        """
        collision_prob = max(
            replace(self, n_blocks=1)._meetings(0)[:, 0].mean(), 1 / SIMULATED_PAIRS
        )
        required_blocks = math.log(
            max(n_vectors, 1) / STRANGERS_PER_CELL, 1 / collision_prob
        )
        return replace(self, n_blocks=max(self.n_blocks, math.ceil(required_blocks)))

    @lru_cache(maxsize=256)
    def _projection(self, dimension: int, table: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng([self.seed, dimension, table])
        scale = self.spread / math.sqrt(8 * (2 - 2 * self.threshold))
        matrix_and_shift = rng.normal(
            0, scale, (dimension, 8 * self.n_blocks)
        ), rng.uniform(0, 2, 8 * self.n_blocks)
        return tuple(
            np.rint(values * _PROJECTION_GRID) / _PROJECTION_GRID
            for values in matrix_and_shift
        )

    def _cells_at(self, points: np.ndarray) -> np.ndarray:
        """Return each point's home cell key followed by its probe keys. Keys are linear in the cell coordinates."""
        factors = mix(np.arange(8 * self.n_blocks)).view(np.int64)
        centers = nearest_e8(points.reshape(-1, 8))
        home_keys = (2 * centers).astype(np.int64).reshape(points.shape) @ factors
        key_offsets = (factors.reshape(-1, 8) @ (2 * ROOTS).astype(np.int64).T).ravel()
        probe_costs = ((centers - points.reshape(-1, 8)) @ ROOTS.T).reshape(
            len(points), -1
        )
        cells = [home_keys]
        for _ in range(self.n_probes):
            nearest = probe_costs.argmin(axis=1)
            probe_costs[np.arange(len(points)), nearest] = np.inf
            cells.append(home_keys + key_offsets[nearest])
        return np.column_stack(cells)

    def cells(self, unit_vecs: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's home cell key followed by its probe keys for the given hash table."""
        matrix, shift = self._projection(unit_vecs.shape[1], table)
        keys = self._cells_at(
            np.rint(unit_vecs * _VECTOR_GRID) / _VECTOR_GRID @ matrix + shift
        )
        return mix(mix(keys) + np.uint64(unit_vecs.shape[1] << 32 | table)).view(
            np.int64
        )


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], lattice: LatticeHash, n_tables: int
) -> Iterator[pa.RecordBatch]:
    is_home = np.arange(lattice.n_probes + 1) == 0
    for batch in batches:
        for start in range(0, len(batch), VECTORS_PER_SLICE):
            chunk = batch[start : start + VECTORS_PER_SLICE]
            for (rows, unit_vecs), table in product(
                _unit_vectors_by_dimension(chunk["vector"]), range(n_tables)
            ):
                node = np.repeat(chunk["node"].to_numpy()[rows], len(is_home))
                cell = lattice.cells(unit_vecs, table).ravel()
                columns = [
                    node,
                    cell,
                    np.full(len(node), table, np.int32),
                    np.tile(is_home, len(rows)),
                ]
                yield pa.record_batch(columns, ["node", "bucket", "table", "is_right"])


def _find_similar_pairs(
    tiles: pa.Table, unit_vecs: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield batches of (left, right) row index pairs with cosine >= ``threshold`` and left node id < right node id."""
    node = tiles["node"].to_numpy()
    pairs = []
    n_pairs = 0
    for left, right in iter_tile_sides(tiles):
        rows, cols = np.nonzero(
            (unit_vecs[left] @ unit_vecs[right].T >= threshold)
            & (node[left, None] < node[right])
        )
        if len(rows):
            pairs.append(np.stack([left[rows], right[cols]]))
            n_pairs += len(rows)
        if n_pairs >= PAIRS_PER_STEP:
            yield np.hstack(pairs)
            pairs, n_pairs = [], 0
    if pairs:
        yield np.hstack(pairs)


def _deduplicate_pairs(
    pairs: np.ndarray, tables: np.ndarray, unit_vecs: np.ndarray, lattice: LatticeHash
) -> np.ndarray:
    """Drop pairs that also collide in a hash table earlier than their tile's."""
    prior_table = 0
    cells = np.empty((len(unit_vecs), lattice.n_probes + 1), np.int64)
    while len(pending := np.flatnonzero(tables[pairs[0]] > prior_table)):
        rows = np.flatnonzero(np.bincount(pairs[:, pending].ravel()))
        cells[rows] = lattice.cells(unit_vecs[rows], prior_table)
        collided = (cells[pairs[0, pending]] == cells[pairs[1, pending], :1]).any(
            axis=1
        )
        pairs = np.delete(pairs, pending[collided], axis=1)
        prior_table = prior_table + 1
    return pairs


def _compare_tiles(tiles: pa.Table, lattice: LatticeHash) -> Iterator[pa.RecordBatch]:
    """Yield the local component root and number of newly linked rows for each tile member with new links."""
    for rows, unit_vecs in _unit_vectors_by_dimension(tiles["vector"].combine_chunks()):
        members = tiles.drop_columns("vector").take(rows)
        node, n_rows, tables = (
            members[name].to_numpy() for name in ("node", "n_rows", "table")
        )
        for pairs in _find_similar_pairs(members, unit_vecs, lattice.threshold):
            left, right = _deduplicate_pairs(pairs, tables, unit_vecs, lattice)
            n_links = np.bincount(left, n_rows[right], len(node)) + np.bincount(
                right, n_rows[left], len(node)
            )
            columns = [
                node,
                node[find_component_roots(left, right, len(node))],
                n_links.astype(np.int64),
            ]
            yield pa.record_batch(columns, ["node", "root", "n_links"]).filter(
                n_links > 0
            )


def near_duplicate_vectors(
    vectors: DataFrame,
    lattice: LatticeHash = LatticeHash(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per input row with its id, ``n_links`` (the number of rows it links to), ``component_id`` (the
    smallest id in its component) and ``kept`` (whether that id is its own).

    Pairs below the threshold are never linked. Vectors that are null, empty or all zero, or contain a null or
    non-finite value, have no links, and vectors of different dimensions are never linked. Duplicate rows are linked
    like any other identical vectors, and rows that share an id are each evaluated on their own vector. Null ids sort
    last. Other columns are ignored, and empty input yields empty output.
    """
    vector = F.col(vector_col)
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    df = vectors.select(F.col(id_col).alias("id"), valid_vector.alias("vector"))
    df = df.withColumn(
        "digest", F.struct(*(F.xxhash64(F.lit(seed), "vector") for seed in range(2)))
    )
    with scratch_tables(vectors.sparkSession, "lattice") as store:
        by_vector = df.dropna(subset="vector").groupBy("digest", "vector")
        distinct = by_vector.agg(
            F.min("id").alias("first_id"), F.count("*").alias("n_rows")
        )
        nodes = store(distinct.withColumn("node", F.monotonically_increasing_id()))

        lattice = lattice.sized_for(nodes.count())
        assign_buckets = partial(
            _assign_buckets, lattice=lattice, n_tables=lattice.n_tables
        )
        buckets = store(
            nodes.select("node", "vector").mapInArrow(assign_buckets, _VISITS)
        )
        tiles = assign_tiles(
            buckets.withColumn("is_left", F.lit(True)), F.lit(1 / VECTORS_PER_SLICE)
        )
        tiles = tiles.join(nodes.select("node", "n_rows", "vector"), "node")
        edges = store(
            map_tiles(tiles, partial(_compare_tiles, lattice=lattice), _FOUND)
        )

        components = with_component_id(
            nodes.drop("vector"),
            connected_components(edges.filter("node != root"), store),
        )
        node_stats = components.join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        n_links = F.zeroifnull("n_links") + F.zeroifnull(F.col("n_rows") - 1)
        min_id = F.coalesce("component_id", "id")
        columns = [
            n_links.alias("n_links"),
            min_id.alias("component_id"),
            min_id.eqNullSafe(F.col("id")).alias("kept"),
        ]
        return materialize(
            null_safe_join(df, node_stats, ["digest"]).select(
                F.col("id").alias(id_col), *columns
            )
        )
