"""Near-duplicate detection using MinHash LSH and sequential Bayesian verification (Satuluri and Parthasarathy, 2012).

Texts with identical shingle sets are collapsed into one node. Nodes whose signatures match in any band are candidate
pairs. Their signatures are compared in batches, and a pair is pruned as soon as its posterior probability of reaching
the threshold falls below the configured miss probability. Only the remaining pairs are joined to their texts and
verified with exact Jaccard similarity.

Only the connected components are needed, so the buckets are searched in two passes. The first compares each member with
a representative of its bucket, which takes linear time and connects duplicate clusters of any size. The second compares
all pairs that are still in different components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from growthframe.llm.arrays import is_run_start, mix, offsets, concat_ranges, find_runs
from growthframe.llm.blocks import as_bytes, blocks, map_text_blocks
from growthframe.llm.components import (
    LINKS,
    connected_components,
    build_star_forest,
    with_component_id,
    with_root,
)
from growthframe.llm.recurrences import Occurrences, find_recurrences
from growthframe.llm.rows import row_key, pack_row
from growthframe.llm.scratch import Materializer, scratch_tables
from growthframe.llm.tiles import assign_tiles, map_tiles, iter_tile_sides
from growthframe.llm.words import LOWER_CASE, TokenizedTexts
from growthframe.operators.joins import null_safe_join
from growthframe.runtime import materialize

TEXTS_PER_SLICE = 256
SHINGLES_PER_SLICE = 1_000_000
SHINGLES_PER_STEP = 512

_SURVIVORS = "tile long, node long, root long, band int, is_left boolean, is_right boolean, in_largest boolean"


@dataclass(frozen=True)
class MinHash:
    """Match texts whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    A signature has ``n_hashes`` 16-bit MinHash values, compared ``batch`` at a time. ``miss`` bounds the probability
    that a pair at the threshold shares no band, and the posterior probability that a pruned pair reaches the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 252
    batch: int = 36
    miss: float = 1e-5

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )
        if (1 - self.threshold) ** self.n_hashes > self.miss:
            raise ValueError(
                f"{self.n_hashes} hashes are too few for this threshold and miss probability."
            )

    @cached_property
    def band_width(self) -> int:
        """The largest (most selective) band width whose false negative rate is at most ``miss``."""
        widths = range(1, self.n_hashes + 1)
        return max(
            width
            for width in widths
            if (1 - self.threshold**width) ** (self.n_hashes // width) <= self.miss
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches required after each batch, keyed by hashes compared so far. Assumes a uniform prior."""
        similarity = np.linspace(0, 1, 2001)[:-1] + 1 / 4000
        match_prob = similarity + (1 - similarity) / 2**16
        is_similar = similarity >= min(self.threshold, similarity[-1])
        min_matches = {}
        for n_compared in [
            *range(self.batch, self.n_hashes, self.batch),
            self.n_hashes,
        ]:
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                n_compared - matches
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            min_matches[n_compared] = int(
                np.argmax(
                    posterior[:, is_similar].sum(axis=1)
                    >= self.miss * posterior.sum(axis=1)
                )
            )
        return min_matches

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        text_idx, _, hashes = TokenizedTexts(texts, LOWER_CASE).windows(
            self.shingle_words, short_texts=True
        )
        sorted_hashes = map(
            np.sort,
            np.split(hashes, np.searchsorted(text_idx, np.arange(1, len(texts)))),
        )
        return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]

    def sketch(self, texts: list[bytes]) -> tuple[list[int], list[bytes], list[bytes]]:
        """Return the size, digest and MinHash signature of each text's shingle set."""
        shingle_sets = self.shingle_sets(texts)
        multipliers = mix(np.arange(self.n_hashes)).astype(np.uint32)[
            :, None
        ] | np.uint32(1)
        min_hashes = np.full(
            (len(shingle_sets), self.n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for running_min, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), SHINGLES_PER_STEP):
                permuted = multipliers * shingles[
                    start : start + SHINGLES_PER_STEP
                ].astype(np.uint32)
                np.minimum(running_min, permuted.min(axis=1), out=running_min)
        signatures = [
            signature.tobytes() for signature in mix(min_hashes).astype(np.uint16)
        ]
        return (
            list(map(len, shingle_sets)),
            [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            signatures,
        )

    def minima(self, signatures: list[bytes]) -> np.ndarray:
        """Deserialize signatures into a matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, self.n_hashes)

    def bands(self, nodes: pa.RecordBatch) -> Occurrences:
        """Return the LSH bucket, node id and band index for every band of each node's signature."""
        n_nodes = len(nodes)
        n_bands = self.n_hashes // self.band_width
        min_hashes = self.minima(nodes["signature"].to_pylist())[
            :, : n_bands * self.band_width
        ]
        buckets = band_idx = np.tile(np.arange(n_bands), n_nodes)
        for column in min_hashes.reshape(-1, self.band_width).T:
            buckets = mix(buckets) + column
        return Occurrences(
            mix(buckets), nodes["node"].to_numpy().repeat(n_bands), band_idx
        )

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of ``signatures`` row indices that meet the minimum match count after every batch."""
        matches, start = np.zeros(len(left), np.int64), 0
        for end, min_matches in self.least_matches.items():
            matches += (
                signatures[left, start:end] == signatures[right, start:end]
            ).sum(axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
            start = end
        return left, right

    def _surviving_pairs(
        self, tiles: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tile's cross-component pairs that pass pruning and did not collide in an earlier band."""
        signatures = self.minima(tiles["signature"].to_pylist())
        root, band, in_largest = (
            tiles[name].to_numpy() for name in ("root", "band", "in_largest")
        )
        for left, right in iter_tile_sides(tiles):
            n_prev_bands = band[left[0]]
            rows, columns = np.nonzero(
                (root[left, None] < root[right]) | in_largest[right]
            )
            left, right = self.prune(signatures, left[rows], right[columns])
            prev_bands = signatures[:, : n_prev_bands * self.band_width].reshape(
                len(tiles), n_prev_bands, self.band_width
            )
            is_new_pair = (
                ~(prev_bands[left] == prev_bands[right]).all(axis=2).any(axis=1)
            )
            if is_new_pair.any():
                yield left[is_new_pair], right[is_new_pair]

    def screen(self, tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the tile rows that belong to at least one pair that passes pruning."""
        keep_mask = np.zeros(len(tiles), bool)
        for left, right in self._surviving_pairs(tiles):
            keep_mask[left] = keep_mask[right] = True
        yield from tiles.filter(keep_mask).select(
            [field.split()[0] for field in _SURVIVORS.split(",")]
        ).to_batches()

    def confirm(self, tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield edges connecting the components of unpruned pairs whose exact similarity meets the threshold."""
        texts = tiles["text"].combine_chunks()
        root = tiles["root"].to_numpy()
        shingle_sets = [
            shingles
            for block in blocks(texts)
            for shingles in self.shingle_sets(as_bytes(texts[block]))
        ]
        edges = [
            edge
            for pairs in self._surviving_pairs(tiles)
            for edge in self._exact_links(shingle_sets, root, *pairs)
        ]
        yield build_star_forest(*np.array(edges, np.int64).reshape(-1, 2).T)

    def _exact_links(
        self,
        shingle_sets: list[np.ndarray],
        root: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> list:
        """Return edges verified by exact Jaccard similarity, one left set at a time, skipping connected pairs."""
        rows, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
        left, right, labels = inverse[: len(left)], inverse[len(left) :], root[rows]
        sizes = np.array([len(shingle_sets[row]) for row in rows])
        shingle_ids = (
            pa.array(np.concatenate([shingle_sets[row] for row in rows]))
            .dictionary_encode()
            .indices.to_numpy()
        )
        last_seen_in = np.full(shingle_ids.max() + 1, -1)
        set_offsets = offsets(sizes)
        edges = []
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        for start, length in zip(*find_runs(left)):
            current = left[start]
            candidates = right[start : start + length]
            candidates = candidates[labels[candidates] != labels[current]]
            last_seen_in[
                shingle_ids[set_offsets[current] : set_offsets[current + 1]]
            ] = current
            is_shared = (
                last_seen_in[
                    shingle_ids[
                        concat_ranges(set_offsets[candidates], sizes[candidates])
                    ]
                ]
                == current
            )
            n_shared = np.add.reduceat(
                is_shared, offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            is_similar = threshold.denominator * n_shared >= threshold.numerator * (
                sizes[current] + sizes[candidates] - n_shared
            )
            for other_label in set(labels[candidates[is_similar]]):
                edges.append((other_label, labels[current]))
                labels[labels == other_label] = labels[current]
        return edges


def _representative_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Build buckets that pair each representative node once with every later node it represents in a shared band."""
    n_bands = minhash.n_hashes // minhash.band_width

    def iter_bands_with_sizes(batch: pa.RecordBatch) -> Iterator[Occurrences]:
        # The band index is not needed here, so reuse the place field for the shingle count.
        yield minhash.bands(batch)._replace(
            place=batch["n_shingles"].to_numpy().repeat(n_bands)
        )

    collisions = find_recurrences(
        nodes.select("node", "n_shingles", "signature"),
        iter_bands_with_sizes,
        nodes.count() * n_bands,
    )
    endpoints = (
        F.struct(F.col(side).alias("node"), F.col(f"{side}_place").alias("n_shingles"))
        for side in ("source", "copy")
    )
    members = collisions.select(
        F.col("source").alias("bucket"), F.inline(F.array(*endpoints))
    ).distinct()
    is_representative = F.col("node") == F.col("bucket")
    flag_cols = {
        "is_left": is_representative,
        "is_right": ~is_representative,
        "in_largest": F.lit(False),
    }
    return members.withColumns({"root": F.col("node"), "band": F.lit(0), **flag_cols})


def _cross_component_buckets(
    candidates: DataFrame, components: DataFrame, minhash: MinHash, store: Materializer
) -> DataFrame:
    """Build LSH buckets that pair the members outside each bucket's largest component with all other members.

    Single-component buckets are skipped, as are two-member buckets, which were already compared in the first pass.
    """

    def explode_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bucket, _, band = minhash.bands(batch)
            members = batch.drop_columns("signature").take(np.cumsum(band == 0) - 1)
            yield members.append_column("bucket", bucket.view(np.int64)).append_column(
                "band", band.astype(np.int32)
            )

    nodes_with_root = with_root(
        candidates.select("node", "n_shingles", "signature"), components
    )
    members = store(
        nodes_with_root.mapInArrow(
            explode_bands,
            "node long, n_shingles long, root long, bucket long, band int",
        )
    )
    counts_by_bucket = members.groupBy("bucket", "root").count().groupBy("bucket")
    is_unresolved = ((F.count("*") > 1) & (F.sum("count") > 2)).alias("is_open")
    unresolved_buckets = counts_by_bucket.agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"), is_unresolved
    ).filter("is_open")
    in_largest = F.col("root") == F.col("largest")
    flag_cols = {
        "is_left": ~in_largest,
        "is_right": F.lit(True),
        "in_largest": in_largest,
    }
    return (
        null_safe_join(members, store(unresolved_buckets), ["bucket"], "inner")
        .withColumns(flag_cols)
        .drop("largest", "is_open")
    )


def _find_verified_edges(
    buckets: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    tiles = assign_tiles(
        buckets, 1 / TEXTS_PER_SLICE + F.col("n_shingles") / SHINGLES_PER_SLICE
    ).drop("n_shingles")
    filtered_tiles = map_tiles(
        tiles.join(candidates.drop("text"), "node"), minhash.screen, _SURVIVORS
    )
    return map_tiles(filtered_tiles.join(candidates, "node"), minhash.confirm, LINKS)


def _find_components(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash, store: Materializer
) -> DataFrame:
    initial_buckets = store(_representative_buckets(nodes, minhash))
    candidate_nodes = store(
        nodes.drop("digest", "first_id").join(
            initial_buckets.select("node").distinct(), "node"
        )
    )
    candidates = store(
        texts.join(candidate_nodes, "key").drop("key").dropDuplicates(["node"])
    )
    components = connected_components(
        _find_verified_edges(initial_buckets, candidates, minhash), store
    )
    unresolved_buckets = store(
        _cross_component_buckets(candidate_nodes, components, minhash, store)
    )
    if unresolved_buckets.isEmpty():
        return components
    return connected_components(
        components.union(_find_verified_edges(unresolved_buckets, candidates, minhash)),
        store,
    )


def _assign_components(
    docs: DataFrame, minhash: MinHash, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``component_id`` (its component's smallest key, null ids last)."""
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    sort_key = F.struct(F.isnull("key.id").alias("no_id"), "key")
    sketch_cols = map_text_blocks(
        minhash.sketch, "n_shingles long, digest binary, signature binary", "text"
    )
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        sketches = store(texts.select("key", *sketch_cols.values()))
        distinct_sketches = (
            sketches.filter("n_shingles > 0")
            .groupBy(*sketch_cols)
            .agg(F.min(sort_key).alias("first_id"))
        )
        nodes = store(
            distinct_sketches.withColumns(
                {"key": F.col("first_id.key"), "node": F.monotonically_increasing_id()}
            )
        )
        labelled_nodes = with_component_id(
            nodes.select("node", "digest", "first_id"),
            _find_components(texts, nodes, minhash, store),
        )
        component_id = F.coalesce("component_id.key", "key").alias("component_id")
        return materialize(
            null_safe_join(sketches, labelled_nodes, ["digest"]).select(
                "key", "n_shingles", component_id
            )
        )


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each input row to a connected component of near-duplicates.

    Returns one row per input row with its id, ``n_shingles``, ``component_id`` (the smallest id in its component) and
    ``kept`` (whether that id is its own).

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than a shingle produces one shingle.
    Null texts and texts without words have no shingles and match nothing. Rows with the same id are each evaluated on
    their own text, so duplicate rows get the same result. Null ids sort last. Texts are never truncated, other columns
    are ignored, and empty input produces empty output.
    """
    doc_id = F.col("key.id")
    component_id = F.col("component_id.id")
    columns = [
        doc_id.alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    ]
    return _assign_components(docs, minhash, id_col, text_col).select(*columns)


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per ``near_duplicates`` component, keeping the smallest id."""
    canonical_keys = (
        _assign_components(docs, minhash, id_col, text_col)
        .filter("key = component_id")
        .select("key")
    )
    # Match the key types exactly so the join reuses the dropDuplicates partitioning and texts are shuffled only once.
    join_key = row_key(id_col, text_col).cast(canonical_keys.schema["key"].dataType)
    deduplicated = docs.select(join_key.alias("key"), pack_row()).dropDuplicates(
        ["key"]
    )
    return deduplicated.join(canonical_keys.distinct(), "key", "left_semi").select(
        "row.*"
    )
