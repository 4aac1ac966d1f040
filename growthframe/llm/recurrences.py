"""Duplicate detection over trillions of 64-bit keys: find keys that also occur in an owner with a smaller id.

Nearly all keys are unique, and shuffling one row per key would move several times the size of the corpus. Instead, each
task partitions its block of occurrences into buckets by key prefix and emits one row of compressed columns per bucket,
at about nine bytes per occurrence. There are as many buckets as blocks, so a bucket fits in memory just as a block
does.

With too many buckets, a block would degenerate into one row per occurrence again. Partitioning therefore runs in passes
with a fan-out of at most ``2 ** FAN_OUT_BITS`` each: one pass for 30 GB of text, and two for 250 TB.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthframe.llm.arrays import is_run_start, mix, find_runs, stable_argsort
from growthframe.llm.blocks import release_memory
from growthframe.runtime import get_shuffle_partitions

KEYS_PER_BLOCK = 700_000
MIN_BUCKET_BITS, FAN_OUT_BITS = 8, 13
# Keys with more owners than this in a single block are hot keys and get salted.
MAX_UNSALTED = 8

_PACKED = "bucket int, lane long, key binary, owner binary, place binary"
_FOUND = "source long, source_place long, colour long, copy long, copy_place long, is_first boolean"


class Occurrences(NamedTuple):
    """Parallel arrays recording that each ``key`` occurs in an ``owner`` at position ``place``."""

    key: np.ndarray
    owner: np.ndarray
    place: np.ndarray

    def take(self, rows: np.ndarray) -> "Occurrences":
        return Occurrences(*(column[rows] for column in self))

    @classmethod
    def joined(cls, parts: Iterable["Occurrences"]) -> "Occurrences":
        return cls(*map(np.concatenate, zip(*parts)))


def _serialize_int64(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress 64-bit integers, split into byte planes so that shared bytes take almost no space."""
    return compressor.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def _deserialize_occurrences(packed: pa.Table) -> Occurrences:
    def decode_column(name: str) -> list[np.ndarray]:
        byte_planes = map(
            zstandard.ZstdDecompressor().decompress, packed[name].to_pylist()
        )
        return [
            np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
            for data in byte_planes
        ]

    owner = np.concatenate([deltas.cumsum() for deltas in decode_column("owner")])
    return Occurrences(
        np.concatenate(decode_column("key")).view(np.uint64),
        owner,
        np.concatenate(decode_column("place")),
    )


def _deduplicate_and_salt(block: Occurrences, n_fixed_bits: int) -> Occurrences:
    """Keep the first occurrence per key and owner, and salt hot keys while preserving their first ``n_fixed_bits``.

    For a hot key, only the first owner in the block keeps the original key and is matched across blocks. The rest are
    matched to a copy of its occurrence under a salted key, which limits skew to a few occurrences per key and block.
    """
    block = block.take(np.argsort(block.owner, kind="stable"))
    order = stable_argsort(block.key)
    order = order[is_run_start(block.key[order]) | is_run_start(block.owner[order])]
    starts, counts = find_runs(block.key[order])
    is_hot = counts > MAX_UNSALTED
    representatives = block.take(order[starts[is_hot]])
    salts = mix(
        representatives.key + mix(representatives.owner + n_fixed_bits)
    ) >> np.uint64(n_fixed_bits)
    block.key[order[np.repeat(is_hot, counts)]] ^= np.repeat(salts, counts[is_hot])
    order.sort()
    return Occurrences(
        *(
            np.append(column[order], unsalted)
            for column, unsalted in zip(block, representatives)
        )
    )


def _partition_block(
    block: Occurrences, lane: int, n_fixed_bits: int, n_bits: int
) -> pa.RecordBatch:
    """Partition a block by the first ``n_bits`` of its keys, returning one packed row per non-empty bucket."""
    block, compressor = _deduplicate_and_salt(
        block, n_fixed_bits
    ), zstandard.ZstdCompressor(level=1)
    bucket = block.key >> np.uint64(64 - n_bits)
    order = stable_argsort(bucket)
    starts, _ = find_runs(bucket[order])
    partitions = np.split(order, starts[1:])
    return pa.record_batch(
        {
            "bucket": bucket[order[starts]].astype(np.int32),
            "lane": np.full(len(partitions), lane, np.int64),
            "key": [
                _serialize_int64(block.key[indices], compressor)
                for indices in partitions
            ],
            "owner": [
                _serialize_int64(np.diff(block.owner[indices], prepend=0), compressor)
                for indices in partitions
            ],
            "place": [
                _serialize_int64(block.place[indices], compressor)
                for indices in partitions
            ],
        }
    )


def _repartition_buckets(
    packed: DataFrame, n_lanes: int, n_fixed_bits: int, n_bits: int
) -> DataFrame:
    """Group each bucket into ``n_lanes`` blocks, and repartition those by a longer key prefix.

    A lane covers the same input blocks in every bucket, so the keys of one passage resolve to the same source.
    """

    def partition_lane(lane: pa.Table) -> pa.Table:
        return pa.table(
            _partition_block(
                _deserialize_occurrences(lane),
                lane["lane"][0].as_py(),
                n_fixed_bits,
                n_bits,
            )
        )

    return (
        packed.withColumn("lane", F.col("lane") % n_lanes)
        .groupBy("bucket", "lane")
        .applyInArrow(partition_lane, _PACKED)
    )


def _find_duplicate_keys(bucket: pa.Table) -> pa.Table:
    key, owner, position = _deserialize_occurrences(bucket)
    order = stable_argsort(mix(key))
    _, counts = find_runs(key[order])
    order = order[np.repeat(counts > 1, counts)]
    order = order[np.lexsort((position[order], owner[order], key[order]))]
    starts, counts = find_runs(key[order])
    source_idx = np.repeat(order[starts], counts)
    is_copy = owner[order] > owner[source_idx]
    source_idx = source_idx[is_copy]
    copy_idx = order[is_copy]
    starts, counts = find_runs(source_idx)
    fingerprints = np.add.reduceat(
        mix(
            mix(owner[copy_idx]).view(np.int64)
            + position[copy_idx]
            - position[source_idx]
        ),
        starts,
    ).view(np.int64)
    columns = [
        owner[source_idx],
        position[source_idx],
        np.repeat(fingerprints, counts),
        owner[copy_idx],
        position[copy_idx],
        is_run_start(source_idx),
    ]
    return pa.table(
        columns, ["source", "source_place", "colour", "copy", "copy_place", "is_first"]
    )


def find_recurrences(
    rows: DataFrame,
    extract_blocks: Callable[[pa.RecordBatch], Iterable[Occurrences]],
    n_keys: int,
) -> DataFrame:
    """Return one row per owner (``copy``) and key, for keys that also occur in an owner with a smaller id.

    ``extract_blocks`` converts a batch of ``rows`` into blocks of about ``KEYS_PER_BLOCK`` occurrences, roughly
    ``n_keys`` in total. ``source`` is an owner of the key with a smaller id: the smallest, unless the key was salted.
    ``colour`` is a fingerprint of all copies of the source occurrence and their positions relative to it, and
    ``is_first`` flags one of those copies.

    Which keys get salted depends on block boundaries, so the order of ``rows`` must be stable across task retries.
    """
    total_bits = max(MIN_BUCKET_BITS, (n_keys // KEYS_PER_BLOCK).bit_length())
    n_passes = math.ceil(total_bits / FAN_OUT_BITS)
    prefix_bits = [
        total_bits * pass_num // n_passes for pass_num in range(1, n_passes + 1)
    ]

    def partition_input(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in extract_blocks(batch):
                if len(block.key):
                    yield _partition_block(block, block.key[0] >> 1, 0, prefix_bits[0])
                release_memory()

    packed = rows.mapInArrow(partition_input, _PACKED)
    for n_fixed_bits, n_bits in zip(prefix_bits, prefix_bits[1:]):
        packed = _repartition_buckets(
            packed, 2 ** (total_bits - n_fixed_bits), n_fixed_bits, n_bits
        )
    # Assign buckets round-robin. They are equally sized and few per task, so hash partitioning would give some tasks
    # three times the work of others.
    repartitioned = packed.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "bucket"
    )
    return repartitioned.groupBy("bucket").applyInArrow(_find_duplicate_keys, _FOUND)
