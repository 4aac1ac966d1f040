"""Pack pass-through rows into compressed bundles to reduce shuffle size.

A shuffle serialises rows individually, repeating their string values. Packing rows that share a key into a compressed
columnar bundle takes a fraction of the bytes, and ordering by that key only has to sort the bundles. Functions that run
in tasks are nested so that executors do not need this package installed.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of input that a task buffers before packing them into bundles.
BUFFER_BYTES = 16 << 20


def pack_bundles(
    df: DataFrame, key: str, buffer_bytes: int = BUFFER_BYTES
) -> DataFrame:
    """Pack each partition's rows by ``key`` into a binary ``bundle`` column. A key can have multiple bundles."""

    def to_parquet_bytes(table: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        pq.write_table(
            table,
            sink,
            compression="zstd",
            use_dictionary=False,
            write_statistics=False,
        )
        return sink.getvalue().to_pybytes()

    def bundle_by_key(table: pa.Table) -> list[pa.RecordBatch]:
        key_counts = (
            table.group_by(key, use_threads=False)
            .aggregate([([], "count_all")])
            .sort_by(key)
        )
        sorted_table = table.sort_by(key)
        lengths = key_counts["count_all"].to_pylist()
        bundles = [
            to_parquet_bytes(sorted_table.slice(*span))
            for span in zip(accumulate(lengths, initial=0), lengths)
        ]
        return pa.table(
            {key: key_counts[key], "bundle": pa.array(bundles, pa.binary())}
        ).to_batches()

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= buffer_bytes:
                yield from bundle_by_key(pa.Table.from_batches(buffer))
                buffer, n_bytes = [], 0
        if buffer:
            yield from bundle_by_key(pa.Table.from_batches(buffer))

    return df.mapInArrow(
        pack_partition, StructType([df.schema[key]]).add("bundle", "binary")
    )


def unpack_bundles(bundles: DataFrame, schema: StructType) -> DataFrame:
    """Unpack bundles into rows with the given ``schema``, preserving bundle order."""

    def unpack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in batch["bundle"]:
                yield from pq.ParquetFile(
                    pa.BufferReader(bundle.as_buffer())
                ).iter_batches(use_threads=False)

    return bundles.select("bundle").mapInArrow(unpack_partition, schema)
