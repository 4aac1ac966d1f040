"""Helpers for processing a text column with NumPy in blocks of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from growthframe.llm.arrays import offsets
from growthframe.runtime import distribute_package

# Arrays derived from a block use about 20 times its size in memory.
BLOCK_BYTES = 1 << 20


def blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = 10_000
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` within both limits. A text larger than ``max_bytes`` gets its own slice."""
    byte_offsets = offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
        )
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, replacing nulls with empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow array of consecutive lists with the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_blocks(
    function: Callable[..., Sequence],
    schema: str,
    text_col: Column | str,
    *extra_cols: Column | str,
    **limits: int,
) -> dict[str, Column]:
    """Apply ``function`` to each block of texts and return the columns of ``schema``, keyed by name.

    ``function`` receives the block converted by ``as_bytes`` and an Arrow array for each of ``extra_cols``, and returns
    one sequence per output column. ``limits`` are forwarded to ``blocks``.
    """
    distribute_package(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @F.arrow_udf(return_type)
    def process_blocks(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for block in blocks(texts, **limits):
            columns = function(
                as_bytes(texts[block]), *(column[block] for column in extra_arrays)
            )
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        release_memory()
        return pa.concat_arrays(results)

    result = process_blocks(text_col, *extra_cols)
    return {name: result[name].alias(name) for name in return_type.names}
