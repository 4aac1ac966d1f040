"""Join helpers for name keys, which can be null and heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.runtime import materialize_with_counts

# Each limit keeps a broadcast in the tens of megabytes.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_HASHES = 1_000_000


def null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys`` using null-safe equality, keeping only the left side's key columns.

    No join strategy is forced. Spark broadcasts ``table`` if it is small enough. Otherwise null-safe keys force a
    separate shuffle on each side, even if ``table`` was just aggregated by ``keys``, which lets adaptive query
    execution split a skewed key across many tasks.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def semi_join(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys have a null-safe match in ``listed``."""
    return null_safe_join(rows, listed.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys have no null-safe match in ``listed``."""
    return null_safe_join(rows, listed.select(*keys), keys, "left_anti")


def with_join_hint(
    table: DataFrame, n_rows: int, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow table, or a sort-merge hint if ``n_rows`` exceeds ``limit``."""
    return table.hint("broadcast" if n_rows <= limit else "merge")


def broadcast_if_few(table: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize and count a narrow table, then apply ``with_join_hint``."""
    return with_join_hint(*materialize_with_counts(table), limit)


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``keys``. Spark's hash skips nulls, so a null flag for each key is hashed too."""
    return F.xxhash64(*keys, *map(F.isnull, keys)).alias("key_hash")


def clustering_hash(keys: Sequence[str]) -> Column:
    """Return a hash with one bit field per key, so sorting by it clusters rows that share their leading keys."""
    base = 2 ** (62 // len(keys))
    packed_hash = F.lit(0)
    for key in keys:
        packed_hash = packed_hash * base + F.pmod(F.xxhash64(key), F.lit(base))
    return packed_hash.alias("clustering_hash")


def prefilter(
    rows: DataFrame,
    keys: Sequence[str],
    hashes: DataFrame,
    limit: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Drop rows whose ``key_hash`` is not in ``hashes`` before any shuffle, using a broadcast semi join.

    This is only an optimization. Above ``limit`` hashes all rows are kept, so callers must still apply the exact filter.
    """
    hashes, n_hashes = materialize_with_counts(hashes.select("key_hash"))
    if n_hashes > limit:
        return rows
    return rows.join(
        F.broadcast(hashes), key_hash(keys) == F.col("key_hash"), "left_semi"
    )


def bloom_prefilter(
    rows: DataFrame,
    keys: Sequence[str],
    hashes: DataFrame,
    n_words: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Drop most rows whose ``key_hash`` is not in ``hashes`` before any shuffle, using a Bloom filter.

    Each hash sets one bit in a broadcast bitmap of at most ``n_words`` 64-bit words. There are no false negatives, but
    false positives increase as more bits are set, so callers must still apply the exact filter.
    """

    def get_bit_position(hash_value: Column) -> tuple[Column, Column]:
        return F.pmod(hash_value, F.lit(n_words)), F.shiftrightunsigned(
            hash_value, 58
        ).cast("int")

    word_index, bit_index = get_bit_position(F.col("key_hash"))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap = hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, bit_index = get_bit_position(key_hash(keys))
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (F.getbit("_bits", bit_index) == 1),
        "left_semi",
    )


def shortlist(
    rows: DataFrame,
    listed: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Semi-join ``rows`` to ``listed`` on ``key_hash``. Hash collisions can cause rare false positives.

    The build side holds only hashes. Up to ``limit`` hashes are broadcast; above that, a shuffled hash join is used and
    only rows that pass ``bloom_prefilter`` are shuffled. ``rows`` is never sorted.
    """
    hashes, n_hashes = materialize_with_counts(listed.select(key_hash(keys)))
    hash_matches = key_hash(keys) == F.col("key_hash")
    if n_hashes <= limit:
        return rows.join(F.broadcast(hashes), hash_matches, "left_semi")
    return bloom_prefilter(rows, keys, hashes).join(
        hashes.hint("shuffle_hash"), hash_matches, "left_semi"
    )
