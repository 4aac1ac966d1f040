"""Hash-sharded outputs that support lookup by key.

Raw keys make poor partition values: they can be too long, can differ only in case, and have high cardinality. Rows are
therefore partitioned by a hex prefix of the key's MD5 hash, and a lookup reads only the matching partition.
"""

import math

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from growthframe.runtime import get_shuffle_partitions
from growthframe.sinks.parquet import rebalance

SHARD_COLUMN = "shard"
SHARD_FIELD = f"{SHARD_COLUMN} STRING"


def _shard_key(key: Column) -> Column:
    """Hash ``key``, adding a letter prefix so that readers do not infer a numeric partition type."""
    return F.coalesce(F.concat(F.lit("x"), F.md5(key)), F.lit("unnamed"))


def sharded_writer(
    df: DataFrame, key_col: str, *partition_cols: str, digits: int | None = None
) -> DataFrameWriter:
    """Return an overwrite-mode writer partitioned by ``partition_cols`` and then by the shard of ``key_col``.

    By default there are about as many shards as shuffle partitions; ``digits=32`` gives each key its own folder.
    """
    if digits is None:
        digits = max(1, int(math.log(get_shuffle_partitions(df.sparkSession), 16)))
    key_hash = _shard_key(F.col(key_col))
    shard = F.when(F.col(key_col).isNull(), key_hash).otherwise(
        F.left(key_hash, F.lit(digits + 1))
    )
    rebalanced_df = rebalance(
        df.withColumn(SHARD_COLUMN, shard), *partition_cols, SHARD_COLUMN
    )
    return (
        rebalanced_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_cols, SHARD_COLUMN)
    )


def lookup_by_key(df: DataFrame, key_col: str, value: str | None) -> DataFrame:
    """Return the rows of a sharded output where ``key_col`` equals ``value``. Works with any shard prefix length."""
    key = F.lit(value).cast("string")
    return df.filter(
        _shard_key(key).startswith(F.col(SHARD_COLUMN)) & F.col(key_col).eqNullSafe(key)
    ).drop(SHARD_COLUMN)
