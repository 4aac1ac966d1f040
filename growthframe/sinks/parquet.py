"""Helpers for reading and writing plain Parquet tables, in full or by partition.

Each task writes one file per table partition it has rows for. To avoid small files, callers should repartition first,
using ``Calendar.in_day_order`` or ``rebalance``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from growthframe.runtime import create_small_df
from growthframe.sources.filesystem import FileSystem, base_name


def rebalance(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by ``columns`` so that a small partition goes to one task and a large one is split across tasks."""
    return rows.hint("rebalance", *columns)


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite ``path`` and return the stored table."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_partitions(
    rows: DataFrame, path: str, partition_col: str, partitions_to_clear: Iterable = ()
) -> None:
    """Overwrite the partitions present in ``rows`` and truncate ``partitions_to_clear``, leaving others unchanged."""
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_col
    )
    # Dynamic partition overwrite skips partitions with no incoming rows, so clear those explicitly.
    if partitions_to_clear := {str(value) for value in partitions_to_clear}:
        for value in partitions_to_clear & list_partition_values(
            rows.sparkSession, path
        ):
            rows.drop(partition_col).limit(0).write.mode("overwrite").parquet(
                f"{path}/{partition_col}={value}"
            )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    if FileSystem(spark, path).exists(path):
        return spark.read.schema(schema).parquet(path)
    return create_small_df(spark, [], schema)


def list_partition_values(spark: SparkSession, path: str) -> set[str]:
    """Return the table's partition values as strings, parsed from its partition folder names."""
    fs = FileSystem(spark, path)
    children = fs.children(path) if fs.exists(path) else []
    return {
        base_name(child.path).partition("=")[2] for child in children if child.is_folder
    }
