"""Running aggregates that scale to groups of any size.

A window processes a whole group in one task. That is fine for an entity's days, but not for all lines of a file, all
actions of a crawler or all rows of a table. These operators range-partition the rows evenly, run the window within
each partition, and use one summary row per partition to carry a group's aggregate across partition boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthframe.operators.joins import null_safe_join
from growthframe.runtime import materialize

Order = Sequence[Column | str]


def _prefix_scan(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Order,
    value: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate ``value`` over the group's preceding rows in this partition (``_near``) and earlier ones (``_far``)."""
    # Range boundaries are sampled. Checkpointing keeps them stable for both consumers below and across retries.
    partitioned = materialize(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group_keys, "_slice"]
    preceding_partitions = (
        Window.partitionBy(*group_keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        partitioned.groupBy(*partition_keys)
        .agg(agg_func(value).alias("_far"))
        .withColumn("_far", agg_func(F.col("_far")).over(preceding_partitions))
        .filter(F.col("_far").isNotNull())
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    scanned = null_safe_join(
        partitioned.withColumn("_near", agg_func(value).over(preceding_rows)),
        F.broadcast(carryover),
        partition_keys,
    )
    return scanned.drop("_slice")


def with_preceding_sum(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, or 0 if none. ``order_by`` must have no ties."""
    preceding_sum = F.zeroifnull("_near") + F.zeroifnull("_far")
    return (
        _prefix_scan(df, group_keys, order_by, value, F.sum)
        .withColumn(output_col, preceding_sum)
        .drop("_near", "_far")
    )


def with_preceding_max(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows, or null if none. ``order_by`` must have no ties."""
    preceding_max = F.greatest("_near", "_far")
    return (
        _prefix_scan(df, group_keys, order_by, value, F.max)
        .withColumn(output_col, preceding_max)
        .drop("_near", "_far")
    )


def with_row_number(
    df: DataFrame, group_keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must have no ties."""
    return with_preceding_sum(
        df, group_keys, order_by, F.lit(1), output_col
    ).withColumn(output_col, F.col(output_col) + 1)


def _histogram(df: DataFrame, group_keys: Sequence[str], value_col: str) -> DataFrame:
    """For each distinct value in a group, count the rows with an equal (``_equal``) or greater (``_greater``) value."""
    value_counts = (
        df.dropna(subset=[value_col])
        .groupBy(*group_keys, value_col)
        .agg(F.count("*").alias("_equal"))
    )
    return with_preceding_sum(
        value_counts, group_keys, [F.desc(value_col)], F.col("_equal"), "_greater"
    )


def with_rank(
    df: DataFrame, group_keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by ``value_col`` descending; ties share a rank. ``df`` is read twice."""
    ranks = _histogram(df, group_keys, value_col).select(
        *group_keys, value_col, (F.col("_greater") + 1).alias(output_col)
    )
    return null_safe_join(df, ranks, [*group_keys, value_col])


def exact_median(
    df: DataFrame, group_keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of ``value_col`` per group, averaging the two middle values if the count is even."""
    histogram = _histogram(df, group_keys, value_col)
    sizes = histogram.groupBy(*group_keys).agg(F.sum("_equal").alias("_size"))
    is_middle_value = F.col("_size").between(
        2 * F.col("_greater"), 2 * (F.col("_greater") + F.col("_equal"))
    )
    return (
        null_safe_join(histogram, sizes, group_keys)
        .filter(is_middle_value)
        .groupBy(*group_keys)
        .agg(F.avg(value_col).alias(output_col))
    )
