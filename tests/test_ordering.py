"""Tests for running aggregates on skewed groups against plain windows, and for joins on null or duplicate keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from growthframe.operators import joins, ordering
from growthframe.runtime import create_small_df
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows (half in one group, a quarter in the null group) with duplicate and null values."""
    return spark.range(2001).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 37) END AS group",
        "nullif(hash(id) % 200, 7) AS value",
    )


def test_row_number_matches_window_function(rows):
    expected = rows.withColumn(
        "n", F.row_number().over(Window.partitionBy("group").orderBy("id"))
    )
    assert_rows_equal(ordering.with_row_number(rows, ["group"], ["id"], "n"), expected)


def test_preceding_max_propagates_across_all_null_partitions(rows):
    sparse_col = F.when(F.col("id").isin(10, 11, 1500), F.col("id"))
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.withColumn("last", F.max(sparse_col).over(preceding_window))
    assert_rows_equal(
        ordering.with_preceding_max(rows, ["group"], ["id"], sparse_col, "last"),
        expected,
    )


def test_ties_share_a_rank(rows):
    rank = F.when(
        F.col("value").isNotNull(),
        F.rank().over(Window.partitionBy("group").orderBy(F.desc("value"))),
    )
    assert_rows_equal(
        ordering.with_rank(rows, ["group"], "value", "rank"),
        rows.withColumn("rank", rank),
    )


def test_exact_median_matches_builtin_median(rows):
    assert_rows_equal(
        ordering.exact_median(rows, ["group"], "value", "median"),
        rows.groupBy("group").agg(F.median("value")),
    )


def test_semi_and_anti_joins_are_null_safe(spark):
    names_df = create_small_df(spark, [["a"], ["b"], [None]], "name STRING")
    lookup_df = create_small_df(spark, [["a"], ["a"], [None]], "name STRING")
    assert_rows_equal(joins.semi_join(names_df, lookup_df, ["name"]), [("a",), (None,)])
    assert_rows_equal(joins.anti_join(names_df, lookup_df, ["name"]), [("b",)])


@pytest.mark.parametrize(
    "limit, strategy", [(5, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_row_limit(spark, rows, capsys, limit, strategy):
    joined_df = rows.join(joins.broadcast_if_few(spark.range(5), limit), "id")
    joined_df.explain()
    assert strategy in capsys.readouterr().out and joined_df.count() == 5


@pytest.mark.parametrize("limit, n_rows", [(5, 5), (4, 2001)])
def test_prefilter_is_applied_only_within_broadcast_limit(spark, rows, limit, n_rows):
    key_hashes_df = spark.range(5).select(joins.key_hash(["id"]))
    assert joins.prefilter(rows, ["id"], key_hashes_df, limit).count() == n_rows
