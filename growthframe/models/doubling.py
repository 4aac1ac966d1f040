"""Doubling times of cumulative counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.operators.rollup import drop_null_keys, build_history_arrays


def _with_binary_search_columns(histories: DataFrame) -> DataFrame:
    """Add suffix minima (``floors``) and binary search step sizes (``strides``) to ``build_history_arrays`` output."""
    totals = F.col("confirmed")
    drop_indices = F.array_compact(
        F.transform(totals, lambda total, i: F.when(total < F.get(totals, i - 1), i))
    )
    exponents = F.sequence(F.floor(F.log2(F.size(totals))), F.lit(0))
    strides = F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))

    def build_search_struct(drops: Column) -> Column:
        # A later total can only be the minimum right after a drop, so check just those few indices.
        def suffix_min(total: Column, index: Column) -> Column:
            return F.aggregate(
                drops, total, lambda acc, i: F.least(acc, F.when(i > index, totals[i]))
            )

        return F.struct(
            F.transform(totals, suffix_min).alias("floors"), strides.alias("strides")
        )

    # As plain columns, these would be inlined into the search expression and recomputed at every step.
    return histories.select(
        "*", F.inline_outer(F.transform(F.array(drop_indices), build_search_struct))
    )


def _last_index_at_most_half(total: Column, index: Column) -> Column:
    """Return the last index before ``index`` whose total is at most half of ``total``, or -1 if there is none.

    The suffix minima are non-decreasing, so a binary search finds the last match in the whole series. If that match
    comes after ``index`` (the total later dropped by half), fall back to a linear scan of the earlier totals.
    """
    half = F.shiftright(total, 1)

    def search_step(candidate: Column, stride: Column) -> Column:
        return F.when(
            F.get("floors", candidate + stride) <= half, candidate + stride
        ).otherwise(candidate)

    def apply_linear_fallback(candidate: Column) -> Column:
        earlier_matches = F.transform(
            F.slice("confirmed", 1, index), lambda value, i: F.when(value <= half, i)
        )
        return F.when(candidate < index, candidate).otherwise(
            F.coalesce(F.array_max(earlier_matches), F.lit(-1))
        )

    return F.aggregate("strides", F.lit(-1), search_step, apply_linear_fallback)


def doubling_times(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each day with a positive total, find the last earlier day with at most half of it and the days elapsed."""
    half_days = F.transform(
        "confirmed",
        lambda total, i: F.when(
            total > 0, F.get("day", _last_index_at_most_half(total, i))
        ),
    )
    return (
        _with_binary_search_columns(
            build_history_arrays(drop_null_keys(panel, keys), keys)
        )
        .select(
            *keys,
            F.inline(F.arrays_zip("day", "confirmed", half_days.alias("half_day")))
        )
        .filter(F.col("confirmed") > 0)
        .withColumn("doubling_days", F.datediff("day", "half_day"))
    )
