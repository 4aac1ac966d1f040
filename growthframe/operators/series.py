"""Per-entity time series operations on daily totals. Lags count rows rather than dates, and gaps are not filled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from growthframe.functions.ratios import growth_rate

DAYS_PER_WEEK = 7


def day_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("day")


def lagged_total(keys: Sequence[str], offset: int = 1) -> Column:
    return F.lag("confirmed", offset).over(day_ordered_window(keys))


def change_from_lag(keys: Sequence[str], offset: int = 1) -> Column:
    """Return the signed change from the entity's total ``offset`` rows earlier, or null if there is no such row."""
    return F.col("confirmed") - lagged_total(keys, offset)


def lagged_total_columns(keys: Sequence[str]) -> dict[str, Column]:
    """Return the totals lagged by one and seven rows, keyed by the names ``compute_metrics_from_lags`` expects."""
    return {
        "day_before": lagged_total(keys),
        "week_before": lagged_total(keys, DAYS_PER_WEEK),
    }


def with_metrics(
    totals: DataFrame, keys: Sequence[str], keep_infinite: bool = False
) -> DataFrame:
    """Compute the five chart metrics: the total, and its absolute and relative change over one and seven rows."""
    return compute_metrics_from_lags(
        totals.withColumns(lagged_total_columns(keys)), keys, keep_infinite
    )


def compute_metrics_from_lags(
    lagged: DataFrame, keys: Sequence[str], keep_infinite: bool = False
) -> DataFrame:
    """Compute the five chart metrics for rows that already have the ``lagged_total_columns``."""
    current = F.col("confirmed")
    day_before = F.col("day_before")
    week_before = F.col("week_before")
    return lagged.select(
        *keys,
        "day",
        "confirmed",
        (current - day_before).alias("new"),
        growth_rate(current, day_before, keep_infinite).alias("growth_rate"),
        (current - week_before).alias("new_weekly"),
        growth_rate(current, week_before, keep_infinite).alias("growth_rate_weekly"),
    )


def is_in_trailing_window(day: Column, last_day: Column, window_days: int) -> Column:
    """Return whether ``day`` is in the ``window_days`` calendar days ending on ``last_day``, or is later."""
    return day > F.date_sub(last_day, window_days)


def total_on_day(day: Column) -> Column:
    """Look up the entity's total on ``day`` in the output of ``build_history_arrays``; null if the day is missing."""
    return F.get("confirmed", F.array_position("day", day).cast("int") - 1)


def with_peak(histories: DataFrame) -> DataFrame:
    """Add the largest increase, ``peak_new``, and its first occurrence to the output of ``build_history_arrays``.

    The increase is from ``day_before_peak`` to ``peak_day``. All three are null for an entity with a single day.
    """
    next_totals = F.slice("confirmed", 2, F.size("confirmed"))
    peak_index = F.array_position("increases", F.col("peak_new")).cast("int")
    return (
        histories.withColumn(
            "increases",
            F.zip_with(next_totals, "confirmed", lambda curr, prev: curr - prev),
        )
        .withColumn("peak_new", F.array_max("increases"))
        .withColumns(
            {
                "peak_day": F.get("day", peak_index),
                "day_before_peak": F.get("day", peak_index - 1),
            }
        )
        .drop("increases")
    )
