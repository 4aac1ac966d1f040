"""Calendar of days with data. Lookbacks count positions in this calendar, so a missing file shifts the anchor days."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.operators.bundles import pack_bundles, unpack_bundles
from growthframe.runtime import get_shuffle_partitions, create_small_df

# Target maximum number of rows each task sorts and writes when a table is ordered by day.
ROWS_PER_TASK = 2_000_000


class ShortHistoryError(ValueError):
    """Raised when the history has fewer days than a table's lookback requires."""


class Calendar:
    """Distinct ``days`` in ascending order, with per-day row counts in ``n_rows``.

    A calendar grows by one entry per day regardless of data volume (36,525 in a century), so it is safe to collect,
    broadcast and embed in query plans as literals, which file sources can use for pruning.
    """

    def __init__(self, n_rows: Mapping[date, int]):
        self.n_rows = dict(sorted(n_rows.items()))
        self.days = tuple(self.n_rows)

    @classmethod
    def of(cls, df: DataFrame, day_col: str = "day") -> Calendar:
        """Build a calendar from the distinct non-null values of ``day_col``, reading only that column."""
        return cls(dict(df.groupBy(day_col).count().dropna().collect()))

    def without_empty_days(self) -> Calendar:
        return Calendar(
            {day: row_count for day, row_count in self.n_rows.items() if row_count}
        )

    def require(self, n_days: int) -> None:
        if len(self.days) < n_days:
            raise ShortHistoryError(
                f"At least {n_days} days of history are needed, but there are {len(self.days)}."
            )

    def back(self, offset: int) -> Column:
        """Return the day ``offset`` positions before the latest, or null if the calendar is too short."""
        return F.lit(
            self.days[-1 - offset] if 0 <= offset < len(self.days) else None
        ).cast("date")

    @property
    def latest(self) -> Column:
        return self.back(0)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the calendar's days. Unlike a join, this predicate can be pushed down to the file scan."""
        return df.filter(F.col("day").isin(*self.days))

    def position(self, day: Column) -> Column:
        """Return the zero-based position of ``day``, which must be in the calendar."""
        # Within a run of consecutive days, position and date advance together.
        runs = [
            (i, start)
            for i, start in enumerate(self.days)
            if (start - self.days[i - 1]).days != 1
        ]
        run_positions = (
            F.when(day >= start, F.datediff(day, F.lit(start)) + i)
            for i, start in reversed(runs)
        )
        return F.coalesce(*run_positions, F.lit(None).cast("int"))

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the calendar as a DataFrame of zero-based ``position`` and ``day``."""
        return create_small_df(spark, enumerate(self.days), "position INT, day DATE")

    def with_position(self, df: DataFrame) -> DataFrame:
        """Add the ``position`` of each row's ``day``, dropping rows whose day is not in the calendar."""
        return df.join(F.broadcast(self.frame(df.sparkSession)), "day")

    def with_day(self, df: DataFrame) -> DataFrame:
        """Add the ``day`` at each row's ``position``, dropping rows whose position is out of range."""
        return df.join(F.broadcast(self.frame(df.sparkSession)), "position")

    def in_day_order(self, df: DataFrame, day_col: str = "day") -> DataFrame:
        """Sort ``df`` by day into balanced partitions, splitting large days across several.

        Assumes the per-day row counts of ``df`` are proportional to the calendar's. Those counts determine the number
        of partitions and their boundaries, which avoids the sampling pass of ``orderBy``. Rows are shuffled and sorted
        in compressed single-day bundles.
        """
        # Salt each day by input partition ID, which is cheap, repeatable, and spreads even duplicate rows.
        partitioned = self.deal(
            pack_bundles(df, day_col),
            F.xxhash64(F.spark_partition_id()),
            ROWS_PER_TASK,
            day_col,
        )
        return unpack_bundles(partitioned.sortWithinPartitions(day_col), df.schema)

    def deal(
        self, df: DataFrame, salt: Column, rows_per_task: int, day_col: str = "day"
    ) -> DataFrame:
        """Range-partition ``df`` by day, adding the partition ID as ``_task``. The hash ``salt`` splits large days."""
        spark = df.sparkSession
        row_counts = self.n_rows.values()
        n_tasks = max(
            math.ceil(sum(row_counts) / rows_per_task),
            min(len(row_counts), get_shuffle_partitions(spark)),
            1,
        )
        row_ranges = zip(self.days, accumulate(row_counts, initial=0), row_counts)
        row_ranges = create_small_df(
            spark, row_ranges, f"{day_col} DATE, _before BIGINT, _size BIGINT"
        )
        row_index = F.col("_before") + F.pmod(salt, F.nullifzero("_size"))
        return (
            df.join(F.broadcast(row_ranges), day_col, "left")
            .select(
                *df.columns,
                (row_index / (sum(row_counts) + 1) * n_tasks)
                .cast("int")
                .alias("_task"),
            )
            .repartitionById(n_tasks, "_task")
        )


def date_spine(
    spark: SparkSession, start: date | Column, end: date | Column
) -> DataFrame:
    """Return one row per ``day`` from ``start`` through ``end``, or no rows if ``end`` is earlier or null."""
    bounds = spark.range(0, 1, 1, 1).select(
        F.lit(start).alias("start"), F.lit(end).cast("date").alias("end")
    )
    return bounds.select(
        F.explode(
            F.when(F.col("start") <= F.col("end"), F.sequence("start", "end"))
        ).alias("day")
    )


def latest_day(df: DataFrame) -> Column:
    """Return the latest ``day`` as a literal that file sources can use for pruning, or null if ``df`` is empty."""
    return F.lit(df.agg(F.max("day")).first()[0]).cast("date")


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows for the latest day. The day is collected first so the scan can prune all other days."""
    return df.filter(F.col("day") == latest_day(df))
