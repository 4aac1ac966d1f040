"""Base table storage, where a newer version of a day overwrites that day's entire partition."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.operators.calendar import Calendar
from growthframe.operators.cleaning import project_base
from growthframe.runtime import create_small_df
from growthframe.schemas import BASE_SCHEMA
from growthframe.sinks.ledger import VersionLedger
from growthframe.sinks.parquet import replace_partitions
from growthframe.sources.filesystem import FileSystem


class DayPartitionedTable:
    """A day-partitioned Parquet table, stored under ``rows``, with a ``ledger`` of applied restatements."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.ledger = VersionLedger(spark, root)
        self._rows = f"{root}/rows"
        self._seeded = f"{root}/_SEEDED"
        self._files = FileSystem(spark, root)

    def seed(self, panel: DataFrame) -> None:
        """Load the initial history. This is a no-op if the table is already seeded."""
        if self._files.exists(self._seeded):
            return
        seed_df = project_base(panel).filter(
            ~F.col("day").isin(list(self.ledger.in_force()))
        )
        replace_partitions(
            Calendar.of(seed_df).in_day_order(seed_df), self._rows, "day"
        )
        self._files.write_text(self._seeded, "")

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``days`` without listing the other partitions."""
        paths = (
            [self._rows]
            if days is None
            else [f"{self._rows}/day={day}" for day in days]
        )
        existing_paths = [path for path in paths if self._files.exists(path)]
        if not existing_paths:
            return create_small_df(self.spark, [], BASE_SCHEMA)
        return project_base(
            self.spark.read.schema(BASE_SCHEMA)
            .option("basePath", self._rows)
            .parquet(*existing_paths)
        )

    def replace(
        self, days: Iterable[date], rows: DataFrame, calendar: Calendar
    ) -> None:
        """Overwrite ``days`` with ``rows``, dropping partitions left empty. ``calendar`` must describe ``rows``."""
        empty_days = set(days) - set(calendar.without_empty_days().days)
        replace_partitions(
            calendar.in_day_order(project_base(rows)), self._rows, "day", empty_days
        )
