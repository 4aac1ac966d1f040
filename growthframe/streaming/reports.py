"""Streaming jobs that process individual report rows. Each stores its table and checkpoint under its own ``root``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from growthframe.defaults import DEFAULT_SCOPE, Scope
from growthframe.operators.calendar import Calendar
from growthframe.operators.cleaning import clean_reports
from growthframe.operators.joins import anti_join, semi_join
from growthframe.operators.resends import (
    deduplicate_reports,
    latest_per_place,
    get_rows_to_upsert,
)
from growthframe.operators.rollup import (
    aggregate_non_null_key_totals,
    aggregate_growth_table_totals,
)
from growthframe.operators.trends import find_new_peak_days
from growthframe.runtime import materialize
from growthframe.schemas import BASE_SCHEMA, ENTITY_KEYS, PLACE_KEYS, REPORT_SCHEMA
from growthframe.sinks.change_log import ChangeLog
from growthframe.sinks.keyed_table import KeyedTable, bucket_by_period
from growthframe.sinks.parquet import read_or_empty, list_partition_values
from growthframe.streaming.runner import start, start_upsert_stream


class DailyTotalsJob:
    """Maintains totals for the world, each country and each locale of ``country``. State is one sum per entity and day."""

    _SCHEMA = "level STRING, entity STRING, day DATE, confirmed BIGINT, n_rows BIGINT, last_received TIMESTAMP_NTZ"

    def __init__(
        self, spark: SparkSession, root: str, country: str = DEFAULT_SCOPE.country
    ):
        self._spark = spark
        self._root = root
        self._scope = Scope(country, excluded=())
        self._table = KeyedTable(
            spark,
            f"{root}/totals",
            self._SCHEMA,
            [*ENTITY_KEYS, "day"],
            bucket_by_period(14),
        )

    def follow(
        self, reports: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        panel = clean_reports(reports)
        totals = aggregate_growth_table_totals(
            panel, self._scope, n_rows=F.count("*"), last_received=F.max("received_at")
        )
        return start_upsert_stream(totals, self._merge, self._root, trigger_interval)

    def _merge(self, updates: DataFrame) -> None:
        # Stage the updates and read them with the job's session so the merge uses AQE, which the stream's session disables.
        updates.write.mode("overwrite").parquet(f"{self._root}/changes")
        self._table.merge(
            self._spark.read.schema(updates.schema).parquet(f"{self._root}/changes")
        )

    def read(self) -> DataFrame:
        return self._table.read()


class LatestPerPlaceJob:
    """Maintains the latest report for each place.

    The target table serves as the state: a place's latest row in a batch is upserted only if it is newer than the
    stored row. An older day therefore never overwrites a newer one, and a replay applies only the missing changes.
    """

    _SCHEMA = (
        f"{BASE_SCHEMA}, deaths BIGINT, recovered BIGINT, received_at TIMESTAMP_NTZ"
    )

    def __init__(self, spark: SparkSession, root: str):
        self._places = f"{root}/places"
        self._table = ChangeLog(spark, self._places, self._SCHEMA, PLACE_KEYS)

    def follow(
        self, reports: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start(
            clean_reports(reports).writeStream.foreachBatch(self._upsert_newer),
            self._places,
            trigger_interval,
        )

    def _upsert_newer(self, batch_df: DataFrame, _: int) -> None:
        self._table.merge(get_rows_to_upsert(latest_per_place(batch_df), self.read()))

    def read(self) -> DataFrame:
        return self._table.read()


class PeakAlertsJob:
    """Maintains alerts for the days on which a country set a new peak.

    A late row can invalidate any later alert, so alerts are recomputed from the stored daily totals for every country
    in a batch. Only inserted, updated and deleted alerts are written.
    """

    _TOTALS = "country STRING, day DATE, confirmed BIGINT"
    _ALERTS = "country STRING, day DATE, new BIGINT, previous_peak BIGINT"

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._totals = ChangeLog(
            spark, f"{root}/totals", self._TOTALS, ["country", "day"]
        )
        self._alerts = ChangeLog(
            spark, f"{root}/alerts", self._ALERTS, ["country", "day"]
        )

    def follow(
        self, reports: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_upsert_stream(
            aggregate_non_null_key_totals(clean_reports(reports), ["country"]),
            self._revise,
            self._root,
            trigger_interval,
        )

    def _revise(self, updates: DataFrame) -> None:
        countries = self._totals.merge(updates).select("country").distinct()
        recomputed_alerts = materialize(
            find_new_peak_days(
                semi_join(self._totals.read(), countries, ["country"]), ["country"]
            )
        )
        existing_alerts = semi_join(self.read(), countries, ["country"])
        self._alerts.merge(
            recomputed_alerts.exceptAll(existing_alerts),
            deleted=anti_join(existing_alerts, recomputed_alerts, ["country", "day"]),
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class ReportDeduplicationJob:
    """Deduplicates reports, regardless of how far apart the duplicates arrive.

    Keeping every report in streaming state would duplicate the table, so the target table serves as the state: each
    batch is compared with the stored rows for the same days, and only new reports are appended. This also makes
    replays idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._rows = f"{root}/reports"

    def follow(
        self, reports: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start(
            reports.writeStream.foreachBatch(self._append_new),
            self._root,
            trigger_interval,
        )

    def _append_new(self, batch_df: DataFrame, _: int) -> None:
        existing_df = None
        if list_partition_values(self._spark, self._rows):
            days = Calendar.of(clean_reports(batch_df)).days
            day_filter = F.col("month").isin(
                {day.replace(day=1) for day in days}
            ) & F.col("report_day").isin(*days)
            existing_df = self._stored().filter(day_filter)
        new_df = deduplicate_reports(batch_df, existing_df)
        sorted_df = new_df.withColumn(
            "month", F.trunc("report_day", "month")
        ).sortWithinPartitions("month", "report_day")
        sorted_df.write.parquet(self._rows, "append", "month")

    def _stored(self) -> DataFrame:
        return read_or_empty(self._spark, self._rows, f"{REPORT_SCHEMA}, month DATE")

    def read(self) -> DataFrame:
        return self._stored().drop("month")
