"""Streaming jobs that process whole days, from files in a landing folder or restatements announced in a table.

State consists of the stored base table and a record of each day's source, so days can arrive out of order.
"""

import logging
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from growthframe.defaults import DEFAULT_SCOPE, FIRST_DAY, Scope
from growthframe.operators.calendar import Calendar
from growthframe.operators.growth import MIN_DAYS, growth_table
from growthframe.operators.rollup import (
    aggregate_daily_totals,
    aggregate_growth_table_totals,
    pad_empty_days,
)
from growthframe.plans.restate import apply_reissues
from growthframe.runtime import run_concurrently, create_small_df
from growthframe.schemas import ENTITY_KEYS
from growthframe.sinks.day_store import DayPartitionedTable
from growthframe.sinks.keyed_table import KeyedTable, bucket_by_period
from growthframe.sinks.manifest import Manifest
from growthframe.sinks.site import Site
from growthframe.sources.filesystem import FileSystem
from growthframe.sources.landing import (
    LandingFolder,
    get_latest_deliveries,
    build_status_table,
)
from growthframe.streaming.runner import start

log = logging.getLogger(__name__)


class PublishedTables:
    """Rebuilds and publishes both growth tables from stored daily totals whenever a day's data changes.

    An update therefore reads base rows only for the changed days, and a correction can still lower an all-time peak.
    """

    _TOTALS = "level STRING, entity STRING, day DATE, confirmed BIGINT"

    def __init__(self, spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE):
        self._spark, self._scope = spark, scope
        self._site = Site(spark, f"{root}/site")
        self._totals = KeyedTable(
            spark, f"{root}/totals", self._TOTALS, ["day"], bucket_by_period(28)
        )

    def replace_days(self, days: Iterable[date], panel: DataFrame) -> None:
        """Replace the stored totals for ``days`` with the totals of ``panel``, then republish both tables."""
        days_to_delete = create_small_df(
            self._spark, [(day,) for day in days], "day DATE"
        )
        self._totals.merge(
            aggregate_growth_table_totals(panel, self._scope), days_to_delete
        )
        totals = self._totals.read()
        calendar = Calendar.of(totals)
        if len(calendar.days) >= MIN_DAYS:
            self._site.write_tables(
                growth_table(totals, ENTITY_KEYS, calendar), calendar.latest
            )
        else:
            # Warn instead of raising: a failure would block the later batches that supply the missing days.
            log.warning(
                "Not publishing: there are %d days of history and %d are needed.",
                len(calendar.days),
                MIN_DAYS,
            )
            self._site.withdraw_tables()

    def read(self) -> DataFrame:
        """Read the published tables. Raises ``ShortHistoryError`` if there is not enough history to publish them."""
        Calendar.of(self._totals.read()).require(MIN_DAYS)
        return self._site.read_tables()


class LandedDays:
    """Incrementally loads a landing folder into the base table and updates ``tables``, if given.

    The job records a fingerprint of each day's file and reloads the day when it changes, which covers new, late and
    overwritten files. Deleting all of a day's files from the folder leaves its stored data unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        first_day: date = FIRST_DAY,
        end_day: date = date.max,
        tables: PublishedTables | None = None,
    ):
        self._spark = spark
        self._root = root
        self._tables = tables
        self._first_day = first_day
        self._end_day = end_day
        self._store = DayPartitionedTable(spark, f"{root}/base")
        self._noted = Manifest(spark, f"{root}/files")

    def follow(
        self, landing_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a polling stream. A rate source triggers it because Spark's file source reads each path only once."""
        rate_stream = (
            self._spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return start(
            rate_stream.writeStream.foreachBatch(lambda *_: self.poll(landing_path)),
            self._root,
            trigger_interval,
        )

    def poll(self, landing_path: str) -> list[date]:
        """Reload and return the days whose file has changed since the last poll. Unchanged files are not opened."""
        landing = LandingFolder(self._spark, landing_path)
        load_state = self._noted.read()
        latest_deliveries = get_latest_deliveries(
            landing.deliveries(), self._first_day, self._end_day
        )
        fingerprints = landing.fingerprints(latest_deliveries)
        changed = [
            delivery
            for delivery in latest_deliveries
            if load_state.get(str(delivery.day), {}).get("fingerprint")
            != fingerprints[delivery.day]
        ]
        if not changed:
            return []
        validation = landing.check(changed)
        for day, reason in validation.rejected.items():
            log.info("Rejected the file for %s: %s", day, reason)
        outcomes = validation.outcomes
        valid_df = validation.rows()
        self._store.replace(outcomes, valid_df, validation.calendar)
        if self._tables:
            self._tables.replace_days(
                outcomes,
                pad_empty_days(self._store.read(outcomes), validation.calendar),
            )
        # Commit the fingerprints last so that the same days are reprocessed if the job stops at any earlier step.
        self._noted.update(
            {
                str(day): {"fingerprint": fingerprints[day], "outcome": outcomes[day]}
                for day in outcomes
            }
        )
        return sorted(outcomes)

    def status(self, last_day: date) -> DataFrame:
        """Return each day's status up to ``last_day`` as of the last poll: loaded, missing or a rejection reason."""
        outcomes = {
            date.fromisoformat(day): entry["outcome"]
            for day, entry in self._noted.read().items()
        }
        return build_status_table(self._spark, outcomes, self._first_day, last_day)

    def audit(self, last_day: date) -> DataFrame:
        """Return each day's load status with its row count and confirmed total from the base table."""
        daily_totals = aggregate_daily_totals(
            self.read(), [], n_rows=F.count("*")
        ).select("day", "n_rows", "confirmed")
        return (
            self.status(last_day)
            .select("day", "status")
            .join(daily_totals, "day", "left")
            .fillna(0)
        )

    def read(self) -> DataFrame:
        return self._store.read()


class GrowthTablesJob:
    """Keeps the base table and both growth tables up to date as days are added and restated."""

    def __init__(self, spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE):
        self._spark, self._root = spark, root
        self._store = DayPartitionedTable(spark, f"{root}/base")
        self._tables = PublishedTables(spark, root, scope)

    def seed(self, panel: DataFrame) -> None:
        """Load the initial history and publish its growth tables. Does nothing if already seeded."""
        fs = FileSystem(self._spark, self._root)
        marker_path = f"{self._root}/_SEEDED"
        if not fs.exists(marker_path):
            run_concurrently(
                self._spark,
                lambda: self._store.seed(panel),
                lambda: self._tables.replace_days([], panel),
            )
            fs.write_text(marker_path, "")

    def follow(
        self,
        restatements: DataFrame,
        read_restated: Callable[[], DataFrame],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Stream restatement announcements. ``read_restated`` is called per batch and must include the rows by then."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            # Re-aggregate even if the days are already stored, since the batch may be a replay after a restart.
            if days := apply_reissues(self._store, batch_df, read_restated()):
                self._tables.replace_days(days, self._store.read(days))

        return start(
            restatements.writeStream.foreachBatch(process_batch),
            self._root,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self._tables.read()
