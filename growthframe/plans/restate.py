"""Incrementally apply restated days to stored tables without reprocessing the full history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.defaults import DEFAULT_SCOPE, Scope
from growthframe.operators import revisions
from growthframe.operators.calendar import Calendar, latest_day
from growthframe.operators.restatements import (
    build_restated_panel,
    series_changes,
    get_latest_restatements,
)
from growthframe.runtime import materialize, run_concurrently, create_small_df
from growthframe.schemas import ENTITY_KEYS, SERIES_SCHEMA
from growthframe.sinks.day_store import DayPartitionedTable
from growthframe.sinks.keyed_table import MergeScope, KeyedTable, bucket_by_period
from growthframe.sinks.ledger import DayVersion, VersionLedger
from growthframe.sources.filesystem import FileSystem


def _collect_latest_versions(restatements: DataFrame) -> list[DayVersion]:
    return [DayVersion(*row) for row in get_latest_restatements(restatements).collect()]


def _load_version_rows(
    versions: Sequence[DayVersion], restated_rows: DataFrame
) -> tuple[DataFrame, Calendar]:
    """Return the cleaned rows and calendar for one version per day. Building the calendar reads only the IDs."""
    id_by_day = {version.day: version.edition_id for version in versions}
    version_rows = restated_rows.filter(
        F.col("restatement_id").isin(*id_by_day.values())
    )
    row_counts = dict(version_rows.groupBy("restatement_id").count().collect())
    panel = build_restated_panel(
        create_small_df(
            restated_rows.sparkSession,
            id_by_day.items(),
            "day DATE, restatement_id BIGINT",
        ),
        version_rows,
    )
    return panel, Calendar(
        {
            day: row_counts[version_id]
            for day, version_id in id_by_day.items()
            if version_id in row_counts
        }
    )


def apply_reissues(
    table: DayPartitionedTable, restatements: DataFrame, restated_rows: DataFrame
) -> list[date]:
    """Overwrite each day that has a newer version in ``restatements``. Return all restated days, even skipped ones."""
    latest_versions = _collect_latest_versions(restatements)
    if pending_versions := table.ledger.newer(latest_versions):
        table.replace(
            [version.day for version in pending_versions],
            *_load_version_rows(pending_versions, restated_rows),
        )
        table.ledger.note(pending_versions)
    return sorted(version.day for version in latest_versions)


class MaterializedSeries:
    """Materialized chart series, stored alongside the linked totals (see ``revisions``) it is derived from.

    The totals include inactive entities, so an entity reactivated by a restatement has its full series restored.
    """

    def __init__(self, spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE):
        self._spark = spark
        self._scope = scope
        self._seeded = f"{root}/_SEEDED"
        self._totals = KeyedTable(
            spark,
            f"{root}/totals",
            revisions.LINKED_TOTALS,
            [*ENTITY_KEYS, "day"],
            bucket_by_period(14),
        )
        self._series = KeyedTable(
            spark,
            f"{root}/series",
            SERIES_SCHEMA,
            [*ENTITY_KEYS, "day"],
            bucket_by_period(14),
        )
        self._ledger = VersionLedger(spark, root)
        self._files = FileSystem(spark, root)

    def seed(self, panel: DataFrame) -> None:
        """Run the initial load from the history before restatements. No-op if already seeded."""
        if not self._files.exists(self._seeded):
            self._totals.merge(
                revisions.link(revisions.entity_totals(panel, self._scope))
            )
            totals = self._totals.read()
            self._series.merge(
                revisions.published_series(
                    totals, revisions.get_published_entities(totals, latest_day(totals))
                )
            )
            self._files.write_text(self._seeded, "")

    def read(self) -> DataFrame:
        return self._series.read()

    def update(self, restatements: DataFrame, restated_rows: DataFrame) -> DataFrame:
        """Apply pending restatements and return the inserted, updated and deleted rows.

        Only the restated days and each entity's seven preceding and following rows are recomputed and compared.
        """
        pending_versions = self._ledger.newer(_collect_latest_versions(restatements))
        if not pending_versions:
            return series_changes(
                *[create_small_df(self._spark, [], SERIES_SCHEMA)] * 2
            )
        days, (panel, restated_calendar) = [
            version.day for version in pending_versions
        ], _load_version_rows(pending_versions, restated_rows)
        self._totals.finish_pending()
        stored_totals = self._totals.read()
        old_totals = materialize(stored_totals.filter(revisions.overlaps_days(days)))
        unaffected_totals = stored_totals.filter(~revisions.overlaps_days(days))
        relinked_totals, old_calendar = run_concurrently(
            self._spark,
            lambda: materialize(
                revisions.replace_daily_totals(
                    old_totals, days, revisions.entity_totals(panel, self._scope)
                )
            ),
            lambda: Calendar.of(stored_totals.filter(F.col("level") == "world")),
        )
        new_totals = relinked_totals.drop("revised")
        is_revised = F.col("revised")
        new_calendar = Calendar(
            old_calendar.n_rows | dict.fromkeys(days, 0) | restated_calendar.n_rows
        ).without_empty_days()
        old_entities = revisions.get_published_entities(
            stored_totals, old_calendar.latest
        )
        new_entities = revisions.get_published_entities(
            new_totals.unionByName(unaffected_totals), new_calendar.latest
        )
        changes = materialize(
            revisions.published_changes(
                old_totals, new_totals, unaffected_totals, old_entities, new_entities
            )
        )
        revised_totals, unchanged_totals = (
            relinked_totals.filter(predicate).drop("revised")
            for predicate in (is_revised, ~is_revised)
        )
        replaced_totals = old_totals.filter(F.col("day").isin(*days))
        # Write order matters: a retry after an interruption either recomputes the same changes or has none to apply.
        self.apply(changes)
        self._totals.merge(
            revised_totals,
            replaced_totals,
            within=MergeScope(revisions.overlaps_days(days), unchanged_totals),
        )
        self._ledger.note(pending_versions)
        return changes

    def apply(self, changes: DataFrame) -> None:
        """Merge upserts and deletes into the stored series. This operation is idempotent."""
        is_delete = F.col("change") == "delete"
        self._series.merge(
            changes.filter(~is_delete).drop("change"), changes.filter(is_delete)
        )
