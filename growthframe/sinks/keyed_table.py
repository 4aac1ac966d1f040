"""Upserts and deletes on a plain partitioned Parquet table, for changes concentrated in a few partitions."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.operators.joins import anti_join
from growthframe.sinks.parquet import (
    read_or_empty,
    rebalance,
    replace_partitions,
    list_partition_values,
    write_table,
)
from growthframe.sources.filesystem import FileSystem

BUCKET = "bucket"


def bucket_by_period(days: int = 7) -> Column:
    """Return an expression that buckets consecutive days, for tables whose changes cluster in time."""
    return F.floor(F.unix_date("day") / days)


class MergeScope(NamedTuple):
    """Limits a merge to the existing rows matching ``condition``, of which only those in ``unchanged`` are retained."""

    condition: Column
    unchanged: DataFrame


class KeyedTable:
    """A copy-on-write table whose merges rewrite only the affected buckets. ``bucket`` must be derived from ``keys``.

    Rewriting a bucket in place would lose its unchanged rows if the job failed midway. New buckets are therefore fully
    staged in ``pending`` and recorded in a journal, so the next merge can complete an interrupted copy.
    Only one writer may run at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        bucket: Column,
    ):
        self.spark = spark
        self._schema = f"{schema}, {BUCKET} INT"
        self._keys = keys
        self._bucket = bucket.cast("int").alias(BUCKET)
        self._rows = f"{root}/rows"
        self._pending = f"{root}/pending"
        self._journal = f"{root}/_JOURNAL"
        self._files = FileSystem(spark, root)

    def read(self) -> DataFrame:
        return self._read(self._rows).drop(BUCKET)

    def merge(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        within: MergeScope | None = None,
    ) -> None:
        """Delete existing rows whose key is in ``rows`` or ``deleted``, then insert ``rows``. This is idempotent.

        Retained rows are found with an anti join, unless ``within`` provides a scope that covers all changes.
        """
        self.finish_pending()
        keys_df = rows.select(*self._keys)
        if deleted is not None:
            keys_df = keys_df.unionByName(deleted.select(*self._keys))
        upserts_df = rows.select("*", self._bucket)
        if not list_partition_values(self.spark, self._rows):
            replace_partitions(rebalance(upserts_df, BUCKET), self._rows, BUCKET)
        elif affected_buckets := self._buckets_of(keys_df):
            retained_df = self._without(keys_df, within).filter(
                F.col(BUCKET).isin(affected_buckets)
            )
            write_table(
                rebalance(retained_df.unionByName(upserts_df), BUCKET),
                self._pending,
                BUCKET,
            )
            self._files.write_text(self._journal, json.dumps(affected_buckets))
            self.finish_pending()

    def finish_pending(self) -> None:
        """Complete the pending or interrupted merge recorded in the journal, if any."""
        entry = (
            self._files.first_line(self._journal)
            if self._files.exists(self._journal)
            else None
        )
        if not entry or not entry.endswith("]"):
            return
        empty_buckets = {
            str(bucket) for bucket in json.loads(entry)
        } - list_partition_values(self.spark, self._pending)
        replace_partitions(self._read(self._pending), self._rows, BUCKET, empty_buckets)
        self._files.write_text(self._journal, "")

    def _without(self, keys: DataFrame, within: MergeScope | None) -> DataFrame:
        existing_df = self._read(self._rows)
        if within is None:
            return anti_join(existing_df, keys, self._keys)
        return existing_df.filter(~within.condition.eqNullSafe(True)).unionByName(
            within.unchanged.select("*", self._bucket)
        )

    def _buckets_of(self, keys: DataFrame) -> list[int]:
        return sorted(
            row[BUCKET] for row in keys.select(self._bucket).distinct().collect()
        )

    def _read(self, path: str) -> DataFrame:
        return read_or_empty(self.spark, path, self._schema)
