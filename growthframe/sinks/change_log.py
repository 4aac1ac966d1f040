"""Upserts and deletes with cost proportional to the change size, for tables with changes spread across all keys."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.runtime import create_small_df
from growthframe.sinks.manifest import Manifest
from growthframe.sinks.parquet import write_table
from growthframe.sources.filesystem import FileSystem

# Compact a segment with all later ones once their combined size exceeds this multiple of its own.
COMPACTION_SIZE_RATIO = 3


class ChangeLog:
    """A merge-on-read table. Each merge appends a Parquet segment, and reads return the latest row per key.

    Size-tiered compaction rewrites each row a logarithmic number of times and limits reads to a small multiple of the
    table size. A segment is committed once it is listed in the manifest. Only one writer may run at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._root = root
        self._keys = keys
        self._schema = f"{schema}, is_deleted BOOLEAN"
        self._manifest = Manifest(spark, root)
        self._files = FileSystem(spark, root)

    def read(self) -> DataFrame:
        return (
            self._newest(self._segments())
            .filter(~F.col("is_deleted"))
            .drop("is_deleted")
        )

    def merge(self, df: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
        """Upsert ``df``, delete the keys in ``deleted`` and return ``df`` as stored. No key may occur twice."""
        changes_df = df.withColumn("is_deleted", F.lit(False))
        if deleted is not None:
            tombstones_df = deleted.select(*self._keys, F.lit(True).alias("is_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        stored_df = self._append(changes_df, self._segments())
        self._compact()
        return stored_df.filter(~F.col("is_deleted")).drop("is_deleted")

    def _segments(self) -> list[dict]:
        """Return the ``folder`` and ``n_bytes`` of each segment, oldest first."""
        return self._manifest.read().get("segments", [])

    def _newest(self, segments: Sequence[dict]) -> DataFrame:
        segment_dfs = [
            self._spark.read.schema(self._schema).parquet(
                f"{self._root}/{segment['folder']}"
            )
            for segment in segments
        ]
        if len(segment_dfs) < 2:
            return (
                segment_dfs[0]
                if segment_dfs
                else create_small_df(self._spark, [], self._schema)
            )
        union_df = reduce(
            DataFrame.union,
            (
                df.withColumn("_order", F.lit(order))
                for order, df in enumerate(segment_dfs)
            ),
        )
        agg_exprs = (
            F.max_by(name, "_order").alias(name)
            for name in segment_dfs[0].columns
            if name not in self._keys
        )
        return (
            union_df.groupBy(*self._keys)
            .agg(*agg_exprs)
            .select(*segment_dfs[0].columns)
        )

    def _append(
        self, changes_df: DataFrame, retained_segments: Sequence[dict]
    ) -> DataFrame:
        """Commit a new segment after ``retained_segments``. Replaced segments stay intact until the next compaction."""
        state = self._manifest.read()
        active_folders = [segment["folder"] for segment in state.get("segments", [])]
        retired_folders = state.get("retired", [])
        folder = next(
            name
            for segment_id in count()
            if (name := f"segment-{segment_id}") not in active_folders + retired_folders
        )
        write_table(changes_df, f"{self._root}/{folder}")
        new_segment = {
            "folder": folder,
            "n_bytes": self._files.size(f"{self._root}/{folder}"),
        }
        self._manifest.write(
            {
                "segments": [*retained_segments, new_segment],
                "retired": active_folders[len(retained_segments) :] or retired_folders,
            }
        )
        return self._newest([new_segment])

    def _compact(self) -> None:
        segments = self._segments()
        sizes = [segment["n_bytes"] for segment in segments]
        start_index = next(
            (
                i
                for i, size in enumerate(sizes)
                if sum(sizes[i + 1 :]) > COMPACTION_SIZE_RATIO * size
            ),
            None,
        )
        if start_index is not None:
            compacted_df = self._newest(segments[start_index:])
            # Keep tombstones as long as an older segment may still contain their keys.
            self._append(
                (
                    compacted_df
                    if start_index
                    else compacted_df.filter(~F.col("is_deleted"))
                ),
                segments[:start_index],
            )
