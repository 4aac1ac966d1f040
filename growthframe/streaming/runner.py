"""Helpers for starting Structured Streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State is never evicted, so store it off-heap in RocksDB and checkpoint only each micro-batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query retains the configs it starts with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    writer: DataStreamWriter, base_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``base_path``.

    The query runs every ``trigger_interval`` (e.g. "1 hour"). If None, it processes the available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{base_path}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    agg_df: DataFrame,
    upsert: Callable[[DataFrame], object],
    base_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming aggregation and pass each micro-batch's updated rows to ``upsert``.

    Every action on the batch recomputes the stateful aggregation, so ``upsert`` should materialize it first.
    The number of state partitions is fixed by the shuffle partition count when the query first starts.
    """
    with _temporary_conf_defaults(agg_df.sparkSession, _STATE_STORE_CONF):
        return start(
            agg_df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: upsert(batch_df)
            ),
            base_path,
            trigger_interval,
        )
