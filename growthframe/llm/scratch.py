"""Per-job intermediate tables, written to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from growthframe.runtime import scratch_folder, distribute_package
from growthframe.sources.filesystem import escape_glob

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as Parquet, which also gives Spark accurate size statistics.

    The tables are deleted on exit, so results must be checkpointed inside the context. Shuffle file cleanup is enabled
    while the context is active, so shuffle disk usage peaks at the largest step rather than the sum of all steps.
    """
    distribute_package(spark)
    table_ids = count()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    with scratch_folder(spark, label) as folder:

        def store(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(escape_glob(path))

        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield store
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
