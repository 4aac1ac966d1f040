"""Cluster runtime utilities: shared work folders, reliable checkpoints and concurrent actions."""

import io
import logging
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthframe.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors. It must be configured unless Spark runs locally."""
    root = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="growthframe-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return (
        f"{get_shared_root(spark).rstrip('/')}/growthframe/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary folder under the shared root and delete it recursively on exit."""
    parent = f"{get_shared_root(spark).rstrip('/')}/growthframe"
    with FileSystem(spark, parent).temporary_folder(parent, label) as folder:
        yield folder


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return a query's output folder: ``target`` if given, otherwise a new work folder."""
    folder = target or new_work_folder(spark, "output")
    log.info("Publishing to %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    root = get_shared_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return rows.checkpoint()


def materialize_with_counts(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Return the materialized DataFrame, its row count and a count per condition, without an extra pass."""
    observation = Observation()
    count_exprs = [F.count("*"), *map(F.count_if, conditions)]
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(f"n_{i}") for i, expr in enumerate(count_exprs))
        )
    )
    return materialized_df, *(
        observation.get[f"n_{i}"] for i in range(len(count_exprs))
    )


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    path = f"{new_work_folder(spark, 'library')}.zip"
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files(__package__), __package__)
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows. Arrow gives Spark size statistics and avoids a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order, or raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
