"""Rebuild a landing folder from the delivery archive, which consists of a table of files and a table of their lines."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.operators.joins import broadcast_if_few
from growthframe.runtime import get_shuffle_partitions

LINES_PER_PART = 250_000


def get_last_landing_day(files: DataFrame) -> date | None:
    """Return the arrival date of the latest delivery, which is an upper bound on the reported days."""
    return files.select(F.max("landed_at").cast("date")).first()[0]


def _timestamped_file_name() -> Column:
    """Prefix the file name with its arrival timestamp and file ID to make it unique within the landing folder."""
    timestamp = F.translate(F.col("landed_at").cast("string"), " -:", "T")
    # File names can be arbitrary. Sanitizing preserves valid dated names and never makes an invalid name valid.
    safe_name = F.regexp_replace(F.left("file_name", F.lit(100)), r"[^\w.-]", "_")
    return F.concat_ws("_", timestamp, "file_id", safe_name)


def restore_landing(
    files: DataFrame, lines: DataFrame, root: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write every archived delivery, valid or not, to a new landing folder at ``root``.

    A large delivery is split across several tasks, each of which writes a part file with its own header line.
    """
    n_partitions = max(
        math.ceil(lines.count() / lines_per_part),
        get_shuffle_partitions(files.sparkSession),
    )
    n_parts = F.least(
        F.ceil(F.coalesce("count", F.lit(1)) / lines_per_part), F.lit(n_partitions)
    )
    files_with_counts = files.join(lines.groupBy("file_id").count(), "file_id", "left")
    deliveries = broadcast_if_few(
        files_with_counts.select(
            "file_id",
            _timestamped_file_name().alias("delivery"),
            n_parts.alias("n_parts"),
        )
    )
    header_lines = files.join(deliveries, "file_id").withColumns(
        {
            "part": F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)),
            "line_text": F.coalesce("header_line", F.lit("")),
        }
    )
    data_lines = lines.join(deliveries, "file_id").withColumn(
        "part", F.pmod(F.xxhash64("line_id"), "n_parts")
    )
    # Assign a delivery's parts to consecutive partitions so that no two of them are written to the same file.
    partition_id = F.pmod(F.hash("file_id") + F.col("part"), F.lit(n_partitions)).cast(
        "int"
    )
    (
        header_lines.unionByName(data_lines, allowMissingColumns=True)
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("delivery", F.asc_nulls_first("line_id"))
        .select("delivery", "line_text")
        .write.partitionBy("delivery")
        .option("maxRecordsPerFile", 0)
        .text(root)
    )
