"""Read and write RFC 4180 CSV with a header row and lossless round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark's defaults would trim names and escape quotes with a backslash.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Names can contain line breaks, so files are not splittable. Cap the records per file to keep reads parallel.
WRITE_OPTIONS = {**_DIALECT, "maxRecordsPerFile": 2_000_000}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path``, writing nulls as empty fields and empty strings as ``""``. Part files preserve row order."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by ``write_csv``, failing if a header or value does not match ``schema``."""
    # Empty fields are read as null with any nullValue. A unique sentinel stops "" from also becoming null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_DIALECT)
    return reader.csv(
        path,
        nullValue=null_sentinel,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
