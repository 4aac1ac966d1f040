"""Readers for a folder of input tables. Each table is stored as ``NAME.parquet``, either a file or a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.operators.cleaning import clean_reports, country_pushdown_filter
from growthframe.schemas import FEED_TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table. Feed tables use their declared schema, which also avoids a schema inference job."""
    reader = (
        spark.read.schema(FEED_TABLE_SCHEMAS[name])
        if name in FEED_TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily reports as a cleaned panel."""
    return clean_reports(read_table(spark, folder, "daily_reports"))


def read_country(spark: SparkSession, folder: str, country: str) -> DataFrame:
    """Read the panel for one country, using predicate pushdown to skip row groups that do not contain it."""
    candidates = read_table(spark, folder, "daily_reports").filter(
        country_pushdown_filter(country)
    )
    return clean_reports(candidates).filter(F.col("country") == country)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a feed table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(FEED_TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a folder or a glob, but not a single file. A single-name glob matches a file or a folder.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
