"""Validation of source CSV files from a landing folder or the archive tables.

``files`` has one row per delivered file (``file_id``, ``file_name``, ``landed_at``, ``header_line``) and ``lines`` has
one row per line after the header (``line_text``). A single invalid line rejects the entire file.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthframe.defaults import FIRST_DAY
from growthframe.functions.dates import snapshot_day, snapshot_name
from growthframe.functions.records import (
    is_count_or_null,
    is_record,
    split_raw_fields,
    strip_byte_order_mark,
    unquote,
)
from growthframe.operators.calendar import date_spine
from growthframe.operators.joins import semi_join, null_safe_join
from growthframe.operators.ordering import with_row_number
from growthframe.runtime import materialize

# Maps each canonical column to its header names across the feed's schema versions.
HEADER_ALIASES = {
    "country": ("Country/Region", "Country_Region"),
    "locale": ("Province/State", "Province_State"),
    "admin2": ("Admin2",),
    "confirmed": ("Confirmed",),
    "deaths": ("Deaths",),
    "recovered": ("Recovered",),
    "last_update": ("Last Update", "Last_Update"),
}
REQUIRED_COLUMNS = ("country", "locale", "confirmed")


def _map_header_field(field: Column) -> Column:
    """Map a header field to its canonical column name, or '' if the field is unused."""
    map_entries = (
        item
        for column, aliases in HEADER_ALIASES.items()
        for alias in aliases
        for item in (alias, column)
    )
    return F.coalesce(
        F.try_element_at(F.create_map(*map(F.lit, map_entries)), unquote(field)),
        F.lit(""),
    )


def with_header_layout(files: DataFrame) -> DataFrame:
    """Add ``header``, ``n_fields``, each column's first position ``<column>_at`` and ``header_fault``."""
    header = F.col("header")
    columns = F.col("columns")
    occurs_once = [
        F.size(columns) - F.size(F.array_remove(columns, column)) == 1
        for column in REQUIRED_COLUMNS
    ]
    is_valid = is_record(header) & F.array_min(F.array(*occurs_once))
    return (
        files.withColumn(
            "header", strip_byte_order_mark(F.coalesce("header_line", F.lit("")))
        )
        .withColumn("columns", F.transform(split_raw_fields(header), _map_header_field))
        .withColumns(
            {
                "n_fields": F.size(columns),
                **{
                    f"{name}_at": F.nullifzero(
                        F.array_position(columns, name).cast("int")
                    )
                    for name in HEADER_ALIASES
                },
                "header_fault": F.when(header == "", "no_header").when(
                    ~is_valid, "bad_header"
                ),
            }
        )
        .drop("columns")
    )


def _filter_valid_layouts(layouts: DataFrame, *extra_columns: str) -> DataFrame:
    return layouts.filter(F.col("header_fault").isNull()).select(
        *extra_columns, "n_fields", "confirmed_at"
    )


def _validate_lines(lines: DataFrame, layouts: DataFrame, join_key: str) -> DataFrame:
    """Return the non-empty lines of the files in ``layouts`` with a rejection ``reason``, which is null if valid."""
    text, fields = F.col("line_text"), F.col("fields")
    raw_count = unquote(F.try_element_at(fields, "confirmed_at"))
    reason = F.when(
        (F.size(fields) != F.col("n_fields")) | ~is_record(text), "bad_row"
    ).when(~is_count_or_null(raw_count), "bad_count")
    non_empty_lines = lines.filter(text != "").join(layouts, join_key)
    return non_empty_lines.withColumn("fields", split_raw_fields(text)).withColumn(
        "reason", reason
    )


def get_latest_file_per_day(files: DataFrame) -> DataFrame:
    """Return the most recently landed file for each ``day``, skipping files whose name is not a snapshot date."""
    newest_first = Window.partitionBy("day").orderBy(
        F.desc("landed_at"), F.desc("file_id")
    )
    dated_files = files.withColumn("day", snapshot_day(F.col("file_name"))).filter(
        F.col("day").isNotNull()
    )
    return (
        dated_files.withColumn("age", F.row_number().over(newest_first))
        .filter(F.col("age") == 1)
        .drop("age")
    )


def validate_files(
    latest_files: DataFrame, lines: DataFrame, join_key: str
) -> DataFrame:
    """Validate one file per day, adding its header layout, ``status`` and, if it loaded, ``n_rows``.

    ``join_key`` joins lines to files. The ``n_headers`` column holds the expected number of header rows in a file's
    ``lines``. The layouts (one row per day) are broadcast to avoid shuffling the lines.
    """
    layouts = with_header_layout(latest_files)
    reason = F.col("reason")
    is_header = F.col("line_text") == F.col("header")
    line_stats = (
        _validate_lines(
            lines,
            F.broadcast(_filter_valid_layouts(layouts, join_key, "header")),
            join_key,
        )
        .groupBy(
            join_key, F.when(is_header, "header").otherwise(reason).alias("reason")
        )
        .count()
        .groupBy(join_key)
        .agg(
            F.sum(F.when(reason.isNull(), F.col("count"))).alias("n_good"),
            F.sum(F.when(reason == "header", F.col("count"))).alias("n_header_copies"),
            F.bool_or(reason == "bad_row").alias("has_bad_row"),
            F.bool_or(reason == "bad_count").alias("has_bad_count"),
        )
    )
    # A duplicate header row has the correct number of fields but a non-numeric count.
    has_bad_count = F.col("has_bad_count") | (
        F.col("n_header_copies") > F.col("n_headers")
    )
    content_status = (
        F.when(F.col("n_header_copies") < F.col("n_headers"), "bad_header")
        .when(F.col("has_bad_row"), "bad_row")
        .when(has_bad_count, "bad_count")
        .otherwise("loaded")
    )
    return (
        layouts.join(line_stats, join_key, "left")
        .withColumn("status", F.coalesce("header_fault", content_status))
        .select(
            *layouts.columns,
            "status",
            F.when(F.col("status") == "loaded", F.zeroifnull("n_good")).alias("n_rows"),
        )
    )


def build_daily_load_status(
    validated_files: DataFrame, first_day: date, last_day: date | Column
) -> DataFrame:
    """Return one status row per requested day, marking days without a file as 'missing'."""
    return (
        date_spine(validated_files.sparkSession, first_day, last_day)
        .join(validated_files, "day", "left")
        .select(
            "day",
            snapshot_name(F.col("day")).alias("file_name"),
            "file_id",
            F.coalesce("status", F.lit("missing")).alias("status"),
            "n_rows",
        )
    )


def load_status(
    files: DataFrame, lines: DataFrame, first_day: date = FIRST_DAY
) -> DataFrame:
    """Return the load status of each day from ``first_day`` through the latest landing date in the archive."""
    validated_files = validate_files(
        get_latest_file_per_day(files).withColumn("n_headers", F.lit(0)),
        lines,
        "file_id",
    )
    return build_daily_load_status(
        validated_files,
        first_day,
        files.select(F.max("landed_at").cast("date")).scalar(),
    )


def find_invalid_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the invalid lines of all files with a valid header, including ``line_no`` (the header is line 1).

    Line text is scanned once and not shuffled. Numbering sorts only the IDs from files that contain an invalid line.
    """
    validated_lines = _validate_lines(
        lines,
        _filter_valid_layouts(with_header_layout(files), "file_id", "file_name"),
        "file_id",
    )
    # A plain filter would be pushed down into the join, where every reference to the fields splits the line again.
    reason_if_invalid = F.explode(
        F.when(F.col("reason").isNotNull(), F.array("reason"))
    ).alias("reason")
    invalid_lines = materialize(
        validated_lines.select(
            "line_id", "file_id", "file_name", reason_if_invalid, "line_text"
        )
    )
    line_ids = semi_join(
        lines.select("file_id", "line_id"),
        invalid_lines.select("file_id").distinct(),
        ["file_id"],
    )
    line_numbers = with_row_number(line_ids, ["file_id"], ["line_id"], "below_header")
    return invalid_lines.join(line_numbers, ["file_id", "line_id"]).select(
        "line_id",
        "file_id",
        "file_name",
        (F.col("below_header") + 1).alias("line_no"),
        "reason",
        "line_text",
    )


def summarize_header_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the date range, file and line counts, and column positions for each distinct header in dated files."""
    line_counts = (
        lines.filter(F.col("line_text") != "")
        .groupBy("file_id")
        .agg(F.count("*").alias("n_lines"))
    )
    dated_files = with_header_layout(files).withColumn(
        "day", snapshot_day(F.col("file_name"))
    )
    layout_columns = [
        "n_fields",
        "country_at",
        "locale_at",
        "admin2_at",
        "confirmed_at",
    ]
    return (
        null_safe_join(
            dated_files.filter(F.col("day").isNotNull() & (F.col("header") != "")),
            line_counts,
            ["file_id"],
        )
        .groupBy("header", *layout_columns)
        .agg(
            F.count("*").alias("n_files"),
            F.sum(F.zeroifnull("n_lines")).alias("n_lines"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .select(
            "header", "n_files", "n_lines", "first_day", "last_day", *layout_columns
        )
    )
