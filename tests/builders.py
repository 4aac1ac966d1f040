"""Builders for small test inputs. All names and counts are synthetic."""

import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthframe.runtime import create_small_df
from growthframe.schemas import BASE_SCHEMA

HEADER = "Province/State,Country/Region,Confirmed"

# Marks a day with no row in a list of counts. Use None for a row with a null count.
GAP = "."

EDGE_CASE_NAMES = [
    "Isle*",
    "isle*",
    " Outer ",
    "Val d'Or",
    'The "North"',
    "East,West",
    "a/b\\c",
    "ends in \\",
    "50% = [half]",
    "None",
    "World",
    "Café",
    "Cafe\u0301",
    "Жароланд",
    "\U0001f30d\uffee",
    "Long " * 70,
]


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 1 March 2020."""
    return date(2020, 2, 29) + timedelta(day_number)


def make_timestamp(day_number: int, hour: int = 0) -> datetime:
    return datetime(2020, 2, 29) + timedelta(day_number, hours=hour)


def make_panel_rows(counts: Mapping[tuple | str, Iterable]) -> list[tuple]:
    """Build base rows from each location's daily counts, starting at day 1. Omitted key parts are null."""
    rows = []
    for location, daily_counts in counts.items():
        location_key = (
            *(location if isinstance(location, tuple) else [location]),
            None,
            None,
        )[:3]
        rows += [
            (*location_key, day(day_number), count)
            for day_number, count in enumerate(daily_counts, 1)
            if count != GAP
        ]
    return rows


def make_report_rows(
    counts: Mapping[tuple | str, Iterable], delay: int = 1
) -> list[tuple]:
    """Build ``daily_reports`` rows from daily counts, each received ``delay`` days after its report date."""
    received_at = {
        dt: datetime(dt.year, dt.month, dt.day) + timedelta(delay)
        for *_, dt, _ in make_panel_rows(counts)
    }
    return [
        (dt, *location, count, None, None, None, received_at[dt])
        for *location, dt, count in make_panel_rows(counts)
    ]


def make_panel_df(
    spark: SparkSession, counts: Mapping[tuple | str, Iterable]
) -> DataFrame:
    return create_small_df(spark, make_panel_rows(counts), BASE_SCHEMA)


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    struct = StructType.fromDDL(schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
        ),
        path,
    )


def write_landing_file(
    folder: Path, day_number: int, *lines: str, at: int = 0, line_end: str = "\n"
) -> Path:
    """Write a daily CSV file and set its modification time to ``at`` minutes after a fixed base time."""
    path = folder / f"{day(day_number):%m-%d-%Y}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(line_end.join(lines).encode())
    os.utime(path, (1_600_000_000 + 60 * at,) * 2)
    return path
