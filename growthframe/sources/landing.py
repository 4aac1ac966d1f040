"""Read and validate a landing folder of daily CSV files with schema drift.

A delivery is a file named ``MM-DD-YYYY.csv``, at any depth, or a folder of that name whose part files all start with
the same header. A correction either overwrites the original or arrives in another subfolder. Only the latest delivery
for each day is used. Deliveries are ordered by modification time, unless the name includes an arrival timestamp and a
file ID as a tiebreaker::

    03-01-2020.csv
    corrections/03-01-2020.csv
    delivery=20200327T135200_533_03-01-2020.csv/part-00000.txt

The driver reads only the file listing and one header line per day; executors validate and parse all other lines.
"""

import csv
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from growthframe.functions.dates import parse_update_time
from growthframe.functions.records import null_if_token, parse_count
from growthframe.operators.calendar import Calendar
from growthframe.operators.cleaning import clean_names
from growthframe.operators.validation import (
    HEADER_ALIASES,
    validate_files,
    build_daily_load_status,
)
from growthframe.runtime import create_small_df
from growthframe.schemas import PLACE_KEYS
from growthframe.sources.filesystem import FileEntry, FileSystem, base_name, escape_glob

_DATED_NAME_PATTERN = r"[0-9]{2}-[0-9]{2}-[0-9]{4}\.csv"
_DELIVERY_NAME_RE = re.compile(
    rf"(?:delivery=(?P<stamp>[0-9T.]+)_(?P<file_id>-?[0-9]+)_)?(?P<name>{_DATED_NAME_PATTERN})"
)

# SQL expressions for a row's delivery name, keyed by whether the delivery is a folder of part files.
_FILE_NAME_EXPRS = {
    False: "_metadata.file_name",
    True: "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)",
}

# Maximum number of concurrent folder listings or header reads.
_OPEN_FILES = 8


@dataclass(frozen=True, order=True)
class Delivery:
    """A file delivered for one day. A day's deliveries sort from oldest to latest, and the latest takes precedence."""

    day: date
    landed_at: datetime
    file_id: int
    path: str
    is_folder: bool

    @property
    def file_name(self) -> str:
        return base_name(self.path)


def _parse_delivery(entry: FileEntry) -> Delivery | None:
    if not (match := _DELIVERY_NAME_RE.fullmatch(base_name(entry.path))):
        return None
    try:
        day = datetime.strptime(match["name"], "%m-%d-%Y.csv").date()
        landed_at = (
            datetime.fromisoformat(match["stamp"]) if match["stamp"] else entry.modified
        )
    except ValueError:
        return None
    return Delivery(
        day, landed_at, int(match["file_id"] or 0), entry.path, entry.is_folder
    )


def get_latest_deliveries(
    deliveries: Iterable[Delivery], first_day: date, last_day: date
) -> list[Delivery]:
    """Return the latest delivery for each day in the inclusive date range."""
    return list(
        {
            delivery.day: delivery
            for delivery in sorted(deliveries)
            if first_day <= delivery.day <= last_day
        }.values()
    )


def _read_deliveries(
    read_fn: Callable[..., DataFrame], deliveries: Sequence[Delivery]
) -> DataFrame:
    """Read deliveries for distinct days, prepending a ``file_name`` column that identifies each row's delivery."""
    dfs = []
    for is_folder, name_expr in _FILE_NAME_EXPRS.items():
        if paths := [
            escape_glob(delivery.path)
            for delivery in deliveries
            if delivery.is_folder == is_folder
        ]:
            dfs.append(
                read_fn(paths, recursiveFileLookup=True).selectExpr(
                    f"{name_expr} AS file_name", "*"
                )
            )
    return reduce(DataFrame.union, dfs)


def build_status_table(
    spark: SparkSession,
    outcomes: Mapping[date, Sequence],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Build one status row per requested day from the file ID, status and row count of each day that had a file."""
    status_rows = [(day, *outcome) for day, outcome in outcomes.items()]
    schema = "day DATE, file_id BIGINT, status STRING, n_rows BIGINT"
    return build_daily_load_status(
        create_small_df(spark, status_rows, schema), first_day, last_day
    )


class FileValidationResults:
    """Validation results for one delivery per day, with access to the rows of the valid deliveries."""

    def __init__(
        self,
        spark: SparkSession,
        deliveries: Sequence[Delivery],
        results: Sequence[Row],
    ):
        self._spark = spark
        self._deliveries = {delivery.day: delivery for delivery in deliveries}
        self._verdicts = results
        self._loaded = [result for result in results if result.status == "loaded"]

    @property
    def calendar(self) -> Calendar:
        """The calendar of successfully loaded days, including those with a header-only file."""
        return Calendar({result.day: result.n_rows for result in self._loaded})

    @property
    def rejected(self) -> dict[date, str]:
        """The rejection reason for each day whose delivery failed validation."""
        return dict(
            sorted(
                (result.day, result.status)
                for result in self._verdicts
                if result.status != "loaded"
            )
        )

    @property
    def outcomes(self) -> dict[date, tuple[int, str, int | None]]:
        """The file ID, status and row count (if loaded) for each day."""
        return {
            result.day: (result.file_id, result.status, result.n_rows)
            for result in self._verdicts
        }

    def status(self, first_day: date, last_day: date) -> DataFrame:
        return build_status_table(self._spark, self.outcomes, first_day, last_day)

    def rows(self) -> DataFrame:
        """Read the valid files as one cleaned panel, with ``deaths``, ``recovered`` and ``last_update`` if present."""
        results_by_header = defaultdict(list)
        for result in self._loaded:
            results_by_header[result.header].append(result)
        empty_df = create_small_df(
            self._spark,
            [],
            ", ".join(f"{name} STRING" for name in ("file_name", *HEADER_ALIASES)),
        )
        raw_df = reduce(
            DataFrame.unionByName,
            map(self._read_layout, results_by_header.values()),
            empty_df,
        )
        file_days = [(result.file_name, result.day) for result in self._loaded]
        dated_df = raw_df.join(
            F.broadcast(
                create_small_df(self._spark, file_days, "file_name STRING, day DATE")
            ),
            "file_name",
        )
        typed_df = dated_df.select(
            *(null_if_token(F.col(name)).alias(name) for name in PLACE_KEYS),
            "day",
            *(
                parse_count(F.col(name)).alias(name)
                for name in ("confirmed", "deaths", "recovered")
            ),
            parse_update_time(F.col("last_update")).alias("last_update"),
        )
        return clean_names(typed_df)

    def _read_layout(self, results: Sequence[Row]) -> DataFrame:
        """Read files that share a header in one scan. CSV columns are mapped by position, so layouts must not mix."""
        layout = results[0]
        header_names = next(csv.reader([layout.header]))
        name_counts = Counter(name.lower() for name in (*header_names, "_metadata"))
        unique_names = [
            name if name_counts[name.lower()] == 1 else f"{name}#{index}"
            for index, name in enumerate(header_names)
        ]
        schema = StructType([StructField(name, StringType()) for name in unique_names])
        reader = self._spark.read.schema(schema).options(
            header=True, escape='"', mode="FAILFAST"
        )
        raw_df = _read_deliveries(
            reader.csv, [self._deliveries[result.day] for result in results]
        )
        positional_df = raw_df.toDF(
            "file_name", *(f"field_{index + 1}" for index in range(len(header_names)))
        )
        source_exprs = {
            name: (
                f"field_{position}"
                if (position := layout[f"{name}_at"])
                else "string(NULL)"
            )
            for name in HEADER_ALIASES
        }
        return positional_df.selectExpr(
            "file_name", *(f"{expr} AS {name}" for name, expr in source_exprs.items())
        )


class LandingFolder:
    """Lists and validates the deliveries under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark, root)

    def deliveries(self) -> list[Delivery]:
        """List all deliveries named after a valid date, ignoring other files. Subfolders are listed concurrently."""
        deliveries, folders = [], [self.root]
        with ThreadPoolExecutor(_OPEN_FILES) as pool:
            while folders:
                parsed_entries = {
                    entry: _parse_delivery(entry)
                    for entry in chain(*pool.map(self._files.children, folders))
                }
                deliveries += filter(None, parsed_entries.values())
                folders = [
                    entry.path
                    for entry, delivery in parsed_entries.items()
                    if entry.is_folder and not delivery
                ]
        return deliveries

    def fingerprints(self, latest_deliveries: Sequence[Delivery]) -> dict[date, str]:
        """Fingerprint one delivery per day from the path, size and modification time of each of its files."""
        if not latest_deliveries:
            return {}
        # The content column is not selected, so no file is opened. Zero-byte files produce no rows.
        files = _read_deliveries(
            self.spark.read.format("binaryFile").load, latest_deliveries
        )
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        digests = dict(files.groupBy("file_name").agg(digest).collect())
        return {
            delivery.day: f"{delivery.landed_at.isoformat()}/{digests.get(delivery.file_name, 0)}"
            for delivery in latest_deliveries
        }

    def _header(self, delivery: Delivery) -> tuple[str | None, int]:
        """Return a delivery's header line (``None`` for an empty delivery) and its number of part files."""
        n_parts, first_path = (
            self._files.parts(delivery.path)
            if delivery.is_folder
            else (1, delivery.path)
        )
        return self._files.first_line(first_path) if first_path else None, n_parts

    def check(self, latest_deliveries: Sequence[Delivery]) -> FileValidationResults:
        """Validate every line of one delivery per day. Invalid content is reported; a storage error fails the job."""
        if not latest_deliveries:
            return FileValidationResults(self.spark, [], [])
        with ThreadPoolExecutor(_OPEN_FILES) as pool:
            headers = list(pool.map(self._header, latest_deliveries))
        files = create_small_df(
            self.spark,
            [
                (delivery.day, delivery.file_name, delivery.file_id, *header)
                for delivery, header in zip(latest_deliveries, headers)
            ],
            "day DATE, file_name STRING, file_id BIGINT, header_line STRING, n_headers INT",
        )
        lines = _read_deliveries(
            self.spark.read.text, latest_deliveries
        ).withColumnRenamed("value", "line_text")
        return FileValidationResults(
            self.spark,
            latest_deliveries,
            validate_files(files, lines, "file_name").collect(),
        )

    def check_days(self, first_day: date, last_day: date) -> FileValidationResults:
        return self.check(get_latest_deliveries(self.deliveries(), first_day, last_day))
