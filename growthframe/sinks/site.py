"""Storage layout, writers and readers for the published outputs.

Publishing is blue/green: each output has two folders, ``NAME/a`` and ``NAME/b``, and the manifest points to the active
one. Writes go to the inactive folder, and the manifest is updated only once all outputs of an edition are complete.
Readers therefore see the last committed edition during a refresh and after a failed one. The next refresh overwrites
any partial output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.defaults import WORLD
from growthframe.operators.calendar import Calendar
from growthframe.operators.cleaning import project_base
from growthframe.operators.growth import as_country_table, leaderboard_order
from growthframe.operators.views import DISPLAY_DECIMALS
from growthframe.runtime import materialize, run_concurrently
from growthframe.schemas import (
    BASE_SCHEMA,
    CHART_PAGE_SCHEMA,
    ENTITY_KEYS,
    GROWTH_SCHEMA,
    GROWTH_COLUMNS,
    LOAD_STATUS_SCHEMA,
)
from growthframe.sinks.csv_files import WRITE_OPTIONS, read_csv, write_csv
from growthframe.sinks.manifest import Manifest
from growthframe.sinks.shards import (
    SHARD_COLUMN,
    SHARD_FIELD,
    lookup_by_key,
    sharded_writer,
)

_TABLE_PAGE_SCHEMA = "level STRING, entity STRING, row_no INT, " + ", ".join(
    f"{name} STRING"
    for name in (*DISPLAY_DECIMALS, "charts_page", "link_text", "caption")
)
PAGE_INDEX_COLUMNS = ("page_key", *ENTITY_KEYS, "location")
_TABLES = ("country_table", "locale_table", "summary")


class NotPublishedError(LookupError):
    """Raised when the requested output is not published."""


class Site:
    """Reads and writes the outputs under ``root``. Supports concurrent readers and a single writer.

    A folder stays intact until the start of the second refresh after the one that wrote it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._manifest = Manifest(spark, root)
        self._pinned: dict[str, str] | None = None
        self._staged: dict[str, str] = {}

    @contextmanager
    def edition(self) -> Iterator[Site]:
        """Yield a snapshot of the site. Writes to it are committed atomically if the block exits without an error."""
        if self._pinned is not None:
            yield self
            return
        snapshot = copy(self)
        snapshot._pinned, snapshot._staged = self._manifest.read(), {}
        yield snapshot
        if snapshot._staged:
            self._manifest.update(snapshot._staged)

    def folders(self) -> dict[str, str]:
        """Return the folder of each output, relative to ``root``."""
        return (
            self._manifest.read()
            if self._pinned is None
            else self._pinned | self._staged
        )

    def path(self, output: str) -> str:
        if (folder := self.folders().get(output)) is None:
            raise NotPublishedError(f"{self.root} has no published {output}.")
        return f"{self.root}/{folder}"

    @contextmanager
    def _replacing(self, output: str) -> Iterator[str]:
        """Yield the path of the output's inactive folder, and stage it for publishing once the write succeeds."""
        with self.edition() as snapshot:
            inactive_folder = (
                f"{output}/b"
                if snapshot._pinned.get(output) == f"{output}/a"
                else f"{output}/a"
            )
            yield f"{self.root}/{inactive_folder}"
            snapshot._staged[output] = inactive_folder

    def _write_csv(self, df: DataFrame, output: str) -> None:
        with self._replacing(output) as path:
            write_csv(df, path)

    def write_status(self, status: DataFrame) -> None:
        """Write the load status as a single file, since it has only one row per day."""
        self._write_csv(
            status.repartition(1).sortWithinPartitions("day"), "load_status"
        )

    def read_status(self) -> DataFrame:
        return read_csv(self.spark, self.path("load_status"), LOAD_STATUS_SCHEMA)

    def write_base(self, panel: DataFrame, calendar: Calendar) -> None:
        """Write the five base columns sorted by day. ``calendar`` must be the calendar of ``panel``."""
        self._write_csv(calendar.in_day_order(project_base(panel)), "base")

    def read_base(self) -> DataFrame:
        return read_csv(self.spark, self.path("base"), BASE_SCHEMA)

    def write_countries(
        self, table: DataFrame, output: str = "country_table", by: str = "current_day"
    ) -> None:
        """Write the country and world rows sorted by ``by`` descending, with their names in ``country_region``."""
        self._write_csv(
            as_country_table(table.orderBy(*leaderboard_order(by))).drop("is_world"),
            output,
        )

    def write_locales(
        self, table: DataFrame, output: str = "locale_table", by: str = "current_day"
    ) -> None:
        self._write_csv(table.orderBy(F.desc(by), "locale"), output)

    def write_tables(self, tables: DataFrame, as_of: Column) -> None:
        """Write both growth tables and a one-row ``summary`` with the ``as_of`` date and the world metrics.

        The summary saves downstream stages a base table scan and distinguishes the total from a country named World.
        """
        tables, level = materialize(tables), F.col("level")
        locales = tables.filter(level == "locale").select(
            F.col("entity").alias("locale"), *GROWTH_COLUMNS
        )
        summary = tables.filter(level == "world").select(
            as_of.cast("date").alias("as_of"), "entity", *GROWTH_COLUMNS
        )
        with self.edition() as snapshot:
            run_concurrently(
                self.spark,
                lambda: snapshot.write_countries(tables.filter(level != "locale")),
                lambda: snapshot.write_locales(locales),
                lambda: snapshot._write_csv(summary, "summary"),
            )

    def withdraw_tables(self) -> None:
        """Unpublish the growth tables, if any, by removing them from the manifest."""
        if (folders := self.folders()).keys() & set(_TABLES):
            self._manifest.write(
                {
                    output: folder
                    for output, folder in folders.items()
                    if output not in _TABLES
                }
            )

    def read_summary(self) -> DataFrame:
        return read_csv(
            self.spark,
            self.path("summary"),
            f"as_of DATE, entity STRING, {GROWTH_SCHEMA}",
        )

    def read_country_table(self) -> DataFrame:
        return read_csv(
            self.spark,
            self.path("country_table"),
            f"country_region STRING, {GROWTH_SCHEMA}",
        )

    def read_locale_table(self) -> DataFrame:
        return read_csv(
            self.spark, self.path("locale_table"), f"locale STRING, {GROWTH_SCHEMA}"
        )

    def read_tables(self) -> DataFrame:
        """Read both growth tables into one DataFrame, keyed by ``level`` and ``entity``."""
        with self.edition() as snapshot:
            world = snapshot.read_summary().drop("as_of")
            country_table = snapshot.read_country_table()
            locales = snapshot.read_locale_table()
        is_named_world = F.col("country_region") == WORLD
        countries = country_table.filter(~is_named_world).union(
            country_table.filter(is_named_world).exceptAll(world)
        )

        def with_level(level: str, table: DataFrame) -> DataFrame:
            return table.select(F.lit(level), "*").toDF(*ENTITY_KEYS, *GROWTH_COLUMNS)

        return (
            with_level("world", world)
            .union(with_level("country", countries))
            .union(with_level("locale", locales))
        )

    def write_table_page(self, df: DataFrame) -> None:
        self._write_csv(df, "table_page")

    def read_table_page(self) -> DataFrame:
        return read_csv(self.spark, self.path("table_page"), _TABLE_PAGE_SCHEMA)

    def write_chart_pages(
        self, documents: DataFrame, digits: int | None = None
    ) -> None:
        """Write one document per entity as JSON Lines, plus an index that maps each ``page_key`` to its file.

        ``digits=32`` writes each document to a separate file.
        """
        with self.edition() as snapshot:
            with snapshot._replacing("chart_pages") as path:
                sharded_writer(documents, "entity", "level", digits=digits).json(
                    path, ignoreNullFields=False
                )
            index = snapshot.read_located_pages().select(*PAGE_INDEX_COLUMNS)
            with snapshot._replacing("page_index") as path:
                sharded_writer(index, "page_key").options(**WRITE_OPTIONS).csv(path)

    def read_chart_pages(self) -> DataFrame:
        return _move_keys_first(self._chart_pages(), ENTITY_KEYS)

    def read_chart_page(self, level: str, entity: str) -> DataFrame:
        return _move_keys_first(
            lookup_by_key(
                self._chart_pages().filter(F.col("level") == level), "entity", entity
            ),
            ENTITY_KEYS,
        )

    def read_located_pages(self) -> DataFrame:
        """Read the chart documents, adding a ``location`` column with the file path relative to ``root``."""
        with self.edition() as snapshot:
            pages = snapshot._chart_pages()
            path_template = (
                f"{snapshot.folders()['chart_pages']}/level=%s/{SHARD_COLUMN}=%s/%s"
            )
        location = F.format_string(
            path_template, "level", SHARD_COLUMN, "_metadata.file_name"
        )
        return _move_keys_first(pages.withColumn("location", location), ENTITY_KEYS)

    def _chart_pages(self) -> DataFrame:
        return self.spark.read.schema(f"{CHART_PAGE_SCHEMA}, {SHARD_FIELD}").json(
            self.path("chart_pages"), mode="FAILFAST"
        )

    def read_page_index(self) -> DataFrame:
        return self._page_index().drop(SHARD_COLUMN)

    def open_link(self, link: str) -> DataFrame:
        """Resolve a table page link to its document. The world total takes precedence if a country shares its key."""
        key = link.removeprefix("./")
        entry = (
            lookup_by_key(self._page_index(), "page_key", key)
            .orderBy(F.col("level") != "world")
            .first()
        )
        if entry is None:
            raise NotPublishedError(f"{self.root} has no page {key}.")
        documents = self.spark.read.schema(CHART_PAGE_SCHEMA).json(
            f"{self.root}/{entry.location}", mode="FAILFAST"
        )
        return documents.filter(F.col("page_key") == key).withColumn(
            "level", F.lit(entry.level)
        )

    def _page_index(self) -> DataFrame:
        schema = ", ".join(
            f"{name} STRING" for name in (*PAGE_INDEX_COLUMNS, SHARD_COLUMN)
        )
        return read_csv(self.spark, self.path("page_index"), schema)

    def write_views(self, views: DataFrame, digits: int | None = None) -> None:
        """Write views as CSV, partitioned by table and sharded by search term; ``digits=32`` gives one folder each."""
        with self._replacing("views") as path:
            sharded_writer(views, "view_term", "table_kind", digits=digits).options(
                **WRITE_OPTIONS
            ).csv(path)

    def read_views(self) -> DataFrame:
        return self._views().drop(SHARD_COLUMN)

    def read_view(self, table_kind: str, term: str | None = None) -> DataFrame:
        """Read a table's export for ``term`` (case-insensitive), or its unfiltered export if no term is given."""
        return lookup_by_key(
            self._views().filter(F.col("table_kind") == table_kind),
            "view_term",
            term and term.lower(),
        )

    def _views(self) -> DataFrame:
        fields = f"view_term STRING, level STRING, entity STRING, {GROWTH_SCHEMA}, charts_page STRING"
        return read_csv(
            self.spark,
            self.path("views"),
            f"{fields}, table_kind STRING, {SHARD_FIELD}",
        )

    def write_locale_tables(self, tables: DataFrame) -> None:
        """Write the locale tables of all countries as Parquet, sharded by country."""
        with self._replacing("locale_tables") as path:
            sharded_writer(tables, "country").parquet(path)

    def read_locale_tables(self, country: str | None = None) -> DataFrame:
        """Read the locale table for ``country``, or for all countries if none is given."""
        schema = f"country STRING, locale STRING, {GROWTH_SCHEMA}, {SHARD_FIELD}"
        df = self.spark.read.schema(schema).parquet(self.path("locale_tables"))
        return (
            df.drop(SHARD_COLUMN)
            if country is None
            else lookup_by_key(df, "country", country)
        )


def _move_keys_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move ``keys`` to the front, since Spark puts partition columns last on read, and drop the shard column."""
    return df.select(
        *keys, *(name for name in df.columns if name not in (*keys, SHARD_COLUMN))
    )
