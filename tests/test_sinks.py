"""Tests for sink round trips, lookups by name and recovery from interrupted writes."""

import math
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from growthframe.defaults import DEFAULT_SCOPE
from growthframe.operators import charts, growth, revisions, views
from growthframe.operators.calendar import Calendar
from growthframe.operators.restatements import (
    apply_restatements_to_calendar,
    apply_restatements,
    series_changes,
)
from growthframe.plans.restate import MaterializedSeries, apply_reissues
from growthframe.runtime import create_small_df
from growthframe.schemas import FEED_TABLE_SCHEMAS
from growthframe.sinks import day_store, keyed_table
from growthframe.sinks.change_log import ChangeLog
from growthframe.sinks.csv_files import read_csv, write_csv
from growthframe.sinks.manifest import Manifest
from growthframe.sinks.parquet import replace_partitions
from growthframe.sinks.site import Site
from tests.builders import (
    EDGE_CASE_NAMES,
    GAP,
    generate_all_strings,
    day,
    make_timestamp,
    make_panel_df,
    make_panel_rows,
)
from tests.compare import assert_rows_equal


def half_done(rows, path, column, *_):
    """Stub for ``replace_partitions`` that simulates a job failing after a partial write."""
    replace_partitions(rows.limit(1), path, column)
    raise InterruptedError


def list_part_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def test_csv_round_trip(spark, tmp_path):
    nonprintable_strings = ["a\nb", "a\r\nb", "a\rb", "\tx", "\ufeffx", "\0x"]
    texts = [
        *EDGE_CASE_NAMES,
        *nonprintable_strings,
        None,
        "",
        " ",
        '"',
        '""',
        "null",
        "NA",
        "#x",
    ]
    numbers = [math.inf, -math.inf, 1e-300, 0.1 + 0.2, None]
    rows = [(text, number, text) for text in texts for number in numbers]
    schema = "first STRING, number DOUBLE, last STRING"
    write_csv(create_small_df(spark, rows, schema), str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), schema), rows)


def test_csv_round_trip_for_all_short_strings(spark, tmp_path):
    rows = [(text, text, text) for text in generate_all_strings('a", \\\t\r\n', 4)]
    schema = "first STRING, middle STRING, last STRING"
    write_csv(create_small_df(spark, rows, schema), str(tmp_path))
    stored_df = read_csv(spark, str(tmp_path), schema)
    assert_rows_equal(stored_df, rows)
    assert_rows_equal(stored_df.select("middle"), [row[:1] for row in rows])


def test_read_csv_raises_on_header_mismatch(spark, tmp_path):
    write_csv(create_small_df(spark, [(1, 2)], "a INT, b INT"), str(tmp_path))
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), "b INT, a INT").collect()


@pytest.mark.parametrize("digits", [None, 32])
def test_reads_chart_pages_by_level_and_name(spark, tmp_path, digits):
    panel_df = make_panel_df(
        spark, {name: [count] for count, name in enumerate(EDGE_CASE_NAMES)}
    )
    site = Site(spark, str(tmp_path))
    site.write_chart_pages(
        charts.build_chart_documents(charts.entity_series(panel_df)), digits
    )
    for count, name in enumerate(EDGE_CASE_NAMES):
        (page,) = site.read_chart_page("country", name).collect()
        assert (page.title, page.confirmed, page.new) == (
            f"{name} Charts",
            [(day(1), count)],
            [(day(1), None)],
        )
    assert (
        digits is None
        or len(list_part_files(tmp_path / "chart_pages")) == len(EDGE_CASE_NAMES) + 1
    )


def test_reads_views_and_locale_tables_by_name(spark, tmp_path):
    panel_df = make_panel_df(
        spark,
        {
            ("US", "Isle*"): range(15),
            ("US", "isle*"): range(15),
            ("a/b", "Cape"): range(15),
        },
    )
    downloads_df = create_small_df(
        spark,
        [("locale", "ISLE*"), ("country", None)],
        "table_kind STRING, filter_term STRING",
    )
    site = Site(spark, str(tmp_path))
    site.write_views(
        views.get_downloaded_views(downloads_df, growth.published_growth(panel_df))
    )
    excluded_df = create_small_df(
        spark, [("US", "isle*")], FEED_TABLE_SCHEMAS["excluded_locales"]
    )
    site.write_locale_tables(growth.all_locale_growth(panel_df, excluded_df))

    assert_rows_equal(
        site.read_view("locale", "Isle*").select("entity"), [("Isle*",), ("isle*",)]
    )
    assert_rows_equal(
        site.read_view("country").select("entity"), [("World",), ("US",), ("a/b",)]
    )
    assert site.read_view("locale").isEmpty()
    assert_rows_equal(site.read_locale_tables("US").select("locale"), [("Isle*",)])


class TestKeyedTable:
    SCHEMA = "name STRING, day DATE, value INT"
    STORED = [
        ("a", day(1), 1),
        (None, day(1), 2),
        ("c", day(1), 3),
        ("a", day(2), 4),
        ("a", day(3), 5),
    ]

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = keyed_table.KeyedTable(
            spark,
            str(tmp_path),
            self.SCHEMA,
            ["name", "day"],
            keyed_table.bucket_by_period(1),
        )
        table.merge(create_small_df(spark, self.STORED, self.SCHEMA))
        return table

    def test_merge_upserts_and_deletes_without_rewriting_other_buckets(
        self, spark, table, tmp_path
    ):
        unaffected_files = list_part_files(max((tmp_path / "rows").glob("bucket=*")))
        upserts = [(None, day(1), 20), ("b", day(9), 6)]
        for _ in range(2):
            table.merge(
                create_small_df(spark, upserts, self.SCHEMA),
                create_small_df(spark, [("a", day(2))], self.SCHEMA),
            )
            assert_rows_equal(
                table.read(),
                [("a", day(1), 1), ("c", day(1), 3), ("a", day(3), 5), *upserts],
            )
        assert unaffected_files and unaffected_files <= list_part_files(tmp_path)

    def test_scoped_merge_keeps_rows_where_predicate_is_null(
        self, spark, table, tmp_path
    ):
        unaffected_files = list_part_files(max((tmp_path / "rows").glob("bucket=*")))
        upserts_df, deletes_df, unchanged_df = (
            create_small_df(spark, [row], self.SCHEMA)
            for row in [("a", day(1), 10), ("a", day(2)), ("a", day(3), 5)]
        )
        for _ in range(2):
            table.merge(
                upserts_df,
                deletes_df,
                keyed_table.MergeScope(F.col("name") == "a", unchanged_df),
            )
            assert_rows_equal(
                table.read(),
                [
                    ("a", day(1), 10),
                    (None, day(1), 2),
                    ("c", day(1), 3),
                    ("a", day(3), 5),
                ],
            )
        assert unaffected_files and unaffected_files <= list_part_files(tmp_path)

    def test_retry_after_partial_merge_loses_no_rows(self, spark, table, monkeypatch):
        inserts_df = create_small_df(spark, [("d", day(1), 6)], self.SCHEMA)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(keyed_table, "replace_partitions", half_done)
            table.merge(inserts_df)
        table.merge(inserts_df)
        assert_rows_equal(table.read(), [*self.STORED, ("d", day(1), 6)])


class TestChangeLog:
    SCHEMA = "key BIGINT, value BIGINT"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return ChangeLog(spark, str(tmp_path), self.SCHEMA, ["key"])

    def test_merge_writes_only_batch_rows(self, spark, table, tmp_path):
        table.merge(spark.range(200_000).selectExpr("id AS key", "id AS value"))
        existing_files = list_part_files(tmp_path)

        table.merge(
            spark.range(0, 200_000, 2_000).selectExpr("id AS key", "-1L AS value")
        )

        assert existing_files <= list_part_files(tmp_path)
        assert (
            sum(
                pq.read_metadata(path).num_rows
                for path in list_part_files(tmp_path) - existing_files
            )
            == 100
        )
        assert_rows_equal(
            table.read().selectExpr("count(*)", "count_if(value = -1)"),
            [(200_000, 100)],
        )

    def test_compaction_preserves_upserts_and_deletes_and_reuses_directories(
        self, spark, table, tmp_path
    ):
        rng, expected = Random(0), {}
        assert table.read().isEmpty()
        for batch_id in range(16):
            *upsert_keys, deleted_key = rng.sample([None, *range(8)], 4)
            upserts = {key: rng.choice([None, batch_id]) for key in upsert_keys}
            table.merge(
                *(
                    create_small_df(spark, data, self.SCHEMA).coalesce(1)
                    for data in (upserts.items(), [(deleted_key,)])
                )
            )
            expected = {
                key: value
                for key, value in (expected | upserts).items()
                if key != deleted_key
            }
            assert_rows_equal(table.read(), expected.items())
        assert len(list(tmp_path.glob("segment-*"))) < 12

    def test_merge_interrupted_before_commit_has_no_effect(
        self, spark, table, monkeypatch
    ):
        table.merge(create_small_df(spark, [(1, 1)], self.SCHEMA))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Manifest, "write", Mock(side_effect=InterruptedError))
            table.merge(create_small_df(spark, [(1, 2), (2, 2)], self.SCHEMA))
        table.merge(create_small_df(spark, [(3, 3)], self.SCHEMA))
        assert_rows_equal(table.read(), [(1, 1), (3, 3)])


class TestReissues:
    HISTORY = {"A": [1, 2, 3, 4], "B": [1, 1, 1, GAP]}
    ANNOUNCED = [
        (1, day(2), make_timestamp(9)),
        (2, day(2), make_timestamp(8)),
        (3, day(3), make_timestamp(8)),
        (4, day(5), make_timestamp(8)),
    ]
    ROWS = [
        (1, "A", None, None, 20),
        (1, "C, D", None, None, 5),
        (2, "A", None, None, 99),
        (4, "B", None, None, 7),
    ]
    CORRECTED = {"A": [1, 20, GAP, 4], "B": [1, GAP, GAP, GAP, 7], "C - D": [GAP, 5]}

    def reissues(self, spark, announced):
        restated_df = create_small_df(
            spark, self.ROWS, FEED_TABLE_SCHEMAS["restated_reports"]
        )
        return (
            create_small_df(spark, announced, FEED_TABLE_SCHEMAS["restatements"]),
            restated_df,
        )

    @pytest.fixture
    def store(self, spark, tmp_path):
        store = day_store.DayPartitionedTable(spark, str(tmp_path))
        store.seed(make_panel_df(spark, self.HISTORY))
        return store

    def test_reissues_are_idempotent_order_independent_and_skip_other_partitions(
        self, spark, store, tmp_path
    ):
        unaffected_files = list_part_files(tmp_path / "rows" / f"day={day(1)}")
        for announced in (self.ANNOUNCED[:1], self.ANNOUNCED[1:], self.ANNOUNCED):
            apply_reissues(store, *self.reissues(spark, announced))
        store.seed(make_panel_df(spark, self.HISTORY))
        assert_rows_equal(store.read(), make_panel_rows(self.CORRECTED))
        assert unaffected_files and unaffected_files <= list_part_files(tmp_path)

    def test_retry_completes_partial_partition_overwrite(
        self, spark, store, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(day_store, "replace_partitions", half_done)
            apply_reissues(store, *self.reissues(spark, self.ANNOUNCED))
        apply_reissues(store, *self.reissues(spark, self.ANNOUNCED))
        assert_rows_equal(store.read(), make_panel_rows(self.CORRECTED))

    @pytest.mark.parametrize("counts", [HISTORY, {}])
    @pytest.mark.parametrize(
        "announced",
        [
            ANNOUNCED * 2,
            [],
            [
                (1, None, make_timestamp(9)),
                (None, day(1), None),
                (4, day(2), None),
                ANNOUNCED[3],
            ],
        ],
    )
    def test_restated_calendar_matches_full_rebuild(self, spark, counts, announced):
        history_df, (restatements_df, restated_df) = make_panel_df(
            spark, counts
        ), self.reissues(spark, announced)
        null_rows_df = create_small_df(
            spark, [(1,), (None,)], FEED_TABLE_SCHEMAS["restated_reports"]
        )
        reissues = restatements_df, restated_df.union(restated_df).union(null_rows_df)
        expected_calendar = Calendar.of(apply_restatements(history_df, *reissues))
        assert (
            apply_restatements_to_calendar(Calendar.of(history_df), *reissues).n_rows
            == expected_calendar.n_rows
        )

    def test_merged_series_matches_full_rebuild(self, spark, tmp_path):
        history_df = make_panel_df(spark, self.HISTORY)
        reissues = self.reissues(spark, self.ANNOUNCED)
        assert_rows_equal(
            apply_restatements(history_df, *reissues), make_panel_rows(self.CORRECTED)
        )
        series = MaterializedSeries(spark, str(tmp_path))
        series.seed(history_df)
        series.apply(series.update(*reissues))
        assert_rows_equal(
            series.read(), charts.entity_series(make_panel_df(spark, self.CORRECTED))
        )
        assert series.update(*reissues).isEmpty()

    def test_single_day_restatement_recomputes_only_nearby_rows(
        self, spark, tmp_path, monkeypatch
    ):
        series = MaterializedSeries(spark, str(tmp_path))
        series.seed(
            make_panel_df(
                spark,
                {"A": range(1, 101), "B": [*range(1, 50), *GAP * 30, *range(80, 101)]},
            )
        )
        first_bucket_files = {
            path
            for table in ("series", "totals")
            for path in list_part_files(min(tmp_path.glob(f"{table}/rows/b*")))
        }
        compared_row_counts = []

        def series_changes_spy(*dfs):
            compared_row_counts.extend(df.count() for df in dfs)
            return series_changes(*dfs)

        monkeypatch.setattr(revisions, "series_changes", series_changes_spy)
        restatements_df = create_small_df(
            spark,
            [(1, day(50), make_timestamp(101))],
            FEED_TABLE_SCHEMAS["restatements"],
        )
        restated_df = create_small_df(
            spark,
            [(1, "A", None, None, 0), (1, "B", None, None, 7)],
            FEED_TABLE_SCHEMAS["restated_reports"],
        )

        changes_df = series.update(restatements_df, restated_df)

        assert compared_row_counts == [15 + 15 + 14, 3 * 15]
        assert first_bucket_files and first_bucket_files <= list_part_files(tmp_path)
        expected = [("A", day(day_num), "update") for day_num in (50, 51, 57)] + [
            ("B", day(50), "insert")
        ]
        expected += [("B", day(day_num), "update") for day_num in range(80, 87)]
        assert_rows_equal(
            changes_df.filter("level = 'country'").select("entity", "day", "change"),
            expected,
        )

    def test_successive_updates_to_sparse_series_match_full_rebuild(
        self, spark, tmp_path
    ):
        rng = Random(1)
        places = [
            (country, f"Locale {i}") for country in ("US", "Abroad") for i in range(6)
        ]
        counts = {
            place: [rng.choice([GAP, rng.randrange(99)]) for _ in range(60)]
            for place in places
        }
        announced = [
            (i, day(day_num), make_timestamp(70 + i))
            for i, day_num in enumerate([5, 30, 61, 33, 30, 61, 60])
        ]
        rows = [
            (i, *place, None, rng.randrange(99))
            for i in range(5)
            for place in rng.sample(places, 5)
        ]
        history_df = make_panel_df(spark, counts)
        restated_df = create_small_df(
            spark, rows, FEED_TABLE_SCHEMAS["restated_reports"]
        )
        series = MaterializedSeries(spark, str(tmp_path))
        series.seed(history_df)
        for n_restatements in (3, 7):
            reissues = (
                create_small_df(
                    spark,
                    announced[:n_restatements],
                    FEED_TABLE_SCHEMAS["restatements"],
                ),
                restated_df,
            )
            series.update(*reissues)
            assert_rows_equal(
                series.read(),
                charts.entity_series(apply_restatements(history_df, *reissues)),
            )
            self.assert_totals_of(apply_restatements(history_df, *reissues), tmp_path)

    def test_stored_totals_match_full_rebuild_with_nulls_and_duplicates(
        self, spark, tmp_path
    ):
        panel_df = make_panel_df(
            spark,
            {
                "A": [1, None, 3, 4],
                (None, "x"): [None, 2, 2],
                ("US", "x"): [GAP, 1],
                (None,): [5],
            },
        )
        restatements_df, restated_df = self.reissues(spark, self.ANNOUNCED)
        null_rows_df = create_small_df(
            spark, [(1, None, None, None, None)], FEED_TABLE_SCHEMAS["restated_reports"]
        )
        history_df = panel_df.union(panel_df)
        reissues = (restatements_df, restated_df.union(restated_df).union(null_rows_df))
        series = MaterializedSeries(spark, str(tmp_path))
        series.seed(history_df)
        series.update(*reissues)
        self.assert_totals_of(apply_restatements(history_df, *reissues), tmp_path)

    def assert_totals_of(self, panel_df, root):
        stored_df = panel_df.sparkSession.read.parquet(
            str(root / "totals" / "rows")
        ).drop(keyed_table.BUCKET)
        assert_rows_equal(
            stored_df, revisions.link(revisions.entity_totals(panel_df, DEFAULT_SCOPE))
        )
