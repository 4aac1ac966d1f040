"""Tests for restatements, aliases and delivery rejection reasons against hand-computed expected rows."""

from growthframe.queries import ingest, names, restatements
from tests.builders import GAP, HEADER, day, make_timestamp
from tests.compare import assert_rows_equal


class TestReissues:
    COUNTS = {
        ("A", "a"): [1, 9, 10, 11],
        ("A", "same"): [1, 2, 3, 3],
        ("B", "gone"): [5, 5],
    }
    TABLES = {
        "restatements": [
            (1, day(2), make_timestamp(8)),
            (2, day(2), make_timestamp(9)),
            (3, day(2), make_timestamp(9)),
            (4, day(4), make_timestamp(8)),
        ],
        "restated_reports": [
            (1, "A", "a", None, 11),
            (2, "A", "a", None, 99),
            (2, "B", "gone", None, 5),
            (3, "A", "a", None, 2),
            (3, "A", "a", None, 2),
            (3, "A", "same", None, 2),
            (3, None, "new", None, None),
        ],
    }

    def test_diff_uses_only_latest_restatement_per_day(self, spark, feed):
        expected = [
            ("A", "a", day(2), "changed", 9, 4),
            ("B", "gone", day(2), "removed", 5, None),
            (None, "new", day(2), "added", None, 0),
            ("A", "a", day(4), "removed", 11, None),
            ("A", "same", day(4), "removed", 3, None),
        ]
        assert_rows_equal(
            restatements.restatement_diff(spark, feed(self.COUNTS, **self.TABLES)).drop(
                "admin2"
            ),
            expected,
        )

    def test_impact_reports_moved_and_removed_peaks(self, spark, feed):
        expected = [
            ("A", "a", 8, day(2), 6, day(3)),
            ("B", "gone", 0, day(2), None, None),
        ]
        assert_rows_equal(
            restatements.restatement_impact(spark, feed(self.COUNTS, **self.TABLES)),
            expected,
        )

    def test_version_is_valid_until_total_changes_or_is_removed(self, spark, feed):
        expected = [
            ("A", day(2), 1, 11, None, make_timestamp(9)),
            ("A", day(2), 2, 99, make_timestamp(9), make_timestamp(9)),
            ("A", day(2), 3, 6, make_timestamp(9), None),
            ("B", day(2), 1, 5, None, make_timestamp(8)),
            ("B", day(2), 2, 5, make_timestamp(9), make_timestamp(9)),
            ("A", day(4), 1, 14, None, make_timestamp(8)),
        ]
        assert_rows_equal(
            restatements.count_version_history(spark, feed(self.COUNTS, **self.TABLES)),
            expected,
        )


def test_applies_latest_non_null_alias_without_chaining(spark, feed):
    aliases = [
        (1, "country", "A", "Outdated"),
        (2, "country", "A", "B"),
        (3, "country", "A", None),
    ]
    aliases += [
        (4, "country", "B", "C"),
        (5, "locale", "x", "y"),
        (6, "locale", "y", "y"),
    ]
    counts = {("A", "x"): [1], ("B", "y"): [2], ("C", "y"): [4], (None, "x"): [None]}
    expected = [
        ("B", "y", day(1), 1, 1, 1),
        ("C", "y", day(1), 6, 2, 1),
        (None, "y", day(1), 0, 1, 1),
    ]
    assert_rows_equal(
        names.apply_alias_table(spark, feed(counts, name_aliases=aliases)), expected
    )


def test_rename_candidates_start_on_next_report_day_with_total_up_to_25_percent_higher(
    spark, feed
):
    initial_counts = {
        "equal": 100,
        "quarter": 125,
        "above": 126,
        "below": 99,
        "tiny": 9,
    }
    counts = {
        ("A", "old"): [100],
        ("A", "small"): [9],
        ("B", "abroad"): [GAP, GAP, 100],
        ("A", "late"): [*GAP * 3, 100],
    }
    counts |= {
        ("A", name): [GAP, GAP, count, 0] for name, count in initial_counts.items()
    }
    candidates_df = names.rename_candidates(
        spark, feed(counts, name_aliases=[(1, "locale", "old", "quarter")])
    )
    expected = [("equal", day(3), 100, 100, False), ("quarter", day(3), 100, 125, True)]
    assert_rows_equal(candidates_df, [("locale", "A", "old", *row) for row in expected])


class TestArchivedDeliveries:
    """Tests for the ingest audit queries. The malformed headers and lines are synthetic."""

    WIDE = 'Confirmed,"Note, free",Country_Region,Admin2,Province_State'
    FILES = [
        (1, "03-01-2020.csv", make_timestamp(2), HEADER),
        (2, "03-01-2020.csv", make_timestamp(2), HEADER),
        (3, "03-02-2020.csv", make_timestamp(3), f"\ufeff{HEADER}"),
        (4, "03-03-2020.csv", make_timestamp(4), WIDE),
        (5, "03-04-2020.csv", make_timestamp(5), None),
        (6, "03-05-2020.csv", make_timestamp(6), "Try again"),
        (7, "02-30-2020.csv", make_timestamp(6), HEADER),
    ]
    LINES = [
        (1, 1, ",A,1"),
        (10, 2, ",A,1.5"),
        (11, 2, ""),
        (15, 2, "A,1"),
        (20, 3, ',"A, B",12.0'),
        (21, 3, ",A,NA"),
    ]
    TABLES = {
        "snapshot_files": FILES,
        "snapshot_lines": [*LINES, (30, 6, "later"), (40, 7, ",A, 1")],
    }

    def test_load_status_uses_latest_delivery_per_day(self, spark, feed):
        status_df = (
            ingest.snapshot_load_status(spark, feed(**self.TABLES))
            .filter("day >= '2020-03-01'")
            .drop("file_name")
        )
        daily_statuses = [
            (2, "bad_row", None),
            (3, "loaded", 2),
            (4, "loaded", 0),
            (5, "no_header", None),
        ]
        daily_statuses += [(6, "bad_header", None), (None, "missing", None)]
        assert_rows_equal(
            status_df,
            [
                (day(day_number), *row)
                for day_number, row in enumerate(daily_statuses, 1)
            ],
        )

    def test_quarantined_lines_have_one_based_file_line_numbers(self, spark, feed):
        expected = [
            (10, 2, 2, "bad_count", ",A,1.5"),
            (15, 2, 4, "bad_row", "A,1"),
            (40, 7, 2, "bad_count", ",A, 1"),
        ]
        assert_rows_equal(
            ingest.quarantine_bad_lines(spark, feed(**self.TABLES)).drop("file_name"),
            expected,
        )

    def test_header_drift_ignores_bom_and_handles_quoted_fields(self, spark, feed):
        expected = [
            (HEADER, 3, 5, day(1), day(2), 3, 2, 1, None, 3),
            (self.WIDE, 1, 0, day(3), day(3), 5, 3, 5, 4, 1),
            ("Try again", 1, 1, day(5), day(5), 1, None, None, None, None),
        ]
        assert_rows_equal(
            ingest.snapshot_header_drift(spark, feed(**self.TABLES)), expected
        )
