"""Tests for the report audit and overview queries against hand-computed expected rows."""

from growthframe.queries import overview, quality, tables
from tests.builders import GAP, day, make_timestamp, make_report_rows
from tests.compare import assert_rows_equal


def test_entity_is_inactive_on_missing_row_but_not_on_null_count(spark, feed):
    counts = {
        ("A", "a"): [1, 2],
        ("A", "b"): [1, GAP, 3, None],
        "B": [GAP, 5],
        (None, "x"): [7],
    }
    expected = [
        ("locale", "A", "a", day(1), day(2), 2, 2, 2),
        ("country", "B", None, day(2), day(2), 1, 5, 2),
    ]
    assert_rows_equal(quality.inactive_entities(spark, feed(counts)), expected)


def test_reporting_gaps_ignore_days_without_any_reports(spark, feed):
    counts = {
        "A": [5, GAP, GAP, 3, None],
        (None,): [1, 1, GAP, 1, 1],
        "Late": [GAP, GAP, GAP, 1],
    }
    assert_rows_equal(
        quality.reporting_gaps(spark, feed(counts)),
        [("A", None, None, day(1), day(4), 1, -2)],
    )


def test_location_is_stale_after_14_unchanged_days(spark, feed):
    counts = {
        "Flat": [1, 2, GAP, *[2] * 13],
        "Fresh": [1, 1, *[2] * 14],
        "Gone": [2] * 15,
        "Blank": [0, *[None] * 15],
    }
    row_with_update_time = (
        day(16),
        "Flat",
        None,
        None,
        None,
        None,
        None,
        make_timestamp(2, 23),
        make_timestamp(17),
    )
    expected = [
        ("Flat", None, None, 2, day(2), 14, day(2)),
        ("Blank", None, None, 0, day(1), 15, None),
    ]
    assert_rows_equal(
        quality.stale_places(
            spark, feed(daily_reports=[*make_report_rows(counts), row_with_update_time])
        ),
        expected,
    )


def test_totals_are_forward_filled_through_gaps_but_not_past_last_report(spark, feed):
    counts = {("A", "a"): [1, GAP, GAP, 4], ("A", "b"): [10, 20], (None,): [5]}
    daily_values = [(11, 11, 2, 0), (20, 21, 2, 1), (0, 1, 1, 1), (4, 4, 1, 0)]
    expected = [
        ("A", day(day_number), *values)
        for day_number, values in enumerate(daily_values, 1)
    ]
    assert_rows_equal(quality.carry_forward_totals(spark, feed(counts)), expected)


def test_increment_is_split_into_continuing_entering_and_departing_locations(
    spark, feed
):
    counts = {("A", "a"): [1, 3, GAP, 4], ("A", None): [10, GAP, GAP, 20], "B": [7]}
    expected = [
        ("A", day(2), -8, 2, 0, 10, 0, 1),
        ("A", day(4), 21, 1, 20, 0, 1, 0),
        ("B", day(2), -7, 0, 0, 7, 0, 1),
    ]
    assert_rows_equal(quality.increment_breakdown(spark, feed(counts)), expected)


def test_downward_revisions_track_recovery_separately_and_ignore_nulls(spark, feed):
    revisions_df = quality.downward_revisions(
        spark, feed({"A": [10, None, 8, 5, 9, 10], "B": [3, 2]})
    )
    expected = [
        ("A", day(3), 8, 10, 2, day(6)),
        ("A", day(4), 5, 8, 3, day(5)),
        ("B", day(2), 2, 3, 1, None),
    ]
    assert_rows_equal(revisions_df.drop("locale", "admin2"), expected)


def test_spike_requires_week_of_history_50_cases_and_over_5x_median(spark, feed):
    counts = {
        ("A", "dump"): [0, *[5] * 8, 55],
        ("A", "five times"): [*range(0, 80, 10), 120],
        ("A", "over"): [*range(0, 80, 10), 121],
        ("A", "early"): [*[0] * 7, 99],
        ("A", "small"): [*[0] * 9, 49],
    }
    expected = [("A", "dump", day(10), 50, 0, 7), ("A", "over", day(9), 51, 10, 0)]
    assert_rows_equal(quality.backlog_spikes(spark, feed(counts)), expected)


def test_weekday_pattern_uses_complete_centred_week_as_baseline(spark, feed):
    counts = {"A": [0, 1, 2, 3, 11, 12, 13, 14], "Gappy": [0, GAP, *range(7)]}
    assert_rows_equal(
        quality.weekday_reporting_pattern(spark, feed(counts)), [("A", 4, 1, 8, 4.0)]
    )


def test_chart_table_mismatch_flags_days_with_locale_name_collisions(spark, feed):
    counts = {
        ("US", "Bay"): [GAP, 1, 2],
        ("B", "Bay"): [5, None],
        ("A", "Bay"): [1],
        (None, "Bay"): [GAP, GAP, 4],
    }
    inactive_counts = {("US", "Old"): [1], ("A", "Old"): [1]}
    expected = [
        ("Bay", day(1), 6, 0, 6, ["A", "B"]),
        ("Bay", day(2), 1, 1, 0, ["B"]),
        ("Bay", day(3), 6, 2, 4, []),
    ]
    assert_rows_equal(
        quality.chart_table_mismatch(spark, feed(counts | inactive_counts)), expected
    )


def test_repeated_report_audit_keeps_latest_report_with_highest_count_as_tiebreaker(
    spark, feed
):
    arrivals = [(1, [5, None, 1]), (1, [5, None]), (2, [3]), (2, [2]), (3, [None])]
    rows = [
        row
        for delay, counts in arrivals
        for row in make_report_rows({"A": counts}, delay)
    ]
    rows += make_report_rows({"China": [1], "Mainland China": [2]})
    expected = [
        ("A", day(1), 5, 3, 15, 3, 12),
        ("A", day(2), 2, 0, 0, None, 0),
        ("China", day(1), 2, 2, 3, 2, 1),
    ]
    assert_rows_equal(
        quality.repeated_report_audit(spark, feed(daily_reports=rows)).drop(
            "locale", "admin2"
        ),
        expected,
    )


def test_repeated_report_audit_uses_null_safe_key_matching(spark, feed):
    duplicated_rows = make_report_rows({(None,): [1], (None, "x"): [None], ("",): [2]})
    unique_rows = make_report_rows({("x",): [3], (None, None, "x"): [4], ("", ""): [5]})
    expected = [
        (None, None, None, day(1), 2, 1, 2, 1, 1),
        (None, "x", None, day(1), 2, 0, 0, None, 0),
        ("", None, None, day(1), 2, 1, 4, 2, 2),
    ]
    assert_rows_equal(
        quality.repeated_report_audit(
            spark, feed(daily_reports=duplicated_rows + unique_rows + duplicated_rows)
        ),
        expected,
    )


def test_empty_feed_has_no_repeated_reports(spark, feed):
    assert quality.repeated_report_audit(spark, feed()).isEmpty()


def test_growth_table_without_resends_deduplicates_by_location_and_day(spark, feed):
    rows = make_report_rows(
        {("A", "a"): range(15), ("A", "b"): [100] * 15}
    ) + make_report_rows({("A", "a"): [*GAP * 14, 20]}, 2)
    growth_df = tables.growth_table_without_resends(spark, feed(daily_reports=rows))
    assert_rows_equal(
        growth_df.select("country_region", "current_day", "peak_new"),
        [("World", 120, 7), ("A", 120, 7)],
    )


def test_row_is_late_from_second_day_after_report_date(spark, feed):
    rows = make_report_rows({"A": [6, 0], (None,): [1]}) + make_report_rows(
        {"A": [2, GAP, 4]}, delay=2
    )
    expected = [
        ("A", day(1), 6, 8, 1, 0.75, 2),
        ("A", day(2), 0, 0, 0, None, 1),
        ("A", day(3), 0, 4, 1, 0.0, 2),
    ]
    assert_rows_equal(
        quality.first_published_totals(spark, feed(daily_reports=rows)), expected
    )


class TestOverview:
    COUNTS = {
        ("US", "Bay"): [1, GAP, 3, 5],
        ("US", "France"): [GAP, GAP, GAP, None],
        "Korea, South": [4],
    }

    def test_anchor_dates_skip_missing_days(self, spark, feed):
        expected = [
            (day(1), 2, "two_days_ago"),
            (day(2), 0, None),
            (day(3), 1, "previous_day"),
            (day(4), 2, "current_day"),
        ]
        assert_rows_equal(overview.report_calendar(spark, feed(self.COUNTS)), expected)

    def test_latest_snapshot_keeps_null_counts(self, spark, feed):
        expected = [
            ("US", "Bay", None, day(4), 5),
            ("US", "France", None, day(4), None),
        ]
        assert_rows_equal(overview.latest_snapshot(spark, feed(self.COUNTS)), expected)

    def test_published_totals_omit_excluded_locales(self, spark, feed):
        expected = [
            ("world", "World", day(day_number), count)
            for day_number, count in ((1, 5), (3, 3), (4, 5))
        ]
        for entity in (("country", "US"), ("locale", "Bay")):
            expected += [
                (*entity, day(day_number), count)
                for day_number, count in ((1, 1), (3, 3), (4, 5))
            ]
        totals_df = overview.published_totals(spark, feed(self.COUNTS))
        assert_rows_equal(
            totals_df, [*expected, ("country", "Korea - South", day(1), 4)]
        )

    def test_entity_peaks_break_ties_by_earliest_day(self, spark, feed):
        expected = [
            ("world", "World", 2, day(3), day(4)),
            ("country", "US", 2, day(1), day(3)),
            ("locale", "Bay", 2, day(1), day(3)),
            ("country", "Korea - South", None, None, None),
        ]
        assert_rows_equal(overview.entity_peaks(spark, feed(self.COUNTS)), expected)
