"""Tests for rankings, trends and growth of other measures, using hand-computed expected rows."""

import math

import pytest

from growthframe.queries import models, series, tables, trends
from tests.builders import GAP, day, make_timestamp, write_parquet
from tests.compare import assert_rows_equal


def test_top_five_locales_are_ranked_by_growth_rate_total_and_name(spark, feed):
    weekly_totals = {
        "p": (100, 200),
        "q": (200, 400),
        "r": (100, 200),
        "s": (100, 100),
        "t": (100, 50),
        "u": (100, 40),
    }
    counts = {
        ("A", name): [*[previous] * 7, current]
        for name, (previous, current) in (weekly_totals | {"small": (99, 999)}).items()
    }
    ranked = [("q", 1.0), ("p", 1.0), ("r", 1.0), ("s", 0.0), ("t", -0.5)]
    expected = [
        ("A", rank, name, *reversed(weekly_totals[name]), rate)
        for rank, (name, rate) in enumerate(ranked, 1)
    ]
    assert_rows_equal(trends.fastest_growing_locales(spark, feed(counts)), expected)


def test_tied_countries_share_rank_and_world_total_includes_null_countries(spark, feed):
    counts = {
        "A": [5, *GAP * 6, 1],
        "B": [5, *GAP * 6, 3],
        "C": [2],
        (None,): [8, *[0] * 6, -4],
    }
    expected = [
        ("A", day(1), 5, 1, None, None, 0.25),
        ("B", day(1), 5, 1, None, None, 0.25),
        ("C", day(1), 2, 3, None, None, 0.1),
        ("A", day(8), 1, 2, 1, -1, None),
        ("B", day(8), 3, 1, 1, 0, None),
    ]
    assert_rows_equal(trends.leaderboard_movement(spark, feed(counts)), expected)


def test_contributions_sum_to_first_peak(spark, feed):
    counts = {
        ("A", "a"): [1, GAP, 9, 13],
        ("A", None): [4],
        ("B", "b"): [2, 2],
        "Once": [1],
    }
    expected = [
        ("A", "a", day(3), 4, 8, 2.0),
        ("A", None, day(3), 4, -4, -1.0),
        ("B", "b", day(2), 0, 0, None),
    ]
    assert_rows_equal(trends.peak_day_contributors(spark, feed(counts)), expected)


def test_aligned_series_start_at_100_cases_and_use_calendar_day_offsets(spark, feed):
    expected = [
        ("A", 0, day(2), 100, 1.0, 150.0),
        ("A", 2, day(4), 50, 0.5, 225.0),
        ("B", 0, day(1), 200, 1.0, 150.0),
        ("B", 1, day(2), 300, 1.5, 300.0),
        ("B", 2, day(3), 400, 2.0, 225.0),
    ]
    counts = {"A": [99, 100, GAP, 50], "B": [200, 300, 400], "C": [99]}
    assert_rows_equal(trends.threshold_aligned_series(spark, feed(counts)), expected)


def test_calendar_week_growth_compares_only_consecutive_weeks(spark, feed):
    counts = {
        ("A", "a"): [10, 15, 20, *GAP * 5, 15, *GAP * 13, 30],
        ("A", "b"): [0, 4, *GAP * 6, 12],
    }
    expected = [
        ("a", day(-5), 1, 10, None, None, None),
        ("a", day(2), 2, 20, 10, 1.0, None),
        ("a", day(9), 1, 15, -5, -0.25, None),
        ("a", day(23), 1, 30, None, None, None),
        ("b", day(-5), 1, 0, None, None, None),
        ("b", day(2), 1, 4, 4, None, None),
        ("b", day(9), 1, 12, 8, 2.0, 2.0),
    ]
    assert_rows_equal(
        trends.calendar_week_growth(spark, feed(counts)).drop("country"), expected
    )


def test_growth_phases_start_at_fifteenth_row_and_span_gaps(spark, feed):
    counts = {("A", "a"): [*range(15), 20, GAP, 22, 16], ("A", "short"): range(14)}
    expected = [
        (day(15), day(15), "steady", 1, 7),
        (day(16), day(18), "speeding", 2, 13),
        (day(19), day(19), "slowing", 1, 6),
    ]
    assert_rows_equal(
        trends.growth_phases(spark, feed(counts)),
        [("A", "a", *phase) for phase in expected],
    )


def test_correlation_requires_four_weeks_of_non_constant_increases(spark, feed):
    squares = [i**2 for i in range(35)]
    counts = {
        ("A", "only"): squares,
        ("B", "even"): range(35),
        ("C", "short"): squares[:34],
    }
    counts |= {
        ("D", "against"): [-count for count in squares],
        ("D", None): [2 * count for count in squares],
    }
    expected = [
        ("A", "only", 0, 28, 1.0),
        ("B", "even", 0, 28, None),
        ("D", "against", 0, 28, -1.0),
    ]
    assert_rows_equal(trends.locale_lead_lag(spark, feed(counts)), expected)


def test_exponential_fit_uses_positive_totals_from_last_14_days(spark, feed):
    counts = {
        ("A", "doubles"): [999, *GAP * 8, 0, 1, 2, 4, 8, 16],
        ("A", "flat"): [5] * 15,
        ("A", "few"): [9, 1, 2, 3, 4],
    }
    expected = [
        ("A", "doubles", 5, 1.0, 1.0, 16.0, 2048.0),
        ("A", "flat", 14, 0.0, None, 5.0, 5.0),
    ]
    assert_rows_equal(models.exponential_growth_fit(spark, feed(counts)), expected)


def test_rollup_counts_null_keys_only_at_higher_levels(spark, feed):
    counts = {
        ("A", "a", "x"): [1],
        ("A", "a"): [2],
        ("A", None, "y"): [4],
        (None, "a"): [8],
    }
    expected = [
        ("world", None, None, 15, 4, 8),
        ("country", "A", None, 7, 3, 4),
        ("locale", "A", "a", 3, 2, 2),
    ]
    assert_rows_equal(
        series.hierarchy_rollup(spark, feed(counts)).drop("day"), expected
    )


def test_scoped_series_partition_by_country_and_report_infinite_growth_from_zero(
    spark, feed
):
    counts = {
        ("A", "Bay"): [0, 0, GAP, 3],
        ("B", "Bay"): [GAP, GAP, 0, -1],
        ("Inactive", "Bay"): [1],
    }
    expected = [
        ("A", day(1), 0, None, None),
        ("A", day(2), 0, 0, None),
        ("A", day(4), 3, 3, math.inf),
        ("B", day(3), 0, None, None),
        ("B", day(4), -1, -1, -math.inf),
    ]
    assert_rows_equal(
        series.scoped_locale_series(spark, feed(counts)).drop("locale"),
        [(*row, None, None) for row in expected],
    )


def test_all_null_measure_is_treated_as_zero(spark, feed):
    rows = [
        (
            day(day_num),
            "A",
            None,
            None,
            10 * day_num,
            day_num**2,
            None,
            None,
            make_timestamp(20),
        )
        for day_num in range(1, 16)
    ]
    growth_df = tables.multi_measure_growth_table(
        spark, feed(daily_reports=rows)
    ).filter("NOT is_world")
    expected = [
        ("confirmed", 150, 10, 13, 0.07),
        ("deaths", 225, 29, 0, 0.15),
        ("recovered", 0, 0, 13, None),
    ]
    assert_rows_equal(
        growth_df.select(
            "measure", "current_day", "peak_new", "since_peak_new", "growth_rate"
        ),
        expected,
    )


class TestFacts:
    @pytest.fixture(autouse=True)
    def customers(self, spark, tmp_path):
        write_parquet(
            tmp_path / "region.parquet",
            [(1, "North")],
            "r_regionkey INT, r_name STRING",
        )
        write_parquet(
            tmp_path / "nation.parquet",
            [(1, "Isle, Great", 1)],
            "n_nationkey INT, n_name STRING, n_regionkey INT",
        )
        write_parquet(
            tmp_path / "customer.parquet",
            [(1, 1), (2, 9)],
            "c_custkey INT, c_nationkey INT",
        )

    def test_accumulates_orders_by_priority_and_drops_undated_or_unmatched_rows(
        self, spark, tmp_path
    ):
        orders = [
            (1, make_timestamp(1), "high"),
            (1, make_timestamp(1, 23), "high"),
            (1, make_timestamp(3), "high"),
            (1, make_timestamp(2), None),
        ]
        invalid_orders = [
            (1, None, "high"),
            (2, make_timestamp(1), "high"),
            (3, make_timestamp(1), "high"),
        ]
        schema = "o_custkey INT, o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
        write_parquet(tmp_path / "orders.parquet", orders + invalid_orders, schema)
        expected = [("high", day(1), 2), ("high", day(3), 3), (None, day(2), 1)]
        assert_rows_equal(
            tables.orders_cumulative_panel(spark, str(tmp_path)),
            [("North", "Isle, Great", *row) for row in expected],
        )

    def test_daily_total_excludes_event_types_with_no_events_that_day(
        self, spark, tmp_path
    ):
        events = [(1, make_timestamp(day_num), "view") for day_num in range(1, 16)] + [
            (1, make_timestamp(14), None)
        ] * 5
        schema = "user_id INT, ts TIMESTAMP_NTZ, event_type STRING"
        write_parquet(
            tmp_path / "events.parquet",
            [*events, (2, make_timestamp(16), "view")],
            schema,
        )
        growth_df = tables.events_growth_table(spark, str(tmp_path)).select(
            "country_region", "current_day", "new_cases", "peak_new"
        )
        assert_rows_equal(
            growth_df, [("World", 15, -4, 6), ("Isle - Great", 15, -4, 6)]
        )
