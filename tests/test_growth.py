"""Tests for growth tables, acceleration tables and chart series on a synthetic panel with precomputed results."""

import math

import pytest
from pyspark.sql import functions as F

from growthframe.defaults import Scope
from growthframe.operators import acceleration, charts, growth
from growthframe.operators.calendar import Calendar, ShortHistoryError
from growthframe.operators.cleaning import clean_names
from growthframe.operators.views import search_entity
from tests.builders import GAP, day, make_panel_df
from tests.compare import assert_rows_equal, collect_rows

# Latest counts per place, ending on 17 March. 12 March is missing, so the anchor dates are 17, 16, 15, 9 and 2 March.
COUNTS = {
    "Linear": range(10, 170, 10),
    ("Mainland China", "Hubei"): [100, 150, 400, 450, 480, 500, 510, 515, *GAP * 8],
    ("China", "Hubei"): [520, 524, 527, 529, 530, 531, 539, 540],
    ("US", "Washington", "King"): [
        1,
        2,
        3,
        5,
        8,
        12,
        17,
        23,
        30,
        38,
        47,
        57,
        68,
        80,
        100,
        130,
    ],
    ("US", "Washington", "Pierce"): [2, 4, 8, 16],
    ("US", "France"): [1, 1, 1],
    "US": [3],
    ("US", "Cruise"): [20, 21, 22],
    ("Canada", "Cruise"): [2, 2, 5],
    "Korea, South": [50] * 8,
    "Newcomer": [7],
    "Gone": [*[5] * 15, GAP],
    "Gappy": [5, 5, GAP, 11],
    "Revised": [90, 110, 99],
    "Shrinking": [30, 26, 24],
    "TinyDip": [0, 1000, 999],
    "Half": [0, 40, 63],
    "Blank": [4, 4, None],
    None: [9],
}

EXPECTED_COUNTRY_ROWS = [
    (
        "World",
        1094,
        1,
        2139,
        2056,
        962,
        695,
        177,
        83,
        1094,
        1444,
        518,
        0.04,
        0.08,
        2.08,
        2.79,
    ),
    ("TinyDip", 1000, 1, 999, 1000, 0, 0, 0, -1, 1000, 999, 0, 0.0, 0.0, None, None),
    ("China", 250, 14, 540, 539, 531, 520, 150, 1, 8, 20, 370, 0.0, 0.12, 0.04, 0.05),
    ("US", 42, 0, 172, 130, 105, 30, 2, 42, 25, 142, 28, 0.32, 1.68, 4.73, 5.07),
    ("Linear", 10, 15, 160, 150, 140, 90, 20, 10, 10, 70, 70, 0.07, 1.0, 0.78, 1.0),
    ("Revised", 20, 1, 99, 110, 90, 0, 0, -11, 20, 99, 0, -0.1, None, None, None),
    ("Half", 40, 1, 63, 40, 0, 0, 0, 23, 40, 63, 0, 0.57, 0.57, None, None),
    ("Korea - South", 0, 7, 50, 50, 50, 50, 0, 0, 0, 0, 50, 0.0, None, 0.0, 0.0),
    ("Shrinking", -2, 0, 24, 26, 30, 0, 0, -2, -4, 24, 0, -0.08, 0.5, None, None),
    ("Gappy", 6, 0, 11, 0, 5, 0, 0, 11, -5, 11, 0, None, None, None, None),
    ("Newcomer", None, None, 7, 0, 0, 0, 0, 7, 0, 7, 0, None, None, None, None),
    ("Canada", 3, 0, 5, 2, 2, 0, 0, 3, 0, 5, 0, 1.5, None, None, None),
    ("Blank", 0, 1, 0, 4, 4, 0, 0, -4, 0, 0, 0, -1.0, None, None, None),
]

EXPECTED_LOCALE_ROWS = [
    ("Washington", 38, 0, 146, 108, 84, 30, 2, 38, 24, 116, 28, 0.35, 1.58, 3.87, 4.14),
    ("Cruise", 1, 1, 22, 21, 20, 0, 0, 1, 1, 22, 0, 0.05, 1.0, None, None),
]


@pytest.fixture(scope="module")
def panel(spark):
    padded = {
        place: [*GAP * (16 - len(counts)), *counts] for place, counts in COUNTS.items()
    }
    return clean_names(
        make_panel_df(
            spark, {place: [*row[:11], GAP, *row[11:]] for place, row in padded.items()}
        )
    )


def test_country_growth_matches_expected_rows(panel):
    assert_rows_equal(growth.country_growth(panel).drop("level"), EXPECTED_COUNTRY_ROWS)


def test_country_growth_is_independent_of_row_order_and_partitioning(panel):
    assert_rows_equal(
        growth.country_growth(panel.repartition(13)).drop("level"),
        EXPECTED_COUNTRY_ROWS,
    )


def test_locale_growth_filters_by_country_and_excludes_foreign_names(panel):
    assert_rows_equal(growth.locale_growth(panel), EXPECTED_LOCALE_ROWS)


def test_locale_growth_accepts_any_country_as_scope(panel):
    assert_rows_equal(
        growth.locale_growth(panel, Scope("Canada", ())).select(
            "locale", "current_day"
        ),
        [("Cruise", 5)],
    )
    assert growth.locale_growth(panel, Scope("Nowhere")).isEmpty()


def test_country_named_world_is_separate_from_world_total(spark):
    growth_df = growth.country_growth(
        make_panel_df(spark, {"World": [1] * 15, "Other": [2] * 15})
    )
    expected = [("World", True, 3), ("World", False, 1), ("Other", False, 2)]
    assert_rows_equal(
        growth.as_country_table(growth_df).select(
            "country_region", "is_world", "current_day"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "table, n_days",
    [
        (growth.country_growth, 15),
        (growth.locale_growth, 15),
        (growth.district_growth, 15),
        (acceleration.country_acceleration, 16),
        (acceleration.locale_acceleration, 16),
    ],
)
def test_short_history_raises_error(spark, table, n_days):
    with pytest.raises(
        ShortHistoryError, match=f"At least {n_days} days .* there are {n_days - 1}"
    ):
        table(make_panel_df(spark, {"A": range(n_days - 1)}))


def test_backfill_matches_published_growth_as_of_each_day(panel):
    history = collect_rows(growth.growth_history(panel, Calendar.of(panel)))
    assert {row[0] for row in history} == {day(16), day(17)}
    for as_of in (day(16), day(17)):
        snapshot_df = growth.published_growth(panel.filter(F.col("day") <= as_of))
        assert_rows_equal(snapshot_df, [row[1:] for row in history if row[0] == as_of])


def test_acceleration_keeps_infinities_and_inactive_countries(spark):
    last_four = {
        "Fast": [0, 10, 15, 58],
        "Resumed": [0, 39, 39, 79],
        "Woken": [0, 0, 1, 13],
        "First": [0, 0, 0, 9],
    }
    counts = {
        "Gone": [1, 4],
        "Steady": range(0, 64, 4),
        **{name: [*GAP * 12, *tail] for name, tail in last_four.items()},
    }
    df = acceleration.country_acceleration(make_panel_df(spark, counts)).filter(
        "level = 'country'"
    )
    expected = [
        ("Fast", 43, 7.6, -0.5, -15.2),
        ("Resumed", 40, math.inf, -1.0, -math.inf),
        ("Woken", 12, 11.0, math.inf, 0.0),
        ("First", 9, math.inf, None, None),
        ("Steady", 4, 0.0, 0.0, None),
        ("Gone", 3, None, None, None),
    ]
    assert_rows_equal(
        df.select(
            "entity", "peak_new", "growth_rate", "growth_rate_prev", "growth_factor"
        ),
        expected,
    )


def test_entity_series_sums_by_name_without_exclusions_or_gap_filling(panel):
    series_df = charts.entity_series(panel).filter(F.col("day") == day(17))
    selected_df = series_df.filter(
        F.col("entity").isin("Cruise", "France", "Gappy", "Gone", "Linear")
    )
    expected = [
        ("Cruise", 27, 4, None),
        ("France", 1, 0, None),
        ("Gappy", 11, 6, None),
        ("Linear", 160, 10, 70),
    ]
    assert_rows_equal(
        selected_df.select("entity", "confirmed", "new", "new_weekly"), expected
    )


def test_rates_are_computed_before_filtering_to_fourteen_calendar_days(panel):
    points_df = charts.chart_points(charts.entity_series(panel)).filter(
        "entity = 'Linear'"
    )
    expected = [
        ("confirmed", day(1), 16, 16),
        ("new", day(1), 16, 15),
        ("new_weekly", day(1), 16, 9),
        ("growth_rate", day(4), 13, 13),
        ("growth_rate_weekly", day(4), 13, 9),
    ]
    assert_rows_equal(
        points_df.groupBy("metric").agg(F.min("day"), F.count("*"), F.count("value")),
        expected,
    )


@pytest.mark.parametrize(
    "term, n_rows",
    [("hALF", 3), ("Hal", 0), ("Half ", 0), ("%", 0), ("", 0), (None, 105)],
)
def test_search_matches_full_names_case_insensitively(panel, term, n_rows):
    assert search_entity(panel, term, key="country").count() == n_rows
