"""Unit tests for the column expressions."""

import csv
import math
import re
from datetime import date, datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthframe.functions import dates, display, names, ratios, records
from growthframe.runtime import create_small_df
from tests.builders import generate_all_strings

INF = math.inf


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each key of ``cases`` (a scalar or tuple) to its value."""

    def assert_expression(expression, types: str, cases: dict) -> None:
        schema = ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(types.split())
        )
        input_df = create_small_df(
            spark,
            (case if isinstance(case, tuple) else [case] for case in cases),
            schema,
        )
        results = (
            input_df.select(expression(*map(F.col, input_df.columns)))
            .toArrow()[0]
            .to_pylist()
        )
        # Compare by repr to distinguish 0.0 from -0.0.
        assert dict(zip(cases, map(repr, results))) == {
            case: repr(value) for case, value in cases.items()
        }

    return assert_expression


def test_ratio_rounding_matches_numpy(check):
    cases = {
        (a, b): float(np.round(a / b, 2)) + 0.0
        for a in range(-60, 61)
        for b in (*range(1, 41), 200, 1000)
    }
    assert cases[23, 40] == 0.57
    check(
        lambda a, b: ratios.round_ratio(ratios.safe_divide(a, b)),
        "BIGINT BIGINT",
        cases,
    )


def test_growth_from_zero_is_null_unless_infinities_are_kept(check):
    common_cases = {(3, 2): 0.5, (0, 0): None, (-4, -4): 0.0, (1, None): None}
    check(ratios.growth_rate, "BIGINT BIGINT", {**common_cases, (5, 0): None})
    check(
        lambda a, b: ratios.growth_rate(a, b, True),
        "BIGINT BIGINT",
        {**common_cases, (5, 0): INF, (-5, 0): -INF},
    )


def test_ieee_division_keeps_signed_zeros_and_infinities(check):
    with np.errstate(all="ignore"):
        cases = {
            (a, b): float(np.divide(a, b))
            for a, b in product([-INF, -2.0, -0.0, 3.0, INF], repeat=2)
        }
    check(ratios.ieee_ratio, "DOUBLE DOUBLE", cases)
    check(ratios.ieee_ratio, "DOUBLE DOUBLE", {(40.0, 0.0): INF, (0.0, -5.0): -0.0})


def test_replaces_non_finite_and_negative_values_with_null(check):
    check(
        ratios.null_if_infinite,
        "DOUBLE",
        {INF: None, -INF: None, math.nan: None, -1.5: -1.5},
    )
    check(ratios.null_if_negative, "DOUBLE", {-0.01: None, 0.0: 0.0, None: None})


def test_sanitize_name_replaces_only_comma_followed_by_space(check):
    check(
        names.sanitize_name,
        "STRING",
        {"a, b, c": "a - b - c", "a,b": "a,b", " a ": " a ", None: None},
    )


def test_converts_between_snapshot_file_names_and_dates(check):
    check(dates.snapshot_name, "DATE", {date(2020, 3, 1): "03-01-2020.csv"})
    invalid_inputs = [
        "02-30-2020.csv",
        "3-01-2020.csv",
        "03-01-2020.CSV",
        "03-01-2020.csv\n",
        "x03-01-2020.csv",
    ]
    check(
        dates.snapshot_day,
        "STRING",
        {"02-29-2020.csv": date(2020, 2, 29), **dict.fromkeys(invalid_inputs)},
    )


def test_parse_update_time_accepts_only_three_formats(check):
    valid_cases = {
        "2020-03-01T14:05:09": datetime(2020, 3, 1, 14, 5, 9),
        "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
        "12/1/99 04:05": datetime(2099, 12, 1, 4, 5),
    }
    invalid_inputs = [
        "2020-03-01",
        "2020-03-01T24:00:00",
        "2020-03-01T14:05:09Z",
        "2/30/20 10:00",
        "3/1/2020 14:05",
        "",
    ]
    check(
        dates.parse_update_time,
        "STRING",
        {**valid_cases, **dict.fromkeys(invalid_inputs), "0000-01-01 00:00:00": None},
    )


def test_parse_count_accepts_only_integers_up_to_15_digits(check):
    invalid_inputs = ["1.5", "12.00", "+1", " 1", "1e3", "-", "9" * 16, "\uff11", "1\n"]
    check(
        records.parse_count,
        "STRING",
        {"12.0": 12, "-007": -7, "9" * 15: 10**15 - 1, **dict.fromkeys(invalid_inputs)},
    )


def test_all_short_lines_are_validated_and_split_per_csv_standard(check):
    lines = generate_all_strings('a",', 7)
    field_pattern = '("([^"]|"")*"|[^",]*)'
    expected_validity = {
        line: bool(re.fullmatch(f"{field_pattern}(,{field_pattern})*", line))
        for line in lines
    }
    check(records.is_record, "STRING", expected_validity)
    expected_fields = {
        line: next(csv.reader([line])) for line in lines if expected_validity[line]
    }
    check(
        lambda line: F.transform(records.split_raw_fields(line), records.unquote),
        "STRING",
        expected_fields,
    )


def test_long_line_does_not_cause_stack_overflow(check):
    check(
        records.is_record,
        "STRING",
        {'"' + 'a""' * 200_000 + '",' + '"b",' * 50_000: True},
    )


def test_formats_links_metrics_and_labels_for_display(check):
    links = {
        ("world", "World"): "./chart_pages/country_World.html",
        ("locale", "a/b"): "./chart_pages/locale_a/b.html",
    }
    check(display.entity_link, "STRING STRING", links)
    check(
        lambda value: display.format_metric(value, 0),
        "BIGINT",
        {-1204: "-1,204", 0: "0", None: None},
    )
    check(
        lambda value: display.format_metric(value, 2),
        "DOUBLE",
        {1250.5: "1,250.50", -0.1: "-0.10"},
    )
    check(
        display.as_of_label, "DATE", {date(2020, 3, 9): "Confirmed Cases To 2020-03-09"}
    )
