"""Tests for model fits, searches and estimates: brute-force checks on small inputs, accuracy checks on large tables."""

import math
from collections import defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from growthframe.models import (
    doubling,
    forecast,
    neighbours,
    repair,
    trajectories,
    transmission,
)
from growthframe.operators.calendar import Calendar
from growthframe.queries import models, shared_sql, trends
from growthframe.runtime import create_small_df
from growthframe.schemas import LOCALE_KEYS
from growthframe.sources.tables import read_panel
from tests.builders import GAP, day, make_panel_df
from tests.compare import assert_rows_equal, query_duckdb, collect_rows

SERIES_STRATEGY = st.lists(st.integers(-5, 40), min_size=1, max_size=12).map(np.array)
PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "folder", ["messy_tables", "large_tables"]
)


def compute_country_totals(tables_dir: str) -> dict[str, dict]:
    totals = defaultdict(dict)
    for country, report_day, count in query_duckdb(
        f"FROM {shared_sql.COUNTRY_TOTALS} ORDER BY day", tables_dir
    ):
        totals[country][report_day] = count
    return totals


def make_shapes_df(spark, shapes):
    return create_small_df(
        spark,
        enumerate(np.array(shapes, float).tolist()),
        "name INT, shape ARRAY<DOUBLE>",
    )


@settings(database=None)
@given(SERIES_STRATEGY)
def test_isotonic_regression_matches_max_min_formula(values):
    size = len(values)
    expected = [
        max(
            min(values[start : end + 1].mean() for end in range(i, size))
            for start in range(i + 1)
        )
        for i in range(size)
    ]
    assert repair.closest_non_decreasing(values) == pytest.approx(expected)


def test_doubling_times_match_brute_force(spark):
    rng, expected = np.random.default_rng(0), []
    counts = {
        f"jumps {size}": rng.integers(-5, 40, size).tolist() for size in range(1, 70)
    }
    counts |= {
        f"grows {size}": rng.integers(-2, 9, size).cumsum().tolist()
        for size in range(1, 70)
    }
    for name, values in counts.items():
        for day_number, value in enumerate(values, 1):
            half_day = max(
                (
                    i
                    for i, prior in enumerate(values[: day_number - 1], 1)
                    if 2 * prior <= value
                ),
                default=None,
            )
            expected += [
                (
                    name,
                    day(day_number),
                    value,
                    half_day and day(half_day),
                    half_day and day_number - half_day,
                )
            ] * (value > 0)
    assert_rows_equal(
        doubling.doubling_times(make_panel_df(spark, counts), ["country"]), expected
    )


def test_reproduction_numbers_interpolate_gaps_ignore_decreases_and_require_infection_pressure(
    spark,
):
    counts = {
        "Steady": [0, *GAP * 9, *range(100, 220, 10)],
        "Wakes": [50, *[40] * 20, 43, GAP],
        "Short": range(21),
    }
    estimates_df = transmission.reproduction_numbers(
        make_panel_df(spark, counts), ["country"]
    )
    steady_row = ("Steady", day(22), 70.0, 70.0, 71 / 70.2, math.sqrt(71) / 70.2)
    assert_rows_equal(
        estimates_df, [steady_row, ("Wakes", day(22), 3.0, 0.0, None, None)]
    )


def test_regime_segmentation_minimises_sse(spark, messy_tables):
    segments = defaultdict(list)
    for row in (
        models.growth_regime_segments(spark, messy_tables).orderBy("segment").collect()
    ):
        segments[row.country].append(row)
    eligible_totals = {
        name: totals
        for name, totals in compute_country_totals(messy_tables).items()
        if len(totals) > 28
    }
    assert segments and segments.keys() == eligible_totals.keys()
    for country, totals in eligible_totals.items():
        days, y = list(totals)[1:], np.log1p(
            np.maximum(0, np.diff(list(totals.values())))
        )
        sse = {
            (start, end): y[start:end].var() * (end - start)
            for start, end in combinations(range(len(y) + 1), 2)
        }
        splits = (
            list(pairwise([0, *breakpoints, len(y)]))
            for breakpoints in combinations(range(7, len(y) - 6), 3)
        )
        min_sse = min(
            sum(map(sse.get, split))
            for split in splits
            if all(end - start >= 7 for start, end in split)
        )
        assert sum(row.sse for row in segments[country]) == pytest.approx(
            min_sse, abs=1e-6
        )
        boundaries = np.cumsum([0, *(row.n_days for row in segments[country])])
        assert boundaries[-1] == len(y) and min(np.diff(boundaries)) >= 7
        for row, (start, end) in zip(
            segments[country], pairwise(boundaries), strict=True
        ):
            assert (row.first_day, row.last_day) == (days[start], days[end - 1])
            assert (row.mean_y, row.sse) == pytest.approx(
                (y[start:end].mean(), sse[start, end])
            )


@PARAMETRIZE_DATASETS
def test_logistic_fit_is_no_worse_than_grid_search(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    fits = {
        row.country: row
        for row in models.logistic_curve_fit(spark, tables_dir).collect()
    }
    rates, midpoints = np.array(
        list(product([0.01, 0.02, 0.05, 0.1, 0.2, 0.5], range(0, 366, 5)))
    ).T[:, :, None]
    for country, totals in compute_country_totals(tables_dir).items():
        days = [report_day for report_day, count in totals.items() if count > 0]
        assert (country in fits) == (len(days) >= 15)
        if fit := fits.get(country):
            t, y = np.array(
                [
                    ((report_day - days[0]).days, totals[report_day])
                    for report_day in days
                ]
            ).T
            curve = fit.capacity / (1 + np.exp(-fit.rate * (t - fit.midpoint)))
            assert (fit.first_day, fit.n_days) == (days[0], len(days))
            assert fit.rmse == pytest.approx(math.sqrt(np.mean((curve - y) ** 2)))
            assert (
                fit.capacity > 0 and 0.01 <= fit.rate <= 1 and 0 <= fit.midpoint <= 365
            )
            sigmoids = 1 / (1 + np.exp(-rates * (t - midpoints)))
            grid_curves = sigmoids * (sigmoids @ y / (sigmoids**2).sum(axis=1))[:, None]
            assert fit.rmse <= np.sqrt(((grid_curves - y) ** 2).mean(axis=1)).min() * (
                1 + 1e-9
            )


def test_weekly_shapes_require_all_week_boundaries_and_an_increase(spark):
    weeks = {
        "Up": [None, 10, 40],
        "Dips": [5, 3, 4],
        "Flat": [5, 5, 2],
        "Gappy": [1, GAP, 9],
    }
    counts = {
        name: [first, *[1] * 6, second, *[1] * 6, third]
        for name, (first, second, third) in weeks.items()
    }
    shapes_df = trajectories.weekly_shapes(
        make_panel_df(spark, counts), ["country"], n_weeks=2
    )
    assert_rows_equal(shapes_df, [("Up", [0.25, 0.75]), ("Dips", [0.0, 1.0])])


@pytest.mark.parametrize(
    "size, block_size, min_recall",
    [(0, 64, 1), (1, 64, 1), (4, 64, 1), (1500, 128, 0.9)],
)
def test_nearest_neighbours_meet_min_recall_against_brute_force(
    spark, size, block_size, min_recall
):
    shapes = np.random.default_rng(0).dirichlet(np.full(12, 0.3), size)
    shapes[: size // 3] = shapes[:1]
    unit_vectors = shapes / np.linalg.norm(shapes, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(size)
    k = min(5, size - 1)

    actual = sorted(
        collect_rows(
            neighbours.find_nearest_shapes(
                make_shapes_df(spark, shapes), ["name"], block_size=block_size
            )
        )
    )

    assert [row[:2] for row in actual] == list(product(range(size), range(1, k + 1)))
    assert len({(name, neighbour) for name, _, neighbour, _ in actual}) == len(actual)
    assert all(
        similarity == pytest.approx(cosines[name, neighbour])
        for name, _, neighbour, similarity in actual
    )
    assert all(
        row[3] >= next_row[3]
        for row, next_row in pairwise(actual)
        if row[0] == next_row[0]
    )
    ranked = np.sort(cosines, axis=1)
    assert sum(
        similarity >= ranked[name, -k] - 1e-9 for name, *_, similarity in actual
    ) >= min_recall * len(actual)


def test_similar_trajectories_have_high_recall(spark, large_tables):
    shapes = collect_rows(
        trajectories.weekly_shapes(read_panel(spark, large_tables), LOCALE_KEYS)
    )
    unit_vectors = np.array(
        [np.divide(shape, np.linalg.norm(shape)) for *_, shape in shapes]
    )
    top5_thresholds = dict(
        zip((row[:2] for row in shapes), np.sort(unit_vectors @ unit_vectors.T)[:, -6])
    )

    actual = collect_rows(models.similar_trajectories(spark, large_tables))

    assert len(actual) == 5 * len(shapes) > 5 * 1024, "there must be several blocks"
    assert (
        np.mean([row[-1] >= top5_thresholds[row[:2]] - 1e-9 for row in actual]) >= 0.9
    )


def test_neighbour_search_raises_when_min_recall_is_unreachable(spark):
    shapes_df = make_shapes_df(spark, np.eye(12) + 1)
    with pytest.raises(RuntimeError, match="stalled"):
        neighbours.find_nearest_shapes(
            shapes_df, ["name"], block_size=neighbours.MAX_BLOCK_SIZE, min_recall=1.1
        )


def test_clusters_meet_explained_variance_threshold(spark, large_tables):
    rows = (
        models.cluster_trajectories(spark, large_tables)
        .select("shape", "cluster", "distance")
        .collect()
    )
    shapes, clusters, distances = map(np.array, zip(*rows))
    assert set(clusters) == set(range(6))
    centroids = np.array(
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(shapes - centroids[clusters], axis=1)
    )
    assert (distances**2).sum() <= 0.6 * ((shapes - shapes.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("n_distinct", [0, 1, 3, 6])
def test_rare_shapes_get_separate_clusters_despite_many_duplicates(spark, n_distinct):
    distinct = [[1 - share, share] for share in np.arange(n_distinct) * 1e-4]
    clustered = trajectories.cluster_shapes(
        make_shapes_df(spark, distinct + distinct[:1] * 300)
    ).collect()
    assert len({row.cluster for row in clustered}) == n_distinct
    assert len({(row.cluster, *row.shape) for row in clustered}) == n_distinct
    assert all(row.distance < 1e-12 for row in clustered)


def test_forecast_outperforms_naive_baseline(spark, large_tables):
    result = forecast.forecast_weekly_cases(
        read_panel(spark, large_tables), LOCALE_KEYS
    )
    last_week, actual, predicted = np.log1p(
        collect_rows(result.predictions.drop(*LOCALE_KEYS))
    ).T
    model_rmsle, baseline_rmsle = (
        math.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, last_week)
    )
    assert predicted.min() >= 0 and model_rmsle <= 0.95 * baseline_rmsle
    assert result.scores == pytest.approx(
        {"model_error": model_rmsle, "baseline_error": baseline_rmsle}
    )


def test_acceleration_classifier_meets_auc_threshold(spark, large_tables):
    result = forecast.predict_acceleration(read_panel(spark, large_tables), LOCALE_KEYS)
    label, probability = np.array(
        collect_rows(result.predictions.select("accelerated", "probability"))
    ).T
    auc = np.mean(
        (
            1
            + np.sign(
                np.subtract.outer(probability[label == 1], probability[label == 0])
            )
        )
        / 2
    )
    assert 0 <= probability.min() and probability.max() <= 1 and auc >= 0.68
    assert result.scores == pytest.approx({"area_under_roc": auc})


@pytest.mark.parametrize(
    "model, prediction",
    [
        (forecast.forecast_weekly_cases, "forecast"),
        (forecast.predict_acceleration, "probability"),
    ],
)
def test_predictions_do_not_depend_on_held_out_week(
    spark, messy_tables, model, prediction
):
    panel = read_panel(spark, messy_tables)
    is_held_out = F.col("day") > Calendar.of(panel).back(7)
    altered_df = panel.withColumn(
        "confirmed",
        F.when(is_held_out, F.hash("day", "locale")).otherwise(F.col("confirmed")),
    )
    before, after = (
        collect_rows(
            model(df, LOCALE_KEYS).predictions.select(*LOCALE_KEYS, prediction)
        )
        for df in (panel, altered_df)
    )
    assert before and sorted(before) == sorted(after)
    assert all(math.isfinite(value) for *_, value in before)


@pytest.mark.parametrize(
    "model", [forecast.forecast_weekly_cases, forecast.predict_acceleration]
)
def test_training_includes_earliest_weeks_of_long_history(spark, model):
    totals = np.random.default_rng(0).integers(0, 50, (8, 169)).cumsum(axis=1)
    altered = totals.copy()
    altered[:, :10] = 0
    panels = (
        make_panel_df(spark, dict(zip("ABCDEFGH", counts.tolist())))
        for counts in (totals, altered)
    )
    before, after = (
        sorted(collect_rows(model(panel, ["country"]).predictions)) for panel in panels
    )
    assert [row[:-1] for row in before] == [
        row[:-1] for row in after
    ] and before != after


def test_models_fall_back_to_baseline_without_training_data(spark):
    panel = make_panel_df(
        spark, {("A", "a"): range(0, 30, 2), ("A", "late"): [GAP, *range(14)]}
    )
    assert_rows_equal(
        forecast.forecast_weekly_cases(panel, LOCALE_KEYS).predictions,
        [("A", "a", 14, 14, 14.0)],
    )
    assert_rows_equal(
        forecast.predict_acceleration(panel, LOCALE_KEYS).predictions,
        [("A", "a", 14, False, 0.5)],
    )


@PARAMETRIZE_DATASETS
def test_approx_place_counts_are_close_to_exact_counts(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT if(grouping(country), 'world', 'country'), if(grouping(country), 'World', country) AS entity, week,
            count(*), count(DISTINCT [country, locale, admin2])
        FROM (SELECT *, date_trunc('week', day)::DATE AS week FROM {shared_sql.PANEL})
        GROUP BY week, ROLLUP (country) HAVING entity IS NOT NULL
    """
    pairs = zip(
        sorted(collect_rows(trends.approx_reporting_places(spark, tables_dir))),
        sorted(query_duckdb(sql, tables_dir)),
        strict=True,
    )
    for (*actual, estimate), (*expected, exact) in pairs:
        assert actual == expected and estimate == pytest.approx(exact, rel=0.05)


@PARAMETRIZE_DATASETS
def test_approx_quantiles_are_within_rank_error_tolerance(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT day, list_sort(list((confirmed - earlier) / earlier)) FROM (
            SELECT *, lag(confirmed, 7) OVER (PARTITION BY country, locale, admin2 ORDER BY day) AS earlier
            FROM {shared_sql.PLACE_TOTALS}
        ) WHERE earlier > 0 GROUP BY day ORDER BY day
    """
    actual = sorted(collect_rows(trends.approx_growth_quantiles(spark, tables_dir)))
    for (actual_day, size, *quantiles), (expected_day, rates) in zip(
        actual, query_duckdb(sql, tables_dir), strict=True
    ):
        assert (actual_day, size) == (expected_day, len(rates)) and quantiles == sorted(
            quantiles
        )
        for q, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert (
                value
                in rates[
                    max(0, math.floor((q - 0.005) * size) - 1) : math.ceil(
                        (q + 0.005) * size
                    )
                ]
            )
