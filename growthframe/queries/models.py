"""Curve fitting, segmentation, similarity and forecasting queries over the stored reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from growthframe.models import (
    curves,
    forecast,
    neighbours,
    regimes,
    repair,
    trajectories,
    transmission,
)
from growthframe.operators.rollup import hierarchy_rollup
from growthframe.runtime import resolve_output_folder, create_small_df
from growthframe.schemas import LOCALE_KEYS
from growthframe.sinks.csv_files import write_csv
from growthframe.sources.tables import read_panel


def monotone_series_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each locale's totals with the closest non-decreasing series (isotonic regression)."""
    return repair.monotone_repair(read_panel(spark, sf_dir), LOCALE_KEYS)


def growth_regime_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment each country's history into the four regimes that best fit its level of new cases."""
    return regimes.regime_segments(read_panel(spark, sf_dir), ["country"])


def logistic_curve_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic curve to each country's totals and return its final size, growth rate and inflection day."""
    return curves.fit_logistic(read_panel(spark, sf_dir), ["country"])


def exponential_growth_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an exponential trend to each locale's last two weeks; return its daily rate, doubling time and projection."""
    return curves.fit_exponential(read_panel(spark, sf_dir), LOCALE_KEYS)


def reproduction_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the daily reproduction number and its uncertainty for the world, each country and each locale."""
    return transmission.reproduction_numbers(
        hierarchy_rollup(read_panel(spark, sf_dir)), ["level", *LOCALE_KEYS]
    )


def similar_trajectories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each locale's five approximate nearest neighbours worldwide by the shape of its last twelve weeks."""
    return neighbours.find_nearest_shapes(
        trajectories.weekly_shapes(read_panel(spark, sf_dir), LOCALE_KEYS), LOCALE_KEYS
    )


def cluster_trajectories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group locales into six clusters by the shape of their last twelve weeks, such as rising or past the peak."""
    return trajectories.cluster_shapes(
        trajectories.weekly_shapes(read_panel(spark, sf_dir), LOCALE_KEYS)
    )


def _run_backtest(
    spark: SparkSession,
    sf_dir: str,
    target: str | None,
    model: Callable[..., forecast.Backtest],
) -> DataFrame:
    """Backtest a model on the locales, write its holdout scores to CSV and return its predictions."""
    result = model(read_panel(spark, sf_dir), LOCALE_KEYS)
    scores = create_small_df(spark, result.scores.items(), "score STRING, value DOUBLE")
    write_csv(scores, f"{resolve_output_folder(spark, target)}/{model.__name__}_scores")
    return result.predictions


def forecast_weekly_cases(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Return each locale's week-ahead forecast and actual new cases for the held-out last week."""
    return _run_backtest(spark, sf_dir, target, forecast.forecast_weekly_cases)


def predict_acceleration(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Return each locale's predicted probability that new cases rise in the held-out last week, and the outcome."""
    return _run_backtest(spark, sf_dir, target, forecast.predict_acceleration)
