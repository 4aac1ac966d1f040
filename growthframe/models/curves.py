"""Growth curves fitted to each entity's totals: exponential for the short term, logistic for the whole history."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthframe.models.per_series import apply_per_series
from growthframe.operators.calendar import latest_day
from growthframe.operators.rollup import (
    build_history_arrays,
    aggregate_non_null_key_totals,
)
from growthframe.operators.series import DAYS_PER_WEEK, is_in_trailing_window
from growthframe.operators.trends import snap_to_zero

# Initial parameter grid for the logistic fit. Its range also bounds the refinement steps.
RATES = np.array([0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0])
MIDPOINTS = np.arange(0.0, 366.0, 5.0)
REFINEMENT_STEPS = 16


def fit_exponential(
    panel: DataFrame, keys: Sequence[str], days: int = 14, min_days: int = 5
) -> DataFrame:
    """Fit a log-linear regression to each entity's positive totals over the panel's last ``days`` days."""
    latest = latest_day(panel)
    slope = F.col("slope")
    intercept = F.col("intercept")
    return (
        aggregate_non_null_key_totals(panel, keys)
        .filter(
            is_in_trailing_window(F.col("day"), latest, days) & (F.col("confirmed") > 0)
        )
        .select(
            *keys, F.log("confirmed").alias("y"), F.datediff("day", latest).alias("t")
        )
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("n_days"),
            snap_to_zero(F.regr_slope("y", "t")).alias("slope"),
            F.regr_intercept("y", "t").alias("intercept"),
        )
        .filter(F.col("n_days") >= min_days)
        .select(
            *keys,
            "n_days",
            F.expm1(slope).alias("daily_rate"),
            F.when(slope > 0, math.log(2) / slope).alias("doubling_days"),
            F.exp(intercept).alias("fitted_now"),
            F.exp(intercept + DAYS_PER_WEEK * slope).alias("projected_week"),
        )
    )


def _grid_search(
    t: np.ndarray, totals: np.ndarray, rates: np.ndarray, midpoints: np.ndarray
) -> tuple[float, ...]:
    """Return the capacity, rate, midpoint and RMSE of the best fit. Capacity is linear, so it is solved directly."""
    rate, midpoint = (axis.ravel() for axis in np.meshgrid(rates, midpoints))
    curves = 1 / (1 + np.exp(rate[:, None] * (midpoint[:, None] - t)))
    # Normalise each curve to end at 1, so squaring does not underflow when the midpoint is far in the future.
    end_values = curves[:, -1]
    curves = curves / end_values[:, None]
    scales = (curves * totals).sum(axis=1) / (curves**2).sum(axis=1)
    mse = ((scales[:, None] * curves - totals) ** 2).mean(axis=1)
    best_idx = mse.argmin()
    return (
        scales[best_idx] / end_values[best_idx],
        rate[best_idx],
        midpoint[best_idx],
        math.sqrt(mse[best_idx]),
    )


def best_logistic(t: np.ndarray, totals: np.ndarray) -> tuple[float, ...]:
    """Run a coarse-to-fine grid search. Each grid includes the previous best fit, so the error never increases."""
    fit = _grid_search(t, totals, RATES, MIDPOINTS)
    for step in range(REFINEMENT_STEPS):
        _, rate, midpoint, _ = fit
        offsets = np.arange(-2, 3) * 0.7**step
        rates = np.clip(rate * 1.4**offsets, RATES[0], RATES[-1])
        fit = _grid_search(
            t,
            totals,
            rates,
            np.clip(midpoint + 5 * offsets, MIDPOINTS[0], MIDPOINTS[-1]),
        )
    return fit


def fit_logistic(
    panel: DataFrame, keys: Sequence[str], min_days: int = 15
) -> DataFrame:
    """Fit ``capacity / (1 + exp(-rate * (t - midpoint)))`` to each entity's positive totals.

    ``t`` is the number of days since the entity's first positive total.
    """
    positive_totals = aggregate_non_null_key_totals(panel, keys).filter(
        F.col("confirmed") > 0
    )
    histories = build_history_arrays(positive_totals, keys).filter(
        F.size("day") >= min_days
    )
    first_day = F.col("day")[0]
    t = F.transform("day", lambda day: F.datediff(day, first_day))
    fit = apply_per_series(
        best_logistic,
        "capacity double, rate double, midpoint double, rmse double",
        t,
        "confirmed",
    )
    fitted = histories.select(
        *keys,
        first_day.alias("first_day"),
        F.size("day").alias("n_days"),
        fit.alias("fit"),
    )
    return fitted.select(*keys, "first_day", "n_days", "fit.*")
