"""Effective reproduction number estimates based on the renewal equation (Cori et al., 2013).

Each day's cases are attributed to those of the previous two weeks, weighted by the serial interval distribution. With a
gamma prior and Poisson counts, a week's incidence and infection pressure give a closed-form gamma posterior.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.operators.series import DAYS_PER_WEEK

# Relative infectiousness 1 to 14 days after a case is reported: an unnormalised gamma density with a five-day mean.
SERIAL_INTERVAL = tuple(lag**2 * math.exp(-0.6 * lag) for lag in range(1, 15))
PRIOR_SHAPE, PRIOR_RATE = 1.0, 0.2


def _incidence(points: Column) -> Column:
    """Compute new cases for each calendar day after the first of ``points``.

    Decreases are clipped to 0, and an increase across a reporting gap is spread evenly over its days.
    """

    def spread_increase(current: Column, prev_idx: Column) -> Column:
        n_days = F.datediff(current["day"], points[prev_idx]["day"])
        return F.array_repeat(
            F.greatest(current["confirmed"] - points[prev_idx]["confirmed"], F.lit(0))
            / n_days,
            n_days,
        )

    return F.flatten(F.transform(F.slice(points, 2, F.size(points)), spread_increase))


def _weighted_past_incidence(weights: Sequence[float]) -> Column:
    """Compute the weighted sum of ``incidence`` at and before index ``at``.

    Each sum is computed independently, so an all-zero window gives exactly 0.
    """
    return F.expr(
        " + ".join(
            f"incidence[at - {lag}] * {float(weight)!r}D"
            for lag, weight in enumerate(weights)
        )
    )


def reproduction_numbers(
    totals: DataFrame,
    keys: Sequence[str],
    serial_interval: Sequence[float] = SERIAL_INTERVAL,
    window: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Estimate each entity's reproduction number (``r_mean``, ``r_sd``) over the ``window`` days ending on ``day``.

    Returns a row for every calendar day, reported or not, whose window and serial interval lie within the entity's
    history. ``cases`` is the incidence in the window and ``pressure`` is the weighted past incidence that could have
    caused it. The estimate is null when ``pressure`` is zero.
    """
    serial_weights = np.array([0, *serial_interval]) / sum(serial_interval)
    pressure_weights = np.convolve(serial_weights, np.ones(window))
    points = F.col("points")
    first_idx = F.lit(len(pressure_weights) - 1)
    last_idx = F.size("incidence") - 1
    shape = PRIOR_SHAPE + F.col("cases")
    rate = PRIOR_RATE + F.nullifzero("pressure")
    return (
        totals.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("day", "confirmed"))).alias("points"))
        .select(
            *keys,
            points[0]["day"].alias("first_day"),
            _incidence(points).alias("incidence"),
        )
        .withColumn(
            "at",
            F.explode(F.when(first_idx <= last_idx, F.sequence(first_idx, last_idx))),
        )
        .select(
            *keys,
            F.date_add("first_day", F.col("at") + 1).alias("day"),
            _weighted_past_incidence([1] * window).alias("cases"),
            _weighted_past_incidence(pressure_weights).alias("pressure"),
        )
        .withColumns({"r_mean": shape / rate, "r_sd": F.sqrt(shape) / rate})
    )
