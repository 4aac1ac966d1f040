"""Acceleration tables: one-day and five-day growth in *new* cases, for both active and inactive entities."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.functions.ratios import ieee_ratio, null_if_nan
from growthframe.operators.calendar import Calendar
from growthframe.operators.growth import summarize_entities
from growthframe.operators.rollup import explode_levels, drop_null_keys
from growthframe.schemas import ENTITY_KEYS

# Maps each period's column suffix to the four anchor days that bound its last three intervals.
PERIODS = {
    "": {"current_day": 0, "previous_day": 1, "two_days_ago": 2, "three_days_ago": 3},
    "_5": {
        "current_day": 0,
        "five_days_ago": 5,
        "ten_days_ago": 10,
        "fifteen_days_ago": 15,
    },
}


def _increases(suffix: str) -> dict[str, Column]:
    names = (f"new{suffix}", f"new{suffix}_prev", f"new{suffix}_prev_prev")
    return {
        name: F.col(later) - F.col(earlier)
        for name, (later, earlier) in zip(names, pairwise(PERIODS[suffix]))
    }


def _ratios(suffix: str) -> dict[str, Column]:
    """Build the growth ratios. Infinities are kept because a finite rate over an infinite one is a meaningful zero."""
    latest, previous, earliest = map(F.col, _increases(suffix))
    rate = ieee_ratio(latest - previous, previous)
    prior_rate = ieee_ratio(previous - earliest, earliest)
    return {
        f"growth_rate{suffix}": null_if_nan(rate),
        f"growth_rate{suffix}_prev": null_if_nan(prior_rate),
        f"growth_factor{suffix}": null_if_nan(ieee_ratio(rate, prior_rate)),
    }


def acceleration_table(
    panel: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return one row per entity with its peak, seven anchor totals, six increases and six unrounded ratios."""
    anchors = {
        name: offset for period in PERIODS.values() for name, offset in period.items()
    }
    table = summarize_entities(panel, keys, calendar, anchors).drop("active")
    for build_columns in (_increases, _ratios):
        table = table.withColumns(
            {
                name: expr
                for suffix in PERIODS
                for name, expr in build_columns(suffix).items()
            }
        )
    return table


def country_acceleration(panel: DataFrame) -> DataFrame:
    """Build the acceleration table for each country and the world, keyed by ``level`` and ``entity``."""
    return acceleration_table(explode_levels(panel), ENTITY_KEYS, Calendar.of(panel))


def locale_acceleration(panel: DataFrame) -> DataFrame:
    """Build the acceleration table by locale name, summing same-named locales across countries."""
    return acceleration_table(
        drop_null_keys(panel, ["locale"]), ["locale"], Calendar.of(panel)
    )
