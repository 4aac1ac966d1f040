"""Detect reporting anomalies: downward revisions, backlog spikes and mismatches between chart and table totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthframe.defaults import DEFAULT_SCOPE, Scope
from growthframe.operators.calendar import latest_snapshot
from growthframe.operators.joins import semi_join, key_hash, prefilter
from growthframe.operators.rollup import (
    aggregate_daily_totals,
    drop_null_keys,
    build_history_arrays,
    build_non_null_key_histories,
    total,
    sum_if,
)
from growthframe.operators.series import (
    DAYS_PER_WEEK,
    day_ordered_window,
    change_from_lag,
)
from growthframe.schemas import LOCALE_KEYS, PLACE_KEYS


def downward_revisions(panel: DataFrame) -> DataFrame:
    """Find each drop in a place's total and the first day it regained its previous value. Null counts are ignored."""
    days, totals = F.col("day"), F.col("confirmed")

    def build_revision_struct(index: Column) -> Column:
        previous = F.get(totals, index - 1)
        recovery_days = F.filter(
            days, lambda _, i: (i > index) & (totals[i] >= previous)
        )
        return F.struct(
            days[index].alias("day"),
            totals[index].alias("confirmed"),
            previous.alias("previous"),
            (previous - totals[index]).alias("fall"),
            F.get(recovery_days, 0).alias("regained_day"),
        )

    # Drops are rare, so find them first and scan for a recovery day only at those indices.
    drop_indices = F.filter(
        F.sequence(F.lit(0), F.size(totals) - 1),
        lambda i: totals[i] < F.get(totals, i - 1),
    )
    histories = build_history_arrays(drop_null_keys(panel, ["confirmed"]), PLACE_KEYS)
    return histories.select(
        *PLACE_KEYS, F.inline(F.transform(drop_indices, build_revision_struct))
    )


def backlog_spikes(panel: DataFrame, min_new: int = 50, factor: float = 5) -> DataFrame:
    """Find days when a locale's new cases reach ``min_new`` and exceed ``factor`` times the prior week's median.

    ``flat_days`` counts the consecutive unchanged days before the spike, which indicate a reporting backlog.
    """
    window = day_ordered_window(LOCALE_KEYS)
    new_cases = F.col("new")
    prior_week = F.array(
        *(F.lag(new_cases, lag).over(window) for lag in range(1, DAYS_PER_WEEK + 1))
    )
    last_change_row = F.max(F.when(~new_cases.eqNullSafe(0), F.col("row"))).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        build_non_null_key_histories(panel, LOCALE_KEYS)
        .withColumns(
            {"new": change_from_lag(LOCALE_KEYS), "row": F.row_number().over(window)}
        )
        .withColumns(
            {
                "baseline": F.sort_array(prior_week)[DAYS_PER_WEEK // 2],
                "flat_days": F.col("row") - last_change_row - 1,
            }
        )
        .filter(
            (F.col("row") > DAYS_PER_WEEK + 1)
            & (new_cases >= min_new)
            & (new_cases > factor * F.col("baseline"))
        )
        .select(*LOCALE_KEYS, "day", "new", "baseline", "flat_days")
    )


def chart_table_mismatch(panel: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Find days when a published locale's chart includes same-named, out-of-scope locales that its table row omits."""
    in_scope = scope.contains()
    published_locales = (
        latest_snapshot(panel).filter(in_scope).select("locale").distinct()
    )
    candidates = prefilter(
        drop_null_keys(panel, ["locale"]),
        ["locale"],
        published_locales.select(key_hash(["locale"])),
    )
    return (
        semi_join(
            aggregate_daily_totals(candidates, LOCALE_KEYS),
            published_locales,
            ["locale"],
        )
        .groupBy("locale", "day")
        .agg(
            total().alias("chart_total"),
            sum_if(in_scope).alias("table_total"),
            sum_if(~in_scope).alias("difference"),
            F.sort_array(F.collect_list(F.when(~in_scope, F.col("country")))).alias(
                "other_countries"
            ),
            F.bool_or(~in_scope).alias("has_namesake"),
        )
        .filter("has_namesake")
        .drop("has_namesake")
    )
