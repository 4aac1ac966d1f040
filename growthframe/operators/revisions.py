"""Incrementally update stored series, recomputing only the rows affected by changed days.

A row's metrics look back at most seven rows of its entity, but with gaps those can span any number of days. Each stored
row therefore records its *dependency range*: ``since`` is the day of the seventh preceding row and ``until`` that of
the seventh following row, each null if there is no such row. The rows whose range contains a changed day are exactly
the rows to recompute plus their lookback rows, so a simple filter selects them.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.defaults import Scope
from growthframe.operators.charts import earns_page
from growthframe.operators.joins import broadcast_if_few, semi_join
from growthframe.operators.restatements import series_changes
from growthframe.operators.rollup import explode_levels, aggregate_daily_totals
from growthframe.operators.series import (
    DAYS_PER_WEEK,
    day_ordered_window,
    lagged_total_columns,
    compute_metrics_from_lags,
)
from growthframe.schemas import ENTITY_KEYS, METRICS

LINKED_TOTALS = (
    "level STRING, entity STRING, day DATE, confirmed BIGINT, earns_page BOOLEAN, "
    "day_before BIGINT, week_before BIGINT, since DATE, until DATE"
)


def entity_totals(panel: DataFrame, scope: Scope) -> DataFrame:
    """Aggregate daily totals for the world, every country and every locale name, including unpublished ones."""
    return aggregate_daily_totals(
        explode_levels(panel, F.col("locale")),
        ENTITY_KEYS,
        earns_page=F.bool_or(earns_page(scope)),
    )


def _lag_columns() -> dict[str, Column]:
    return {
        **lagged_total_columns(ENTITY_KEYS),
        "since": F.lag("day", DAYS_PER_WEEK).over(day_ordered_window(ENTITY_KEYS)),
    }


def _lead_columns() -> dict[str, Column]:
    return {"until": F.lead("day", DAYS_PER_WEEK).over(day_ordered_window(ENTITY_KEYS))}


def link(totals: DataFrame) -> DataFrame:
    """Add each row's lagged totals and dependency range. ``totals`` must contain complete histories."""
    return totals.withColumns(_lag_columns() | _lead_columns())


def _range_contains_any(days: Sequence[date], start_col: str, end_col: str) -> Column:
    def overlaps(earliest: Column | date, latest: Column | date) -> Column:
        return (F.isnull(start_col) | (F.col(start_col) <= latest)) & (
            F.isnull(end_col) | (F.col(end_col) >= earliest)
        )

    # The first predicate is implied by the second, but only the first can be pushed down to the file scan.
    return overlaps(min(days), max(days)) & F.exists(
        F.lit(list(days)), lambda day: overlaps(day, day)
    )


def overlaps_days(days: Sequence[date]) -> Column:
    """Return whether a row's dependency range contains any of ``days``."""
    return _range_contains_any(days, "since", "until")


def replace_daily_totals(
    affected: DataFrame, days: Sequence[date], totals: DataFrame
) -> DataFrame:
    """Replace ``days`` with ``totals`` in ``affected``, the rows whose dependency range contains any of those days.

    Adds a ``revised`` column that flags the replacement rows and any other rows whose lag or lead columns changed.
    """
    merged = affected.filter(~F.col("day").isin(*days)).unionByName(
        totals, allowMissingColumns=True
    )
    refresh_rules = [
        (_range_contains_any(days, "since", "day"), _lag_columns()),
        (_range_contains_any(days, "day", "until"), _lead_columns()),
    ]
    refreshed_cols = {
        name: F.when(is_stale, new).otherwise(F.col(name))
        for is_stale, columns in refresh_rules
        for name, new in columns.items()
    }
    has_changed = reduce(
        or_, (~new.eqNullSafe(F.col(name)) for name, new in refreshed_cols.items())
    )
    return merged.withColumns(
        {**refreshed_cols, "revised": F.col("day").isin(*days) | has_changed}
    )


def get_published_entities(totals: DataFrame, latest_day: Column) -> DataFrame:
    """Return the entities that qualify for a page as of ``latest_day``."""
    return totals.filter((F.col("day") == latest_day) & F.col("earns_page")).select(
        *ENTITY_KEYS
    )


def published_series(linked_totals: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute metrics for ``entities``, which are counted first and broadcast if few to avoid shuffling the totals."""
    return compute_metrics_from_lags(
        semi_join(linked_totals, broadcast_if_few(entities), ENTITY_KEYS), ENTITY_KEYS
    )


def published_changes(
    old_affected: DataFrame,
    new_affected: DataFrame,
    unaffected: DataFrame,
    old_published: DataFrame,
    new_published: DataFrame,
) -> DataFrame:
    """Return ``series_changes`` for the affected rows, plus the other rows of entities that gain or lose a page."""
    affected_changes = series_changes(
        published_series(old_affected, old_published),
        published_series(new_affected, new_published),
    )
    candidates = new_published.withColumn("change", F.lit("insert")).union(
        old_published.withColumn("change", F.lit("delete"))
    )
    page_changes = (
        candidates.groupBy(*ENTITY_KEYS)
        .agg(F.when(F.count("*") == 1, F.min("change")).alias("change"))
        .dropna()
    )
    metrics = (
        F.when(F.col("change") == "insert", F.col(name)).alias(name) for name in METRICS
    )
    remaining_changes = compute_metrics_from_lags(unaffected, ENTITY_KEYS).join(
        broadcast_if_few(page_changes), list(ENTITY_KEYS)
    )
    return affected_changes.unionByName(
        remaining_changes.select(*ENTITY_KEYS, "day", "change", *metrics)
    )
