"""Growth trend metrics computed over each entity's full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthframe.functions.dates import week_start
from growthframe.functions.ratios import (
    growth_factor,
    growth_rate,
    null_if_negative,
    safe_divide,
)
from growthframe.operators.joins import null_safe_join
from growthframe.operators.rollup import build_non_null_key_histories
from growthframe.operators.series import (
    DAYS_PER_WEEK,
    day_ordered_window,
    lagged_total,
    change_from_lag,
)
from growthframe.schemas import LOCALE_KEYS

# Absolute values below this threshold are treated as floating-point noise.
ZERO_TOLERANCE = 1e-9


def snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def _value_at_day_offset(column: str, keys: Sequence[str], offset: int) -> Column:
    """Return the entity's ``column`` exactly ``offset`` calendar days from ``day_no``, or null if no row exists."""
    return F.max(column).over(
        Window.partitionBy(*keys).orderBy("day_no").rangeBetween(offset, offset)
    )


def calendar_week_growth(panel: DataFrame) -> DataFrame:
    """Compute each locale's closing total and week-over-week growth per calendar week (Monday to Sunday)."""
    weekly_totals = (
        build_non_null_key_histories(panel, LOCALE_KEYS)
        .groupBy(*LOCALE_KEYS, week_start("day").alias("week_start"))
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.max_by("confirmed", "day").alias("confirmed"),
        )
        .withColumn("day_no", F.unix_date("week_start"))
    )
    current_total = F.col("confirmed")
    prev_total = F.col("week_before")
    weekly_increase = F.col("new_week")
    prev_increase = _value_at_day_offset("new_week", LOCALE_KEYS, -DAYS_PER_WEEK)
    return (
        weekly_totals.withColumn(
            "week_before",
            _value_at_day_offset("confirmed", LOCALE_KEYS, -DAYS_PER_WEEK),
        )
        .withColumns(
            {
                "new_week": current_total - prev_total,
                "growth_rate_week": growth_rate(current_total, prev_total),
            }
        )
        .withColumn(
            "growth_factor_week",
            null_if_negative(growth_factor(weekly_increase, prev_increase)),
        )
        .drop("week_before", "day_no")
    )


def growth_phases(panel: DataFrame) -> DataFrame:
    """Group each locale's consecutive days into phases where the weekly increase rose, fell or held week over week."""
    window = day_ordered_window(LOCALE_KEYS)
    current = F.col("new_week")
    previous = F.col("new_week_prev")
    phase = (
        F.when(current > previous, "speeding")
        .when(current < previous, "slowing")
        .when(current == previous, "steady")
    )
    prev_increase = lagged_total(LOCALE_KEYS, DAYS_PER_WEEK) - lagged_total(
        LOCALE_KEYS, 2 * DAYS_PER_WEEK
    )
    is_phase_start = ~F.lag("phase").over(window).eqNullSafe(F.col("phase"))
    return (
        build_non_null_key_histories(panel, LOCALE_KEYS)
        .withColumns(
            {
                "new_week": change_from_lag(LOCALE_KEYS, DAYS_PER_WEEK),
                "new_week_prev": prev_increase,
            }
        )
        .withColumn("phase", phase)
        .filter(previous.isNotNull())
        .withColumn(
            "first_day", F.max(F.when(is_phase_start, F.col("day"))).over(window)
        )
        .groupBy(*LOCALE_KEYS, "first_day", "phase")
        .agg(
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.max("new_week").alias("max_new_week"),
        )
        .select(
            *LOCALE_KEYS, "first_day", "last_day", "phase", "n_days", "max_new_week"
        )
    )


def compute_weekday_seasonality(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each entity's increases by ``weekday`` (1 is Monday) relative to the centered 7-day moving average.

    Only days centered in a complete window of seven daily increases count, so trends and gaps do not bias the result.
    """
    window = day_ordered_window(keys)
    half_width = DAYS_PER_WEEK // 2

    def get_week_bounds(column: str) -> tuple[Column, Column]:
        return F.lead(column, half_width).over(window), F.lag(
            column, half_width + 1
        ).over(window)

    end_total, start_total = get_week_bounds("confirmed")
    return (
        totals.withColumns(
            {
                "new": change_from_lag(keys),
                "new_week": end_total - start_total,
                "span": F.datediff(*get_week_bounds("day")),
            }
        )
        .filter(F.col("span") == DAYS_PER_WEEK)
        .groupBy(*keys, (F.weekday("day") + 1).alias("weekday"))
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.sum("new").alias("new"),
            safe_divide(DAYS_PER_WEEK * F.sum("new"), F.sum("new_week")).alias(
                "weekday_factor"
            ),
        )
    )


def find_new_peak_days(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the days on which an entity's increase is positive and exceeds all of its previous increases."""
    preceding_window = day_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        totals.select(*keys, "day", change_from_lag(keys).alias("new"))
        .withColumn("previous_peak", F.max("new").over(preceding_window))
        .filter(F.col("new") > F.greatest("previous_peak", F.lit(0)))
    )


def _compute_weekly_increases(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = build_non_null_key_histories(panel, keys).withColumn(
        "day_no", F.unix_date("day")
    )
    return totals.select(
        *keys,
        "day_no",
        (
            F.col("confirmed") - _value_at_day_offset("confirmed", keys, -DAYS_PER_WEEK)
        ).alias("weekly"),
    )


def _correlation(left: Column, right: Column) -> Column:
    """Compute Pearson correlation where ``right`` is non-null; null for a constant input, on which ``corr`` fails."""
    left = F.when(right.isNotNull(), left)
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return F.when(
        both_vary,
        snap_to_zero(
            safe_divide(
                F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
            )
        ),
    )


def locale_lead_lag(
    panel: DataFrame, leads: Sequence[int] = (-14, -7, 0, 7, 14), min_days: int = 28
) -> DataFrame:
    """Correlate each locale's weekly increase with its country's weekly increase ``lead_days`` later.

    Each shifted country series gets its own column, so a single join and aggregation covers all leads.
    """
    lead_by_column = {f"shifted_{index}": lead for index, lead in enumerate(leads)}
    locales = _compute_weekly_increases(panel, LOCALE_KEYS).filter(
        F.col("weekly").isNotNull()
    )
    countries = _compute_weekly_increases(panel, ["country"]).select(
        "country",
        "day_no",
        *(
            _value_at_day_offset("weekly", ["country"], lead).alias(name)
            for name, lead in lead_by_column.items()
        ),
    )
    correlations = [
        F.struct(
            F.lit(lead).alias("lead_days"),
            F.count(name).cast("int").alias("n_days"),
            _correlation(F.col("weekly"), F.col(name)).alias("correlation"),
        )
        for name, lead in lead_by_column.items()
    ]
    return (
        null_safe_join(locales, countries, ["country", "day_no"])
        .groupBy(*LOCALE_KEYS)
        .agg(F.array(*correlations).alias("fits"))
        .select(*LOCALE_KEYS, F.inline("fits"))
        .filter(F.col("n_days") >= min_days)
    )
