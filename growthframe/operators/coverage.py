"""Reporting coverage. Places drop out of the daily files and return, which changes totals without any new cases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.operators.calendar import Calendar, latest_day
from growthframe.operators.joins import null_safe_join
from growthframe.operators.rollup import (
    drop_null_keys,
    build_histories,
    build_history_arrays,
    total,
    sum_if,
)
from growthframe.operators.series import (
    day_ordered_window,
    lagged_total,
    change_from_lag,
)
from growthframe.schemas import LOCALE_KEYS, PLACE_KEYS


def with_span(histories: DataFrame) -> DataFrame:
    """Add each entity's first and last day, its totals on those days and ``n_days`` to ``build_history_arrays`` output."""
    boundary_cols = {
        f"{prefix}_{suffix}": F.element_at(array_col, index)
        for suffix, array_col in (("day", "day"), ("total", "confirmed"))
        for prefix, index in (("first", 1), ("last", -1))
    }
    return histories.withColumns({**boundary_cols, "n_days": F.size("day")})


def entity_spans(panel: DataFrame) -> DataFrame:
    """Return the reporting span of each country and each of its locales, distinguished by ``level``."""
    level_cols = [F.lit(None).cast("string").alias("country"), F.col("locale")]
    unpivoted = drop_null_keys(panel, ["country"]).unpivot(
        ["country", "day", "confirmed"], level_cols, "level", "locale"
    )
    named_entities = unpivoted.filter(
        (F.col("level") == "country") | F.col("locale").isNotNull()
    )
    return with_span(
        build_history_arrays(named_entities, ["level", *LOCALE_KEYS])
    ).drop("day", "confirmed")


def inactive_entities(panel: DataFrame) -> DataFrame:
    """Return the countries and locales omitted from the growth tables because they have no row on the latest day."""
    return (
        entity_spans(panel)
        .withColumn("days_silent", F.datediff(latest_day(panel), "last_day"))
        .filter(F.col("days_silent") > 0)
        .select(
            "level",
            *LOCALE_KEYS,
            "first_day",
            "last_day",
            "n_days",
            "last_total",
            "days_silent",
        )
    )


def reporting_gaps(panel: DataFrame) -> DataFrame:
    """Return each gap in a place's reports relative to the calendar, with the change in total (``jump``) across it."""
    place_window = day_ordered_window(PLACE_KEYS)
    return (
        Calendar.of(panel)
        .with_position(build_histories(panel, PLACE_KEYS))
        .select(
            *PLACE_KEYS,
            F.lag("day").over(place_window).alias("last_seen"),
            F.col("day").alias("next_seen"),
            (F.col("position") - F.lag("position").over(place_window) - 1).alias(
                "n_missed"
            ),
            change_from_lag(PLACE_KEYS).alias("jump"),
        )
        .filter(F.col("n_missed") > 0)
    )


def stale_places(panel: DataFrame, min_flat_days: int = 14) -> DataFrame:
    """Return the places in the latest file whose total has not changed for at least ``min_flat_days`` elapsed days."""
    latest = latest_day(panel)
    has_changed = ~lagged_total(PLACE_KEYS).eqNullSafe(F.col("confirmed"))
    stale = (
        build_histories(panel, PLACE_KEYS, having=F.col("day") == latest)
        .withColumn("moved_on", F.when(has_changed, F.col("day")))
        .groupBy(*PLACE_KEYS)
        .agg(
            F.max_by("confirmed", "day").alias("confirmed"),
            F.max("moved_on").alias("flat_since"),
        )
        .withColumn("flat_days", F.datediff(latest, "flat_since"))
        .filter(F.col("flat_days") >= min_flat_days)
    )
    updated_day = F.max("last_update").cast("date").alias("updated_day")
    return null_safe_join(
        stale,
        panel.filter(F.col("day") == latest).groupBy(*PLACE_KEYS).agg(updated_day),
        PLACE_KEYS,
    )


def carry_forward_totals(panel: DataFrame) -> DataFrame:
    """Compute daily country totals, forward-filling each place's last total across gaps between its reports.

    Places with the same validity interval are pre-aggregated, so only those sums are exploded into daily rows.
    """
    valid_until = F.coalesce(
        F.date_sub(F.lead("day").over(day_ordered_window(PLACE_KEYS)), 1), "day"
    )
    intervals = (
        build_histories(drop_null_keys(panel, ["country"]), PLACE_KEYS)
        .withColumn("until", valid_until)
        .groupBy("country", F.col("day").alias("since"), "until")
        .agg(total().alias("confirmed"), F.count("*").alias("n_places"))
    )
    is_carried = F.col("day") > F.col("since")
    return (
        intervals.withColumn("day", F.explode(F.sequence("since", "until")))
        .groupBy("country", "day")
        .agg(
            sum_if(~is_carried).alias("reported"),
            total().alias("filled"),
            total("n_places").alias("n_places"),
            sum_if(is_carried, "n_places").alias("n_carried"),
        )
    )


def increment_breakdown(panel: DataFrame) -> DataFrame:
    """Split each country's daily change into contributions from continuing, entering and departing places."""
    calendar = Calendar.of(panel)
    place_window = day_ordered_window(PLACE_KEYS)
    position = F.col("position")
    enters, leaves = F.col("enters"), F.col("leaves")
    places = calendar.with_position(
        build_histories(drop_null_keys(panel, ["country"]), PLACE_KEYS)
    ).withColumns(
        {
            "new": change_from_lag(PLACE_KEYS),
            "enters": ~F.lag(position).over(place_window).eqNullSafe(position - 1),
            "leaves": ~F.lead(position).over(place_window).eqNullSafe(position + 1),
        }
    )
    same_day_aggs = {
        "continuing": sum_if(~enters, "new"),
        "entered": sum_if(enters),
        "n_entered": F.count_if(enters),
    }
    next_day_aggs = {"departed": sum_if(leaves), "n_departed": F.count_if(leaves)}
    aggs = same_day_aggs | next_day_aggs
    daily_sums = places.groupBy("country", "position").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )

    def sum_on_effective_day(name: str) -> Column:
        """Sum column ``name``, attributing departures to the next calendar position after the place's last row."""
        return sum_if(F.col("shift") == int(name in next_day_aggs), name).alias(name)

    breakdown = (
        daily_sums.withColumn("shift", F.explode(F.lit([0, 1])))
        .groupBy("country", (position + F.col("shift")).alias("position"))
        .agg(*map(sum_on_effective_day, aggs))
        .filter(position > 0)
    )
    new_cases = F.col("continuing") + F.col("entered") - F.col("departed")
    return calendar.with_day(breakdown).select(
        "country",
        "day",
        new_cases.alias("new_cases"),
        "continuing",
        "entered",
        "departed",
        "n_entered",
        "n_departed",
    )
