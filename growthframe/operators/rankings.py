"""Cross-entity comparisons: growth rankings, rank changes, peak contributions and threshold-aligned series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthframe.functions.ratios import growth_rate, safe_divide
from growthframe.operators.calendar import Calendar
from growthframe.operators.joins import key_hash, null_safe_join, prefilter
from growthframe.operators.ordering import exact_median, with_rank
from growthframe.operators.rollup import (
    aggregate_daily_totals,
    drop_null_keys,
    build_history_arrays,
    aggregate_non_null_key_totals,
    sum_if,
)
from growthframe.operators.series import DAYS_PER_WEEK, day_ordered_window, with_peak
from growthframe.runtime import materialize
from growthframe.schemas import LOCALE_KEYS


def fastest_growing_locales(
    panel: DataFrame, top_n: int = 5, min_total: int = 100
) -> DataFrame:
    """Return each country's ``top_n`` active locales by weekly growth, requiring at least ``min_total`` a week ago.

    Only the two compared days are read, and Spark applies the rank limit within each task before shuffling by country.
    """
    calendar, day = Calendar.of(panel), F.col("day")
    latest_day = calendar.latest
    week_ago = calendar.back(DAYS_PER_WEEK)
    rank_window = Window.partitionBy("country").orderBy(
        F.desc("growth_rate_week"), F.desc("current_day"), "locale"
    )
    return (
        drop_null_keys(panel.filter(day.isin(latest_day, week_ago)), LOCALE_KEYS)
        .groupBy(*LOCALE_KEYS)
        .agg(
            F.bool_or(day == latest_day).alias("active"),
            sum_if(day == latest_day).alias("current_day"),
            sum_if(day == week_ago).alias("one_week_ago"),
        )
        .filter(F.col("active") & (F.col("one_week_ago") >= min_total))
        .withColumn(
            "growth_rate_week", growth_rate(F.col("current_day"), F.col("one_week_ago"))
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select(
            "country",
            "rank",
            "locale",
            "current_day",
            "one_week_ago",
            "growth_rate_week",
        )
    )


def leaderboard_movement(panel: DataFrame) -> DataFrame:
    """Rank countries for each day, with their weekly rank change (``climbed``) and share of the world total."""
    totals = materialize(aggregate_daily_totals(panel, ["country"]))
    world_totals = aggregate_daily_totals(totals, []).withColumnRenamed(
        "confirmed", "world"
    )
    ranked = with_rank(
        drop_null_keys(totals, ["country"]), ["day"], "confirmed", "rank"
    )
    week_ago_window = (
        Window.partitionBy("country")
        .orderBy("position")
        .rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    rank = F.col("rank").cast("int")
    return (
        Calendar.of(totals)
        .with_position(ranked.join(F.broadcast(world_totals), "day"))
        .withColumn("rank_week_ago", F.max(rank).over(week_ago_window))
        .select(
            "country",
            "day",
            "confirmed",
            rank,
            "rank_week_ago",
            (F.col("rank_week_ago") - rank).alias("climbed"),
            safe_divide(F.col("confirmed"), F.col("world")).alias("world_share"),
        )
    )


def peak_day_contributors(panel: DataFrame) -> DataFrame:
    """Return each locale's increase on its country's peak day. The contributions sum to the country's peak increase."""
    country_peaks = with_peak(
        build_history_arrays(drop_null_keys(panel, ["country"]), ["country"])
    )
    exploded_day = F.explode(
        F.array_compact(F.array("day_before_peak", "peak_day"))
    ).alias("day")
    target_days = materialize(
        country_peaks.select("country", "peak_day", "peak_new", exploded_day)
    )
    join_keys = ["country", "day"]
    locale_totals = aggregate_daily_totals(
        prefilter(panel, join_keys, target_days.select(key_hash(join_keys))),
        LOCALE_KEYS,
    )
    is_peak_day = F.col("day") == F.col("peak_day")
    return (
        null_safe_join(locale_totals, target_days, join_keys, "inner")
        .groupBy(*LOCALE_KEYS, "peak_day", "peak_new")
        .agg((sum_if(is_peak_day) - sum_if(~is_peak_day)).alias("contribution"))
        .withColumn("share", safe_divide(F.col("contribution"), F.col("peak_new")))
    )


def threshold_aligned_series(panel: DataFrame, threshold: int = 100) -> DataFrame:
    """Align each country's series by days since reaching ``threshold``, adding the cross-country median per offset."""
    qualifying_point = F.when(
        F.col("confirmed") >= threshold, F.struct("day", "confirmed")
    )
    aligned = materialize(
        aggregate_non_null_key_totals(panel, ["country"])
        .withColumn(
            "start", F.min(qualifying_point).over(day_ordered_window(["country"]))
        )
        .filter(F.col("start").isNotNull())
        .select(
            "country",
            F.datediff("day", "start.day").alias("age_days"),
            "day",
            "confirmed",
            safe_divide(F.col("confirmed"), F.col("start.confirmed")).alias("multiple"),
        )
    )
    # Safe to broadcast: the number of distinct age_days values is bounded by the number of days.
    medians = F.broadcast(
        exact_median(aligned, ["age_days"], "confirmed", "peer_median")
    )
    return aligned.join(medians, "age_days").select(*aligned.columns, "peer_median")
