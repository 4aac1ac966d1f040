"""Apply full-day restatements, diff them against stored data, and build the version history of the totals.

``restatements`` holds each restatement's metadata (``restatement_id``, ``report_day``, ``issued_at``) and
``restated_rows`` holds its replacement rows. A restatement with no rows deletes its day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthframe.operators.calendar import Calendar
from growthframe.operators.cleaning import clean_names, project_base
from growthframe.operators.joins import null_safe_join
from growthframe.operators.rollup import drop_null_keys, build_history_arrays, total
from growthframe.operators.series import with_peak
from growthframe.schemas import ENTITY_KEYS, LOCALE_KEYS, METRICS, PLACE_KEYS


def get_latest_restatements(restatements: DataFrame) -> DataFrame:
    """Return the latest restatement for each ``day``. At one row per day, the result is always safe to broadcast."""
    latest = F.max(F.struct("issued_at", "restatement_id")).alias("last")
    return (
        restatements.groupBy(F.col("report_day").alias("day"))
        .agg(latest)
        .select("day", "last.*")
    )


def build_restated_panel(
    latest_restatements: DataFrame, restated_rows: DataFrame
) -> DataFrame:
    """Build a panel from the cleaned rows of the latest restatements."""
    return project_base(
        clean_names(
            restated_rows.join(F.broadcast(latest_restatements), "restatement_id")
        )
    )


def apply_restatements(
    stored: DataFrame, restatements: DataFrame, restated_rows: DataFrame
) -> DataFrame:
    """Overwrite each restated day with its latest restatement. Days are summed separately, so totals work too."""
    latest_restatements = get_latest_restatements(restatements)
    unaffected = stored.join(F.broadcast(latest_restatements), "day", "left_anti")
    return (
        build_restated_panel(latest_restatements, restated_rows)
        .select(*stored.columns)
        .unionByName(unaffected)
    )


def apply_restatements_to_calendar(
    calendar: Calendar, restatements: DataFrame, restated_rows: DataFrame
) -> Calendar:
    """Update a panel's calendar for the latest restatements. Reads only the restated rows' ids, not the panel."""
    latest_ids = dict(
        drop_null_keys(get_latest_restatements(restatements), ["day"])
        .select("day", "restatement_id")
        .collect()
    )
    latest_rows = restated_rows.filter(
        F.col("restatement_id").isin(*latest_ids.values())
    )
    row_counts = dict(latest_rows.groupBy("restatement_id").count().collect())
    return Calendar(
        calendar.n_rows
        | {
            day: row_counts.get(restatement_id, 0)
            for day, restatement_id in latest_ids.items()
        }
    ).without_empty_days()


def _change_type(
    old: Column, new: Column, added_label: str, removed_label: str, changed_label: str
) -> Column:
    return (
        F.when(old.isNull(), added_label)
        .when(new.isNull(), removed_label)
        .otherwise(changed_label)
        .alias("change")
    )


def restatement_diff(
    panel: DataFrame, restatements: DataFrame, restated_rows: DataFrame
) -> DataFrame:
    """Return the places added, removed or changed by the latest restatements. One aggregation sums both sides."""
    latest_restatements = get_latest_restatements(restatements)
    confirmed = F.zeroifnull("confirmed")
    old_total = F.col("old_total")
    new_total = F.col("new_total")
    before = (
        Calendar.of(latest_restatements)
        .restrict(panel)
        .select(*PLACE_KEYS, "day", confirmed.alias("old_total"))
    )
    after = build_restated_panel(latest_restatements, restated_rows).select(
        *PLACE_KEYS, "day", confirmed.alias("new_total")
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(*PLACE_KEYS, "day")
        .agg(F.sum(old_total).alias("old_total"), F.sum(new_total).alias("new_total"))
        .filter(~old_total.eqNullSafe(new_total))
        .select(
            *PLACE_KEYS,
            "day",
            _change_type(old_total, new_total, "added", "removed", "changed"),
            old_total,
            new_total,
        )
    )


def restatement_impact(
    panel: DataFrame, restatements: DataFrame, restated_rows: DataFrame
) -> DataFrame:
    """Return the locales whose peak increase or peak day changes when the restatements are applied.

    The panel is aggregated only once. Each locale's new history is its old one with the restated days replaced.
    """
    latest_restatements = get_latest_restatements(restatements)
    restated_days = Calendar.of(latest_restatements).days
    points = F.arrays_zip("day", "confirmed")

    def build_locale_histories(df: DataFrame) -> DataFrame:
        return build_history_arrays(drop_null_keys(df, LOCALE_KEYS), LOCALE_KEYS)

    def with_prefixed_peak(prefix: str, histories: DataFrame) -> DataFrame:
        return with_peak(histories).withColumnsRenamed(
            {"peak_new": f"{prefix}_peak", "peak_day": f"{prefix}_peak_day"}
        )

    unaffected_points = F.filter(
        points, lambda point: ~point["day"].isin(*restated_days)
    )
    updated_histories = (
        with_prefixed_peak("old", build_locale_histories(panel))
        .join(
            build_locale_histories(
                build_restated_panel(latest_restatements, restated_rows)
            ).select(*LOCALE_KEYS, points.alias("reissued")),
            [*LOCALE_KEYS],
            "full",
        )
        .withColumn(
            "points",
            F.sort_array(
                F.flatten(F.array_compact(F.array(unaffected_points, "reissued")))
            ),
        )
        .withColumns({name: F.col("points")[name] for name in ("day", "confirmed")})
    )
    is_unchanged = F.col("old_peak").eqNullSafe(F.col("new_peak")) & F.col(
        "old_peak_day"
    ).eqNullSafe(F.col("new_peak_day"))
    # Filter by exploding to prevent predicate pushdown, which would recompute the history for each reference.
    changed_peak = F.when(
        ~is_unchanged,
        F.array(F.struct("old_peak", "old_peak_day", "new_peak", "new_peak_day")),
    )
    return with_prefixed_peak("new", updated_histories).select(
        *LOCALE_KEYS, F.inline(changed_peak)
    )


def version_history(
    panel: DataFrame, restatements: DataFrame, restated_rows: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of country totals on restated days, merging consecutive editions with equal totals.

    A day's stored reports are edition 0, with a null ``valid_from``; its restatements follow in issue order.
    """
    issue_window = Window.partitionBy("day").orderBy("issued_at", "restatement_id")
    restatement_log = restatements.withColumnRenamed("report_day", "day")
    restated_editions = restatement_log.select(
        "restatement_id",
        "day",
        F.row_number().over(issue_window).alias("edition"),
        F.col("issued_at").alias("valid_from"),
        F.lead("issued_at").over(issue_window).alias("valid_to"),
    )
    original_editions = restatement_log.groupBy("day").agg(
        F.lit(0).alias("edition"), F.min("issued_at").alias("valid_to")
    )
    original_totals = (
        drop_null_keys(Calendar.of(restatement_log).restrict(panel), ["country"])
        .join(F.broadcast(original_editions), "day")
        .groupBy("country", "day", "edition", "valid_to")
        .agg(total().alias("confirmed"))
    )
    by_restatement = drop_null_keys(clean_names(restated_rows), ["country"]).groupBy(
        "country", "restatement_id"
    )
    restated_totals = null_safe_join(
        by_restatement.agg(total().alias("confirmed")),
        restated_editions,
        ["restatement_id"],
        "inner",
    )

    edition_window = Window.partitionBy("country", "day").orderBy("edition")
    is_unchanged = F.lag(F.struct(F.col("edition") + 1, "confirmed")).over(
        edition_window
    ) == F.struct("edition", "confirmed")
    return (
        original_totals.unionByName(restated_totals, allowMissingColumns=True)
        .withColumn("starts", F.when(is_unchanged, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(edition_window).cast("int"))
        .groupBy("country", "day", "version", "confirmed")
        .agg(
            F.min_by("valid_from", "edition").alias("valid_from"),
            F.max_by("valid_to", "edition").alias("valid_to"),
        )
    )


def series_changes(stored: DataFrame, target: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn the ``stored`` series into ``target``, with the new values."""
    join_keys = [*ENTITY_KEYS, "day"]
    before, after = F.col("before"), F.col("after")
    metrics = F.struct(*METRICS)
    return (
        stored.select(*join_keys, metrics.alias("before"))
        .join(target.select(*join_keys, metrics.alias("after")), join_keys, "full")
        .filter(~before.eqNullSafe(after))
        .select(
            *join_keys,
            _change_type(before, after, "insert", "delete", "update"),
            "after.*",
        )
    )
