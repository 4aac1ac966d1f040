"""Handle duplicate and late-arriving reports. Polling resends rows, and published totals include every duplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthframe.functions.ratios import safe_divide
from growthframe.operators.calendar import Calendar
from growthframe.operators.cleaning import project_base
from growthframe.operators.joins import (
    clustering_hash,
    key_hash,
    null_safe_join,
    shortlist,
)
from growthframe.operators.rollup import drop_null_keys, total, sum_if
from growthframe.runtime import materialize
from growthframe.schemas import PLACE_KEYS

# A day's rows normally arrive the next morning.
LATE_AFTER_DAYS = 1

# Roughly how many full report rows one task can deduplicate in a few hundred megabytes of memory.
REPORTS_PER_TASK = 500_000

# Sort key for a place's rows: the greatest is the latest, and nulls sort lowest.
_RECENCY = ("day", "received_at", "confirmed", "deaths", "recovered")


def deduplicate_reports(
    reports: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Deduplicate reports on all columns except ``received_at``, excluding any already in ``known``.

    Duplicates are rare, so map-side aggregation would only waste memory. Rows are first repartitioned by day into
    partitions of bounded size, which also colocates similar rows for better compression.
    """
    dedup_keys = reports.drop("received_at").columns
    flagged = reports.select(*dedup_keys, F.lit(False).alias("_known"))
    if known is not None:
        flagged = flagged.union(known.select(*dedup_keys, F.lit(True)))
    partitioned = Calendar.of(flagged, "report_day").deal(
        flagged, key_hash(dedup_keys), REPORTS_PER_TASK, "report_day"
    )
    return (
        partitioned.groupBy("_task", *dedup_keys)
        .agg(F.max("_known").alias("_known"))
        .filter(~F.col("_known"))
        .select(*dedup_keys)
    )


def latest_per_place(panel: DataFrame) -> DataFrame:
    """Return each place's latest row with a non-null ``confirmed``, by day, then arrival time, then the counts.

    A max over structs sorts all of a task's rows, whereas a max over dates keeps just one value per place. Each
    place's latest day is therefore computed first, so that only that day's rows are sorted.
    """
    valid_rows = panel.filter(F.col("confirmed").isNotNull())
    candidates = shortlist(
        valid_rows,
        valid_rows.groupBy(*PLACE_KEYS).agg(F.max("day").alias("day")),
        [*PLACE_KEYS, "day"],
    )
    # A leading hash key lets the sort skip most string comparisons.
    latest = candidates.groupBy(key_hash(PLACE_KEYS), *PLACE_KEYS).agg(
        F.max(F.struct(*_RECENCY)).alias("newest")
    )
    value_cols = ("day", "confirmed", "deaths", "recovered", "received_at")
    return latest.select(*PLACE_KEYS, *(f"newest.{name}" for name in value_cols))


def get_rows_to_upsert(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows whose place is missing or older in ``existing``. Both have one row per place."""
    recency = F.struct(*_RECENCY)
    existing_recency = F.col("_former")
    joined = null_safe_join(
        incoming, existing.select(*PLACE_KEYS, recency.alias("_former")), PLACE_KEYS
    )
    return joined.filter(existing_recency.isNull() | (recency > existing_recency)).drop(
        "_former"
    )


def find_duplicate_reports(panel: DataFrame) -> DataFrame:
    """Find places with multiple rows on a day, with the ``excess`` of their sum over the last count received.

    This is a single aggregation with fixed-size state and map-side combining. Only the distinct count ``n_values``
    needs a second shuffle, and only if it is selected. Each task outputs rows sorted by the grouping keys. The leading
    hash lets that sort skip most string comparisons, and colocates similar rows for better compression.
    """
    confirmed = F.col("confirmed")
    daily_stats = panel.groupBy(
        clustering_hash([*PLACE_KEYS, "day"]), *PLACE_KEYS, "day"
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(confirmed).alias("n_values"),
        total().alias("summed"),
        F.max(F.when(confirmed.isNotNull(), F.struct("received_at", confirmed)))[
            "confirmed"
        ].alias("newest"),
    )
    duplicates = daily_stats.filter(F.col("n_rows") > 1).drop("clustering_hash")
    return duplicates.withColumn(
        "excess", F.zeroifnull(F.col("summed") - F.col("newest"))
    )


def offset_duplicate_reports(panel: DataFrame) -> DataFrame:
    """Append offsetting rows so totals count each place once a day. Duplicates are rare, so they are left in place."""
    offsets = find_duplicate_reports(panel).withColumn("confirmed", -F.col("excess"))
    return project_base(panel).union(materialize(project_base(offsets)))


def first_published_totals(
    panel: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Return each country's daily total with and without late-arriving rows, and the maximum arrival delay."""
    delay_days = F.datediff(F.col("received_at").cast("date"), "day")
    is_late = delay_days > late_after_days
    on_time_total = sum_if(~is_late)
    final_total = total()
    return (
        drop_null_keys(panel, ["country"])
        .groupBy("country", "day")
        .agg(
            on_time_total.alias("first_total"),
            final_total.alias("final_total"),
            F.count_if(is_late).alias("n_late"),
            safe_divide(on_time_total, final_total).alias("completeness"),
            F.max(delay_days).alias("settled_days"),
        )
    )
