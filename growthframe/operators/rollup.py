"""Aggregate a panel into daily totals.

This is the first step of every job. Map-side aggregation absorbs skew: even a place with a third of all rows produces
at most one row per day from each task, and all downstream windows see one row per entity and day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthframe.defaults import DEFAULT_SCOPE, WORLD, Scope
from growthframe.operators.calendar import Calendar
from growthframe.schemas import ENTITY_KEYS, LOCALE_KEYS

# Number of consecutive days per entity packed into one row for the shuffle.
BLOCK_DAYS = 16


def total(measure: Column | str = "confirmed") -> Column:
    """Sum ``measure``, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(measure), F.lit(0))


def sum_if(condition: Column, measure: str = "confirmed") -> Column:
    return total(F.when(condition, F.col(measure)))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``. Unlike ``dropna``, this allows predicate pushdown."""
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return df


def aggregate_daily_totals(
    panel: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Aggregate totals and any ``extra_aggs`` by ``keys`` and day, for a batch or streaming DataFrame.

    Null keys form their own group. With no keys, the result is the world total.
    """
    aggregates = {"confirmed": total(), **extra_aggs}
    return panel.groupBy(*keys, "day").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def aggregate_non_null_key_totals(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``aggregate_daily_totals`` to the rows with no null keys."""
    return aggregate_daily_totals(drop_null_keys(panel, keys), keys)


def _aggregate_daily_arrays(
    panel: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate each entity's daily totals into ``_sums`` arrays starting on day ``_start``, partitioned by ``keys``.

    Days with no rows are null. Packing days into blocks means keys are shuffled and sorted once per block instead of
    once per day, while the aggregation state stays fixed in size.
    """
    day_offset = F.pmod(F.unix_date("day"), F.lit(BLOCK_DAYS))
    sums_sql = ", ".join(
        f"sum(coalesce(confirmed, 0)) FILTER (WHERE _slot = {i})"
        for i in range(BLOCK_DAYS)
    )
    return (
        panel.withColumns(
            {"_slot": day_offset, "_start": F.date_sub("day", day_offset)}
        )
        .groupBy(*keys, "_start")
        .agg(F.expr(f"array({sums_sql})").alias("_sums"), *extra_aggs)
        .repartition(*keys)
    )


def build_histories(
    panel: DataFrame, keys: Sequence[str], having: Column | None = None
) -> DataFrame:
    """Compute daily totals, partitioned so that windows and aggregations by ``keys`` need no further shuffle.

    If ``having`` is given, keep only the entities with at least one panel row that satisfies it.
    """
    if having is None:
        blocks = _aggregate_daily_arrays(panel, keys)
    else:
        flagged = _aggregate_daily_arrays(panel, keys, F.max(having).alias("_kept"))
        blocks = flagged.withColumn(
            "_kept", F.max("_kept").over(Window.partitionBy(*keys))
        ).filter("_kept")
    exploded = blocks.sortWithinPartitions(*keys, "_start").select(
        "*", F.posexplode("_sums").alias("_slot", "confirmed")
    )
    return drop_null_keys(exploded, ["confirmed"]).select(
        *keys, F.date_add("_start", "_slot").alias("day"), "confirmed"
    )


def build_non_null_key_histories(
    panel: DataFrame, keys: Sequence[str], having: Column | None = None
) -> DataFrame:
    """Apply ``build_histories`` to the rows with no null keys."""
    return build_histories(drop_null_keys(panel, keys), keys, having)


def build_history_arrays(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per entity with parallel ``day`` and ``confirmed`` arrays, in day order with no repeated days."""
    days = F.transform(
        "_sums",
        lambda value, offset: F.when(value.isNotNull(), F.date_add("_start", offset)),
    )
    block = F.struct(
        "_start",
        F.array_compact(days).alias("day"),
        F.array_compact("_sums").alias("confirmed"),
    )
    entity_blocks = (
        _aggregate_daily_arrays(panel, keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(block)).alias("blocks"))
    )
    return entity_blocks.select(
        *keys,
        *(F.flatten(f"blocks.{name}").alias(name) for name in ("day", "confirmed")),
    )


def explode_levels(panel: DataFrame, locale: Column | None = None) -> DataFrame:
    """Emit each row once per ``level`` and ``entity`` it rolls up to: the world, its country and ``locale`` if given.

    Null entity names are dropped. ``level`` distinguishes the world total from a country named World.
    """
    entity_by_level = {
        "world": F.lit(WORLD),
        "country": F.col("country"),
        **({} if locale is None else {"locale": locale}),
    }
    unpivoted = panel.unpivot(
        panel.columns,
        [entity.alias(level) for level, entity in entity_by_level.items()],
        *ENTITY_KEYS,
    )
    return drop_null_keys(unpivoted, ["entity"])


def aggregate_growth_table_totals(
    panel: DataFrame, scope: Scope = DEFAULT_SCOPE, **extra_aggs: Column
) -> DataFrame:
    """Aggregate daily totals for the entities in the two growth tables: the world, countries and in-scope locales."""
    return aggregate_daily_totals(
        explode_levels(panel, scope.listed_locale()), ENTITY_KEYS, **extra_aggs
    )


def pad_empty_days(panel: DataFrame, calendar: Calendar) -> DataFrame:
    """Add a placeholder row per calendar day, so that a day with an empty file gets a world total of 0."""
    return panel.unionByName(
        calendar.frame(panel.sparkSession).select("day"), allowMissingColumns=True
    )


def hierarchy_rollup(panel: DataFrame) -> DataFrame:
    """Roll up daily totals by world, country and locale. ``unattributed`` is the part with a null child-level key."""

    def select_by_level(
        world: Column | str, country: Column | str, locale: Column | str
    ) -> Column:
        return (
            F.when(F.grouping("country") == 1, world)
            .when(F.grouping("locale") == 1, country)
            .otherwise(locale)
        )

    unattributed_cols = {
        f"no_{key}": F.when(F.col(key).isNull(), F.col("confirmed"))
        for key in (*LOCALE_KEYS, "admin2")
    }
    rolled_up = (
        panel.withColumns(unattributed_cols)
        .groupingSets(
            [["day"], ["country", "day"], [*LOCALE_KEYS, "day"]], *LOCALE_KEYS, "day"
        )
        .agg(
            select_by_level("world", "country", "locale").alias("level"),
            total().alias("confirmed"),
            F.count("*").alias("n_rows"),
            select_by_level(*map(total, unattributed_cols)).alias("unattributed"),
        )
    )
    level = F.col("level")
    has_required_keys = (level == "world") | (
        F.col("country").isNotNull()
        & ((level == "country") | F.col("locale").isNotNull())
    )
    return rolled_up.filter(has_required_keys).select(
        "level", *LOCALE_KEYS, "day", "confirmed", "n_rows", "unattributed"
    )
