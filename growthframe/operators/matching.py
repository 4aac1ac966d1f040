"""Match names that refer to the same entity, by spelling similarity or by continuity of counts.

Neither search cross joins the names under a parent. Both rewrite their condition as an equi-join on derived blocking
keys, so the cost scales with the number of names and the number of matching pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.functions.names import normalize_spelling
from growthframe.operators.calendar import Calendar
from growthframe.operators.coverage import entity_spans
from growthframe.operators.joins import null_safe_join
from growthframe.operators.rollup import drop_null_keys
from growthframe.runtime import materialize
from growthframe.schemas import LOCALE_KEYS

SIBLING_KEYS = ("name_kind", "parent")


def _sibling_columns(level: Column) -> list[Column]:
    """Return the ``name_kind``, ``parent`` and ``name`` columns for a country or locale. A country's parent is ''."""
    is_locale = level == "locale"
    return [
        level.alias("name_kind"),
        F.when(is_locale, F.col("country")).otherwise("").alias("parent"),
        F.when(is_locale, F.col("locale")).otherwise(F.col("country")).alias("name"),
    ]


def _wildcard_hashes(text: Column, width: int) -> Column:
    """Hash each pattern formed by replacing ``width`` characters with a wildcard (1: substitution, 0: insertion)."""
    offsets = F.sequence(F.lit(0), F.greatest(F.length(text) - width, F.lit(0)))
    return F.transform(
        offsets, lambda i: F.xxhash64(F.left(text, i), i, F.substr(text, i + width + 1))
    )


def find_similar_spellings(names: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the pairs ``name_a`` < ``name_b`` in each group whose normalized names are within edit distance 1.

    Two names match if and only if substituting a wildcard into the first gives the same pattern as substituting or
    inserting one into the second. Names that share a pattern can differ only at the wildcard, so the join's only false
    positives are hash collisions, which the final Levenshtein check removes.
    """
    names = materialize(
        names.select(
            *group_keys, "name", F.xxhash64(*group_keys, "name").alias("name_id")
        )
    )
    normalized = names.select(
        *group_keys, "name_id", normalize_spelling("name").alias("folded")
    )
    text = F.col("folded")

    def explode_patterns(hashes: Column, id_col: str) -> DataFrame:
        exploded = normalized.select(
            *group_keys,
            F.col("name_id").alias(id_col),
            F.explode(hashes).alias("pattern"),
        )
        return exploded.select(
            id_col, F.xxhash64(*group_keys, "pattern").alias("pattern")
        )

    # Force a sort-merge join: Spark's size estimates ignore the explode, so it would otherwise broadcast the patterns.
    candidate_pairs = (
        explode_patterns(_wildcard_hashes(text, 1), "name_id")
        .hint("merge")
        .join(
            explode_patterns(
                F.concat(_wildcard_hashes(text, 1), _wildcard_hashes(text, 0)),
                "other_id",
            ),
            "pattern",
        )
        .filter(F.col("name_id") != F.col("other_id"))
        .select(
            F.least("name_id", "other_id").alias("name_id"),
            F.greatest("name_id", "other_id").alias("other_id"),
        )
        .distinct()
    )
    other_names = names.withColumnsRenamed({"name": "other", "name_id": "other_id"})
    return (
        null_safe_join(
            candidate_pairs.join(names, "name_id"),
            other_names,
            [*group_keys, "other_id"],
            "inner",
        )
        .select(
            *group_keys,
            F.least("name", "other").alias("name_a"),
            F.greatest("name", "other").alias("name_b"),
            F.levenshtein(
                normalize_spelling("name"), normalize_spelling("other"), 1
            ).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
    )


def similar_name_pairs(panel: DataFrame) -> DataFrame:
    """Find pairs of countries, or of one country's locales, that differ by case, surrounding spaces or one edit."""
    locales = drop_null_keys(panel, ["country"]).select(*LOCALE_KEYS).distinct()
    names = locales.withColumn("level", F.explode(F.lit(list(LOCALE_KEYS)))).select(
        *_sibling_columns(F.col("level"))
    )
    return find_similar_spellings(
        drop_null_keys(names, ["name"]).distinct(), SIBLING_KEYS
    )


def log_bucket(count: Column, resolution: int = 32) -> Column:
    """Assign counts to logarithmic buckets with a relative width of about ``1 / resolution``."""
    return F.floor(F.log1p(count) * resolution)


def find_successor_pairs(
    spans: DataFrame,
    group_keys: Sequence[str],
    calendar: Calendar,
    min_total: int,
    max_ratio: float,
) -> DataFrame:
    """Find pairs where ``new_name`` starts on the calendar's next day after ``old_name`` ends, with a similar total.

    ``spans`` holds the first and last day and total of each ``name``. The old total must be at least ``min_total``, and
    the new total between 1 and ``max_ratio`` times the old. Each span end is joined only to the few buckets in that range.
    """
    old_total = F.col("old_total")
    new_total = F.col("new_total")

    def select_endpoints(endpoint: str, side: str) -> DataFrame:
        renames = {
            "name": f"{side}_name",
            f"{endpoint}_day": "day",
            f"{endpoint}_total": f"{side}_total",
        }
        df = (
            spans.filter(F.col(f"{endpoint}_total") >= min_total)
            .select(*group_keys, *renames)
            .withColumnsRenamed(renames)
        )
        return calendar.with_position(df)

    span_ends = (
        select_endpoints("last", "old")
        .drop("day")
        .withColumn("position", F.col("position") + 1)
    )
    span_ends = span_ends.withColumn(
        "band",
        F.explode(F.sequence(log_bucket(old_total), log_bucket(old_total * max_ratio))),
    )
    span_starts = select_endpoints("first", "new").withColumn(
        "band", log_bucket(new_total)
    )
    return (
        null_safe_join(
            span_ends, span_starts, [*group_keys, "position", "band"], "inner"
        )
        .filter(new_total.between(old_total, old_total * max_ratio))
        .select(
            *group_keys,
            "old_name",
            "new_name",
            F.col("day").alias("switch_day"),
            old_total,
            new_total,
        )
    )


def rename_candidates(
    panel: DataFrame, aliases: DataFrame, min_total: int = 10, max_ratio: float = 1.25
) -> DataFrame:
    """Find likely country and locale renames, flagging those already in ``aliases`` as ``listed``."""
    spans = materialize(
        entity_spans(panel).select(*_sibling_columns(F.col("level")), "*")
    )
    join_keys = ["name_kind", "old_name", "new_name"]
    known_aliases = (
        aliases.select(*join_keys).distinct().withColumn("listed", F.lit(True))
    )
    candidates = find_successor_pairs(
        spans, SIBLING_KEYS, Calendar.of(panel), min_total, max_ratio
    )
    return null_safe_join(candidates, known_aliases, join_keys).fillna(
        {"listed": False}
    )
