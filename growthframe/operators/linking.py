"""Entity resolution: assign each real place a stable ID across renames, typos and reporting gaps.

A *spelling* is a (country, locale, admin2) triple as it was reported. A spelling that has stopped reporting is linked
to at most one successor. The two never report on the same day, and ``linked_by`` records the rule that matched them:

* ``alias``: the alias table maps one spelling's names to the other's, or both to the same names;
* ``spelling``: they differ in one name, and only by case, surrounding spaces or one character;
* ``lower_names``: only a parent-level name differs, and the successor is the next to appear with a similar total;
* ``counts``: the changed name has no lower-level names, but the successor is next to appear with nearly the same total.

The successor search covers all later days. The longer the gap, the smaller the allowed decrease in the total. If two
spellings compete for one successor, the one that stopped reporting later wins.

Same-named places that report on the same day are therefore never linked, regardless of the alias table. Links always
point forward in time, so they form trees, and each tree is one place.
"""

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthframe.operators.aliases import (
    get_active_aliases,
    resolve_rename_chains,
    resolve_alias_chains,
)
from growthframe.operators.calendar import Calendar
from growthframe.operators.coverage import with_span
from growthframe.operators.joins import (
    semi_join,
    key_hash,
    null_safe_join,
    with_join_hint,
)
from growthframe.operators.matching import log_bucket, find_similar_spellings
from growthframe.operators.rollup import drop_null_keys, build_history_arrays
from growthframe.operators.series import with_peak
from growthframe.runtime import materialize, materialize_with_counts
from growthframe.schemas import LOCALE_KEYS, PLACE_KEYS

# A spelling used on at most this many days is treated as a typo, unless the alias table lists it as the new name.
TOLERANCE_DAYS = 2

# Smaller totals are too common to identify a place on their own.
MIN_MATCH_TOTAL = 10

# Totals are compared in log-scale buckets with a relative width of about 1 / _BUCKET_RESOLUTION.
_BUCKET_RESOLUTION = 8

# Spellings that differ only in the key named by ``part`` share a ``context``: the hash of the other two names.
_BLOCKING_KEYS = ("part", "context")


def _build_spelling_histories(
    panel: DataFrame, aliases: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return one row per spelling, with its history arrays, alias names and a ``stopped`` flag."""
    metadata_cols = {
        "id": F.monotonically_increasing_id(),
        "stopped": F.col("last_day") < calendar.latest,
    }
    return materialize(
        _with_alias_names(
            with_span(build_history_arrays(panel, PLACE_KEYS)), aliases
        ).withColumns(metadata_cols)
    )


def _get_candidate_names(spellings: DataFrame) -> DataFrame:
    """Explode spellings to one row per ``name``, keeping blocks with multiple spellings and at least one stopped."""

    def build_name_struct(index: int, part: str) -> Column:
        child_name = F.coalesce(*PLACE_KEYS[index + 1 :], F.lit(None))
        return F.struct(
            F.lit(part).alias("part"),
            key_hash([key for key in PLACE_KEYS if key != part]).alias("context"),
            F.col(part).alias("name"),
            child_name.isNotNull().alias("has_lower_names"),
        )

    names = spellings.select(
        "*",
        F.inline(
            F.array(*(build_name_struct(i, part) for i, part in enumerate(PLACE_KEYS)))
        ),
    ).drop(*PLACE_KEYS)
    blocks = names.groupBy(*_BLOCKING_KEYS).agg(
        ((F.count("*") > 1) & F.bool_or("stopped")).alias("contested")
    )
    return materialize(semi_join(names, blocks.filter("contested"), _BLOCKING_KEYS))


def _get_appearances(spellings: DataFrame, calendar: Calendar) -> DataFrame:
    """Return a row for each day (``on``) a spelling first appears or ``returns`` after a gap, with its ``total``."""
    days, start_index = F.col("day"), F.col("at")

    def is_run_start(index: Column) -> Column:
        return ~(
            calendar.position(days[index]) - calendar.position(F.get(days, index - 1))
        ).eqNullSafe(1)

    run_starts = spellings.withColumn(
        "at", F.explode(F.filter(F.sequence(F.lit(0), F.size(days) - 1), is_run_start))
    )
    return run_starts.withColumns(
        {
            "on": days[start_index],
            "total": F.col("confirmed")[start_index],
            "returns": start_index > 0,
        }
    )


def _join_next_appearance(
    stopped: DataFrame, appearances: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Join each stopped spelling to the ``next`` appearance in its ``cell`` that satisfies ``predicate``.

    The lookahead is unbounded, and unmatched rows are dropped. Appearances are aggregated to one per cell and day, so
    the cost stays linear however many spellings share a cell. A day with several is ambiguous and has a null
    ``successor``.
    """
    unique_successor = F.when(F.count("*") == 1, F.min("id")).alias("successor")
    daily = appearances.groupBy("cell", "on").agg(
        unique_successor, F.avg("total").alias("total")
    )
    by_cell = daily.groupBy("cell").agg(
        F.collect_list(F.struct("on", "total", "successor")).alias("appearances")
    )
    next_match = F.array_min(
        F.filter("appearances", lambda x: (x["on"] > F.col("last_day")) & predicate(x))
    )
    return null_safe_join(stopped, by_cell, ["cell"], "inner").withColumn(
        "next", F.explode(F.array_compact(F.array(next_match)))
    )


def _with_alias_names(spellings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the ``next_`` and ``final_`` country and locale from the alias table, and the ``hops`` to the final names."""
    chains = resolve_alias_chains(aliases).join(
        get_active_aliases(aliases), ["name_kind", "old_name"]
    )
    spellings = spellings.withColumn("hops", F.lit(0))
    for kind in LOCALE_KEYS:
        entry = F.struct("new_name", "final_name", "hops").alias("entry")
        alias_lookup = chains.filter(F.col("name_kind") == kind).select(
            F.col("old_name").alias(kind), entry
        )
        alias_cols = {
            f"next_{kind}": F.coalesce("entry.new_name", kind),
            f"final_{kind}": F.coalesce("entry.final_name", kind),
            "hops": F.col("hops") + F.zeroifnull("entry.hops"),
        }
        spellings = (
            null_safe_join(spellings, alias_lookup, [kind])
            .withColumns(alias_cols)
            .drop("entry")
        )
    return spellings


def _match_by_alias(spellings: DataFrame, calendar: Calendar) -> DataFrame:
    """Find candidate links to the next spelling with the same final names, and to those with one or both next names.

    Next names are needed when the aliases form a cycle and therefore have no final names.
    """

    def build_join_key(kind: str, country_col: str, locale_col: str) -> Column:
        return F.xxhash64(F.lit(kind), key_hash([country_col, locale_col, "admin2"]))

    resolved_key = build_join_key("resolved", "final_country", "final_locale")
    reported_key, *renamed_keys = (
        build_join_key("reported", *cols)
        for cols in product(*((kind, f"next_{kind}") for kind in LOCALE_KEYS))
    )
    lookup_keys = F.array_except(
        F.array(resolved_key, *renamed_keys), F.array(reported_key)
    )
    stopped = spellings.filter("stopped").select(
        "id", "last_day", F.explode(lookup_keys).alias("cell")
    )
    appearances = _get_appearances(spellings, calendar).withColumn(
        "cell", F.explode(F.array(resolved_key, reported_key))
    )
    matches = _join_next_appearance(stopped, appearances, lambda _: F.lit(True))
    return matches.select("id", "next.successor", F.lit("alias").alias("linked_by"))


def _match_by_edit_distance(names: DataFrame) -> DataFrame:
    """Find candidate links from each stopped spelling to those in its block whose name is within one edit."""
    pairs = find_similar_spellings(drop_null_keys(names, ["name"]), _BLOCKING_KEYS)
    symmetric_pairs = pairs.withColumn("name", F.explode(F.array("name_a", "name_b")))
    renames = symmetric_pairs.select(
        *_BLOCKING_KEYS,
        "name",
        F.coalesce(F.nullif("name_a", "name"), "name_b").alias("other_name"),
    )
    predecessors = null_safe_join(
        names.filter("stopped").select("id", *_BLOCKING_KEYS, "name"),
        renames,
        [*_BLOCKING_KEYS, "name"],
        "inner",
    )
    successors = names.select(
        *_BLOCKING_KEYS,
        F.col("name").alias("other_name"),
        F.col("id").alias("successor"),
    )
    matches = null_safe_join(
        predecessors, successors, [*_BLOCKING_KEYS, "other_name"], "inner"
    )
    return matches.select("id", "successor", F.lit("spelling").alias("linked_by"))


def _match_by_continuity(
    names: DataFrame, calendar: Calendar, tolerance_days: int
) -> DataFrame:
    """Find candidate links from each stopped spelling to the next one in its block to appear with a similar total."""
    last_total = F.col("last_total")
    has_lower_names = F.col("has_lower_names")
    # Matching lower-level names are strong evidence, so the total then only needs the same order of magnitude.
    max_drop = last_total * F.when(has_lower_names, 0.5).otherwise(0.05)
    max_total = F.when(has_lower_names, last_total * 2 + 20).otherwise(
        last_total * 1.25
    )

    def is_within_bounds(appearance: Column) -> Column:
        position_gap = calendar.position(appearance["on"]) - calendar.position(
            F.col("last_day")
        )
        return appearance["total"].between(
            last_total - F.try_divide(max_drop, position_gap), max_total
        )

    join_key = F.xxhash64(*_BLOCKING_KEYS, "returns", "band").alias("cell")
    appearances = _get_appearances(names, calendar).withColumn(
        "band", log_bucket(F.col("total"), _BUCKET_RESOLUTION)
    )
    # Only a short-lived spelling (a likely typo) can link to an older spelling that resumes reporting.
    allowed_returns = F.when(
        F.col("n_days") <= tolerance_days, F.lit([False, True])
    ).otherwise(F.lit([False]))
    stopped = (
        names.filter(
            F.col("stopped")
            & (last_total >= F.when(has_lower_names, 0).otherwise(MIN_MATCH_TOTAL))
        )
        .withColumn("returns", F.explode(allowed_returns))
        .withColumn(
            "band",
            F.explode(
                F.sequence(
                    log_bucket(last_total - max_drop, _BUCKET_RESOLUTION),
                    log_bucket(max_total, _BUCKET_RESOLUTION),
                )
            ),
        )
    )
    closest_match = F.min(
        F.struct("next.on", F.abs(F.col("next.total") - last_total), "next.successor")
    )
    return (
        _join_next_appearance(
            stopped.select("*", join_key),
            appearances.select("*", join_key),
            is_within_bounds,
        )
        .groupBy(
            "id",
            "part",
            F.when(has_lower_names, "lower_names")
            .otherwise("counts")
            .alias("linked_by"),
        )
        .agg(closest_match["successor"].alias("successor"))
        .select("id", "successor", "linked_by")
    )


def _select_best_links(candidates: DataFrame, spellings: DataFrame) -> DataFrame:
    """Select each spelling's best link, dropping it if a higher-ranked link has the same successor and resume day.

    ``is_listed`` marks links that follow the alias table and do not revert to a superseded name.
    """
    # IDs depend on the partitioning, so break ties deterministically with a hash of the names.
    tiebreaker = key_hash(PLACE_KEYS).alias("lot")
    histories = spellings.select(
        "id", "last_day", "last_total", "day", "confirmed", "hops", tiebreaker
    )
    predecessors = histories.drop("confirmed").withColumnsRenamed(
        {"day": "own_days", "hops": "own_hops", "lot": "own_lot"}
    )
    successors = histories.drop("last_day", "last_total").withColumnRenamed(
        "id", "successor"
    )
    resume_index = F.size(F.filter("day", lambda day: day <= F.col("last_day")))
    match_rule = F.col("linked_by")
    ranking_cols = [
        F.when(match_rule == "counts", 2)
        .when(match_rule == "lower_names", 1)
        .otherwise(0),
        F.datediff("resumes", "last_day"),
        F.abs(F.get("confirmed", resume_index) - F.col("last_total")),
    ]
    is_listed = ((match_rule == "alias") & (F.col("hops") <= F.col("own_hops"))).alias(
        "is_listed"
    )
    valid_links = (
        null_safe_join(
            candidates.dropna().join(predecessors, "id"),
            successors,
            ["successor"],
            "inner",
        )
        .withColumn("resumes", F.get("day", resume_index))
        .filter(F.col("resumes").isNotNull() & ~F.arrays_overlap("own_days", "day"))
        .select(
            F.struct(
                *ranking_cols,
                match_rule,
                "own_lot",
                "lot",
                "id",
                "successor",
                "resumes",
                is_listed,
            ).alias("link")
        )
    )
    best_link = F.min("link").alias("link")
    selected_links = (
        valid_links.groupBy("link.id")
        .agg(best_link)
        .groupBy("link.successor", "link.resumes")
        .agg(best_link)
    )
    return selected_links.select(
        "link.id", "link.successor", "link.linked_by", "link.is_listed"
    )


def _find_successors(
    spellings: DataFrame, calendar: Calendar, tolerance_days: int
) -> DataFrame:
    """Apply all matching rules and return the ``successor`` of each spelling that has one."""
    names = _get_candidate_names(spellings)
    candidates = (
        _match_by_alias(spellings, calendar)
        .union(_match_by_edit_distance(names))
        .union(_match_by_continuity(names, calendar, tolerance_days))
    )
    return _select_best_links(candidates, spellings)


def link_places(
    panel: DataFrame, aliases: DataFrame, tolerance_days: int = TOLERANCE_DAYS
) -> DataFrame:
    """Return each spelling's history arrays with the ``place_id`` and current names of the place it resolves to.

    The ID is derived from the place's first spelling, so later renames do not change it. The current names come from
    the latest spelling that is an alias target or was used on more than ``tolerance_days`` days, so that a recent
    typo is not published. ``linked_by`` is null for a spelling without a successor.
    """
    calendar = Calendar.of(panel)
    spellings = _build_spelling_histories(panel, aliases, calendar)
    links, n_links = materialize_with_counts(
        _find_successors(spellings, calendar, tolerance_days)
    )
    chains = resolve_rename_chains(
        links.select(
            F.col("id").alias("old_name"), F.col("successor").alias("new_name")
        ),
        [],
    )
    roots = chains.select(
        F.col("old_name").alias("id"), F.col("final_name").alias("root")
    )

    # A place's spellings report on different days, so window size is bounded by the calendar, not by data volume.
    place_window = Window.partitionBy(F.coalesce("root", "id"))
    first_spelling = F.min(
        F.struct("first_day", F.md5(F.to_json(F.array(*PLACE_KEYS))).alias("digest"))
    ).over(place_window)
    alias_successors = F.collect_list(
        F.when(F.col("is_listed"), F.col("successor"))
    ).over(place_window)
    current_spelling = F.max(F.struct("is_meant", "last_day", *PLACE_KEYS)).over(
        place_window
    )
    return (
        spellings.join(with_join_hint(links, n_links), "id", "left")
        .join(with_join_hint(roots, n_links), "id", "left")
        .withColumn(
            "is_meant",
            F.array_contains(alias_successors, F.col("id"))
            | (F.col("n_days") > tolerance_days),
        )
        .withColumns({"first": first_spelling, "current": current_spelling})
        .select(
            *PLACE_KEYS,
            "first_day",
            "last_day",
            "n_days",
            "linked_by",
            F.col("first.digest").alias("place_id"),
            *(F.col(f"current.{key}").alias(f"current_{key}") for key in PLACE_KEYS),
            "day",
            "confirmed",
        )
    )


def to_current_name_panel(linked: DataFrame) -> DataFrame:
    """Explode ``link_places`` output into a daily panel labeled with each place's ``place_id`` and current names."""
    current_names = (F.col(f"current_{key}").alias(key) for key in PLACE_KEYS)
    return linked.select(
        "place_id", *current_names, F.inline(F.arrays_zip("day", "confirmed"))
    )


def with_place_stats(linked: DataFrame) -> DataFrame:
    """Replace each spelling's history arrays with its place's day count (``place_days``) and peak."""
    place_histories = with_peak(
        build_history_arrays(to_current_name_panel(linked), ["place_id"])
    )
    summary = place_histories.select(
        "place_id", F.size("day").alias("place_days"), "peak_new", "peak_day"
    )
    return linked.drop("day", "confirmed").join(summary, "place_id")
