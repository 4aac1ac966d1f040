"""Apply the manually maintained alias table to a panel and resolve alias chains."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthframe.operators.joins import null_safe_join, with_join_hint
from growthframe.operators.rollup import drop_null_keys, total, sum_if
from growthframe.runtime import materialize_with_counts
from growthframe.schemas import LOCALE_KEYS

JUMPS_PER_PASS = 3


def get_active_aliases(aliases: DataFrame) -> DataFrame:
    """Return the latest alias for each ``name_kind`` and ``old_name``, ignoring entries with a null name."""
    valid_aliases = drop_null_keys(aliases, ["old_name", "new_name"])
    return valid_aliases.groupBy("name_kind", "old_name").agg(
        F.max_by("new_name", "alias_id").alias("new_name")
    )


def apply_aliases(panel: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return locale totals after applying one alias hop to each name. Rows are pre-aggregated before the join."""
    active_aliases = get_active_aliases(aliases)
    totals = panel.groupBy(*LOCALE_KEYS, "day").agg(
        total().alias("confirmed"), F.count("*").alias("n_rows")
    )
    for kind in LOCALE_KEYS:
        changes = active_aliases.filter(
            (F.col("name_kind") == kind) & (F.col("old_name") != F.col("new_name"))
        )
        renames = changes.select(
            F.col("old_name").alias(kind), F.col("new_name").alias(f"new_{kind}")
        )
        totals = null_safe_join(totals, renames, [kind])
    is_renamed = F.col("new_country").isNotNull() | F.col("new_locale").isNotNull()
    return totals.groupBy(
        *(F.coalesce(f"new_{kind}", kind).alias(kind) for kind in LOCALE_KEYS), "day"
    ).agg(
        total().alias("confirmed"),
        total("n_rows").alias("n_rows"),
        sum_if(is_renamed, "n_rows").alias("n_renamed"),
    )


def resolve_rename_chains(renames: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Resolve each ``old_name`` transitively through ``new_name`` to its ``final_name``; ``hops`` counts the renames.

    ``renames`` must be unique on ``group_keys`` and ``old_name``. Each pass applies three pointer jumps to every
    unresolved chain, so a chain of n hops takes about log4(n) passes. If a pass resolves nothing, the remaining chains
    never terminate; they are flagged ``in_cycle`` and have a null final name.
    """
    is_self_loop = F.col("old_name") == F.col("new_name")
    done = F.col("done")
    initial_cols = [
        F.col("new_name").alias("at"),
        (~is_self_loop).cast("bigint").alias("hops"),
        is_self_loop.alias("done"),
    ]
    lookup_cols = [
        F.col("old_name").alias("at"),
        F.struct("at", "hops", "done").alias("ahead"),
    ]
    jump_cols = [
        F.coalesce("ahead.at", "at").alias("at"),
        (F.col("hops") + F.zeroifnull("ahead.hops")).alias("hops"),
        F.coalesce("ahead.done", F.lit(True)).alias("done"),
    ]
    chains, n_names, n_resolved = materialize_with_counts(
        renames.select(*group_keys, "old_name", *initial_cols), done
    )
    resolved_dfs, n_chains = [], n_names
    while n_resolved < n_chains:
        lookup = with_join_hint(
            reduce(DataFrame.union, resolved_dfs, chains).select(
                *group_keys, *lookup_cols
            ),
            n_names,
        )
        resolved_dfs.append(chains.filter(done))
        chains = chains.filter(~done)
        for _ in range(JUMPS_PER_PASS):
            chains = null_safe_join(chains, lookup, [*group_keys, "at"]).select(
                *group_keys, "old_name", *jump_cols
            )
        chains, n_chains, n_resolved = materialize_with_counts(chains, done)
        if not n_resolved:
            break
    return reduce(DataFrame.union, resolved_dfs, chains).select(
        *group_keys,
        "old_name",
        F.when(done, F.col("at")).alias("final_name"),
        F.when(done, F.col("hops")).cast("int").alias("hops"),
        (~done).alias("in_cycle"),
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve every active alias to its final name."""
    return resolve_rename_chains(get_active_aliases(aliases), ["name_kind"])
