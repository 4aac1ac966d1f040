"""Entity resolution queries for renames and misspellings that split an entity's history."""

from pyspark.sql import DataFrame, SparkSession

from growthframe.operators import aliases, linking, matching
from growthframe.operators.calendar import Calendar
from growthframe.operators.growth import growth_table
from growthframe.runtime import resolve_output_folder
from growthframe.schemas import PLACE_KEYS
from growthframe.sinks.parquet import write_table
from growthframe.sources.tables import read_panel, read_table


def _read_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "name_aliases")


def apply_alias_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily locale totals after renaming countries and locales with the manually maintained alias table."""
    return aliases.apply_aliases(
        read_panel(spark, sf_dir), _read_aliases(spark, sf_dir)
    )


def resolve_alias_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each old name in the alias table to its final name, or flag it as leading into a cycle."""
    return aliases.resolve_alias_chains(_read_aliases(spark, sf_dir))


def rename_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest aliases for names whose history ends just as a sibling's begins at a similar count."""
    return matching.rename_candidates(
        read_panel(spark, sf_dir), _read_aliases(spark, sf_dir)
    )


def similar_name_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sibling names within an edit distance of one, ignoring case and leading or trailing spaces."""
    return matching.similar_name_pairs(read_panel(spark, sf_dir))


def _write_linked_places(
    spark: SparkSession, sf_dir: str, target: str | None
) -> DataFrame:
    linked = linking.link_places(
        read_panel(spark, sf_dir), _read_aliases(spark, sf_dir)
    )
    return write_table(linked, f"{resolve_output_folder(spark, target)}/linked_places")


def link_place_histories(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Return every reported spelling of a place with the place's stable ID, current names and all-time peak."""
    return linking.with_place_stats(_write_linked_places(spark, sf_dir, target))


def linked_growth_table(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Build the growth table for active places from their full history, including former names."""
    panel = linking.to_current_name_panel(_write_linked_places(spark, sf_dir, target))
    return growth_table(panel, ["place_id", *PLACE_KEYS], Calendar.of(panel))
