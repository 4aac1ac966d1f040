"""Normalization rules for place names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_name(name: Column) -> Column:
    """Replace ", " with " - ", so "Korea, South" becomes "Korea - South". Whitespace is not trimmed."""
    # Few names contain a comma, and checking for one is much cheaper than replacing.
    return F.when(
        name.contains(","), F.replace(name, F.lit(", "), F.lit(" - "))
    ).otherwise(name)


def normalize_case(name: Column | str) -> Column:
    """Lowercase a name for case-insensitive search."""
    return F.lower(name)


def normalize_spelling(name: Column | str) -> Column:
    """Trim and lowercase a name for misspelling detection."""
    return normalize_case(F.trim(name))
