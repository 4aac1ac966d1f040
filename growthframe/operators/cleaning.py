"""Clean stored reports into the panel used by all downstream jobs."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.defaults import COUNTRY_ALIASES
from growthframe.functions.names import sanitize_name
from growthframe.schemas import BASE_COLUMNS, LOCALE_KEYS


def replace_entity_names(
    df: DataFrame, key: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Replace exact name matches in column ``key`` using a small, static alias mapping."""
    return df.replace(dict(aliases), subset=[key]) if aliases else df


def clean_names(
    df: DataFrame, country_aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> DataFrame:
    """Normalize ``country`` and ``locale`` so that downstream code can compare names exactly."""
    sanitized = df.withColumns({key: sanitize_name(F.col(key)) for key in LOCALE_KEYS})
    return replace_entity_names(sanitized, "country", country_aliases)


def country_pushdown_filter(
    country: str, country_aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> Column:
    """Return a prefilter that keeps all raw rows of ``country``. Unlike one on cleaned names, it can be pushed down."""
    spellings = [
        country,
        *(old for old, new in country_aliases.items() if new == country),
    ]
    return reduce(
        or_,
        (F.col("country").startswith(name.partition(" - ")[0]) for name in spellings),
    )


def clean_reports(reports: DataFrame) -> DataFrame:
    """Convert stored reports (batch or streaming) to a cleaned panel, preserving all other columns."""
    return clean_names(reports.withColumnRenamed("report_day", "day"))


def project_base(panel: DataFrame) -> DataFrame:
    """Select the five columns of the base table."""
    return panel.select(*BASE_COLUMNS)
