"""Default values for job parameters, based on the feed's conventions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first day for which the feed published a file.
FIRST_DAY = date(2020, 1, 22)

# The entity name under which the grand total is published.
WORLD = "World"

# Maps the feed's legacy country names to their current names.
COUNTRY_ALIASES = {"Mainland China": "China"}

# Field values that represent null in the feed.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")


@dataclass(frozen=True)
class Scope:
    """The country whose locales are published, and the foreign locales reported under it to exclude from its table."""

    country: str = "US"
    excluded: tuple[str, ...] = ("France", "Netherlands", "United Kingdom", "Denmark")

    def contains(self) -> Column:
        """Return whether a panel row belongs to the country; never null."""
        return F.col("country").eqNullSafe(self.country)

    def lists(self) -> Column:
        """Return whether a panel row is aggregated into the locale table; never null."""
        return (
            self.contains()
            & F.col("locale").isNotNull()
            & ~F.col("locale").isin(*self.excluded)
        )

    def listed_locale(self) -> Column:
        """Return a panel row's grouping key for the locale table, or null if the row is excluded."""
        return F.when(self.lists(), F.col("locale"))


DEFAULT_SCOPE = Scope()
