"""Display text for the published pages: links, titles, captions and formatted numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def table_kind(level: Column) -> Column:
    """Return the kind of table that lists an entity. The world total belongs to the country table."""
    return F.when(level == "locale", "locale").otherwise("country")


def page_key(level: Column, entity: Column) -> Column:
    """Build the key of an entity's chart page. The name is not escaped, so the key is not safe as a file path."""
    return F.concat(
        F.lit("chart_pages/"), table_kind(level), F.lit("_"), entity, F.lit(".html")
    )


def entity_link(level: Column, entity: Column) -> Column:
    """Build the relative link from the table page to an entity's chart page."""
    return F.concat(F.lit("./"), page_key(level, entity))


def page_title(entity: Column) -> Column:
    return F.concat(entity, F.lit(" Charts"))


def format_metric(value: Column | str, decimals: int) -> Column:
    """Format a number with thousands separators and a fixed number of decimal places."""
    return F.format_number(value, decimals)


def as_of_label(day: Column) -> Column:
    return F.concat(F.lit("Confirmed Cases To "), day.cast("string"))
