"""Parse and format the feed's dates and timestamps. Invalid dates parse to null, and no time zone is applied."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FILE_NAME = r"([0-9]{2})-([0-9]{2})-(?!0000)([0-9]{4})\.csv"
_ISO_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_SLASH_TIME = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{2}:[0-9]{2})\z"


def parse_day(text: Column) -> Column:
    """Parse an ISO date."""
    return text.try_cast("date")


def snapshot_name(day: Column) -> Column:
    """Format a date as a snapshot file name, ``MM-DD-YYYY.csv``."""
    return F.format_string(
        "%02d-%02d-%04d.csv", F.month(day), F.dayofmonth(day), F.year(day)
    )


def snapshot_day(file_name: Column) -> Column:
    """Parse the date from a snapshot file name."""
    is_snapshot = file_name.rlike(rf"\A{_FILE_NAME}\z")
    return F.when(
        is_snapshot, parse_day(F.regexp_replace(file_name, _FILE_NAME, "$3-$1-$2"))
    )


def parse_update_time(text: Column) -> Column:
    """A time written as ``2020-03-01T14:05:09``, ``2020-03-01 14:05:09`` or ``3/1/20 14:05``."""
    normalized = F.regexp_replace(text, _SLASH_TIME, "20$3-$1-$2 $4:00")
    return (
        F.when(text.rlike(_ISO_TIME), text)
        .when(text.rlike(_SLASH_TIME), normalized)
        .try_cast("timestamp_ntz")
    )


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")
