"""Track which restatements have been applied to a stored table."""

from collections.abc import Iterable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from growthframe.sinks.manifest import Manifest


class DayVersion(NamedTuple):
    """A version of one day's data. The highest ``(issued_at, edition_id)`` takes precedence."""

    day: date
    issued_at: datetime
    edition_id: int


class VersionLedger:
    """Tracks the latest version of each day applied to the table under ``root``.

    The ledger is written last, so after an earlier failure the version still counts as new and is reapplied. Once a
    version is recorded, replaying it or an older version leaves that day unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._manifest = Manifest(spark, root)

    def in_force(self) -> dict[date, DayVersion]:
        entries = self._manifest.read().items()
        versions = (
            DayVersion(
                date.fromisoformat(day), datetime.fromisoformat(issued_at), version_id
            )
            for day, (issued_at, version_id) in entries
        )
        return {version.day: version for version in versions}

    def newer(self, versions: Iterable[DayVersion]) -> list[DayVersion]:
        """Return the latest of ``versions`` per day, skipping days already at that version or a later one."""
        applied_by_day = self.in_force()
        latest_by_day = {version.day: version for version in sorted(versions)}
        return [
            version
            for day, version in latest_by_day.items()
            if day not in applied_by_day or version > applied_by_day[day]
        ]

    def note(self, versions: Iterable[DayVersion]) -> None:
        self._manifest.update(
            {
                str(day): [issued_at.isoformat(), version_id]
                for day, issued_at, version_id in versions
            }
        )
