"""A small, atomically updated manifest that switches readers from one set of fully written folders to the next."""

import json

from pyspark.sql import SparkSession

from growthframe.sources.filesystem import FileSystem, base_name


class Manifest:
    """A JSON object under ``root``. Each version is written atomically as a numbered file, and the highest is current.

    Older versions are never read again and can be expired at any time. Only one writer may run at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._folder = f"{root}/manifest"
        self._files = FileSystem(spark, root)

    def read(self) -> dict:
        """Return the current manifest, or an empty dict if none has been written."""
        latest_path = self._files.last_file(self._folder)
        return json.loads(self._files.first_line(latest_path)) if latest_path else {}

    def write(self, content: dict) -> None:
        latest_path = self._files.last_file(self._folder)
        version = (
            int(base_name(latest_path).removesuffix(".json")) + 1 if latest_path else 1
        )
        self._files.write_whole(
            f"{self._folder}/{version:010}.json", json.dumps(content, sort_keys=True)
        )

    def update(self, entries: dict) -> None:
        self.write(self.read() | entries)
