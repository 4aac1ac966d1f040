"""Driver-side listing and small-file I/O on any file system the Spark session can access. Not used for bulk data."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def base_name(path: str) -> str:
    return path.rpartition("/")[2]


class FileEntry(NamedTuple):
    """A file or folder, with its modification time in UTC."""

    path: str
    is_folder: bool
    modified: datetime


def _status_to_entry(status) -> FileEntry:
    modified = datetime(1970, 1, 1) + timedelta(
        milliseconds=status.getModificationTime()
    )
    return FileEntry(status.getPath().toString(), status.isDirectory(), modified)


class FileSystem:
    """Wraps the Hadoop file system for ``root``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._buffered = jvm.java.io.BufferedReader
        self._decoded = jvm.java.io.InputStreamReader
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def children(self, folder: str) -> list[FileEntry]:
        """List a folder's entries, excluding those that Spark treats as hidden."""
        statuses = self._system.listStatus(self._path(folder))
        entries = (_status_to_entry(statuses[index]) for index in range(len(statuses)))
        return sorted(
            entry
            for entry in entries
            if not base_name(entry.path).startswith(("_", "."))
        )

    def _visible(self, folder: str):
        """List non-hidden entries sorted by name. The array stays in the JVM to avoid per-entry Py4J calls."""
        return self._system.globStatus(self._path(f"{escape_glob(folder)}/[^_.]*"))

    def parts(self, folder: str) -> tuple[int, str | None]:
        """Return the number of data files in a folder and the path of the first one."""
        statuses = self._visible(folder)
        n_parts = len(statuses)
        return n_parts, statuses[0].getPath().toString() if n_parts else None

    def last_file(self, folder: str) -> str | None:
        """Return the path of the file whose name sorts last, or ``None`` if the folder is empty or missing."""
        statuses = self._visible(folder)
        n_files = len(statuses)
        return statuses[n_files - 1].getPath().toString() if n_files else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the total size of a folder's contents."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def first_line(self, path: str) -> str | None:
        """Return the first line of a UTF-8 file, or ``None`` if the file is empty."""
        with closing(
            self._buffered(self._decoded(self._system.open(self._path(path)), "UTF-8"))
        ) as reader:
            return reader.readLine()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        with closing(self._system.create(self._path(path), True)) as stream:
            stream.write(bytearray(content))

    def write_whole(self, path: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file, so that readers never see a partial write."""
        temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(f"Another writer has created {path}.")

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder in ``parent`` and delete it when the block exits."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(folder))
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)
