"""Persistent bookmarks that track a job's progress."""

import json
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from orderpulse.storage import folders


class BookmarkState(NamedTuple):
    """A bookmark's value and its version, which is incremented on every write."""

    version: int
    value: Any


class Bookmark:
    """A JSON value stored in a folder. Each write atomically commits a new version, so a crash cannot corrupt it."""

    def __init__(self, spark: SparkSession, path: str, initial: Any):
        self._spark = spark
        self._path = path
        self._initial = initial

    def read(self) -> BookmarkState:
        """Return the latest version and its value. Version 0 holds the initial value."""
        version = self._version()
        if not version:
            return BookmarkState(0, self._initial)
        return BookmarkState(
            version,
            json.loads(folders.read_text(self._spark, f"{self._path}/{version}")),
        )

    def write(self, value: Any) -> None:
        """Commit ``value`` as the next version."""
        version = self._version()
        folders.get_or_create_text(
            self._spark, self._path, str(version + 1), json.dumps(value)
        )
        folders.remove_if_owned(self._spark, f"{self._path}/{version}")

    def _version(self) -> int:
        return max(
            map(int, filter(str.isdigit, folders.list_names(self._spark, self._path))),
            default=0,
        )
