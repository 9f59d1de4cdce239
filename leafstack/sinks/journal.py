"""An append-only log of versioned JSON documents on any file system that Spark supports."""

import json
from typing import Any

from pyspark.sql import SparkSession

from leafstack.folders import Folder


class Journal:
    """A directory of entries with consecutive version numbers; the highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._last_seen = 0

    def last_number(self) -> int:
        """Return the latest version, or 0 if the journal is empty. A non-empty directory is listed only once."""
        if not self._last_seen:
            self._last_seen = max(
                (int(name.removesuffix(".json")) for name in self._folder.names()),
                default=0,
            )
        while self._last_seen and self._folder.has(self._name(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def entry(self, version: int) -> dict[str, Any] | None:
        """Return the entry at ``version``, or None for version 0."""
        return (
            json.loads(self._folder.read_text(self._name(version))) if version else None
        )

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the journal is empty."""
        return self.entry(self.last_number())

    def add(self, entry: dict[str, Any], version: int | None = None) -> None:
        """Append ``entry``. If ``version`` is given, fail if a concurrent writer has already committed it."""
        self._folder.create_text(
            self._name(version or self.last_number() + 1),
            json.dumps(entry, indent=1, default=str),
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
