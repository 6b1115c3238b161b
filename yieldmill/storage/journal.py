"""A durable commit log of a job's completed work."""

import json
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from yieldmill.storage.files import get_fs_and_path


class CommitLog:
    """Numbered JSON entries under ``<location>/_journal``; the latest holds the current state.

    Entries are committed by atomic rename. Jobs write their data first and then an entry that
    references it, so a crash at any point leaves the previous state readable.
    Each location supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._files, self._folder = get_fs_and_path(spark, f"{location}/_journal")

    def last(self) -> dict | None:
        """Return the latest entry, or None if the log is empty."""
        version = self._last_number()
        if not version:
            return None
        stream = self._files.open(self._entry_path(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append(self, entry: dict) -> None:
        """Atomically append ``entry`` to the log."""
        entry_path = self._entry_path(self._last_number() + 1)
        temp_path = self._folder.suffix(f"/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(entry, indent=1).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, entry_path):
            raise OSError(
                f"Could not record {entry_path.toString()}; is another job writing here?"
            )

    def _entry_path(self, version: int) -> JavaObject:
        return self._folder.suffix(f"/{version:010d}.json")

    def _last_number(self) -> int:
        """Return the latest version number, or 0 if the log is empty.

        Versions are contiguous, so exponential search finds it without a directory listing.
        """
        low, high = 0, 1
        while self._files.exists(self._entry_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._entry_path(mid)):
                low = mid
            else:
                high = mid
        return low
