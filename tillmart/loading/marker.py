"""Marker files that signal load completion to the refresh job of the same scheduled run."""

from __future__ import annotations

import time
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

from tillmart.sources.files import FileSystemClient

LOAD_TIMEOUT_SECONDS = 600
POLL_SECONDS = 30


@dataclass(frozen=True)
class LoadMarker:
    """A completion marker in ``folder``, named by run id so that stale markers are ignored."""

    folder: str
    run_id: str

    @property
    def path(self) -> str:
        """The path of the marker file."""
        return f"{self.folder.rstrip('/')}/loaded-{quote(self.run_id, safe='')}"

    def set(self, spark: SparkSession, target: str) -> None:
        """Mark the load into ``target`` as complete. Does nothing if the marker already exists."""
        fs = FileSystemClient(spark, self.folder)
        if not fs.exists(self.path):
            fs.create_text(self.path, f"{target}\n")

    def wait(
        self,
        spark: SparkSession,
        timeout: float = LOAD_TIMEOUT_SECONDS,
        poll_interval: float = POLL_SECONDS,
    ) -> None:
        """Poll until the marker exists; raise ``TimeoutError`` after ``timeout`` seconds."""
        fs = FileSystemClient(spark, self.folder)
        deadline = time.monotonic() + timeout
        while not fs.exists(self.path):
            remaining = deadline - time.monotonic()
            if remaining <= 0:
                raise TimeoutError(
                    f"No load created {self.path} within {timeout:g} seconds."
                )
            time.sleep(min(poll_interval, remaining))
