"""Atomic commit protocol: write to a new numbered directory, then publish it with a marker file.

A commit never deletes or overwrites data. A failed job leaves the previous output current,
readers never see partial output, and a mistyped path cannot destroy data.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from campaign_engine.sources import filesystem

_log = logging.getLogger(__name__)

_COMMIT_DIR_PATTERN = re.compile(r"(\d+)-[0-9a-f]+")


class CommitLog:
    """Tracks the `<version>-<attempt>` commit directories under `path`. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._markers = f"{self._path}/_finished"
        self._seen: list[str] = []

    def finished(self) -> dict[int, str]:
        """Return the directory of each completed commit, keyed by version in ascending order."""
        if not self._seen or filesystem.count_names(self._spark, self._markers) != len(
            self._seen
        ):
            self._seen = filesystem.list_names(self._spark, self._markers)
        markers = filter(None, map(_COMMIT_DIR_PATTERN.fullmatch, self._seen))
        return dict(
            sorted((int(marker[1]), f"{self._path}/{marker[0]}") for marker in markers)
        )

    def add(self, write_fn: Callable[[str], None], version: int | None = None) -> str:
        """Write and commit `version` (default: the next) using `write_fn`; return its directory."""
        if version is None:
            version = max(self.finished(), default=-1) + 1
        commit_name = f"{version:06d}-{uuid.uuid4().hex[:8]}"
        commit_dir = f"{self._path}/{commit_name}"
        write_fn(commit_dir)
        filesystem.touch(self._spark, f"{self._markers}/{commit_name}")
        self._seen.append(commit_name)
        _log.info("Wrote %s", commit_dir)
        return commit_dir


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the latest commit directory, or `path` if it has no commits (e.g. external data)."""
    committed = CommitLog(spark, path).finished()
    return committed[max(committed)] if committed else path
