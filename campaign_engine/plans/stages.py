"""Stage completion markers for resuming an interrupted run."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from campaign_engine.errors import ConfigurationError
from campaign_engine.sources import filesystem

_log = logging.getLogger(__name__)

_SETTINGS_PREFIX = "settings-"


def settings_marker_name(settings: object) -> str:
    """Return a marker file name derived from a hash of `settings`."""
    return _SETTINGS_PREFIX + hashlib.sha256(repr(settings).encode()).hexdigest()[:16]


class StageTracker:
    """Track the completed stages of the run in `folder` using marker files.

    A marker is written only after all of a stage's outputs are complete, and an incomplete stage
    reruns from the start. Each folder is tied to one set of `settings`, so a restart cannot mix
    outputs from different dates or seeds.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: object = None):
        self._spark = spark
        self._markers = f"{folder}/_stages"
        settings_marker = settings_marker_name(settings)
        existing_markers = filesystem.list_names(spark, self._markers)
        if any(
            name.startswith(_SETTINGS_PREFIX) and name != settings_marker
            for name in existing_markers
        ):
            raise ConfigurationError(
                f"{folder} holds a run with other settings; choose a new output location."
            )
        filesystem.touch(spark, f"{self._markers}/{settings_marker}")

    def run(self, name: str, stage: Callable[[], object]) -> None:
        marker_path = f"{self._markers}/{name}"
        if filesystem.exists(self._spark, marker_path):
            _log.info("Skipping finished stage %s", name)
            return
        stage()
        filesystem.touch(self._spark, marker_path)
