"""SparkSession setup for the CLI, and library-specific Spark configuration settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit whose default can be overridden by setting `key` in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a lookup table to broadcast; larger tables use a shuffle join.
BROADCAST_BYTES = ConfigurableLimit(
    "spark.campaign_engine.broadcastBytes", 32 * 1024 * 1024
)

# Maximum rows or distinct values per key in a single task; larger keys are split across tasks.
ROWS_PER_KEY = ConfigurableLimit("spark.campaign_engine.rowsPerKey", 200_000)

# Orders per task when classifying and aggregating by customer; the task count scales with volume.
ORDERS_PER_TASK = ConfigurableLimit("spark.campaign_engine.ordersPerTask", 250_000)

# Number of models fitted or compared in one batch, with their parameters broadcast.
MODELS_PER_BATCH = ConfigurableLimit("spark.campaign_engine.modelsPerWave", 500)

# Rows per file of a job's persisted state. The file count grows with the state.
STATE_ROWS_PER_FILE = ConfigurableLimit("spark.campaign_engine.stateRowsPerFile", 2**19)

# Number of batches to retain superseded state for, so that in-flight queries can finish.
STATE_BATCHES_RETAINED = ConfigurableLimit(
    "spark.campaign_engine.stateBatchesKept", 100
)

# Maximum keys per batch to push down into the state scan; larger batches join with the full state.
MAX_LOOKUP_KEYS = ConfigurableLimit("spark.campaign_engine.lookupKeys", 100_000)

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive execution on. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("campaign_engine")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()
