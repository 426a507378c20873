"""A merge-on-read Parquet table that supports upserts without full rewrites."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.frames import create_local_df
from campaign_engine.sources.commits import CommitLog
from campaign_engine.sources.schemas import Schema, cast_to_schema, to_ddl

# Compaction fan-in for append-only logs: this many batches are compacted into one run, this many
# runs into a larger run, and so on.
RUN_LENGTH = 16


class ChangeLog:
    """A log of numbered batches that `merge` combines into the current table at read time.

    The cost of writing a batch depends on its size rather than the table's. Writes are idempotent:
    rewriting a committed batch number is a no-op. Every `snapshot_every` batches the merged rows
    are saved as a snapshot, which lets readers skip all earlier batches.

    `merge` must return the same result whether or not part of its input is already merged, as with
    "latest row per key", "earliest date" and "sum". Without `merge`, the log is append-only and
    uses tiered compaction, so each row is rewritten a logarithmic number of times.

    The log can be read in full or by batch. For lookups by key, use `KeyedState`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        snapshot_every: int = 32,
    ):
        self.spark = spark
        self._schema = schema
        self._merge = merge
        self._snapshot_every = snapshot_every
        self._runs = CommitLog(spark, f"{path}/runs")
        self._changes = CommitLog(spark, f"{path}/changes")
        self._snapshots = CommitLog(spark, f"{path}/snapshots")

    def batches(self) -> list[int]:
        return list(self._changes.finished())

    def write(self, changes: DataFrame, batch: int | None = None) -> DataFrame:
        """Commit `changes` as `batch` (default: the next number) and return its stored rows."""
        committed = self._changes.finished()
        if batch is None:
            batch = max(committed, default=-1) + 1
        if batch not in committed:
            committed[batch] = self._store(changes, self._changes, batch)
            if self._merge and len(committed) % self._snapshot_every == 0:
                self.snapshot()
            elif not self._merge and (run_length := _run_length(len(committed))) > 1:
                paths_to_compact = self._folders(skip=len(committed) - run_length)
                self._store(self._load(*paths_to_compact), self._runs, batch)
        return self._load(committed[batch])

    def read(self) -> DataFrame:
        """Return the current table, applying `merge` if one is set."""
        return self._merge(self.entries()) if self._merge else self.entries()

    def read_batches(self, *batches: int) -> DataFrame:
        """Return the rows written by the given batches, ignoring uncommitted batches."""
        committed = self._changes.finished()
        return self._load(
            *(committed[batch] for batch in batches if batch in committed)
        )

    def entries(self, before: float = math.inf) -> DataFrame:
        """Return the unmerged rows of all batches numbered below `before`.

        Passing `before` lets a retried batch read the same state as its first attempt.
        """
        return self._load(*self._folders(before))

    def snapshot(self) -> str:
        """Save the table as plain Parquet and return the path. Requires at least one batch."""
        latest_batch = max(self._changes.finished())
        snapshot_path = self._snapshots.finished().get(latest_batch)
        return snapshot_path or self._store(self.read(), self._snapshots, latest_batch)

    def _folders(self, before: float = math.inf, skip: int = 0) -> list[str]:
        """Return the fewest paths covering batches below `before`, excluding the first `skip`."""
        changes = [
            change for change in self._changes.finished().items() if change[0] < before
        ]
        snapshots = {} if skip else self._snapshots.finished()
        runs = self._runs.finished()
        paths = []
        remaining = len(changes)
        while remaining > skip:
            batch, batch_path = changes[remaining - 1]
            if batch in snapshots:
                return [*paths, snapshots[batch]]
            paths.append(runs.get(batch, batch_path))
            remaining -= _run_length(remaining) if batch in runs else 1
        return paths

    def _store(self, rows: DataFrame, commit_log: CommitLog, batch: int) -> str:
        return commit_log.add(cast_to_schema(rows, self._schema).write.parquet, batch)

    def _load(self, *paths: str) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], to_ddl(self._schema))
        return self.spark.read.schema(to_ddl(self._schema)).parquet(*paths)


def _run_length(n_batches: int) -> int:
    """Return the number of batches in the compacted run that ends after `n_batches` batches."""
    return (
        RUN_LENGTH * _run_length(n_batches // RUN_LENGTH)
        if n_batches % RUN_LENGTH == 0
        else 1
    )
