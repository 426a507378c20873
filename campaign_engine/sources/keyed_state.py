"""Parquet-backed state for long-running jobs, laid out so that a batch reads only its own keys.

Rows are sorted by key hash, written in small pages, and partitioned into a number of hash ranges
that grows with the row count. A lookup turns the batch's keys into a filter on that hash, so
partition pruning and predicate pushdown skip the folders and pages that cannot match. In each of a
few sorted runs, a key costs one data page and at most one file's page index, regardless of the
total state size.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.errors import InputError
from campaign_engine.frames import create_local_df
from campaign_engine.functions.sql import any_of, column_map, is_in
from campaign_engine.session import (
    MAX_LOOKUP_KEYS,
    STATE_BATCHES_RETAINED,
    STATE_ROWS_PER_FILE,
)
from campaign_engine.sources import filesystem
from campaign_engine.sources.commits import CommitLog
from campaign_engine.sources.schemas import Schema, cast_to_schema, to_ddl
from campaign_engine.workspace import materialize

# Each run is more than this many times the size of the next newer one, keeping the run count low.
RUN_GROWTH = 4

PAGE_ROWS = 128
KEYS_PER_SCAN = 4096

# A single-key lookup takes about as long as scanning this many rows.
ROWS_SCANNED_PER_KEY = 4 * PAGE_ROWS

# Dictionary encoding is disabled because reading one page would load the whole dictionary.
_LAYOUT = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.enable.dictionary": False,
    "parquet.size.statistics.enabled": False,
}

# Spark pushes down each value of an IN list up to this length, and only the min/max of longer ones.
_LIST_LENGTH_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_LIST_LENGTH = 128

_HASH = "key_hash"
_HASH_BITS = 63
_RANGE = "hash_range"


class _SortedRun(NamedTuple):
    """A sorted run covering the batches from `first_batch` through the one that wrote `folder`."""

    folder: str
    first_batch: int
    n_rows: int
    range_bits: int

    def folder_of(self, key_hash: int) -> str:
        return f"{self.folder}/{_RANGE}={key_hash >> _HASH_BITS - self.range_bits}"


class KeyedState:
    """Stores the rows of consecutive batches (0, 1, 2, ...) for lookup by the expression `key`.

    As in an LSM tree, each batch is compacted with the preceding runs that are not much larger, so
    a row is rewritten a logarithmic number of times. Rewriting a committed batch is a no-op.

    A run written by this instance is deleted `STATE_BATCHES_RETAINED` batches after it is
    compacted, so disk usage tracks the stored rows. Runs from before a restart are never deleted.

    `merge`, if given, aggregates the rows of each key. It must be associative, like min or sum:
    the result cannot depend on whether some consecutive batches were already merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self._path = path
        self._schema = schema
        self._hash = f"shiftrightunsigned(xxhash64({key}), 1)"
        self._merge = merge
        self._commits = CommitLog(spark, f"{path}/sorted")
        self._known_runs: dict[str, _SortedRun] = {}
        self._own_folders: set[str] = set()
        self._superseded: deque[tuple[int, str]] = deque()

    def n_batches(self) -> int:
        return len(self._commits.finished())

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write `rows` as `batch` and return them with their lineage truncated."""
        rows = materialize(cast_to_schema(rows, self._schema))
        if batch >= self.n_batches():
            runs = self._runs(batch)
            new_folder = self._commits.add(
                partial(self._write_run, rows, batch, runs), batch
            )
            self._own_folders.add(new_folder)
            self._retire(set(runs).difference(self._runs(batch + 1)), batch)
        return rows

    def read(self) -> DataFrame:
        """Return the full current state, applying `merge` if one was given."""
        return self._merge(self.entries()) if self._merge else self.entries()

    def entries(self, before: int | None = None) -> DataFrame:
        """Return all rows, unmerged. Pass `before` so a retried batch reads the same snapshot."""
        return self._scan(self.folders(before)).drop(_HASH)

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the `entries` matching `keys`; join afterwards for exact matches.

        Key columns must have their stored types. Distinct key hashes are collected to the driver.
        Falls back to a full scan if they exceed `MAX_LOOKUP_KEYS` or a full scan would be faster.
        """
        runs = [run for run in self._runs(before) if run.n_rows]
        if not runs:
            return self.entries(before)
        break_even_keys = sum(run.n_rows for run in runs) // ROWS_SCANNED_PER_KEY
        limit = min(MAX_LOOKUP_KEYS.of(self.spark), max(KEYS_PER_SCAN, break_even_keys))
        hash_rows = keys.selectExpr(self._hash).distinct().limit(limit + 1).collect()
        if len(hash_rows) > limit:
            return self.entries(before)

        def scan_hashes(hashes: Sequence[int]) -> DataFrame:
            folders = sorted(
                {run.folder_of(key_hash) for run in runs for key_hash in hashes}
            )
            return filter_by_values(self._scan(folders), _HASH, hashes)

        chunks = _split_into_chunks(
            sorted(key_hash for (key_hash,) in hash_rows), KEYS_PER_SCAN
        ) or [[]]
        return reduce(DataFrame.union, map(scan_hashes, chunks)).drop(_HASH)

    def folders(self, before: int | None = None) -> list[str]:
        """Return the folders of the active, non-empty runs, newest first."""
        return [run.folder for run in self._runs(before) if run.n_rows]

    def _runs(self, before: int | None) -> list[_SortedRun]:
        committed, runs = self._commits.finished(), []
        batch = (len(committed) if before is None else before) - 1
        while batch >= 0:
            if batch not in committed:
                raise InputError(
                    f"{self._path} lacks batch {batch}; start again in a new folder."
                )
            runs.append(self._run_in(committed[batch]))
            batch = runs[-1].first_batch - 1
        return runs

    def _run_in(self, folder: str) -> _SortedRun:
        if folder not in self._known_runs:
            if not (markers := filesystem.list_names(self.spark, f"{folder}/_run")):
                raise InputError(
                    f"{folder} is gone; {STATE_BATCHES_RETAINED.key} keeps more batches."
                )
            self._known_runs[folder] = _SortedRun(
                folder, *map(int, markers[0].split("-"))
            )
        return self._known_runs[folder]

    def _retire(self, compacted_runs: set[_SortedRun], batch: int) -> None:
        """Queue compacted runs for deletion and delete those past the retention period.

        Runs compacted by the latest batch are always retained, because a retry reads them.
        """
        owned_folders = self._own_folders.intersection(
            run.folder for run in compacted_runs
        )
        self._own_folders -= owned_folders
        self._superseded.extend((batch, folder) for folder in owned_folders)
        cutoff_batch = batch - max(STATE_BATCHES_RETAINED.of(self.spark), 1)
        while self._superseded and self._superseded[0][0] <= cutoff_batch:
            _, folder = self._superseded.popleft()
            self._known_runs.pop(folder, None)
            # Delete the marker first so that a partially deleted run is never read as complete.
            filesystem.delete(self.spark, f"{folder}/_run")
            filesystem.delete(self.spark, folder)

    def _write_run(
        self, rows: DataFrame, batch: int, runs: list[_SortedRun], folder: str
    ) -> None:
        first_batch = batch
        n_rows = rows.count()
        folders_to_compact = []
        for run in runs:
            if run.n_rows > RUN_GROWTH * n_rows:
                break
            first_batch = run.first_batch
            n_rows = n_rows + run.n_rows
            folders_to_compact += [run.folder] if run.n_rows else []
        if folders_to_compact:
            rows = rows.union(self._scan(folders_to_compact).drop(_HASH))
            rows = (
                cast_to_schema(self._merge(rows), self._schema) if self._merge else rows
            )

        range_bits = (
            max(n_rows - 1, 0) // STATE_ROWS_PER_FILE.of(self.spark)
        ).bit_length()
        if n_rows:
            self._write_sorted(rows, range_bits, folder)
            self._mark_empty_ranges(range_bits, folder)
        if folders_to_compact and self._merge:
            n_rows = self._scan([folder]).count()
        filesystem.touch(
            self.spark, f"{folder}/_run/{first_batch}-{n_rows}-{range_bits}"
        )

    def _write_sorted(self, rows: DataFrame, range_bits: int, folder: str) -> None:
        """Write `rows` partitioned by hash range and sorted by key hash.

        Repartitioning on the source partition id as well lets a hot key be split across files.
        """
        no_stats_options = {
            f"parquet.column.statistics.enabled#{name}": False for name in self._schema
        }
        (
            rows.withColumns(
                column_map(**{_HASH: self._hash}, _origin="spark_partition_id()")
            )
            .repartitionByRange(2**range_bits, _HASH, "_origin")
            .drop("_origin")
            .withColumns(
                column_map(
                    **{_RANGE: f"shiftright({_HASH}, {_HASH_BITS - range_bits})"}
                )
            )
            .sortWithinPartitions(_RANGE, _HASH)
            .write.options(**_LAYOUT, **no_stats_options)
            .parquet(folder, partitionBy=_RANGE)
        )

    def _mark_empty_ranges(self, range_bits: int, folder: str) -> None:
        """Create folders for empty hash ranges so lookups need no per-folder existence checks."""
        partition_names = {f"{_RANGE}={range_id}" for range_id in range(2**range_bits)}
        for name in partition_names.difference(
            filesystem.list_names(self.spark, folder)
        ):
            filesystem.touch(self.spark, f"{folder}/{name}/_empty")

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = to_ddl({**self._schema, _HASH: "bigint"})
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )


def filter_by_values(rows: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Filter `rows` to `column` in `values`, using pushdown to skip pages of sorted files."""
    conf = rows.sparkSession.conf
    if int(conf.get(_LIST_LENGTH_SETTING)) < _LIST_LENGTH:
        conf.set(_LIST_LENGTH_SETTING, _LIST_LENGTH)
    return rows.filter(
        any_of(
            is_in(column, chunk) for chunk in _split_into_chunks(values, _LIST_LENGTH)
        )
    )


def _split_into_chunks(values: Sequence, size: int) -> list[Sequence]:
    return [values[start : start + size] for start in range(0, len(values), size)]
