"""Store a corpus as a single stream of token ids in binary files that support random access.

A token set is a folder containing `files/*.dac` and a Parquet `manifest` table. The manifest lists
each file's `name`, `n_documents`, `n_tokens`, `n_bytes` and `first_token` (its offset in the
stream). Files not in the manifest are ignored. Every task attempt writes to unique file names and
Spark commits the manifest, so a lost executor leaves at worst some orphaned files.

File layout (little-endian): `MAGIC`, the document count n, n document ids, n one-byte null flags
for those ids, n + 1 token offsets, and the encoded tokens (see `addressable_codes`).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from campaign_engine.errors import ConfigurationError, InputError
from campaign_engine.functions.sql import column_map, aliased_columns
from campaign_engine.llm import addressable_codes
from campaign_engine.llm.ragged import (
    nest,
    nest_as_bytes,
    lengths_to_offsets,
    iter_chunk_bounds,
    unnest,
)
from campaign_engine.llm.vocabulary import Vocabulary
from campaign_engine.llm.workers import prepare_workers
from campaign_engine.operators.joins import join_lookup
from campaign_engine.operators.ordering import RANGE_BUCKET, running_totals
from campaign_engine.sources import filesystem
from campaign_engine.sources.commits import CommitLog, resolve_current_path
from campaign_engine.sources.tables import read_parquet
from campaign_engine.workspace import materialize

MAGIC = b"DACIDS01"

_TOKENS_PER_BATCH = 2**20
_MANIFEST_SCHEMA = (
    "number int, name string, n_documents long, n_tokens long, n_bytes long"
)


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    end_id: int,
    tokens_per_file: int = 2**22,
) -> str:
    """Tokenize each `text` in full, append `end_id`, and write the tokens in `doc_id` order.

    Each run commits a new version under `path` and returns its folder. Files roll over once they
    reach `tokens_per_file`, but a document is never split across files. Null or empty text is
    encoded as just `end_id`. Null ids sort last, and rows with duplicate ids are all written,
    ordered by text hash. Empty input produces a token set with no files.
    """
    if not 0 <= end_id < 2**31:
        raise ConfigurationError("The end id must be a non-negative 32-bit integer.")
    spark = docs.sparkSession
    broadcast_vocab = vocabulary.broadcast(spark)
    # Break ties by source partition so that range partitioning can split up duplicate rows.
    sort_cols = ["no_id", "doc_id", "text_hash", "origin"]
    sorted_docs = (
        docs.select(*aliased_columns(doc_id="bigint(doc_id)", text="string(text)"))
        .withColumns(
            column_map(
                no_id="doc_id IS NULL",
                text_hash="xxhash64(text)",
                origin="spark_partition_id()",
            )
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )

    def write_version(folder: str) -> None:
        files_uri = filesystem.qualify_path(spark, f"{folder}/files")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoded = (
                _encode_batch(batch, broadcast_vocab.value, end_id) for batch in batches
            )
            for file_number, parts in enumerate(
                _split_into_files(encoded, tokens_per_file)
            ):
                entry = {
                    "number": pa.array([file_number], pa.int32()),
                    **_write_file(files_uri, parts),
                }
                yield pa.RecordBatch.from_pydict(entry)

        entries = sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        bucketed_entries = materialize(
            entries.withColumns(column_map(**{RANGE_BUCKET: "spark_partition_id()"}))
        )
        manifest = running_totals(bucketed_entries, "number", tokens="n_tokens").select(
            *("name", "n_documents", "n_tokens", "n_bytes"),
            *aliased_columns(first_token="cum_tokens - n_tokens"),
        )
        manifest.write.parquet(f"{folder}/manifest")

    return CommitLog(spark, path).add(write_version)


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read a token set as one row per document: `doc_id`, `start` offset and token `ids`.

    `ids` is an array or, with `as_bytes`, packed little-endian unsigned 32-bit integers.
    """
    manifest, files_uri = _open_token_set(spark, path)
    pack_ids, ids_type = (nest_as_bytes, "binary") if as_bytes else (nest, "array<int>")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_token_file(f"{files_uri}/{entry['name']}") as file:
                doc_ids, offsets = file.documents()
                for first, stop in iter_chunk_bounds(offsets, _TOKENS_PER_BATCH):
                    bounds = offsets[first : stop + 1]
                    ids = file.tokens.read(int(bounds[0]), int(bounds[-1])).view(
                        np.int32
                    )
                    starts = entry["first_token"] + bounds[:-1]
                    columns = [
                        doc_ids[first:stop],
                        starts,
                        pack_ids(ids, bounds - bounds[0]),
                    ]
                    yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    n_tasks = max(spark.sparkContext.defaultParallelism, manifest.count() // 4)
    return manifest.repartition(n_tasks).mapInArrow(
        read_partition, f"doc_id long, start long, ids {ids_type}"
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Return the `token` at each distinct stream `position`, dropping out-of-range positions."""
    manifest, files_uri = _open_token_set(positions.sparkSession, path)

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (row for batch in batches for row in batch.to_pylist()):
            with open_token_file(f"{files_uri}/{request['name']}") as file:
                tokens = [
                    file.tokens[position - request["first_token"]]
                    for position in request["places"]
                ]
            yield pa.record_batch(
                {"position": request["places"], "token": np.int32(tokens)}
            )

    to_bucket = f"div {_TOKENS_PER_BATCH}"
    file_buckets = f"explode(sequence(first_token {to_bucket}, (first_token + n_tokens - 1) {to_bucket}))"
    bucketed_positions = positions.select(
        *aliased_columns(position="bigint(position)", stretch=f"position {to_bucket}")
    )
    return (
        join_lookup(
            bucketed_positions.distinct(),
            manifest.withColumns(column_map(stretch=file_buckets)),
            "stretch",
        )
        .filter("position >= first_token AND position < first_token + n_tokens")
        .groupBy("name", "first_token", "stretch")
        .agg(*aliased_columns(places="sort_array(collect_list(position))"))
        .mapInArrow(fetch_tokens, "position long, token int")
    )


class TokenFile:
    """Reader for one token file. `tokens[i]` and `tokens.read(i, j)` use file-relative offsets."""

    def __init__(self, file: pa.NativeFile):
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise InputError("Not a token file")
        self._file = file
        self._n_documents = int.from_bytes(file.read_at(8, 8), "little")
        self.tokens = addressable_codes.CodeReader(file, 24 + 17 * self._n_documents)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets, ending with the total token count."""
        n = self._n_documents
        index = self._file.read_at(17 * n + 8, 16)
        ids = pa.array(
            np.frombuffer(index, "<i8", n), mask=np.frombuffer(index, bool, n, 8 * n)
        )
        return ids, np.frombuffer(index, "<i8", n + 1, 9 * n).copy()


@contextmanager
def open_token_file(uri: str) -> Iterator[TokenFile]:
    """Open a file for random access. Needs no Spark session, so training jobs can call it."""
    fs, file_path = FileSystem.from_uri(uri)
    with fs.open_input_file(file_path) as file:
        yield TokenFile(file)


@dataclass(frozen=True)
class _EncodedDocuments:
    ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray


def _encode_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, end_id: int
) -> _EncodedDocuments:
    tokens, offsets = unnest(vocabulary.encode_by_library(batch["text"]))
    terminated_tokens = np.insert(
        tokens.to_numpy().view(np.uint32), offsets[1:], end_id
    )
    return _EncodedDocuments(batch["doc_id"], np.diff(offsets) + 1, terminated_tokens)


def _split_into_files(
    batches: Iterator[_EncodedDocuments], tokens_per_file: int
) -> Iterator[list[_EncodedDocuments]]:
    """Regroup encoded documents, in order, into one list of batch slices per output file."""
    parts, remaining_capacity = [], tokens_per_file
    for batch in batches:
        offsets = lengths_to_offsets(batch.lengths)
        first = 0
        while first < len(batch.ids):
            split_index = int(
                np.searchsorted(offsets, offsets[first] + remaining_capacity)
            )
            stop = min(max(split_index, first + 1), len(batch.ids))
            tokens = batch.tokens[offsets[first] : offsets[stop]]
            parts.append(
                _EncodedDocuments(
                    batch.ids[first:stop], batch.lengths[first:stop], tokens
                )
            )
            first = stop
            remaining_capacity = remaining_capacity - len(tokens)
            if remaining_capacity <= 0:
                yield parts
                parts, remaining_capacity = [], tokens_per_file
    if parts:
        yield parts


def _write_file(folder: str, parts: list[_EncodedDocuments]) -> dict[str, list]:
    ids = pa.concat_arrays([part.ids for part in parts])
    offsets = lengths_to_offsets(np.concatenate([part.lengths for part in parts]))
    fs, base_path = FileSystem.from_uri(folder)
    fs.create_dir(base_path)
    file_name = f"{uuid.uuid4().hex}.dac"
    with fs.open_output_stream(f"{base_path}/{file_name}") as file:
        file.write(MAGIC + len(ids).to_bytes(8, "little"))
        file.write(ids.fill_null(0).to_numpy().astype("<i8").tobytes())
        file.write(ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        file.write(offsets.astype("<i8").tobytes())
        for section in addressable_codes.encode(
            np.concatenate([part.tokens for part in parts])
        ):
            file.write(section)
        file_stats = {
            "n_documents": len(ids),
            "n_tokens": int(offsets[-1]),
            "n_bytes": file.tell(),
        }
    return {
        column: [value] for column, value in {"name": file_name, **file_stats}.items()
    }


def _open_token_set(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    prepare_workers(spark)
    folder = resolve_current_path(spark, path)
    return read_parquet(spark, f"{folder}/manifest"), filesystem.qualify_path(
        spark, f"{folder}/files"
    )
