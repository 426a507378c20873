"""BPE encoding and decoding of documents, matching the output of the `tokenizers` library.

Each task inserts its uncached words into a trie and encodes them in a single traversal (see
`merge_trie`). No shuffle is required. The output is several times larger than the input text, so it
is returned to Spark in bounded slices regardless of the batch size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from campaign_engine.llm.ragged import (
    nest_as_bytes,
    lengths_to_offsets,
    iter_chunk_bounds,
    unnest,
)
from campaign_engine.llm.vocabulary import Vocabulary, validate_plain_bpe

# Bytes of text or token ids processed per slice. A larger row gets its own slice.
_SLICE_BYTES = 2 * 1024 * 1024


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, without special tokens or padding.

    Null, empty and blank texts are encoded as the empty string. Runtime is linear in both text and
    word length. When a merge matches at overlapping positions, the leftmost is applied. Returns one
    output row per input row, including duplicates; empty input gives empty output.
    """
    validate_plain_bpe(json.loads(vocabulary.definition))
    broadcast_vocab = vocabulary.broadcast(docs.sparkSession)

    @arrow_udf("array<int>")
    def trie_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_slices(batches):
            yield broadcast_vocab.value.encode_by_trie(texts)

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each use of the column.
    return docs.withColumn(
        "ids", trie_encode.asNondeterministic()(col("text").cast("string"))
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`, including special tokens.

    If the vocabulary has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, and a null array decodes to an empty string.
    """
    broadcast_vocab = vocabulary.broadcast(encoded.sparkSession)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _iter_slices(batches):
            yield broadcast_vocab.value.decode(ids)

    return encoded.withColumn("decoded", decode(col("ids").cast("array<int>")))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the `ids` and `decoded` columns using one Python worker per task instead of two.

    Also adds `id_bytes`, the same ids packed as little-endian unsigned 32-bit integers.
    """
    validate_plain_bpe(json.loads(vocabulary.definition))
    broadcast_vocab = vocabulary.broadcast(docs.sparkSession)
    field_names = ["ids", "id_bytes", "decoded"]

    @arrow_udf("ids array<int>, id_bytes binary, decoded string")
    def trie_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_slices(batches):
            ids = broadcast_vocab.value.encode_by_trie(texts)
            flat_ids, offsets = unnest(ids)
            columns = [
                ids,
                nest_as_bytes(flat_ids.to_numpy(), offsets),
                broadcast_vocab.value.decode(ids),
            ]
            yield pa.StructArray.from_arrays(columns, field_names)

    result = trie_encode(col("text").cast("string"))
    return docs.withColumns({name: result[name] for name in field_names})


def _iter_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split batches of texts or id lists into size-bounded slices of whole rows, in order."""
    for batch in batches:
        if pa.types.is_list(batch.type):
            byte_offsets = 4 * unnest(batch)[1]
        else:
            byte_offsets = lengths_to_offsets(
                pc.binary_length(batch).fill_null(0).to_numpy()
            )
        for start, stop in iter_chunk_bounds(byte_offsets, _SLICE_BYTES):
            yield batch[start:stop]
