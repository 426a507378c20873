"""Byte-level BPE encoding and decoding of documents using a rank file, matching `tiktoken`.

A regex pre-tokenizes each text into pieces, and a transducer converts each piece's bytes to tokens
(see `merge_transducer`). Decoding streams tokens through a UTF-8 state machine (see `utf8_stream`).
No shuffle is required, and each worker's lookup tables have a fixed size.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Regex, normalizers

from campaign_engine.errors import ModelError
from campaign_engine.llm.merge_transducer import MergeTransducer
from campaign_engine.llm.ragged import (
    to_byte_buffers,
    nest,
    nest_as_bytes,
    to_binary_array,
    unnest,
)
from campaign_engine.llm.utf8_stream import TokenDecodeTable, TokenStreamDecoder
from campaign_engine.llm.vocabulary import read_tokenizer_file
from campaign_engine.llm.words import WordCache
from campaign_engine.llm.workers import prepare_workers

# Pre-tokenizer of the public 50k vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RANK = 2**24

_IDS_PER_READ = 2**16
_CACHED_CHARACTERS = 2**15

# A code point that is permanently unassigned in Unicode.
_NONCHARACTER = "\ufdd0"


@dataclass(frozen=True)
class ByteVocabulary:
    """The contents of a rank file (one base64 token and id per line) and its split pattern.

    Each worker builds its lookup tables lazily. To match the tokenizer libraries, characters newer
    than their Unicode tables are treated as neither letters nor digits.
    """

    definition: str
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> ByteVocabulary:
        """Load a rank file from `folder` (default `$TOKENIZER_DIR`). Executors do not need it."""
        return cls(read_tokenizer_file(name, folder), pattern)

    def __post_init__(self) -> None:
        if regex.compile(self.pattern).groups:
            raise ModelError("A split pattern must not have capturing groups.")
        _parse_ranks(self.definition)

    def broadcast(self, spark: SparkSession) -> Broadcast[ByteVocabulary]:
        prepare_workers(spark)
        return spark.sparkContext.broadcast(
            ByteVocabulary(self.definition, self.pattern)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's start offset."""
        chunks, text_offsets = self._stretches(texts)
        packed, offsets = to_byte_buffers(self._packed_ids.lookup(chunks))
        return packed.view("<i4"), offsets[text_offsets] // 4

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        def decode_chunks(start: int, end: int) -> Iterator[str]:
            decoder = self.stream()
            for pos in range(start, end, _IDS_PER_READ):
                yield decoder.read(ids[pos : min(pos + _IDS_PER_READ, end)])
            yield decoder.finish()

        texts = [
            "".join(decode_chunks(*bounds)) for bounds in pairwise(offsets.tolist())
        ]
        return pa.array(texts, pa.string())

    def stream(self) -> TokenStreamDecoder:
        """Return an incremental decoder for the token ids of a single text."""
        return TokenStreamDecoder(self._spellings)

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return _parse_ranks(self.definition)

    @cached_property
    def _spellings(self) -> TokenDecodeTable:
        return TokenDecodeTable(self.ranks)

    @cached_property
    def _pieces_of(self) -> Callable[[str], list[str]]:
        """Pre-tokenizer that masks new characters, which `regex` supports years before tokenizers."""
        pattern = regex.compile(self.pattern)
        unassigned_normalizer = normalizers.Replace(Regex(r"\p{Cn}"), _NONCHARACTER)
        mask_char = lru_cache(_CACHED_CHARACTERS)(unassigned_normalizer.normalize_str)

        def pre_tokenize(text: str) -> list[str]:
            if text.isascii() or (masked := "".join(map(mask_char, text))) == text:
                return pattern.findall(text, concurrent=False)
            return [text[slice(*match.span())] for match in pattern.finditer(masked)]

        return pre_tokenize

    @cached_property
    def _packed_ids(self) -> WordCache:
        """Packed id cache. A piece in the vocabulary is one token, even if no merges produce it."""
        ranks = self.ranks
        transducer = MergeTransducer(self.ranks)

        def encode_piece(piece: str) -> bytes:
            data = piece.encode()
            return (
                ranks[data].to_bytes(4, "little")
                if data in ranks
                else transducer.encode(data)
            )

        def encode_chunks(chunks: pa.Array) -> pa.Array:
            piece_lists = map(self._pieces_of, chunks.to_pylist())
            return pa.array(
                [b"".join(map(encode_piece, pieces)) for pieces in piece_lists],
                pa.binary(),
            )

        return WordCache(encode_chunks)

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return independently encodable chunks and the index of each text's first chunk.

        `SPLIT_PATTERN` always starts a piece at a space before a visible ASCII character, so with
        it a frequent word is split and encoded only once. Other patterns get one chunk per text.
        """
        data, text_offsets = to_byte_buffers(texts.fill_null(""))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.pattern == SPLIT_PATTERN:
            is_boundary[:-2] = (data[:-1] == ord(" ")) & (
                data[1:].view(np.int8) > ord(" ")
            )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, offsets).view(pa.string()), np.searchsorted(
            offsets, text_offsets
        )


def encode_texts(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, treating special tokens as text.

    Null and empty texts have no ids, and invalid UTF-8 is replaced with U+FFFD. Runtime is linear
    in text length, even for text without spaces. When a merge matches at overlapping positions, the
    leftmost is applied. Returns one output row per input row, including duplicates; empty input
    gives empty output.
    """
    broadcast_vocab = vocabulary.broadcast(docs.sparkSession)

    @arrow_udf("array<int>")
    def transduce(texts: pa.Array) -> pa.Array:
        return nest(*broadcast_vocab.value.encode(texts))

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each use of the column.
    return docs.withColumn("ids", transduce.asNondeterministic()(_valid_utf8_text()))


def decode_ids(encoded: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`.

    Incomplete UTF-8 sequences decode to U+FFFD. Null and unknown ids are skipped, and a null or
    empty array decodes to an empty string. Returns one output row per input row.
    """
    broadcast_vocab = vocabulary.broadcast(encoded.sparkSession)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        flat_ids, offsets = unnest(ids)
        return broadcast_vocab.value.decode(flat_ids.fill_null(-1).to_numpy(), offsets)

    return encoded.withColumn("decoded", decode(col("ids").cast("array<bigint>")))


def encode_and_decode(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Encode and decode in one Python worker instead of two, with the same edge-case handling.

    Adds `decoded` and `id_bytes`, the ids packed as little-endian unsigned 32-bit integers.
    """
    broadcast_vocab = vocabulary.broadcast(docs.sparkSession)
    field_names = ("id_bytes", "decoded")

    @arrow_udf("id_bytes binary, decoded string")
    def transduce(texts: pa.Array) -> pa.Array:
        ids, offsets = broadcast_vocab.value.encode(texts)
        columns = [
            nest_as_bytes(ids, offsets),
            broadcast_vocab.value.decode(ids, offsets),
        ]
        return pa.StructArray.from_arrays(columns, field_names)

    result = transduce(_valid_utf8_text())
    return docs.withColumns({name: result[name] for name in field_names})


def _valid_utf8_text() -> Column:
    return make_valid_utf8(col("text").cast("string"))


def _parse_ranks(definition: str) -> dict[bytes, int]:
    """Parse and validate a rank file. A line with an empty token only reserves its id."""
    try:
        lines = filter(None, map(str.split, definition.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    except ValueError as error:
        raise ModelError(
            "Each line of a rank file is a token in base64 and its id."
        ) from error
    ranks.pop(b"", None)
    ids = set(ranks.values())
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ModelError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    if len(ids) < len(ranks) or min(ids) < 0 or max(ids) > MAX_RANK:
        raise ModelError(f"Each token needs an id of its own, from 0 to {MAX_RANK}.")
    return ranks
