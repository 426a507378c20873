"""Load a tokenizer file and apply it to batches of texts inside a Spark task."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from campaign_engine.errors import ConfigurationError, ModelError
from campaign_engine.llm.merge_trie import MergeTable
from campaign_engine.llm.ragged import nest, unnest
from campaign_engine.llm.words import WordCache, split_words
from campaign_engine.llm.workers import prepare_workers

TOKEN_IDS_TYPE = pa.list_(pa.int32())

MAX_FILE_BYTES = 64 * 1024 * 1024

# Batch size for encoding. Words are sorted first so that adjacent words share prefixes.
_WORDS_PER_STEP = 512

# Delimiter that ends each word when several are encoded as one string. It rarely occurs in text.
_BELL = "\a"

Encoder = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a `tokenizers` JSON file. Each worker builds its lookup tables lazily."""

    definition: str

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load a file from `folder` (default `$TOKENIZER_DIR`). Executors do not need a copy."""
        return cls(read_tokenizer_file(name, folder))

    def broadcast(self, spark: SparkSession) -> Broadcast[Vocabulary]:
        prepare_workers(spark)
        return spark.sparkContext.broadcast(Vocabulary(self.definition))

    @cached_property
    def encode_by_library(self) -> Encoder:
        """Encode texts to token ids with the `tokenizers` library, without adding special tokens."""
        # Disable the library's parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

        def encode(texts: list[str]) -> list[list[int]]:
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            return [encoding.ids for encoding in encodings]

        def encode_joined(words: list[str]) -> pa.ListArray | list[list[int]]:
            """Encode words as one string, since per-text overhead costs about as much as a word."""
            ids, delimiter_ids = map(
                np.int32, encode([f" {_BELL} ".join([*words, ""]), _BELL])
            )
            word_ends = (
                np.flatnonzero(ids == delimiter_ids) if len(delimiter_ids) == 1 else ()
            )
            if len(word_ends) != len(words):
                return encode(words)
            return nest(
                np.delete(ids, word_ends),
                np.append(0, word_ends - np.arange(len(words))),
            )

        return self._once_per_word(encode, encode_joined)

    @cached_property
    def encode_by_trie(self) -> Encoder:
        """Produce the same ids as `encode_by_library`, applying BPE merges with `MergeTable`.

        The library is used only for normalisation and pre-tokenization.
        """
        definition = json.loads(self.definition)
        validate_plain_bpe(definition)
        model = definition["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_table = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        split_text = self._splitter(
            {t["content"]: t["id"] for t in definition["added_tokens"]}
        )

        def encode(texts: list[str]) -> list[list[int]]:
            split_texts = list(map(split_text, texts))
            ids_by_piece = merge_table.encode(
                {p for pieces in split_texts for p in pieces if isinstance(p, str)}
            )
            return [
                [token for p in pieces for token in ids_by_piece.get(p) or (p,)]
                for pieces in split_texts
            ]

        return self._once_per_word(encode, encode)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode token ids to texts, keeping special tokens. Null and unknown ids are skipped."""
        flat_ids, offsets = unnest(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        if (
            self._tokenizer.decoder is None
            and pc.all(in_range, skip_nulls=False, min_count=0).as_py()
        ):
            tokens = self._tokens.take(flat_ids)
            if not tokens.null_count:
                return pc.binary_join(nest(tokens, offsets), " ")
        valid_ids = (
            [i for i in row or () if i is not None and i >= 0]
            for row in ids.to_pylist()
        )
        decode = self._tokenizer.decode
        return pa.array(
            [decode(row, skip_special_tokens=False) for row in valid_ids], pa.string()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        vocab_size = self._tokenizer.get_vocab_size()
        return pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )

    def _splitter(
        self, added_tokens: dict[str, int]
    ) -> Callable[[str], list[str | int]]:
        """Return a function that splits a text into pre-tokenized words and added-token ids."""
        normalizer = self._tokenizer.normalizer
        normalize = str if normalizer is None else normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        split_on_added_tokens = re.compile(f"({added_pattern or '(?!)'})").split

        def split_text(text: str) -> list[str | int]:
            pieces = []
            for part in split_on_added_tokens(text):
                pieces += (
                    [added_tokens[part]]
                    if part in added_tokens
                    else [p for p, _ in pre_tokenize(normalize(part))]
                )
            return pieces

        return split_text

    def _once_per_word(self, encode_texts: Callable, encode_words: Callable) -> Encoder:
        """Build an encoder that caches ids per word if the tokenizer discards whitespace.

        In that case a text's ids are the concatenation of its words' ids. Otherwise, texts are
        encoded whole.
        """

        def encode_in_batches(encode: Callable, texts: pa.Array) -> pa.ListArray:
            order = pc.sort_indices(texts)
            batches = (
                order[start : start + _WORDS_PER_STEP]
                for start in range(0, len(texts), _WORDS_PER_STEP)
            )
            encoded = [
                pa.array(encode(texts.take(batch).to_pylist()), TOKEN_IDS_TYPE)
                for batch in batches
            ]
            return (
                pa.chunked_array(encoded, TOKEN_IDS_TYPE)
                .combine_chunks()
                .take(pc.sort_indices(order))
            )

        probe_ids, a_ids, b_ids = encode_texts([" a \t\n\v\f\r b ", "a", "b"])
        if probe_ids != a_ids + b_ids:
            return lambda texts: encode_in_batches(encode_texts, texts.fill_null(""))
        cache = WordCache(partial(encode_in_batches, encode_words))

        def encode_with_cache(texts: pa.Array) -> pa.ListArray:
            words, text_offsets = split_words(texts)
            ids, word_offsets = unnest(cache.lookup(words))
            return nest(ids, word_offsets[text_offsets])

        return encode_with_cache


def read_tokenizer_file(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file, raising if it is missing or too large to broadcast."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ".")) / name
    if not path.is_file() or path.stat().st_size > MAX_FILE_BYTES:
        raise ConfigurationError(f"No tokenizer file of at most 64 MiB at {path}")
    return path.read_text(encoding="utf-8")


def validate_plain_bpe(definition: dict) -> None:
    """Raise `ModelError` if the trie encoder cannot reproduce this tokenizer's ids."""
    model = definition["model"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ["single_word", "lstrip", "rstrip"] + [
        "normalized"
    ] * bool(definition["normalizer"])
    if (
        model.get("type") != "BPE"
        or '"ByteLevel"' not in json.dumps(definition["pre_tokenizer"])
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ModelError("Only byte-level BPE with literal added tokens is supported.")
