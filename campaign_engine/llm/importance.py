"""Select the documents most similar to a target corpus using importance resampling.

Both corpora are modelled as bags of hashed word n-grams. A document's importance weight is its
log-likelihood ratio under the two models. Adding Gumbel noise and taking the top k samples without
replacement (Xie et al. 2023). Log values are floored to integer thousandths, so sums are exact and
independent of row order.

Text is scanned but never shuffled: tasks emit bucket counts, and only scores are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr, lit

from campaign_engine.errors import ConfigurationError
from campaign_engine.frames import run_concurrently
from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.llm.crc_matrices import crc32
from campaign_engine.llm.ragged import (
    to_byte_buffers,
    to_binary_array,
    lengths_to_offsets,
)
from campaign_engine.llm.workers import prepare_workers
from campaign_engine.operators.ordering import running_totals, bucket_by_range
from campaign_engine.workspace import materialize_as_parquet

# Fixed-point scale for gains, weights and scores: integer steps per natural-log unit.
SCALE = 1000

# Caps the counts collected to the driver and the broadcast gains at 32 MiB each.
MAX_BUCKETS = 2**22

# Byte lookup table that lowercases ASCII letters and maps word separators to 0.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else bytes([byte]).lower()[0] * chr(byte).isalnum()
        for byte in range(256)
    ],
    np.uint8,
)

_MEASURE_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class Features:
    """Space-joined word n-grams of 1 to `max_words` words, hashed into `n_buckets` buckets.

    A word is a sequence of ASCII letters, digits and non-ASCII characters.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ConfigurationError(
                f"Features need a word, and 1 to {MAX_BUCKETS} buckets."
            )

    def buckets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram bucket ids and per-text offsets for each n, starting with unigrams."""
        words, offsets = _words(texts)
        yield self._hash(words), offsets
        ngrams, n_words = words, np.diff(offsets)
        for shift in range(1, min(self.max_words, n_words.max(initial=0))):
            ngrams = pc.binary_join_element_wise(ngrams[:-1], words[shift:], b" ")
            within_text = (
                np.arange(shift, len(words)) < np.repeat(offsets[1:], n_words)[:-shift]
            )
            yield self._hash(ngrams.filter(within_text)), lengths_to_offsets(
                np.maximum(n_words - shift, 0)
            )

    def _hash(self, ngrams: pa.Array) -> np.ndarray:
        encoded = ngrams.dictionary_encode()
        return (crc32(*to_byte_buffers(encoded.dictionary)) % self.n_buckets)[
            encoded.indices.to_numpy()
        ]


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Per-bucket `gains`: the scaled log ratio of target to raw corpus probability."""

    features: Features
    gains: np.ndarray


@dataclass(frozen=True)
class SamplingConfig:
    """Sample `percent` of the documents with at least `min_words` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ConfigurationError("A draw takes 0 to 100 percent.")

    def eligible(self) -> str:
        return f"(n_words >= {self.min_words:d})"

    def score(self) -> str:
        """Return SQL for the weight plus Gumbel noise determined only by the seed and `doc_id`."""
        key = f"concat({literal(f'{self.seed}:')}, coalesce(string(doc_id), ''))"
        uniform = f"(double(conv(left(sha2({key}, 256), 8), 16, 10)) + 0.5D) / {2**32}D"
        return f"(weight + floor(-{SCALE}D * ln(-ln({uniform}))))"


def count_buckets(docs: DataFrame, features: Features) -> DataFrame:
    """Return the `count` of each `bucket` that occurs in `text`. Duplicate rows are all counted."""
    prepare_workers(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            for buckets, _ in features.buckets(batch["text"]):
                counts += np.bincount(buckets, minlength=features.n_buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = docs.select(*aliased_columns(text="string(text)")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    return partial_counts.groupBy("bucket").agg(*aliased_columns(count="sum(count)"))


def fit_importance(
    raw_docs: DataFrame, target_docs: DataFrame, features: Features = Features()
) -> ImportanceModel:
    """Fit an importance model on all texts of both corpora, using add-one smoothing.

    A corpus with no rows or no words therefore has a uniform distribution over the buckets.
    """

    def compute_smoothed_counts(docs: DataFrame) -> np.ndarray:
        observed = count_buckets(docs, features).toArrow()
        counts = np.ones(features.n_buckets)
        counts[observed["bucket"].to_numpy()] += observed["count"].to_numpy()
        return counts

    raw_counts, target_counts = run_concurrently(
        raw_docs.sparkSession,
        partial(compute_smoothed_counts, raw_docs),
        partial(compute_smoothed_counts, target_docs),
    )
    ratios = target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
    return ImportanceModel(features, np.floor(SCALE * np.log(ratios)).astype(np.int64))


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the sum of gains over all of a text's features.

    All three are 0 if the text is null, empty or has no words. Each row is returned exactly once.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("n_words long, n_features long, weight long")
    def compute_weights(texts: pa.Array) -> pa.Array:
        counts, weights = [], []
        for buckets, offsets in broadcast_model.value.features.buckets(texts):
            counts.append(np.diff(offsets))
            weights.append(
                np.diff(
                    lengths_to_offsets(broadcast_model.value.gains[buckets])[offsets]
                )
            )
        return pa.StructArray.from_arrays(
            [counts[0], sum(counts), sum(weights)], _MEASURE_COLUMNS
        )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on the result.
    weighted = docs.withColumn(
        "weight", compute_weights.asNondeterministic()(col("text").cast("string"))
    )
    return weighted.withColumns(
        {name: col(f"weight.{name}") for name in _MEASURE_COLUMNS}
    )


def rank_documents(
    docs: DataFrame, model: ImportanceModel, sampling: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` for every row.

    `rank` is null for rows that are not sampled. Ranks start at 1 and follow descending score, with
    ties broken by ascending id, nulls last. Duplicate rows are separate candidates with equal
    scores and consecutive ranks. Empty input gives empty output. Ranks are computed over range
    buckets, so no single task has to sort the whole dataset.
    """
    scores = materialize_as_parquet(
        add_importance_weights(docs.select("doc_id", "text"), model).select(
            "doc_id",
            *_MEASURE_COLUMNS,
            *aliased_columns(
                score=sampling.score(), row="monotonically_increasing_id()"
            ),
        )
    )
    sort_keys = column_map(
        shortfall="-score", unnamed="doc_id IS NULL", id="doc_id", copy="row"
    )
    candidates = bucket_by_range(
        scores.filter(sampling.eligible()).withColumns(sort_keys), *sort_keys
    )
    ranked = running_totals(
        materialize_as_parquet(candidates), ", ".join(sort_keys), rows="1"
    )
    rank = f"if(cum_rows <= {sampling.percent:d} * total_rows div 100, cum_rows, NULL)"
    columns = ("doc_id", *_MEASURE_COLUMNS, "score")
    return ranked.select(*columns, *aliased_columns(rank=rank)).unionByName(
        scores.filter(f"NOT {sampling.eligible()}").select(*columns),
        allowMissingColumns=True,
    )


def resample_documents(
    docs: DataFrame, model: ImportanceModel, sampling: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the rows sampled by `rank_documents`, with text and `add_importance_weights` columns.

    Rows are filtered against the last sampled row instead of being joined to their ranks, which
    avoids shuffling the text. If that cutoff row has duplicates, all of them are included.
    """
    sampled = rank_documents(docs, model, sampling).filter("rank IS NOT NULL")
    cutoff = sampled.orderBy(desc("rank")).first()
    weighted = add_importance_weights(docs, model)
    if cutoff is None:
        return weighted.limit(0)
    score = expr(sampling.score())
    passes_tiebreak = lit(cutoff.doc_id is None) | (col("doc_id") <= lit(cutoff.doc_id))
    meets_cutoff = (score > cutoff.score) | ((score == cutoff.score) & passes_tiebreak)
    return weighted.filter(expr(sampling.eligible()) & meets_cutoff)


def _words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Tokenize a batch into UTF-8 words and return them with each text's first word offset."""
    data, text_offsets = to_byte_buffers(
        pc.binary_join_element_wise(texts.fill_null(""), "", " ")
    )
    normalized = _CASE_FOLD_TABLE[data]
    in_word = normalized != 0
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    words = to_binary_array(normalized[in_word], lengths_to_offsets(ends - starts))
    return words, np.searchsorted(starts, text_offsets)
