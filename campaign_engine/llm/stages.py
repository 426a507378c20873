"""Pipeline stages from raw documents to token ids, and the settings used to build the corpus.

Each stage takes a Spark session, the output of the previous stage and the corpus directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from campaign_engine.llm.bpe import round_trip
from campaign_engine.llm.jaccard_join import drop_near_duplicates
from campaign_engine.llm.mixing import MixConfig, mix_documents, round_robin_weights
from campaign_engine.llm.quality import keep_quality_documents
from campaign_engine.llm.secret_scan import redact_secrets
from campaign_engine.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"

MIX = MixConfig(round_robin_weights((3, 1, 2)), total_share=1.5, max_passes=2)


def filter_by_quality(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return keep_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if the column is present."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_documents(docs, MIX)


def tokenize(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return each document's token `ids`, with SHA-256 digests of the ids and the decoded text."""
    return round_trip(docs, Vocabulary.load(TOKENIZER_FILE)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
