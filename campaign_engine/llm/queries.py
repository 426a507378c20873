"""Predefined reports, each applying one operator to a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.functions.sql import literal, aliased_columns
from campaign_engine.llm import stages
from campaign_engine.llm.byte_bpe import ByteVocabulary, encode_and_decode
from campaign_engine.llm.chat import audit_windows, format_conversations
from campaign_engine.llm.importance import (
    SamplingConfig,
    Features,
    fit_importance,
    rank_documents,
)
from campaign_engine.llm.jaccard_join import similarity_classes
from campaign_engine.llm.language_id import fit_language_model, identify_languages
from campaign_engine.llm.mixing import plan_mix
from campaign_engine.llm.quality import REPETITIVE, TOO_SHORT, assess_quality
from campaign_engine.llm.secret_scan import (
    ENTROPY,
    SECRET_FORMATS,
    SecretRules,
    find_secrets,
)
from campaign_engine.llm.tables import read_corpus_table
from campaign_engine.llm.token_files import read_token_files, write_token_files
from campaign_engine.llm.toxicity import fit_toxicity_model, score_toxicity
from campaign_engine.llm.vector_search import SearchConfig, quantize, top_k
from campaign_engine.llm.vocabulary import Vocabulary
from campaign_engine.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from campaign_engine.workspace import materialize_as_parquet, new_run_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.7


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of known formats.

    Spans cover the full match, so the span of an assignment starts at its keyword.
    """

    def format_spans(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    def count_secrets(kind: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.kind = {literal(kind)})))"

    known_format_spans = f"filter(secrets, s -> s.kind != {literal(ENTROPY)})"
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return find_secrets(docs, SecretRules(whole_matches=True)).select(
        "doc_id",
        *aliased_columns(
            **{f"n_{fmt.kind}": count_secrets(fmt.kind) for fmt in SECRET_FORMATS},
            base_sha256=f"sha2({format_spans(known_format_spans)}, 256)",
            spans=format_spans("secrets"),
            n_entropy=count_secrets(ENTROPY),
        ),
    )


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` fold (1 of 5) from training."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_language_model(docs.filter(f"NOT {held_out}"))
    return identify_languages(docs, model).select(
        "doc_id",
        *aliased_columns(
            held_out=f"coalesce({held_out}, FALSE)",
            lang_pred="lang_pred",
            score="lang_score",
        ),
    )


def token_file_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    path = new_run_folder(spark, "tokens")
    write_token_files(
        docs, Vocabulary.load(stages.TOKENIZER_FILE), path, END_OF_DOCUMENT
    )
    return read_token_files(spark, path, as_bytes=True).select(
        "doc_id",
        "start",
        *aliased_columns(n_tokens="length(ids) div 4", ids_crc32="crc32(ids)"),
    )


def highest_inner_products(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 other vectors for every 20th embedding, quantized to steps of 1/64."""
    vectors = quantize(read_corpus_table(spark, corpus_dir, "embeddings"), scale=64)
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, SearchConfig(k=20))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document, with its source's target."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    plan = plan_mix(docs, stages.MIX, carry=("doc_id", "source"))
    return plan.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "doc.source"
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's main quality counts, `kept` flag and failed rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_rules = literal([TOO_SHORT.name, REPETITIVE.name])
    return assess_quality(read_corpus_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *aliased_columns(
            **{name: f"quality.counts.{name}" for name in count_cols},
            base_failed=f"arrays_overlap(quality.failed, {base_rules})",
            kept="quality.kept",
            failed_rules="concat_ws(',', quality.failed)",
        ),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, training without the `held_out` fold's labels (1 of 3)."""
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(docs, labels.filter(f"NOT {held_out}"))
    return score_toxicity(docs, model).select(
        "doc_id",
        *aliased_columns(
            held_out=f"coalesce({held_out}, FALSE)",
            score="toxicity",
            predicted=f"int(toxicity >= {literal(TOXICITY_THRESHOLD)})",
        ),
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return stages.tokenize(spark, docs, corpus_dir).drop("ids")


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and return digests of the content read back."""
    windows = format_conversations(
        conversations, Vocabulary.load(stages.TOKENIZER_FILE)
    )
    return audit_windows(windows)


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of matches."""
    clusters = similarity_classes(read_corpus_table(spark, corpus_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Project each embedding onto the top eight components and report the whitening error.

    `deviation` overflows 64 bits at a few million vectors and becomes null; `wide_deviation` holds
    up to 38 digits.
    """
    embeddings = read_corpus_table(spark, corpus_dir, "embeddings")
    model = fit_whitening(
        embeddings, n_components=8, grid=QuantizationGrid(scale=1024, offset=100_000)
    )
    whitened = materialize_as_parquet(
        whiten(embeddings, model).select("vec_id", "deviation", "whitened")
    )
    return whitened.selectExpr("vec_id", "deviation", "posexplode(whitened)").select(
        "vec_id",
        *aliased_columns(
            component="pos + 1",
            n=f"{model.centre.n}L",
            deviation="try_cast(deviation AS bigint)",
            whitened="col",
            explained=f"double({literal(model.explained.tolist())}[pos])",
            identity_error=literal(identity_error(whitened)),
            wide_deviation="deviation",
        ),
    )


def importance_ranks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute importance weights against the benchmark and rank the documents in a 10% sample."""
    docs, target = (
        read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "benchmark")
    )
    model = fit_importance(docs, target, Features(max_words=1, n_buckets=10_000))
    ranked = rank_documents(
        docs, model, SamplingConfig(percent=10, min_words=20, seed=2024)
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def byte_bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return encode_and_decode(docs, ByteVocabulary.load(RANK_FILE)).select(
        "doc_id",
        *aliased_columns(
            n_tokens="length(id_bytes) div 4",
            ids_sha256="sha2(id_bytes, 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def _in_fold(fold: int, of: int) -> str:
    return f"(crc32(string(doc_id)) % {of} = {fold})"
