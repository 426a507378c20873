"""All texts in this module are synthetic."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from campaign_engine.errors import ConfigurationError
from campaign_engine.frames import create_local_df
from campaign_engine.llm.crc_matrices import crc32
from campaign_engine.llm.importance import (
    SamplingConfig,
    Features,
    count_buckets,
    fit_importance,
    rank_documents,
    resample_documents,
    add_importance_weights,
)
from campaign_engine.llm.queries import importance_ranks
from campaign_engine.llm.queries_sql import IMPORTANCE_RANKS
from campaign_engine.llm.ragged import lengths_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    fetch_duckdb_rows,
    generate_prose,
    get_shuffle_schemas,
)


def compute_checksums(strings):
    data = np.frombuffer(b"".join(strings), np.uint8)
    return crc32(data, lengths_to_offsets([len(string) for string in strings])).tolist()


def reference_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_buckets(text, features):
    words = reference_words(text)
    return [
        zlib.crc32(" ".join(words[start : start + n]).encode()) % features.n_buckets
        for n in range(1, features.max_words + 1)
        for start in range(len(words) - n + 1)
    ]


def reference_ranks(rows, target_texts, features, config):
    raw_counts = Counter(
        b for _, text in rows for b in reference_buckets(text, features)
    )
    target_counts = Counter(
        b for text in target_texts for b in reference_buckets(text, features)
    )
    n_raw, n_target = (
        counts.total() + features.n_buckets for counts in (raw_counts, target_counts)
    )

    def score_document(doc_id, text):
        buckets = reference_buckets(text, features)
        ratios = (
            (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            for b in buckets
        )
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        key = f"{config.seed}:{'' if doc_id is None else doc_id}"
        uniform = (int(hashlib.sha256(key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        return [doc_id, len(reference_words(text)), len(buckets), weight, score, None]

    result = [score_document(*row) for row in rows]
    eligible = [row for row in result if row[1] >= config.min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0] or 0))
    for rank, row in enumerate(
        eligible[: config.percent * len(eligible) // 100], start=1
    ):
        row[5] = rank
    return Counter(map(tuple, result))


@given(st.lists(st.binary(max_size=300)))
def test_crc32_matches_zlib(strings):
    assert compute_checksums(strings) == list(map(zlib.crc32, strings))


def test_crc32_matches_zlib_for_long_strings():
    lengths = [*range(200), 64 * 7, 64 * 8 + 1, 1_000_003]
    strings = list(map(random.Random(1).randbytes, lengths))
    assert compute_checksums(strings) == list(map(zlib.crc32, strings))


def test_report_matches_reference_sql(spark, sample_dir):
    report_df = importance_ranks(spark, sample_dir)
    assert {dtype for _, dtype in report_df.dtypes} == {"bigint"}
    rows = sorted(map(tuple, report_df.collect()))
    assert rows == sorted(fetch_duckdb_rows(sample_dir, IMPORTANCE_RANKS))
    assert 50 < sum(row[-1] is not None for row in rows) <= len(rows) // 10


@pytest.mark.parametrize("features", [Features(1), Features(3, n_buckets=97)])
def test_ranks_match_reference_on_edge_cases(strained_spark, features):
    texts = [*EDGE_CASE_TEXTS, "ÀB_aB`c{9:Z@", "字" * 50_000, generate_prose(0, 30_000)]
    texts += [generate_prose(seed, 1 + seed) for seed in range(30)]
    rows = [
        *enumerate(texts),
        *[(90, generate_prose(1, 9))] * 5,
        (None, generate_prose(2, 9)),
        (None, None),
    ]
    target_texts = [generate_prose(1, 40), None, ""]
    config = SamplingConfig(percent=70, min_words=3, seed=5)
    docs = create_local_df(
        strained_spark, rows, "doc_id long, text string"
    ).repartition(3)
    model = fit_importance(docs, documents(strained_spark, target_texts), features)
    actual = Counter(map(tuple, rank_documents(docs, model, config).collect()))
    assert actual == reference_ranks(rows, target_texts, features, config)


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    docs = documents(spark, ["same words"] * 2000)
    model = fit_importance(docs, docs)
    config = SamplingConfig(percent=50, min_words=1)
    rows = rank_documents(docs, model, config).collect()
    rows.sort(key=lambda row: (-row.score, row.doc_id))
    assert len({row.score for row in rows[:1000]}) < 900
    assert [row["rank"] for row in rows] == [*range(1, 1001), *[None] * 1000]
    sampled_ids = [
        row["doc_id"] for row in by_id(resample_documents(docs, model, config))
    ]
    assert sampled_ids == sorted(row.doc_id for row in rows[:1000])


def test_resampling_favours_target_domain_without_shuffling_text(spark):
    recipes = [
        f"whisk {n} eggs with sugar and butter then bake the batter" for n in range(20)
    ]
    texts = [*recipes, *(generate_prose(seed, 11) for seed in range(180))]
    docs = documents(spark, texts, extra=["weight", "score", "rank", "row", "bucket"])
    target_texts = ["Whisk eggs with sugar and butter. Then bake the batter!"] * 100
    model = fit_importance(docs, documents(spark, target_texts))
    sampled_df = resample_documents(
        docs, model, SamplingConfig(percent=10, min_words=5)
    )
    assert not get_shuffle_schemas(sampled_df)
    assert not any(
        "text" in schema
        for schema in get_shuffle_schemas(count_buckets(docs, Features()))
    )
    rows = by_id(sampled_df)
    assert [row["text"] for row in rows] == recipes
    assert all(row["weight"] > 7 == row["score"] == row["rank"] for row in rows)


def test_handles_empty_corpora(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["one two", None])
    uniform_model = fit_importance(empty_df, empty_df)
    assert not uniform_model.gains.any()
    assert rank_documents(empty_df, uniform_model).isEmpty()
    assert resample_documents(docs, uniform_model).isEmpty()
    weighted_rows = by_id(add_importance_weights(docs, fit_importance(docs, empty_df)))
    assert [(row["n_features"], row["weight"]) for row in weighted_rows] == [
        (3, 3 * -693),
        (0, 0),
    ]


@pytest.mark.parametrize(
    "make", [lambda: Features(0), lambda: Features(1, 0), lambda: SamplingConfig(101)]
)
def test_rejects_invalid_config(make):
    with pytest.raises(ConfigurationError):
        make()
