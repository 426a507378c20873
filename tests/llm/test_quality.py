import random
from collections import Counter

import pyarrow.parquet as pq

from campaign_engine.llm import queries
from campaign_engine.llm.quality import (
    QualityRule,
    assess_quality,
    keep_quality_documents,
)
from campaign_engine.llm.queries_sql import QUALITY_COUNTS
from campaign_engine.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    fetch_duckdb_rows,
    get_physical_plan,
    generate_prose,
    split_words,
)

CONFLICTING_COLUMNS = (
    "counts",
    "words",
    "lines",
    "body",
    "failed",
    "n_words",
    "item",
    "at",
)


def reference_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_reference_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    parts = ["a", "b", "é", "#", "1", " ", " ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a a a a",
        "b " * 50_000,
        generate_prose(0, 100_000),
    ]
    rows = by_id(
        assess_quality(documents(spark, texts, (*CONFLICTING_COLUMNS, "quality")))
    )
    for text, row in zip(texts, rows, strict=True):
        assert reference_counts(text).items() <= row["quality"]["counts"].items(), text


def test_each_rule_flags_only_its_own_violation(spark):
    words = generate_prose(1, 200).split()
    lines = [" ".join(words[i : i + 10]) for i in range(0, 200, 10)]
    failing_texts = {
        "too_short": generate_prose(1, 49),
        "repetitive": generate_prose(1, 40) + " " + generate_prose(1, 40),
        "word_length": " ".join(word * 4 if len(word) > 3 else word for word in words),
        "symbols": " ".join(word + "##" * (len(word) > 3) for word in words),
        "letterless": " ".join(f"{word} {number}" for number, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "stop_words": " ".join(word for word in words if len(word) > 3),
        "duplicate_lines": "".join(f"{line}\nmenu\nmenu\n" for line in lines),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "\r\n".join(f"{line}…" for line in lines),
    }
    rows = by_id(
        assess_quality(documents(spark, [*failing_texts.values(), "\n".join(lines)]))
    )
    assert [row["quality"]["failed"] for row in rows] == [
        *([name] for name in failing_texts),
        [],
    ]


def test_filter_keeps_rows_at_threshold_and_preserves_columns(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, generate_prose(2, 49), generate_prose(2, 50)],
        (*CONFLICTING_COLUMNS, "quality"),
    )
    assert by_id(keep_quality_documents(docs.union(docs))) == by_id(docs)[-1:] * 2


def test_accepts_custom_rules(spark):
    docs = documents(spark, ["da da", "one two three", None])
    rules = [QualityRule("function_words", "counts.n_stop_words", at_least=2)]
    assert [
        row.doc_id for row in keep_quality_documents(docs, rules, ["da"]).collect()
    ] == [0]
    assert keep_quality_documents(docs, rules=[]).count() == 3


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(keep_quality_documents(documents(spark, []))).collect() == []


def test_rules_compile_to_single_projection(spark, sample_dir):
    plan = get_physical_plan(
        assess_quality(read_corpus_table(spark, sample_dir, "documents"))
    )
    assert plan.count("Project [") == 1
    assert not any(
        node in plan for node in ("Exchange", "Generate", "Python", "Aggregate")
    )


def test_report_matches_reference_sql_and_agrees_with_labels(spark, sample_dir):
    rows = by_id(queries.quality_verdicts(spark, sample_dir))
    expected = sorted(fetch_duckdb_rows(sample_dir, QUALITY_COUNTS))
    assert [tuple(row.values())[:7] for row in rows] == expected
    assert not any(row["kept"] and row["base_failed"] for row in rows)

    passed_by_id = {
        row["doc_id"]: row["kept"] for row in rows if not row["base_failed"]
    }
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    for quality in (0, 1):
        ids = [row["doc_id"] for row in labels if row["quality"] == quality]
        predictions = [passed_by_id[doc_id] for doc_id in ids if doc_id in passed_by_id]
        assert predictions.count(bool(quality)) >= 0.95 * len(predictions)
