"""All credentials in this module are fake test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from campaign_engine.llm import queries
from campaign_engine.llm.secret_scan import (
    SecretRules,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    get_physical_plan,
    generate_prose,
    uses_python_udf,
)

RANDOM_KEY = "q7Zp2LmX9vB4nR8sT1wY6cD3"
CONFLICTING_COLUMNS = ("body", "spans", "span", "found", "lengths", "items", "a.b")
TRICKY_TEXTS = [
    "PassWord\" =  'abcdefghijkl' api_key:short token=token=abcdef",
    "token=secret: abcdefghijklmn",
    "secret = abcdefghijk secret = abcdefghijkl",
    "toKen=ſecret ſecret=abcdefghijklmnop toKen=abcdefghijklmnop",
    "😀😀 token=" + "0a" * 8 + " é " + "f" * 15 + " " + "f" * 16,
    "AKIA" + "A" * 13 + " AKIAAKIA" + "B" * 10 + " apikey=AKIA" + "1" * 20,
    "token=\nabcdefghijklmnop",
]


def reference_spans(text, whole_matches=False):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    detectors = [
        ("assign", re.compile(assignment_pattern, re.I | re.A), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in detectors
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(spark, texts, rules=SecretRules()):
    rows = by_id(find_secrets(documents(spark, texts, CONFLICTING_COLUMNS), rules))
    assert all(row[name] == 7 for row in rows for name in CONFLICTING_COLUMNS)
    return [[tuple(span.values()) for span in row["secrets"]] for row in rows]


def generate_fuzz_texts():
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "0f3a9c",
        "X7Q2M9",
        "é",
        RANDOM_KEY,
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)]


def test_known_formats_match_reference_on_edge_case_duplicate_and_long_texts(spark):
    long_text = " é ".join(f"{number:016x}" for number in range(20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY_TEXTS,
        *TRICKY_TEXTS,
        *generate_fuzz_texts(),
        long_text,
    ]
    for text, spans in zip(texts, scan_secret_spans(spark, texts), strict=True):
        assert [span for span in spans if span[0] != "entropy"] == reference_spans(text)


def test_sliding_window_entropy_matches_brute_force(spark):
    def shannon_entropy(window):
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdef", k=rng.randrange(8, 40))) for _ in range(100)]
    entropy_df = documents(spark, texts).selectExpr(
        "*", f"{max_window_entropy('text', 'abcdef', 8)} AS peak"
    )
    for _, text, max_entropy in entropy_df.collect():
        assert max_entropy == pytest.approx(
            max(shannon_entropy(text[i : i + 8]) for i in range(len(text) - 7))
        )


def test_detects_random_keys_of_each_alphabet_even_in_low_entropy_padding(spark):
    rng = random.Random(3)
    alphabets = (
        "0123456789ABCDEF",
        string.digits + string.ascii_lowercase,
        string.printable[:62],
    )
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(30)
    ]
    keys.append("A" * 300 + RANDOM_KEY + "A" * 300)
    for key, spans in zip(
        keys, scan_secret_spans(spark, [f"é {key}." for key in keys]), strict=True
    ):
        assert ("entropy", 2, 2 + len(key)) in spans


def test_ignores_words_identifiers_and_allow_listed_strings(spark):
    benign_texts = [
        generate_prose(0, 500),
        "Donaudampfschifffahrtsgesellschaftskapitaen internationalization2020",
        "AbstractSingletonProxyFactoryBean " + "ab12" * 3 + "XY" * 20,
        "123e4567-e89b-42d3-A456-9f66141c4f7B sha384-" + RANDOM_KEY,
        "com/blog/2021/How-to-Fix-your-Quick-Widget-v2B",
        "/var/lib/jobs/123e4567-e89b-42d3-A456-9f66141c4f7B/output_file_v2",
        string.ascii_letters + string.digits + " q7Zp2LmX9vB4nR8sT1wY6cEXAMPLEKEY",
    ]
    assert scan_secret_spans(spark, benign_texts) == [[]] * len(benign_texts)


def test_allow_list_suppresses_entropy_matches_but_not_known_formats(spark):
    text = f"token={RANDOM_KEY}"
    assert scan_secret_spans(spark, [text]) == [[("assign", 6, 30), ("entropy", 6, 30)]]
    assert scan_secret_spans(spark, [text], SecretRules(allow_list=["^q7Z.*"])) == [
        [("assign", 6, 30)]
    ]
    for allow_list in (["^q7Z"], []):
        assert (
            len(scan_secret_spans(spark, [text], SecretRules(allow_list=allow_list))[0])
            == 2
        )


def test_redacts_keys_adjacent_to_allow_listed_text(spark):
    templates = [
        "{}",
        "prod_live_key_{}",
        "https://host.test/api/keys/live/{}",
        "/srv/example/{}/current-build-notes",
        "123e4567-e89b-42d3-a456-9f66141c4f7b/{}",
        "abcdefghijklmnop_{}",
    ]
    rng = random.Random(4)
    base62 = string.digits + string.ascii_letters
    alphabets = "0123456789ABCDEF", base62[:36], base62, base62 + "+/", base62 + "_-"
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(40)
    ]
    texts = [
        f"see {template.format(key)} now" for template in templates for key in keys
    ]
    rows = iter(by_id(redact_secrets(documents(spark, texts))))
    redacted_standalone, *redacted_by_template = (
        [key not in next(rows)["text"] for key in keys] for _ in templates
    )
    assert sum(redacted_standalone) >= 0.97 * len(keys)
    for redacted in redacted_by_template:
        assert all(
            embedded >= standalone
            for standalone, embedded in zip(redacted_standalone, redacted, strict=True)
        )


def test_redaction_replaces_only_detected_spans(spark):
    long_text = " é ".join(f"token={number:016x}" for number in range(3_000))
    texts = [*EDGE_CASE_TEXTS, *TRICKY_TEXTS, *generate_fuzz_texts(), long_text]
    redacted_rows = by_id(
        redact_secrets(documents(spark, texts, CONFLICTING_COLUMNS), marker="$1#")
    )
    for text, spans, row in zip(
        texts, scan_secret_spans(spark, texts), redacted_rows, strict=True
    ):
        segments, cursor = [], 0
        for _, start, end in spans:
            segments += [text[cursor:start], "$1#"] * (start >= cursor)
            cursor = max(cursor, end)
        assert row["text"] == (text and "".join(segments) + text[cursor:])


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(redact_secrets(documents(spark, []))).collect() == []


def test_report_assignment_spans_start_at_keyword(spark, tmp_path):
    example = "é secret=short token = " + "0a" * 8
    texts = [example, *EDGE_CASE_TEXTS, *TRICKY_TEXTS, *generate_fuzz_texts()]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = by_id(queries.secret_spans(spark, str(tmp_path)))
    assert rows[0]["spans"] == "assign:15:39,hex:23:39"
    for text, row in zip(texts, rows, strict=True):
        spans = reference_spans(text, whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_report_matches_reference_without_python_udfs_or_shuffles(
    spark, sample_dir, sample_docs
):
    report_df = queries.secret_spans(spark, sample_dir)
    assert not uses_python_udf(report_df) and "Exchange" not in get_physical_plan(
        report_df
    )
    rows = by_id(report_df)
    assert [row["doc_id"] for row in rows] == sorted(sample_docs)
    assert any(row["n_assign"] for row in rows)
    for row in rows:
        spans = reference_spans(sample_docs[row["doc_id"]]["text"], whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert bool(row["spans"]) == bool(spans)
