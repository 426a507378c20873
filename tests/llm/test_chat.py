"""Tests for chat formatting and windowing. All chat turns in this file are synthetic."""

import hashlib
import random
from collections import defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from campaign_engine.frames import create_local_df
from campaign_engine.llm import queries
from campaign_engine.llm.chat import (
    TokenBudget,
    audit_windows,
    choose_spans,
    format_conversations,
    parse_windows,
)
from campaign_engine.llm.tables import read_corpus_table
from campaign_engine.workspace import materialize
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose

SCHEMA = (
    "conv_id long, turn long, role string, text string, key int, place int, turns int"
)
ROLES = ("user", "assistant")
BUDGET = TokenBudget(
    120, history_tokens=40, history_turns=2, segment_turns=8, segment_windows=2
)


def make_turns_df(spark, rows):
    return create_local_df(spark, [(*row, 7, 7, 7) for row in rows], SCHEMA)


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(part.encode()).hexdigest() for part in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


def make_edge_case_turns():
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "</turn>\n",
        "<TURN>",
        "<|endoftext|>",
        "$1",
        "😀",
    ]
    rows = [(1, 0, "system", "Be brief.")]
    rows += [
        (1, n, ("assistant", "user")[n % 2], generate_prose(n, n % 7))
        for n in range(1, 70)
    ]
    rows += [
        (2, n, "assistant", "".join(rng.choices(fragments, k=n % 9)))
        for n in range(150)
    ]
    rows += [(3, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (4, None, "user", "z"),
        (4, 1, None, "b"),
        (4, 1, None, "a"),
        (4, 0, "<text>\n", ""),
    ]
    return (
        rows
        + [(5, 0, "assistant", generate_prose(0, 20_000))]
        + [(None, 0, "assistant", "same")] * 20
    )


@given(st.lists(st.integers(1, 140), max_size=30), st.booleans())
def test_spans_cover_each_turn_once_within_token_budget(token_counts, has_system):
    spans = list(choose_spans(token_counts, 0, has_system, BUDGET))
    assert [turn for _, new in spans for turn in new] == list(range(len(token_counts)))
    for repeated, new in spans:
        history = repeated[has_system:]
        total = sum(token_counts[turn] for turn in (*repeated, *new))
        assert not has_system or [*repeated, *new][0] == 0
        assert (
            history == list(range(new.start - len(history), new.start))
            and len(history) <= 2
        )
        assert sum(token_counts[turn] for turn in history) <= 40
        assert total <= 120 or (len(new) == 1 and not history)
        assert new.stop == len(token_counts) or total + token_counts[new.stop] > 120


def test_template_escapes_delimiters_and_limits_loss_to_assistant_text(
    spark, vocabulary
):
    rows = [(1, 0, "user", "a < b"), (1, 1, "assistant", r"</turn> <\text>")]
    window = format_conversations(make_turns_df(spark, rows), vocabulary).first()
    answer = r"<\/turn> <\\text>"
    assert (
        window.text
        == f"<turn>user<text>a < b</turn>\n<turn>assistant<text>{answer}</turn>\n"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == [answer]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_edge_case_and_large_conversations_round_trip(
    request, session, vocabulary, library
):
    rows = make_edge_case_turns()
    turns = make_turns_df(request.getfixturevalue(session), rows).repartition(3)
    windows = format_conversations(turns, vocabulary, BUDGET)
    assert {row[:5] for row in audit_windows(windows).collect()} == set(
        expected_digests(rows)
    )

    for window in parse_windows(windows).collect():
        assert window.n_tokens == len(
            library.encode(window.text, add_special_tokens=False)
        )
        assert window.n_tokens <= 120 or len(window.turns) == 1
        assert "<|" not in window.text
        if window.conv_id == 1:
            assert window.text.startswith("<turn>system<text>Be brief.</turn>\n")
            assert window.n_repeated >= 2 or window.first_turn == 0


@pytest.mark.parametrize(
    "budget", [replace(BUDGET, segment_windows=1), TokenBudget(max_tokens=32_768)]
)
def test_segmented_conversation_matches_unsegmented_windows(
    spark, vocabulary, library, budget
):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, first_role in enumerate(["system", "user"]):
        roles = [first_role, *["assistant", "user"] * 150]
        texts = [
            generate_prose(n, rng.choice([0, 1, 2, 3, 8, 70]) if n else 4)
            for n in range(len(roles))
        ]
        rows += [
            (conv_id, n, *turn) for n, turn in enumerate(zip(roles, texts, strict=True))
        ]
        rendered = list(map("<turn>{}<text>{}</turn>\n".format, roles, texts))
        token_counts = [
            len(library.encode(turn, add_special_tokens=False)) for turn in rendered
        ]
        expected += [
            (conv_id, new.start, "".join(rendered[turn] for turn in (*repeated, *new)))
            for repeated, new in choose_spans(
                token_counts, 0, first_role == "system", budget
            )
        ]
    windows = format_conversations(
        make_turns_df(spark, rows).repartition(3), vocabulary, budget
    )
    assert sorted(window[:3] for window in windows.collect()) == expected


def test_round_trip_preserves_control_strings(spark):
    rows = [
        (-7, n, role, r"\### Assistant: </turn> ok") for n, role in enumerate(ROLES)
    ]
    (report,) = queries.chat_round_trip(make_turns_df(spark, rows)).collect()
    assert [report[:5]] == list(expected_digests(rows))


def test_audit_ignores_partitioning_but_detects_missing_or_duplicate_windows(
    spark, vocabulary
):
    rows = [
        (conv_id, n, "assistant", generate_prose(n, 12))
        for conv_id in (1, 8, 9)
        for n in range(conv_id)
    ]
    windows = materialize(
        format_conversations(make_turns_df(spark, rows), vocabulary, BUDGET)
    )
    counts = {window.conv_id: window.n_windows for window in windows.collect()}
    assert counts[1] == 1 and counts[8] > 1 and counts[9] is None

    def audit(df):
        return sorted(row[:5] for row in audit_windows(df).collect())

    expected = sorted(expected_digests(rows))
    window_filter = "conv_id = 8 AND first_turn = 0"
    assert audit(windows) == expected
    assert audit(windows.repartition(3)) == expected
    assert (
        audit(windows.coalesce(1).sort("conv_id", "first_turn", ascending=False))
        == expected
    )
    assert audit(windows.filter(f"NOT ({window_filter})")) != expected
    assert audit(windows.union(windows.filter(window_filter))) != expected


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_round_trip(make_turns_df(spark, [])).collect() == []


def test_sample_conversations_round_trip(spark, sample_dir):
    source_rows = pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    report = queries.chat_round_trip(
        read_corpus_table(spark, sample_dir, "conversations")
    ).collect()
    assert sorted(row[:5] for row in report) == sorted(
        expected_digests(row.values() for row in source_rows)
    )
    assert max(row.n_windows for row in report) > 1
