"""Pack conversations into training windows under a token budget, without splitting turns.

A turn is rendered as `<turn>role<text>text</turn>` plus a newline. Within a role or text, a `<` that
would start one of these markers, or a special token like `<|...|>`, is escaped by inserting one
extra backslash after it. The escaping is lossless.

Each window contains the system turn, a short history, and as many new turns as fit. The loss mask
covers only the assistant texts of new turns, so each is a training target exactly once.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby, islice, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from campaign_engine.errors import ConfigurationError
from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.llm.expressions import let, null_safe_key
from campaign_engine.llm.ragged import unnest
from campaign_engine.llm.vocabulary import Vocabulary
from campaign_engine.llm.workers import prepare_workers
from campaign_engine.operators.joins import join_lookup, estimate_table_bytes
from campaign_engine.operators.ordering import running_totals, bucket_by_range
from campaign_engine.workspace import materialize, materialize_as_parquet

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"

_MARKER_LOOKAHEAD = r"(?=\\*+(?i:/?turn>|text>|\|))"
_ESCAPE = r"<\\"
_TURN_SORT_COLUMNS = ("no_turn", "turn", "role", "text")
_WINDOW_SCHEMA = """first_turn long, text string, n_tokens long, n_repeated int,
    loss_spans array<struct<start: int, end: int>>, n_windows int"""
_DIGEST = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_windows long"""
_EXITS_SCHEMA = "key string, first long, stop long, exits array<long>"
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class TokenBudget:
    """Window size limits: `max_tokens` in total, of which history may use `history_tokens`.

    Conversations longer than `segment_turns` turns are split across tasks, in segments of
    `segment_windows * max_tokens` tokens. Neither setting affects the contents of the windows.
    """

    max_tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 2
    segment_turns: int = 256
    segment_windows: int = 64

    def __post_init__(self) -> None:
        history_limits = self.history_tokens, self.history_turns
        if (
            min(history_limits) < 0
            or min(self.max_tokens, self.segment_turns, self.segment_windows) < 1
        ):
            raise ConfigurationError(
                "A budget needs a history of 0 or more, and sizes from 1."
            )


def format_conversations(
    turns: DataFrame, vocabulary: Vocabulary, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Pack (`conv_id`, `turn`, `role`, `text`) rows into training windows.

    Output columns are `conv_id`; `first_turn`, the zero-based position of the first new turn;
    `text` and `n_tokens`; `n_repeated`, the number of leading turns repeated from earlier windows;
    `loss_spans`, in code points; and `n_windows`, the conversation's window count (null if it has
    more than `segment_turns` turns). Only a conversation's first turn can be its system turn.

    A null role or text is treated as empty, and null is a valid conversation id. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows count as separate turns. A turn
    that exceeds the budget gets a window without history, whose `n_tokens` shows the overflow.
    Empty input gives empty output.
    """
    broadcast_vocab = vocabulary.broadcast(turns.sparkSession)
    schema = _schema_with_conv_id(turns, _WINDOW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = list(_build_windows(batch, broadcast_vocab.value, budget))
            yield pa.RecordBatch.from_pylist(windows, arrow_schema)

    @arrow_udf("long")
    def count_tokens(turn: pa.Array) -> pa.Array:
        return pa.array(
            _count_tokens(_render_turns(turn), broadcast_vocab.value), pa.int64()
        )

    return _build_segments(turns, budget, count_tokens).mapInArrow(pack, schema)


def choose_spans(
    token_counts: Sequence[int], first_new: int, has_system: bool, budget: TokenBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's repeated and new turns, given per-turn token counts."""
    prefix_sums = [0, *accumulate(token_counts)]
    start = first_new
    while start < len(token_counts):
        repeated, new = _compute_window_span(start, prefix_sums, has_system, budget)
        yield repeated, new
        start = new.stop


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add each window's new `turns` and loss-masked `targets`, parsed and unescaped from `text`.

    Formatting never produces nulls, but a null in an input column propagates to the result. Empty
    input gives empty output.
    """
    turn_expr = let(
        f"named_struct('role', {_unescape_markers('parts[0]')}, 'text', {_unescape_markers('parts[1]')})",
        parts=f"split(substr(marked, {len(TURN_START) + 1}), {literal(TEXT_START)})",
    )
    target_expr = _unescape_markers(
        "substr(text, span.start + 1, span.end - span.start)"
    )
    new_turns_expr = "slice(pieces, n_repeated + 1, size(pieces) - n_repeated - 1)"
    return windows.withColumns(
        column_map(
            turns=let(
                f"transform({new_turns_expr}, marked -> {turn_expr})",
                pieces=f"split(text, {literal(TURN_END)})",
            ),
            targets=f"transform(loss_spans, span -> {target_expr})",
        )
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests for validating an export.

    `turns_sha256` hashes each turn's role and text, each followed by a newline, and `loss_sha256`
    hashes the targets. A conversation whose windows are contiguous within a partition, as after
    formatting, is hashed locally. Only the other windows are shuffled: a digest cannot be computed
    in parallel, so each conversation streams through one task. A duplicate window changes the
    digests or produces a second row. Null is a valid conversation id; empty input gives empty output.
    """
    prepare_workers(windows.sparkSession)
    schema = _schema_with_conv_id(windows, _DIGEST)
    parsed = parse_windows(windows).select(
        "conv_id",
        "first_turn",
        "n_windows",
        "turns",
        "targets",
        *aliased_columns(n_chars="length(text)"),
    )
    window_or_digest_schema = StructType(
        [*parsed.schema, StructField("digest", schema)]
    )
    repartitioned = (
        _map_conversation_groups(parsed, _digest_if_complete, window_or_digest_schema)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return _map_conversation_groups(repartitioned, _digest_remaining, schema)


def _compute_window_span(
    start: int, prefix_sums: Sequence[int], has_system: bool, budget: TokenBudget
) -> tuple[list[int], range]:
    """Return the repeated and new turn indices of the window whose first new turn is `start`."""
    pinned = [0] if has_system and start else []
    available_tokens = budget.max_tokens - prefix_sums[len(pinned)]
    history_budget = min(
        budget.history_tokens,
        available_tokens - (prefix_sums[start + 1] - prefix_sums[start]),
    )
    min_history_start = max(start - budget.history_turns, len(pinned))
    history_start = bisect_left(
        prefix_sums, prefix_sums[start] - history_budget, min_history_start, start
    )
    stop = max(
        start + 1,
        bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens) - 1,
    )
    return [*pinned, *range(history_start, start)], range(start, stop)


def _build_segments(
    turns: DataFrame, budget: TokenBudget, count_tokens: Callable
) -> DataFrame:
    """Return one row per segment: its available `turns`, the range [`first_new`, `stop`) in which
    its windows start, and `is_whole`, which is true if it covers the entire conversation.
    """
    rows = turns.select(
        *("conv_id", "turn"),
        *aliased_columns(
            key=null_safe_key("conv_id"),
            no_turn="turn IS NULL",
            role="coalesce(string(role), '')",
            text="coalesce(string(text), '')",
        ),
    )
    long_keys = materialize(
        rows.groupBy("key")
        .count()
        .where(f"count > {budget.segment_turns}")
        .select("key")
    )
    lookup_bytes = estimate_table_bytes(long_keys)
    if not lookup_bytes:
        return _group_short_conversations(rows)
    short_df, long_df = (
        join_lookup(rows, long_keys, "key", how, table_bytes=lookup_bytes)
        for how in ("left_anti", "left_semi")
    )
    return _group_short_conversations(short_df).union(
        _split_long_conversations(long_df, budget, count_tokens)
    )


def _group_short_conversations(rows: DataFrame) -> DataFrame:
    """Collect and sort each short conversation into a single segment, using one shuffle."""
    sorted_turns_expr = (
        f"sort_array(collect_list(struct({', '.join(_TURN_SORT_COLUMNS)})))"
    )
    turns_expr = f"transform({sorted_turns_expr}, (t, place) -> {_turn_struct('place', 't.role', 't.text')})"
    return rows.groupBy("conv_id").agg(
        *aliased_columns(
            first_new="0L", stop="count(*)", turns=turns_expr, is_whole="TRUE"
        )
    )


def _split_long_conversations(
    rows: DataFrame, budget: TokenBudget, count_tokens: Callable
) -> DataFrame:
    """Split long conversations into segments by cumulative token count, preserving their windows.

    The start of a segment's first window depends on all preceding turns, so each segment
    precomputes its exit position for every possible entry position. A single pass over these small
    tables, which contain no text, then resolves each segment's actual entry position.
    """
    segments = materialize_as_parquet(
        _build_overlapping_segments(rows, budget, count_tokens)
    )
    segment_metadata = segments.select(
        *("conv_id", "key", "first", "stop", "tokens"),
        *aliased_columns(
            n_earlier="array_position(turns.place, first) - 1",
            has_system=f"turns[0].place = 0 AND turns[0].role = {literal(SYSTEM)}",
        ),
    )
    make_schema = partial(_schema_with_conv_id, rows)
    exits = _map_conversation_groups(
        segment_metadata,
        partial(_compute_segment_exits, budget=budget),
        make_schema(_EXITS_SCHEMA),
    )
    sorted_exits = exits.repartition("conv_id").sortWithinPartitions("conv_id", "first")
    entries = _map_conversation_groups(
        sorted_exits,
        _resolve_segment_entries,
        make_schema("key string, first long, first_new long"),
    )
    return segments.join(entries.drop("conv_id"), ["key", "first"]).select(
        "conv_id", "first_new", "stop", "turns", *aliased_columns(is_whole="FALSE")
    )


def _build_overlapping_segments(
    rows: DataFrame, budget: TokenBudget, count_tokens: Callable
) -> DataFrame:
    """Build segments that each own the turn positions [`first`, `stop`). Their `turns` and `tokens`
    also include the system turn and any adjacent turns that a window starting there could need.
    """
    with_partition_id = rows.withColumns(column_map(origin="spark_partition_id()"))
    bucketed = bucket_by_range(with_partition_id, "key", *_TURN_SORT_COLUMNS, "origin")
    with_token_counts = bucketed.withColumn(
        "tokens", count_tokens(expr(_turn_struct("0", "role", "text")))
    )

    segment_tokens = budget.segment_windows * budget.max_tokens
    tokens_before = "cum_tokens - tokens"
    is_system = f"place = 0 AND role = {literal(SYSTEM)}"
    min_offset = (
        f"least({tokens_before}, greatest(cum_tokens - {budget.max_tokens}, 0))"
    )
    max_offset = (
        f"if({is_system}, total_tokens, {tokens_before} + {budget.history_tokens})"
    )
    owned_position = (
        f"if(segment = ({tokens_before}) div {segment_tokens}, place, NULL)"
    )
    members_expr = f"sort_array(collect_list(struct({_turn_struct('place', 'role', 'text')} AS turn, tokens)))"
    return (
        running_totals(
            materialize(with_token_counts),
            ", ".join(_TURN_SORT_COLUMNS),
            ["key"],
            rows="1",
            tokens="tokens",
        )
        .withColumns(column_map(place="cum_rows - 1"))
        .withColumns(
            column_map(
                segment=f"explode(sequence({min_offset} div {segment_tokens}, {max_offset} div {segment_tokens}))"
            )
        )
        .groupBy("conv_id", "key", "segment")
        .agg(
            *aliased_columns(
                first=f"min({owned_position})",
                stop=f"max({owned_position}) + 1",
                members=members_expr,
            )
        )
        .where("first IS NOT NULL")
        .select(
            "conv_id",
            "key",
            "first",
            "stop",
            "members.tokens",
            *aliased_columns(turns="members.turn"),
        )
    )


def _compute_segment_exits(
    conv_id: object, segments: Iterator[dict], budget: TokenBudget
) -> Iterator[dict]:
    """Compute each segment's exit position for every possible entry position.

    A window from an earlier segment ends within its token budget, which bounds the possible entries.
    """
    for segment in segments:
        prefix_sums = [0, *accumulate(segment["tokens"])]
        n_owned = segment["stop"] - segment["first"]
        n_earlier = segment["n_earlier"]
        exits = [0] * n_owned
        for entry in reversed(range(n_owned)):
            _, new = _compute_window_span(
                n_earlier + entry, prefix_sums, segment["has_system"], budget
            )
            next_entry = new.stop - n_earlier
            exits[entry] = (
                exits[next_entry]
                if next_entry < n_owned
                else segment["first"] + next_entry
            )
        n_entries = (
            bisect_right(prefix_sums, prefix_sums[n_earlier] + budget.max_tokens)
            - n_earlier
        )
        yield segment | {"exits": exits[:n_entries]}


def _resolve_segment_entries(
    conv_id: object, segments: Iterator[dict]
) -> Iterator[dict]:
    """Resolve each segment's entry position, skipping segments fully covered by an earlier window."""
    position = 0
    for segment in segments:
        if position < segment["stop"]:
            yield segment | {"first_new": position}
            position = segment["exits"][position - segment["first"]]


def _turn_struct(position: str, role: str, text: str) -> str:
    fields = f"'place', bigint({position}), 'role', {_escape_markers(role)}, 'text', {_escape_markers(text)}"
    return f"named_struct({fields})"


def _escape_markers(text: str) -> str:
    return f"regexp_replace({text}, {literal('<' + _MARKER_LOOKAHEAD)}, {literal(_ESCAPE)})"


def _unescape_markers(text: str) -> str:
    return f"regexp_replace({text}, {literal(_ESCAPE + _MARKER_LOOKAHEAD)}, '<')"


def _render_turns(turns: pa.StructArray) -> pa.Array:
    _, roles, texts = turns.flatten()
    return pc.binary_join_element_wise(
        TURN_START, roles, TEXT_START, texts, TURN_END, ""
    )


def _count_tokens(rendered_turns: pa.Array, vocabulary: Vocabulary) -> list[int]:
    return np.diff(unnest(vocabulary.encode_by_library(rendered_turns))[1]).tolist()


def _build_windows(
    batch: pa.RecordBatch, vocabulary: Vocabulary, budget: TokenBudget
) -> Iterator[dict]:
    turns, offsets = unnest(batch["turns"])
    (positions, roles, _), rendered = turns.flatten(), _render_turns(turns)
    token_counts = _count_tokens(rendered, vocabulary)
    columns = (
        positions.to_pylist(),
        roles.to_pylist(),
        rendered.to_pylist(),
        token_counts,
    )

    for i, segment in enumerate(batch.drop_columns(["turns"]).to_pylist()):
        positions, roles, rendered, token_counts = (
            c[offsets[i] : offsets[i + 1]] for c in columns
        )
        has_system = positions[0] == 0 and roles[0] == SYSTEM
        first_new = positions.index(segment["first_new"])
        spans = choose_spans(token_counts, first_new, has_system, budget)
        spans = [
            (repeated, new)
            for repeated, new in spans
            if positions[new[0]] < segment["stop"]
        ]
        for repeated, new in spans:
            window_turns = [*repeated, *new]
            end_offsets = dict(
                zip(
                    window_turns,
                    accumulate(len(rendered[turn]) for turn in window_turns),
                    strict=True,
                )
            )
            header_length = len(TURN_START + ASSISTANT + TEXT_START)
            yield {
                "conv_id": segment["conv_id"],
                "first_turn": positions[new[0]],
                "text": "".join(rendered[turn] for turn in window_turns),
                "n_tokens": sum(token_counts[turn] for turn in window_turns),
                "n_repeated": len(repeated),
                "loss_spans": [
                    (
                        end_offsets[turn] - len(rendered[turn]) + header_length,
                        end_offsets[turn] - len(TURN_END),
                    )
                    for turn in new
                    if roles[turn] == ASSISTANT
                ],
                "n_windows": len(spans) if segment["is_whole"] else None,
            }


def _map_conversation_groups(
    rows: DataFrame, func: Callable, schema: StructType
) -> DataFrame:
    """Flat-map `func(conv_id, group)` over each group of consecutive rows with the same `conv_id`."""
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        results = chain.from_iterable(
            starmap(func, groupby(input_rows, itemgetter("conv_id")))
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return rows.mapInArrow(apply, schema)


def _digest_if_complete(conv_id: object, windows: Iterator[dict]) -> Iterator[dict]:
    first = next(windows)
    head = [first, *islice(windows, (first["n_windows"] or 1) - 1)]
    if len(head) == first["n_windows"]:
        sorted_windows = sorted(head, key=itemgetter("first_turn"))
        head = [
            {
                "conv_id": conv_id,
                "digest": _digest_conversation(conv_id, sorted_windows),
            }
        ]
    return chain(head, windows)


def _digest_remaining(conv_id: object, rows: Iterator[dict]) -> Iterator[dict]:
    for is_digest, group in groupby(rows, lambda row: row["digest"] is not None):
        yield from (
            map(itemgetter("digest"), group)
            if is_digest
            else [_digest_conversation(conv_id, group)]
        )


def _digest_conversation(conv_id: object, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    targets_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        turns_hash.update(
            "".join(f"{t['role']}\n{t['text']}\n" for t in window["turns"]).encode()
        )
        targets_hash.update("".join(window["targets"]).encode())
        counts["n_turns"] += len(window["turns"])
        counts["loss_chars"] += sum(map(len, window["targets"]))
        counts["formatted_chars"] += window["n_chars"]
        counts["n_windows"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": targets_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}


def _schema_with_conv_id(rows: DataFrame, columns: str) -> StructType:
    return StructType([rows.select("conv_id").schema[0], *StructType.fromDDL(columns)])
