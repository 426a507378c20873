"""Detect and redact credentials in text using only built-in Spark functions.

Known formats are matched by regex. Keys of unknown format are detected by entropy: a window slides
over each run of one character class within a candidate string, and the candidate is flagged if any
window's Shannon entropy reaches the threshold for that class. Allow-listed substrings are removed
first, so they neither cause false positives nor mask an adjacent key. The scan is a single
projection, so it needs no shuffle and each text is processed independently.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from campaign_engine.functions.sql import all_of, any_of, column_map, literal
from campaign_engine.llm.expressions import let, prefix_scan


@dataclass(frozen=True)
class SecretFormat:
    """Regex rule that flags capture `group` when it has at least `min_length` characters.

    The group must extend to the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy threshold (`min_bits`) for runs of `alphabet` that match every `mixture` pattern."""

    alphabet: str
    min_bits: float
    mixture: tuple[str, ...] = ("[0-9][A-Za-z]",)


SECRET_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{14,}"),
    SecretFormat("hex", "[0-9a-f]{16,}"),
)

# Hexadecimal, lowercase and uppercase base32/base36, and base64. About 90% of random 20-character
# windows reach the threshold for their class, and longer keys contain many windows.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 3.0),
    CharacterClass(string.digits + string.ascii_lowercase, 3.5),
    CharacterClass(string.digits + string.ascii_uppercase, 3.5),
    CharacterClass(
        string.digits + string.ascii_letters + "+/_-", 3.8, ("[0-9]", "[a-z][A-Z]")
    ),
)

# Common false positives of the entropy check: UUIDs, subresource integrity hashes, placeholders,
# alphabet and digit sequences, and plain words in a path or slug.
_BEGINS = "(?<![A-Za-z0-9+])"
_ENDS = "(?![A-Za-z0-9+])"
ALLOW_LIST = (
    _BEGINS + r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}" + _ENDS,
    _BEGINS + "sha(1|256|384|512)-[A-Za-z0-9+/]+",
    _BEGINS + "[A-Za-z0-9+]*(?i:example|placeholder|changeme)[A-Za-z0-9+]*",
    "(?i)abcdefghijk?l?m?n?o?p?q?r?s?t?u?v?w?x?y?z?|0123456789",
    _BEGINS + "[A-Za-z][a-z]{2,}+" + _ENDS,
)

ENTROPY = "entropy"


@dataclass(frozen=True)
class SecretRules:
    """Secret detection settings.

    An allow-list pattern exempts only the substring it matches and never suppresses a `formats`
    match. With `whole_matches`, a format's span includes the secret's prefix, such as `token=`.
    """

    formats: Sequence[SecretFormat] = SECRET_FORMATS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    window: int = 20
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add a `secrets` column with the (`kind`, `start`, `end`) of every secret in `text`.

    Offsets are zero-based code points with an exclusive end. Spans of different kinds may overlap.
    They are sorted by start, then by format order, with `entropy` last. Null or empty text gives
    an empty array. Returns one row per input row, including duplicates; empty input is supported.
    """
    return docs.withColumns(
        column_map(secrets=let(_secret_spans("body", rules), body="coalesce(text, '')"))
    )


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in `text` with `marker`, merging overlapping spans.

    Null texts, texts without secrets and all other columns are unchanged.
    """
    redacted = (
        f"if(size(spans) = 0, body, {_replace_spans('body', 'spans', literal(marker))})"
    )
    spans = _secret_spans("coalesce(body, '')", rules)
    return docs.withColumns(
        column_map(text=let(redacted, body="string(text)", spans=spans))
    )


def max_window_entropy(run: str, alphabet: str, window: int) -> str:
    """Build SQL for the maximum sliding-window entropy of `run`, in bits per character.

    `run` must have at least `window` characters. For character counts c, the entropy is
    log2(window) - sum(c log2 c) / window. Each step changes two counts, so the sum (`mass`) is
    updated incrementally from a lookup table instead of being recomputed.
    """
    entropy_terms = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = literal(
        [after - before for before, after in zip(entropy_terms, entropy_terms[1:])]
    )
    incoming = "codes[place]"
    outgoing = f"get(codes, place - {window})"
    next_state = let(
        f"""named_struct(
            'counts', transform(state.counts, (n, code) ->
                n + int(code = {incoming}) - int(code <=> {outgoing})),
            'mass', mass,
            'least', if(place < {window - 1}, state.least, least(state.least, mass)))""",
        mass=f"""state.mass + if({incoming} <=> {outgoing}, 0D,
            {deltas}[state.counts[{incoming}]]
            - coalesce({deltas}[state.counts[{outgoing}] - 1], 0D))""",
    )
    initial_state = (
        f"named_struct('counts', array_repeat(0, {len(alphabet)}), 'mass', 0D, "
        f"'least', {literal(entropy_terms[-1])})"
    )
    return let(
        f"aggregate(sequence(0, size(codes) - 1), {initial_state}, (state, place) -> {next_state}, "
        f"state -> log2({window}) - state.least / {window})",
        codes=f"transform(split({run}, ''), letter -> instr({literal(alphabet)}, letter) - 1)",
    )


def _secret_spans(text: str, rules: SecretRules) -> str:
    detectors = [
        (f.pattern, f.group, f"length(found) >= {f.min_length}") for f in rules.formats
    ]
    if rules.classes:
        alphabet = "".join(char_class.alphabet for char_class in rules.classes)
        detectors.append(
            (
                _alphabet_run_pattern(alphabet, rules.window) + "={0,2}",
                0,
                _is_high_entropy("found", rules),
            )
        )
    span_arrays = ", ".join(
        _match_spans(text, rank, *detector, rules.whole_matches)
        for rank, detector in enumerate(detectors)
    )
    kinds = literal([*(secret_format.kind for secret_format in rules.formats), ENTROPY])
    return f"""transform(sort_array(concat({span_arrays})), span ->
        named_struct('kind', {kinds}[span.rank], 'start', span.start, 'end', span.end))"""


def _match_spans(
    text: str, rank: int, pattern: str, group: int, predicate: str, whole_matches: bool
) -> str:
    """Build SQL for the spans of matches whose `group`, bound to `found`, satisfies `predicate`.

    Spark's regex extraction does not return offsets, so they are computed as a cumulative sum of
    the lengths of the matches and the gaps between them.
    """
    regex = literal(pattern)
    increments = f"""transform(regexp_extract_all({text}, {regex}, 0), (whole, i) ->
        length(gaps[i]) + length(whole))"""
    start = "ends[i] + length(gaps[i])" if whole_matches else "ends[i + 1] - n"
    spans = let(
        f"""filter(
            transform(lengths, (n, i) ->
                named_struct('start', {start}, 'rank', {rank}, 'end', ends[i + 1])),
            (span, i) -> lengths[i] > 0)""",
        gaps=f"split({text}, {regex})",
        ends=prefix_scan(increments, "{} + {}"),
    )
    return let(
        f"if(array_max(lengths) > 0, {spans}, array())",
        lengths=f"""transform(regexp_extract_all({text}, {regex}, {group}), found ->
            if({predicate}, length(found), 0))""",
    )


def _is_high_entropy(candidate: str, rules: SecretRules) -> str:
    def has_high_entropy_run(char_class: CharacterClass) -> str:
        run_pattern = literal(_alphabet_run_pattern(char_class.alphabet, rules.window))
        matches_mixture = all_of(
            f"run RLIKE {literal(pattern)}" for pattern in char_class.mixture
        )
        entropy = max_window_entropy("run", char_class.alphabet, rules.window)
        return f"""exists(regexp_extract_all(unexplained, {run_pattern}, 0), run ->
            {matches_mixture} AND {entropy} >= {literal(char_class.min_bits)})"""

    allow_pattern = "|".join(f"(?:{pattern})" for pattern in rules.allow_list) or "(?!)"
    return let(
        any_of(map(has_high_entropy_run, rules.classes)),
        unexplained=f"regexp_replace({candidate}, {literal(allow_pattern)}, ' ')",
    )


def _alphabet_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _replace_spans(text: str, spans: str, marker: str) -> str:
    """Build SQL that replaces `spans` in `text` with `marker`. `reach[i]` is the maximum end of
    the spans before span i. Seeking to an offset scans the string from its start, so the gaps are
    sliced from about sqrt(n) chunks instead of the full text."""
    redacted_chunk = let(
        f"""concat_ws('', transform(slice({spans}, head + 1, stride), (span, i) ->
            if(span.start < reach[head + i], '', concat(
                substr(stretch, reach[head + i] - reach[head] + 1, span.start - reach[head + i]),
                {marker}))))""",
        stretch=f"""substr({text}, reach[head] + 1,
            reach[least(head + stride, size({spans}))] - reach[head])""",
    )
    return let(
        f"""concat_ws('', transform(sequence(0, size({spans}), stride), head -> {redacted_chunk}),
            substr({text}, element_at(reach, -1) + 1))""",
        reach=prefix_scan(f"{spans}.end", "greatest({}, {})"),
        stride=f"int(sqrt(size({spans}))) + 1",
    )
