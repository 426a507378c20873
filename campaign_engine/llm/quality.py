"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from campaign_engine.functions.sql import any_of, column_map, literal, is_in
from campaign_engine.llm.expressions import WORD, let


@dataclass(frozen=True)
class QualityRule:
    """A rule that fails if `measure`, a SQL expression over `counts`, is out of bounds.

    Bounds are inclusive. A null measure, such as a ratio over zero words, always passes.
    """

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None

    def broken(self) -> str:
        bounds = (("<", self.at_least), (">", self.at_most))
        return any_of(
            f"({self.measure}) {op} {literal(bound)}"
            for op, bound in bounds
            if bound is not None
        )


TOO_SHORT = QualityRule("too_short", "counts.n_words", at_least=50)
REPETITIVE = QualityRule(
    "repetitive", "try_divide(counts.n_repeat_words, counts.n_words)", at_most=0.5
)

RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule(
        "word_length",
        "try_divide(counts.word_chars, counts.n_words)",
        at_least=2.5,
        at_most=12,
    ),
    QualityRule(
        "symbols", "try_divide(counts.n_symbols, counts.n_words)", at_most=0.25
    ),
    QualityRule(
        "letterless",
        "try_divide(counts.n_letterless_words, counts.n_words)",
        at_most=0.3,
    ),
    QualityRule(
        "shouting", "try_divide(counts.n_capitals, counts.word_chars)", at_most=0.4
    ),
    QualityRule(
        "stop_words", "try_divide(counts.n_stop_words, counts.n_words)", at_least=0.03
    ),
    QualityRule(
        "duplicate_lines", "try_divide(counts.n_dup_lines, counts.n_lines)", at_most=0.4
    ),
    QualityRule(
        "bullet_lines", "try_divide(counts.n_bullet_lines, counts.n_lines)", at_most=0.9
    ),
    QualityRule(
        "cut_off_lines",
        "try_divide(counts.n_cut_off_lines, counts.n_lines)",
        at_most=0.3,
    ),
)

# Common stop words in English, French, German and Spanish. Other languages need a custom list.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    """.split())


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add a `quality` struct with `counts` over the full `text`, `failed` rules and a `kept` flag.

    Words are split on ASCII whitespace. Lines are split on line feeds, ignoring blank lines. A null
    text is treated as empty: all its counts are 0 and it fails as too short. Bounds are inclusive.
    Returns one row per input row, including duplicates; empty input produces empty output.
    """
    return docs.withColumns(
        column_map(quality=_quality_report("text", rules, stop_words))
    )


def keep_quality_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `assess_quality` marks as kept, unchanged."""
    return docs.filter(f"{_quality_report('text', rules, stop_words)}.kept")


def _quality_report(
    text_col: str, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> str:
    rule_checks = ", ".join(
        f"if({rule.broken()}, {literal(rule.name)}, NULL)" for rule in rules
    )
    return let(
        "named_struct('counts', counts, 'failed', failed, 'kept', size(failed) = 0)",
        counts=_counts(text_col, stop_words),
        failed=f"filter(CAST(array({rule_checks}) AS array<string>), name -> name IS NOT NULL)",
    )


def _counts(text_col: str, stop_words: Collection[str]) -> str:
    def count_matches(pattern: str) -> str:
        return f"size(regexp_extract_all(body, {literal(pattern)}, 0))"

    def count_lines(condition: str) -> str:
        return f"size(filter(lines, line -> {condition}))"

    whitespace = literal(" \t\v\f\r")
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_letterless_words": count_matches(r"[^\p{L}\s](?<!\S\S)[^\p{L}\s]*+(?!\S)"),
        "n_stop_words": f"size(filter(words, word -> {is_in('lower(word)', sorted(stop_words))}))",
        "n_repeat_words": _count_repeated_trigram_words("words"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": count_lines(
            is_in(f"left(btrim(line, {whitespace}), 1)", "-*•‣◦▪")
        ),
        "n_cut_off_lines": count_lines(
            any_of(
                f"endswith(btrim(line, {whitespace}), '{ellipsis}')"
                for ellipsis in ("...", "…")
            )
        ),
    }
    fields = ", ".join(f"'{name}', bigint({value})" for name, value in counts.items())
    return let(
        f"named_struct({fields})",
        body=f"coalesce({text_col}, '')",
        words=f"regexp_extract_all(body, {WORD}, 0)",
        lines=f"filter(split(body, {literal(chr(10))}), line -> line RLIKE {WORD})",
    )


def _count_repeated_trigram_words(words: str) -> str:
    """Build a SQL expression that counts the words covered by trigrams occurring more than once.

    Sorting makes equal trigrams adjacent. Integers are much cheaper to sort than strings, so each
    trigram is first packed into a long (hash in the high bits, position in the low bits), and only
    trigrams with the same hash are compared as text.
    """

    def trigram_at(index: str) -> str:
        return f"{words}[{index}], {words}[{index} + 1], {words}[{index} + 2]"

    def keep_adjacent_duplicates(array: str, key_template: str) -> str:
        key, prev_key, next_key = (
            key_template.format(item)
            for item in ("item", f"get({array}, i - 1)", f"get({array}, i + 1)")
        )
        return f"filter({array}, (item, i) -> {key} = {prev_key} OR {key} = {next_key})"

    position = f"int(packed & {2**31 - 1})"
    n_covered = let(
        f"""size(array_distinct(flatten(transform({keep_adjacent_duplicates('suspects', '{}.phrase')},
            repeated -> sequence(repeated.at, repeated.at + 2)))))""",
        hashed=f"""sort_array(transform(sequence(0, size({words}) - 3),
            at -> shiftleft(xxhash64({trigram_at('at')}), 31) + at))""",
        suspects=f"""sort_array(transform({keep_adjacent_duplicates('hashed', 'shiftright({}, 31)')},
            packed -> named_struct(
                'phrase', concat_ws(' ', {trigram_at(position)}), 'at', {position})))""",
    )
    return f"if(size({words}) < 4, 0, {n_covered})"
