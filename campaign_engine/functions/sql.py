"""Helpers for building Spark SQL expression strings."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Quotes and backslashes would end or alter a string literal; "$" would start variable substitution.
_UNSAFE_CHARACTER = re.compile(r"['\\$\x00-\x1f]")


def literal(value: object) -> str:
    """Render `value` as a typed SQL literal that is safe to embed in an expression."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return f"({value})"
        case float():
            return (
                f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
            )
        case Decimal():
            return f"({value:f}BD)"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            escaped = _UNSAFE_CHARACTER.sub(lambda m: f"\\u{ord(m[0]):04x}", value)
            return f"'{escaped}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"No SQL literal for a value of type {type(value).__name__}")


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[object]) -> str:
    """Build an IN predicate. A null `value` yields null, even if `choices` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else f"({value} != {value})"


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "FALSE")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "TRUE")
        + ")"
    )


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"(CASE {when_clauses} ELSE {otherwise} END)" if when_clauses else otherwise


def explode_rows(rows: Iterable[dict[str, str]]) -> str:
    """Build an `inline` generator that emits one row per dict of named expressions."""
    structs = (
        "struct(" + ", ".join(f"{value} AS {name}" for name, value in row.items()) + ")"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"


def pushdown_barrier(**expressions: str) -> str:
    """Project columns through a generator so downstream filters do not recompute them.

    Catalyst pushes a predicate through a projection by inlining the projected expression at every
    reference, so a filter on the tier would contain thirty copies of the model expression.
    A generator blocks this predicate pushdown, and a one-row generator has negligible overhead.
    """
    return explode_rows([expressions])


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert named expressions to aliased columns for `select`, `groupBy` and `agg`."""
    return [expr(f"{value} AS {name}") for name, value in expressions.items()]


def column_map(**expressions: str) -> dict[str, Column]:
    """Convert named expressions to a column mapping for `withColumns`."""
    return {name: expr(value) for name, value in expressions.items()}
