"""Spark SQL expression builders for per-document computations."""

from __future__ import annotations

from campaign_engine.functions.sql import literal

WORD = literal(r"[^\x20\x09-\x0D]+")


def let(body: str, /, **bindings: str) -> str:
    """Wrap `body` in bindings that are each evaluated once. Later ones can reference earlier ones.

    An intermediate column cannot guarantee this: Catalyst may inline it into a lambda, where it is
    re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(array_expr: str, combine_template: str) -> str:
    """Build a prefix scan of an int array using `combine_template`, with a leading zero.

    Each append copies the array, so the values are scanned in about sqrt(n) chunks.
    """

    def sequential_scan(input_expr: str) -> str:
        step_expr = combine_template.format("element_at(so_far, -1)", "item")
        return f"aggregate({input_expr}, array(0), (so_far, item) -> array_append(so_far, {step_expr}))"

    combined_expr = combine_template.format(
        "before[at div width]", "within[at div width][at % width]"
    )
    return let(
        f"transform(sequence(0, size(items)), at -> {combined_expr})",
        items=array_expr,
        width="int(sqrt(size(items))) + 1",
        within="transform(sequence(0, size(items), width), "
        f"at -> {sequential_scan('slice(items, at + 1, width)')})",
        before=sequential_scan("transform(within, chunk -> element_at(chunk, -1))"),
    )


def null_safe_key(value: str) -> str:
    """Build a null-safe join key that preserves string ordering and sorts nulls last."""
    return f"if({value} IS NULL, '1', concat('0', string({value})))"


def uniform_hash(seed: int, *values: str) -> str:
    """Build an expression that deterministically hashes the seed and values to a number in [0, 1)."""
    return (
        f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(values)}), 11) / {2**53}D)"
    )
