"""Record linkage: find households and duplicate accounts through shared addresses or emails."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from campaign_engine.functions.sql import (
    explode_rows,
    column_map,
    literal,
    aliased_columns,
)
from campaign_engine.operators.joins import fixed_width_bytes, join_lookup
from campaign_engine.operators.ordering import window_clause
from campaign_engine.operators.safelist import EMAIL_KEY
from campaign_engine.workspace import materialize


def link_customers(
    contacts: DataFrame, orders: DataFrame, max_customers_per_value: int = 3
) -> DataFrame:
    """Label each customer with the smallest id and the size of their transitively linked group.

    An address or email shared by more than `max_customers_per_value` customers is treated as
    commercial or a placeholder and creates no links.
    """
    addresses = contacts.select(
        "enterprise_id", *aliased_columns(is_email="FALSE", value="address")
    )
    emails = orders.select(
        "enterprise_id", *aliased_columns(is_email="TRUE", value=EMAIL_KEY)
    )
    identifiers = addresses.union(emails).filter("enterprise_id IS NOT NULL")

    components = materialize(
        connected_components(_build_edges(identifiers, max_customers_per_value))
    )
    groups = components.groupBy("component").agg(
        *aliased_columns(group_id="min(node)", group_size="count(*)")
    )
    linked = join_lookup(components, groups, "component").withColumnRenamed(
        "node", "enterprise_id"
    )
    return (
        identifiers.select("enterprise_id")
        .distinct()
        .join(linked, "enterprise_id", "left")
        .select(
            "enterprise_id",
            *aliased_columns(
                group_id="coalesce(group_id, enterprise_id)",
                group_size="coalesce(group_size, 1)",
            ),
        )
    )


def deduplicate_by_group(send_list: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the top-scoring send list row per `link_customers` group, with the group's row count.

    Ties go to the smaller id. A customer missing from `groups` forms a group of one.
    """
    members = send_list.join(
        groups.withColumnRenamed("enterprise_id", "customer_id"), "customer_id", "left"
    )
    row_struct = f"struct({', '.join(send_list.columns)})"
    return (
        members.groupBy(*aliased_columns(group_id="coalesce(group_id, customer_id)"))
        .agg(
            *aliased_columns(
                best=f"min_by({row_struct}, struct(-predicted_score, customer_id))",
                group_size="coalesce(max(group_size), 1)",
                n_listed="count(*)",
            )
        )
        .select("group_id", "best.*", "group_size", "n_listed")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative node of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every node merges into its
    minimum-hash neighbour. Each iteration removes a constant fraction of the nodes in expectation,
    so a chain of n customers takes about log n iterations over shrinking tables. Each hash salt is
    used for two iterations, which is enough to contract a hub of any degree.
    """
    contractions = []
    for iteration in count():
        edges = materialize(edges.filter("a != b"))
        n_edges = edges.count()
        if not n_edges:
            break
        # There are at most two nodes per edge, which bounds the table size without another count.
        parents = _min_hash_neighbour(edges, iteration // 2)
        parents_bytes = fixed_width_bytes(2 * n_edges, 2)
        contractions.append((parents, parents_bytes))
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, parents, parents_bytes)
        edges = edges.select(
            *aliased_columns(a="least(a, b)", b="greatest(a, b)")
        ).distinct()

    labels = edges.select(*aliased_columns(node="a", component="b"))
    labels_bytes = 0
    for parents, parents_bytes in reversed(contractions):
        labels = materialize(_relabel_nodes(parents, "component", labels, labels_bytes))
        labels_bytes = parents_bytes
    return labels


def _build_edges(identifiers: DataFrame, max_customers_per_value: int) -> DataFrame:
    """Build edges from the smallest customer id using each identifier to the others sharing it."""
    partition_cols = ["is_email", "value"]
    # One customer over the limit is enough to exclude a value, so no task needs to keep more.
    capped_identifiers = (
        identifiers.filter("value != ''")
        .distinct()
        .withColumns(
            column_map(
                place=f"row_number() {window_clause(partition_cols, 'enterprise_id')}"
            )
        )
        .filter(f"place <= {literal(max_customers_per_value + 1)}")
    )
    return (
        capped_identifiers.select(
            *aliased_columns(
                a=f"min(enterprise_id) {window_clause(partition_cols)}",
                b="enterprise_id",
                n_users=f"count(*) {window_clause(partition_cols)}",
            )
        )
        .filter(f"n_users <= {literal(max_customers_per_value)}")
        .drop("n_users")
    )


def _min_hash_neighbour(edges: DataFrame, salt: int) -> DataFrame:
    def hash_expr(node: str) -> str:
        return f"xxhash64({salt}, {node})"

    min_hash_node = f"if({hash_expr('a')} < {hash_expr('b')}, a, b)"
    return (
        edges.selectExpr(
            explode_rows(
                {"node": endpoint, "candidate": min_hash_node}
                for endpoint in ("a", "b")
            )
        )
        .groupBy("node")
        .agg(*aliased_columns(component=f"min_by(candidate, {hash_expr('candidate')})"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, labels_bytes: int
) -> DataFrame:
    """Replace each node in `column` with its label, leaving unlabelled nodes unchanged."""
    lookup = labels.select(*aliased_columns(**{column: "node"}, _label="component"))
    joined = join_lookup(df, lookup, column, "left", table_bytes=labels_bytes)
    return joined.withColumns(
        column_map(**{column: f"coalesce(_label, {column})"})
    ).drop("_label")
