"""Resolve links within large families (clusters) of near-duplicates in bulk rather than pairwise.

Texts generated from one template share an oversized LSH bucket in most bands. Grouping them into a
family means each pair is compared once instead of once per band.

Most of those pairs can skip comparison entirely. Each member is compared exactly with the family's
centroid C, the shingles present in a majority of its leaders (top-ranked members). If a text lacks m
of those and has e extra shingles, any two texts have a Jaccard similarity of at least
(|C| - m1 - m2) / (|C| + e1 + e2). So all texts with m + t * e <= (1 - t) * |C| / 2, the family's
core, meet the threshold t with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from campaign_engine.functions.sql import column_map, aliased_columns
from campaign_engine.llm.minhash import SimilarityConfig
from campaign_engine.operators.joins import join_lookup
from campaign_engine.operators.ordering import window_clause
from campaign_engine.workspace import materialize

# Number of top-ranked members whose majority vote defines the centroid.
N_LEADERS = 7

_MEMBER_COLUMNS = ("node", "n_bytes", "standing")


def find_families(bucket_members: DataFrame, n_bands: int) -> DataFrame:
    """Return each member's `node`, `n_bytes`, `family`, `standing` and family-owned `buckets`.

    `bucket_members` has one row (`node`, `n_bytes`, `bucket`) per member of an oversized bucket. A
    node's `standing` is the number of such buckets it is in, and a bucket's head is its node with
    the highest `standing`. A node joins the family of a head with which it shares at least
    sqrt(n_bands) buckets. A family therefore has no more pairs than its buckets combined, and texts
    that only share a passage are left ungrouped. Each bucket is owned by the family with the most
    members in it.
    """
    min_shared_buckets = math.ceil(math.sqrt(n_bands))
    candidates = _explode_buckets(
        bucket_members.groupBy("node", "n_bytes")
        .agg(*aliased_columns(buckets="collect_list(bucket)", standing="count(*)"))
        .filter(f"standing >= {min_shared_buckets}")
    )
    bucket_heads = candidates.groupBy("bucket").agg(
        *aliased_columns(
            head_standing="max(standing)", head="max(struct(standing, node)).node"
        )
    )
    best_head_expr = f"max(if(size(buckets) >= {min_shared_buckets}, struct(head_standing, head), NULL)).head"
    members = _explode_buckets(
        join_lookup(candidates, materialize(bucket_heads), "bucket")
        .groupBy(*_MEMBER_COLUMNS, "head_standing", "head")
        .agg(*aliased_columns(buckets="collect_list(bucket)"))
        .groupBy(*_MEMBER_COLUMNS)
        .agg(
            *aliased_columns(
                head=best_head_expr, buckets="flatten(collect_list(buckets))"
            )
        )
        .filter("head IS NOT NULL")
    )
    member_counts = members.groupBy("bucket", "head").count()
    bucket_owners = member_counts.groupBy("bucket").agg(
        *aliased_columns(owner="max(struct(count, head)).head")
    )
    return materialize(
        join_lookup(members, materialize(bucket_owners), "bucket")
        .groupBy(*_MEMBER_COLUMNS, *aliased_columns(family="xxhash64(head)"))
        .agg(*aliased_columns(buckets="collect_list(if(owner = head, bucket, NULL))"))
    )


def find_cores(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `family`, `node` and `copies` of each core member.

    `members` is the output of `find_families` with each row assigned to a size-bounded `block`, and
    `texts` provides `text` and `copies`. Leaders are replicated to every block, so the work is linear.
    """
    rank_expr = f"row_number() {window_clause(['family'], 'standing DESC, node')}"
    leaders = members.withColumns(column_map(place=rank_expr)).filter(
        f"place <= {N_LEADERS}"
    )
    leaders_per_block = (
        leaders.join(texts, "node")
        .groupBy("family", "n_blocks")
        .agg(*aliased_columns(leaders="collect_list(text)"))
        .select(
            "family",
            "leaders",
            *aliased_columns(block="explode(sequence(0L, n_blocks - 1))"),
        )
    )
    return (
        members.join(texts, "node")
        .groupBy("family", "block")
        .agg(*aliased_columns(members="collect_list(struct(node, copies, text))"))
        .join(leaders_per_block.hint("merge"), ["family", "block"])
        .mapInArrow(
            partial(_compute_core_batches, similarity=similarity),
            "family long, node long, copies long",
        )
    )


def get_core_links(cores: DataFrame) -> DataFrame:
    """Return each core `node`, its `n_links` to other members, and the core's lowest node as `root`."""
    core_totals = cores.groupBy("family").agg(
        *aliased_columns(root="min(node)", total="sum(copies)")
    )
    return (
        join_lookup(cores, materialize(core_totals), "family")
        .select("node", "root", *aliased_columns(n_links="total - copies"))
        .filter("n_links > 0")
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return (
        materialize(nodes)
        .withColumns(column_map(bucket="explode(buckets)"))
        .drop("buckets")
    )


def _compute_core_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    threshold = similarity.threshold

    def compute_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = similarity.shingles(texts)
        return list(map(np.unique, np.split(hashes, offsets[1:-1])))

    for batch in batches:
        for family, leaders, members in zip(
            batch["family"], batch["leaders"], batch["members"]
        ):
            shingle_counts = np.unique_counts(
                np.concatenate(compute_shingle_sets(leaders.values))
            )
            centroid = shingle_counts.values[2 * shingle_counts.counts > len(leaders)]
            nodes, copies, texts = members.values.flatten()
            shingle_sets = compute_shingle_sets(texts)
            n_shared = np.array(
                [
                    np.isin(shingles, centroid, assume_unique=True).sum()
                    for shingles in shingle_sets
                ]
            )
            n_missing = len(centroid) - n_shared
            n_extra = np.array(list(map(len, shingle_sets))) - n_shared
            # Texts exactly on the bound fall back to exact comparison, to avoid rounding errors.
            is_core = (
                n_missing + threshold * n_extra
                < (1 - threshold) * len(centroid) / 2 - 1e-6
            )
            columns = {
                "family": pa.repeat(family, len(nodes)),
                "node": nodes,
                "copies": copies,
            }
            yield pa.record_batch(columns).filter(is_core)
