"""Self-join documents on the Jaccard similarity of their word n-grams.

1. Identical texts are deduplicated into one node that records its number of copies.
2. Nodes that match on a MinHash band share a bucket. Each bucket is split into blocks of bounded
   size, and each pair of its blocks forms a tile (see `tiles`).
3. Each tile prunes its pairs by Bayesian inference on their sketches, without reading any text.
4. Text is fetched only for nodes in a remaining pair, and the tile verifies those pairs exactly.

Pairs are never shuffled. Each task returns a link count and one spanning forest edge per node, so
a thousand near-duplicates produce thousands of rows rather than half a million. Most texts have no
match, and size-bounded Bloom filters exclude them from the shuffles (see `key_filter`).

A large group of near-duplicates forms a family (see `families`), which acts as an extra band ahead
of all others. Pairs among a bucket's inner members are resolved elsewhere, so inner blocks form no
tiles with each other. The inner members of a band bucket are a family's members; those of a family
bucket are the family's core.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from campaign_engine.frames import create_local_df
from campaign_engine.functions.sql import column_map, aliased_columns
from campaign_engine.llm.expressions import WORD
from campaign_engine.llm.families import find_cores, find_families, get_core_links
from campaign_engine.llm.key_filter import prefilter_by_key
from campaign_engine.llm.minhash import (
    SimilarityConfig,
    Sketches,
    exact_jaccard,
    find_connected_components,
)
from campaign_engine.llm.ragged import (
    nest,
    lengths_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
    unnest,
)
from campaign_engine.llm.tiles import (
    BLOCK_KEY,
    BUCKET_KEY,
    TILE_KEY,
    Batches,
    map_tiles,
)
from campaign_engine.llm.workers import prepare_workers
from campaign_engine.operators.joins import fixed_width_bytes, join_lookup
from campaign_engine.operators.linkage import connected_components
from campaign_engine.workspace import materialize, materialize_as_parquet

# Identify each text by 128 bits of its SHA-256, so duplicates are counted without shuffling text.
_FINGERPRINT = f"if(text RLIKE {WORD}, base64(substr(unhex(sha2(string(text), 256)), 1, 16)), NULL)"

_SUSPECTS = "bucket long, band int, is_crowded boolean, low long, high long, node long, block long"
_LINKS = "node long, root long, n_links long"
_PAIRS_PER_STEP = 2**19
_LINKS_PER_FOLD = 2**19


@dataclass(frozen=True)
class BlockConfig:
    """Target block size: about `texts` texts, or fewer if they would exceed `text_bytes`."""

    texts: int = 256
    text_bytes: int = 2 * 1024 * 1024

    def needed(self, n_texts: str = "n_nodes", n_bytes: str = "n_bytes") -> str:
        return f"ceil(greatest(({n_texts}) / {self.texts}, ({n_bytes}) / {self.text_bytes}))"


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocks: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `n_links` for each (`doc_id`, `text`) row.

    `n_links` counts the other rows whose full-text similarity to this row is at or above the
    threshold, including exact duplicates. A class is a connected component of these links,
    identified by its minimum `doc_id`. A text shorter than one shingle links only to texts with the
    same words. Null, empty and blank texts have no links. Repeated rows count as exact duplicates.
    Null ids are preserved, but `class_id` is null only if the class has no other id. Empty input
    gives empty output.
    """
    sketches = _compute_sketches(docs, similarity)
    classes = _find_duplicate_classes(docs, sketches, similarity, blocks)
    fingerprints = sketches.select("doc_id", "fingerprint")
    return join_lookup(
        fingerprints, classes.drop("is_kept"), "fingerprint", "left"
    ).select(
        "doc_id",
        *aliased_columns(
            class_id="coalesce(class_id, doc_id)",
            class_size="coalesce(class_size, 1)",
            n_links="coalesce(n_links, 0)",
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocks: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Keep the row with the minimum `doc_id`, unchanged, from each of the `similarity_classes`."""
    classes = _find_duplicate_classes(
        docs, _compute_sketches(docs, similarity), similarity, blocks
    )
    fingerprinted = docs.select(
        *aliased_columns(doc="struct(*)", fingerprint=_FINGERPRINT)
    )
    possible_duplicates, unique_docs = prefilter_by_key(
        fingerprinted, classes, "fingerprint"
    )
    deduplicated = (
        possible_duplicates.groupBy("fingerprint")
        .agg(
            *aliased_columns(doc="min_by(doc, struct(doc.doc_id IS NULL, doc.doc_id))")
        )
        .join(classes.filter("NOT is_kept"), "fingerprint", "left_anti")
    )
    return unique_docs.unionByName(deduplicated).select("doc.*")


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    prepare_workers(docs.sparkSession)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = similarity.sketch(batch["text"])
            bands = nest(
                sketches.bands.ravel(), np.arange(len(batch) + 1) * similarity.n_bands
            )
            signatures = pa.array(
                [row.tobytes() for row in sketches.values], pa.binary()
            )
            without_text = batch.drop_columns(["text"])
            yield without_text.append_column("bands", bands).append_column(
                "minhash", signatures
            )

    fingerprinted = docs.select(
        "doc_id",
        *aliased_columns(
            fingerprint=_FINGERPRINT, n_bytes="octet_length(text)", text="string(text)"
        ),
    )
    schema = f"{fingerprinted.drop('text').schema.toDDL()}, bands array<bigint>, minhash binary"
    return materialize_as_parquet(fingerprinted.mapInArrow(sketch_partition, schema))


def _find_duplicate_classes(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    blocks: BlockConfig,
) -> DataFrame:
    """Return one row per `fingerprint` with a duplicate or link; `is_kept` marks one per class."""
    nodes = materialize_as_parquet(
        sketches.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "n_bytes", "bands", "minhash")
        .agg(*aliased_columns(first_id="min(doc_id)", copies="count(*)"))
        .withColumns(column_map(node="monotonically_increasing_id()"))
    )
    buckets = materialize(_compute_bucket_sizes(nodes, "bands").filter("n_nodes > 1"))
    assigned_nodes, buckets, core_links = _resolve_families(
        docs, nodes, buckets, similarity, blocks
    )
    candidates, candidate_tiles = _find_candidates(
        *_tiles(assigned_nodes, buckets, blocks), similarity
    )
    verified_links = map_tiles(
        _attach_candidate_texts(candidates, assigned_nodes, docs),
        candidate_tiles,
        lambda tiles: _merge_links(_verify_pairs(tiles, similarity)),
        _LINKS,
    )
    links = materialize_as_parquet(verified_links.union(core_links))

    components = connected_components(
        links.select(*aliased_columns(a="node", b="root")).distinct()
    )
    degrees = links.groupBy("node").agg(*aliased_columns(to_others="sum(n_links)"))
    members = materialize(
        nodes.select("node", "fingerprint", "first_id", "copies")
        .join(degrees.join(components, "node"), "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumns(column_map(component="coalesce(component, node)"))
    )
    classes = members.groupBy("component").agg(
        *aliased_columns(
            class_id="min(first_id)",
            class_size="sum(copies)",
            kept="min_by(node, struct(first_id IS NULL, first_id, fingerprint))",
        )
    )
    return materialize(
        join_lookup(members, materialize(classes), "component").select(
            *("fingerprint", "class_id", "class_size"),
            *aliased_columns(
                n_links="copies - 1 + coalesce(to_others, 0)", is_kept="node = kept"
            ),
        )
    )


def _compute_bucket_sizes(nodes: DataFrame, buckets: str) -> DataFrame:
    entries = nodes.select("n_bytes", *aliased_columns(bucket=f"explode({buckets})"))
    return entries.groupBy("bucket").agg(
        *aliased_columns(n_nodes="count(*)", n_bytes="sum(n_bytes)")
    )


def _resolve_families(
    docs: DataFrame,
    nodes: DataFrame,
    buckets: DataFrame,
    similarity: SimilarityConfig,
    blocks: BlockConfig,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the nodes with their `inner_in` buckets, the buckets with the count and size of their
    inner members, and the core links that need no tile comparison."""
    families = oversized_buckets = buckets.filter(f"{blocks.needed()} > 1").select(
        "bucket"
    )
    if not oversized_buckets.isEmpty():
        entries = nodes.select(
            "node", "n_bytes", *aliased_columns(bucket="explode(bands)")
        )
        oversized_entries = join_lookup(
            prefilter_by_key(entries, oversized_buckets, "bucket").possible,
            oversized_buckets,
            "bucket",
        )
        families = find_families(oversized_entries, similarity.n_bands)
    if not (n_members := families.count()):
        return (
            nodes.withColumns(column_map(inner_in="CAST(array() AS array<bigint>)")),
            buckets.withColumns(column_map(n_inner="0", inner_bytes="0")),
            create_local_df(docs.sparkSession, [], _LINKS),
        )

    family_buckets = materialize(_compute_bucket_sizes(families, "array(family)"))
    block_counts = family_buckets.select(
        *aliased_columns(family="bucket", n_blocks=blocks.needed())
    )
    members = join_lookup(families.drop("buckets"), block_counts, "family").withColumns(
        column_map(block="pmod(xxhash64(node), n_blocks)")
    )
    prefiltered_nodes = prefilter_by_key(
        nodes.select("node", "fingerprint", "copies"), families, "node"
    ).possible
    texts = _fetch_texts(
        materialize(prefiltered_nodes.join(families, "node", "left_semi")), docs
    )
    cores = materialize(find_cores(members, materialize_as_parquet(texts), similarity))

    memberships = materialize(
        families.join(cores.select("node", "copies"), "node", "left").select(
            *("node", "n_bytes", "family"),
            *aliased_columns(
                inner_in="if(copies IS NULL, buckets, array_append(buckets, family))"
            ),
        )
    )
    estimated_bytes = fixed_width_bytes(n_members, similarity.n_bands + 6)
    with_memberships = join_lookup(
        nodes, memberships.drop("n_bytes"), "node", "left", table_bytes=estimated_bytes
    )
    assigned_nodes = with_memberships.withColumns(
        column_map(
            bands="array_prepend(bands, coalesce(family, xxhash64(node, 'alone')))",
            inner_in="coalesce(inner_in, array())",
        )
    )
    inner_sizes = _compute_bucket_sizes(memberships, "inner_in").toDF(
        "bucket", "n_inner", "inner_bytes"
    )
    return (
        materialize_as_parquet(assigned_nodes.drop("family")),
        buckets.union(family_buckets).join(inner_sizes, "bucket", "left").fillna(0),
        get_core_links(cores),
    )


def _tiles(
    nodes: DataFrame, buckets: DataFrame, blocks: BlockConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each block with the sketches of its `members`, and the tiles of multi-block buckets.

    The first `n_outer` blocks of a bucket hold its non-inner members.
    """
    entries = nodes.selectExpr(
        "node", "inner_in", "posexplode(bands) AS (band, bucket)"
    ).select(
        "node",
        "band",
        "bucket",
        *aliased_columns(is_inner="array_contains(inner_in, bucket)"),
    )
    n_outer = blocks.needed("n_nodes - n_inner", "n_bytes - inner_bytes")
    n_blocks = f"{n_outer} + {blocks.needed('n_inner', 'inner_bytes')}"
    block_counts = materialize(
        buckets.select(
            "bucket", *aliased_columns(n_outer=n_outer, n_blocks=n_blocks)
        ).filter("n_outer > 0")
    )
    block_expr = """if(is_inner,
        n_outer + pmod(xxhash64(node), n_blocks - n_outer), pmod(xxhash64(node), n_outer))"""
    block_assignments = materialize_as_parquet(
        join_lookup(
            prefilter_by_key(entries, block_counts, "bucket").possible,
            block_counts,
            "bucket",
        ).withColumns(column_map(block=block_expr, is_crowded="n_blocks > 1"))
    )
    sketches = prefilter_by_key(
        nodes.select("node", "bands", "minhash"), block_assignments, "node"
    ).possible
    block_members = (
        block_assignments.join(sketches, "node")
        .groupBy(*BLOCK_KEY)
        .agg(
            *aliased_columns(
                members="collect_list(struct(node, block, bands, minhash))"
            )
        )
    )
    multi_block_tiles = (
        block_assignments.filter("is_crowded AND block < n_outer")
        .select(*BLOCK_KEY, "n_blocks")
        .distinct()
        .repartition(nodes.sparkSession.sparkContext.defaultParallelism, *BLOCK_KEY)
        .select(
            *BUCKET_KEY,
            *aliased_columns(
                low="block", high="explode(sequence(block, n_blocks - 1))"
            ),
        )
    )
    return block_members, multi_block_tiles


def _find_candidates(
    block_members: DataFrame, multi_block_tiles: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes (by block) and multi-block tiles with a candidate pair after pruning."""
    pruned = map_tiles(
        block_members,
        multi_block_tiles,
        partial(_prune_pairs, similarity=similarity),
        _SUSPECTS,
    )
    tile_and_node_expr = """inline(array(
        named_struct('low', low, 'high', high, 'node', bigint(NULL)),
        named_struct('low', block, 'high', block, 'node', node)))"""
    tiles_and_nodes = materialize_as_parquet(
        pruned.selectExpr(*BUCKET_KEY, tile_and_node_expr)
        .filter("is_crowded OR node IS NOT NULL")
        .distinct()
    )
    candidates = tiles_and_nodes.filter("node IS NOT NULL").select(
        "node", *BUCKET_KEY, *aliased_columns(block="low")
    )
    return candidates, tiles_and_nodes.filter("node IS NULL").select(*TILE_KEY)


def _attach_candidate_texts(
    suspects: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Rebuild the blocks from only the candidate nodes in `suspects`, with their texts attached."""
    block_keys_expr = f"collect_list(struct({', '.join(BLOCK_KEY)}))"
    sketches = nodes.select("node", "fingerprint", "bands", "minhash", "copies")
    candidate_nodes = materialize(
        suspects.groupBy("node")
        .agg(*aliased_columns(places=block_keys_expr))
        .join(prefilter_by_key(sketches, suspects, "node").possible, "node")
    )
    return (
        _fetch_texts(candidate_nodes, docs)
        .selectExpr("node", "bands", "minhash", "copies", "text", "inline(places)")
        .groupBy(*BLOCK_KEY)
        .agg(
            *aliased_columns(
                members="collect_list(struct(node, block, bands, minhash, copies, text))"
            )
        )
    )


def _fetch_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto `nodes` by `fingerprint`. `nodes` should already be materialized."""
    texts = docs.select(*aliased_columns(fingerprint=_FINGERPRINT, text="string(text)"))
    # Duplicates are dropped map-side before the shuffle, and the join reuses that partitioning.
    distinct_texts = prefilter_by_key(
        texts, nodes, "fingerprint"
    ).possible.dropDuplicates(["fingerprint"])
    return distinct_texts.join(nodes, "fingerprint")


def _prune_pairs(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in batches:
        tiles = _TileBatch(batch)
        is_candidate = np.zeros(len(tiles.members), bool)
        for a, b in tiles.plausible_pairs(similarity):
            is_candidate[a] = is_candidate[b] = True
        candidates = batch.select(TILE_KEY).take(tiles.tile_of[is_candidate])
        for name in ("node", "block"):
            candidates = candidates.append_column(
                name, tiles.members.field(name).filter(is_candidate)
            )
        yield candidates


def _verify_pairs(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in batches:
        tiles = _TileBatch(batch)
        nodes, copies = (
            tiles.members.field(name).to_numpy() for name in ("node", "copies")
        )
        hashes, offsets = similarity.shingles(tiles.members.field("text"))
        for a, b in tiles.plausible_pairs(similarity):
            jaccard = np.empty(len(a))
            tile_ids, starts = np.unique(tiles.tile_of[a], return_index=True)
            for tile, pairs in zip(tile_ids, map(slice, starts, [*starts[1:], len(a)])):
                start, stop = tiles.offsets[tile : tile + 2]
                local_indices = a[pairs] - start, b[pairs] - start
                jaccard[pairs] = exact_jaccard(
                    hashes, offsets[start : stop + 1], *local_indices
                )

            a, b = (indices[jaccard >= similarity.threshold] for indices in (a, b))
            n_links = np.zeros(len(nodes), np.int64)
            np.add.at(n_links, np.concatenate([a, b]), copies[np.concatenate([b, a])])
            roots = nodes[find_connected_components(len(nodes), a, b)]
            links = pa.record_batch({"node": nodes, "root": roots, "n_links": n_links})
            yield links.filter(n_links > 0)


def _merge_links(links: Batches) -> Batches:
    """Combine each node's rows across tiles, preserving its total link count and connectivity."""

    def merge_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        node, root, n_links = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        nodes, node_indices = np.unique(node, return_inverse=True)
        totals = np.zeros(len(nodes), np.int64)
        np.add.at(totals, node_indices, n_links)
        roots = nodes[
            find_connected_components(
                len(nodes), node_indices, np.searchsorted(nodes, root)
            )
        ]
        return pa.record_batch({"node": nodes, "root": roots, "n_links": totals})

    buffer, n_buffered = [], 0
    for batch in filter(len, links):
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _LINKS_PER_FOLD:
            yield merge_batches(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield merge_batches(buffer)


class _TileBatch:
    """A batch of tiles flattened into one member array, with each tile's low block first."""

    def __init__(self, batch: pa.RecordBatch):
        members, self.offsets = unnest(batch["members"])
        self.tile_of = np.repeat(np.arange(len(batch)), np.diff(self.offsets))
        self.members = members.take(
            np.lexsort((members.field("block").to_numpy(), self.tile_of))
        )
        low, high, self._band = (
            batch[name].to_numpy()[self.tile_of] for name in ("low", "high", "band")
        )

        # Pair each member with later members of its own block, or with the tile's whole high block.
        is_low = self.members.field("block").to_numpy() == low
        high_starts = self.offsets[:-1] + np.diff(
            lengths_to_offsets(is_low)[self.offsets]
        )
        next_indices = np.arange(1, len(members) + 1)
        self._first_partner = np.where(
            low == high, next_indices, high_starts[self.tile_of]
        )
        self._n_partners = (
            self.offsets[self.tile_of + 1] - self._first_partner
        ) * is_low

    def plausible_pairs(
        self, similarity: SimilarityConfig
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the member pairs that pass pruning, in bounded chunks ordered by tile."""
        n_members = len(self.members)
        minhash = b"".join(self.members.field("minhash").to_numpy(zero_copy_only=False))
        sketches = Sketches(
            self.members.field("bands")
            .flatten()
            .to_numpy()
            .reshape(n_members, -1)
            .copy("F"),
            np.frombuffer(minhash, np.uint8).reshape(n_members, -1),
        )
        for start, stop in iter_chunk_bounds(
            lengths_to_offsets(self._n_partners), _PAIRS_PER_STEP
        ):
            counts = self._n_partners[start:stop]
            a = np.repeat(np.arange(start, stop), counts)
            b = concat_ranges(self._first_partner[start:stop], counts)
            yield similarity.plausible_pairs(sketches, a, b, self._band[a])
