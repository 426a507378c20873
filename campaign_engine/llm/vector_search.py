"""Exact top-k search over integer vectors, with one KD-tree per shard.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. The trees
are written once to shared storage, grouped into partitions called lanes. Each task holds one query
block and reads the trees of one lane in turn, using every query's current kth-best score to prune
the next tree. The search therefore never shuffles a tree, and a task emits only k results per query.

Bounding-box pruning works well when the vectors have low intrinsic dimensionality. Otherwise most
leaves are scanned and the cost matches blocked matrix multiplication. Results are exact either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from campaign_engine.errors import ConfigurationError
from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.llm.kd_tree import (
    MAX_ID,
    InnerProduct,
    KdTree,
    TopKResults,
    Metric,
)
from campaign_engine.llm.ragged import unnest
from campaign_engine.llm.workers import prepare_workers
from campaign_engine.operators.ordering import window_clause
from campaign_engine.sources import filesystem
from campaign_engine.workspace import (
    materialize,
    materialize_as_parquet,
    new_run_folder,
)

_MATCHES_SCHEMA = "query_id long, vec_id long, score long"
_MAX_TASKS = 2**20


@dataclass(frozen=True)
class SearchConfig:
    """Top-k search settings.

    A shard holds about `shard_values` vector components, and a query block a quarter as many. A
    task searches up to `shards_per_task` trees, which limits recomputation after executor loss.
    """

    k: int = 20
    metric: Metric = InnerProduct
    skip_own_id: bool = True
    shard_values: int = 2**20
    leaf_size: int = 256
    shards_per_task: int = 256

    def __post_init__(self) -> None:
        if min(self.k, self.shard_values, self.leaf_size, self.shards_per_task) < 1:
            raise ConfigurationError("A search needs k and sizes of 1 or more.")


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return `vec_id` and an integer `vector` of floor(scale * x) for each x in `embedding`.

    Rows whose embedding is null or has a null or non-finite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), FALSE))"
    )
    vector_expr = (
        f"transform(embedding, x -> floor({literal(float(scale))} * double(x)))"
    )
    return embeddings.filter(is_finite).select(
        "vec_id", *aliased_columns(vector=vector_expr)
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return up to k best candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`. Ties are broken by the smaller id. Rows with
    a null id, vector or component are dropped. Duplicate ids are deduplicated by keeping the
    minimum vector. Shorter vectors, including empty ones, are zero-padded. Scores are clamped to
    the 64-bit range. If either input is empty, the result is empty.
    """
    spark = queries.sparkSession
    prepare_workers(spark)
    queries, candidates = materialize_as_parquet(
        _deduplicate_vectors(queries)
    ), _filter_valid_vectors(candidates)
    (n_queries, query_width), (n_candidates, candidate_width) = (
        df.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
        for df in (queries, candidates)
    )
    width = max(query_width, candidate_width)
    # Each query also needs memory for its top-k results and a row of scores for the current leaf.
    block_rows = max(
        1, search.shard_values // max(4 * width, 4 * search.k, search.leaf_size)
    )
    n_blocks = max(1, -(-n_queries // block_rows))
    n_shards = max(1, -(-n_candidates * width // search.shard_values))

    # With few query blocks, search several lanes in parallel to keep the cluster fully utilised.
    cores_per_block = -(-spark.sparkContext.defaultParallelism // n_blocks)
    n_lanes = max(
        min(cores_per_block, n_shards), -(-n_shards // search.shards_per_task)
    )

    folder = new_run_folder(spark, "intermediate")
    trees_df = (
        _deduplicate_vectors(candidates)
        .withColumns(column_map(shard=f"pmod(xxhash64(vec_id), {n_shards})"))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _build_shard_tree(shard, width, search),
            "shard long, tree binary",
        )
        .select("tree", *aliased_columns(lane=f"shard % {n_lanes}"))
    )
    trees_df.write.option("maxRecordsPerFile", 1).parquet(folder, partitionBy="lane")
    filesystem.delete_on_exit(spark, folder)

    partition_id = expr(f"int((block * {n_lanes} + lane) % {_MAX_TASKS})")
    search_partition = partial(
        _search_lanes,
        folder=filesystem.qualify_path(spark, folder),
        width=width,
        search=search,
    )
    return materialize(
        queries.groupBy(
            *aliased_columns(block=f"pmod(xxhash64(vec_id, 1), {n_blocks})")
        )
        .agg(*aliased_columns(queries="collect_list(struct(vec_id, vector))"))
        .withColumns(column_map(lane=f"explode(sequence(0L, {n_lanes - 1}L))"))
        .repartitionById(min(n_blocks * n_lanes, _MAX_TASKS), partition_id)
        .mapInArrow(search_partition, _MATCHES_SCHEMA)
        .withColumns(
            column_map(
                rank=f"row_number() {window_clause(['query_id'], 'score DESC, vec_id')}"
            )
        )
        .filter(f"rank <= {search.k}")
        .select("query_id", "rank", "vec_id", "score")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_df.select(
        *aliased_columns(
            vec_id="bigint(vec_id)", vector="CAST(vector AS array<bigint>)"
        )
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(*aliased_columns(vector="min(vector)"))
    )


def _build_shard_tree(shard: pa.Table, width: int, search: SearchConfig) -> pa.Table:
    points = _to_matrix(shard["vector"].combine_chunks(), width)
    tree = KdTree.build(shard["vec_id"].to_numpy(), points, search.leaf_size)
    return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})


def _search_lanes(
    batches: Iterator[pa.RecordBatch], folder: str, width: int, search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, lane in zip(
            batch["queries"], batch["lane"].to_pylist(), strict=True
        ):
            query_ids, vectors = block.values.flatten()
            query_ids = query_ids.to_numpy()
            vectors = _to_matrix(vectors, width)
            results = TopKResults(
                np.full(len(query_ids), -np.inf),
                np.full(len(query_ids), MAX_ID),
                search.k,
            )
            for tree in _load_lane_trees(folder, lane):
                results.widen(tree.exact_type(vectors))
                tree.search(
                    vectors,
                    query_ids if search.skip_own_id else None,
                    results,
                    search.metric,
                )
            query_indices, vec_ids, scores = results.won()
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_indices],
                    "vec_id": vec_ids,
                    "score": scores,
                }
            )


def _load_lane_trees(folder: str, lane: int) -> Iterator[KdTree]:
    """Yield the KD-trees stored for a lane.

    The lane's partition directory is absent if all its shards are empty, but `folder` must exist.
    """
    fs, base_path = FileSystem.from_uri(folder)
    if fs.get_file_info(base_path).type == FileType.NotFound:
        raise ConfigurationError(f"An executor cannot reach {folder}.")
    for file in fs.get_file_info(
        FileSelector(f"{base_path}/lane={lane}", allow_not_found=True)
    ):
        if file.base_name.startswith("part-"):
            with fs.open_input_file(file.path) as source:
                serialized_trees = pq.ParquetFile(source).read(use_threads=False)[
                    "tree"
                ]
            yield from map(KdTree.from_bytes, serialized_trees.to_pylist())


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack the vectors into a zero-padded matrix of the narrowest integer dtype that fits."""
    values, offsets = unnest(vectors)
    values = values.to_numpy()
    signed_bound = min(int(values.min(initial=-1)), -1 - int(values.max(initial=0)))
    matrix = np.zeros((len(vectors), width), np.min_scalar_type(signed_bound))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix
