"""Process block pairs (tiles) within each bucket without shuffling a block once per pair.

Almost every bucket has a single block, which forms its own tile. Blocks of skewed (`is_crowded`)
buckets are written once to shared storage, one Parquet row group per block. Tasks receive only the
locations of each tile's two blocks and read them directly. Shuffle and storage therefore scale
linearly with bucket size, even when the number of comparisons is quadratic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from campaign_engine.functions.sql import column_map, aliased_columns
from campaign_engine.llm.ragged import nest
from campaign_engine.sources import filesystem
from campaign_engine.workspace import materialize, new_run_folder

BUCKET_KEY = ("bucket", "band", "is_crowded")
BLOCK_KEY = (*BUCKET_KEY, "block")
TILE_KEY = (*BUCKET_KEY, "low", "high")

# A task's tiles form a square of up to this many blocks per side, which limits the number of
# distinct members it processes.
BLOCKS_PER_SIDE = 32

_MAX_TASKS = 2**20
_PARQUET_WRITE_OPTIONS = {
    "maxRecordsPerFile": 64,
    "parquet.block.row.count.limit": 1,
    "parquet.column.statistics.enabled": False,
}

Batches = Iterator[pa.RecordBatch]


def map_tiles(
    blocks: DataFrame,
    skewed_tiles: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of tiles, where each tile holds the `members` of both its blocks.

    `blocks` has the `BLOCK_KEY` columns and `members`. `skewed_tiles` lists the tiles to process
    in skewed buckets. A tile that references a missing block has no pairs and is skipped.
    """
    spark = blocks.sparkSession
    skewed_tiles = materialize(skewed_tiles)
    if n_tiles := skewed_tiles.count():
        blocks = materialize(blocks)
    single_block_tiles = blocks.filter("NOT is_crowded").withColumns(
        column_map(low="block", high="block")
    )
    results = single_block_tiles.select(*TILE_KEY, "members").mapInArrow(func, schema)
    if not n_tiles:
        return results

    folder, locations = _store(blocks.filter("is_crowded"))
    for side in ("low", "high"):
        side_locations = locations.withColumnsRenamed(
            {"block": side, "place": f"{side}_place"}
        )
        skewed_tiles = skewed_tiles.join(side_locations, [*BUCKET_KEY, side])
    grid_cols = column_map(
        row=f"low div {BLOCKS_PER_SIDE}", column=f"high div {BLOCKS_PER_SIDE}"
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, n_tiles // BLOCKS_PER_SIDE**2)
    sort_cols = (*BUCKET_KEY, *grid_cols, "low", "high")
    return results.union(
        skewed_tiles.withColumns(grid_cols)
        .repartitionByRange(min(n_tasks, _MAX_TASKS), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(lambda tiles: func(_load_tile_members(tiles, folder)), schema)
    )


def _store(blocks: DataFrame) -> tuple[str, DataFrame]:
    """Write blocks to a temporary folder and return its URI and each block's location (`place`)."""
    spark = blocks.sparkSession
    folder = new_run_folder(blocks.sparkSession, "intermediate")
    blocks.write.options(**_PARQUET_WRITE_OPTIONS).parquet(folder)
    filesystem.delete_on_exit(spark, folder)
    stored_blocks = spark.read.schema(blocks.select(*BLOCK_KEY).schema).parquet(folder)
    locations = stored_blocks.select(
        *BLOCK_KEY,
        *aliased_columns(place="struct(_metadata.file_name, _metadata.row_index)"),
    )
    return filesystem.qualify_path(spark, folder), materialize(locations)


def _load_tile_members(batches: Batches, folder: str) -> Batches:
    """Yield one batch per tile. Reads are cached as consecutive tiles usually share a low block."""
    fs, base_path = FileSystem.from_uri(folder)

    @lru_cache(2)
    def read_block(file_name: str, row_index: int) -> pa.Array:
        with fs.open_input_file(f"{base_path}/{file_name}") as source:
            row_group = pq.ParquetFile(source).read_row_group(
                row_index, ["members"], use_threads=False
            )
        (members,) = row_group["members"]
        return members.values

    for batch in batches:
        for row, tile in enumerate(batch.to_pylist()):
            sides = (
                ("low_place",)
                if tile["low"] == tile["high"]
                else ("low_place", "high_place")
            )
            members = pa.concat_arrays([read_block(**tile[side]) for side in sides])
            members_column = nest(members, np.array([0, len(members)]))
            yield batch.select(TILE_KEY).slice(row, 1).append_column(
                "members", members_column
            )
