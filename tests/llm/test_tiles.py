from itertools import combinations_with_replacement

from campaign_engine.frames import create_local_df
from campaign_engine.llm.tiles import map_tiles
from campaign_engine.llm.workers import prepare_workers
from tests.llm.support import get_shuffle_schemas

BUCKET_SCHEMA = "bucket long, band int, is_crowded boolean"


def test_each_tile_receives_both_blocks_without_shuffling_members(spark):
    prepare_workers(spark)
    members = {block: [f"{block}a", f"{block}b"] for block in range(70) if block != 3}
    block_pairs = list(combinations_with_replacement(range(0, 70, 3), 2))
    blocks = [(1, 0, True, *block) for block in members.items()] + [
        (2, 0, False, 0, ["lone"])
    ]
    tiles_df = map_tiles(
        create_local_df(
            spark, blocks, f"{BUCKET_SCHEMA}, block long, members array<string>"
        ).coalesce(1),
        create_local_df(
            spark,
            [(1, 0, True, *pair) for pair in block_pairs],
            f"{BUCKET_SCHEMA}, low long, high long",
        ),
        lambda batches: batches,
        f"{BUCKET_SCHEMA}, low long, high long, members array<string>",
    )
    assert not any("members" in columns for columns in get_shuffle_schemas(tiles_df))
    expected = [
        (1, 0, True, low, high, members[low] + members[high] * (low != high))
        for low, high in block_pairs
        if 3 not in (low, high)
    ]
    assert sorted(map(tuple, tiles_df.collect())) == [
        *expected,
        (2, 0, False, 0, 0, ["lone"]),
    ]
