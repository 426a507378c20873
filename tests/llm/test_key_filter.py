import pytest

from campaign_engine.frames import create_local_df
from campaign_engine.llm.key_filter import prefilter_by_key
from campaign_engine.session import BROADCAST_BYTES
from tests.llm.support import get_shuffle_schemas


@pytest.mark.parametrize(
    ("limit", "fewest_extra", "most_extra"),
    [(BROADCAST_BYTES.default, 0, 100), (2_000, 1_000, 9_000), (-1, 18_000, 18_000)],
    ids=["roomy", "crowded", "full"],
)
def test_no_false_negatives_at_any_filter_size(spark, limit, fewest_extra, most_extra):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, limit)
    splits = prefilter_by_key(session.range(20_000), session.range(0, 20_000, 10), "id")
    candidates, unmatched = (df.toArrow()["id"].to_pylist() for df in splits)
    assert sorted(candidates + unmatched) == list(range(20_000))
    assert all(key % 10 for key in unmatched)
    assert fewest_extra <= len(candidates) - 2_000 <= most_extra


@pytest.mark.parametrize(("keys", "n_possible"), [(["a", "a", None], 2), ([], 0)])
def test_preserves_rows_without_shuffling_and_never_matches_null_keys(
    spark, keys, n_possible
):
    rows = [("a", 1), ("a", 1), ("", 2), (None, 3)]
    splits = prefilter_by_key(
        create_local_df(spark, rows, "key string, payload int"),
        create_local_df(spark, [(key,) for key in keys], "key string"),
        "key",
    )
    assert not any(
        "payload" in columns for columns in get_shuffle_schemas(splits.possible)
    )
    candidates, unmatched = (
        list(map(tuple, df.orderBy("payload").collect())) for df in splits
    )
    assert (candidates, unmatched) == (rows[:n_possible], rows[n_possible:])
