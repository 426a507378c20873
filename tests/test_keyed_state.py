"""Tests that keyed state is exact and that batch cost scales with key count, not history size."""

import random
from collections import Counter
from datetime import date

import pytest

from campaign_engine.errors import InputError
from campaign_engine.frames import create_local_df, run_concurrently
from campaign_engine.functions.order_rules import DormancyRules
from campaign_engine.functions.sql import aliased_columns
from campaign_engine.session import (
    MAX_LOOKUP_KEYS,
    STATE_BATCHES_RETAINED,
    STATE_ROWS_PER_FILE,
)
from campaign_engine.sources import keyed_state
from campaign_engine.sources.keyed_state import PAGE_ROWS, KeyedState
from campaign_engine.streaming.customer_value import CustomerValueJob
from campaign_engine.streaming.suppression import SuppressionJob
from tests.support.comparing import collect_rows
from tests.support.failures import Interrupted, commit_marker_fragment, failing_before
from tests.support.scans import count_decoded_rows

SCHEMA = {"key": "bigint", "n": "bigint"}
BATCH_KEYS = 1_000
HISTORY_SIZE = 150_000


def add_up(rows):
    return rows.groupBy("key").agg(*aliased_columns(n="sum(n)"))


def make_state_df(spark, rows):
    return create_local_df(spark, rows, "key bigint, n bigint")


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(STATE_ROWS_PER_FILE.key, "500")
    return session


def test_lookup_across_runs_folders_and_scans_matches_expected_sums(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_state, "KEYS_PER_SCAN", 7)
    monkeypatch.setattr(keyed_state, "ROWS_SCANNED_PER_KEY", 1)
    rng, totals = random.Random(0), Counter()
    state = KeyedState(session, str(tmp_path), SCHEMA, "key", add_up)
    for batch_id, size in enumerate([4000, 0, 300, 20, 20]):
        rows = [
            (rng.choice([None, 0, rng.randrange(900)]), batch_id + 1)
            for _ in range(size)
        ]
        state.write(make_state_df(session, rows), batch_id)
        for key, n in rows:
            totals[key] += n
    assert len(state.folders()) == 3 and dict(collect_rows(state.read())) == totals

    lookup_keys = [None, -5, *range(20)]
    expected = {key: totals[key] for key in lookup_keys if key in totals}
    keys_df = make_state_df(session, [(key, 0) for key in lookup_keys * 2])
    assert dict(collect_rows(add_up(state.lookup(keys_df)))) == expected
    assert state.lookup(keys_df.limit(0)).isEmpty()
    session.conf.set(MAX_LOOKUP_KEYS.key, "3")
    assert dict(collect_rows(add_up(state.lookup(keys_df)))) == totals


def test_uncommitted_batch_is_ignored_and_retry_sees_same_prior_state(spark, tmp_path):
    state = KeyedState(spark, str(tmp_path), SCHEMA, "key", add_up)
    state.write(make_state_df(spark, [(1, 1)]), 0)
    with failing_before(tmp_path, commit_marker_fragment("sorted", 1)), pytest.raises(
        Interrupted
    ):
        state.write(make_state_df(spark, [(1, 100)]), 1)
    resumed_state = KeyedState(spark, str(tmp_path), SCHEMA, "key", add_up)
    for _ in range(2):
        resumed_state.write(make_state_df(spark, [(1, 2)]), 1)
    assert collect_rows(state.entries()) == [(1, 3)]
    assert collect_rows(
        resumed_state.lookup(make_state_df(spark, [(1, 0)]), before=1)
    ) == [(1, 1)]
    with pytest.raises(InputError, match="lacks batch 4"):
        resumed_state.write(make_state_df(spark, []), 5)


def test_write_targets_rows_per_file_and_splits_hot_key(session, tmp_path):
    state = KeyedState(session, str(tmp_path), SCHEMA, "key")
    skewed_df = session.range(0, 6000, numPartitions=8).selectExpr(
        "id * sign(id % 3) AS key", "1 AS n"
    )
    state.write(skewed_df, 0)
    rows_per_file = (
        state.entries()
        .groupBy(*aliased_columns(file="input_file_name()"))
        .count()
        .collect()
    )
    assert (
        len(rows_per_file) >= 12 and max(row["count"] for row in rows_per_file) <= 750
    )
    assert state.lookup(make_state_df(session, [(0, 0)])).count() == 2000


def test_lookup_returns_no_rows_for_keys_in_empty_ranges(session, tmp_path):
    state = KeyedState(session, str(tmp_path), SCHEMA, "key")
    state.write(make_state_df(session, [(0, 1)] * 3000), 0)
    missing_keys_df = make_state_df(session, [(key, 0) for key in range(1, 50)])
    assert state.lookup(missing_keys_df).isEmpty()
    assert collect_rows(
        add_up(state.lookup(missing_keys_df.union(make_state_df(session, [(0, 0)]))))
    ) == [(0, 3000)]


def list_stored_runs(path):
    return sorted(
        int(folder.name.split("-")[0]) for folder in path.glob("sorted/[0-9]*")
    )


@pytest.mark.parametrize(("kept", "left"), [(0, [2, 3]), (2, [1, 2, 3])])
def test_compacted_runs_are_deleted_once_no_retained_batch_reads_them(
    session, tmp_path, kept, left
):
    session.conf.set(STATE_BATCHES_RETAINED.key, str(kept))
    state = KeyedState(session, str(tmp_path), SCHEMA, "key", add_up)
    for batch_id in range(4):
        state.write(make_state_df(session, [(1, 1)]), batch_id)
    assert list_stored_runs(tmp_path) == left
    resumed_state = KeyedState(session, str(tmp_path), SCHEMA, "key", add_up)
    assert collect_rows(resumed_state.read()) == [(1, 4)]
    assert collect_rows(
        resumed_state.lookup(make_state_df(session, [(1, 0)]), before=3)
    ) == [(1, 3)]
    for reader in (state, resumed_state):
        with pytest.raises(InputError, match="is gone"):
            reader.entries(before=1)


def test_cleanup_retains_active_and_pre_restart_runs(session, tmp_path):
    session.conf.set(STATE_BATCHES_RETAINED.key, "1")
    KeyedState(session, str(tmp_path), SCHEMA, "key").write(
        make_state_df(session, [(0, 0)]), 0
    )
    resumed_state = KeyedState(session, str(tmp_path), SCHEMA, "key")
    for batch_id, size in enumerate([100, 0, 1, 1], start=1):
        resumed_state.write(
            make_state_df(session, [(key, batch_id) for key in range(size)]), batch_id
        )
    assert list_stored_runs(tmp_path) == [0, 1, 3, 4]
    assert Counter(n for _, n in collect_rows(resumed_state.read())) == {
        0: 1,
        1: 100,
        3: 1,
        4: 1,
    }


def make_address_records(ids_df, day):
    """Build one record per ID at a unique address. Each later day adds a new customer there."""
    return ids_df.selectExpr(
        f"id + {day - 1} * 100000000 AS enterprise_id",
        f"TIMESTAMP_NTZ '2026-01-0{day}' AS loaded_at",
        "concat(id, ' ELM ST') AS address",
        "FALSE AS blocks",
    )


def suppression_case(spark, folder, size):
    ids_df = spark.range(0, size, size // BATCH_KEYS)
    batch_df = (
        make_address_records(ids_df, 2)
        .union(make_address_records(ids_df, 3))
        .union(make_address_records(ids_df, 4))
    )
    job = SuppressionJob(spark, folder)
    return (
        job,
        make_address_records(spark.range(size), 1),
        batch_df,
        "count(*)",
        4 * BATCH_KEYS,
    )


def value_case(spark, folder, size):
    """Build a customer value test case with two orders per customer and a guest account.

    The incremental batch cancels a mix of customers' earlier and latest orders.
    """
    job = CustomerValueJob(spark, folder, DormancyRules(date(2026, 6, 1)))

    def make_events(placed_ids_df, cancelled_ids_df):
        orders_df = placed_ids_df.selectExpr(
            "id AS order_id",
            "if(id % 10 = 3, -1, id div 2) AS enterprise_id",
            "CAST(timestamp_seconds(1700000000 + id) AS timestamp_ntz) AS order_date",
            "10.00 AS merchandise_amount",
            "1.00 AS shipping_amount",
        )
        adjustments_df = cancelled_ids_df.selectExpr(
            "id AS original_order_id", "'Cancel' AS adjustment_type"
        )
        return job.events(orders_df, adjustments_df)

    history_df = make_events(spark.range(size), spark.range(7, size, 50))
    scattered_ids_df = spark.range(BATCH_KEYS).selectExpr(
        f"id * {size // BATCH_KEYS} + id % 2 AS id"
    )
    batch_df = make_events(spark.range(size, size + BATCH_KEYS), scattered_ids_df)
    return job, history_df, batch_df, "sum(n_cancelled)", size // 50 + BATCH_KEYS


@pytest.mark.parametrize(
    ("case", "n_lookups"), [(suppression_case, 1), (value_case, 5)]
)
def test_batch_cost_stays_bounded_with_10x_history(
    spark, tmp_path, monkeypatch, case, n_lookups
):
    lookup_calls = []
    original_lookup = KeyedState.lookup

    def spy_lookup(state, *args, **kwargs):
        lookup_calls.append((state, df := original_lookup(state, *args, **kwargs)))
        return df

    def measure_batch_cost(size):
        job, history_df, batch_df, metric_expr, expected = case(
            spark, f"{tmp_path}/{size}", size
        )
        state_tables = [
            table for table in vars(job).values() if isinstance(table, KeyedState)
        ]
        job.apply(history_df, 0)
        history_folders = state_tables[0].folders()
        job.apply(batch_df, 1)
        assert job.read().selectExpr(metric_expr).first()[0] == expected
        assert state_tables[0].folders()[-1:] == history_folders
        return sum(
            count_decoded_rows(df)
            for state, df in list(lookup_calls)
            if state in state_tables
        )

    monkeypatch.setattr(KeyedState, "lookup", spy_lookup)
    cost_1x, cost_10x = run_concurrently(
        spark,
        lambda: measure_batch_cost(HISTORY_SIZE),
        lambda: measure_batch_cost(10 * HISTORY_SIZE),
    )
    assert cost_10x <= n_lookups * BATCH_KEYS * PAGE_ROWS
    assert cost_10x < 2 * cost_1x
