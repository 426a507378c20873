"""Test streaming jobs with out-of-order data, mid-batch failures and restarts.

All test data, including the malformed rows, is synthetic.
"""

import os
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from campaign_engine.functions.order_rules import DormancyRules
from campaign_engine.operators.bands import ScoreBands
from campaign_engine.session import STATE_ROWS_PER_FILE
from campaign_engine.sources.keyed_state import KeyedState
from campaign_engine.sources.synthetic import TRUE_MODEL
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.streaming.campaign_response import CampaignResponseJob
from campaign_engine.streaming.customer_value import CustomerValueJob
from campaign_engine.streaming.job import replay, read_folder_stream
from campaign_engine.streaming.suppression import SuppressionJob
from campaign_engine.streaming.upload_scores import UploadScoringJob
from tests.support.comparing import collect_rows
from tests.support.failures import commit_marker_fragment, failing_before
from tests.support.warehouses import (
    make_adjustment,
    make_arrow_table,
    contact,
    make_table_df,
    order,
    make_upload_lines,
)


class StreamFeeder:
    """Write input files to a job's landing folders and restart the job on each delivery.

    Each file gets an earlier modification time than the previous one.
    """

    def __init__(self, job, folder):
        self.job = job
        self.folder = folder
        self.numbers = count()
        for table in job.tables:
            (folder / table).mkdir()

    def deliver(self, **rows):
        for table, new_rows in rows.items():
            file_index = next(self.numbers)
            path = self.folder / table / f"{file_index}.parquet"
            pq.write_table(make_arrow_table(table, new_rows), path)
            mtime = datetime(2025 - file_index, 1, 1).timestamp()
            os.utime(path, (mtime, mtime))
        streams = (
            read_folder_stream(self.job.spark, str(self.folder / t), t)
            for t in self.job.tables
        )
        return sorted(collect_rows(self.job.catch_up(*streams)))

    def deliver_with_failure(self, table, **rows):
        """Fail the second micro-batch while it writes `table`, then restart the job."""
        with failing_before(self.folder, commit_marker_fragment(table, 1)):
            with pytest.raises(StreamingQueryException, match="Interrupted"):
                self.deliver(**rows)
        return self.deliver()


def test_upload_lines_are_scored_exactly_once_with_frozen_deciles(spark, tmp_path):
    bands = ScoreBands(tuple(edge / 100 for edge in range(1, 10)))
    job = UploadScoringJob(spark, str(tmp_path / "job"), lambda: (TRUE_MODEL, bands))
    feeder = StreamFeeder(job, tmp_path)
    lines = make_upload_lines(
        "a.csv", 1, "7,0,0,0,0,0,0,,,,,,", "too,short", "7,0,1,1,1,1,1,,,,,,"
    )
    feeder.deliver(upload_lines=lines[:2])
    new_model_and_bands = replace(TRUE_MODEL, intercept=9.0), ScoreBands((0.5,) * 9)
    feeder.job = UploadScoringJob(spark, job.folder, lambda: new_model_and_bands)
    scored = feeder.deliver_with_failure("quarantine/changes", upload_lines=lines)
    assert [(row[1], *row[4:]) for row in scored] == [
        (1, 8, "Suppress"),
        (3, 1, "Priority"),
    ]
    assert collect_rows(job.quarantine.read().select("line_no", "status")) == [
        (2, "field_count")
    ]


def seen(key, day):
    return contact(key, address="1 SHARED LN", loaded_at=datetime(2026, 1, day))


def days(suppressed_rows):
    return {key: suppressed_at.day for key, suppressed_at in suppressed_rows}


def test_late_rows_suppress_existing_residents_from_their_own_load_date(
    spark, tmp_path
):
    feeder = StreamFeeder(SuppressionJob(spark, str(tmp_path / "job")), tmp_path)
    assert feeder.deliver(contact_records=[seen(8, 20), seen(9, 21)]) == []
    after_late_rows = feeder.deliver(
        contact_records=[seen(key, key) for key in range(1, 5)]
    )
    assert days(after_late_rows) == {1: 4, 2: 4, 3: 4, 4: 4, 8: 20, 9: 21}


def test_address_threshold_spans_batches_and_late_rows_backdate_suppression(
    spark, tmp_path
):
    job = SuppressionJob(spark, str(tmp_path / "job"))
    feeder = StreamFeeder(job, tmp_path)
    assert (
        feeder.deliver(
            contact_records=[seen(1, 10), seen(2, 11), seen(3, 12), seen(3, 13)]
        )
        == []
    )
    new_records = [seen(4, 20), seen(5, 25)]
    suppressed = feeder.deliver_with_failure(
        "suppressed/sorted", contact_records=new_records
    )
    assert days(suppressed) == {1: 20, 2: 20, 3: 20, 4: 20, 5: 25}
    staff_order = order(
        1, 2, email_address="a@corp.example", loaded_at=datetime(2026, 1, 2)
    )
    after_late_rows = feeder.deliver(
        contact_records=[seen(6, 1), seen(5, 28)], order_headers=[staff_order]
    )
    assert days(after_late_rows) == {1: 12, 2: 2, 3: 12, 4: 20, 5: 25, 6: 12}
    lookup_keys_df = spark.sql(
        "SELECT explode(array(1, 5, 5, 99, NULL)) AS enterprise_id"
    )
    assert days(collect_rows(job.read_for(lookup_keys_df))) == {1: 12, 5: 25}


def test_cancellations_are_applied_once_regardless_of_arrival_order(spark, tmp_path):
    job = CustomerValueJob(
        spark, str(tmp_path / "job"), DormancyRules(date(2026, 6, 1))
    )
    feeder = StreamFeeder(job, tmp_path)
    recent_date = datetime(2026, 3, 1)
    older_date = datetime(2024, 12, 1)
    assert feeder.deliver(
        order_headers=[order(1, 7), order(2, 7, order_date=recent_date)],
        order_adjustments=[make_adjustment(3)],
    ) == [(7, 2, 0, Decimal(220), recent_date, "active")]
    expected = [
        (7, 1, 1, Decimal(110), older_date, "dormant"),
        (8, 0, 1, Decimal(0), None, None),
    ]
    assert expected == feeder.deliver_with_failure(
        "customers/sorted",
        order_headers=[order(3, 8)],
        order_adjustments=[make_adjustment(2)],
    )
    assert expected == feeder.deliver(
        order_adjustments=[make_adjustment(2), make_adjustment(1, "Refund")]
    )


def test_cancelling_older_order_preserves_last_order_date(spark, tmp_path):
    job = CustomerValueJob(
        spark, str(tmp_path / "job"), DormancyRules(date(2026, 6, 1))
    )
    feeder = StreamFeeder(job, tmp_path)
    order_dates = {key: datetime(2020 + key, 1, 1) for key in (1, 2, 3)}
    feeder.deliver(
        order_headers=[
            order(key, 7, order_date=day) for key, day in order_dates.items()
        ]
    )
    after_middle_cancelled = feeder.deliver(order_adjustments=[make_adjustment(2)])
    assert after_middle_cancelled == [(7, 2, 1, Decimal(220), order_dates[3], "lapsed")]
    assert job.values.entries().filter("restates").isEmpty()
    after_latest_cancelled = feeder.deliver(
        order_adjustments=[make_adjustment(2), make_adjustment(3)]
    )
    assert after_latest_cancelled == [(7, 1, 2, Decimal(110), order_dates[1], "lapsed")]


def test_restatement_is_skipped_until_newer_order_is_also_cancelled(spark, tmp_path):
    job = CustomerValueJob(
        spark, str(tmp_path / "job"), DormancyRules(date(2026, 6, 1))
    )
    feeder = StreamFeeder(job, tmp_path)
    first, second, third = (
        order(n, 7, order_date=datetime(2020 + n, 1, 1)) for n in (1, 2, 3)
    )
    # Add enough customers that later batches are compacted together but not with this one.
    feeder.deliver(
        order_headers=[first, second, *(order(key, key) for key in range(10, 60))]
    )
    after_one_cancelled = feeder.deliver(
        order_headers=[third], order_adjustments=[make_adjustment(2)]
    )
    assert after_one_cancelled[0] == (
        7,
        2,
        1,
        Decimal(220),
        third["order_date"],
        "lapsed",
    )
    assert job.values.entries().filter("restates").isEmpty()
    after_both_cancelled = feeder.deliver(
        order_headers=[order(4, 10)], order_adjustments=[make_adjustment(3)]
    )
    assert after_both_cancelled[0] == (
        7,
        1,
        2,
        Decimal(110),
        first["order_date"],
        "lapsed",
    )
    assert (
        after_both_cancelled[1][:4] == (10, 2, 0, Decimal(220))
        and len(job.values.folders()) == 2
    )
    assert (
        collect_rows(job.read_for(spark.sql("SELECT 7 AS enterprise_id")))
        == after_both_cancelled[:1]
    )


def test_late_arriving_earlier_order_backdates_conversion(spark, tmp_path):
    def make_end_of_day_order(order_id, key, day):
        return order(order_id, key, order_date=datetime(2026, 3, day, 23, 59))

    window = {
        "campaign_id": 1,
        "window_start": date(2026, 3, 2),
        "window_end": date(2026, 3, 9),
    }
    members = [{"campaign_id": 1, "enterprise_id": 7, "segment": "T"}] * 2
    job = CampaignResponseJob(
        spark,
        str(tmp_path / "job"),
        make_table_df(spark, "campaign_audiences", members),
        make_table_df(spark, "campaign_calendar", [window]),
    )
    feeder = StreamFeeder(job, tmp_path)
    initial_rows = feeder.deliver(
        order_headers=[
            make_end_of_day_order(1, 7, 9),
            make_end_of_day_order(2, 7, 10),
            make_end_of_day_order(3, 8, 5),
        ]
    )
    assert initial_rows == [(1, "T", date(2026, 3, 9), 1, 1, Decimal(110))]
    late_orders = [make_end_of_day_order(4, 7, 2), make_end_of_day_order(5, 7, 9)]
    assert feeder.deliver_with_failure("daily/changes", order_headers=late_orders) == [
        (1, "T", date(2026, 3, 2), 1, 1, Decimal(110)),
        (1, "T", date(2026, 3, 9), 2, 0, Decimal(220)),
    ]


@pytest.mark.parametrize("kind", ["suppression", "value", "response"])
def test_small_batch_reads_one_partition_per_state_table(
    spark, tmp_path, monkeypatch, kind
):
    session = spark.newSession()
    folder = str(tmp_path / "job")
    keys = range(1, 25)
    session.conf.set(STATE_ROWS_PER_FILE.key, "6")
    orders = [order(key << 20, key, order_date=datetime(2026, 3, key)) for key in keys]
    history = {"order_headers": orders}
    batch = {"order_headers": [orders[0] | {"order_id": 0}]}
    if kind == "suppression":
        job = SuppressionJob(session, folder)
        history = {"contact_records": map(contact, keys)}
        batch = {"contact_records": [contact(1)]}
    elif kind == "value":
        job = CustomerValueJob(session, folder, DormancyRules(date(2026, 6, 1)))
        batch = {"order_adjustments": [make_adjustment(1 << 20)]}
    else:
        sends = [
            {
                "campaign_id": key,
                "enterprise_id": key,
                "segment": "T",
                "channel": "mail",
            }
            | dict.fromkeys(["window_start", "window_end"], date(2026, 3, key))
            for key in keys
        ]
        tables = (
            make_table_df(session, f"campaign_{n}", sends)
            for n in ("audiences", "calendar")
        )
        job = CampaignResponseJob(session, folder, *tables)
    feeder = StreamFeeder(job, tmp_path)
    feeder.deliver(**history)
    state_partitions = {
        str(path) for path in tmp_path.glob("job/*/sorted/*/hash_range=*")
    }

    partition_counts = []
    original_lookup = KeyedState.lookup

    def spy_lookup(state, *args, **kwargs):
        result_df = original_lookup(state, *args, **kwargs)
        scanned_dirs = {
            os.path.dirname(urlparse(uri).path) for uri in result_df.inputFiles()
        }
        partition_counts.append(len(state_partitions & scanned_dirs))
        return result_df

    monkeypatch.setattr(KeyedState, "lookup", spy_lookup)
    monkeypatch.setattr(job, "read", lambda: session.range(0))
    feeder.deliver(**batch)
    assert len(state_partitions) >= 4 and max(partition_counts) == 1


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_streams_all_rows_in_multiple_batches(spark, tmp_path, n_files):
    skus_df = spark.range(0, 30, numPartitions=n_files).selectExpr("string(id) AS sku")
    skus_df.write.parquet(str(tmp_path / "subscription_skus.parquet"))
    stream_df = replay(
        Warehouse(spark, tmp_path), "subscription_skus", ["sku"], f"{tmp_path}/staging"
    )
    batch_sizes = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert batch_sizes == [10, 10, 10]
    assert (tmp_path / "staging").exists() == (n_files == 1)
