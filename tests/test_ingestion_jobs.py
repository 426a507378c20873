"""Tests that loads and upserts are idempotent, order-independent and resumable."""

from datetime import datetime

import pytest

from campaign_engine.columns import BASE_SCORE
from campaign_engine.plans import ingestion
from campaign_engine.plans.ingestion import ContactTable, CustomerTable, UploadStore
from tests.support.comparing import collect_rows
from tests.support.failures import Interrupted, commit_marker_fragment, failing_before
from tests.support.scans import count_decoded_rows
from tests.support.warehouses import contact, customer, make_table_df, make_upload_lines


def line(customer_id, base_score):
    return f"{customer_id},{base_score},0,0,0,0,0,0,0,1,10.5,30,0"


# The malformed lines are synthetic test data.
OLDER_UPLOAD = make_upload_lines(
    "older.csv", 1, "customer_id,rest", line(1, 1.0), line(3, 1.0), "", "1;2"
)
NEWER_UPLOAD = make_upload_lines(
    "newer.csv", 2, line(1, 5.0), line(1, 6.0), line(4, 6.0), line(2, "six")
)

EXPECTED_MERGED_ROWS = [
    (1, 6.0, "updated", "newer.csv"),
    (2, 2.5, "kept", None),
    (3, 1.0, "inserted", "older.csv"),
    (4, 6.0, "inserted", "newer.csv"),
]


def test_reloading_file_is_idempotent(spark, tmp_path):
    store = UploadStore(spark, str(tmp_path))
    store.load(make_table_df(spark, "upload_lines", OLDER_UPLOAD))
    report_df = store.load(
        make_table_df(spark, "upload_lines", OLDER_UPLOAD + NEWER_UPLOAD + NEWER_UPLOAD)
    )
    assert report_df.columns == [
        "file_name",
        "n_read",
        "n_loaded",
        "n_rejected",
        "n_skipped",
    ]
    assert sorted(collect_rows(report_df)) == [
        ("newer.csv", 4, 3, 1, 0),
        ("older.csv", 5, 2, 1, 2),
    ]
    assert store.loaded.read().count() == 5
    rejected_df = store.quarantine.read().select("status", "line_text")
    assert sorted(collect_rows(rejected_df)) == [
        ("bad_feature", line(2, "six")),
        ("field_count", "1;2"),
    ]


def test_newer_upload_upserts_only_changed_lines(spark, tmp_path):
    store = UploadStore(spark, str(tmp_path))
    for day, second_line in enumerate(["1;2", "1;2", line(2, 3.0)], start=1):
        store.load(
            make_table_df(
                spark,
                "upload_lines",
                make_upload_lines("a.csv", day, line(1, 1.0), second_line),
            )
        )
    assert store.loaded.read().count() + store.quarantine.read().count() == 3
    stored_df = store.lines().select("line_no", "status", "customer_id")
    assert sorted(collect_rows(stored_df)) == [(1, "ok", 1), (2, "ok", 2)]


def test_load_reads_stored_lines_only_for_incoming_files(spark, tmp_path, monkeypatch):
    def make_upload_df(day, n_files, lines_per_file, prefix="bulk"):
        return spark.range(n_files * lines_per_file).selectExpr(
            f"concat('{prefix}', id % {n_files}) AS file_name",
            f"int(id div {n_files}) + 1 AS line_no",
            f"TIMESTAMP_NTZ '2026-05-0{day}' AS exported_at",
            f"concat(id div {n_files}, ',1.0,0,0,0,0,0,,,,,,') AS line_text",
        )

    store = UploadStore(spark, str(tmp_path))
    captured_dfs = []
    original_latest_lines = ingestion._latest_lines

    def spy_latest_lines(versions_df):
        if any(str(tmp_path) in path for path in versions_df.inputFiles()):
            captured_dfs.append(versions_df)
        return original_latest_lines(versions_df)

    monkeypatch.setattr(ingestion, "_latest_lines", spy_latest_lines)
    store.load(make_upload_df(1, n_files=100, lines_per_file=1000))
    store.load(make_upload_df(2, n_files=1, lines_per_file=10, prefix="bulk50-new"))
    assert captured_dfs == []

    store.load(make_upload_df(3, n_files=1, lines_per_file=1001))
    (versions_df,) = captured_dfs
    assert collect_rows(versions_df.groupBy("file_name").count()) == [("bulk0", 1000)]
    assert all("/000000-" in path for path in versions_df.inputFiles())
    assert count_decoded_rows(versions_df) <= 20_000
    assert collect_rows(store.loaded.read_batches(2).select("line_no")) == [(1001,)]


@pytest.mark.parametrize("table", ["quarantine/changes", "files/sorted"])
def test_retry_completes_interrupted_load(spark, tmp_path, monkeypatch, table):
    monkeypatch.setattr(ingestion, "KEYS_PER_SCAN", 1)
    lines_df = make_table_df(spark, "upload_lines", OLDER_UPLOAD + NEWER_UPLOAD)
    with failing_before(tmp_path, commit_marker_fragment(table, 0)), pytest.raises(
        Interrupted
    ):
        UploadStore(spark, str(tmp_path)).load(lines_df)
    store = UploadStore(spark, str(tmp_path))
    store.load(lines_df)
    assert (store.loaded.read().count(), store.quarantine.read().count()) == (5, 2)
    older_df = store.lines(lines_df.filter("file_name = 'older.csv'")).select(
        "line_no", "status"
    )
    assert sorted(collect_rows(older_df)) == [(2, "ok"), (3, "ok"), (5, "field_count")]


class TestCustomerTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = CustomerTable(spark, str(tmp_path))
        table.start(
            make_table_df(spark, "customer_signals", [customer(1), customer(2)])
        )
        return table

    @staticmethod
    def contents(table):
        columns = ("customer_id", BASE_SCORE, "merge_action", "source_file")
        return sorted(collect_rows(table.read().select(*columns)))

    def test_late_or_duplicate_file_does_not_overwrite_newer_values(self, spark, table):
        for lines in (NEWER_UPLOAD, OLDER_UPLOAD, OLDER_UPLOAD):
            table.apply(make_table_df(spark, "upload_lines", lines))
            table.table.snapshot()
        assert self.contents(table) == EXPECTED_MERGED_ROWS

    def test_interrupted_upsert_leaves_table_readable_and_resumes(
        self, spark, table, tmp_path
    ):
        lines_df = make_table_df(spark, "upload_lines", OLDER_UPLOAD + NEWER_UPLOAD)
        for marker in (commit_marker_fragment("customers/changes", 1), "batch-1-of-2"):
            with failing_before(tmp_path, marker), pytest.raises(Interrupted):
                table.apply(lines_df, n_batches=2)
            assert EXPECTED_MERGED_ROWS[1] in self.contents(table)
        resumed_table = CustomerTable(spark, str(tmp_path))
        resumed_table.apply(lines_df, n_batches=2)
        assert self.contents(resumed_table) == EXPECTED_MERGED_ROWS
        assert resumed_table.uploads.quarantine.read().count() == 2


def test_contact_upsert_handles_late_duplicate_and_replayed_changes(spark, tmp_path):
    def make_record(key, year, city):
        return contact(key, update_date=year and datetime(year, 1, 1), city=city)

    table = ContactTable(spark, str(tmp_path))
    table.start(
        make_table_df(
            spark,
            "contact_records",
            [make_record(key, 2024, "B") for key in range(1, 5)],
        )
    )
    changes = [
        make_record(1, 2023, "LATE"),
        make_record(2, 2024, "B"),
        make_record(3, None, "UNDATED"),
    ]
    changes += [make_record(4, 2024, "A"), make_record(5, 2020, "NEW")]
    for _ in range(2):
        table.apply(make_table_df(spark, "contact_records", changes))
        assert sorted(
            collect_rows(table.read().select("enterprise_id", "city", "merge_action"))
        ) == [
            (1, "B", "kept"),
            (2, "B", "kept"),
            (3, "UNDATED", "updated"),
            (4, "A", "updated"),
            (5, "NEW", "inserted"),
        ]
        table.table.snapshot()
