"""Ingestion jobs for uploaded customer files and contact changes, plus the warehouse audit."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.columns import CUSTOMER_COLUMNS
from campaign_engine.frames import run_concurrently
from campaign_engine.functions.sql import column_map, aliased_columns
from campaign_engine.operators import audit, uploads, upserts
from campaign_engine.operators.joins import join_lookup
from campaign_engine.plans.stages import StageTracker
from campaign_engine.sources.change_log import ChangeLog
from campaign_engine.sources.keyed_state import (
    KEYS_PER_SCAN,
    KeyedState,
    filter_by_values,
)
from campaign_engine.sources.schemas import CONTACT_SCHEMA, CUSTOMERS_SCHEMA
from campaign_engine.sources.tables import replace_table
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.workspace import materialize

_STARTING_BATCH = 0


class UploadStore:
    """Deduplicated uploads: valid lines are typed in `loaded`, invalid ones go to `quarantine`.

    Lines are keyed by file name and line number. A redelivered line supersedes the stored version
    only if it is both newer and different; otherwise it is skipped.

    The cost of a load depends only on its own files. `files` indexes which loads contain lines of
    each file, so a new file requires no scan of stored lines. A redelivered file scans only the
    loads that contain it, which are sorted by file, with the file name filter pushed down.
    """

    _DIGEST = {"text_digest": "string"}
    _FILES = {"file_name": "string", "load": "int"}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        valid_schema = uploads.VALID_LINES_SCHEMA | self._DIGEST
        rejected_schema = uploads.REJECTED_LINES_SCHEMA | self._DIGEST
        self.loaded = ChangeLog(spark, f"{folder}/loaded", valid_schema)
        self.quarantine = ChangeLog(spark, f"{folder}/quarantine", rejected_schema)
        self.files = KeyedState(spark, f"{folder}/files", self._FILES, key="file_name")
        self.report_path = f"{folder}/load_report"

    def load(self, lines: DataFrame) -> DataFrame:
        """Append new or changed lines and return the load report for their files."""
        hashed_df = lines.distinct().withColumns(
            column_map(text_digest="md5(line_text)")
        )
        parsed_df = materialize(uploads.parse_lines(hashed_df))
        existing_df = self._latest_of(parsed_df).select(
            *uploads.LINE_KEY,
            *aliased_columns(stored_at="exported_at", stored_digest="text_digest"),
        )
        is_update = "exported_at > stored_at AND text_digest != stored_digest"
        changes = materialize(
            parsed_df.join(existing_df, uploads.LINE_KEY, "left")
            .filter(f"stored_at IS NULL OR ({is_update})")
            .repartitionByRange(*uploads.LINE_KEY)
            .sortWithinPartitions(*uploads.LINE_KEY)
        )
        load_id = self._n_loads()
        *_, report = run_concurrently(
            self.spark,
            partial(self.loaded.write, changes.filter(uploads.IS_VALID), load_id),
            partial(
                self.quarantine.write,
                changes.filter(f"NOT {uploads.IS_VALID}"),
                load_id,
            ),
            partial(
                replace_table, uploads.load_report(lines, parsed_df), self.report_path
            ),
        )
        self._record_files()
        return report

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        """Return the stored lines with their status, optionally filtered by `file_name` in `files`.

        Customer columns are null for rejected lines.
        """
        if files is None:
            latest_df = _latest_lines(
                _union_valid_and_rejected(self.loaded.read(), self.quarantine.read())
            )
        else:
            latest_df = self._latest_of(files)
        return latest_df.select(*uploads.LINE_KEY, "status", *CUSTOMER_COLUMNS)

    def _latest_of(self, files: DataFrame) -> DataFrame:
        """Return the latest stored version of each line in `files`.

        Loads interrupted before being indexed may contain any file, so they are always scanned.
        """
        file_names_df = materialize(files.select("file_name").distinct())
        index_entries = self.files.lookup(file_names_df).join(
            file_names_df, "file_name", "left_semi"
        )
        load_ids = [
            load_id for (load_id,) in index_entries.select("load").distinct().collect()
        ]
        load_ids += range(self.files.n_batches(), self._n_loads())
        versions = self._lines_of_loads(*load_ids)
        if not load_ids:
            return versions
        file_names = [
            name for (name,) in file_names_df.limit(KEYS_PER_SCAN + 1).collect()
        ]
        if len(file_names) > KEYS_PER_SCAN:
            return _latest_lines(
                join_lookup(versions, file_names_df, "file_name", "left_semi")
            )
        return _latest_lines(filter_by_values(versions, "file_name", file_names))

    def _record_files(self) -> None:
        for load_id in range(self.files.n_batches(), self._n_loads()):
            file_names_df = self._lines_of_loads(load_id).select("file_name").distinct()
            self.files.write(
                file_names_df.withColumns(column_map(load=str(load_id))), load_id
            )

    def _lines_of_loads(self, *load_ids: int) -> DataFrame:
        return _union_valid_and_rejected(
            self.loaded.read_batches(*load_ids), self.quarantine.read_batches(*load_ids)
        )

    def _n_loads(self) -> int:
        return max([*self.loaded.batches(), *self.quarantine.batches()], default=-1) + 1


class CustomerTable:
    """Customer table that keeps the latest valid uploaded line for each customer.

    Each row tracks its source line, so upserts are idempotent and independent of file order.
    """

    _ORIGIN = {
        "exported_at": "timestamp_ntz",
        "source_file": "string",
        "line_no": "int",
    }

    def __init__(self, spark: SparkSession, folder: str):
        self.uploads = UploadStore(spark, f"{folder}/uploads")
        self.table = ChangeLog(
            spark,
            f"{folder}/customers",
            {**CUSTOMERS_SCHEMA, **self._ORIGIN, "merge_action": "string"},
            partial(
                upserts.merge_versions,
                key="customer_id",
                order=upserts.LATEST_LINE_ORDER,
            ),
        )
        self._applied = StageTracker(spark, folder)

    def start(self, customers: DataFrame) -> None:
        """Write the initial load if it does not already exist."""
        initial_df = customers.withColumns(
            column_map(**dict.fromkeys(self._ORIGIN, "NULL"))
        )
        self.table.write(upserts.mark_as_kept(initial_df), _STARTING_BATCH)

    def apply(self, lines: DataFrame, n_batches: int = 1) -> None:
        """Load `lines`, then merge all pending loads.

        Each load is hash-partitioned by file name into `n_batches` batches. Batches are committed
        separately, so completed ones survive a later failure.
        """
        self.uploads.load(lines)
        for load in self.uploads.loaded.batches():
            self._applied.run(
                f"load-{load}", partial(self._merge_load, load, n_batches)
            )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *CUSTOMER_COLUMNS, "merge_action", "source_file"
        )

    def _merge_load(self, load: int, n_batches: int) -> None:
        batch_column = column_map(batch=f"pmod(xxhash64(file_name), {n_batches:d})")
        valid_df = self.uploads.loaded.read_batches(load).withColumns(batch_column)
        for batch in range(n_batches):
            upsert = partial(self._upsert, valid_df.filter(f"batch = {batch}"))
            self._applied.run(f"load-{load}-batch-{batch}-of-{n_batches}", upsert)

    def _upsert(self, valid_lines: DataFrame) -> None:
        _write_change_batch(self.table, upserts.get_latest_lines(valid_lines))


class ContactTable:
    """Latest mailing record per customer. Late-arriving older records never replace newer ones."""

    _COLUMNS = {
        "enterprise_id": "bigint",
        "update_date": "timestamp_ntz",
        **CONTACT_SCHEMA,
    }

    def __init__(self, spark: SparkSession, path: str):
        self.table = ChangeLog(
            spark,
            path,
            {**self._COLUMNS, "merge_action": "string"},
            partial(
                upserts.merge_versions,
                key="enterprise_id",
                order=upserts.LATEST_CONTACT_ORDER,
            ),
        )

    def start(self, contacts: DataFrame) -> None:
        """Write the initial load if it does not already exist."""
        latest_df = upserts.get_latest_contacts(contacts)
        self.table.write(upserts.mark_as_kept(latest_df), _STARTING_BATCH)

    def apply(self, changes: DataFrame) -> None:
        """Upsert new contact records without reading the existing rows."""
        _write_change_batch(self.table, upserts.get_latest_contacts(changes))

    def read(self) -> DataFrame:
        return self.table.read()


def audit_warehouse(warehouse: Warehouse, path: str) -> DataFrame:
    """Validate the audience jobs' input schemas, then write counts of data quality issues."""
    headers, contacts, payments, adjustments, line_items, safelist = warehouse.open(
        "order_headers",
        "contact_records",
        "order_payments",
        "order_adjustments",
        "order_line_items",
        "email_safelist",
    )
    order_ids = {
        "order_payments": payments.select("order_id"),
        "order_adjustments": adjustments.select("original_order_id"),
        "order_line_items": line_items.select("order_id"),
    }
    findings = [
        audit.audit_orders(headers, contacts),
        audit.audit_orphaned_order_ids(headers, order_ids),
        audit.audit_contacts(contacts),
        audit.audit_safelist(safelist),
    ]
    return replace_table(reduce(DataFrame.union, findings), path)


def _union_valid_and_rejected(valid_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return valid_df.withColumns(column_map(status="'ok'")).unionByName(
        rejected_df, allowMissingColumns=True
    )


def _latest_lines(versions: DataFrame) -> DataFrame:
    return upserts.deduplicate_by_key(
        versions, ", ".join(uploads.LINE_KEY), "exported_at DESC"
    )


def _write_change_batch(table: ChangeLog, rows: DataFrame) -> None:
    table.write(
        upserts.mark_as_inserted(rows),
        max(table.batches(), default=_STARTING_BATCH) + 1,
    )
