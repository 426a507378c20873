"""Tests for warehouse tables, CSV files, saved models, change logs and synthetic customer data.

All file contents, including the malformed ones, are synthetic test data.
"""

import math
from dataclasses import replace
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from campaign_engine.columns import BASE_SCORE, CUSTOMER_COLUMNS, FEATURES, OUTCOME
from campaign_engine.errors import ConfigurationError, InputError, ModelError
from campaign_engine.frames import collect_bounded, create_local_df
from campaign_engine.functions.sql import aliased_columns
from campaign_engine.model import Bounds
from campaign_engine.operators.scoring import with_scores
from campaign_engine.sources import change_log, filesystem, model_store
from campaign_engine.sources.change_log import ChangeLog
from campaign_engine.sources.csv_files import read_customers, replace_csv
from campaign_engine.sources.schemas import (
    CUSTOMERS_SCHEMA,
    TABLE_SCHEMAS,
    conform_to_schema,
)
from campaign_engine.sources.synthetic import TRUE_MODEL, generate_customers
from campaign_engine.sources.tables import publish_table, read_table, replace_table
from campaign_engine.sources.upload_files import read_upload_lines
from campaign_engine.sources.warehouse import CatalogWarehouse, Warehouse
from campaign_engine.workspace import (
    materialize_as_parquet,
    new_run_folder,
    get_shared_folder,
)
from tests.support.comparing import assert_same_rows, read_csv_export, collect_rows
from tests.support.failures import Interrupted, commit_marker_fragment, failing_before
from tests.support.warehouses import EDGE_CASE_TEXTS


class TestWarehouse:
    def test_error_names_missing_table(self, spark, tmp_path):
        with pytest.raises(InputError, match="order_headers"):
            Warehouse(spark, tmp_path).open("order_headers")

    def test_error_names_missing_and_mistyped_columns(self, spark):
        df = spark.sql("SELECT 8 AS order_source")
        with pytest.raises(InputError, match="lacks required columns: order_id"):
            conform_to_schema(df, {"order_id": "bigint"}, "orders")
        with pytest.raises(InputError, match="order_source is int, not string"):
            conform_to_schema(df, {"order_source": "string"}, "orders")

    def test_casts_compatible_types_and_drops_extra_columns(self, spark):
        df = spark.sql("SELECT 'x' AS extra, 1 AS id, DATE '2025-01-01' AS seen")
        schema = {"id": "bigint", "seen": "timestamp_ntz"}
        assert dict(conform_to_schema(df, schema, "orders").dtypes) == schema

    def test_reads_tables_from_catalog(self, spark, tmp_path):
        for sku in ("old", "new"):
            replace_table(spark.sql(f"SELECT '{sku}' AS sku"), str(tmp_path))
            publish_table(spark, str(tmp_path), "default.subscription_skus")
        warehouse = CatalogWarehouse(spark, "default")
        assert collect_rows(warehouse["subscription_skus"]) == [("new",)]
        with pytest.raises(InputError, match=r"default\.order_headers"):
            warehouse.open("order_headers")


def test_replace_table_is_atomic_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    original_df = replace_table(spark.range(1), str(tmp_path))
    with failing_before(tmp_path, commit_marker_fragment("", 1)), pytest.raises(
        Interrupted
    ):
        replace_table(spark.range(9), str(tmp_path))
    assert collect_rows(read_table(spark, str(tmp_path))) == [(0,)]
    replace_table(original_df.selectExpr("id + 5 AS id"), str(tmp_path))
    assert collect_rows(read_table(spark, str(tmp_path))) == [(5,)]
    assert (tmp_path / "notes.txt").exists()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for file_name, n_lines in (("long.csv", 400), ("short.csv", 2)):
        (tmp_path / file_name).write_text(
            "".join(f"{file_name} {line_no}\r\n" for line_no in range(1, n_lines + 1))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines_df = read_upload_lines(session, str(tmp_path))
    assert lines_df.dtypes == list(TABLE_SCHEMAS["upload_lines"].items())
    rows = lines_df.collect()
    assert len(rows) == 402
    assert all(
        f"{row.file_name} {row.line_no}\r".endswith(f"/{row.line_text}") for row in rows
    )


class TestCsv:
    @settings(max_examples=4)
    @given(
        st.lists(
            st.text('",\\\r\n\t #é\0') | st.text() | st.none(),
            min_size=80,
            max_size=120,
        )
    )
    @example(EDGE_CASE_TEXTS)
    def test_free_text_round_trips(self, spark, tmp_path_factory, texts):
        rows = [(number, text, text) for number, text in enumerate(texts)]
        folder = tmp_path_factory.mktemp("csv") / "file"
        df = create_local_df(spark, rows, "number int, inner string, last string")
        assert (
            sorted(collect_rows(replace_csv(df, str(folder), free_text=True))) == rows
        )
        assert [fields[1] for fields in read_csv_export(folder)[1]] == [
            text or "" for text in texts
        ]

    def test_resolves_customer_columns_by_name(self, spark, tmp_path):
        path = tmp_path / "customers.csv"
        header = f"my note,{','.join(reversed(FEATURES))},customer_id"
        path.write_text(f"{header}\r\nhi,0,0,0,0,1,2.5,a-1\r\n")
        customers_df = read_customers(spark, str(path))
        assert customers_df.columns == ["customer_id", *FEATURES]
        assert collect_rows(customers_df) == [("a-1", 2.5, 1, 0, 0, 0, 0)]

    @pytest.mark.parametrize("customer_id", [7, "a-7"])
    def test_preserves_parquet_id_type(self, spark, tmp_path, customer_id):
        path = tmp_path / "actuals.parquet"
        pq.write_table(pa.table({"customer_id": [customer_id], OUTCOME: [1]}), path)
        assert collect_rows(read_customers(spark, str(path), [OUTCOME])) == [
            (customer_id, 1)
        ]

    def test_rejects_missing_feature_column_or_file(self, spark, tmp_path):
        path = tmp_path / "customers.csv"
        path.write_text(f"customer_id,{','.join(FEATURES[1:])}\n")
        with pytest.raises(InputError, match=BASE_SCORE):
            read_customers(spark, str(path))
        with pytest.raises(InputError, match="No readable CSV"):
            read_customers(spark, str(tmp_path / "absent.csv"))

    @pytest.mark.parametrize("value", ["yes", "0.5", "1e10"])
    def test_rejects_malformed_value(self, spark, tmp_path, value):
        path = tmp_path / "customers.csv"
        path.write_text(f"customer_id,{OUTCOME}\n1,{value}\n")
        with pytest.raises(InputError, match=f"'{value}' in the column {OUTCOME}"):
            read_customers(spark, str(path), [OUTCOME])

    def test_parses_numeric_formats_without_losing_id_precision(self, spark, tmp_path):
        path = tmp_path / "customers.csv"
        path.write_text(
            f"customer_id,{OUTCOME}\n{2**62 + 1},1.0\n{2**62 + 3}.0,1e0\n5,\n"
        )
        customers_df = read_customers(spark, str(path), [OUTCOME], id_type="bigint")
        assert collect_rows(customers_df) == [(2**62 + 1, 1), (2**62 + 3, 1), (5, None)]

    def test_pandas_export_scores_match_source_table(self, spark, awkward, tmp_path):
        source_df = awkward["customer_signals"]
        path = str(tmp_path / "customers.csv")
        source_df.toArrow().to_pandas().to_csv(path, index=False)
        exported_df = read_customers(spark, path, id_type="bigint")
        scored_dfs = (with_scores(df, TRUE_MODEL) for df in (exported_df, source_df))
        assert_same_rows(
            *(
                collect_rows(df.select("customer_id", "predicted_score"))
                for df in scored_dfs
            )
        )

    def test_external_reader_sees_only_latest_export(self, spark, tmp_path):
        (tmp_path / "notes.txt").write_text("not ours")
        for size in (9, 2):
            replace_csv(spark.range(size), str(tmp_path))
        assert read_csv_export(tmp_path)[1] == [["0"], ["1"]]
        assert set(tmp_path.glob("*/*.csv")) == set(tmp_path.glob("current/*.csv"))
        assert (tmp_path / "notes.txt").exists() and list(
            tmp_path.glob("_earlier/*/*.csv")
        )

    def test_refuses_to_overwrite_unmanaged_folder(self, spark, tmp_path):
        (tmp_path / "current").mkdir()
        with pytest.raises(ConfigurationError, match="not written by this library"):
            replace_csv(spark.range(1), str(tmp_path))


class TestModelStore:
    def test_saved_model_round_trips(self, spark, tmp_path):
        bounds = dict.fromkeys(FEATURES, Bounds(None, 1 / 3))
        model = replace(TRUE_MODEL, bounds=bounds, n_rows=10, n_converters=2)
        model_store.save_models(spark, [model], str(tmp_path / "model"))
        assert model_store.load_model(spark, str(tmp_path / "model")) == model

    def test_null_and_nan_bounds_load_as_unbounded(self, awkward):
        model = model_store.select_model(awkward["scoring_models"], "v1")
        assert [model.bounds_of(name) for name in FEATURES[1:4]] == [
            (None, 1),
            (0, None),
            Bounds(),
        ]

    def test_missing_or_ambiguous_model_raises(self, spark, awkward, tmp_path):
        with pytest.raises(ModelError, match="No saved model"):
            model_store.load_model(spark, str(tmp_path / "absent"))
        with pytest.raises(ModelError, match="version v9, found 0"):
            model_store.select_model(awkward["scoring_models"], "v9")
        with pytest.raises(ModelError, match="found 3"):
            model_store.select_model(awkward["scoring_models"])

    def test_rejects_model_with_non_finite_parameter(self, spark, tmp_path):
        invalid_model = replace(TRUE_MODEL, intercept=math.nan)
        with pytest.raises(ModelError, match="finite"):
            model_store.select_model(
                model_store.save_models(spark, [invalid_model], str(tmp_path))
            )


class TestChangeLog:
    @pytest.fixture
    def log(self, spark, tmp_path):
        def sum_by_key(df):
            return df.groupBy("key").agg(*aliased_columns(n="sum(n)"))

        schema = {"key": "int", "n": "bigint"}
        return ChangeLog(spark, str(tmp_path), schema, sum_by_key, snapshot_every=2)

    @staticmethod
    def add(log, n, batch=None):
        log.write(log.spark.sql(f"SELECT 1 AS key, {n} AS n"), batch)

    def test_uncommitted_batch_is_ignored_and_committed_batch_is_immutable(
        self, log, tmp_path
    ):
        with failing_before(
            tmp_path, commit_marker_fragment("changes", 0)
        ), pytest.raises(Interrupted):
            self.add(log, 100)
        assert collect_rows(log.read()) == []
        self.add(log, 1)
        self.add(log, 100, batch=0)
        assert collect_rows(log.read()) == [(1, 1)]

    def test_reader_sees_newly_committed_batches(self, spark, log, tmp_path):
        reader = ChangeLog(spark, str(tmp_path), {"key": "int", "n": "bigint"})
        for batch_id in range(3):
            self.add(log, 1)
            assert reader.batches() == list(range(batch_id + 1))

    def test_snapshots_reduce_entries_read_without_changing_result(self, spark, log):
        for n in (1, 2, 4):
            self.add(log, n)
        assert sorted(collect_rows(log.entries())) == [(1, 3), (1, 4)]
        assert collect_rows(log.entries(before=1)) == [(1, 1)]
        assert (
            collect_rows(spark.read.parquet(log.snapshot()))
            == collect_rows(log.read())
            == [(1, 7)]
        )

    def test_appended_batches_are_compacted_into_tiered_runs(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(change_log, "RUN_LENGTH", 4)
        log = ChangeLog(spark, str(tmp_path), {"key": "int", "n": "bigint"})
        for n in range(21):
            self.add(log, n)
        assert sorted(row.n for row in log.read().collect()) == list(range(21))
        assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) == 3


class TestSharedFolder:
    @staticmethod
    def session(master, **settings):
        context = Mock(master=master, **{"getCheckpointDir.return_value": None})
        return SimpleNamespace(conf=settings, sparkContext=context)

    def test_runs_get_unique_folders_under_checkpoint_dir(self):
        cluster_session = self.session(
            "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
        )
        first_folder = new_run_folder(cluster_session, "job")
        second_folder = new_run_folder(cluster_session, "job")
        assert (
            first_folder.startswith("hdfs:///shared/campaign_engine/job-")
            and first_folder != second_folder
        )

    def test_only_local_session_falls_back_to_temp_folder(self):
        local_session = self.session("local[2]")
        get_shared_folder(local_session)
        local_session.sparkContext.setCheckpointDir.assert_called_once()
        with pytest.raises(ConfigurationError, match=r"spark\.checkpoint\.dir"):
            get_shared_folder(self.session("yarn"))

    def test_only_intermediate_folder_is_deleted_on_exit(self, spark, monkeypatch):
        session = spark.newSession()
        delete_spy = Mock(wraps=filesystem.delete_on_exit)
        monkeypatch.setattr(filesystem, "delete_on_exit", delete_spy)
        materialized_df = materialize_as_parquet(session.range(3))
        [folder] = [
            call.args[1]
            for call in delete_spy.call_args_list
            if call.args[0] is session
        ]
        assert folder.startswith(
            f"{get_shared_folder(spark)}/campaign_engine/intermediate-"
        )
        assert {file.split("/")[-2] for file in materialized_df.inputFiles()} == {
            folder.split("/")[-1]
        }
        assert materialized_df.count() == 3


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(InputError, match="at most 2 models"):
        collect_bounded(spark.range(3), 2, "models")


def test_synthetic_customers_match_expected_distributions(spark):
    customers_df = generate_customers(spark, 100_000)
    assert customers_df.dtypes == list(CUSTOMERS_SCHEMA.items())
    customers_pdf = customers_df.toArrow().to_pandas()
    means = customers_pdf[list(CUSTOMER_COLUMNS[1:])].mean()
    expected = [
        3.55,
        0.396,
        0.298,
        0.194,
        0.128,
        0.088,
        0.08,
        0.05,
        3.53,
        282.4,
        365,
        0.0698,
    ]
    assert list(means) == pytest.approx(expected, rel=0.04)
    assert (
        customers_pdf[BASE_SCORE].between(0, 10).all()
        and customers_pdf.total_orders_lifetime.min() == 1
    )
    assert set(customers_pdf.days_since_last_order) == set(range(1, 730))


def test_synthetic_customers_depend_only_on_seed(spark):
    assert (
        collect_rows(generate_customers(spark, 5))
        == collect_rows(generate_customers(spark, 50))[:5]
    )
    assert collect_rows(generate_customers(spark, 5)) != collect_rows(
        generate_customers(spark, 5, seed=1)
    )
