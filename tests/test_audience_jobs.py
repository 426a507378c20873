"""Tests for the suppression and reactivation mailing jobs. Addresses and emails are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from campaign_engine.errors import InputError
from campaign_engine.functions.contact_rules import SuppressionRules
from campaign_engine.functions.order_rules import DormancyRules
from campaign_engine.operators.reactivation import CellSizes, draw_audience
from campaign_engine.operators.suppression import suppression_list
from campaign_engine.plans import inputs
from campaign_engine.plans.direct_mail import run_direct_mail, write_mailing_file
from campaign_engine.plans.suppression import build_suppression, refresh_suppression
from campaign_engine.sources.tables import read_table
from campaign_engine.sources.warehouse import Warehouse
from tests.support.comparing import (
    assert_same_rows,
    read_csv_export,
    collect_rows,
    read_stored_table,
)
from tests.support.failures import Interrupted, list_data_files, failing_before
from tests.support.warehouses import (
    make_adjustment,
    contact,
    make_table_df,
    order,
    write_warehouse,
)

RULES = DormancyRules(date(2026, 6, 1))
CELL_PLAN = CellSizes(sample_size=20, test_size=15)
NEW_YEAR = datetime(2026, 1, 1)


class TestSuppression:
    def test_company_details_and_max_per_address_are_configurable(self, spark):
        records = [contact(1, address="1 Mill Lane"), contact(2, address="9 DEPOT RD")]
        records += [contact(key, address="5 PAIR ST") for key in (3, 4)]
        emails = {5: "a@Shop.example", 6: "a@corp.example"}
        orders = [order(key, key, email_address=email) for key, email in emails.items()]
        rules = SuppressionRules(("MILL LANE",), ("shop.example",), max_per_address=1)
        tables = (
            make_table_df(spark, "contact_records", records),
            make_table_df(spark, "order_headers", orders),
        )
        assert sorted(collect_rows(suppression_list(*tables, rules))) == [
            (1,),
            (3,),
            (4,),
            (5,),
        ]

    def test_refresh_matches_full_rebuild_and_is_idempotent(
        self, spark, awkward, tmp_path
    ):
        tables = awkward.open(*inputs.SUPPRESSION_TABLES)
        list_path = str(tmp_path / "list")
        changes_path = str(tmp_path / "changes")
        build_suppression(
            *(table.filter("loaded_at < '2026-01-01'") for table in tables), list_path
        )
        first_run, second_run = (
            collect_rows(
                refresh_suppression(*tables, NEW_YEAR, list_path, changes_path)
            )
            for _ in range(2)
        )
        assert first_run and not second_run
        assert_same_rows(
            collect_rows(read_table(spark, list_path)),
            collect_rows(suppression_list(*tables)),
        )
        assert_same_rows(
            collect_rows(spark.read.parquet(f"{changes_path}/000000-*")), first_run
        )

    @pytest.mark.parametrize("session", ["spark", "strained_spark"])
    def test_refresh_with_changed_rules_matches_full_rebuild(
        self, request, session, tmp_path
    ):
        spark = request.getfixturevalue(session)
        records = [contact(key, address="5 PAIR ST") for key in (1, 2)]
        records += [
            contact(3, country="CAN"),
            contact(4, country="CAN", loaded_at=NEW_YEAR),
        ]
        tables = make_table_df(spark, "contact_records", records), make_table_df(
            spark, "order_headers", []
        )
        list_path = str(tmp_path / "list")
        changes_path = str(tmp_path / "changes")
        build_suppression(tables[0].filter("enterprise_id < 4"), tables[1], list_path)
        rules = SuppressionRules(max_per_address=1)
        added_df = refresh_suppression(
            *tables, NEW_YEAR, list_path, changes_path, rules
        )
        assert dict(collect_rows(added_df)) == {
            1: "high_density",
            2: "high_density",
            4: "invalid_address",
        }
        assert sorted(read_stored_table(list_path).enterprise_id) == [1, 2, 3, 4]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Build a warehouse of 40 customers with three orders each. Customers 1-6 each fail one rule."""
    order_overrides = {
        2: {"order_source": "030"},
        4: {"merchandise_amount": Decimal(90)},
        5: {"order_date": datetime(2025, 5, 1, 0, 0, 1)},
    }
    warehouse_dir = write_warehouse(
        tmp_path_factory.mktemp("mailing"),
        contact_records=[contact(1, deceased_flag="Y"), *map(contact, range(2, 41))],
        order_headers=[
            order(10 * key + n, key, **order_overrides.get(key, {}))
            for key in range(1, 41)
            for n in range(3)
        ],
        order_adjustments=[make_adjustment(30)],
        email_safelist=[
            {"email_address": "BUYER6@mail.example", "file_date": date(2026, 5, 1)},
            {"email_address": "buyer7@mail.example", "file_date": date(2026, 4, 1)},
        ],
    )
    return Warehouse(spark, warehouse_dir)


class TestDirectMail:
    FUNNEL = (40, 39, 38, 37, 36, 35, 34, 20)

    @pytest.fixture(scope="class")
    @classmethod
    def unbroken(cls, warehouse, tmp_path_factory):
        output_dir = tmp_path_factory.mktemp("unbroken")
        run_direct_mail(warehouse, str(output_dir), RULES, CELL_PLAN)
        return output_dir

    def test_each_rule_excludes_one_customer(self, unbroken):
        funnel = read_stored_table(unbroken / "funnel").sort_values("step_no")
        assert tuple(funnel.n_customers) == self.FUNNEL

    def test_mailing_file_contains_only_test_cell_in_rank_order(self, unbroken):
        audience = read_stored_table(unbroken / "audience").sort_values("rand_rank")
        assert "".join(audience.segment) == "T" * 15 + "H" * 5
        assert audience.enterprise_id.is_unique and audience.enterprise_id.min() > 6
        _, rows = read_csv_export(unbroken / "mailing_file")
        assert [int(row[1]) for row in rows] == list(audience.enterprise_id[:15])
        assert {(row[0], row[-1], len(row)) for row in rows} == {("T", "01234", 10)}

    def test_export_is_idempotent(self, spark, unbroken):
        first_export = read_csv_export(unbroken / "mailing_file")
        write_mailing_file(
            spark, str(unbroken / "audience"), str(unbroken / "mailing_file")
        )
        assert read_csv_export(unbroken / "mailing_file") == first_export

    def test_restart_skips_completed_stages_and_preserves_cells(
        self, warehouse, unbroken, tmp_path
    ):
        for stage in ("suppression", "audience", "mailing_file"):
            with failing_before(tmp_path, f"_stages/{stage}"), pytest.raises(
                Interrupted
            ):
                run_direct_mail(warehouse, str(tmp_path), RULES, CELL_PLAN)
        completed_files = list_data_files(tmp_path / "suppression") | list_data_files(
            tmp_path / "audience"
        )
        funnel = run_direct_mail(warehouse, str(tmp_path), RULES, CELL_PLAN).orderBy(
            "step_no"
        )
        assert tuple(row.n_customers for row in funnel.collect()) == self.FUNNEL
        assert completed_files <= list_data_files(tmp_path)
        assert read_csv_export(tmp_path / "mailing_file") == read_csv_export(
            unbroken / "mailing_file"
        )

    def test_validates_input_schemas_before_writing(self, spark, tmp_path):
        write_warehouse(tmp_path)
        safelist_path = tmp_path / "email_safelist.parquet"
        pq.write_table(pq.read_table(safelist_path).drop(["file_date"]), safelist_path)
        with pytest.raises(
            InputError, match="email_safelist lacks required columns: file_date"
        ):
            run_direct_mail(Warehouse(spark, tmp_path), str(tmp_path / "run"), RULES)
        assert not (tmp_path / "run").exists()

    def test_ranks_are_contiguous_when_contact_records_are_missing(self, spark):
        candidates = spark.range(6).toDF("enterprise_id")
        contacts = make_table_df(spark, "contact_records", map(contact, (1, 3, 5, 7)))
        audience = draw_audience(candidates, contacts, CellSizes(10, 2)).orderBy(
            "rand_rank"
        )
        assert collect_rows(audience.select("rand_rank", "segment")) == [
            (1, "T"),
            (2, "T"),
            (3, "H"),
        ]
