"""End-to-end tests of CLI workflows. Customers and malformed lines are synthetic."""

import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from campaign_engine import cli
from campaign_engine.columns import FEATURES, OUTCOME
from campaign_engine.queries.catalog import QUERIES
from tests.support.comparing import read_csv_export, read_stored_table
from tests.support.warehouses import (
    make_arrow_table,
    contact,
    customer,
    order,
    write_warehouse,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command, expected_status=0):
        assert cli.main(command.split()) == expected_status
        captured = capsys.readouterr()
        return captured.err if expected_status else captured.out

    return run_command


def test_pipeline_from_synthetic_customers_to_lift_report(run, tmp_path):
    customers_path = tmp_path / "customers"
    scored_path = tmp_path / "scored"
    input_args = f"--customers {customers_path} --model {tmp_path}/model"
    assert "lifetime_value" in run(f"generate --size 3000 --output {customers_path}")
    assert "lift_multiplier" in run(
        f"train {input_args} --output {tmp_path}/evaluation"
    )
    assert "avg_seasonal" in run(f"score {input_args} --output {scored_path}")
    assert "Campaign Tier" in run(f"export {input_args} --output {tmp_path}/export")
    run(
        f"segment {input_args} --tier Priority --signal seasonal --output {tmp_path}/segment"
    )
    assert {row[2] for row in read_csv_export(tmp_path / "segment")[1]} == {"Priority"}
    assert read_csv_export(tmp_path / "segment")[0][0][3:5] == [
        "Propensity Score",
        "Converted",
    ]
    report = run(
        f"validate --scored {scored_path} --actuals {customers_path} --output {tmp_path}/lift"
    )
    assert re.search(r"\|1 +\|.*%.*\|[23]\.\d\dx", report)


def test_load_ingests_uploads_and_reports_row_counts(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    csv_text = "customer_id,rest\r\n7,1,0,0,0,0,0,,,,,,\r\nshort\r\n"
    (tmp_path / "inbox" / "may.csv").write_text(csv_text)
    report = run(f"load --uploads {tmp_path}/inbox --output {tmp_path}/store")
    assert re.search(r"may\.csv\|3 +\|1 +\|1 +\|1", report)


def test_audience_commands(spark, run, awkward_dir, tmp_path):
    source_args = f"--warehouse {awkward_dir}"
    domain_args = "--company-domain mail.example"
    run(
        f"suppress {source_args} {domain_args} --publish blocked --output {tmp_path}/list"
    )
    assert spark.table("blocked").count() > 350
    sample_args = "--as-of 2026-06-01 --sample-size 4 --test-size 3"
    assert re.search(
        r"drawn +\|4",
        run(f"direct-mail {source_args} {sample_args} --output {tmp_path}/mail"),
    )
    assert len(read_csv_export(tmp_path / "mail" / "mailing_file")[1]) == 3


def test_incremental_and_window_commands_accept_arbitrary_dates(run, tmp_path):
    records = [
        contact(1),
        contact(2, deceased_flag="Y", loaded_at=datetime(2027, 1, 5)),
    ]
    write_warehouse(tmp_path, contact_records=records[:1])
    run(f"suppress --warehouse {tmp_path} --output {tmp_path}/list")
    write_warehouse(
        tmp_path, contact_records=records, customer_signals=[customer(7, base=0.0)]
    )
    incremental_args = f"--warehouse {tmp_path} --loaded-from 2027-01-01"
    report = run(
        f"refresh-suppression {incremental_args} --state {tmp_path}/list --output {tmp_path}/added"
    )
    assert re.search(r"\|2 +\|deceased", report)
    assert re.search(
        r"inserted +\|1",
        run(f"merge-contacts {incremental_args} --state {tmp_path}/contacts"),
    )

    (tmp_path / "new.csv").write_text("7,1,0,0,0,0,0,,,,,,\n")
    file_args = (
        f"--uploads {tmp_path}/new.csv --start-from {tmp_path}/customer_signals.parquet"
    )
    assert re.search(
        r"updated +\|1",
        run(f"merge-customers {file_args} --state {tmp_path}/customers"),
    )
    model_args = f"--warehouse {tmp_path} --model {tmp_path}/scoring_models.parquet --model-version v1"
    window_args = "--first-day 2027-02-01 --last-day 2027-02-14"
    assert "0.2227" in run(
        f"score-window {model_args} {window_args} --output {tmp_path}/scores"
    )


def test_segments_assigns_every_csv_customer_to_a_segment(run, tmp_path):
    write_warehouse(tmp_path)
    lines = [
        f"{n},{n / 10},{float(n >= 18)},{int(n == 19)},0,0,0,0" for n in range(1, 20)
    ]
    header = ",".join(("customer_id", *FEATURES, OUTCOME))
    (tmp_path / "file.csv").write_text("\n".join([header, *lines]))
    model_args = f"--model {tmp_path}/scoring_models.parquet --model-version v1"
    report = run(
        f"segments --customers {tmp_path}/file.csv {model_args} --output {tmp_path}/out"
    )
    assert re.search(r"Priority *\|seasonal *\|2 ", report)
    assert sum(map(int, re.findall(r"\|(\d+) *\|\n", report))) == 19


def test_campaign_commands_run_against_warehouse(run, tmp_path):
    keys = range(1, 21)
    campaigns = [
        {"campaign_id": n, "channel": "email", "window_start": day, "window_end": day}
        for n, day in enumerate([date(2026, 6, 8), date(2026, 6, 15)], start=1)
    ]
    write_warehouse(
        tmp_path,
        customer_signals=[customer(key, base=key / 4) for key in keys],
        contact_records=[contact(20, deceased_flag="Y")],
        order_headers=[order(key, key) for key in keys],
        email_safelist=[
            {"email_address": f"buyer{key}@mail.example", "file_date": date(2026, 5, 1)}
            for key in keys
        ],
        campaign_calendar=campaigns,
    )
    model_args = f"--warehouse {tmp_path} --model {tmp_path}/scoring_models.parquet --model-version v1"
    path_args = f"--state {tmp_path}/state --output {tmp_path}/email"
    cell_report = run(f"email-campaign {model_args} --as-of 2026-06-01 {path_args}")
    assert sum(map(int, re.findall(r"\|1 +\|[TH] +\|(\d+)", cell_report))) == 11

    season_args = (
        "--first-day 2026-06-01 --last-day 2026-06-30 --budget 1 5 --budget 2 99"
    )
    season_report = run(
        f"plan-season {model_args} {season_args} --per-customer 1 --output {tmp_path}/season"
    )
    assert re.findall(r"\|(\d) +\|\d+ +\|(\d+) ", season_report) == [
        ("1", "5"),
        ("2", "14"),
    ]
    refresh_log = run(
        f"refresh-model {model_args} --review-date 2026-06-01 --output {tmp_path}/models"
    )
    assert re.search(r"2026-06-01.*false +\|v1", refresh_log)


def test_stream_processes_available_landing_files(run, tmp_path):
    for table, rows in {
        "order_headers": [order(1, 7)],
        "order_adjustments": [],
    }.items():
        (tmp_path / table).mkdir()
        pq.write_table(
            make_arrow_table(table, rows), tmp_path / table / "first.parquet"
        )
    table = run(
        f"follow-value --landing {tmp_path} --as-of 2026-06-01 --output {tmp_path}/value"
    )
    assert re.search(r"110\.00.*dormant", table)


def test_lists_queries_and_saves_results(run, awkward_dir, tmp_path):
    listing = run("list")
    assert len(listing.splitlines()) == len(QUERIES) and ": None" not in listing
    run(f"query tier_summary --warehouse {awkward_dir} --save {tmp_path}/tiers")
    assert len(read_stored_table(tmp_path / "tiers")) == 4


def test_reports_missing_input_without_traceback(run, tmp_path):
    command = f"cycle --customers {tmp_path}/none.csv --model {tmp_path}/m --output {tmp_path}/out"
    assert "error: No readable CSV file" in run(command, expected_status=1)
