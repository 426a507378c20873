"""Command line: `python -m campaign_engine <command>`. Results are shown as a short preview."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.columns import CUSTOMER_COLUMNS, FEATURES, OUTCOME
from campaign_engine.errors import CampaignEngineError
from campaign_engine.frames import create_local_df
from campaign_engine.functions.contact_rules import SuppressionRules
from campaign_engine.functions.order_rules import DormancyRules
from campaign_engine.functions.signals import SIGNAL_GROUPS
from campaign_engine.functions.sql import literal
from campaign_engine.functions.tiers import TIERS
from campaign_engine.model import PropensityModel
from campaign_engine.operators import lift, profiling, segments, summaries
from campaign_engine.operators.bands import ScoreBands
from campaign_engine.operators.reactivation import CellSizes
from campaign_engine.operators.sampling import DEFAULT_SEED
from campaign_engine.operators.scoring import with_scores
from campaign_engine.plans import (
    campaign_cycle,
    direct_mail,
    scoring,
    suppression,
    training,
)
from campaign_engine.plans.email_campaign import run_email_campaign
from campaign_engine.plans.ingestion import ContactTable, CustomerTable, UploadStore
from campaign_engine.plans.inputs import SUPPRESSION_TABLES
from campaign_engine.plans.model_refresh import run_model_refresh
from campaign_engine.plans.season_plan import (
    SENDS_PER_CUSTOMER,
    plan_season,
    budgets_from_past_sends,
)
from campaign_engine.queries.catalog import QUERIES
from campaign_engine.session import build_session
from campaign_engine.sources.csv_files import (
    is_parquet,
    read_customers,
    read_scored,
    replace_csv,
)
from campaign_engine.sources.model_store import load_model
from campaign_engine.sources.synthetic import generate_customers
from campaign_engine.sources.tables import publish_table, read_table, replace_table
from campaign_engine.sources.upload_files import read_upload_lines
from campaign_engine.sources.warehouse import CatalogWarehouse, Warehouse
from campaign_engine.streaming.campaign_response import CampaignResponseJob
from campaign_engine.streaming.customer_value import CustomerValueJob
from campaign_engine.streaming.job import StreamJob, read_folder_stream
from campaign_engine.streaming.suppression import SuppressionJob
from campaign_engine.streaming.upload_scores import UploadScoringJob
from campaign_engine.workspace import materialize_as_parquet

PREVIEW_ROWS = 25

_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "--customers": {
        "required": True,
        "help": "customer file: CSV, or a path ending in .parquet",
    },
    "--uploads": {"required": True, "help": "folder of uploaded customer CSV files"},
    "--scored": {"required": True, "help": "file written by the score command"},
    "--actuals": {"required": True, "help": f"file with customer_id and {OUTCOME}"},
    "--model": {"required": True, "help": "location of the saved model"},
    "--model-version": {"help": "which model, if several are saved there"},
    "--warehouse": {
        "required": True,
        "help": "folder with one <table>.parquet per table",
    },
    "--landing": {
        "required": True,
        "help": "folder in whose <table>/ new Parquet files arrive",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 hour'; default: catch up once"
    },
    "--catalog": {
        "action": "store_true",
        "help": "--warehouse names a catalog database instead",
    },
    "--output": {
        "required": True,
        "help": "where to write; a rerun adds a newer version",
    },
    "--save": {"help": "also store the whole result here, as Parquet"},
    "--publish": {"metavar": "VIEW", "help": "also publish it as this catalog view"},
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--size": {"type": int, "default": 10_000, "help": "number of customers"},
    "--as-of": {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"},
    "--first-day": {
        "type": date.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DD",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DD",
    },
    "--loaded-from": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "only rows loaded from this date or time on are new; default: all",
    },
    "--state": {
        "required": True,
        "help": "location of the stored tables to bring up to date",
    },
    "--start-from": {
        "metavar": "FILE",
        "help": "customer file that a new table begins with",
    },
    "--sample-size": {
        "type": int,
        "default": CellSizes.sample_size,
        "help": "customers to draw",
    },
    "--test-size": {
        "type": int,
        "default": CellSizes.test_size,
        "help": "customers to mail",
    },
    "--company-address": {"action": "append", "help": "own premises; may be repeated"},
    "--company-domain": {
        "action": "append",
        "help": "staff email domain; may be repeated",
    },
    "--tier": {
        "action": "append",
        "choices": TIERS,
        "help": "may be repeated; default: all",
    },
    "--signal": {
        "choices": [*(group.name for group in SIGNAL_GROUPS), segments.ANY_SIGNAL],
        "default": segments.ANY_SIGNAL,
        "help": "the signal that leads the customer's score",
    },
    "--review-date": {
        "type": date.fromisoformat,
        "action": "append",
        "required": True,
        "metavar": "YYYY-MM-DD",
        "help": "may be repeated; finished reviews are skipped",
    },
    "--budget": {
        "type": int,
        "nargs": 2,
        "action": "append",
        "metavar": ("CAMPAIGN", "SENDS"),
        "help": "may be repeated; default: as many as each campaign's stored audience",
    },
    "--per-customer": {
        "type": int,
        "default": SENDS_PER_CUSTOMER,
        "help": "most sends to anyone",
    },
    "--min-score": {"type": float, "default": 0.0},
}
_SCORING_OPTIONS = ("--customers", "--model", "--output", "--model-version")
_STREAMING_OPTIONS = ("--landing", "--output", "--every")
_COMPANY_OPTIONS = ("--company-address", "--company-domain")
_DATE_RANGE_OPTIONS = ("--first-day", "--last-day")
_AUDIENCE_OPTIONS = ("--warehouse", "--output", "--catalog", *_COMPANY_OPTIONS)
_WAREHOUSE_SCORING_OPTIONS = (
    "--warehouse",
    "--catalog",
    "--model",
    "--model-version",
    "--output",
)

Command = Callable[[SparkSession, Namespace], DataFrame]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, options)
        return command

    return register


@_register_command("generate", "--output", "--size", "--seed")
def _generate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a synthetic customer file and profile it."""
    customers = generate_customers(spark, args.size, args.seed)
    return profiling.describe(replace_csv(customers, args.output))


@_register_command("load", "--uploads", "--output")
def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the valid lines of uploaded customer files, and quarantine the rest."""
    return UploadStore(spark, args.output).load(read_upload_lines(spark, args.uploads))


@_register_command("merge-customers", "--uploads", "--state", "--start-from")
def _merge_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert uploaded customer files into the stored customer table."""
    table = CustomerTable(spark, args.state)
    if args.start_from:
        table.start(
            read_customers(spark, args.start_from, CUSTOMER_COLUMNS, id_type="bigint")
        )
    table.apply(read_upload_lines(spark, args.uploads))
    return table.read().groupBy("merge_action").count()


@_register_command(
    "merge-contacts", "--warehouse", "--catalog", "--state", "--loaded-from"
)
def _merge_contacts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert newly loaded contact records into the table of current mailing records."""
    contacts = _open_warehouse(spark, args)["contact_records"]
    table = ContactTable(spark, args.state)
    is_new = f"loaded_at >= {literal(args.loaded_from)}" if args.loaded_from else "TRUE"
    table.start(contacts.filter(f"NOT {is_new}"))
    table.apply(contacts.filter(is_new))
    return table.read().groupBy("merge_action").count()


@_register_command("train", "--customers", "--model", "--output", "--seed")
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and save the propensity model, and write its evaluation reports."""
    customers = _load_customer_file(spark, args, (*FEATURES, OUTCOME))
    return training.train(customers, args.model, args.output, args.seed).reports[
        "top_decile_lift"
    ]


@_register_command("score", *_SCORING_OPTIONS)
def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the scored file and summarise it by decile."""
    scored = scoring.write_scored_file(
        *_load_customers_and_model(spark, args), args.output
    )
    return summaries.decile_summary(scored.filter("model_decile IS NOT NULL")).sort(
        "model_decile"
    )


@_register_command("export", *_SCORING_OPTIONS)
def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the scored file with business-friendly column names for an email platform or CRM."""
    return scoring.write_deliverable(
        *_load_customers_and_model(spark, args), args.output
    )


@_register_command("segment", *_SCORING_OPTIONS, "--tier", "--signal", "--min-score")
def _export_segment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export customers filtered by tier, dominant signal and minimum score."""
    filters = (args.tier or (), args.signal, args.min_score)
    segment = scoring.write_segment(
        *_load_customers_and_model(spark, args), args.output, *filters
    )
    return segments.segment_profile(segment)


@_register_command("segments", *_SCORING_OPTIONS)
def _export_all_segments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export one file per tier and dominant signal, and count the customers in each."""
    scoring.export_segments(*_load_customers_and_model(spark, args), args.output)
    return read_table(spark, f"{args.output}/sizes").sort("campaign_tier", "driver")


@_register_command("score-window", *_WAREHOUSE_SCORING_OPTIONS, *_DATE_RANGE_OPTIONS)
def _score_window(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score warehouse customers for a campaign window, deriving purchase flags from orders."""
    tables = _open_warehouse(spark, args).open("customer_signals", "order_headers")
    model = load_model(spark, args.model, args.model_version)
    return scoring.score_for_window(
        *tables, model, args.first_day, args.last_day, args.output
    )


@_register_command(
    "email-campaign",
    *_WAREHOUSE_SCORING_OPTIONS,
    *_COMPANY_OPTIONS,
    "--as-of",
    "--state",
    "--seed",
)
def _email_campaign(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the next email campaign's audience and send file; rerun to resume."""
    warehouse = _open_warehouse(spark, args)
    rules = _build_suppression_rules(args)
    model = load_model(spark, args.model, args.model_version)
    cell_sizes = CellSizes(seed=args.seed)
    audience = run_email_campaign(
        warehouse, model, args.as_of, args.state, args.output, cell_sizes, rules
    )
    return audience.groupBy("campaign_id", "segment").count()


@_register_command(
    "plan-season",
    *_WAREHOUSE_SCORING_OPTIONS,
    *_COMPANY_OPTIONS,
    *_DATE_RANGE_OPTIONS,
    "--budget",
    "--per-customer",
)
def _plan_season(spark: SparkSession, args: Namespace) -> DataFrame:
    """Allocate sends across a season's campaign budgets, with a per-customer frequency cap."""
    warehouse = _open_warehouse(spark, args)
    model = load_model(spark, args.model, args.model_version)
    if args.budget:
        budgets = create_local_df(
            spark, dict(args.budget).items(), "campaign_id bigint, budget bigint"
        )
    else:
        budgets = budgets_from_past_sends(warehouse["campaign_audiences"])
    date_range = (args.first_day, args.last_day)
    rules = _build_suppression_rules(args)
    plan_season(
        warehouse, model, *date_range, budgets, args.output, args.per_customer, rules
    )
    return read_table(spark, f"{args.output}/campaigns").sort("campaign_id")


@_register_command("refresh-model", *_WAREHOUSE_SCORING_OPTIONS, "--review-date")
def _refresh_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a challenger for each review date, and keep the better model at <output>/in_use."""
    model = load_model(spark, args.model, args.model_version)
    review_log = run_model_refresh(
        _open_warehouse(spark, args), model, args.review_date, args.output
    )
    return review_log.sort("review_date")


@_register_command("validate", "--scored", "--actuals", "--output")
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Join a scored file to actual purchases and write the lift report."""
    scored = read_scored(spark, args.scored)
    actuals = read_customers(spark, args.actuals, [OUTCOME])
    return lift.format_lift_report(scoring.validate_lift(scored, actuals, args.output))


@_register_command("cycle", "--customers", "--model", "--output", "--seed")
def _run_cycle(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, score and validate; rerun to resume."""
    return campaign_cycle.run_cycle(
        spark, args.customers, args.model, args.output, args.seed
    )


@_register_command("suppress", *_AUDIENCE_OPTIONS, "--publish")
def _build_suppression(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create or replace the suppression (do-not-contact) list."""
    tables = _open_warehouse(spark, args).open(*SUPPRESSION_TABLES)
    suppression_list = suppression.build_suppression(
        *tables, args.output, _build_suppression_rules(args)
    )
    return (
        publish_table(spark, args.output, args.publish)
        if args.publish
        else suppression_list
    )


@_register_command(
    "refresh-suppression", *_AUDIENCE_OPTIONS, "--state", "--loaded-from"
)
def _refresh_suppression(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the suppression list at --state, and write the newly added entries."""
    tables = _open_warehouse(spark, args).open(*SUPPRESSION_TABLES)
    return suppression.refresh_suppression(
        *tables,
        args.loaded_from,
        args.state,
        args.output,
        _build_suppression_rules(args),
    )


@_register_command(
    "direct-mail",
    *_AUDIENCE_OPTIONS,
    "--as-of",
    "--seed",
    "--sample-size",
    "--test-size",
)
def _direct_mail(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the suppression list, win-back audience and mailing file; rerun to resume."""
    cell_sizes = CellSizes(args.sample_size, args.test_size, args.seed)
    rules = DormancyRules(args.as_of)
    return direct_mail.run_direct_mail(
        _open_warehouse(spark, args),
        args.output,
        rules,
        cell_sizes,
        _build_suppression_rules(args),
    )


@_register_command(
    "follow-uploads", *_STREAMING_OPTIONS, "--customers", "--model", "--model-version"
)
def _stream_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score streaming upload lines using decile boundaries fitted on a customer file."""

    def load_model_and_bands() -> tuple[PropensityModel, ScoreBands]:
        customers, model = _load_customers_and_model(spark, args)
        return model, ScoreBands.fit(with_scores(customers, model))

    return _run_streaming_job(
        UploadScoringJob(spark, args.output, load_model_and_bands), args
    )


@_register_command(
    "follow-suppression", *_STREAMING_OPTIONS, "--company-address", "--company-domain"
)
def _stream_suppression(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the suppression list from streaming contact records and orders."""
    return _run_streaming_job(
        SuppressionJob(spark, args.output, _build_suppression_rules(args)), args
    )


@_register_command("follow-value", *_STREAMING_OPTIONS, "--as-of")
def _stream_customer_value(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update customer value from streaming orders and cancellations."""
    return _run_streaming_job(
        CustomerValueJob(spark, args.output, DormancyRules(args.as_of)), args
    )


@_register_command("follow-response", *_STREAMING_OPTIONS, "--warehouse", "--catalog")
def _stream_campaign_response(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update each campaign's daily response from streaming orders."""
    static_tables = _open_warehouse(spark, args).open(
        "campaign_audiences", "campaign_calendar"
    )
    return _run_streaming_job(
        CampaignResponseJob(spark, args.output, *static_tables), args
    )


@_register_command("query", "name", "--warehouse", "--save")
def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the built-in analytical queries."""
    result = QUERIES[args.name](spark, args.warehouse)
    return replace_table(result, args.save) if args.save else result


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("campaign_engine").setLevel(logging.INFO)
    command, _ = _COMMANDS[args.command]
    try:
        command(build_session(), args).show(PREVIEW_ROWS, truncate=False)
    except CampaignEngineError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="campaign_engine", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made analyses.")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _load_customer_file(
    spark: SparkSession, args: Namespace, required_columns: Sequence[str]
) -> DataFrame:
    """Read the customer file, materializing CSV input as Parquet.

    Jobs scan a few columns several times, which is inefficient on CSV.
    """
    customers = read_customers(spark, args.customers, required_columns)
    return (
        customers if is_parquet(args.customers) else materialize_as_parquet(customers)
    )


def _load_customers_and_model(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, PropensityModel]:
    model = load_model(spark, args.model, args.model_version)
    return _load_customer_file(spark, args, FEATURES), model


def _run_streaming_job(job: StreamJob, args: Namespace) -> DataFrame:
    streams = (
        read_folder_stream(job.spark, f"{args.landing}/{name}", name)
        for name in job.tables
    )
    job.start(*streams, every=args.every).awaitTermination()
    return job.read()


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return (CatalogWarehouse if args.catalog else Warehouse)(spark, args.warehouse)


def _build_suppression_rules(args: Namespace) -> SuppressionRules:
    overrides = {
        "company_addresses": args.company_address,
        "company_domains": args.company_domain,
    }
    return SuppressionRules(
        **{key: tuple(values) for key, values in overrides.items() if values}
    )
