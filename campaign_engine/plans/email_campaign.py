"""Restartable email campaign pipeline: upsert, score, suppress, deduplicate and assign cells."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from campaign_engine.frames import create_local_df, run_concurrently
from campaign_engine.functions.contact_rules import SuppressionRules
from campaign_engine.functions.sql import column_map, literal
from campaign_engine.functions.tiers import IN_SEND_TIERS
from campaign_engine.model import PropensityModel
from campaign_engine.operators.experiments import IS_TEST
from campaign_engine.operators.reactivation import CellSizes
from campaign_engine.operators.safelist import deduplicate_by_email
from campaign_engine.operators.sampling import assign_cells
from campaign_engine.operators.suppression import exclude_suppressed
from campaign_engine.plans.ingestion import CustomerTable
from campaign_engine.plans.scoring import score_for_window
from campaign_engine.plans.stages import StageTracker
from campaign_engine.plans.suppression import build_suppression
from campaign_engine.sources.csv_files import replace_csv
from campaign_engine.sources.model_store import load_model, save_models
from campaign_engine.sources.schemas import cast_to_schema, to_ddl
from campaign_engine.sources.tables import read_table, replace_table
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.workspace import materialize

AUDIENCE_SCHEMA = {
    "campaign_id": "bigint",
    "customer_id": "bigint",
    "email_address": "string",
    "predicted_score": "double",
    "model_decile": "int",
    "campaign_tier": "string",
    "segment": "string",
}


def run_email_campaign(
    warehouse: Warehouse,
    model: PropensityModel,
    as_of: date,
    state_dir: str,
    output: str,
    cell_sizes: CellSizes = CellSizes(),
    rules: SuppressionRules = SuppressionRules(),
) -> DataFrame:
    """Prepare the first email campaign starting on or after `as_of` and return its audience.

    `state_dir` holds the customer and suppression tables, which persist across runs. `output`
    receives the scored file, the audience, and the test cell as CSV in `send_file/current`. The
    first attempt pins the campaign and the model in `output`, and restarts reuse them. The audience
    is empty if there is no upcoming campaign.
    """
    spark = warehouse.spark
    calendar, initial_customers, uploads, contacts, orders, safelist = warehouse.open(
        *("campaign_calendar", "customer_signals", "upload_lines"),
        *("contact_records", "order_headers", "email_safelist"),
    )
    stages = StageTracker(
        spark, output, (warehouse.location, as_of, state_dir, cell_sizes, rules)
    )

    def pin_campaign_and_model() -> None:
        upcoming_df = calendar.filter(
            f"channel = 'email' AND window_start >= {literal(as_of)}"
        )
        replace_table(
            upcoming_df.sort("window_start", "campaign_id").limit(1),
            f"{output}/campaign",
        )
        save_models(spark, [model], f"{output}/model")

    stages.run("campaign", pin_campaign_and_model)
    campaign = read_table(spark, f"{output}/campaign").first()
    if campaign is None:
        return create_local_df(spark, [], to_ddl(AUDIENCE_SCHEMA))
    customer_table = CustomerTable(spark, f"{state_dir}/customers")
    suppression_path = f"{state_dir}/suppression"

    def upsert_customers() -> None:
        customer_table.start(initial_customers)
        customer_table.apply(uploads)

    def score_customers() -> None:
        pinned_model = load_model(spark, f"{output}/model")
        window = campaign.window_start, campaign.window_end
        score_for_window(
            customer_table.read(), orders, pinned_model, *window, f"{output}/scored"
        )

    def build_audience() -> None:
        candidates = read_table(spark, f"{output}/scored").filter(IN_SEND_TIERS)
        eligible_df = exclude_suppressed(
            candidates, read_table(spark, suppression_path)
        )
        recipients = materialize(deduplicate_by_email(eligible_df, orders, safelist))
        assigned_df = assign_cells(
            recipients, "customer_id", cell_sizes.test_share, cell_sizes.seed
        )
        audience = assigned_df.withColumns(
            column_map(campaign_id=literal(campaign.campaign_id))
        )
        replace_table(cast_to_schema(audience, AUDIENCE_SCHEMA), f"{output}/audience")

    refresh_suppression = partial(
        build_suppression, contacts, orders, suppression_path, rules
    )
    run_concurrently(
        spark,
        partial(stages.run, "customers", upsert_customers),
        partial(stages.run, "suppression", refresh_suppression),
    )
    stages.run("scored", score_customers)
    stages.run("audience", build_audience)
    audience = read_table(spark, f"{output}/audience")
    send_list = audience.filter(IS_TEST).sort("customer_id")
    stages.run(
        "send_file",
        partial(replace_csv, send_list, f"{output}/send_file", free_text=True),
    )
    return audience
