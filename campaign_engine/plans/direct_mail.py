"""Win-back direct mail pipeline: suppression list, audience, mailing file and funnel report."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.frames import run_concurrently
from campaign_engine.functions.contact_rules import SuppressionRules
from campaign_engine.functions.order_rules import DormancyRules
from campaign_engine.operators import reactivation
from campaign_engine.operators.orders import order_totals
from campaign_engine.operators.reactivation import CellSizes
from campaign_engine.operators.suppression import suppression_list
from campaign_engine.plans import inputs
from campaign_engine.plans.stages import StageTracker
from campaign_engine.plans.suppression import build_suppression
from campaign_engine.sources.csv_files import replace_csv
from campaign_engine.sources.tables import read_table, replace_table
from campaign_engine.sources.warehouse import Warehouse
from campaign_engine.workspace import materialize


def build_audience(
    warehouse: Warehouse,
    suppression_path: str,
    path: str,
    rules: DormancyRules,
    cell_sizes: CellSizes = CellSizes(),
) -> DataFrame:
    """Overwrite the suppression and audience tables; return the audience (test and control)."""
    warehouse.open(*inputs.DIRECT_MAIL_TABLES)
    suppression_df, qualifying_df = run_concurrently(
        warehouse.spark,
        partial(
            build_suppression,
            *warehouse.open(*inputs.SUPPRESSION_TABLES),
            suppression_path,
        ),
        partial(inputs.qualifying_accounts, warehouse, rules),
    )
    dormant_df = reactivation.dormant_accounts(qualifying_df, suppression_df)
    candidates = materialize(
        reactivation.mail_candidates(dormant_df, warehouse["email_safelist"])
    )
    audience = reactivation.draw_audience(
        candidates, warehouse["contact_records"], cell_sizes
    )
    return replace_table(audience, path)


def write_mailing_file(spark: SparkSession, audience_path: str, path: str) -> DataFrame:
    """Export the stored test cell as CSV without resampling, and return the written data."""
    mailing_df = reactivation.select_mailing_list(read_table(spark, audience_path))
    return replace_csv(mailing_df, path, free_text=True)


def run_direct_mail(
    warehouse: Warehouse,
    output: str,
    rules: DormancyRules,
    cell_sizes: CellSizes = CellSizes(),
    suppression_rules: SuppressionRules = SuppressionRules(),
) -> DataFrame:
    """Run pending stages, writing to `output`, and return the stored funnel report.

    The order tables are joined once; the audience and the funnel both read the stored totals.
    """
    spark = warehouse.spark
    warehouse.open(*inputs.DIRECT_MAIL_TABLES)
    contacts, headers, safelist = warehouse.open(
        *inputs.SUPPRESSION_TABLES, "email_safelist"
    )
    stages = StageTracker(
        spark, output, (warehouse.location, rules, cell_sizes, suppression_rules)
    )

    def run_table_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        stages.run(name, lambda: replace_table(build(), f"{output}/{name}"))
        return read_table(spark, f"{output}/{name}")

    def build_account_totals() -> DataFrame:
        classified_orders = inputs.load_classified_orders(
            warehouse, rules.excluded_sources
        )
        return order_totals(classified_orders, reactivation.ACCOUNT_KEY).drop(
            "gross_orders", "gross_value"
        )

    def build_mail_candidates() -> DataFrame:
        qualifying_df = reactivation.qualifying_accounts(totals, rules)
        dormant_df = reactivation.dormant_accounts(qualifying_df, suppression_df)
        return reactivation.mail_candidates(dormant_df, safelist)

    suppression_df, totals = run_concurrently(
        spark,
        partial(
            run_table_stage,
            "suppression",
            partial(suppression_list, contacts, headers, suppression_rules),
        ),
        partial(run_table_stage, "account_totals", build_account_totals),
    )
    candidates = run_table_stage("candidates", build_mail_candidates)
    run_table_stage(
        "audience",
        partial(reactivation.draw_audience, candidates, contacts, cell_sizes),
    )
    stages.run(
        "mailing_file",
        partial(
            write_mailing_file, spark, f"{output}/audience", f"{output}/mailing_file"
        ),
    )
    build_funnel = partial(
        reactivation.funnel, totals, suppression_df, candidates, rules, cell_sizes
    )
    return run_table_stage("funnel", build_funnel)
