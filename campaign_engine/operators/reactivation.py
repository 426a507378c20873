"""Win-back audience selection: dormant high-value customers who cannot be reached by email."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from campaign_engine.columns import CONTACT_COLUMNS
from campaign_engine.functions.order_rules import DormancyRules, sum_money
from campaign_engine.functions.sql import (
    all_of,
    explode_rows,
    column_map,
    case_when,
    literal,
    aliased_columns,
)
from campaign_engine.operators.joins import fixed_width_bytes, join_lookup, salted_join
from campaign_engine.operators.ordering import window_clause
from campaign_engine.operators.safelist import EMAIL_KEY, get_current_addresses
from campaign_engine.operators.sampling import DEFAULT_SEED, assign_cells, draw_sample
from campaign_engine.operators.upserts import get_latest_contacts
from campaign_engine.workspace import materialize

# Orders are aggregated by customer and raw email address, so a customer can qualify more than once.
ACCOUNT_KEY = ("enterprise_id", "email_address")


@dataclass(frozen=True)
class CellSizes:
    """Sizes of the sample and its mailed test cell. The rest of the sample is the holdout."""

    sample_size: int = 11_211
    test_size: int = 10_000
    seed: int = DEFAULT_SEED

    @property
    def test_share(self) -> Fraction:
        return Fraction(self.test_size, self.sample_size)


def qualifying_accounts(totals: DataFrame, rules: DormancyRules) -> DataFrame:
    """Filter `order_totals` by `ACCOUNT_KEY` to accounts that pass every rule, and materialize."""
    qualifying_df = totals.filter(all_of(rules.hurdles().values()))
    return materialize(
        qualifying_df.select(
            *ACCOUNT_KEY, "n_orders", "lifetime_value", "last_order_date"
        )
    )


def dormant_accounts(qualifying_df: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Return the qualifying accounts of customers not on the materialized suppression list.

    A guest checkout id has an account for every shopper's email, so even this join can be skewed.
    """
    return join_lookup(qualifying_df, suppressed, "enterprise_id", "left_anti")


def route_by_channel(dormant_df: DataFrame, safelist: DataFrame) -> DataFrame:
    """Route each dormant customer to email if a qualifying address is safelisted, else to mail."""
    accounts_df = materialize(dormant_df.withColumns(column_map(email_key=EMAIL_KEY)))
    safelisted_df = get_current_addresses(safelist).withColumns(
        column_map(is_listed="TRUE")
    )
    return (
        salted_join(accounts_df, safelisted_df, "email_key", "left")
        .groupBy("enterprise_id")
        .agg(
            *aliased_columns(
                channel="if(bool_or(is_listed), 'email', 'mail')",
                n_groups="count(*)",
                lifetime_value=sum_money("lifetime_value"),
            )
        )
    )


def mail_candidates(dormant_df: DataFrame, safelist: DataFrame) -> DataFrame:
    return (
        route_by_channel(dormant_df, safelist)
        .filter("channel = 'mail'")
        .select("enterprise_id")
    )


def draw_audience(
    candidates: DataFrame, contacts: DataFrame, cells: CellSizes
) -> DataFrame:
    """Sample materialized `candidates`, attach current addresses, and assign test and holdout."""
    sample_df = draw_sample(candidates, "enterprise_id", cells.sample_size, cells.seed)
    sampled_contacts_df = join_lookup(
        contacts.select("enterprise_id", "update_date", *CONTACT_COLUMNS),
        sample_df.filter("is_drawn").select("enterprise_id"),
        "enterprise_id",
        "left_semi",
        table_bytes=fixed_width_bytes(cells.sample_size, 1),
        copies_matter=False,
    )
    latest_contacts_df = materialize(get_latest_contacts(sampled_contacts_df))
    return assign_cells(
        latest_contacts_df, "enterprise_id", cells.test_size, cells.seed
    ).select("enterprise_id", *CONTACT_COLUMNS, "rand_rank", "segment")


def select_mailing_list(audience: DataFrame) -> DataFrame:
    """Return the test cell ordered by random rank. The holdout is never mailed."""
    return (
        audience.filter("segment = 'T'")
        .orderBy("rand_rank")
        .select("segment", "enterprise_id", *CONTACT_COLUMNS)
    )


def funnel(
    totals: DataFrame,
    suppressed: DataFrame,
    candidates: DataFrame,
    rules: DormancyRules,
    cells: CellSizes,
) -> DataFrame:
    """Count the customers remaining after each rule, given `order_totals` by `ACCOUNT_KEY`."""
    conditions = {"counting_orders": "n_orders > 0", **rules.hurdles()}
    n_passed_expr = case_when(
        (
            (f"({condition}) IS NOT TRUE", str(n_passed))
            for n_passed, condition in enumerate(conditions.values())
        ),
        str(len(conditions)),
    )
    combined_df = totals.select(
        "enterprise_id", *aliased_columns(cleared=n_passed_expr)
    )
    for name, members_df in (("suppressed", suppressed), ("candidate", candidates)):
        flagged_df = members_df.select(
            "enterprise_id", *aliased_columns(**{name: "TRUE"})
        )
        combined_df = combined_df.unionByName(flagged_df, allowMissingColumns=True)
    customers_df = combined_df.groupBy("enterprise_id").agg(
        *aliased_columns(
            cleared="max(cleared)",
            allowed="count(suppressed) = 0",
            candidate="count(candidate) > 0",
        )
    )
    steps = {
        "ordered": "count(cleared)",
        **{
            name: f"count_if(allowed AND cleared >= {n_passed})"
            for n_passed, name in enumerate(["not_suppressed", *conditions])
        },
        "non_emailable": "count_if(candidate)",
        "drawn": f"least(count_if(candidate), {literal(cells.sample_size)})",
    }
    return customers_df.selectExpr(
        explode_rows(
            {
                "step_no": str(step_no),
                "step_name": literal(name),
                "n_customers": count_expr,
            }
            for step_no, (name, count_expr) in enumerate(steps.items(), start=1)
        )
    )


def tier_overlap(dormant_df: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Summarize dormant customers by score tier. Those in send tiers would get both campaigns."""
    tiers_df = ranked_df.select(
        *aliased_columns(enterprise_id="customer_id"), "campaign_tier"
    )
    return (
        dormant_df.groupBy("enterprise_id")
        .agg(*aliased_columns(lifetime_value="sum(lifetime_value)"))
        .join(tiers_df, "enterprise_id", "left")
        .fillna({"campaign_tier": "Unscored"})
        .groupBy("campaign_tier")
        .agg(
            *aliased_columns(
                n_dormant="count(*)",
                dormant_share=f"count(*) / sum(count(*)) {window_clause()}",
                lifetime_value=sum_money("lifetime_value"),
            )
        )
    )
