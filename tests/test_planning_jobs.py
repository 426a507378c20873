"""Tests for season contact planning and scheduled retraining against reference implementations."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from campaign_engine.columns import OUTCOME
from campaign_engine.errors import ConfigurationError
from campaign_engine.frames import create_local_df
from campaign_engine.operators.contact_plan import plan_contacts
from campaign_engine.plans.model_refresh import run_model_refresh
from campaign_engine.queries.campaigns_sql import CAMPAIGN_FEATURE_HISTORY
from campaign_engine.queries.season_sql import ALL_SCORES_CTES
from campaign_engine.queries.suppression_sql import SUPPRESSION_LIST
from campaign_engine.queries.training import REVIEW_DATES
from campaign_engine.sources.model_store import load_model
from campaign_engine.sources.synthetic import TRUE_MODEL
from campaign_engine.sources.warehouse import Warehouse
from tests.support import brute_force
from tests.support.comparing import (
    arrow_to_rows,
    assert_same_rows,
    fetch_duckdb_df,
    run_duckdb_query,
    collect_rows,
)
from tests.support.failures import (
    Interrupted,
    commit_marker_fragment,
    list_data_files,
    failing_before,
)

parametrize_scenarios = pytest.mark.parametrize(
    "scenario", ["sample", "strained", "no_buyers", "empty"]
)


def build_greedy_plan(offers, budgets, max_per_customer):
    campaign_counts = Counter()
    customer_counts = Counter()
    plan = []
    for campaign, customer, score in sorted(offers, key=lambda o: (-o[2], o[1], o[0])):
        if (
            campaign_counts[campaign] < budgets.get(campaign, 0)
            and customer_counts[customer] < max_per_customer
        ):
            campaign_counts[campaign] += 1
            customer_counts[customer] += 1
            plan.append((campaign, customer, score, campaign_counts[campaign]))
    return sorted(plan)


def load_scored_history(data_dir, **table_overrides):
    """Return the feature history scored by model v1, overriding tables with the given queries."""
    override_sql = "".join(
        f"CREATE TABLE other_{name} AS {query}; CREATE OR REPLACE VIEW {name} AS FROM other_{name};"
        for name, query in table_overrides.items()
    )
    subjects_sql = f"""FROM ({CAMPAIGN_FEATURE_HISTORY}) JOIN campaign_calendar USING (campaign_id)
        WHERE isfinite(base_propensity_score)"""
    scores_sql = f"WITH subjects AS ({subjects_sql}), {ALL_SCORES_CTES} FROM all_scores"
    return fetch_duckdb_df(
        data_dir, f"{override_sql} {scores_sql} WHERE model_version = 'v1'"
    )


@pytest.mark.parametrize("per_customer", [1, 3])
def test_contact_plan_matches_sequential_greedy_allocation(
    strained_spark, per_customer
):
    rng = random.Random(per_customer)
    offers = [
        (
            campaign,
            f"c{customer}",
            rng.choice([0.5, 0.5, 0.500001, round(rng.random(), 2)]),
        )
        for campaign in range(-1, 6)
        for customer in rng.sample(range(150), 140)
    ]
    budgets = {-1: 40, 0: 1, 1: 0, 2: 65, 3: 25, 4: 1_000}
    schema = "campaign_id bigint, customer_id string, predicted_score double"
    plan_df = plan_contacts(
        create_local_df(strained_spark, offers, schema), budgets, per_customer
    )
    assert sorted(collect_rows(plan_df)) == build_greedy_plan(
        offers, budgets, per_customer
    )


@parametrize_scenarios
@pytest.mark.query("season_contact_plan")
def test_season_plan_uses_prior_orders_and_excludes_suppressed_customers(
    scenario, data_dir, result
):
    offers_pdf = load_scored_history(
        data_dir,
        campaign_audiences=f"""
            SELECT customer_id AS enterprise_id, campaign_id, 'T' AS segment, base_propensity_score
            FROM customer_signals, campaign_calendar
            WHERE window_start BETWEEN '2025-11-01' AND '2026-01-31'
                AND customer_id NOT IN (SELECT enterprise_id FROM ({SUPPRESSION_LIST}))""",
        order_headers="FROM order_headers WHERE order_date < '2025-11-01'",
    )[["campaign_id", "enterprise_id", "predicted_score"]]
    budgets_sql = """SELECT campaign_id, count(DISTINCT enterprise_id) FROM campaign_audiences
        WHERE segment = 'T' GROUP BY ALL"""
    budgets = dict(run_duckdb_query(data_dir, budgets_sql).fetchall())
    assert_same_rows(
        arrow_to_rows(result),
        build_greedy_plan(offers_pdf.itertuples(index=False), budgets, 2),
    )
    assert result.column_names == [
        "campaign_id",
        "customer_id",
        "predicted_score",
        "send_rank",
    ]
    assert result.num_rows or scenario != "sample"


@parametrize_scenarios
@pytest.mark.query("model_refresh_run")
def test_model_reviews_use_point_in_time_data(scenario, data_dir, result):
    def compute_top_decile_lift(scorer, pdf):
        if scorer is None or pdf.empty:
            return None
        if not pdf[OUTCOME].any():
            return 0.0
        top_outcomes = pdf[OUTCOME][
            brute_force.assign_deciles(scorer(pdf).round(6)) == 1
        ]
        return top_outcomes.mean() / pdf[OUTCOME].mean() if len(top_outcomes) else None

    expected = []
    version = "v1"
    incumbent = lambda pdf: pdf.predicted_score
    for review_date in REVIEW_DATES:
        history_pdf = load_scored_history(
            data_dir,
            order_headers=f"FROM order_headers WHERE loaded_at < '{review_date}'",
            campaign_calendar=f"FROM campaign_calendar WHERE window_end < '{review_date}'",
        ).query("segment == 'T'")
        campaign_ids = history_pdf.sort_values(
            ["window_end", "campaign_id"]
        ).campaign_id.unique()
        is_test = history_pdf.campaign_id.isin(
            campaign_ids[4 * len(campaign_ids) // 5 :]
        )
        train_pdf = history_pdf[~is_test]
        test_pdf = history_pdf[is_test]
        challenger = None
        if train_pdf[OUTCOME].nunique() == 2:
            challenger = brute_force.BalancedModel.fit(train_pdf).probability
        incumbent_lift = compute_top_decile_lift(incumbent, test_pdf)
        challenger_lift = compute_top_decile_lift(challenger, test_pdf)
        promoted = bool((challenger_lift or 0) > (incumbent_lift or 0))
        previous_version = version
        if promoted:
            version, incumbent = str(review_date), challenger
        expected.append(
            (
                review_date,
                len(train_pdf),
                len(test_pdf),
                previous_version,
                incumbent_lift,
                challenger_lift,
                promoted,
                version,
            )
        )
    assert_same_rows(arrow_to_rows(result), expected)


def test_refresh_resumes_appends_reviews_and_never_promotes_unlogged_model(
    spark, sample_dir, tmp_path
):
    negated_coefficients = {
        name: -weight for name, weight in TRUE_MODEL.coefficients.items()
    }
    inverted_model = replace(TRUE_MODEL, coefficients=negated_coefficients)
    first_date = date(2025, 6, 1)
    second_date = date(2026, 6, 1)

    def refresh(*review_dates):
        log_df = run_model_refresh(
            Warehouse(spark, sample_dir), inverted_model, review_dates, str(tmp_path)
        )
        return sorted(collect_rows(log_df))

    for marker in (
        commit_marker_fragment("reviews/changes", 0),
        commit_marker_fragment("in_use", 1),
    ):
        with failing_before(tmp_path, marker), pytest.raises(Interrupted):
            refresh(first_date)
        assert (
            load_model(spark, f"{tmp_path}/in_use").coefficients
            == inverted_model.coefficients
        )
    challenger_files = list_data_files(tmp_path / "challengers")
    (review,) = refresh(first_date)
    assert (
        review[-2:] == (True, "2025-06-01")
        and list_data_files(tmp_path / "challengers") == challenger_files
    )
    promoted_model = load_model(spark, f"{tmp_path}/challengers/{first_date}")
    assert load_model(spark, f"{tmp_path}/in_use") == promoted_model

    existing_review, new_review = refresh(first_date, second_date)
    assert existing_review == review and (new_review[0], new_review[3]) == (
        second_date,
        "2025-06-01",
    )
    assert load_model(spark, f"{tmp_path}/in_use").version == new_review[-1]
    with pytest.raises(ConfigurationError, match="after 2025-12-01"):
        refresh(date(2025, 12, 1))
