"""Tests that compare model-fitting queries with in-memory reference implementations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from campaign_engine.columns import (
    ACTIVITY_FLAGS,
    BASE_SCORE,
    FEATURES,
    OCCASION_FLAGS,
    OUTCOME,
    SEASONAL_FLAGS,
)
from campaign_engine.queries.campaigns_sql import CAMPAIGN_FEATURE_HISTORY
from campaign_engine.queries.season_sql import RANKED_CTES
from tests.support import brute_force
from tests.support.brute_force import (
    BalancedModel,
    read_customers,
    filter_scorable,
    filter_trainable,
)
from tests.support.comparing import arrow_to_rows, assert_same_rows, fetch_duckdb_df

parametrize_scenarios = pytest.mark.parametrize(
    "scenario", ["sample", "awkward", "strained"]
)
parametrize_no_buyer_scenarios = pytest.mark.parametrize(
    "scenario", ["no_buyers", "empty"]
)

# Rounding scores to six decimals accounts for 5e-7; the rest allows for solver error.
SCORE_TOLERANCE = 6e-7


def align_by_customer(result, customers):
    """Reorder the result to match `customers`, asserting exactly one row per customer."""
    rows = result.to_pandas().set_index("customer_id")
    assert sorted(rows.index) == sorted(customers.index)
    return rows.loc[customers.index]


def assert_stratified_holdout(outcomes, split):
    for outcome in (0, 1):
        class_split = split[outcomes == outcome]
        assert (class_split == "test").sum() == round(len(class_split) / 5)
        assert set(class_split) == {"train", "test"}


def assert_scores_match_reference(scores, customers, training_rows):
    expected = BalancedModel.fit(training_rows).probability(customers)
    np.testing.assert_allclose(scores, expected, rtol=0, atol=SCORE_TOLERANCE)


def load_contacted_members(data_dir):
    history = fetch_duckdb_df(
        data_dir,
        f"FROM ({CAMPAIGN_FEATURE_HISTORY}) JOIN campaign_calendar USING (campaign_id)",
    )
    return filter_trainable(history[history.segment == "T"])


def load_scored_customers(data_dir):
    columns = "customer_id, predicted_score, outcome, intercept + health + seasonal + activity AS z"
    return fetch_duckdb_df(data_dir, f"WITH {RANKED_CTES} SELECT {columns} FROM scored")


@parametrize_scenarios
@pytest.mark.query("train_propensity_model")
def test_training_scores_all_rows_with_model_fitted_on_train_split(result, data_dir):
    customers = filter_trainable(read_customers(data_dir))
    rows = align_by_customer(result, customers)
    assert (rows[OUTCOME] == customers[OUTCOME]).all()
    assert_stratified_holdout(rows[OUTCOME], rows.split)
    assert_scores_match_reference(
        rows.predicted_score, customers, customers[rows.split == "train"]
    )
    assert (rows.predicted_class == (rows.predicted_score > 0.5)).all()


@parametrize_scenarios
@pytest.mark.query("fit_model_coefficients")
def test_final_model_matches_reference_fit_on_all_labelled_rows(result, data_dir):
    customers = filter_trainable(read_customers(data_dir))
    expected = BalancedModel.fit(customers)
    terms = result.to_pandas().set_index("term").loc[["intercept", *FEATURES]]
    np.testing.assert_allclose(terms.coefficient, expected.beta, rtol=1e-7, atol=1e-10)
    np.testing.assert_allclose(terms.lower_bound, [np.nan, *expected.lower], atol=1e-9)
    np.testing.assert_allclose(terms.upper_bound, [np.nan, *expected.upper], atol=1e-9)
    assert (terms.coefficient[terms.lower_bound == terms.upper_bound] == 0).all()
    sorted_terms = terms.drop("intercept").sort_values(
        ["coefficient", "term"], ascending=[False, True]
    )
    assert list(sorted_terms.coefficient_rank) == [1, 2, 3, 4, 5, 6]
    assert set(terms.n_rows) == {len(customers)}


@parametrize_scenarios
@pytest.mark.query("campaign_cycle_run")
def test_cycle_ranks_and_validates_with_trained_model(result, data_dir):
    customers = filter_scorable(read_customers(data_dir))
    rows = align_by_customer(result, customers)
    outcomes = customers[OUTCOME].where(customers[OUTCOME].isin([0, 1]))
    assert ((rows.split == "unlabelled") == outcomes.isna()).all()
    assert_stratified_holdout(outcomes, rows.split)
    assert_scores_match_reference(
        rows.predicted_score, customers, customers[rows.split == "train"]
    )
    assert (rows.model_decile == brute_force.assign_deciles(rows.predicted_score)).all()
    tiers = [
        None,
        "Priority",
        *["High Reach"] * 2,
        *["Broad Reach"] * 3,
        *["Suppress"] * 4,
    ]
    assert list(rows.campaign_tier) == [tiers[decile] for decile in rows.model_decile]
    lifts = outcomes.groupby(rows.model_decile).transform("mean") / outcomes.mean()
    np.testing.assert_allclose(rows.decile_lift, lifts)


@parametrize_scenarios
@pytest.mark.query("cross_validated_scores")
def test_cross_validation_produces_out_of_fold_scores(result, data_dir):
    customers = filter_trainable(read_customers(data_dir))
    rows = align_by_customer(result, customers)
    sizes = pd.crosstab(rows.fold, rows[OUTCOME])
    assert (
        list(sizes.index) == [1, 2, 3, 4, 5] and (sizes.max() - sizes.min() <= 1).all()
    )
    for fold, fold_rows in rows.groupby("fold"):
        training_rows = customers[rows.fold != fold]
        assert_scores_match_reference(
            fold_rows.predicted_score, customers.loc[fold_rows.index], training_rows
        )
        lift = brute_force.top_decile_lift(
            fold_rows[OUTCOME], fold_rows.predicted_score
        )
        np.testing.assert_allclose(fold_rows.fold_lift, lift)


@pytest.mark.parametrize("scenario", ["large_sample", "awkward"])
@pytest.mark.query("tree_challenger")
def test_tree_and_logistic_models_use_same_split(result, data_dir):
    customers = filter_trainable(read_customers(data_dir))
    rows = align_by_customer(result, customers)
    assert_stratified_holdout(rows[OUTCOME], rows.split)
    assert_scores_match_reference(
        rows.logistic_score, customers, customers[rows.split == "train"]
    )
    assert rows.tree_score.between(0, 1).all()
    assert (
        rows.tree_score.groupby([customers[name] for name in FEATURES]).nunique() == 1
    ).all()


@pytest.mark.parametrize("scenario", ["large_sample"])
@pytest.mark.query("tree_challenger")
def test_tree_holdout_auc_is_comparable_to_logistic(result):
    test_rows = result.to_pandas().query("split == 'test'")
    logistic_auc = brute_force.auc(test_rows[OUTCOME], test_rows.logistic_score)
    tree_auc = brute_force.auc(test_rows[OUTCOME], test_rows.tree_score)
    assert tree_auc >= logistic_auc - 0.01


@parametrize_scenarios
@pytest.mark.query("feature_group_ablation")
def test_ablation_fits_separate_model_per_feature_set(result, data_dir):
    customers = filter_trainable(read_customers(data_dir)).fillna(
        dict.fromkeys(OCCASION_FLAGS, 0)
    )
    y = customers[OUTCOME].to_numpy(int)
    variants = {
        "all": FEATURES,
        "no_health": SEASONAL_FLAGS + ACTIVITY_FLAGS,
        "no_seasonal": (BASE_SCORE, *ACTIVITY_FLAGS),
        "no_activity": (BASE_SCORE, *SEASONAL_FLAGS),
        "with_occasions": FEATURES + OCCASION_FLAGS,
    }
    assert sorted(result["variant"].to_pylist()) == sorted(variants)
    for row in result.to_pandas().itertuples():
        p = BalancedModel.fit(customers, variants[row.variant]).probability(customers)
        loss = -(brute_force.balanced_weights(y) * np.log(np.where(y, p, 1 - p))).mean()
        expected = (len(y), loss, brute_force.auc(y, p))
        assert (row.n_rows, row.balanced_log_loss, row.auc) == pytest.approx(
            expected, rel=1e-8
        )


@parametrize_scenarios
@pytest.mark.query("per_campaign_models")
def test_fits_separate_model_per_campaign_with_both_classes(result, data_dir):
    fitted = result.to_pandas().set_index(["campaign_id", "term"])
    campaigns = load_contacted_members(data_dir).groupby("campaign_id")
    fittable = {
        key: members for key, members in campaigns if members[OUTCOME].nunique() == 2
    }
    assert len(fitted) == 7 * len(fittable) > 0
    for key, members in fittable.items():
        terms = fitted.loc[key].loc[["intercept", *FEATURES]]
        expected = BalancedModel.fit(members).beta
        np.testing.assert_allclose(terms.coefficient, expected, rtol=1e-6, atol=1e-9)
        assert set(terms.n_rows) == {len(members)}
        assert set(terms.n_converters) == {members[OUTCOME].sum()}


@parametrize_scenarios
@pytest.mark.query("model_decay_backtest")
def test_backtest_trains_before_cutoff_and_scores_later_campaigns(result, data_dir):
    members = load_contacted_members(data_dir)
    cutoff = date(2025, 6, 1)
    model = BalancedModel.fit(members[members.window_end < cutoff])
    test_campaigns = members[members.window_start >= cutoff].groupby("campaign_id")
    assert result.num_rows == test_campaigns.ngroups
    for row in result.to_pylist():
        campaign_rows = test_campaigns.get_group(row["campaign_id"])
        start = campaign_rows.window_start.iloc[0]
        assert row == {
            "campaign_id": row["campaign_id"],
            "model_age_months": (start.year - 2025) * 12 + start.month - 6,
            "n_members": len(campaign_rows),
            "n_converters": campaign_rows[OUTCOME].sum(),
            "auc": pytest.approx(
                brute_force.auc(
                    campaign_rows[OUTCOME], model.probability(campaign_rows)
                )
            ),
        }


@parametrize_scenarios
@pytest.mark.query("platt_calibration")
def test_platt_calibration_matches_unregularized_logistic_regression(result, data_dir):
    customers = load_scored_customers(data_dir).set_index("customer_id")
    rows = align_by_customer(result, customers)
    labelled = customers.dropna()
    shift, slope = brute_force.fit_logistic_newton(
        labelled[["z"]].to_numpy(), labelled.outcome.to_numpy(), 1.0, 0.0
    )
    np.testing.assert_allclose(rows.slope, slope, rtol=1e-6)
    np.testing.assert_allclose(rows.intercept_shift, shift, rtol=1e-6)
    expected = brute_force.sigmoid(slope * customers.z + shift)
    np.testing.assert_allclose(rows.calibrated_probability, expected, atol=1e-7)
    assert rows.calibrated_probability[labelled.index].mean() == pytest.approx(
        labelled.outcome.mean()
    )
    assert (rows.predicted_score == customers.predicted_score).all()


@parametrize_scenarios
@pytest.mark.query("isotonic_calibration")
def test_isotonic_calibration_matches_monotonic_least_squares_fit(result, data_dir):
    labelled = load_scored_customers(data_dir).dropna()
    counts = labelled.groupby("predicted_score").outcome.agg(["sum", "size"])
    mapping = result.to_pandas().sort_values("predicted_score")
    assert list(mapping.predicted_score) == list(counts.index)
    assert list(mapping.n_customers) == list(counts["size"])
    assert list(mapping.n_converters) == list(counts["sum"])
    expected = brute_force.isotonic(counts["sum"], counts["size"])
    np.testing.assert_allclose(mapping.calibrated_probability, expected, atol=1e-12)
    assert mapping.calibrated_probability.is_monotonic_increasing


@parametrize_scenarios
@pytest.mark.query("upstream_value_score")
def test_base_score_covers_all_buyers_and_increases_with_expected_revenue(
    result, data_dir
):
    buyers = fetch_duckdb_df(
        data_dir,
        "SELECT DISTINCT enterprise_id FROM order_headers WHERE order_date < '2026-06-01'",
    )
    rows = result.to_pandas().sort_values("expected_revenue")
    assert sorted(rows.enterprise_id) == sorted(buyers.enterprise_id.dropna())
    assert rows[BASE_SCORE].is_monotonic_increasing and rows.expected_revenue.min() >= 0
    assert rows[BASE_SCORE].min() >= 0 and rows[BASE_SCORE].max() == 10


@parametrize_no_buyer_scenarios
@pytest.mark.parametrize(
    "n_columns",
    [
        pytest.param(n_columns, id=name, marks=pytest.mark.query(name))
        for name, n_columns in {
            "train_propensity_model": 5,
            "fit_model_coefficients": 6,
            "campaign_cycle_run": 6,
            "tree_challenger": 5,
            "feature_group_ablation": 4,
            "per_campaign_models": 5,
            "upstream_value_score": 3,
        }.items()
    ],
)
def test_returns_empty_result_without_buyers(result, n_columns):
    assert result.shape == (0, n_columns)


@parametrize_no_buyer_scenarios
@pytest.mark.parametrize(
    ("column", "values"),
    [
        pytest.param(
            "predicted_score",
            [None] * 12,
            marks=pytest.mark.query("cross_validated_scores"),
        ),
        pytest.param(
            "slope", [None] * 12, marks=pytest.mark.query("platt_calibration")
        ),
        pytest.param("auc", [None], marks=pytest.mark.query("model_decay_backtest")),
        pytest.param(
            "calibrated_probability",
            [0],
            marks=pytest.mark.query("isotonic_calibration"),
        ),
    ],
)
def test_preserves_rows_without_positive_labels(result, scenario, column, values):
    assert result[column].to_pylist() == (values if scenario == "no_buyers" else [])


@pytest.mark.parametrize("scenario", ["sample", "strained"])
@pytest.mark.query("uplift_by_decile")
def test_uplift_deciles_use_models_trained_on_earlier_campaigns(
    scenario, data_dir, result
):
    history = fetch_duckdb_df(
        data_dir,
        f"FROM ({CAMPAIGN_FEATURE_HISTORY}) JOIN campaign_calendar USING (campaign_id)",
    )
    members = filter_trainable(history[history.segment.isin(["T", "H"])])
    cutoff, as_of = date(2025, 6, 1), date(2026, 6, 1)
    training_rows = members[members.window_end < cutoff]
    remaining = members[members.window_end >= cutoff]
    test_rows = remaining[
        (remaining.window_start >= cutoff) & (remaining.window_end < as_of)
    ]
    bounds = np.percentile(
        training_rows[list(FEATURES)].to_numpy(float), [2, 98], axis=0
    )

    def fit_and_predict(cell_rows):
        x = cell_rows[list(FEATURES)].to_numpy(float).clip(*bounds)
        y = cell_rows[OUTCOME].to_numpy(int)
        beta = brute_force.fit_logistic_newton(x, y, np.ones(len(y)), 1.0)
        return BalancedModel(list(FEATURES), *bounds, beta).probability(test_rows)

    uplift = np.subtract(
        *(
            fit_and_predict(training_rows[training_rows.segment == cell])
            for cell in "TH"
        )
    ).round(6)
    expected = []
    for decile, rows in test_rows.assign(uplift=uplift).groupby(
        brute_force.assign_deciles(uplift)
    ):
        cells = [rows[OUTCOME][rows.segment == cell].astype(float) for cell in "TH"]
        rates = [cell.mean() for cell in cells]
        std_error = np.sqrt(sum(cell.var(ddof=0) / max(len(cell), 1) for cell in cells))
        metrics = [
            None if np.isnan(n) else n for n in (*rates, rates[0] - rates[1], std_error)
        ]
        expected.append((decile, *map(len, cells), rows.uplift.mean(), *metrics))
    assert len(expected) > 5
    assert_same_rows(arrow_to_rows(result), expected)


@parametrize_no_buyer_scenarios
@pytest.mark.query("uplift_by_decile")
def test_uplift_is_empty_without_buyers(scenario, result):
    assert result.num_rows == 0 and result.column_names[::7] == [
        "uplift_decile",
        "std_error",
    ]
