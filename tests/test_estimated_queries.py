"""Tests that approximate and random-sampling queries meet their documented guarantees."""

import numpy as np
import pandas as pd
import pytest

from campaign_engine.columns import (
    BASE_SCORE,
    CONTACT_COLUMNS,
    LIFETIME_COLUMNS,
    OUTCOME,
)
from campaign_engine.queries.ingestion_sql import MERGE_LATEST_CONTACTS
from campaign_engine.queries.reactivation_sql import REACTIVATION_CHANNELS
from campaign_engine.queries.season_sql import RANKED_CTES
from tests.support.brute_force import read_customers
from tests.support.comparing import (
    arrow_to_rows,
    assert_same_rows,
    fetch_duckdb_df,
    run_duckdb_query,
)

parametrize_scenarios = pytest.mark.parametrize(
    "scenario", ["large_sample", "awkward", "strained"]
)

MAILABLE_SQL = f"""
SELECT enterprise_id, {", ".join(CONTACT_COLUMNS)}
FROM ({REACTIVATION_CHANNELS}) JOIN ({MERGE_LATEST_CONTACTS}) USING (enterprise_id)
WHERE channel = 'mail'
"""


def quantile_tolerance_range(values, probability):
    tolerance = 0.001 + 2 / len(values)
    return np.quantile(
        values, np.clip([probability - tolerance, probability + tolerance], 0, 1)
    )


@parametrize_scenarios
@pytest.mark.query("approx_winsor_bounds")
def test_approx_bounds_are_within_rank_tolerance(result, data_dir):
    customers = read_customers(data_dir)
    assert result["column_name"].to_pylist() == [BASE_SCORE, *LIFETIME_COLUMNS]
    for name, n_values, *estimates in arrow_to_rows(result):
        values = customers[name][np.isfinite(customers[name])]
        assert n_values == len(values)
        for estimate, probability in zip(estimates, (0.02, 0.5, 0.98), strict=True):
            lower, upper = quantile_tolerance_range(values, probability)
            assert lower <= estimate <= upper


@parametrize_scenarios
@pytest.mark.query("approx_score_deciles")
def test_approx_decile_boundaries_are_within_rank_tolerance(result, data_dir):
    sql = f"WITH {RANKED_CTES} SELECT customer_id, predicted_score FROM scored"
    exact = run_duckdb_query(data_dir, sql)
    assert_same_rows(arrow_to_rows(result.select([0, 1])), exact.fetchall())
    rows = result.to_pandas()
    for boundary in range(1, 10):
        lower, upper = quantile_tolerance_range(rows.predicted_score, boundary / 10)
        is_above = rows.model_decile <= 10 - boundary
        min_above = rows.predicted_score[is_above].min()
        max_below = rows.predicted_score[~is_above].max()
        assert max_below < min_above and max_below <= upper and lower < min_above


@parametrize_scenarios
@pytest.mark.query("approx_campaign_reach")
def test_approx_reach_is_within_five_percent(result, data_dir):
    exact = run_duckdb_query(
        data_dir,
        """SELECT channel, CAST(date_trunc('quarter', window_start) AS DATE) AS quarter,
            count(DISTINCT campaign_id), count(DISTINCT enterprise_id)
        FROM campaign_audiences JOIN campaign_calendar USING (campaign_id)
        WHERE segment = 'T' GROUP BY CUBE (channel, quarter)""",
    ).fetchall()
    assert {row[:3]: row[3] for row in arrow_to_rows(result)} == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=3
    )


@pytest.mark.parametrize("scenario", ["sample", "awkward"])
@pytest.mark.query("lift_confidence_intervals")
def test_confidence_intervals_match_customer_level_bootstrap(result, data_dir):
    sql = f"WITH {RANKED_CTES} SELECT model_decile, outcome FROM ranked"
    labelled = fetch_duckdb_df(data_dir, sql).dropna()
    indices = np.random.default_rng(1).integers(
        len(labelled), size=(2000, len(labelled))
    )
    deciles = labelled.model_decile.to_numpy()[indices]
    outcomes = labelled.outcome.to_numpy()[indices]
    assert sorted(result["model_decile"].to_pylist()) == sorted(
        set(labelled.model_decile)
    )
    for decile, n_converters, lift, low, high in arrow_to_rows(result):
        decile_outcomes = labelled.outcome[labelled.model_decile == decile]
        assert (n_converters, lift) == pytest.approx(
            (decile_outcomes.sum(), decile_outcomes.mean() / labelled.outcome.mean())
        )
        assert 0 <= low <= high
        if n_converters >= 20:
            lifts = outcomes.mean(axis=1, where=deciles == decile) / outcomes.mean(
                axis=1
            )
            expected = np.quantile(lifts, [0.025, 0.975])
            np.testing.assert_allclose(
                [low, high], expected, atol=0.1 * np.ptp(expected)
            )


@pytest.mark.parametrize("scenario", ["no_buyers"])
@pytest.mark.query("lift_confidence_intervals")
def test_lift_is_null_without_buyers(result):
    assert arrow_to_rows(result) == [(10, 0, None, None, None)]


@parametrize_scenarios
@pytest.mark.query("stratified_split")
def test_split_holds_out_20_percent_per_class_and_balances_weights(result, data_dir):
    outcomes = read_customers(data_dir)[OUTCOME]
    rows = result.to_pandas().set_index("customer_id").sort_index()
    assert rows[OUTCOME].to_dict() == outcomes[outcomes.isin([0, 1])].to_dict()
    n_train = (rows.split == "train").sum()
    for _, class_rows in rows.groupby(OUTCOME):
        assert (class_rows.split == "test").sum() == round(len(class_rows) / 5)
        assert class_rows.class_weight.nunique() == 1
        assert class_rows.class_weight[
            class_rows.split == "train"
        ].sum() == pytest.approx(n_train / 2)
    lower_ids = rows.iloc[: len(rows) // 2]
    assert (lower_ids.split == "test").mean() == pytest.approx(
        0.2, abs=2 / len(rows) ** 0.5
    )


@parametrize_scenarios
@pytest.mark.query("fixed_size_sample")
def test_sample_has_exact_size_and_is_unbiased(result, data_dir):
    population = run_duckdb_query(
        data_dir,
        """SELECT enterprise_id, count(*) FROM contact_records
        WHERE enterprise_id IS NOT NULL GROUP BY enterprise_id""",
    )
    assert_same_rows(arrow_to_rows(result.select([0, 1])), population.fetchall())
    rows = result.to_pandas()
    sampled = rows[rows.is_drawn]
    assert {len(sampled)} == set(rows.sample_size) == {min(len(rows), 11_211)}
    assert 0.47 < (sampled.enterprise_id < rows.enterprise_id.median()).mean() < 0.53
    assert (sampled.n_records > 1).mean() == pytest.approx(
        (rows.n_records > 1).mean(), abs=0.02
    )


@parametrize_scenarios
@pytest.mark.query("test_holdout_split")
def test_cells_are_assigned_by_global_random_rank(result, data_dir):
    rows = result.to_pandas()
    ids = read_customers(data_dir).index
    size = len(ids)
    assert sorted(rows.customer_id) == sorted(ids) and set(rows.audience_size) == {size}
    assert sorted(rows.rand_rank) == list(range(1, size + 1))
    assert list(rows.segment) == list(
        np.where(rows.rand_rank <= size * 10_000 // 11_211, "T", "H")
    )
    assert abs(rows.customer_id.rank().corr(rows.rand_rank)) < 5 / size**0.5


@parametrize_scenarios
@pytest.mark.query("reactivation_audience")
def test_small_audience_contains_latest_record_for_every_candidate(result, data_dir):
    expected = run_duckdb_query(data_dir, MAILABLE_SQL).fetchall()
    assert_same_rows(arrow_to_rows(result.drop(["rand_rank", "segment"])), expected)
    assert sorted(result["rand_rank"].to_pylist()) == list(range(1, len(expected) + 1))
    assert list(pd.unique(result["segment"].to_numpy())) == ["T"]


@parametrize_scenarios
@pytest.mark.query("test_cell_export")
def test_mailing_file_preserves_string_values(result, data_dir):
    expected = run_duckdb_query(
        data_dir, f"SELECT 'T', * FROM ({MAILABLE_SQL})"
    ).fetchall()
    assert_same_rows(arrow_to_rows(result), expected)


@pytest.mark.parametrize("scenario", ["empty"])
@pytest.mark.parametrize(
    "n_rows",
    [
        pytest.param(n_rows, id=name, marks=pytest.mark.query(name))
        for name, n_rows in {
            "approx_winsor_bounds": 4,
            "approx_score_deciles": 0,
            "approx_campaign_reach": 0,
            "lift_confidence_intervals": 0,
            "stratified_split": 0,
            "fixed_size_sample": 0,
            "test_holdout_split": 0,
            "reactivation_audience": 0,
            "test_cell_export": 0,
        }.items()
    ],
)
def test_handles_empty_tables(result, n_rows):
    assert result.num_rows == n_rows
