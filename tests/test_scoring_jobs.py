"""Tests for score banding, scoring output files and validation against actuals."""

import re
from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from campaign_engine.columns import BASE_SCORE, OUTCOME
from campaign_engine.errors import InputError
from campaign_engine.frames import create_local_df
from campaign_engine.functions.signals import SHARE_COLUMNS
from campaign_engine.operators.bands import ScoreBands, assign_deciles_by_group
from campaign_engine.operators.features import with_window_flags
from campaign_engine.operators.histograms import score_histogram
from campaign_engine.operators.lift import join_actuals, bootstrap_lift_intervals
from campaign_engine.operators.scoring import rank_customers, build_scored_file
from campaign_engine.operators.segments import segment_profile, select_segment
from campaign_engine.plans import scoring
from campaign_engine.sources.model_store import select_model
from campaign_engine.sources.schemas import SCORED_SCHEMA
from tests.support import brute_force
from tests.support.comparing import read_csv_export, collect_rows
from tests.support.warehouses import customer, make_table_df


@pytest.fixture(scope="module")
def customers(awkward):
    return awkward["customer_signals"]


@pytest.fixture(scope="module")
def model(awkward):
    return select_model(awkward["scoring_models"], "v1")


@pytest.fixture(scope="module")
def ranked(customers, model):
    return rank_customers(customers, model, shares=True)


def assign_score_bands(spark, scores):
    df = create_local_df(spark, zip(scores), "predicted_score double")
    return ScoreBands.fit(df, subdeciles=True).label(df).toArrow().to_pandas()


class TestBands:
    def test_bands_match_pandas_qcut(self, spark):
        bands_pdf = assign_score_bands(
            spark, np.random.default_rng(2).beta(2, 5, 1234).round(3).tolist()
        )
        assert (
            bands_pdf.model_decile
            == 10 - pd.qcut(bands_pdf.predicted_score, 10, labels=False)
        ).all()
        for decile, decile_pdf in bands_pdf.groupby("model_decile"):
            bins, edges = pd.qcut(
                decile_pdf.predicted_score, 10, False, True, duplicates="drop"
            )
            assert list(decile_pdf.model_subdecile) == [
                f"{decile}_{len(edges) - 1 - b}" for b in bins
            ]

    @settings(max_examples=5)
    @given(
        st.lists(st.integers(0, 10**6) | st.sampled_from([0, 5, 10**6]), min_size=120)
    )
    @example([5] * 12)
    @example(list(range(11)))
    def test_bands_are_monotonic_and_ties_share_a_band(self, spark, scaled_scores):
        bands_pdf = assign_score_bands(
            spark, [score / 1e6 for score in sorted(scaled_scores, reverse=True)]
        )
        assert list(bands_pdf.model_decile) == list(
            brute_force.assign_deciles(bands_pdf.predicted_score)
        )
        ranks = list(zip(bands_pdf.model_decile, bands_pdf.subdecile_rank, strict=True))
        assert ranks == sorted(ranks) and ranks[0][1] == 1
        assert (
            bands_pdf.groupby("predicted_score").model_subdecile.nunique() == 1
        ).all()

    def test_small_groups_use_per_group_decile_edges(self, spark):
        rng = np.random.default_rng(4)
        groups = {
            size: rng.random(size).round(size % 2 + 1).tolist() for size in range(1, 45)
        }
        rows = [(size, score) for size, scores in groups.items() for score in scores]
        scored_df = create_local_df(spark, rows, "part int, predicted_score double")
        deciles_df = assign_deciles_by_group(
            score_histogram(scored_df, ["part"]), ["part"]
        )
        assert set(
            collect_rows(deciles_df.select("part", "predicted_score", "model_decile"))
        ) == {
            (size, *score_and_decile)
            for size, scores in groups.items()
            for score_and_decile in zip(
                scores, brute_force.assign_deciles(scores), strict=True
            )
        }


class TestScoredFile:
    def test_shares_sum_to_100_unless_no_signal_contributes(self, ranked):
        totals = [sum(shares) for shares in collect_rows(ranked.select(*SHARE_COLUMNS))]
        assert 0 in totals and all(
            total == 0 or abs(total - 100) < 0.11 for total in totals
        )

    def test_unbounded_model_does_not_clip_features(self, spark, awkward):
        unbounded_model = select_model(awkward["scoring_models"], "v0")
        outlier_df = make_table_df(spark, "customer_signals", [customer(1, base=750.0)])
        row = build_scored_file(outlier_df, unbounded_model).first()
        assert (row[BASE_SCORE], row.predicted_score, row.model_subdecile) == (
            750,
            0.5,
            "10_1",
        )

    @pytest.mark.parametrize("column", ["customer_id", BASE_SCORE])
    def test_missing_column_fails_fast(self, customers, model, tmp_path, column):
        with pytest.raises(InputError, match=column):
            scoring.write_scored_file(
                customers.drop(column), model, str(tmp_path / "scored")
            )
        assert not (tmp_path / "scored").exists()

    def test_rerun_overwrites_output_sorted_by_descending_score(
        self, strained_spark, awkward, model, tmp_path
    ):
        customers_df = strained_spark.read.parquet(awkward.path("customer_signals"))
        for _ in range(2):
            scoring.write_scored_file(customers_df, model, str(tmp_path / "scored"))
        headers, rows = read_csv_export(tmp_path / "scored")
        assert len(headers) > 1 and all(
            header == list(SCORED_SCHEMA) for header in headers
        )
        sort_keys = [(int(row[2] or 99), -float(row[1] or 0)) for row in rows]
        assert sort_keys == sorted(sort_keys) and len(rows) == customers_df.count()

    def test_deliverable_has_business_headers(self, customers, model, tmp_path):
        scoring.write_deliverable(customers, model, str(tmp_path / "export"))
        headers, rows = read_csv_export(tmp_path / "export")
        assert ",".join(headers[0]) == (
            "Customer ID,Conversion Likelihood,Campaign Tier,Decile,Subdecile,"
            "Customer Health Score %,Seasonal Return Signal %,Recent Activity Signal %"
        )
        scores = [float(row[1]) for row in rows]
        assert scores == sorted(scores, reverse=True)

    def test_rejects_window_end_before_start(self, awkward, customers):
        with pytest.raises(ValueError, match="before it starts"):
            with_window_flags(
                customers, awkward["order_headers"], date(2026, 2, 1), date(2026, 1, 1)
            )


class TestSegments:
    def test_selects_all_customers_without_filters(self, ranked):
        assert (
            segment_profile(select_segment(ranked)).first().n_customers
            == ranked.count()
        )

    def test_filters_by_tier_signal_and_min_score(self, ranked):
        selected_rows = select_segment(
            ranked, ["Suppress"], "Customer Health Score", 0.3
        ).collect()
        expected = [
            row.customer_id
            for row in ranked.collect()
            if row.model_decile >= 7
            and row.predicted_score >= 0.3
            and row[SHARE_COLUMNS[0]] == max(row[share] for share in SHARE_COLUMNS)
        ]
        assert [row.customer_id for row in selected_rows] == expected != []

    def test_rejects_unknown_tier_or_signal(self, ranked):
        with pytest.raises(ValueError, match="priority"):
            select_segment(ranked, tiers=["priority"])
        with pytest.raises(ValueError, match="momentum"):
            select_segment(ranked, signal="momentum")


class TestValidation:
    def test_duplicate_actuals_do_not_fan_out_join(self, spark):
        scored_df = create_local_df(spark, [(1,), (2,), (3,)], "customer_id bigint")
        outcomes = [(1, 0), (1, 1), (1, 1), (2, 7), (4, 1)]
        actuals_df = create_local_df(
            spark, outcomes, f"customer_id bigint, {OUTCOME} int"
        )
        assert sorted(collect_rows(join_actuals(scored_df, actuals_df))) == [
            (1, 1),
            (2, None),
            (3, None),
        ]

    def test_reports_are_sorted_by_decile_and_formatted(
        self, ranked, customers, tmp_path
    ):
        lift_rows = scoring.validate_lift(ranked, customers, str(tmp_path)).collect()
        (header,), rows = read_csv_export(tmp_path / "lift_report")
        report_pdf = pd.DataFrame(rows, columns=header)
        assert list(report_pdf.model_decile.astype(int)) == sorted(
            row.model_decile for row in lift_rows
        )
        assert list(report_pdf.conversion_rate) == [
            f"{row.conversion_rate:.1%}" for row in lift_rows
        ]
        assert all(
            re.fullmatch(r"\d\.\d\dx", lift) for lift in report_pdf.lift_vs_baseline
        )
        top_decile = lift_rows[0]
        total_converters = sum(row.n_converters for row in lift_rows)
        rates = (
            top_decile.n_converters / total_converters,
            top_decile.conversion_rate,
            top_decile.population_rate,
        )
        headline = [
            *(f"{rate:.1%}" for rate in rates),
            f"{top_decile.lift_vs_baseline:.2f}x",
        ]
        assert read_csv_export(tmp_path / "headline")[1] == [headline]

    def test_bootstrap_intervals_are_deterministic_per_seed(self, ranked):
        baseline, same_seed, other_seed = (
            collect_rows(bootstrap_lift_intervals(ranked, seed)) for seed in (1, 1, 2)
        )
        assert baseline == same_seed != other_seed
