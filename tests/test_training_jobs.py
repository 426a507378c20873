"""Test model fitting and the artifacts written by the training jobs."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from campaign_engine.columns import BASE_SCORE, FEATURES, OUTCOME
from campaign_engine.errors import ConfigurationError, InputError, SingleClassError
from campaign_engine.functions.sql import column_map, is_in
from campaign_engine.model import Bounds
from campaign_engine.operators.calibration import SigmoidCalibration, fit_sigmoid
from campaign_engine.operators.training import (
    balanced_class_weights,
    fit_model,
    filter_trainable_rows,
)
from campaign_engine.operators.trees import TreeSettings
from campaign_engine.operators.winsorize import apply_bounds
from campaign_engine.plans import inputs, studies, training
from campaign_engine.plans.base_scores import build_base_scores
from campaign_engine.plans.campaign_cycle import run_cycle
from campaign_engine.sources.csv_files import replace_csv
from campaign_engine.sources.model_store import load_bounds, load_model, save_models
from campaign_engine.sources.synthetic import TRUE_MODEL, generate_customers
from campaign_engine.sources.warehouse import Warehouse
from tests.support import brute_force
from tests.support.comparing import assert_same_rows, collect_rows, read_stored_table
from tests.support.failures import Interrupted, list_data_files, failing_before
from tests.support.warehouses import customer, make_table_df, order, write_warehouse

AS_OF_DATE = date(2026, 6, 1)


@pytest.fixture(scope="module")
def customers(awkward):
    return awkward["customer_signals"]


def train(customers_df, folder):
    return training.train(customers_df, str(folder / "model"), str(folder / "reports"))


class TestFit:
    def test_coefficients_match_spark_ml(self, spark):
        customers_df = generate_customers(spark, 2000).coalesce(2)
        model = fit_model(customers_df)
        positive_weight, negative_weight = balanced_class_weights(
            model.n_converters, model.n_rows - model.n_converters
        )
        weighted_df = apply_bounds(customers_df, model.bounds).withColumns(
            column_map(
                weight=f"double(if({OUTCOME} = 1, {positive_weight}, {negative_weight}))"
            )
        )
        spark_ml_model = LogisticRegression(
            labelCol=OUTCOME,
            weightCol="weight",
            regParam=1 / model.n_rows,
            standardization=False,
            tol=1e-12,
        ).fit(
            VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
                weighted_df
            )
        )
        actual = [model.intercept, *model.coefficients.values()]
        np.testing.assert_allclose(
            actual, [spark_ml_model.intercept, *spark_ml_model.coefficients], atol=1e-5
        )

    def test_converges_with_separable_classes_and_large_values(self, spark):
        rows = [
            customer(key, base=1e4 * key, outcome=int(key >= 40)) for key in range(50)
        ]
        model = fit_model(make_table_df(spark, "customer_signals", rows))
        assert 39e4 < -model.intercept / model.coefficients[BASE_SCORE] < 40e4
        assert [model.coefficients[flag] for flag in FEATURES[1:]] == [0.0] * 5

    def test_recovers_true_model_from_synthetic_data(self, spark, tmp_path):
        run = train(generate_customers(spark, 200_000).checkpoint(), tmp_path)
        assert run.model.coefficients == pytest.approx(
            TRUE_MODEL.coefficients, abs=0.08
        )
        assert 2.8 <= run.reports["top_decile_lift"].first().lift_multiplier <= 3.2

    def test_raises_on_single_class_or_missing_column(self, customers, tmp_path):
        with pytest.raises(SingleClassError):
            fit_model(filter_trainable_rows(customers).where(f"{OUTCOME} = 1"))
        with pytest.raises(InputError, match=OUTCOME):
            train(customers.drop(OUTCOME), tmp_path)


class TestTrainingJob:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory):
        return tmp_path_factory.mktemp("training")

    @pytest.fixture(scope="class")
    @classmethod
    def run(cls, customers, folder):
        return train(customers, folder)

    def test_saved_model_matches_scoring_model(self, spark, run, folder):
        assert load_model(spark, str(folder / "model")) == run.model

    def test_reports_are_computed_on_test_split(self, run, folder):
        def read_report(name):
            return read_stored_table(folder / "reports" / name)

        test_pdf = run.scored.where("split = 'test'").toArrow().to_pandas()
        outcomes = test_pdf[OUTCOME]
        scores = test_pdf.predicted_score
        assert read_report("split_rates").set_index("split").n_rows["test"] == len(
            test_pdf
        )
        assert read_report("auc").auc[0] == pytest.approx(
            brute_force.auc(outcomes, scores)
        )
        lift = brute_force.top_decile_lift(outcomes, scores)
        assert read_report("top_decile_lift").lift_multiplier[0] == pytest.approx(lift)
        rates = outcomes.groupby(brute_force.assign_deciles(scores)).mean()
        assert list(read_report("decile_table").conversion_rate) == pytest.approx(
            list(rates)
        )
        accuracy = (
            read_report("classification_report").set_index("label").f1_value["accuracy"]
        )
        assert accuracy == pytest.approx((test_pdf.predicted_class == outcomes).mean())
        assert read_report("coefficients").coefficient[:6].is_monotonic_decreasing
        assert (
            read_report("bounds").set_index("feature").note[FEATURES[-1]] == "constant"
        )

    def test_held_out_rows_do_not_leak_into_training(self, customers, run, tmp_path):
        test_rows = run.scored.where("split = 'test'").collect()
        is_test_row = is_in("customer_id", (row.customer_id for row in test_rows))
        inflated_score_expr = f"if({is_test_row}, 500, {BASE_SCORE})"
        perturbed_df = customers.withColumns(
            column_map(**{BASE_SCORE: inflated_score_expr})
        )
        model = train(perturbed_df, tmp_path).model
        assert model.bounds == run.model.bounds
        assert model.coefficients == pytest.approx(run.model.coefficients, abs=1e-12)


def test_cycle_resumed_after_failure_in_each_stage_matches_uninterrupted_run(
    spark, customers, tmp_path
):
    replace_csv(customers, str(tmp_path / "input"))

    def run_pipeline(name, seed=42):
        paths = (tmp_path / "input", tmp_path / name / "model", tmp_path / name / "run")
        return collect_rows(run_cycle(spark, *map(str, paths), seed))

    expected = run_pipeline("unbroken")
    for stage in ("load", "train", "score"):
        with failing_before(tmp_path, f"_stages/{stage}"), pytest.raises(Interrupted):
            run_pipeline("stopped")
    save_models(spark, [TRUE_MODEL], str(tmp_path / "stopped" / "model"))
    replace_csv(customers.limit(50), str(tmp_path / "input"))
    model_files = list_data_files(tmp_path / "stopped" / "model")
    (tmp_path / "stopped/run/scored/current/part-99999.csv").write_text("half a li")
    with failing_before(tmp_path, "_stages/validate"), pytest.raises(Interrupted):
        run_pipeline("stopped")
    assert_same_rows(run_pipeline("stopped"), expected)
    assert list_data_files(tmp_path / "stopped" / "model") == model_files
    with pytest.raises(ConfigurationError, match="other settings"):
        run_pipeline("stopped", seed=1)


class TestBounds:
    def test_applying_saved_bounds_is_idempotent(self, spark, customers, tmp_path):
        capped_df = training.cap_outliers(customers, str(tmp_path / "bounds")).select(
            *FEATURES
        )
        capped_twice_df = apply_bounds(
            capped_df, load_bounds(spark, str(tmp_path / "bounds"))
        )
        assert collect_rows(capped_twice_df) == [
            (*row, 0) for row in collect_rows(capped_df)
        ]

    def test_skips_missing_columns(self, spark):
        bounds = {"x": Bounds(0.0, 1.0), "absent": Bounds(0.0, 1.0)}
        assert collect_rows(apply_bounds(spark.sql("SELECT 5 AS x"), bounds)) == [
            (1.0, 1)
        ]


class TestCalibration:
    @pytest.mark.parametrize(
        "points",
        [
            [(1, 0), (2, 0), (3, 1)],
            [(1, 1), (2, 1), (2, 0), (3, 0)],
            [(2, 0), (2, 1)],
        ],
        ids=["separated", "touching", "constant"],
    )
    def test_sigmoid_is_not_fitted_without_class_overlap(self, spark, points):
        rows = [customer(key, float(x), outcome=y) for key, (x, y) in enumerate(points)]
        assert (
            fit_sigmoid(make_table_df(spark, "customer_signals", rows), TRUE_MODEL)
            == SigmoidCalibration()
        )

    @pytest.mark.parametrize(
        "job", [training.calibrate_with_sigmoid, training.calibrate_with_steps]
    )
    def test_calibration_is_saved_with_model_version(self, customers, tmp_path, job):
        job(customers, replace(TRUE_MODEL, version="v7"), str(tmp_path / "saved"))
        assert set(read_stored_table(tmp_path / "saved").model_version) == {"v7"}


class TestStudies:
    def test_cross_validation_writes_fold_metrics_and_summary(
        self, customers, tmp_path
    ):
        scored_pdf = (
            studies.cross_validate(customers, str(tmp_path), n_folds=3)
            .toArrow()
            .to_pandas()
        )
        aucs = [
            brute_force.auc(fold[OUTCOME], fold.predicted_score)
            for _, fold in scored_pdf.groupby("fold")
        ]
        assert list(
            read_stored_table(tmp_path / "folds").sort_values("fold").auc
        ) == pytest.approx(aucs)
        summary = read_stored_table(tmp_path / "summary").set_index("metric")
        assert list(summary.loc["auc"]) == pytest.approx(
            [np.mean(aucs), np.std(aucs, ddof=1)]
        )

    def test_boosted_tree_comparison_writes_auc_for_both_models(
        self, customers, tmp_path
    ):
        scores_df = studies.compare_with_boosted_trees(
            customers, str(tmp_path), TreeSettings(n_trees=2)
        )
        test_pdf = scores_df.where("split = 'test'").toArrow().to_pandas()
        actual = (
            read_stored_table(tmp_path / "comparison").set_index("model").auc.to_dict()
        )
        expected = {
            "logistic": brute_force.auc(test_pdf[OUTCOME], test_pdf.logistic_score),
            "tree": brute_force.auc(test_pdf[OUTCOME], test_pdf.tree_score),
        }
        assert actual == pytest.approx(expected)

    def test_campaign_models_load_and_unfitted_campaigns_report_a_reason(
        self, spark, awkward, tmp_path
    ):
        history_df = inputs.feature_history(awkward)
        calendar_df = awkward["campaign_calendar"]
        terms_df = studies.fit_campaign_models(history_df, calendar_df, str(tmp_path))
        fitted_ids = {row.campaign_id for row in terms_df.collect()}
        unfitted_reasons = dict(read_stored_table(tmp_path / "unfitted").to_numpy())
        assert sorted([*fitted_ids, *unfitted_reasons]) == list(range(-1, 8))
        assert (unfitted_reasons[5], unfitted_reasons[7]) == (
            "no_converters",
            "no_usable_rows",
        )
        model = load_model(spark, str(tmp_path / "models"), "campaign_0")
        assert model.bounds_of(BASE_SCORE).upper is not None

    def test_backtest_writes_top_decile_lift(self, awkward, tmp_path):
        studies.backtest(
            inputs.feature_history(awkward), date(2025, 6, 1), str(tmp_path)
        )
        lifts = (
            read_stored_table(tmp_path / "decay")
            .set_index("campaign_id")
            .top_decile_lift
        )
        assert lifts[4] > 0 and np.isnan(lifts[5])


class TestBaseScores:
    @pytest.mark.parametrize("seed", [42, 1, 2, 3])
    def test_uncapped_revenue_forecast_beats_naive_baseline(
        self, spark, large_sample_dir, tmp_path, seed
    ):
        build_base_scores(
            Warehouse(spark, large_sample_dir), AS_OF_DATE, str(tmp_path), seed
        )
        quality = read_stored_table(tmp_path / "quality")
        test_metrics = quality.query("held_out and not trade_account").iloc[0]
        assert test_metrics.gain_over_naive > 0 and test_metrics.explained_variance > 0
        assert test_metrics.mean_expected == pytest.approx(
            test_metrics.mean_actual, rel=0.1
        )
        totals = quality.n_customers @ quality[["mean_expected", "mean_actual"]]
        assert totals.mean_expected == pytest.approx(totals.mean_actual, rel=0.05)

    @pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
    def test_skewed_history_is_split_into_small_tasks_without_changing_scores(
        self, spark, tmp_path, broadcast_limit
    ):
        session = spark.newSession()
        session.conf.set("spark.campaign_engine.ordersPerTask", "200")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
        # Customer 0 is a hot key: a guest account with a third of the orders.
        orders = [
            order(
                key,
                key % 701 if key % 3 else 0,
                order_date=datetime(2022 + key % 5, 1, 1),
            )
            for key in range(3000)
        ]
        replenishment_payments = [
            {"order_id": key, "payment_type": "REP"} for key in range(0, 3000, 10)
        ]
        folder = write_warehouse(
            tmp_path, order_headers=orders, order_payments=replenishment_payments
        )

        classified_df = inputs.load_classified_orders(Warehouse(session, folder))
        rows = classified_df.selectExpr(
            "spark_partition_id() AS task", "is_genuine"
        ).collect()
        assert len(rows) == 3000 and sum(row.is_genuine for row in rows) == 2700
        assert max(Counter(row.task for row in rows).values()) < 300
        assert_same_rows(
            collect_rows(
                build_base_scores(
                    Warehouse(session, folder), AS_OF_DATE, f"{folder}/many"
                )
            ),
            collect_rows(
                build_base_scores(Warehouse(spark, folder), AS_OF_DATE, f"{folder}/one")
            ),
        )

    @pytest.mark.parametrize(("n_customers", "n_returning"), [(3, 0), (3, 3), (600, 2)])
    def test_scores_stay_in_range_with_sparse_history(
        self, spark, tmp_path, n_customers, n_returning
    ):
        orders = [order(key, key) for key in range(n_customers)]
        repeat_order_date = datetime(2026, 1, 1)
        orders += [
            order(-1 - key, key, order_date=repeat_order_date)
            for key in range(n_returning)
        ]
        warehouse = Warehouse(spark, write_warehouse(tmp_path, order_headers=orders))
        scores = build_base_scores(
            warehouse, AS_OF_DATE, str(tmp_path / "run")
        ).collect()
        assert len(scores) == n_customers
        assert all(0 <= row[BASE_SCORE] <= 10 for row in scores)
        assert all(0 <= row.expected_revenue <= 110 for row in scores)
