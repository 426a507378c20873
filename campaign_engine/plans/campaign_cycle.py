"""Restartable pipeline for training, scoring and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from campaign_engine.columns import FEATURES, OUTCOME
from campaign_engine.functions.sql import aliased_columns
from campaign_engine.functions.tiers import CAMPAIGN_TIER
from campaign_engine.operators.sampling import DEFAULT_SEED
from campaign_engine.plans import scoring, training
from campaign_engine.plans.stages import StageTracker
from campaign_engine.sources.csv_files import read_customers, read_scored
from campaign_engine.sources.model_store import load_model, save_models
from campaign_engine.sources.tables import read_table, replace_table


def run_cycle(
    spark: SparkSession,
    customers_path: str,
    model_path: str,
    output: str,
    seed: int = DEFAULT_SEED,
    id_type: str = "string",
) -> DataFrame:
    """Run pending stages; return each scored customer's split, score, decile, tier and lift.

    The first stage snapshots the input as Parquet, so the CSV is parsed once and a restart uses
    the same customers even if the source file has been replaced. Likewise, scoring uses the run's
    own copy of the trained model, so later writes to `model_path` do not affect it.
    """
    stages = StageTracker(spark, output, (customers_path, model_path, seed, id_type))

    def load() -> None:
        source_df = read_customers(spark, customers_path, (*FEATURES, OUTCOME), id_type)
        replace_table(source_df, f"{output}/customers")

    stages.run("load", load)
    customers = read_table(spark, f"{output}/customers")

    def train() -> None:
        training_run = training.train(
            customers, model_path, f"{output}/evaluation", seed
        )
        save_models(spark, [training_run.model], f"{output}/trained_model")
        replace_table(
            training_run.scored.select("customer_id", "split"), f"{output}/split"
        )

    def score() -> None:
        model = load_model(spark, f"{output}/trained_model")
        scoring.write_scored_file(customers, model, f"{output}/scored")

    stages.run("train", train)
    stages.run("score", score)
    scored_df = read_scored(
        spark, f"{output}/scored", dict(customers.dtypes)["customer_id"]
    )
    stages.run(
        "validate",
        lambda: scoring.validate_lift(scored_df, customers, f"{output}/validation"),
    )

    lift_df = read_table(spark, f"{output}/validation/lift_table")
    return (
        scored_df.filter("predicted_score IS NOT NULL")
        .join(read_table(spark, f"{output}/split"), "customer_id", "left")
        .join(broadcast(lift_df), "model_decile", "left")
        .select(
            "customer_id",
            *aliased_columns(split="coalesce(split, 'unlabelled')"),
            "predicted_score",
            "model_decile",
            *aliased_columns(
                campaign_tier=CAMPAIGN_TIER, decile_lift="lift_vs_baseline"
            ),
        )
    )
