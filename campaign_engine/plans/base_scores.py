"""Job that fits a customer value model on order history to produce the 0 to 10 base score."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from campaign_engine.frames import create_local_df
from campaign_engine.operators import customer_value
from campaign_engine.operators.sampling import DEFAULT_SEED
from campaign_engine.plans.inputs import load_classified_orders
from campaign_engine.sources.tables import write_reports
from campaign_engine.sources.warehouse import Warehouse


def build_base_scores(
    warehouse: Warehouse, as_of: date, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write the revenue model, its holdout metrics and every buyer's score; return the scores."""
    historical_df, current_df = customer_value.build_value_snapshots(
        load_classified_orders(warehouse), as_of, seed
    )
    model = customer_value.fit_value_model(historical_df.filter("NOT held_out"))
    terms = [
        (name, weight, *model.bounds[name])
        for name, weight in model.coefficients.items()
    ]
    reports = write_reports(
        output,
        model=create_local_df(
            warehouse.spark,
            [*terms, ("intercept", model.intercept, None, None)],
            "term string, coefficient double, lower_bound double, upper_bound double",
        ).coalesce(1),
        quality=customer_value.evaluate_forecast(historical_df, model),
        scores=customer_value.score_customer_value(current_df, model),
    )
    return reports["scores"]
