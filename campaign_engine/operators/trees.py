"""A gradient-boosted tree challenger, used to check for lift that the linear model misses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from campaign_engine.columns import FEATURES
from campaign_engine.functions.sql import explode_rows, literal, aliased_columns
from campaign_engine.operators.sampling import DEFAULT_SEED
from campaign_engine.operators.training import OUTCOME_SUMS, balanced_class_weights


@dataclass(frozen=True)
class TreeSettings:
    n_trees: int = 10
    depth: int = 2
    step_size: float = 0.4
    min_leaf_share: float = 0.02


def fit_trees(
    patterns: DataFrame,
    settings: TreeSettings = TreeSettings(),
    seed: int = DEFAULT_SEED,
) -> GBTClassificationModel:
    """Fit a class-balanced GBT classifier on materialized `aggregate_outcomes` output."""
    positive_weight, negative_weight = balanced_class_weights(
        *patterns.select(*aliased_columns(**OUTCOME_SUMS)).first()
    )
    weighted_labels = explode_rows(
        [
            {"label": "1D", "weight": f"n_converters * {literal(positive_weight)}"},
            {"label": "0D", "weight": f"n_non_converters * {literal(negative_weight)}"},
        ]
    )
    examples = patterns.selectExpr(*FEATURES, weighted_labels).filter("weight > 0")
    classifier = GBTClassifier(
        weightCol="weight",
        maxIter=settings.n_trees,
        maxDepth=settings.depth,
        stepSize=settings.step_size,
        minWeightFractionPerNode=settings.min_leaf_share,
        seed=seed,
    )
    return classifier.fit(_assemble_features(examples))


def with_tree_scores(customers: DataFrame, model: GBTClassificationModel) -> DataFrame:
    """Add `tree_score`. All feature values must be finite."""
    return model.transform(_assemble_features(customers)).select(
        *customers.columns, vector_to_array("probability")[1].alias("tree_score")
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)
