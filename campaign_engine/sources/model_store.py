"""Save and load models as one Parquet row each, using the `scoring_models` table schema."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession

from campaign_engine.columns import FEATURES
from campaign_engine.errors import InputError, ModelError
from campaign_engine.frames import collect_bounded, create_local_df
from campaign_engine.functions.sql import literal
from campaign_engine.model import Bounds, PropensityModel
from campaign_engine.session import MODELS_PER_BATCH
from campaign_engine.sources.commits import CommitLog
from campaign_engine.sources.schemas import MODEL_SUFFIXES, MODELS_SCHEMA, to_ddl
from campaign_engine.sources.tables import read_table, replace_table

MAX_FEATURES = 10_000

_SAVED_MODEL_SCHEMA = {
    **MODELS_SCHEMA,
    "feature_columns": "array<string>",
    "n_rows": "bigint",
    "n_converters": "bigint",
}
_BOUNDS_DDL = "feature string, lower_bound double, upper_bound double"


def save_models(
    spark: SparkSession, models: Iterable[PropensityModel], path: str
) -> DataFrame:
    """Create or replace a model table and return its stored rows."""
    return save_model_batches(spark, iter([models]), path)


def save_model_batches(
    spark: SparkSession, batches: Iterator[Iterable[PropensityModel]], path: str
) -> DataFrame:
    """Like `save_models`, but scales to any number by writing one file per batch as it arrives."""

    def write_batches(folder: str) -> None:
        for models in chain([next(batches, [])], batches):
            models_df = create_local_df(
                spark, map(_to_row, models), to_ddl(_SAVED_MODEL_SCHEMA)
            )
            models_df.coalesce(1).write.mode("append").parquet(folder)

    return spark.read.schema(to_ddl(_SAVED_MODEL_SCHEMA)).parquet(
        CommitLog(spark, path).add(write_batches)
    )


def load_model(
    spark: SparkSession, path: str, version: str | None = None
) -> PropensityModel:
    """Load a model from `path`. `version` is optional if only one model is saved there."""
    try:
        models_df = read_table(spark, path)
    except InputError as error:
        raise ModelError(f"No saved model at {path}; train one first.") from error
    return select_model(models_df, version)


def select_model(models_df: DataFrame, version: str | None = None) -> PropensityModel:
    if version is not None:
        models_df = models_df.filter(f"model_version = {literal(version)}")
    rows = models_df.limit(2).collect()
    if len(rows) != 1:
        expected = (
            "one saved model"
            if version is None
            else f"one saved model of version {version}"
        )
        raise ModelError(f"Expected {expected}, found {models_df.count()}.")
    return _from_row(rows[0])


def iter_model_batches(models_df: DataFrame) -> Iterator[list[PropensityModel]]:
    """Yield all saved models in bounded batches, in ascending version order."""
    batch_size = MODELS_PER_BATCH.of(models_df.sparkSession)
    remaining_df = models_df
    while rows := remaining_df.orderBy("model_version").limit(batch_size).collect():
        yield list(map(_from_row, rows))
        remaining_df = models_df.filter(
            f"model_version > {literal(rows[-1].model_version)}"
        )


def save_bounds(spark: SparkSession, bounds: Mapping[str, Bounds], path: str) -> None:
    rows = ((feature, *feature_bounds) for feature, feature_bounds in bounds.items())
    replace_table(create_local_df(spark, rows, _BOUNDS_DDL).coalesce(1), path)


def load_bounds(spark: SparkSession, path: str) -> dict[str, Bounds]:
    rows = collect_bounded(
        read_table(spark, path), MAX_FEATURES, "features with bounds"
    )
    return {
        row.feature: _parse_bounds(row.lower_bound, row.upper_bound) for row in rows
    }


def _to_row(model: PropensityModel) -> tuple:
    if model.features != FEATURES:
        raise ModelError(
            f"Only models of the standard features can be saved: {FEATURES}"
        )
    bounds = (bound for feature in FEATURES for bound in model.bounds_of(feature))
    params = (model.intercept, *model.coefficients.values(), *bounds)
    return (model.version, *params, list(FEATURES), model.n_rows, model.n_converters)


def _from_row(row: Row) -> PropensityModel:
    record = row.asDict()
    model = PropensityModel(
        version=record.get("model_version"),
        intercept=record.get("intercept"),
        coefficients={
            name: record.get(f"coef_{suffix}")
            for name, suffix in MODEL_SUFFIXES.items()
        },
        bounds={
            name: _parse_bounds(
                record.get(f"lower_{suffix}"), record.get(f"upper_{suffix}")
            )
            for name, suffix in MODEL_SUFFIXES.items()
        },
        n_rows=record.get("n_rows"),
        n_converters=record.get("n_converters"),
    )
    weights = (model.intercept, *model.coefficients.values())
    if not all(weight is not None and math.isfinite(weight) for weight in weights):
        raise ModelError(
            f"Saved model {model.version} lacks a finite intercept or coefficient."
        )
    return model


def _parse_bounds(*bounds: float | None) -> Bounds:
    return Bounds(
        *(None if bound is None or math.isnan(bound) else bound for bound in bounds)
    )
