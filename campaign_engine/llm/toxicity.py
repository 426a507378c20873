"""Toxicity scoring using string-kernel support vector machines with Nystroem landmarks.

Scores are robust to obfuscation because the kernel matches subsequences across inserted letters
and any whitespace, digits or punctuation. No obfuscation-specific patterns are used.
"""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from campaign_engine.functions.sql import column_map, aliased_columns
from campaign_engine.llm.samples import sample_per_label
from campaign_engine.llm.toxicity_model import ToxicityModel, Training, train
from campaign_engine.llm.workers import prepare_workers
from campaign_engine.operators.ordering import window_clause

_TEXT = "coalesce(string(text), '')"


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 1_500,
    chars_per_class: int = 4_000_000,
    training_config: Training = Training(),
    seed: int = 0,
) -> ToxicityModel | None:
    """Train on a bounded sample of `docs` (`doc_id`, `text`), using the `toxic` column of `labels`.

    Texts may contain one or more sentences and are never truncated. At most `texts_per_class`
    texts and `chars_per_class` characters per class are collected to the driver. Labels other than
    0 or 1 and labels with a null id are ignored, ids with conflicting labels are treated as toxic,
    and duplicate texts count once per class. Returns None if either class contains no words.
    """
    resolved_labels = (
        labels.select("doc_id", *aliased_columns(toxic="try_cast(toxic AS double)"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(toxic="max(toxic) = 1"))
    )
    sampled_labels = sample_per_label(
        resolved_labels, "toxic", "doc_id", texts_per_class, seed
    )
    class_window = window_clause(["toxic"], f"xxhash64({seed}L, text), text")
    sample = (
        docs.select("doc_id", "text")
        .filter(f"length(text) <= {chars_per_class}")
        .join(broadcast(sampled_labels), "doc_id")
        .select("toxic", *aliased_columns(text=_TEXT))
        .distinct()
        .withColumns(
            column_map(
                place=f"row_number() {class_window}",
                chars=f"sum(length(text)) {class_window}",
            )
        )
        .filter(f"place <= {texts_per_class} AND chars <= {chars_per_class}")
        .toArrow()
        .sort_by([("toxic", "ascending"), ("place", "ascending")])
    )
    return train(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), training_config
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add a `toxicity` column: the probability that `text` is toxic, assuming equal class priors.

    Every sentence is scored and the most toxic passage determines the result, regardless of text
    length. Null or empty text scores as non-toxic, and identical texts get identical scores. If
    `model` is None, all scores are 0. Returns one row per input row, including duplicates; empty
    input is supported.
    """
    if model is None:
        return docs.withColumns(column_map(toxicity="0D"))
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))

    @arrow_udf("double")
    def kernel_score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return docs.withColumn("toxicity", kernel_score(expr(_TEXT)))
