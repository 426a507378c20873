"""From raw documents to training tokens: filter, deduplicate, redact, mix and tokenize.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage writes Parquet that the next stage reads, so losing an executor recomputes at most one
stage's tasks, and an interrupted run resumes when restarted with the same output folder.

Edge cases: the first stage drops null, empty and short texts. The second removes duplicates,
including repeated rows, keeping the lowest `doc_id`. Null ids, languages and sources pass through,
as do extra columns up to the last stage. Texts are never truncated, and empty input produces empty
output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.llm import stages
from campaign_engine.llm.tables import read_corpus_table
from campaign_engine.plans.stages import StageTracker
from campaign_engine.session import build_session
from campaign_engine.sources.tables import read_table, replace_table
from campaign_engine.workspace import new_run_folder

STAGES = [
    ("quality_rules", stages.filter_by_quality),
    ("jaccard_join", stages.deduplicate),
    ("secret_scan", stages.remove_secrets),
    ("source_mix", stages.mix_sources),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` in `sf_dir`, writing one table per stage under `output`."""
    output = output or new_run_folder(spark, "corpus")
    tracker = StageTracker(
        spark, output, settings=(str(sf_dir), [name for name, _ in STAGES])
    )

    def run_stage(stage, docs: DataFrame, path: str) -> None:
        replace_table(stage(spark, docs, sf_dir), path)

    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        tracker.run(name, partial(run_stage, stage, docs, f"{output}/{name}"))
        docs = read_table(spark, f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="where each stage writes its table")
    arguments = parser.parse_args()
    tokens = run(build_session(), arguments.corpus, arguments.output)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
