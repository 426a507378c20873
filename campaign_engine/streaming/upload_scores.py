"""Score uploaded customer lines as they arrive."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.frames import create_local_df, run_concurrently
from campaign_engine.functions.sql import pushdown_barrier
from campaign_engine.model import PropensityModel
from campaign_engine.operators.bands import ScoreBands
from campaign_engine.operators.uploads import (
    IS_VALID,
    SOURCE_SCHEMA,
    REJECTED_LINES_SCHEMA,
    filter_new_lines,
    parse_lines,
)
from campaign_engine.plans.stages import StageTracker
from campaign_engine.sources.change_log import ChangeLog
from campaign_engine.sources.model_store import load_model, save_models
from campaign_engine.sources.tables import read_table, replace_table
from campaign_engine.streaming.job import StreamJob
from campaign_engine.workspace import materialize

SCORED_LINES_SCHEMA = {
    **SOURCE_SCHEMA,
    "customer_id": "bigint",
    "predicted_score": "double",
    "model_decile": "int",
    "campaign_tier": "string",
}


class UploadScoringJob(StreamJob):
    """Scores valid lines into fixed `bands` and quarantines the rest, writing each line once.

    `scale` returns the model and score bands. It is called only on the first start and its result
    is persisted in the job folder, so a resumed stream never mixes score scales in one table.
    """

    tables = {"upload_lines": (*SOURCE_SCHEMA, "line_text")}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scale: Callable[[], tuple[PropensityModel, ScoreBands]],
    ):
        super().__init__(spark, folder)

        def save_model_and_bands() -> None:
            model, bands = scale()
            save_models(spark, [model], f"{folder}/model")
            edges_df = create_local_df(
                spark, [(list(bands.edges),)], "edges array<double>"
            )
            replace_table(edges_df, f"{folder}/edges")

        StageTracker(spark, folder).run("scale", save_model_and_bands)
        self.model = load_model(spark, f"{folder}/model")
        self.bands = ScoreBands(
            tuple(read_table(spark, f"{folder}/edges").first().edges)
        )
        self.scored = ChangeLog(spark, f"{folder}/scored", SCORED_LINES_SCHEMA)
        self.quarantine = ChangeLog(
            spark, f"{folder}/quarantine", REJECTED_LINES_SCHEMA
        )

    def events(self, lines: DataFrame) -> DataFrame:
        return lines

    def apply(self, events: DataFrame, batch_id: int) -> None:
        existing_dfs = (
            table.entries(before=batch_id) for table in (self.scored, self.quarantine)
        )
        parsed_df = materialize(
            parse_lines(filter_new_lines(events.distinct(), *existing_dfs))
        )
        scored_df = parsed_df.filter(IS_VALID).selectExpr(
            "*", pushdown_barrier(predicted_score=self.model.score())
        )
        run_concurrently(
            self.spark,
            partial(self.scored.write, self.bands.label(scored_df), batch_id),
            partial(
                self.quarantine.write, parsed_df.filter(f"NOT {IS_VALID}"), batch_id
            ),
        )

    def read(self) -> DataFrame:
        return self.scored.read().drop("exported_at")
