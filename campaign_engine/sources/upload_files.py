"""Read uploaded text files as numbered lines for validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.functions.sql import aliased_columns
from campaign_engine.operators.ordering import RANGE_BUCKET, running_totals
from campaign_engine.workspace import materialize


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` into the `upload_lines` table schema.

    Each file is identified by its path, and its modification time is used as the export time. The
    blocks of a large file are numbered in parallel, one task per block.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        *aliased_columns(
            file_name="_metadata.file_path",
            exported_at="CAST(_metadata.file_modification_time AS timestamp_ntz)",
            line_text="value",
            position="monotonically_increasing_id()",
            **{RANGE_BUCKET: "_metadata.file_block_start"},
        )
    )
    numbered_df = running_totals(
        materialize(lines_df), "position", ["file_name"], lines="1"
    )
    return numbered_df.selectExpr(
        "file_name", "int(cum_lines) AS line_no", "exported_at", "line_text"
    )
