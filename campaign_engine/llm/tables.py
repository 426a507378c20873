"""Read corpus tables, each stored as `<name>.parquet` in the corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.sources.schemas import require_columns
from campaign_engine.sources.tables import read_parquet

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("text",),
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    df = read_parquet(spark, f"{str(folder).rstrip('/')}/{table_name}.parquet")
    require_columns(df.columns, REQUIRED_COLUMNS[table_name], table_name)
    return df
