"""Read, write and publish Parquet tables that jobs create or overwrite in full."""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from campaign_engine.errors import InputError
from campaign_engine.frames import run_concurrently
from campaign_engine.functions.sql import literal, quoted
from campaign_engine.sources.commits import CommitLog, resolve_current_path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(f"No readable table at {path}") from error


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by a job, or any plain Parquet table."""
    return read_parquet(spark, resolve_current_path(spark, path))


def replace_table(frame: DataFrame, path: str) -> DataFrame:
    """Atomically create or replace the table at `path` and return its stored rows."""
    spark = frame.sparkSession
    return spark.read.schema(frame.schema).parquet(
        CommitLog(spark, path).add(frame.write.parquet)
    )


def write_reports(folder: str, **reports: DataFrame) -> dict[str, DataFrame]:
    """Write the reports concurrently to `<folder>/<name>` and return the stored tables by name."""
    spark = next(iter(reports.values())).sparkSession
    writes = (
        partial(replace_table, df, f"{folder}/{name}") for name, df in reports.items()
    )
    return dict(zip(reports, run_concurrently(spark, *writes), strict=True))


def publish_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Create or replace a catalog view over the current version of a table, for SQL users."""
    source = f"parquet.{quoted(resolve_current_path(spark, path))}"
    spark.sql(
        f"CREATE OR REPLACE VIEW IDENTIFIER({literal(name)}) AS SELECT * FROM {source}"
    )
    return spark.table(name)
