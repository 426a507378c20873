"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.errors import ConfigurationError
from campaign_engine.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="campaign-engine-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path in the shared folder for one run of `job_name`."""
    return f"{get_shared_folder(spark)}/campaign_engine/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet: slower to write than a checkpoint, but much faster to rescan.

    Intended for customer-level tables. The output goes to a new folder that is deleted on exit.
    """
    spark = df.sparkSession
    folder = new_run_folder(df.sparkSession, "intermediate")
    df.write.parquet(folder)
    filesystem.delete_on_exit(spark, folder)
    return spark.read.schema(df.schema).parquet(folder)
