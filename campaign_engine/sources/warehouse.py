"""Input tables, validated against their schemas on first access."""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from campaign_engine.errors import InputError
from campaign_engine.frames import run_concurrently
from campaign_engine.sources.schemas import TABLE_SCHEMAS, conform_to_schema
from campaign_engine.sources.tables import read_parquet


class Warehouse:
    """Reads input tables from `<location>/<name>.parquet`, either a single file or a folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(
                self._read(name), TABLE_SCHEMAS[name], name
            )
        return self._opened[name]

    def open(self, *names: str) -> list[DataFrame]:
        """Open and validate tables concurrently, so that a job fails before writing any output."""
        unopened = [name for name in names if name not in self._opened]
        if len(unopened) > 1:
            run_concurrently(
                self.spark, *(partial(self.__getitem__, name) for name in unopened)
            )
        return [self[name] for name in names]

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name))


class CatalogWarehouse(Warehouse):
    """Reads input tables or views from the catalog database named by `location`."""

    def path(self, name: str) -> str:
        return f"{self.location}.{name}"

    def _read(self, name: str) -> DataFrame:
        try:
            return self.spark.table(self.path(name))
        except AnalysisException as error:
            raise InputError(f"No table or view named {self.path(name)}") from error
