"""Shared streaming utilities: the base job class, file sources and backfill replay."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from campaign_engine.sources.keyed_state import KeyedState
from campaign_engine.sources.schemas import TABLE_SCHEMAS, conform_to_schema, to_ddl
from campaign_engine.sources.tables import read_parquet
from campaign_engine.sources.warehouse import Warehouse

ORDER_FACT_COLUMNS = (
    "order_id",
    "enterprise_id",
    "order_date",
    "merchandise_amount",
    "shipping_amount",
)


class StreamJob(ABC):
    """A streaming query that upserts tables in `folder` and resumes from its checkpoint."""

    # Source warehouse tables, in the order their streams are passed, and their required columns.
    tables: ClassVar[Mapping[str, Collection[str]]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def events(self, *streams: DataFrame) -> DataFrame:
        """Build the event stream whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Must be idempotent, since a batch may be retried."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, triggering at interval `every` (e.g. "5 minutes") or `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.events(*streams)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()


def lookup_customer_state(
    state: KeyedState, customers: DataFrame, before: int | None = None
) -> DataFrame:
    """Return the rows of `state`, keyed by `enterprise_id`, for the given customers only."""
    customer_ids = customers.selectExpr(
        "bigint(enterprise_id) AS enterprise_id"
    ).distinct()
    return state.lookup(customer_ids, before).join(
        customer_ids, "enterprise_id", "left_semi"
    )


def read_folder_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in `path`, using the schema of warehouse `table`."""
    # Raise maxFileAge: by default Spark skips files over a week older than the newest one seen.
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
        "maxFileAge", "36500d"
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def replay(
    warehouse: Warehouse,
    table: str,
    columns: Collection[str],
    staging: str,
    n_batches: int = 3,
) -> DataFrame:
    """Replay a table as a stream of about `n_batches` micro-batches, for a backfill.

    A table with enough files is streamed in place. Otherwise, `columns` are first rewritten as
    smaller files in `staging`, which must not exist yet.
    """
    spark = warehouse.spark
    path = warehouse.path(table)
    source_df = read_parquet(spark, path)
    if len(source_df.inputFiles()) < max(n_batches, 2):
        source_df = source_df.select(*columns)
        rows_per_file = max(1, math.ceil(source_df.count() / n_batches))
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging)
        source_df = spark.read.schema(source_df.schema).parquet(staging)
        path = staging
    files_per_batch = math.ceil(len(source_df.inputFiles()) / n_batches)
    reader = spark.readStream.schema(source_df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return conform_to_schema(
        reader.parquet(path),
        {name: TABLE_SCHEMAS[table][name] for name in columns},
        table,
    )
