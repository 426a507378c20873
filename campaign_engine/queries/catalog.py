"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.queries import (
    campaigns,
    evaluation,
    ingestion,
    preparation,
    reactivation,
    reports,
    scoring,
    streams,
    suppression,
    targeting,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    preparation,
    training,
    scoring,
    evaluation,
    reports,
    targeting,
    suppression,
    reactivation,
    campaigns,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
