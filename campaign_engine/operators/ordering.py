"""Global running totals and ranks that avoid shuffling a table into a single partition.

Rows are split into range buckets along the sort order. Each bucket is aggregated independently,
and only one row per bucket is needed to compute the offset from the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from campaign_engine.functions.sql import column_map, aliased_columns

RANGE_BUCKET = "_slice"


def bucket_by_range(df: DataFrame, *order: str) -> DataFrame:
    """Assign rows to evenly sized range buckets in ascending `order`. Spark samples the data to
    choose the boundaries, so materialize the result if it is read more than once."""
    return df.repartitionByRange(*order).withColumn(RANGE_BUCKET, spark_partition_id())


def window_clause(partition_by: Sequence[str] = (), order: str | None = None) -> str:
    """Build an OVER clause for the whole partition or, with `order`, up to the current row.

    Each window partition runs in a single task, so its row count must be bounded. Without
    `partition_by`, the whole DataFrame must be bounded, e.g. ten deciles or one row per bucket.
    """
    clauses = [f"PARTITION BY {', '.join(partition_by)}"] if partition_by else []
    if order:
        clauses.append(
            f"ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        )
    return f"OVER ({' '.join(clauses)})"


def running_totals(
    bucketed_df: DataFrame, order: str, by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Add the inclusive running total `cum_<name>` and the total `total_<name>` for each measure.

    Within each `by` group, the `RANGE_BUCKET` column must be non-decreasing along `order`. The
    input is read twice, so it should be materialized or a plain scan.
    """
    keys = [*by, RANGE_BUCKET]
    bucket_totals_df = bucketed_df.groupBy(*keys).agg(
        *aliased_columns(**{n: f"sum({m})" for n, m in measures.items()})
    )
    offsets_df = bucket_totals_df.select(
        *keys,
        *aliased_columns(
            **{
                f"_before_{n}": f"sum({n}) {window_clause(by, RANGE_BUCKET)} - {n}"
                for n in measures
            }
        ),
        *aliased_columns(
            **{f"total_{n}": f"sum({n}) {window_clause(by)}" for n in measures}
        ),
    )
    bucket_cumsums = {
        f"cum_{n}": f"sum({m}) {window_clause(keys, order)}"
        for n, m in measures.items()
    }
    return (
        bucketed_df.withColumns(column_map(**bucket_cumsums))
        # Without groups there is one offset per bucket at any table size, so broadcasting is safe.
        .join(offsets_df if by else broadcast(offsets_df), keys)
        .withColumns(
            column_map(**{f"cum_{n}": f"cum_{n} + _before_{n}" for n in measures})
        )
        .drop(RANGE_BUCKET, *(f"_before_{name}" for name in measures))
    )
