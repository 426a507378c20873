"""Deterministic, exact-size random sampling for splits, folds, samples and test cells."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from campaign_engine.columns import OUTCOME
from campaign_engine.functions.draws import random_int64
from campaign_engine.functions.outcomes import HAS_OUTCOME
from campaign_engine.functions.sql import (
    any_of,
    column_map,
    case_when,
    literal,
    aliased_columns,
    is_in,
)
from campaign_engine.operators.histograms import to_histogram_rows
from campaign_engine.operators.ordering import (
    RANGE_BUCKET,
    window_clause,
    running_totals,
)

DEFAULT_SEED = 42
TEST_FRACTION = Fraction(1, 5)

_MIN_SLICE_BITS, _MAX_SLICE_BITS = 8, 16


@dataclass(frozen=True)
class SeededOrder:
    """A row ordering by seeded random value, with the key as the tiebreaker."""

    key: str
    seed: int
    purpose: str

    @property
    def draw(self) -> str:
        return random_int64(self.key, self.seed, self.purpose)

    def slice_number(self, spark: SparkSession) -> str:
        """Return an expression assigning even range buckets smaller than a shuffle partition."""
        aqe_partitions = spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        n_partitions = int(
            aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
        )
        bits = min(
            max((4 * n_partitions).bit_length(), _MIN_SLICE_BITS), _MAX_SLICE_BITS
        )
        return f"shiftright({self.draw}, {64 - bits})"


def stratified_split(
    customers: DataFrame,
    seed: int = DEFAULT_SEED,
    test_fraction: Fraction = TEST_FRACTION,
) -> DataFrame:
    """Return labelled customers with `split` and a `class_weight` that balances the train set."""

    def get_test_size(size: int) -> int:
        return int(size * test_fraction + Fraction(1, 2))

    labelled_df = customers.filter(HAS_OUTCOME)
    order = SeededOrder("customer_id", seed, "split")
    split_index, stratum_sizes = _split_by_rank(
        labelled_df, order, lambda size: [get_test_size(size)], OUTCOME
    )
    train_sizes = {
        outcome: size - get_test_size(size) for outcome, size in stratum_sizes.items()
    }
    weights = [
        (f"{OUTCOME} = {outcome}", literal(sum(train_sizes.values()) / (2 * size)))
        for outcome, size in train_sizes.items()
        if size
    ]
    return labelled_df.withColumns(
        column_map(
            split=f"if({split_index} = 0, 'test', 'train')",
            class_weight=case_when(weights, "double(NULL)"),
        )
    )


def split_rates(split_df: DataFrame) -> DataFrame:
    """Compute the row count and conversion rate for train, test and both combined (`all`)."""
    return split_rates_from_counts(to_histogram_rows(split_df))


def split_rates_from_counts(counts_df: DataFrame) -> DataFrame:
    """Compute `split_rates` from pre-aggregated `n_converters` and `n_non_converters` counts."""
    return (
        counts_df.rollup("split")
        .agg(
            *aliased_columns(
                n_rows="sum(n_converters + n_non_converters)",
                n_converters="sum(n_converters)",
            )
        )
        .withColumns(column_map(conversion_rate="try_divide(n_converters, n_rows)"))
        .fillna({"split": "all"})
    )


def stratified_folds(
    customers: DataFrame, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign labelled customers a 1-based `fold`; fold sizes per class differ by at most one."""
    labelled_df = customers.filter(HAS_OUTCOME)
    split_index, _ = _split_by_rank(
        labelled_df,
        SeededOrder("customer_id", seed, "folds"),
        lambda size: [size * fold // n_folds for fold in range(1, n_folds)],
        OUTCOME,
    )
    return labelled_df.withColumns(column_map(fold=f"{split_index} + 1"))


def draw_sample(
    population: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag exactly `size` rows with `is_drawn`, or all if there are fewer. Keys must be unique."""
    split_index, stratum_sizes = _split_by_rank(
        population, SeededOrder(key, seed, "sample"), lambda _: [size]
    )
    n_sampled = min(size, sum(stratum_sizes.values()))
    return population.withColumns(
        column_map(is_drawn=f"{split_index} = 0", sample_size=f"bigint({n_sampled})")
    )


def random_rank(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Add `rand_rank` (1 to n in random order) and `audience_size`. Keys must be unique."""
    order = SeededOrder(key, seed, "rank")
    bucketed_df = df.withColumns(
        column_map(**{RANGE_BUCKET: order.slice_number(df.sparkSession)})
    )
    return running_totals(
        bucketed_df, f"{order.draw}, {key}", n="1"
    ).withColumnsRenamed({"cum_n": "rand_rank", "total_n": "audience_size"})


def assign_cells(
    audience: DataFrame, key: str, test_size: int | Fraction, seed: int
) -> DataFrame:
    """Split an audience into test (T) and holdout (H). `test_size` is a row count or a fraction."""
    if isinstance(test_size, Fraction):
        max_test_rank = f"CAST(audience_size AS decimal(19)) * {test_size.numerator} DIV {test_size.denominator}"
    else:
        max_test_rank = literal(test_size)
    return random_rank(audience, key, seed).withColumns(
        column_map(segment=f"if(rand_rank <= {max_test_rank}, 'T', 'H')")
    )


def _split_by_rank(
    df: DataFrame,
    order: SeededOrder,
    get_boundary_ranks: Callable[[int], Sequence[int]],
    stratum: str = "0",
) -> tuple[str, dict[int, int]]:
    """Split each stratum after the ranks `get_boundary_ranks(size)`; `df` has at most two strata.

    Returns an expression for each row's 0-based split index, and the size of each stratum. Two
    column-pruned scans find the key at each boundary; the full rows are never sorted or shuffled.
    """
    keys_df = df.select(
        *aliased_columns(stratum=stratum, draw=order.draw, id=order.key),
        *aliased_columns(slice_number=order.slice_number(df.sparkSession)),
    )
    bucket_counts = defaultdict(dict)
    for stratum_id, bucket, count in sorted(
        keys_df.groupBy("stratum", "slice_number").count().collect()
    ):
        bucket_counts[stratum_id][bucket] = count
    stratum_sizes = {
        stratum_id: sum(counts.values()) for stratum_id, counts in bucket_counts.items()
    }

    boundary_positions = {
        (stratum_id, rank): (stratum_id, *_locate_rank(bucket_counts[stratum_id], rank))
        for stratum_id, size in stratum_sizes.items()
        for rank in get_boundary_ranks(size)
        if 0 < rank < size
    }
    boundary_keys = _collect_boundary_keys(keys_df, set(boundary_positions.values()))

    def after_boundary_expr(stratum_id: int, rank: int) -> str:
        if (stratum_id, rank) not in boundary_positions:
            return literal(rank <= 0)
        draw, key = map(literal, boundary_keys[boundary_positions[stratum_id, rank]])
        return (
            f"{order.draw} > {draw} OR ({order.draw} = {draw} AND {order.key} > {key})"
        )

    boundary_indicators = [
        f"int({stratum} = {stratum_id} AND ({after_boundary_expr(stratum_id, rank)}))"
        for stratum_id, size in stratum_sizes.items()
        for rank in get_boundary_ranks(size)
    ]
    return f"({' + '.join(boundary_indicators) or 0})", stratum_sizes


def _locate_rank(bucket_counts: dict[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the row at `rank`, and that row's rank within the bucket."""
    offsets = [0, *accumulate(bucket_counts.values())]
    index = bisect_left(offsets, rank) - 1
    return list(bucket_counts)[index], rank - offsets[index]


def _collect_boundary_keys(
    keys_df: DataFrame, positions: set[tuple[int, int, int]]
) -> dict[tuple, tuple]:
    if not positions:
        return {}
    is_boundary = any_of(
        f"stratum = {stratum_id} AND slice_number = {bucket} AND place = {rank_in_bucket}"
        for stratum_id, bucket, rank_in_bucket in positions
    )
    rows = (
        keys_df.filter(is_in("slice_number", {bucket for _, bucket, _ in positions}))
        .withColumns(
            column_map(
                place=f"row_number() {window_clause(['stratum', 'slice_number'], 'draw, id')}"
            )
        )
        .filter(is_boundary)
        .collect()
    )
    return {
        (row.stratum, row.slice_number, row.place): (row.draw, row.id) for row in rows
    }
