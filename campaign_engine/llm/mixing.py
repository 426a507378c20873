"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in functions.

Each source is hash-partitioned into shards. A shard's documents, in seeded order, form a circular
sequence of words split into fixed-size blocks. Blocks are allocated to sources by highest quotient,
then to each source's shards in the same way. Each shard supplies its quota of consecutive blocks
from a seeded offset, wrapping around as needed, so the number of times any two of its words are
used differs by at most one.

Whole blocks rarely sum to the target, and a very small source may get none. The remainder is a
final partial block, added to or subtracted from the shard with the most headroom.

No step moves a whole source, the list of sources, or all duplicates of a row into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from campaign_engine.errors import ConfigurationError
from campaign_engine.functions.sql import (
    column_map,
    case_when,
    literal,
    aliased_columns,
    quoted,
)
from campaign_engine.llm.expressions import WORD, null_safe_key
from campaign_engine.operators.joins import join_lookup
from campaign_engine.operators.ordering import (
    window_clause,
    running_totals,
    bucket_by_range,
)
from campaign_engine.workspace import materialize, materialize_as_parquet


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling `total_share` of the corpus's words, each at most `max_passes` times.

    `weight` is a SQL expression over `source` and `source_rank`, the zero-based rank in code point
    order with nulls last. Sources with a null or non-positive weight are excluded.
    """

    weight: str
    total_share: float = 1.0
    max_passes: int = 2
    block_words: int = 1024
    shard_documents: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.total_share < 0
            or min(self.max_passes, self.block_words, self.shard_documents) < 1
        ):
            raise ConfigurationError(
                "A mix needs a share of 0 or more, and sizes of 1 or more."
            )


def weights_by_name(weights: Mapping[str | None, float], default: float = 0.0) -> str:
    branches = (
        (f"source <=> {literal(name)}", literal(w)) for name, w in weights.items()
    )
    return case_when(branches, literal(default))


def round_robin_weights(weights: Sequence[float]) -> str:
    """Build a SQL expression that cycles through `weights` by source rank."""
    return f"{literal(list(weights))}[source_rank % {len(weights)}]"


def plan_mix(
    docs: DataFrame, config: MixConfig, carry: Sequence[str] | None = None
) -> DataFrame:
    """Compute which word ranges to sample from each row (`doc_id`, `text`, `source`).

    Returns one row per input row with: `doc`, the input row as a struct to avoid column name
    collisions; its `size` in words; its source's `source_size` and `target`; its `shard` and the
    shard's block `quota`; `spans`, the sampled (`start`, `end`) word ranges, listed once per pass;
    and `taken`, their total length. Targets are capped at `max_passes` times the source size, and
    the excess is redistributed to other sources by weight. Each target is met to the nearest word.

    `carry` restricts `doc` to the given columns. If it omits `text`, each text is read once and
    never shuffled.

    A null text has size 0 and contributes nothing. Null sources, null ids and duplicate rows are
    treated like any others. Tied quotients go to the earlier source or shard. Very long texts span
    multiple blocks. The result is deterministic for the same rows and seed, and empty input
    produces empty output.
    """
    sharded_df = _assign_shards(docs, config, carry)
    shards = materialize(
        sharded_df.groupBy("source_key", "source", "shard").agg(
            *aliased_columns(shard_size="sum(size)")
        )
    )
    quotas = _allocate_remainder(
        _compute_shard_quotas(shards, _compute_source_targets(shards, config), config),
        config,
    )

    shard_window = window_clause(["source_key", "shard"], "draw, size")
    length = "greatest(shard_size, 1)"
    block_size = config.block_words
    start_offset = f"pmod(xxhash64({config.seed}L, source_key, shard), ceil({length} / {block_size})) * {block_size}"
    # The final partial pass may wrap around from the end of the shard to its start.
    partial_spans = (
        f"named_struct('start', greatest({start}, 0), 'end', least({start} + rest, size))"
        for start in ("first - before", "first - before - shard_size")
    )
    full_spans = "array_repeat(named_struct('start', 0L, 'end', size), int(passes))"
    return (
        sharded_df.withColumns(column_map(before=f"sum(size) {shard_window} - size"))
        .join(quotas, ["source_key", "shard"])
        .withColumns(
            column_map(
                passes=f"words div {length}",
                rest=f"words % {length}",
                first=start_offset,
            )
        )
        .withColumns(
            column_map(
                spans=f"filter({full_spans} || array({', '.join(partial_spans)}), s -> s.start < s.end)",
            )
        )
        .select(
            *("doc", "size", "source_size", "target", "shard", "quota", "spans"),
            *aliased_columns(
                taken="aggregate(spans, 0L, (total, s) -> total + s.end - s.start)"
            ),
        )
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus: each row of `docs`, unchanged, as often as `plan_mix` samples it.

    Texts are never split. Partially sampled documents, at most two per shard, are rounded to the
    nearest whole number of copies.
    """
    n_copies = "int((2 * taken + size) div (2 * greatest(size, 1)))"
    exploded_df = plan_mix(docs, config).selectExpr(
        "doc", f"explode(array_repeat(0, {n_copies}))"
    )
    return exploded_df.select("doc.*")


def apportion(
    parties: DataFrame, party_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add each party's Sainte-Laguë `quota`: how many of the `n_seats` highest quotients it has.

    Each row needs `votes`, plus the `total_votes`, `n_parties` and `n_seats` of its `partition_by`
    group. The quotients are votes / 1, 3, 5 and so on, and ties go to the lowest `party_col` value.

    The method is equivalent to rounding each party's proportional share of some seat total within
    n_parties / 2 of `n_seats`. Seats below that range are guaranteed, so only about three quotients
    per party are ranked, regardless of the number of seats.
    """

    def proportional_share(total_seats: str) -> str:
        return f"coalesce(try_divide(votes, total_votes), 0) * ({total_seats})"

    min_seats = proportional_share("n_seats - n_parties / 2")
    max_seats = proportional_share("n_seats + n_parties / 2")
    quotients = (
        parties.withColumns(column_map(sure=f"greatest(floor({min_seats}), 0)"))
        .withColumns(column_map(seat=f"explode(sequence(sure, ceil({max_seats})))"))
        .withColumns(
            column_map(
                seats="if(seat = sure, sure, 1)",
                precedence="if(seat = sure, double('-inf'), -votes / (2 * seat - 1))",
            )
        )
    )
    return (
        _add_running_totals(
            quotients, ["precedence", party_col], partition_by, seats="seats"
        )
        .groupBy(*parties.columns)
        .agg(*aliased_columns(quota="sum(if(cum_seats <= n_seats, seats, 0))"))
    )


def _assign_shards(
    docs: DataFrame, config: MixConfig, carry: Sequence[str] | None
) -> DataFrame:
    doc_fields = "*" if carry is None else ", ".join(map(quoted, carry))
    df = docs.select(
        *aliased_columns(
            doc=f"struct({doc_fields})",
            source="source",
            source_key=null_safe_key("source"),
            size=f"bigint(coalesce(regexp_count(text, {WORD}), 0))",
            draw=f"xxhash64({config.seed}L, doc_id, text)",
            id_hash="xxhash64(doc_id)",
        )
    )
    if carry and "text" not in carry:
        df = materialize_as_parquet(df)
    shard_counts = df.groupBy("source_key").agg(
        *aliased_columns(n_shards=f"ceil(count(*) / {config.shard_documents})")
    )
    joined_df = join_lookup(
        _salt_duplicate_rows(df, config), materialize(shard_counts), "source_key"
    )
    return joined_df.withColumns(column_map(shard="pmod(draw, n_shards)"))


def _salt_duplicate_rows(df: DataFrame, config: MixConfig) -> DataFrame:
    """Salt the shared `draw` hash of duplicates beyond the first `shard_documents` to avoid skew.

    Only hot ids can have that many duplicates, so only their rows are numbered.
    """
    id_counts = df.groupBy("id_hash").count()
    hot_ids = materialize(
        id_counts.filter(f"count > {config.shard_documents}").select("id_hash")
    )
    if hot_ids.isEmpty():
        return df.drop("id_hash")
    df = materialize_as_parquet(
        df.withColumns(column_map(row="monotonically_increasing_id()"))
    )
    skewed_df, unskewed_df = (
        join_lookup(df, hot_ids, "id_hash", how) for how in ("semi", "anti")
    )
    salted_df = _add_running_totals(
        skewed_df, ["row"], ["source_key", "draw"], copies="1"
    ).withColumns(
        column_map(
            draw=f"if(cum_copies > {config.shard_documents}, xxhash64(draw, cum_copies), draw)"
        )
    )
    output_cols = df.drop("id_hash", "row").columns
    return materialize_as_parquet(
        unskewed_df.select(output_cols).union(salted_df.select(output_cols))
    )


def _compute_source_targets(shards: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target`: its weight times a common scale factor, capped at capacity.

    Uses water-filling: sources saturate in order of capacity / weight. Assuming the first k are
    saturated gives a lower bound on the scale that is exact for the true k, so the maximum is used.
    """
    sources = shards.groupBy("source_key", "source").agg(
        *aliased_columns(source_size="sum(shard_size)", n_shards="count(*)")
    )
    weighted_df = (
        _add_running_totals(sources, ["source_key"], sources="1", words="source_size")
        .withColumns(column_map(source_rank="cum_sources - 1"))
        .withColumns(column_map(weight=f"greatest(double({config.weight}), 0D)"))
        .withColumns(
            column_map(capacity=f"if(weight > 0, source_size * {config.max_passes}, 0)")
        )
        .withColumns(column_map(full_at="coalesce(try_divide(capacity, weight), 0D)"))
    )
    cumulative_df = materialize(
        _add_running_totals(
            weighted_df, ["full_at", "source_key"], capacity="capacity", weight="weight"
        )
    )
    remaining_words = f"total_words * {literal(float(config.total_share))} - (cum_capacity - capacity)"
    candidate_scale = (
        f"try_divide({remaining_words}, total_weight - cum_weight + weight)"
    )
    scale = cumulative_df.selectExpr(f"coalesce(max({candidate_scale}), 0D)").first()[0]
    target = f"least(double(capacity), weight * {literal(scale)})"
    return cumulative_df.select(
        "source_key", "source_size", "n_shards", *aliased_columns(target=target)
    )


def _compute_shard_quotas(
    shards: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each shard's `quota` of blocks."""
    n_sources, total_target = sources.selectExpr(
        "count(*)", "coalesce(sum(target), 0D)"
    ).first()
    apportionment_cols = column_map(
        votes="target",
        total_votes=literal(total_target),
        n_parties=literal(n_sources),
        n_seats=literal(round(total_target / config.block_words)),
    )
    source_quotas = apportion(
        sources.withColumns(apportionment_cols), "source_key"
    ).select(
        *("source_key", "source_size", "target"),
        *aliased_columns(
            total_votes="source_size", n_parties="n_shards", n_seats="quota"
        ),
    )
    joined_df = join_lookup(
        shards.drop("source"), materialize(source_quotas), "source_key"
    )
    quotas = apportion(
        joined_df.withColumns(column_map(votes="shard_size")), "shard", ["source_key"]
    )
    return quotas.drop(*apportionment_cols)


def _allocate_remainder(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Add each shard's `words`: its whole blocks plus its share of the source's remainder."""
    capacity = f"shard_size * {config.max_passes}"
    in_blocks = column_map(in_blocks=f"least(quota * {config.block_words}, {capacity})")
    quotas = materialize(quotas.withColumns(in_blocks))
    remainder = "bigint(rint(max(target))) - sum(in_blocks)"
    remainders_df = quotas.groupBy("source_key").agg(*aliased_columns(owed=remainder))
    headroom_df = join_lookup(
        quotas, materialize(remainders_df), "source_key"
    ).withColumns(
        column_map(tightness=f"-if(owed > 0, {capacity} - in_blocks, in_blocks)")
    )
    adjustment = "least(cum_room, abs(owed)) - least(cum_room + tightness, abs(owed))"
    return _add_running_totals(
        headroom_df, ["tightness", "shard"], ["source_key"], room="-tightness"
    ).select(
        *("source_key", "shard", "shard_size", "source_size", "target", "quota"),
        *aliased_columns(words=f"in_blocks + if(owed > 0, 1, -1) * ({adjustment})"),
    )


def _add_running_totals(
    df: DataFrame,
    order: Sequence[str],
    partition_by: Sequence[str] = (),
    **measures: str,
) -> DataFrame:
    bucketed_df = materialize(bucket_by_range(df, *partition_by, *order))
    return running_totals(bucketed_df, ", ".join(order), partition_by, **measures)
