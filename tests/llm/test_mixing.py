import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest

from campaign_engine.errors import ConfigurationError
from campaign_engine.frames import create_local_df
from campaign_engine.llm import queries
from campaign_engine.llm.mixing import (
    MixConfig,
    apportion,
    mix_documents,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.support import uses_python_udf, split_words

SCHEMA = "doc_id bigint, text string, source string, size int, doc int, shard int"
MIX = MixConfig(round_robin_weights((3, 1, 2)), total_share=1.5, shard_documents=20)


def make_edge_case_rows():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["", "Z", "é", "￿", "😀", None]
    rows = [
        (n, f"w{n} " * rng.randrange(1, 90), rng.choice(sources)) for n in range(400)
    ]
    rows += [(None, "no id", "hot"), (500, None, "hot"), (501, "", "wordless")]
    rows += [(502, "long " * 30_000, "Z"), (503, "one", "tiny"), *[rows[0]] * 30]
    return [(*row, 7, 7, 7) for row in rows]


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(names)}
    targets = {}
    while weights:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[name]
        ]
        for name in capped or list(weights):
            targets[name] = min(weights.pop(name) * words_per_weight, 2 * sizes[name])
    return targets


def assert_meets_targets(rows, sources):
    sizes, sampled_words = Counter(), Counter()
    for row, source in zip(rows, sources, strict=True):
        sizes[source] += row["size"]
        sampled_words[source] += row["taken"]
    targets = expected_targets(sizes)
    for row, source in zip(rows, sources, strict=True):
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
    assert dict(sampled_words) == pytest.approx(targets, abs=0.501)


def test_apportion_matches_sequential_sainte_lague(spark):
    rng, rows, expected = random.Random(1), [], {}
    for group_id in range(60):
        votes = [
            rng.choice([0, 1, 3, 3, 9, rng.randrange(5000)])
            for _ in range(1 + group_id % 12)
        ]
        votes[0] += 1
        n_seats, seats = rng.randrange(200), [0] * len(votes)
        for _ in range(n_seats):
            quotients = [
                Fraction(v, 2 * s + 1) for v, s in zip(votes, seats, strict=True)
            ]
            seats[quotients.index(max(quotients))] += 1
        rows += [
            (group_id, n, v, sum(votes), len(votes), n_seats)
            for n, v in enumerate(votes)
        ]
        expected |= {(group_id, party): quota for party, quota in enumerate(seats)}
    schema = "house int, party int, votes long, total_votes long, n_parties long, n_seats long"
    quotas = apportion(
        create_local_df(spark, rows, schema), "party", ["house"]
    ).collect()
    assert {(row.house, row.party): row.quota for row in quotas} == expected


def test_edge_cases_meet_targets_regardless_of_row_order_and_session_limits(
    spark, strained_spark
):
    rows = make_edge_case_rows()
    plans = [
        plan_mix(docs, MIX).toArrow().to_pylist()
        for docs in (
            create_local_df(spark, rows, SCHEMA),
            create_local_df(strained_spark, rows[::-1], SCHEMA).repartition(3),
        )
    ]
    assert sorted(map(repr, plans[0])) == sorted(map(repr, plans[1]))
    assert Counter(tuple(row["doc"].values()) for row in plans[0]) == Counter(rows)
    assert_meets_targets(plans[0], [row["doc"]["source"] for row in plans[0]])
    for row in plans[0]:
        assert row["size"] == len(split_words(row["doc"]["text"]))
        position_counts = Counter(
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        )
        assert position_counts.total() == row["taken"]
        assert all(
            pos in range(row["size"]) and count <= 2
            for pos, count in position_counts.items()
        )


def test_shards_sample_whole_seeded_blocks_even_with_a_tiny_source(spark):
    rng = random.Random(2)
    config = replace(MIX, block_words=64, seed=9)
    rows = [
        (n, f"w{n} " * rng.randrange(1, 90), "abc"[n % 3], 7, 7, 7) for n in range(600)
    ]
    docs = create_local_df(
        spark, [*rows, (600, "one stray row", "tiny", 7, 7, 7)], SCHEMA
    )
    plan = plan_mix(docs, config).selectExpr(
        "*",
        "doc.source",
        "xxhash64(9L, doc.doc_id, doc.text) AS draw",
        "xxhash64(9L, concat('0', doc.source), shard) AS first_block",
    )
    shards = defaultdict(list)
    partial_block_counts = Counter()
    for row in plan.orderBy("draw").collect():
        shards[row.source, row.shard].append(row)
    for (source, _), shard_rows in shards.items():
        shard_words = [
            (row.doc.doc_id, pos) for row in shard_rows for pos in range(row.size)
        ]
        start = shard_rows[0].first_block % -(-len(shard_words) // 64) * 64
        n_words = sum(row.taken for row in shard_rows)
        sampled_words = [
            (r.doc.doc_id, n)
            for r in shard_rows
            for span in r.spans
            for n in range(*span)
        ]
        assert Counter(sampled_words) == Counter(
            (shard_words * 3)[start : start + n_words]
        )
        partial_block_counts[source] += n_words not in (
            64 * shard_rows[0].quota,
            2 * len(shard_words),
        )
    assert len(shards) == 31 and max(partial_block_counts.values()) == 1
    assert [(row.quota, row.taken) for row in shards["tiny", 0]] == [(0, 6)]


def test_duplicate_rows_are_distributed_across_shards(spark):
    rows = [(n, f"w{n} " * 5, "ab"[n % 2], 7, 7, 7) for n in range(800)]
    rows += [rows[0]] * 400
    plan = plan_mix(create_local_df(spark, rows, SCHEMA), MIX).toArrow().to_pylist()
    assert Counter(tuple(row["doc"].values()) for row in plan) == Counter(rows)
    assert_meets_targets(plan, [row["doc"]["source"] for row in plan])
    shard_sizes = Counter((row["doc"]["source"], row["shard"]) for row in plan)
    assert max(shard_sizes.values()) <= 3 * MIX.shard_documents


def test_pruning_text_column_does_not_change_sampled_spans(spark):
    docs = create_local_df(spark, make_edge_case_rows(), SCHEMA)
    full_plan, pruned_plan = (
        plan_mix(docs, MIX, columns) for columns in (None, ["doc_id"])
    )
    assert pruned_plan.select("doc.*").columns == ["doc_id"]
    assert not uses_python_udf(full_plan)
    results = [
        plan.select("doc.doc_id", "target", "spans").collect()
        for plan in (full_plan, pruned_plan)
    ]
    assert sorted(map(repr, results[0])) == sorted(map(repr, results[1]))


def test_mix_documents_samples_whole_rows_based_on_seed(spark):
    sources = ["big"] * 200 + ["small"] * 20 + ["unwanted"] * 20
    rows = [(n, f"w{n} " * 10, source, 7, 7, 7) for n, source in enumerate(sources)]
    docs = create_local_df(spark, rows, SCHEMA)
    samples = []
    for seed in (1, 2):
        config = MixConfig(
            weights_by_name({"big": 1, "small": 1}), total_share=0.5, seed=seed
        )
        row_counts = Counter(map(tuple, mix_documents(docs, config).collect()))
        copies = defaultdict(list)
        for row, count in row_counts.items():
            copies[row[2]].append(count)
        assert set(row_counts) <= set(rows) and set(copies) == {"big", "small"}
        assert copies["small"] == [2] * 20
        assert set(copies["big"]) == {1} and len(copies["big"]) == pytest.approx(
            80, abs=1
        )
        samples.append(set(row_counts))
    assert samples[0] != samples[1]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, 7, 7, 7)]], ids=["no_rows", "no_words"]
)
def test_corpus_without_words_samples_nothing(spark, rows):
    plan = plan_mix(create_local_df(spark, rows, SCHEMA), MIX)
    assert [(row.target, row.taken) for row in plan.collect()] == [(0, 0)] * len(rows)


def test_rejects_invalid_config():
    with pytest.raises(ConfigurationError):
        MixConfig("1", max_passes=0)


def test_report_meets_targets_without_python_udfs(spark, sample_dir, sample_docs):
    report_df = queries.source_mix(spark, sample_dir)
    assert not uses_python_udf(report_df)
    assert report_df.inputFiles() and not any(
        "documents" in file for file in report_df.inputFiles()
    )
    rows = report_df.toArrow().to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_docs)
    assert_meets_targets(rows, [sample_docs[row["doc_id"]]["source"] for row in rows])
