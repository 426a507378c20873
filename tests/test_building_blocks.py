"""Tests for joins, quantiles, sampling and connected components on small- and large-input paths."""

import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from campaign_engine.frames import create_local_df
from campaign_engine.operators.joins import (
    join_lookup,
    estimate_table_bytes,
    salted_join,
)
from campaign_engine.operators.linkage import connected_components
from campaign_engine.operators.quantiles import exact_quantiles, value_counts
from campaign_engine.operators.sampling import (
    assign_cells,
    draw_sample,
    stratified_split,
)
from campaign_engine.session import ROWS_PER_KEY
from tests.support import brute_force
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.warehouses import customer, make_table_df


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def make_skewed_df(session, num_rows):
    """Return a DataFrame in which a third of the keys are 0 and a third are null."""
    return session.range(num_rows).selectExpr(
        "id", "array(0, NULL, id)[int(id % 3)] AS key"
    )


class TestJoins:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_lookup_join_matches_standard_join(self, session, how):
        skewed_df = make_skewed_df(session, 90)
        lookup_rows = [
            (0, "hot"),
            (0, "twice"),
            (5, "cold"),
            (None, "null"),
            (4, "unused"),
        ]
        lookup_df = create_local_df(session, lookup_rows, "key bigint, label string")
        expected = collect_rows(skewed_df.join(lookup_df, "key", how))
        assert_same_rows(
            collect_rows(join_lookup(skewed_df, lookup_df, "key", how)), expected
        )

    def test_salting_spreads_hot_and_null_keys_across_partitions(self, spark):
        session = spark.newSession()
        session.conf.set(ROWS_PER_KEY.key, "20")
        session.conf.set("spark.sql.shuffle.partitions", "16")
        session.conf.set("spark.sql.adaptive.enabled", "false")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        lookup_df = session.range(9000).selectExpr("id AS key")
        joined_df = salted_join(make_skewed_df(session, 9000), lookup_df, "key", "left")
        partition_sizes = Counter(collect_rows(joined_df.select(spark_partition_id())))
        assert (
            len(partition_sizes) == 16 and max(partition_sizes.values()) < 2 * 9000 / 16
        )

    def test_size_estimate_includes_string_bytes(self, spark):
        df = create_local_df(spark, [("é" * 5000,), (None,)], "address string")
        assert 10_000 < estimate_table_bytes(df) < 10_200


def test_quantiles_are_exact_for_weighted_groups_with_ties(session):
    rng = random.Random(3)
    values = [2.5] * 100 + [
        rng.lognormvariate(0, 5) * rng.choice([-1, 1]) for _ in range(200)
    ]
    rows = [(rng.randrange(2), value, rng.randint(1, 4)) for value in values] + [
        (2, 7.0, 1)
    ]
    invalid_rows = [(0, float("nan"), 1), (1, float("inf"), 9), (3, None, 1)]
    df = create_local_df(session, rows + invalid_rows, "part int, x double, weight int")
    probabilities = [0.0, 0.02, 0.25, 0.5, 0.98, 1.0]
    counts = value_counts(df, ["x"], ["part"], "weight")
    actual = dict(
        exact_quantiles(counts, probabilities, ["part"]).drop("column_name").collect()
    )
    assert sorted(actual) == [0, 1, 2]
    for group, quantiles in actual.items():
        repeated = [
            x
            for row_group, x, weight in rows
            if row_group == group
            for _ in range(weight)
        ]
        np.testing.assert_allclose(
            quantiles, np.quantile(repeated, probabilities), rtol=1e-12
        )


class TestDraws:
    @staticmethod
    def drawn(population, size, seed=42):
        return {
            r.id
            for r in draw_sample(population, "id", size, seed).collect()
            if r.is_drawn
        }

    @pytest.mark.parametrize("size", [0, 1, 1234, 2999, 3000, 3001])
    def test_sample_has_exact_requested_size(self, spark, size):
        assert len(self.drawn(spark.range(3000), size)) == min(size, 3000)

    def test_sample_depends_on_seed_but_not_row_order(self, spark):
        population = spark.range(500).selectExpr("concat('o''', id) AS id")
        reordered = population.orderBy(desc("id")).repartition(3)
        assert self.drawn(population, 50) == self.drawn(reordered, 50)
        assert len(self.drawn(population, 50) & self.drawn(population, 50, seed=1)) < 20

    @pytest.mark.parametrize(
        ("test", "n_test"), [(7, 7), (500, 100), (Fraction(2, 3), 66)]
    )
    def test_assigns_first_random_ranks_to_test_cell(self, spark, test, n_test):
        cells = (
            assign_cells(spark.range(100), "id", test, seed=1)
            .orderBy("rand_rank")
            .collect()
        )
        assert [row.rand_rank for row in cells] == list(range(1, 101))
        assert "".join(row.segment for row in cells) == "T" * n_test + "H" * (
            100 - n_test
        )

    def test_random_order_is_independent_of_shuffle_partitions(self, spark):
        large_session = spark.newSession()
        large_session.conf.set("spark.sql.shuffle.partitions", "600")
        default_df, large_df = (
            assign_cells(s.range(900), "id", 10, seed=1) for s in (spark, large_session)
        )
        assert_same_rows(collect_rows(default_df), collect_rows(large_df))
        assert self.drawn(spark.range(900), 90) == self.drawn(
            large_session.range(900), 90
        )

    def test_tiny_class_stays_in_training_split(self, spark):
        customers = [customer(key, outcome=int(key < 2)) for key in range(5)]
        split_df = stratified_split(make_table_df(spark, "customer_signals", customers))
        counts = Counter(
            collect_rows(
                split_df.select("purchased_in_campaign", "split", "class_weight")
            )
        )
        assert counts == {
            (1, "train", 1.0): 2,
            (0, "train", 1.0): 2,
            (0, "test", 1.0): 1,
        }


def test_connected_components_on_chain_star_and_random_graphs(session):
    rng = random.Random(5)
    edges = [*pairwise(range(400)), *((1000, 1000 + leaf) for leaf in range(1, 200))]
    edges += [tuple(rng.sample(range(-300, 0), 2)) for _ in range(150)] + [
        (1, 0),
        (0, 0),
    ]
    labels = connected_components(
        create_local_df(session, edges, "a bigint, b bigint")
    ).collect()
    components = {
        frozenset(row.node for row in labels if row.component == component)
        for component in {row.component for row in labels}
    }
    assert components == brute_force.find_connected_components(edges)
    assert len(labels) == sum(map(len, components))
