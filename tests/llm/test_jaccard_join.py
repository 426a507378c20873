import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from campaign_engine.errors import ConfigurationError
from campaign_engine.frames import create_local_df
from campaign_engine.llm import jaccard_join, queries
from campaign_engine.llm.jaccard_join import (
    BlockConfig,
    drop_near_duplicates,
    similarity_classes,
)
from campaign_engine.llm.minhash import (
    SimilarityConfig,
    exact_jaccard,
    find_connected_components,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    get_shuffle_schemas,
    split_words,
)

SCHEMA = "doc_id long, text string, fingerprint int, doc int, class_id int"


def shingles_of(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def brute_force_classes(rows):
    """Yield the expected (doc_id, class_id, class_size, n_links) for each row."""
    shingle_sets = [shingles_of(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    links = []
    for i, row_shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in row_shingles for j in inverted_index[shingle] if j != i
        )
        links.append(
            {
                j
                for j, n in overlaps.items()
                if 5 * n >= 4 * (len(row_shingles) + len(shingle_sets[j]) - n)
            }
        )
    for i, (doc_id, _) in enumerate(rows):
        members = {i}
        while frontier := set().union(*(links[member] for member in members)) - members:
            members |= frontier
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        yield doc_id, min(ids, default=None), len(members), len(links[i])


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_edge_case_rows():
    rng = random.Random(0)
    original = generate_prose(0, 150).split()

    def make_variant():
        positions = rng.sample(range(150), rng.randrange(4))
        return " ".join(
            f"x{rng.random()}" if n in positions else w for n, w in enumerate(original)
        )

    texts = [make_variant() for _ in range(120)]
    texts += [
        make_numbered_words("chain", 8 * step, 8 * step + 100) for step in range(25)
    ]
    texts += [
        make_numbered_words("tie", 0, 104),
        make_numbered_words("tie", 0, 84),
        make_numbered_words("tie", 21, 104),
    ]
    texts += [
        f"{generate_prose(1, 60)} {generate_prose(seed, 30)}" for seed in range(2, 30)
    ]
    texts += [generate_prose(99, 30_000), generate_prose(99, 30_000) + " end"]
    texts += ["two words", " two\twords", "words two"]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *[(900, "same row")] * 3,
        (None, "same row"),
        *[(None, "no id")] * 2,
    ]


@given(
    st.lists(st.text("ab  \n", min_size=1, max_size=60).map("a".__add__), min_size=2)
)
def test_exact_jaccard_matches_set_operations(texts):
    a, b = np.triu_indices(len(texts), 1)
    sets = list(map(shingles_of, texts))
    expected = [len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i, j in zip(a, b)]
    assert (
        exact_jaccard(*SimilarityConfig().shingles(pa.array(texts)), a, b).tolist()
        == expected
    )


@pytest.mark.parametrize(("shared", "surviving"), [(80, 2000), (40, 0)])
def test_pruning_keeps_borderline_pairs_and_drops_dissimilar_pairs(shared, surviving):
    similarity = SimilarityConfig()
    texts = [
        make_numbered_words(f"p{pair}w", 0, n + 4)
        for pair in range(2000)
        for n in (100, shared)
    ]
    sketches = similarity.sketch(pa.array(texts))
    a = np.arange(0, 4000, 2)
    assert (sketches.values[a] == sketches.values[a + 1]).mean() == pytest.approx(
        shared / 100, abs=0.01
    )
    is_candidate = (sketches.bands[a] == sketches.bands[a + 1]).any(axis=1)
    a = a[is_candidate]
    assert len(a) > 100
    assert (
        len(similarity.plausible_pairs(sketches, a, a + 1, np.zeros_like(a))[0])
        == surviving
    )


def test_rejects_lsh_config_with_low_recall():
    with pytest.raises(ConfigurationError):
        SimilarityConfig(threshold=0.5)


def test_splitting_buckets_does_not_drop_or_duplicate_links(strained_spark):
    rows = make_edge_case_rows()
    docs = create_local_df(strained_spark, [(*row, 7, 7, 7) for row in rows], SCHEMA)
    classes_df = similarity_classes(
        docs, blocks=BlockConfig(texts=16, text_bytes=100_000)
    )
    assert Counter(map(tuple, classes_df.collect())) == Counter(
        brute_force_classes(rows)
    )


def fill_template(template, positions, filler):
    return " ".join(
        f"{filler}-{n}" if n in positions else word for n, word in enumerate(template)
    )


def test_dense_sparse_and_adjacent_clusters_match_brute_force(spark):
    rng = random.Random(1)
    template = generate_prose(0, 200).split()
    related_template = [*template[:170], *generate_prose(1, 30).split()]
    texts = [fill_template(template, (40, 90, 140), n) for n in range(60)]
    texts += [
        fill_template(template, rng.sample(range(200), n % 7), f"x{n}")
        for n in range(90)
    ]
    texts += [
        fill_template(related_template, rng.sample(range(200), n % 3), f"y{n}")
        for n in range(60)
    ]
    rows = list(enumerate(texts + texts[::9]))
    docs = create_local_df(spark, rows, "doc_id long, text string")
    classes_df = similarity_classes(docs, blocks=BlockConfig(texts=16))
    assert Counter(map(tuple, classes_df.collect())) == Counter(
        brute_force_classes(rows)
    )


def test_templated_documents_are_linked_without_pairwise_tile_comparison(
    spark, monkeypatch
):
    template = generate_prose(0, 200).split()
    captured_tiles = []
    make_tiles = jaccard_join._tiles

    def spy_tiles(*args):
        captured_tiles.append(make_tiles(*args))
        return captured_tiles[0]

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    docs = documents(
        spark, [fill_template(template, (50, 120, 199), n) for n in range(3_000)]
    )
    assert {row[1:] for row in similarity_classes(docs).collect()} == {
        (0, 3_000, 2_999)
    }
    blocks_df, skewed_tiles_df = captured_tiles[0]
    assert blocks_df.selectExpr("coalesce(sum(size(members)), 0)").first()[0] < 300
    assert skewed_tiles_df.isEmpty()


@pytest.mark.parametrize("limit", [1, 4, 100])
def test_merge_links_preserves_link_counts_and_components(monkeypatch, limit):
    monkeypatch.setattr(jaccard_join, "_LINKS_PER_FOLD", limit)
    groups = [[7, 9], [1, 2, 3], [9, 3], [4, 5], [2, 7]]
    batches = [
        pa.record_batch(
            {"node": group, "root": group[:1] * len(group), "n_links": group}
        )
        for group in groups
    ]
    merged = pa.Table.from_batches(jaccard_join._merge_links(iter(batches)))
    node, root, n_links = (column.to_numpy() for column in merged.columns)
    assert np.bincount(node, n_links).tolist() == [0, 1, 4, 6, 4, 5, 0, 14, 0, 18]
    assert find_connected_components(10, node, root).tolist() == [
        0,
        1,
        1,
        1,
        4,
        4,
        6,
        1,
        8,
        1,
    ]
    assert len(merged) == {1: 11, 4: 11, 100: 7}[limit]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_deduplication_keeps_one_unchanged_row_per_class(request, session):
    rows = make_edge_case_rows()
    docs = create_local_df(
        request.getfixturevalue(session), [(*row, 7, 7, 7) for row in rows], SCHEMA
    )
    expected = {
        (*row, 7, 7, 7)
        for row, (doc_id, class_id, *_) in zip(
            rows, brute_force_classes(rows), strict=True
        )
        if doc_id == class_id
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        len(
            [
                columns
                for columns in get_shuffle_schemas(deduplicated_df)
                if "text" in columns
            ]
        )
        == 1
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(expected)


@pytest.mark.parametrize("operator", [similarity_classes, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir, sample_docs):
    expected = brute_force_classes(
        [(doc_id, row["text"]) for doc_id, row in sample_docs.items()]
    )
    rows = queries.near_duplicate_classes(spark, sample_dir).collect()
    assert sorted(map(tuple, rows)) == sorted(
        (i, class_id, n) for i, class_id, _, n in expected
    )
