import hashlib
import json
import struct
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from campaign_engine.errors import ConfigurationError, ModelError
from campaign_engine.frames import create_local_df
from campaign_engine.llm import queries
from campaign_engine.llm.bpe import decode_documents, encode_documents, round_trip
from campaign_engine.llm.merge_trie import MergeTable
from campaign_engine.llm.vocabulary import Vocabulary
from campaign_engine.llm.words import WordCache
from campaign_engine.llm.workers import prepare_workers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    get_physical_plan,
    generate_prose,
)

FRAGMENTS = st.one_of(
    st.text(max_size=8),
    st.sampled_from(
        ["<|endoftext|>", "<|ENDOFTEXT|>", "</w>", "'s", "'LL", " ", "\n", "́"]
    ),
    st.sampled_from(
        ["\a", "\x1c", "\x85", " ", "ΑΣ", "aaaaaaa", "!!!!!", "the", "123"]
    ),
)
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), max_size=6)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def ours_and_library(request):
    vocabulary = Vocabulary.load(request.param)
    return vocabulary, Tokenizer.from_str(vocabulary.definition)


@settings(max_examples=300)
@given(st.data(), st.sets(st.text("ab", min_size=1, max_size=14), max_size=12))
def test_trie_matches_sequential_merges(data, words):
    tokens, merges = ["a", "b"], []
    for _ in range(10):
        pair = data.draw(st.tuples(*[st.sampled_from(tokens)] * 2))
        if "".join(pair) not in tokens:
            tokens, merges = [*tokens, "".join(pair)], [*merges, pair]

    def apply_merges(parts):
        pairs = list(zip(parts, parts[1:]))
        index = next((pairs.index(pair) for pair in merges if pair in pairs), None)
        if index is None:
            return list(map(tokens.index, parts))
        return apply_merges(
            [*parts[:index], "".join(pairs[index]), *parts[index + 2 :]]
        )

    table = MergeTable(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    assert table.encode(words) == {word: apply_merges(list(word)) for word in words}


@settings(max_examples=200)
@given(TEXTS)
def test_encode_and_decode_match_reference_tokenizer(ours_and_library, texts):
    vocabulary, library = ours_and_library
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    ids = vocabulary.encode_by_trie(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert (
        vocabulary.encode_by_library(pa.array(texts, pa.string())).to_pylist()
        == expected
    )
    assert vocabulary.decode(ids).to_pylist() == library.decode_batch(
        expected, skip_special_tokens=False
    )


def test_full_cache_evicts_rare_words_and_stays_correct():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    cache = WordCache(compute_lengths, max_bytes=300)
    for batch in range(20):
        words = ["common", *(f"w{batch}" + "x" * n for n in range(9)), "common"]
        assert cache.lookup(pa.array(words)).to_pylist() == list(map(len, words))
    cache.lookup(pa.array(["w5"]))
    assert (cache_misses.count("common"), cache_misses.count("w5")) == (1, 2)


@pytest.mark.parametrize("max_bytes", [0, 400, 10**6])
def test_cache_stays_correct_across_many_small_lookups(max_bytes):
    def to_code_points(words):
        return pa.array(
            [list(map(ord, word)) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(to_code_points, max_bytes)
    for batch in range(200):
        words = pa.array(
            ["é" * (n % 3) + str(batch * n % 301) for n in range(batch % 9)], "string"
        )
        assert cache.lookup(words).equals(to_code_points(words))


def peak_and_size_of_a_growing_cache():
    cache = WordCache(lambda words: pa.array(words.to_pylist(), pa.string()))
    cache_bytes = 0
    for batch in range(30):
        words = pa.array([f"{batch:08}{n:08}" for n in range(10_000)])
        cache_bytes += words.nbytes + cache.lookup(words).nbytes
    return pa.default_memory_pool().max_memory(), cache_bytes


def test_cache_lookup_has_low_memory_overhead():
    # Arrow tracks peak memory per process, so measure it in a fresh one.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        peak_bytes, cache_bytes = pool.submit(peak_and_size_of_a_growing_cache).result()
    assert peak_bytes < 1.5 * cache_bytes


def test_large_batch_is_processed_in_slices(spark, vocabulary):
    prepare_workers(spark)
    # For each row, the stub returns the size of its slice instead of tokens or text.
    stub_tokenizer = SimpleNamespace(
        encode_by_trie=lambda texts: pa.array(
            [[len(texts)]] * len(texts), pa.list_(pa.int32())
        ),
        decode=lambda ids: pa.array([str(len(ids))] * len(ids)),
    )
    stub_vocabulary = SimpleNamespace(
        definition=vocabulary.definition,
        broadcast=lambda _: SimpleNamespace(value=stub_tokenizer),
    )
    df = spark.range(0, 50, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text", "array_repeat(int(id), 25000) AS ids"
    )
    for operator, size_expr in [
        (round_trip, "ids[0]"),
        (encode_documents, "ids[0]"),
        (decode_documents, "int(decoded)"),
    ]:
        slice_sizes = [
            row[0]
            for row in operator(df, stub_vocabulary).selectExpr(size_expr).collect()
        ]
        assert slice_sizes == [20] * 40 + [10] * 10


def test_slicing_preserves_row_content_and_order(spark, vocabulary, library):
    word = "unquestionably "
    repeats = [1, 100_000, None, 60_000, 150_000, 0, 2]
    docs = documents(
        spark, [None if n is None else word * n for n in repeats]
    ).coalesce(1)
    ids = library.encode(word, add_special_tokens=False).ids
    for n, row in zip(repeats, by_id(round_trip(docs, vocabulary)), strict=True):
        assert row["ids"] == ids * (n or 0)
        assert row["id_bytes"] == struct.pack(f"<{len(ids)}I", *ids) * (n or 0)
        assert row["decoded"] == library.decode(row["ids"], skip_special_tokens=False)


def test_handles_edge_case_long_and_duplicate_documents(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(0, 50_000),
        "ab" * 50_000,
        "!" * 10_001,
    ]
    docs = documents(spark, texts, ("ids", "decoded", "texts"))
    rows = by_id(decode_documents(encode_documents(docs, vocabulary), vocabulary))
    for text, row in zip(texts, rows, strict=True):
        assert row["ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert row["decoded"] == library.decode(row["ids"], skip_special_tokens=False)
        assert row["texts"] == 7
    for chained, fused in zip(rows, by_id(round_trip(docs, vocabulary)), strict=True):
        assert fused.pop("id_bytes") == struct.pack(
            f"<{len(chained['ids'])}I", *chained["ids"]
        )
        assert fused == chained


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    rows = [(0, None), (1, [0, None, -1, 10**6, 1])]
    decoded = decode_documents(
        create_local_df(spark, rows, "doc_id int, ids array<int>"), vocabulary
    )
    assert [row["decoded"] for row in by_id(decoded)] == ["", '! "']


def test_empty_input_returns_no_rows(spark, vocabulary):
    encoded = encode_documents(documents(spark, []), vocabulary)
    assert decode_documents(encoded, vocabulary).collect() == []
    assert round_trip(documents(spark, []), vocabulary).collect() == []


def test_rejects_missing_and_unsupported_tokenizers(spark, vocabulary, tmp_path):
    with pytest.raises(ConfigurationError):
        Vocabulary.load("absent.json", str(tmp_path))
    definition = json.loads(vocabulary.definition)
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ModelError):
        encode_documents(documents(spark, []), Vocabulary(json.dumps(definition)))


def test_report_encodes_once_and_matches_reference_tokenizer(
    spark, sample_dir, sample_docs, library
):
    report = queries.bpe_round_trip(spark, sample_dir)
    assert get_physical_plan(report).count("trie_encode(") == 1
    for row, doc_id in zip(by_id(report), sorted(sample_docs), strict=True):
        ids = library.encode(sample_docs[doc_id]["text"], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row == {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
        }
