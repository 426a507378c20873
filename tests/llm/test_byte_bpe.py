"""Tests for byte-level BPE. All texts, including the deliberately malformed ones, are synthetic."""

import hashlib
import random
import struct
import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from campaign_engine.errors import ModelError
from campaign_engine.frames import create_local_df
from campaign_engine.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteVocabulary,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from campaign_engine.llm.merge_transducer import MergeTransducer
from campaign_engine.llm.queries import RANK_FILE, byte_bpe_round_trip
from campaign_engine.llm.utf8_stream import IncrementalUtf8Decoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_prose,
    get_shuffle_schemas,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xed\xf0\xf4\xff"
AWKWARD = [
    "it's  we'LL\n\n x\x1c\x85\xa0 y  ",
    "<|endoftext|>",
    "12345 ½Ⅷ",
    "=" * 333,
    "\r\n" * 9,
]


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.load(RANK_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    return make_tiktoken_encoding(vocabulary.ranks)


def test_report_matches_tiktoken(spark, sample_dir, sample_docs, library):
    report = byte_bpe_round_trip(spark, sample_dir)
    assert (
        not get_shuffle_schemas(report) and dict(report.dtypes)["n_tokens"] == "bigint"
    )
    rows = by_id(report)
    assert len(rows) == len(sample_docs)
    for row in rows:
        ids = library.encode_ordinary(sample_docs[row["doc_id"]]["text"] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(pack_token_ids(ids)).hexdigest()
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(library.decode_bytes(ids)).hexdigest()
        )


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_multilingual_encoding_matches_tiktoken(name):
    vocabulary = ByteVocabulary.load(name)
    rng = random.Random(3)
    assigned_chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    tokens = [token.decode(errors="ignore").strip() for token in vocabulary.ranks]
    texts = [
        "".join(
            rng.choice(rng.choice([assigned_chars, tokens, tokens, "'s \n"]))
            for _ in range(40)
        )
        for _ in range(500)
    ]
    ids, offsets = vocabulary.encode(pa.array(texts))
    expected = map(make_tiktoken_encoding(vocabulary.ranks).encode_ordinary, texts)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        expected
    )
    assert vocabulary.decode(ids, offsets).to_pylist() == texts


def test_pretokenization_matches_tiktoken_across_code_points(vocabulary, library):
    """The suffix "'s" exposes the character class: it stays intact only after a letter or digit."""
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    text = "".join(f" {chr(code_point)}'s" for code_point in code_points)
    ids, offsets = vocabulary.encode(pa.array([text]))
    assert np.array_equal(ids, library.encode_ordinary(text))
    assert vocabulary.decode(ids, offsets).equals(pa.array([text]))


@settings(max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=6, max_size=40), min_size=1),
    st.sampled_from([4, 10_000]),
)
def test_transducer_matches_tiktoken_for_any_ranks_despite_arc_eviction(
    tokens, pieces, max_arcs
):
    ranks = SINGLE_BYTES | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    transducer = MergeTransducer(ranks, max_arcs)
    library = make_tiktoken_encoding(ranks, ".+")
    for piece in pieces:
        assert transducer.encode(piece.encode()) == pack_token_ids(
            library.encode_ordinary(piece)
        )
        assert transducer.n_arcs <= max_arcs


def test_lookahead_and_arcs_do_not_grow_with_input_size(vocabulary):
    transducer = MergeTransducer(vocabulary.ranks)
    patterns = [b"a", b"=", b"ab", b"thereinto", "字".encode(), b"0"]
    for pattern in patterns:
        transducer.encode(pattern * 1024)
    baseline = transducer.n_arcs, transducer.lookahead
    for pattern in patterns:
        transducer.encode(pattern * 65_536)
    assert (transducer.n_arcs, transducer.lookahead) == baseline
    assert transducer.lookahead <= 2 * max(map(len, vocabulary.ranks))


@settings(max_examples=500)
@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES))))
def test_incremental_decoder_matches_builtin_for_any_chunking(chunks):
    decoder = IncrementalUtf8Decoder()
    text = "".join(decoder.read(bytes(chunk)) for chunk in chunks) + decoder.finish()
    assert text == b"".join(map(bytes, chunks)).decode(errors="replace")


@given(st.lists(st.lists(st.integers(90, 260) | st.integers(0, 50_255))))
def test_streaming_decode_matches_batch_decode(vocabulary, library, chunks):
    stream = vocabulary.stream()
    text = "".join(stream.read(np.array(ids, int)) for ids in chunks) + stream.finish()
    assert text == library.decode([token for ids in chunks for token in ids])


def test_multibyte_character_is_buffered_until_complete(vocabulary):
    stream = vocabulary.stream()
    ids = [vocabulary.ranks[bytes([byte])] for byte in "a😀".encode()]
    assert [stream.read(np.array([token])) for token in ids] == ["a", "", "", "", "😀"]


def test_handles_edge_case_long_and_duplicate_texts(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *AWKWARD,
        *AWKWARD,
        generate_prose(0, 60_000),
        "字" * 30_000,
        "aaa",
    ]
    docs = documents(spark, texts, extra=["ids", "id_bytes", "decoded", "other"])
    chained_rows = by_id(decode_ids(encode_texts(docs, vocabulary), vocabulary))
    fused_rows = by_id(encode_and_decode(docs, vocabulary))
    for text, chained, fused in zip(texts, chained_rows, fused_rows, strict=True):
        assert chained["ids"] == library.encode_ordinary(text or "")
        assert fused["id_bytes"] == pack_token_ids(chained["ids"])
        assert chained["decoded"] == fused["decoded"] == (text or "")
        assert chained["other"] == fused["other"] == 7


def test_handles_invalid_ids_and_malformed_utf8(spark, vocabulary):
    lead_id, trail_id = (vocabulary.ranks[bytes([byte])] for byte in "é".encode())
    id_lists = [
        None,
        [],
        [lead_id, None, -1, 2**40, trail_id],
        [lead_id],
        [trail_id, lead_id, 64],
    ]
    ids_df = create_local_df(
        spark, enumerate(id_lists), "doc_id long, ids array<bigint>"
    )
    decoded = [row["decoded"] for row in by_id(decode_ids(ids_df, vocabulary))]
    assert decoded == ["", "", "é", "�", "��a"]
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert encode_and_decode(malformed_df, vocabulary).first().decoded == "a�b"


def test_empty_input_returns_no_rows(spark, vocabulary):
    empty_df = documents(spark, [])
    assert encode_and_decode(empty_df, vocabulary).collect() == []
    assert decode_ids(encode_texts(empty_df, vocabulary), vocabulary).collect() == []


def test_rejects_invalid_vocabularies(vocabulary):
    for definition in (
        "YQ== 0",
        "not a rank file",
        vocabulary.definition + "\n/////w== 5",
    ):
        with pytest.raises(ModelError):
            ByteVocabulary(definition)
    with pytest.raises(ModelError, match="groups"):
        ByteVocabulary(vocabulary.definition, "(a)|.")
