import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from campaign_engine.errors import InputError
from campaign_engine.frames import create_local_df
from campaign_engine.llm import queries
from campaign_engine.llm.addressable_codes import CodeReader, encode
from campaign_engine.llm.token_files import (
    open_token_file,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from tests.llm.support import EDGE_CASE_TEXTS, by_id, documents, generate_prose


class CountingFile:
    def __init__(self, content):
        self.content, self.n_read = content, 0

    def read_at(self, size, offset):
        self.n_read += size
        return self.content[offset : offset + size]


@given(st.integers(0, 3000), st.integers(0, 32), st.integers(0, 99), st.data())
def test_any_range_of_encoded_values_round_trips(count, bits, seed, data):
    rng = np.random.default_rng(seed)
    values = rng.integers(2**bits, size=count) >> rng.integers(bits + 1, size=count)
    reader = CodeReader(pa.BufferReader(b"xyz" + b"".join(encode(values))), offset=3)
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, count)] * 2)))
    assert reader.read(0, len(reader)).tolist() == values.tolist()
    assert reader.read(start, stop).tolist() == values[start:stop].tolist()


def test_skewed_values_encode_compactly_and_random_access_reads_few_bytes():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 50_000)
    file = CountingFile(b"".join(encode(values)))
    assert len(file.content) < 1.1 * len(values)
    reader = CodeReader(file)
    for position in (0, 511, 512, 199_999, int(values.argmax())):
        file.n_read = 0
        assert reader[position] == values[position] and file.n_read < 500
    with pytest.raises(IndexError):
        reader[len(values)]


def test_edge_cases_round_trip_in_id_order_across_multiple_files(
    spark, vocabulary, library, tmp_path
):
    rows = [(100 - n, generate_prose(n, 20 + n)) for n in range(60)] + list(
        enumerate(EDGE_CASE_TEXTS, start=-3)
    )
    rows += [
        (None, "no id"),
        (7, "tied"),
        (7, "also tied"),
        (7, "tied"),
        (9, generate_prose(0, 30_000)),
    ]
    schema = "doc_id long, text string, origin int, ids int"
    docs = create_local_df(spark, [(*row, 7, 7) for row in rows], schema)
    path = str(tmp_path / "a token set")
    output_dir = Path(
        write_token_files(docs, vocabulary, path, end_id=1, tokens_per_file=500)
    )
    assert len(list(output_dir.glob("files/*.dac"))) > 10
    # Simulate partial output from a failed task; deliberately not a valid token file.
    (output_dir / "files" / "stray.dac").write_bytes(b"half-written")
    with pytest.raises(InputError), open_token_file(
        str(output_dir / "files" / "stray.dac")
    ):
        pass

    stored_rows = sorted(
        read_token_files(spark, path).collect(), key=lambda row: row.start
    )
    expected = [
        (i, [*library.encode(t or "", add_special_tokens=False).ids, 1])
        for i, t in rows
    ]
    assert sorted(((row.doc_id, row.ids) for row in stored_rows), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
    ]
    tokens = []
    for row in stored_rows:
        assert row.start == len(tokens)
        tokens += row.ids

    positions = [*range(0, len(tokens), 97), len(tokens) - 1]
    positions_df = create_local_df(
        spark, [(p,) for p in (*positions, 0, -1, len(tokens), None)], "position long"
    )
    assert sorted(map(tuple, lookup_tokens(positions_df, path).collect())) == [
        (p, tokens[p]) for p in positions
    ]


def test_rerun_with_empty_input_overwrites_previous_output(spark, vocabulary, tmp_path):
    for texts in (["first run"], []):
        write_token_files(documents(spark, texts), vocabulary, str(tmp_path), end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_report_matches_reference_tokenizer(
    strained_spark, sample_dir, sample_docs, library
):
    rows = by_id(queries.token_file_index(strained_spark, sample_dir))
    start = 0
    for row, doc_id in zip(rows, sorted(sample_docs), strict=True):
        ids = [
            *library.encode(sample_docs[doc_id]["text"], add_special_tokens=False).ids,
            1,
        ]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert tuple(row.values()) == (doc_id, start, len(ids), checksum)
        start += len(ids)
