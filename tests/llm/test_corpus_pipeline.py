import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from campaign_engine.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, by_id, generate_prose

# Fake credential, used only for testing.
SECRET = "password = 'x9Kq2LmZ7vB4nR8s'"

COLUMNS = {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
SCHEMA = pa.schema({**COLUMNS, "n_chars": "int64", "doc": "int32", "size": "int32"})


def write_corpus(folder, texts):
    rows = [
        (n, text, None, ("a", "b", None)[n % 3], len(text or ""), 7, 7)
        for n, text in enumerate(texts)
    ]
    records = [dict(zip(SCHEMA.names, row, strict=True)) for row in rows + rows[:1]]
    pq.write_table(pa.Table.from_pylist(records, SCHEMA), folder / "documents.parquet")
    return str(folder)


def test_applies_each_stage_and_resumes_after_failure(
    spark, tmp_path, monkeypatch, library
):
    valid_texts = [
        f"{generate_prose(0, 99)} {SECRET}",
        *(generate_prose(seed, 100) for seed in range(1, 90)),
    ]
    duplicates = [valid_texts[5], valid_texts[6] + " the end"]
    corpus = write_corpus(
        tmp_path,
        [*valid_texts, *duplicates, *EDGE_CASE_TEXTS, generate_prose(200, 100).upper()],
    )
    output = str(tmp_path / "output")

    def fail(*_):
        raise RuntimeError("stopped")

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, corpus, output)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    tokens = by_id(corpus_pipeline.run(spark, corpus, output))

    tables = [read_table(spark, f"{output}/{name}") for name, _ in stages[:-1]]
    assert all(table.columns == SCHEMA.names for table in tables)
    filtered, deduplicated, redacted, mixed = map(by_id, tables)
    assert [row["doc_id"] for row in filtered] == [0, *range(92)]
    assert deduplicated == filtered[1:91]
    assert redacted[1:] == deduplicated[1:]
    assert redacted[0]["text"] == f"{generate_prose(0, 99)} password = '[SECRET]'"
    assert redacted[0]["n_chars"] == len(redacted[0]["text"])
    assert all(row in redacted for row in mixed)
    source_counts = [
        sum(row["source"] == source for row in mixed) for source in ("a", "b", None)
    ]
    assert source_counts == pytest.approx([60, 25, 50], abs=1)
    expected = library.encode_batch(
        [row["text"] for row in mixed], add_special_tokens=False
    )
    assert [row["ids"] for row in tokens] == [encoding.ids for encoding in expected]


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


def test_long_text_is_not_truncated(spark, tmp_path, library):
    long_text = "\n".join(generate_prose(seed, 100) for seed in range(600))
    corpus = write_corpus(tmp_path, [f"{long_text} {SECRET}", f"{long_text} the end"])
    expected = library.encode(
        f"{long_text} password = '[SECRET]'", add_special_tokens=False
    ).ids
    tokens = by_id(corpus_pipeline.run(spark, corpus))
    assert [(row["doc_id"], row["ids"]) for row in tokens] == [(0, expected)]
