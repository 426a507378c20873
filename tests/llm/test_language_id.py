import math
import random
import zlib

import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from campaign_engine.frames import create_local_df
from campaign_engine.llm import queries
from campaign_engine.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from campaign_engine.llm.suffix_automaton import CrossParser
from campaign_engine.llm.tables import read_corpus_table
from tests.llm.support import by_id, documents, get_physical_plan, generate_prose

GREEK_TEXT = "το πλοίο φεύγει από το λιμάνι κάθε πρωί και γυρίζει το βράδυ"


def encoded_text_strategy(alphabet):
    return st.text(alphabet, max_size=60).map(str.encode)


def count_greedy_phrases(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@given(
    encoded_text_strategy("abc"),
    st.lists(encoded_text_strategy("abcd"), max_size=5),
    st.sampled_from([1, 60]),
)
def test_automaton_phrase_counts_match_greedy_search(reference, texts, copies):
    expected = [count_greedy_phrases(text, reference) for text in texts]
    assert (
        CrossParser(reference).count_phrases(texts * copies).tolist()
        == expected * copies
    )


def test_parses_long_multibyte_texts_without_restarting():
    rng = random.Random(0)
    reference = " ".join(rng.choices(GREEK_TEXT.split(), k=900)).encode()
    texts = [
        " ".join(rng.choices([*GREEK_TEXT.split(), "字"], k=9 * n)).encode()
        for n in range(100)
    ]
    texts += [reference[100:2_660], reference * 3]
    phrase_counts = CrossParser(reference).count_phrases(texts).tolist()
    assert phrase_counts == [count_greedy_phrases(text, reference) for text in texts]
    assert phrase_counts[-2:] == [1, 3]


def make_labelled_df(spark):
    rows = [(generate_prose(seed, 100), "invented") for seed in range(40)]
    rows += [(GREEK_TEXT, "el")] * 50 + [
        ("unlabelled", None),
        (None, "xx"),
        ("12 34", "xx"),
    ]
    return create_local_df(spark, rows, "text string, lang string")


def test_classifies_edge_case_long_and_duplicate_texts(spark):
    model = fit_language_model(make_labelled_df(spark))
    assert list(model.references) == ["el", "invented"]
    mostly_greek = generate_prose(99, 5_000) + f" {GREEK_TEXT}" * 5_000
    texts = [
        None,
        "",
        "12 + 3 = 😀",
        "ΤΟ ΛΙΜΆΝΙ!",
        generate_prose(99, 8),
        generate_prose(99, 8),
        mostly_greek,
    ]
    rows = by_id(
        identify_languages(documents(spark, texts, ("lang", "lang_pred")), model)
    )
    assert [row["lang_pred"] for row in rows] == [
        *["und"] * 3,
        "el",
        *["invented"] * 2,
        "el",
    ]
    assert [row["lang_score"] for row in rows] == pytest.approx(
        [0, 0, 0, 1, 1, 1, 1], abs=0.01
    )
    assert {row["lang"] for row in rows} == {7}


def test_model_is_size_bounded_and_independent_of_partitioning(spark, strained_spark):
    model, repartitioned_model = (
        fit_language_model(df, model_chars=2_048, texts_per_language=10)
        for df in (
            make_labelled_df(spark),
            make_labelled_df(strained_spark).repartition(7),
        )
    )
    assert model == repartitioned_model
    assert 512 < len(model.references["invented"]) < 1_030
    assert model.references["el"] == GREEK_TEXT.encode()


def test_tied_languages_split_score_evenly():
    languages, scores = LanguageModel({"aa": b"same", "bb": b"same"}).classify([b"me"])
    assert (languages.tolist(), scores.tolist()) == (["aa"], [0.5])


def test_handles_empty_training_set_and_empty_input(spark):
    model = fit_language_model(make_labelled_df(spark).limit(0))
    assert identify_languages(documents(spark, ["text"]), model).first()[2:] == (
        "und",
        0,
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample_docs):
    report_df = queries.language_predictions(spark, sample_dir)
    assert get_physical_plan(report_df).count("cross_parse(") == 1
    rows = by_id(report_df)
    is_held_out = [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in sorted(sample_docs)
    ]
    assert [row["held_out"] for row in rows] == is_held_out
    is_correct = [
        r["lang_pred"] == sample_docs[r["doc_id"]]["lang"]
        for r in rows
        if r["held_out"]
    ]
    assert np.mean(is_correct) >= 0.98
    assert all(0 <= row["score"] <= 1 for row in rows)

    train_df = read_corpus_table(spark, sample_dir, "documents").filter(
        "crc32(string(doc_id)) % 5 != 0"
    )
    references = fit_language_model(train_df).references
    for row in rows[::50]:
        text = regex.sub(
            r"[^\p{L}\p{M}]+", " ", sample_docs[row["doc_id"]]["text"]
        ).lower()
        bits = {
            lang: count_greedy_phrases(text.encode(), reference)
            * math.log2(len(reference) + 1)
            for lang, reference in references.items()
        }
        assert row["lang_pred"] == min(bits, key=bits.get)
