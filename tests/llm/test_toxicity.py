"""Toxicity model tests. The insults and their obfuscated variants are synthetic test data."""

import math
import random
import zlib
from collections import Counter
from itertools import accumulate, combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from campaign_engine.frames import create_local_df
from campaign_engine.llm import queries
from campaign_engine.llm.string_kernel import Landmarks, SubsequenceKernel
from campaign_engine.llm.toxicity import fit_toxicity_model, score_toxicity
from campaign_engine.llm.toxicity_model import BIAS, Training, fit_svm, train
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_prose,
    split_words,
)

INSULTS = ["nitwit", "dunderhead", "buffoon", "scoundrel"]
WORDS = st.lists(st.text("abé", min_size=1, max_size=9), min_size=1, max_size=5)


def make_comment(seed, word=None):
    words = generate_prose(seed, 9).split()
    words[seed % 9] = word or words[seed % 9]
    return " ".join(words) + "."


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_comment(n, INSULTS[n % 4] if n < 60 else None) for n in range(300)
    ] + EDGE_CASE_TEXTS
    labels = [(n, int(n < 60)) for n in range(len(texts))]
    labels += [(0, 0), (1, 1), (None, 1), (70, None), (71, 5), (9_999, 1)]
    docs_df = documents(spark, texts, ("toxic", "place"))
    return fit_toxicity_model(docs_df.union(docs_df), make_labels_df(spark, labels))


def word_features(word, kernel):
    padded, weights = f" {word} ", Counter()
    for length, start in product(kernel.lengths, range(len(padded))):
        window = range(start + 1, min(start + length + kernel.max_gaps, len(padded)))
        for positions in combinations(window, length - 1):
            gaps = positions[-1] - start + 1 - length
            weights["".join(padded[pos] for pos in (start, *positions))] += (
                kernel.decay**gaps
            )
    norm = math.hypot(*weights.values())
    return Counter({key: weight / norm for key, weight in weights.items()})


def subsequence_features(letters, starts, kernel):
    """Return the feature weights of the subsequences that begin at an index in `starts`."""
    weights = Counter()
    for length, start in product(range(kernel.shortest, kernel.longest + 1), starts):
        for steps in product(
            (1, 2) if length == kernel.longest else (1,), repeat=length - 1
        ):
            positions = list(accumulate([start, *steps]))
            if positions[-1] < len(letters):
                key = "".join(letters[pos] for pos in positions)
                gaps = steps.count(2)
                weights[key] += (
                    kernel.growth ** (length - kernel.shortest) * kernel.decay**gaps
                )
    return weights


def make_reference_scorer(model):
    word_margin = model.word_margin
    running_margin = model.running_margin
    kernel = running_margin.landmarks.kernel
    fragments = running_margin.landmarks.fragments
    word_weights, char_weights = Counter(), Counter()
    for word, coefficient in zip(
        word_margin.landmarks, word_margin.coefficients, strict=True
    ):
        for key, weight in word_features(word, word_margin.kernel).items():
            word_weights[key] += coefficient * weight
    for fragment, coefficient in zip(
        fragments, running_margin.coefficients, strict=True
    ):
        for key, weight in subsequence_features(
            fragment, range(len(fragment)), kernel
        ).items():
            char_weights[key] += coefficient * weight

    def window_margins(features_per_word, weights):
        values = [
            sum(weights[key] * n for key, n in features.items())
            for features in features_per_word
        ]
        return [
            BIAS + sum(values[max(0, end - 16) : end])
            for end in range(1, len(values) + 17)
        ]

    def score(text):
        words = [
            "".join(filter(str.isalpha, word.lower())) for word in split_words(text)
        ]
        letters = "".join(words)
        spans = pairwise([0, *accumulate(map(len, words))])
        max_margins = map(
            max,
            window_margins(
                (word_features(word, word_margin.kernel) for word in words),
                word_weights,
            ),
            window_margins(
                (subsequence_features(letters, range(*span), kernel) for span in spans),
                char_weights,
            ),
        )
        contributions = [
            (min(max(2 * m + 0.5, 0), 1) + max(m - 1, 0) / 2) / 16 for m in max_margins
        ]
        max_window_sum = max(
            sum(contributions[start : start + 256])
            for start in range(len(contributions))
        )
        intercept, slope = model.calibration
        return 1 / (1 + math.exp(-intercept - slope * math.log1p(max_window_sum)))

    return score


def obfuscate_word(word, rng):
    """Obfuscate a word with random separators, inserted letters, casing, prefixes and suffixes."""
    separators = [
        "",
        "",
        "",
        " ",
        "  ",
        ".",
        ". ",
        "-",
        "\n",
        "*",
        "4",
        "\N{ZERO WIDTH SPACE}",
    ]
    insertions = rng.choice([[""], ["", "", "", "x", "q", "h"], ["x", "q", "h"]])
    letters = (
        rng.choice([letter, letter.upper()])
        + rng.choice(insertions)
        + rng.choice(separators)
        for letter in word
    )
    return (
        rng.choice(["", "you", "z" * 29]) + "".join(letters) + rng.choice(["", "you"])
    )


@given(WORDS, WORDS)
def test_kernel_matches_explicit_subsequence_enumeration(words, landmark_words):
    kernel = SubsequenceKernel(lengths=(2, 4), max_gaps=2, decay=0.5)
    words = [*words, "".join(words) * 8]
    rows, columns = (
        [word_features(w, kernel) for w in word_list]
        for word_list in (words, landmark_words)
    )
    expected = np.array(
        [[sum(a[key] * b[key] for key in a) for b in columns] for a in rows]
    )
    landmarks = Landmarks(kernel, landmark_words)
    assert landmarks.similarities(words) == pytest.approx(expected, abs=1e-5)

    coefficients = np.arange(len(landmark_words)) - 1.5
    assert landmarks.expansion(coefficients)(words) == pytest.approx(
        expected @ coefficients
    )
    projected = [
        landmarks.similarities(w) @ landmarks.whitening()
        for w in (words, landmark_words)
    ]
    assert projected[0] @ projected[1].T == pytest.approx(expected, abs=0.02)


def test_svm_converges_to_objective_minimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 6))
    signs = np.sign(features[:, 0] + 0.5 * rng.normal(size=300) + 0.3)
    weights = fit_svm(features, signs, cost=2.0)
    hinge_losses = np.maximum(1 - signs * (features @ weights + BIAS), 0)
    assert weights == pytest.approx(4.0 * features.T @ (signs * hinge_losses), abs=1e-6)


def test_flags_obfuscated_insults_but_not_clean_comments(spark, model):
    obfuscated = [
        "NITWIT!!",
        "n.i.t.w.i.t",
        "b u f f o o n",
        "dunder-head",
        "sc0undrel",
    ]
    obfuscated += ["buffooon", "nitxwit", "dunderrhead", "scouqndrel"]
    texts = [
        make_comment(500 + n, word) for n, word in enumerate(obfuscated + [None] * 40)
    ]
    scores = [
        row["toxicity"] for row in by_id(score_toxicity(documents(spark, texts), model))
    ]
    assert [score >= 0.7 for score in scores] == [True] * len(obfuscated) + [False] * 40


def test_random_obfuscation_causes_no_false_negatives_or_positives(model):
    rng = random.Random(1)
    benign_words = ["network", "thunder", "balloon", "scouting"]
    for words, is_toxic in ((INSULTS, True), (benign_words, False)):
        texts = [
            make_comment(n, obfuscate_word(words[n % 4], rng))
            for n in range(1_000, 1_400)
        ]
        assert ((model.scores(pa.array(texts)) >= 0.7) == is_toxic).all()


def test_scores_match_brute_force(spark, model):
    rng = random.Random(2)
    words = [*INSULTS, "nitwi", "dunder", "balloon"]
    texts = [make_comment(n, obfuscate_word(rng.choice(words), rng)) for n in range(25)]
    texts += [
        None,
        "",
        "buffoo",
        " ".join(texts[:3] + [generate_prose(5, 250)] + texts[3:5]),
    ]
    rows = by_id(score_toxicity(documents(spark, texts), model))
    expected = list(map(make_reference_scorer(model), texts))
    assert [row["toxicity"] for row in rows] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("n_toxic", [12, 150])
def test_uninformative_labels_give_low_confidence_at_any_sample_size(n_toxic):
    texts = pa.array([make_comment(n) for n in range(2 * n_toxic)])
    model = train(texts, np.arange(2 * n_toxic) < n_toxic, Training(n_landmarks=300))
    assert np.median(model.scores(texts[:n_toxic])) < 0.7


def test_edge_case_long_and_duplicate_texts_get_valid_scores(spark, model):
    long_text = generate_prose(1, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * 100_000,
        long_text,
        f"{long_text} {make_comment(3, 'nitwit')}",
        long_text,
    ]
    rows = by_id(score_toxicity(documents(spark, texts, ("toxicity", "toxic")), model))
    scores = [row["toxicity"] for row in rows]
    assert [score >= 0.7 for score in scores] == [False] * (len(texts) - 2) + [
        True,
        False,
    ]
    assert scores[0] == scores[1] and scores[-1] == scores[-3] and min(scores) >= 0


def test_scores_are_independent_of_batching(model):
    rng = random.Random(0)
    texts = [
        make_comment(n, rng.choice(["nitwi", "buffo", None])).rstrip(".")
        for n in range(30)
    ]
    unbatched_scores = [model.scores(pa.array([text]))[0] for text in texts]
    assert model.scores(pa.array(texts)).tolist() == unbatched_scores


def test_fit_returns_none_without_both_classes(spark, model):
    docs_df = documents(spark, [make_comment(0), "123"])
    assert fit_toxicity_model(docs_df, make_labels_df(spark, [(0, 0), (1, 1)])) is None
    assert fit_toxicity_model(documents(spark, []), make_labels_df(spark, [])) is None
    assert [row.toxicity for row in score_toxicity(docs_df, None).collect()] == [0, 0]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, large_sample_dir):
    scored = queries.toxicity_scores(spark, large_sample_dir).toArrow().to_pandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.7)).all()
    )
    labels = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pandas()
    positive_rates = (
        scored[scored.held_out].merge(labels).groupby("toxic").predicted.mean()
    )
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.03
