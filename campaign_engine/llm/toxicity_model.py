"""Support vector machines (SVMs) for toxic sentences, and text scoring based on their margins.

The word-level SVM compares sentences using the subsequence kernel summed over all word pairs, which
respects word boundaries. The text-level SVM compares letter sequences regardless of separators, so
it detects insults that are split up or embedded in a longer word. Each margin is a sum over the
words of a sentence, and the larger of the two is used.

Labels apply to whole texts. Every sentence of a clean text is negative, but most sentences of a
toxic text are harmless too, so positive sentences are selected first (multiple-instance learning,
Andrews et al., 2002): initially those containing a word that is significantly more common in toxic
texts, and in later rounds also those that the SVM classifies as toxic.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from campaign_engine.llm.minhash import SimilarityConfig
from campaign_engine.llm.ragged import lengths_to_offsets, concat_ranges
from campaign_engine.llm.running_kernel import (
    TextKernelExpansion,
    TextSubsequenceKernel,
    TextLandmarks,
)
from campaign_engine.llm.string_kernel import (
    KernelExpansion,
    Landmarks,
    SubsequenceKernel,
    compute_whitening_matrix,
)
from campaign_engine.llm.words import WordCache, split_words

# Scoring uses a sliding window of this many words as a sentence, so punctuation cannot split an
# insult. Training uses real sentences and splits longer ones into chunks of this length.
SENTENCE_WORDS = 16

# Number of cross-validation folds. Scores are calibrated on each text's out-of-fold evidence.
N_FOLDS = 3

# Toxic sentences are summed within this many words, so text length cannot dilute or inflate scores.
PASSAGE_WORDS = 256

# A sentence in a toxic text is labelled positive if one of its words is at least MIN_RATIO times as
# common in toxic texts, and the difference is at least SIGNIFICANCE_THRESHOLD standard deviations.
MIN_RATIO = 3
SIGNIFICANCE_THRESHOLD = 3.5

# The bias is fixed, so a sentence unlike any example (e.g. in another language) scores as clean.
BIAS = -1.0

_SENTENCES_PER_STEP = 2048

# Sums use fixed-point arithmetic with this step, so a score is independent of the rest of its batch.
_QUANTIZATION_STEP = 2.0**-24

# Placeholder for any inserted letter in an augmented example.
_WILDCARD_LETTER = "\N{LATIN LETTER ALVEOLAR CLICK}"


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. `max_sentences` caps one fit; later rounds add hard negatives."""

    kernel: SubsequenceKernel = SubsequenceKernel()
    running_kernel: TextSubsequenceKernel = TextSubsequenceKernel()
    n_landmarks: int = 768
    max_sentences: int = 9_000
    rounds: int = 2
    cost: float = 1.0


@dataclass(frozen=True)
class Sentences:
    """The flattened `words` of a batch of texts, with the offsets of each sentence and text."""

    words: pa.Array
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        words, text_offsets = split_words(pc.replace_substring(texts, "\n", ".\n"))
        is_start = np.zeros(len(words) + 1, bool)
        for terminator in ".!?":
            is_start[1:] |= pc.ends_with(words, terminator).to_numpy(
                zero_copy_only=False
            )
        is_start[text_offsets] = True
        bounds = np.flatnonzero(is_start)
        n_chunks = -(-np.diff(bounds) // SENTENCE_WORDS)
        chunk_offsets = (
            concat_ranges(np.zeros_like(n_chunks), n_chunks) * SENTENCE_WORDS
        )
        starts = np.repeat(bounds[:-1], n_chunks) + chunk_offsets
        return cls(words, np.append(starts, len(words)), text_offsets)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each sentence belongs to."""
        return np.searchsorted(self.text_offsets, self.offsets[:-1], "right") - 1

    @cached_property
    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        return _spellings(self.words)


@dataclass(frozen=True)
class ToxicityModel:
    """Classifies a sentence as toxic if `BIAS` plus either margin, summed over words, exceeds 0."""

    word_margin: KernelExpansion
    running_margin: TextKernelExpansion
    calibration: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        intercept, slope = self.calibration
        return _sigmoid(intercept + slope * self.evidence(texts))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return log(1 + weighted count of toxic sentences) for each text's most toxic passage.

        A sentence-sized window slides over the text one word at a time, overhanging both ends, and
        each window counts as 1 / `SENTENCE_WORDS` of a sentence. Windows near the decision boundary
        get partial weight. Those far beyond the margin contain several insults and count repeatedly.
        """
        words, text_offsets = split_words(texts)
        n_words = np.diff(text_offsets)
        bounds = lengths_to_offsets(n_words + SENTENCE_WORDS)
        positions = concat_ranges(bounds[:-1], n_words)
        text_starts = np.repeat(bounds[:-1], np.diff(bounds))

        def compute_window_margins(word_scores: np.ndarray) -> np.ndarray:
            padded = np.zeros(bounds[-1])
            padded[positions] = word_scores
            return BIAS + _sliding_sums(padded, SENTENCE_WORDS, text_starts)

        margins = np.maximum(
            compute_window_margins(self._cache.lookup(words).to_numpy()),
            compute_window_margins(self.running_margin(words, text_offsets)),
        )
        weights = np.clip(2 * margins + 0.5, 0, 1) + np.maximum(margins - 1, 0) / 2
        passage_sums = _sliding_sums(
            weights / SENTENCE_WORDS, PASSAGE_WORDS, text_starts
        )
        return np.log1p(np.maximum.reduceat(passage_sums, bounds[:-1]))

    @cached_property
    def _cache(self) -> WordCache:
        def compute_margins(words: pa.Array) -> pa.Array:
            vocabulary, word_ids = _spellings(words)
            return pa.array(word_margin(vocabulary)[word_ids])

        word_margin = self.word_margin
        return WordCache(compute_margins)


def train(
    texts: pa.Array, is_toxic: np.ndarray, config: Training
) -> ToxicityModel | None:
    """Fit on pre-shuffled texts. Return None if a class has no word long enough for the kernel.

    Scores are calibrated out of fold regardless of dataset size. A fold gets zero evidence if its
    training split lacks a class, so a class with a single example yields a constant score of 0.5.
    """
    word_pattern = rf"\pL{{{config.kernel.shortest_word}}}"
    has_word = pc.match_substring_regex(texts, word_pattern).to_numpy(
        zero_copy_only=False
    )
    folds = np.full(len(texts), -1)
    for class_indices in (
        np.flatnonzero(has_word & (is_toxic == label)) for label in (False, True)
    ):
        if not len(class_indices):
            return None
        class_indices = class_indices[_deduplicate_texts(texts.take(class_indices))]
        folds[class_indices] = np.arange(len(class_indices)) % N_FOLDS
    texts, is_toxic, folds = (
        texts.filter(folds >= 0),
        is_toxic[folds >= 0],
        folds[folds >= 0],
    )

    def fit(train_mask: np.ndarray) -> ToxicityModel:
        return _fit_sentence_model(
            Sentences.of(texts.filter(train_mask)), is_toxic[train_mask], config
        )

    evidence = np.zeros(len(texts))
    for held_out in (folds == fold for fold in range(N_FOLDS)):
        if held_out.any() and len(set(is_toxic[~held_out])) == 2:
            evidence[held_out] = fit(~held_out).evidence(texts.filter(held_out))
    return replace(fit(folds >= 0), calibration=_fit_platt_scaling(evidence, is_toxic))


def _sliding_sums(
    values: np.ndarray, width: int, segment_starts: np.ndarray
) -> np.ndarray:
    """Sum the trailing `width` values at each position, without crossing its segment's start."""
    prefix_sums = lengths_to_offsets(
        np.rint(values / _QUANTIZATION_STEP).astype(np.int64)
    )
    return (
        prefix_sums[1:]
        - prefix_sums[np.maximum(np.arange(len(values)) + 1 - width, segment_starts)]
    ) * _QUANTIZATION_STEP


def _deduplicate_texts(texts: pa.Array) -> np.ndarray:
    """Return the index of the first text in each group of near-duplicates.

    Keeping the duplicates would make all of their words look significant.
    """
    bands = SimilarityConfig().sketch(texts).bands
    return reduce(
        np.intersect1d, (np.unique(keys, return_index=True)[1] for keys in bands.T)
    )


def _fit_sentence_model(
    sentences: Sentences, is_toxic: np.ndarray, config: Training
) -> ToxicityModel:
    vocabulary, word_ids = sentences.spellings
    starts = sentences.offsets[:-1]
    in_toxic_text = is_toxic[sentences.texts]
    toxic_counts, clean_counts = _count_document_frequencies(
        word_ids, sentences.text_offsets, is_toxic, len(vocabulary)
    )
    is_word = np.fromiter(map(len, vocabulary), int) >= config.kernel.shortest_word
    association = np.where(
        is_word, _association_scores(toxic_counts, clean_counts), -np.inf
    )
    threshold = min(SIGNIFICANCE_THRESHOLD, association[toxic_counts > 0].max())

    is_whole_text = np.bincount(sentences.texts)[sentences.texts] == 1
    has_toxic_word = np.maximum.reduceat(association[word_ids], starts) >= threshold
    is_positive = in_toxic_text & (has_toxic_word | is_whole_text)
    clean_indices = np.flatnonzero(~in_toxic_text)

    sample_size = config.max_sentences // 3
    negatives = _sample_evenly(clean_indices, sample_size)
    toxic_word_ids = _top_k_indices(association, config.n_landmarks // 3)
    common_word_ids = _top_k_indices(
        np.where(is_word, clean_counts, -np.inf), config.n_landmarks // 3
    )
    landmark_ids = np.union1d(toxic_word_ids, common_word_ids)
    insults = vocabulary[toxic_word_ids[association[toxic_word_ids] >= threshold]]
    misspellings = _augment_with_misspellings(insults)
    for rounds_left in reversed(range(config.rounds)):
        landmarks = Landmarks(config.kernel, vocabulary[landmark_ids])
        examples = np.concatenate(
            [negatives, _sample_evenly(np.flatnonzero(is_positive), sample_size)]
        )
        similarity_batches = (
            _sentence_similarities(landmarks, vocabulary, word_ids, sentences, batch)
            for batch in np.array_split(
                examples, -(-len(examples) // _SENTENCES_PER_STEP)
            )
        )
        similarities = np.vstack(
            [*similarity_batches, landmarks.similarities(misspellings)]
        )
        labels = np.where(np.arange(len(similarities)) < len(negatives), -1.0, 1.0)
        whitening = landmarks.whitening()
        weights = fit_svm(similarities @ whitening, labels, config.cost)
        word_margin = landmarks.expansion(whitening @ weights)
        if rounds_left:
            word_scores = word_margin(vocabulary)
            n_mining_rounds = config.rounds - 1
            margins = BIAS + np.add.reduceat(word_scores[word_ids], starts)
            is_positive |= in_toxic_text & (margins > 0)
            negatives = np.union1d(
                negatives,
                clean_indices[
                    _top_k_indices(
                        margins[clean_indices], sample_size // n_mining_rounds
                    )
                ],
            )
            clean_word_scores = np.where(
                is_word & (clean_counts > 0), word_scores, -np.inf
            )
            landmark_ids = np.union1d(
                landmark_ids,
                _top_k_indices(
                    clean_word_scores, config.n_landmarks // 3 // n_mining_rounds
                ),
            )
    running_margin = _fit_text_kernel_svm(
        sentences, is_positive, ~in_toxic_text, insults, config
    )
    return ToxicityModel(word_margin, running_margin, np.zeros(2))


def _fit_text_kernel_svm(
    sentences: Sentences,
    is_positive: np.ndarray,
    is_clean: np.ndarray,
    insults: np.ndarray,
    config: Training,
) -> TextKernelExpansion:
    """Fit the text-level SVM, using fragments of insults as landmarks.

    An insult is left to the word-level SVM if at least half of its fragments also occur in clean
    text, including across adjacent words. The remaining insults are added as positive examples,
    both unchanged and with a wildcard inserted between their letters.
    """
    kernel = config.running_kernel
    fragments = {insult: kernel.fragments(insult) for insult in insults}
    gapless_landmarks = TextLandmarks(
        replace(kernel, decay=0), sorted(set().union(*fragments.values()))
    )
    sentence_ids, subsequence_ids, weights = _find_subsequence_occurrences(
        gapless_landmarks, sentences
    )
    clean_fragments = {
        gapless_landmarks.subsequences[i]
        for i in np.unique(subsequence_ids[is_clean[sentence_ids] & (weights > 0)])
    }
    distinctive_insults = [
        word
        for word, parts in fragments.items()
        if 2 * len(parts & clean_fragments) < len(parts)
    ]
    selected_fragments = dict.fromkeys(
        part
        for word in distinctive_insults
        for part in sorted(fragments[word] - clean_fragments)
    )
    landmarks = TextLandmarks(kernel, list(selected_fragments)[: config.n_landmarks])
    features = landmarks.features()

    def compute_similarities(candidates: Sentences, mask: np.ndarray) -> np.ndarray:
        """Return landmark similarities for the best-matching sentences in `mask`.

        Sentences that match no landmark are skipped because they cannot affect the weights.
        """
        sentence_ids, subsequence_ids, weights = _find_subsequence_occurrences(
            landmarks, candidates
        )
        match_scores = np.bincount(sentence_ids, weights * weights, len(mask))
        top_indices = _top_k_indices(
            np.where(mask & (match_scores > 0), match_scores, -np.inf),
            config.max_sentences // 3,
        )
        row_indices = np.full(len(mask), len(top_indices))
        row_indices[top_indices] = np.arange(len(top_indices))
        sentence_features = np.zeros((len(top_indices) + 1, len(features)), np.float32)
        np.add.at(
            sentence_features, (row_indices[sentence_ids], subsequence_ids), weights
        )
        return sentence_features[:-1] @ features

    augmented = Sentences.of(
        pa.array(
            [*distinctive_insults, *map(_WILDCARD_LETTER.join, distinctive_insults)],
            pa.string(),
        )
    )
    has_insult = np.isin(
        np.arange(len(is_positive)),
        _find_sentences_containing(sentences, distinctive_insults),
    )
    examples = [
        compute_similarities(sentences, is_clean),
        compute_similarities(sentences, is_positive & has_insult),
        compute_similarities(augmented, np.ones(len(augmented.texts), bool)),
    ]
    labels = np.repeat([-1.0, 1.0, 1.0], list(map(len, examples)))
    whitening = compute_whitening_matrix(features.T @ features)
    coefficients = whitening @ fit_svm(
        np.vstack(examples) @ whitening, labels, config.cost
    )
    return TextKernelExpansion(landmarks, coefficients, features @ coefficients)


def _find_subsequence_occurrences(
    landmarks: TextLandmarks, sentences: Sentences
) -> tuple:
    """Return the starting sentence index, subsequence index and weight of each occurrence."""
    word_indices, subsequence_ids, weights = landmarks.occurrences(
        sentences.words, sentences.text_offsets
    )
    return (
        np.searchsorted(sentences.offsets, word_indices, "right") - 1,
        subsequence_ids,
        weights,
    )


def _find_sentences_containing(
    sentences: Sentences, target_words: list[str]
) -> np.ndarray:
    """Return the indices of the sentences that contain any of the normalised `target_words`."""
    vocabulary, word_ids = sentences.spellings
    is_target = np.fromiter(map(set(target_words).__contains__, vocabulary), bool)
    return (
        np.searchsorted(sentences.offsets, np.flatnonzero(is_target[word_ids]), "right")
        - 1
    )


def _augment_with_misspellings(insults: np.ndarray) -> list[str]:
    """Generate extra positive examples by inserting or deleting one character in each insult."""
    edit_points = (
        (word, len(word) * part // 3)
        for word in insults
        if len(word) > 4
        for part in (1, 2)
    )
    return [
        word[:pos] + suffix
        for word, pos in edit_points
        for suffix in ("_" + word[pos:], word[pos + 1 :])
    ]


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Return the weights that minimise |w|^2 / 2 + cost * sum of squared hinge losses, given `BIAS`.

    Uses Newton's method in the primal (Keerthi and DeCoste, 2005): solve the least-squares problem
    for the examples inside the margin, then run a line search towards that solution.
    """
    signed_features = features * labels[:, None]
    targets = 1 - labels * BIAS
    ridge = np.eye(signed_features.shape[1]) / (2 * cost)
    weights = np.zeros(signed_features.shape[1])
    margins = np.zeros(len(signed_features))
    step_sizes = np.append(0.5 ** np.arange(12), 0.0)[:, None]
    for _ in range(100):
        active_features = signed_features[margins <= targets]
        active_targets = targets[margins <= targets]
        direction = (
            np.linalg.solve(
                active_features.T @ active_features + ridge,
                active_targets @ active_features,
            )
            - weights
        )
        trial_weights = weights + step_sizes * direction
        trial_margins = margins + step_sizes * (signed_features @ direction)
        losses = (np.maximum(targets - trial_margins, 0) ** 2).sum(axis=1)
        objective = (trial_weights**2).sum(axis=1) / 2 + cost * losses
        best = objective.argmin()
        weights = trial_weights[best]
        margins = trial_margins[best]
        if objective[best] > objective[-1] * (1 - 1e-6):
            break
    return weights


def _sentence_similarities(
    landmarks: Landmarks,
    vocabulary: np.ndarray,
    word_ids: np.ndarray,
    sentences: Sentences,
    sentence_ids: np.ndarray,
) -> np.ndarray:
    starts = sentences.offsets[sentence_ids]
    lengths = np.diff(sentences.offsets)[sentence_ids]
    unique_word_ids = np.unique(word_ids[concat_ranges(starts, lengths)])
    word_similarities = landmarks.similarities(vocabulary[unique_word_ids])
    totals = np.zeros((len(sentence_ids), len(landmarks.words)), np.float32)
    for position in range(lengths.max()):
        in_bounds = lengths > position
        totals[in_bounds] += word_similarities[
            np.searchsorted(unique_word_ids, word_ids[starts[in_bounds] + position])
        ]
    return totals


def _fit_platt_scaling(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with balanced class weights and weak L2 regularisation."""
    features = np.column_stack([np.ones(len(labels)), evidence])
    sample_weights = 0.5 / np.where(labels, labels.sum(), (~labels).sum())
    weights, ridge = np.zeros(features.shape[1]), 1e-4
    for _ in range(25):
        probabilities = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probabilities - labels)) + ridge * weights
        )
        hessian = (
            features.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ features
        weights -= np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
    return weights


def _spellings(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise words to lower-case letters; return the vocabulary and each word's index in it."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")
    encoded = normalized.dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


def _count_document_frequencies(
    word_ids: np.ndarray,
    text_offsets: np.ndarray,
    is_toxic: np.ndarray,
    vocab_size: int,
) -> list[np.ndarray]:
    """Return each word's document frequency in toxic texts and in clean texts."""
    text_ids = np.repeat(np.arange(len(is_toxic)), np.diff(text_offsets))
    text_ids, word_ids = np.divmod(
        np.unique(text_ids * vocab_size + word_ids), vocab_size
    )
    return [
        np.bincount(word_ids[is_toxic[text_ids] == label], minlength=vocab_size)
        for label in (True, False)
    ]


def _association_scores(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return each word's root log-likelihood ratio (Dunning, 1993), or 0 below `MIN_RATIO`."""
    total = toxic_counts + clean_counts
    expected_toxic = total * (toxic_counts.sum() / total.sum())
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in (
            (toxic_counts, expected_toxic),
            (clean_counts, total - expected_toxic),
        )
    )
    meets_min_ratio = (
        toxic_counts / toxic_counts.sum()
        >= MIN_RATIO * clean_counts / clean_counts.sum()
    )
    return meets_min_ratio * np.sqrt(2 * np.maximum(log_likelihood_ratio, 0))


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    top_indices = np.argsort(-values, kind="stable")[:k]
    return top_indices[values[top_indices] > -np.inf]


def _sample_evenly(items: np.ndarray, count: int) -> np.ndarray:
    return items[
        np.linspace(0, len(items) - 1, min(count, len(items))).round().astype(int)
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
