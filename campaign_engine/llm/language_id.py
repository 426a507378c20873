"""Language identification by cross-parsing entropy.

A text is split into the longest phrases that occur in a language's reference text. Encoding a
phrase takes log2(reference length) bits, so multiplying by the phrase count estimates the text's
cross entropy under that language. The language that needs the fewest bits is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from campaign_engine.functions.sql import column_map, literal, aliased_columns
from campaign_engine.llm.expressions import uniform_hash
from campaign_engine.llm.samples import sample_per_label
from campaign_engine.llm.suffix_automaton import CrossParser
from campaign_engine.llm.workers import prepare_workers
from campaign_engine.operators.ordering import window_clause
from campaign_engine.workspace import materialize

UNDETERMINED = "und"

# Length in characters of the passages concatenated into each reference text.
PASSAGE_CHARS = 256

_HAS_LETTER = "text RLIKE " + literal(r"\p{L}")
_LETTERS_ONLY = "lower(regexp_replace(text, " + literal(r"[^\p{L}\p{M}]+") + ", ' '))"


@dataclass(frozen=True)
class LanguageModel:
    """A UTF-8 reference text per language, normalized to lowercase letters and single spaces."""

    references: dict[str, bytes]

    @cached_property
    def _parsers(self) -> list[CrossParser]:
        return [CrossParser(reference) for reference in self.references.values()]

    def classify(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for texts normalized like the references."""
        lengths = np.array([len(text) for text in texts], np.int64)
        if not self.references:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))

        phrase_counts = [parser.count_phrases(texts) for parser in self._parsers]
        bits_per_phrase = np.log2(
            [len(reference) + 1 for reference in self.references.values()]
        )
        bits = np.column_stack(phrase_counts) * bits_per_phrase

        # Each extra phrase relative to the best language divides a language's odds by e.
        odds = np.exp((bits.min(axis=1, keepdims=True) - bits) / bits_per_phrase.mean())
        predictions = np.array(list(self.references), object)[bits.argmin(axis=1)]
        return np.where(lengths > 0, predictions, UNDETERMINED), (
            lengths > 0
        ) / odds.sum(axis=1)


def fit_language_model(
    labelled_docs: DataFrame,
    model_chars: int = 262_144,
    texts_per_language: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Fit a language model on a bounded sample of (`text`, `lang`) rows.

    Up to `texts_per_language` distinct texts are sampled per language. Each language gets an equal
    share of `model_chars` (at least one passage), filled with passages sampled from any position
    and spread about evenly across its texts. Workers need on the order of a hundred bytes per model
    character. Rows with no language or no letters are ignored, and duplicate texts count once.
    """
    valid_docs = labelled_docs.filter(_HAS_LETTER).select(
        "text", *aliased_columns(lang="string(lang)")
    )
    texts = materialize(
        sample_per_label(valid_docs, "lang", "text", texts_per_language, seed)
    )
    n_languages = max(1, texts.select("lang").distinct().count())
    passage_regex = literal(f".{{1,{PASSAGE_CHARS}}}")
    order_by = f"{uniform_hash(seed, 'passage')} * n_chars, passage"
    passages = (
        texts.select("lang", "text", *aliased_columns(n_chars="length(text)"))
        .withColumns(
            column_map(
                passage=f"explode(regexp_extract_all({_LETTERS_ONLY}, {passage_regex}, 0))"
            )
        )
        .select(
            "lang",
            "passage",
            *aliased_columns(place=f"row_number() {window_clause(['lang'], order_by)}"),
        )
        .filter(f"place <= {max(1, model_chars // PASSAGE_CHARS // n_languages)}")
    )
    by_language = groupby(sorted(passages.collect()), lambda row: row.lang)
    return LanguageModel(
        {
            lang: " ".join(row.passage for row in rows).encode()
            for lang, rows in by_language
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `lang_score` (0 to 1), computed only from the full `text`.

    Texts that are null, empty or have no letters get `und` with score 0, as do all texts when the
    model is empty. Tied languages split the score, and the first by name is predicted. Each row,
    including duplicates, is returned exactly once. Empty input gives empty output.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        LanguageModel(model.references)
    )

    @arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        languages, scores = broadcast_model.value.classify(
            texts.cast(pa.binary()).to_pylist()
        )
        columns = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    prediction = predict_language(expr(f"if({_HAS_LETTER}, {_LETTERS_ONLY}, '')"))
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "lang_score": prediction["score"]}
    )
