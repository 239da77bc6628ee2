"""Language identification by known words, then by ever shorter letter groups.

A known word is scored by its log frequency in each language.  Of an unknown word the
longest letter groups that are known in any language are scored instead.  Each
distinct word is scored once per Python worker.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.batches import extended, in_slices
from mentionflow.llm.training_rows import bounded_sample, fold

TRAINING_ROWS = 6_000
UNKNOWN = "und"
LONGEST_GROUP = 5
LEAST_WORD_COUNT = 3
REMEMBERED_WORDS = 1_000_000


class LanguageModel(NamedTuple):
    """Log frequencies by language: of words, and of letter groups by length."""

    languages: tuple[str, ...]
    words: dict[str, np.ndarray]
    groups: dict[str, np.ndarray]


def _letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _groups(word: str, length: int) -> list[str]:
    """The letter groups of a word with its edges marked."""
    marked = f"^{word}$"
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


def _log_frequencies(counts: dict[str, Counter], languages: tuple[str, ...], least: int) -> dict:
    total = sum(counts.values(), Counter())
    kept = [item for item, n in total.items() if n >= least]
    sizes = np.array([counts[x].total() + 0.5 * len(kept) for x in languages])
    return {
        item: np.log((np.array([counts[x][item] for x in languages]) + 0.5) / sizes).astype(np.float32)
        for item in kept
    }


def fit(texts: Iterable[tuple[str | None, str]]) -> LanguageModel:
    """A model from texts with their language."""
    words: dict[str, Counter] = defaultdict(Counter)
    for text, language in texts:
        words[language].update(map(_letters, (text or "").lower().split()))
        words[language].pop("", None)
    languages, groups = tuple(sorted(words)), {}
    for length in range(1, LONGEST_GROUP + 1):
        counts = {x: Counter() for x in languages}
        for language in languages:
            for word, n in words[language].items():
                for group in _groups(word, length):
                    counts[language][group] += n
        groups |= _log_frequencies(counts, languages, LEAST_WORD_COUNT)
    return LanguageModel(languages, _log_frequencies(words, languages, LEAST_WORD_COUNT), groups)


def word_scores(word: str, model: LanguageModel) -> np.ndarray:
    """A word's score in each language; zeros where it has no letter that is known."""
    letters = _letters(word)
    if letters in model.words:
        return model.words[letters]
    for length in range(LONGEST_GROUP, 0, -1) if letters else ():
        known = [model.groups[g] for g in _groups(letters, length) if g in model.groups]
        if known:
            return sum(known) / len(known)
    return np.zeros(len(model.languages), dtype=np.float32)


class _Scores(dict):
    """The row of each word in a growing table of scores."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, []

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.rows.append(word_scores(word, self.model))
        return row


class Identifier:
    """Predicts languages and keeps the scores of the words it has met."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._forget()

    def _forget(self) -> None:
        self._at = _Scores(self._model)
        self._table = np.zeros((0, len(self._model.languages)), dtype=np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability among those learned."""
        text = (text or "").lower()
        if not self._model.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        if len(self._at) > REMEMBERED_WORDS:
            self._forget()
        words = text.split()
        rows = np.fromiter(map(self._at.__getitem__, words), np.int64, len(words))
        if self._at.rows:
            self._add_rows()
        total = self._table[rows].sum(axis=0, dtype=np.float64)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self._model.languages[best], float(odds[best] / odds.sum())

    def _add_rows(self) -> None:
        """Store the scores of new words; the table at least doubles when it is full, so that it is rarely copied."""
        new, self._at.rows = self._at.rows, []
        end = len(self._at)
        if end > len(self._table):
            self._table = np.concatenate([self._table, np.empty((end, self._table.shape[1]), self._table.dtype)])
        self._table[end - len(new) : end] = new


def fit_on(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """A model from at most ``rows`` rows of ``doc_id``, ``text``, ``lang``."""
    known = labelled.where("lang is not null and text is not null")
    return fit((row.text, row.lang) for row in bounded_sample(known, rows).select("text", "lang").collect())


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``lang_score``.

    A text that is null or has no letter gets ``und`` and zero, as does every text
    if nothing was learned; ties go to the language first in the alphabet.  Every
    row is kept; columns so named are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    schema = extended(docs, lang_pred="string", lang_score="double")
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training rows

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(sent.value)
        for batch in in_slices(batches, "text"):
            found = [identifier.predict(text) for text in batch["text"].to_pylist()]
            languages, scores = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages), pa.array(scores)], names=schema.names
            )

    return docs.mapInArrow(identified, schema)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether its own was held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_on(docs.select("doc_id", "text", "lang").where(fold(5) != 0))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
