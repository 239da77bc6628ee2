"""Encoding whole texts through the distinct words that make them up."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod

import numpy as np

#: Memory for words that a worker remembers before it starts afresh.
REMEMBERED_BYTES = 200 << 20
#: What a word takes besides its characters, and what each of those takes with its ids.
WORD_BYTES = 160
CHARACTER_BYTES = 8


class _Codes(dict):
    """Numbers words in the order they are first looked up."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        self.new.append(word)
        return code


def _enlarged(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with room for ``size``; grows by doubling, so that it is rarely copied."""
    if size <= len(values):
        return values
    return np.concatenate([values, np.empty(max(size, 2 * len(values)) - len(values), values.dtype)])


class WordEncoder(ABC):
    """Looks up the ids of words it has met and encodes the new ones together."""

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self._codes = _Codes()
        self._ids = np.empty(0, dtype=np.uint32)
        self._starts = np.zeros(1, dtype=np.int64)
        self._held = 0

    @abstractmethod
    def split(self, text: str) -> list[str]:
        """The words of a text; their ids, joined, must be those of the text."""

    @abstractmethod
    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and each word's count."""

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and each text's count."""
        if self._held > REMEMBERED_BYTES:
            self._forget()
        words: list[str] = []
        ends = np.zeros(len(texts) + 1, dtype=np.int64)
        for i, text in enumerate(texts, 1):
            if text:
                words += self.split(text)
            ends[i] = len(words)
        codes = np.fromiter(map(self._codes.__getitem__, words), np.int64, len(words))
        if self._codes.new:
            new, self._codes.new = self._codes.new, []
            self._held += WORD_BYTES * len(new) + CHARACTER_BYTES * sum(map(len, new))
            ids, counts = self.encode_words(new)
            end = self._starts[-1]
            self._ids = _enlarged(self._ids, end + len(ids))
            self._ids[end : end + len(ids)] = ids
            self._starts = np.concatenate([self._starts, end + np.cumsum(counts)])
        sizes = self._starts[codes + 1] - self._starts[codes]
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self._starts[codes] - total[:-1], sizes) + np.arange(total[-1])
        return self._ids[at], np.diff(total[ends])


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
