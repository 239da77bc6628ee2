"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

The distinct words of a batch are merged together: the symbols of all of them
lie in one flat array, each round finds every word's pair of lowest rank by
binary search over the sorted pair keys, and merges it in all words at once.
Words already merged in the same Python worker are looked up, so a corpus costs
one pass of splitting and one merge per new word.

The tokenizer file is a ``tokenizers`` JSON file with a byte-level BPE model of
lower-cased words (NFC, white space dropped, end-of-word suffix).
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.batches import extended, in_slices, packed
from mentionflow.llm.words import WordEncoder, read_tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
#: Characters that str.split() takes for white space and the tokenizer doesn't.
SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + rest.index(b)) for b in range(256)]


class MergeTable:
    """Pair ranks of one vocabulary, and merging of many words at once."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], suffix: str):
        pairs = [(vocab[a], vocab[b], vocab[self._joined(a, b, suffix)]) for a, b in merges]
        left, right, result = np.array(pairs, dtype=np.int64).T
        if len(np.unique(result)) != len(result):
            raise ValueError("two merges of the vocabulary make the same token")
        key = left << 32 | right
        self._rank_at = np.argsort(key)
        self._keys = key[self._rank_at]
        self._result = result
        letters = byte_letters()
        self._inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self._last = np.array([vocab[c + suffix] for c in letters], dtype=np.int64)

    @staticmethod
    def _joined(a: str, b: str, suffix: str) -> str:
        return (a.removesuffix(suffix) if suffix else a) + b

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._rank_at[at], NO_PAIR)

    def merge(
        self, raw: np.ndarray, lengths: np.ndarray, fixed: dict[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words given as joined UTF-8 bytes, and each word's count.

        ``fixed`` gives the id of the words that stand for one special token.
        No word may be empty.
        """
        starts = np.cumsum(lengths) - lengths
        symbols = self._inner[raw]
        symbols[starts + lengths - 1] = self._last[raw[starts + lengths - 1]]
        for word, token in fixed.items():
            symbols[starts[word]] = token
        words = np.repeat(np.arange(len(lengths)), lengths)
        ranks = np.full(len(symbols), NO_PAIR)
        inside = np.flatnonzero(words[1:] == words[:-1])
        ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            sizes = np.diff(np.append(starts, len(words)))
            lowest = np.minimum.reduceat(ranks, starts)
            if not (open_words := lowest != NO_PAIR).all():
                alive = np.repeat(open_words, sizes)
                done.append((words[~alive], symbols[~alive]))
                words, symbols, ranks = words[alive], symbols[alive], ranks[alive]
                lowest, sizes = lowest[open_words], sizes[open_words]
                if not len(symbols):
                    break
            at = self._leftmost(np.flatnonzero(ranks == np.repeat(lowest, sizes)))
            symbols[at] = self._result[ranks[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            words, symbols, ranks = words[keep], symbols[keep], ranks[keep]
            at -= np.arange(len(at))
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(words) - 1)
                paired = (right > left) & (words[left] == words[right])
                ranks[left] = np.where(paired, self._ranks(symbols[left], symbols[right]), NO_PAIR)
        order = np.argsort(words := np.concatenate([w for w, _ in done]), kind="stable")
        return np.concatenate([s for _, s in done])[order], np.bincount(words, minlength=len(lengths))

    @staticmethod
    def _leftmost(at: np.ndarray) -> np.ndarray:
        """Of overlapping occurrences (as in "aaa") every other one, from the left."""
        follows = np.diff(at, prepend=-2) == 1
        if not follows.any():
            return at
        run_start = np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
        return at[(np.arange(len(at)) - run_start) % 2 == 0]


class Encoder(WordEncoder):
    """Encodes texts with one tokenizer file; keeps the words it has merged."""

    def __init__(self, spec: str):
        tokenizer = json.loads(spec)
        model, split = tokenizer["model"], tokenizer["pre_tokenizer"]["pretokenizers"][0]
        self._special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self._special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, self._special)) + ")"
        )
        self._pieces = regex.compile(split["pattern"]["Regex"])
        self._table = MergeTable(model["vocab"], model["merges"], model["end_of_word_suffix"])
        names = {i: t for t, i in (model["vocab"] | self._special).items()}
        self._names = [names.get(i, "") for i in range(max(names) + 1)]
        super().__init__()

    def split(self, text: str) -> list[str]:
        if any(c in text for c in SEPARATOR_CONTROLS):
            return list(filter(None, WHITE_SPACE.split(text)))
        return text.split()

    def _parts(self, word: str) -> Iterator[bytes | int]:
        if "<|" in word:
            texts = self._special_pattern.split(word)
        else:
            texts = [word]
        for text in texts:
            if text in self._special:
                yield self._special[text]
            elif text.isascii():
                yield from (p.encode() for p in self._pieces.findall(text.lower()))
            else:  # each letter is lower-cased by itself, so no final sigma
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
                yield from (p.encode() for p in self._pieces.findall(text))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts, counts, fixed = [], np.zeros(len(words), dtype=np.int64), {}
        for i, word in enumerate(words):
            before = len(parts)
            for part in self._parts(word):
                if isinstance(part, int):
                    fixed[len(parts)] = part
                    part = b"\0"
                parts.append(part)
            counts[i] = len(parts) - before
        if not parts:
            return np.empty(0, dtype=np.int64), counts
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        ids, sizes = self._table.merge(np.frombuffer(b"".join(parts), np.uint8), lengths, fixed)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        return ids, np.diff(ends, prepend=0)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens, special ones too, with a space between them."""
        return " ".join(map(self._names.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def _encoder(spec: str) -> Encoder:
    return Encoder(spec)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, column: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer)
    for batch in in_slices(batches, column):
        ids, counts = encoder.encode(batch[column].to_pylist())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, packed(ids.astype("<u4"), counts, 4), pa.array(counts)],
            names=[*batch.schema.names, "token_ids", "n_tokens"],
        )


def _decoded(batches: Iterator[pa.RecordBatch], tokenizer: str, column: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer)
    for batch in in_slices(batches, column):
        texts = [encoder.decode(np.frombuffer(x or b"", "<u4")) for x in batch[column].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"]
        )


def encode_texts(docs: DataFrame, tokenizer: str, column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed little-endian unsigned 32-bit) and ``n_tokens``.

    ``tokenizer`` is the text of the file (:func:`~mentionflow.llm.words.read_tokenizer`).  Null and
    empty texts have no tokens.  Columns of ``docs`` named like the two new
    ones are replaced; every row is kept, repeated ones too.
    """
    docs = docs.drop("token_ids", "n_tokens")
    schema = extended(docs, token_ids="binary", n_tokens="long")
    return docs.mapInArrow(lambda batches: _encoded(batches, tokenizer, column), schema)


def decode_ids(tokens: DataFrame, tokenizer: str, column: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the text of the packed ids in ``column``.

    Null ids give the empty text.  A column already named ``decoded`` is replaced.
    """
    tokens = tokens.drop("decoded")
    schema = extended(tokens, decoded="string")
    return tokens.mapInArrow(lambda batches: _decoded(batches, tokenizer, column), schema)


def encode_and_decode(docs: DataFrame, tokenizer: str, column: str = "text") -> DataFrame:
    """``docs`` with the columns of :func:`encode_texts` and :func:`decode_ids`.

    Both steps share a Python worker, so an executor holds half as many encoders.
    """
    docs = docs.drop("token_ids", "n_tokens", "decoded")
    schema = extended(docs, token_ids="binary", n_tokens="long", decoded="string")

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(_encoded(batches, tokenizer, column), tokenizer, "token_ids")

    return docs.mapInArrow(both, schema)


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, and digests of ids and decoded text, of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, read_tokenizer(TOKENIZER_FILE)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
