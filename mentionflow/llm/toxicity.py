"""Toxicity by compression distance.

Two zstandard dictionaries hold ordinary text.  One of them also holds what is
typical of toxic text.  A short window of a document that compresses better with
that one resembles toxic text, and the bytes saved say how much.

Toxic documents consist of ordinary words but for a few, so their dictionary is
trained on word beginnings that follow many different words in toxic documents and
few in others.  Counting what precedes them, not how often they occur, keeps
passages out that were copied between toxic documents.  How many that must be
follows from chance, so few toxic documents, or few of a language, are enough.
"""

from __future__ import annotations

import functools
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.batches import extended, in_slices
from mentionflow.llm.training_rows import balanced_sample, fold

TOXIC_ROWS = 1_000
ORDINARY_ROWS = 5_000
THRESHOLD = 0.7
#: The share of ordinary texts that reaches the threshold, as far as those learned from tell.
REJECTED_SHARE = 0.02
WINDOW_WORDS = 12
LEVEL = 9
ORDINARY_BYTES = 8_000
BEGINNINGS = (3, 4, 5, 6, 7)
#: How many times more contexts a beginning has in toxic text than elsewhere.
LEAST_RATIO = 8


class ToxicityModel(NamedTuple):
    """Two dictionaries, and the logistic curve from bytes saved to a score.

    Its slope comes from the labels.  Its place is set by how many ordinary texts may be rejected.
    """

    ordinary: bytes
    toxic: bytes
    slope: float = 1.0
    offset: float = 0.0


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


@functools.lru_cache(maxsize=4)
def _compressors(ordinary: bytes, toxic: bytes) -> list[zstandard.ZstdCompressor]:
    made = []
    options = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, write_content_size=False, write_dict_id=False
    )
    for content in (ordinary, toxic + ordinary):
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=options)
        made.append(zstandard.ZstdCompressor(dict_data=words, compression_params=options))
    return made


def bytes_saved(text: str | None, model: ToxicityModel) -> float:
    """How much better the windows of a text compress as toxic text.

    Large savings count far more than many small ones, which come by chance.
    """
    ordinary, toxic = _compressors(model.ordinary, model.toxic)
    words, total = _words(text), 1.0
    for at in range(0, len(words), WINDOW_WORDS):
        window = b" " + b" ".join(words[at : at + WINDOW_WORDS])
        saved = len(ordinary.compress(window)) - len(toxic.compress(window))
        if saved > 0:
            total += np.exp(min(saved, 50))
    return float(np.log(total))


def _contexts(texts: Iterable[str], wanted: set[str] | None = None) -> tuple[dict[str, int], int]:
    """How many different words precede each beginning, and the number of all words."""
    before, total = defaultdict(set), 1
    for text in texts:
        last = 0
        for word in text.lower().split():
            for length in BEGINNINGS:
                if len(word) >= length and (wanted is None or word[:length] in wanted):
                    before[word[:length]].add(last)
            total += 1
            last = hash(word)
    return {beginning: len(words) for beginning, words in before.items()}, total


def _surprise(toxic: int, other: int, share: float) -> float:
    """How unlikely (negative logarithm) so many contexts are toxic, if ``share`` of all words are."""
    found = toxic / (toxic + other)
    rest = other * math.log((1 - found) / (1 - share)) if other else 0
    return toxic * math.log(found / share) + rest


def _typical_beginnings(texts: list[tuple[str, int]]) -> Counter:
    """Beginnings of words that are typical of toxic texts, with their contexts."""
    found, toxic_words = _contexts(text for text, toxic in texts if toxic)
    share = toxic_words / (toxic_words + 1 + sum(len(text.split()) for text, toxic in texts if not toxic))
    # So unlikely that chance brings less than one of all beginnings that far.
    unlikely = math.log(len(found) + 1)
    contexts = {b: n for b, n in found.items() if _surprise(n, 0, share) > unlikely}
    usual, _ = _contexts((text for text, toxic in texts if not toxic), set(contexts))
    scale = LEAST_RATIO * share / (1 - share)
    typical = {
        b: n
        for b, n in contexts.items()
        if n > scale * usual.get(b, 0) and _surprise(n, usual.get(b, 0), share) > unlikely
    }
    # Of beginnings that continue each other, the longest that still has half the contexts.
    return Counter(
        {
            b: n
            for b, n in typical.items()
            if not any(o != b and o.startswith(b) and 2 * m >= n for o, m in typical.items())
            and not any(o != b and b.startswith(o) and 2 * n < m for o, m in typical.items())
        }
    )


def _dictionary(words: Counter, size: int) -> bytes:
    """The commonest words, the most frequent last, where references are cheapest."""
    content = b""
    for word, _ in sorted(words.items(), key=lambda item: (-item[1], item[0])):
        entry = b" " + word.encode()
        if len(content) + len(entry) > size:
            break
        content = entry + content
    return content


def _logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small penalty.

    ``counts`` says how much each point counts.
    """
    design, weights = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (counts * (p - y)) + 0.1 * weights
        curvature = (design * (counts * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        weights -= np.linalg.solve(curvature, gradient)
    return float(weights[0]), float(weights[1])


def _share_above(values: np.ndarray, counts: np.ndarray, share: float) -> float:
    """The least value that at most this share of all, as counted, exceeds."""
    order = np.argsort(values)
    reached = np.cumsum(counts[order]) >= (1 - share) * counts.sum() * (1 - 1e-12)
    return float(values[order][np.argmax(reached)])


def fit(texts: Iterable[tuple[str | None, int]], stands_for: Iterable[float] | None = None) -> ToxicityModel:
    """A model from texts with their label (1: toxic); without any, all scores are 0.5.

    ``stands_for`` says how many texts each of a sample stands for; by default all
    stand for as many.
    """
    texts = [(text or "", int(toxic)) for text, toxic in texts]
    usual: Counter = Counter()
    for text, toxic in texts:
        if not toxic:
            usual.update(text.lower().split())
    model = ToxicityModel(
        _dictionary(usual, ORDINARY_BYTES) or b" \n\t no text", _dictionary(_typical_beginnings(texts), 20_000)
    )
    if not texts:
        return model._replace(slope=0.0)
    saved = np.array([bytes_saved(text, model) for text, _ in texts])
    counts = np.ones(len(texts)) if stands_for is None else np.array([*stands_for], dtype=float)
    labels = np.array([toxic for _, toxic in texts], dtype=float)
    slope, offset = _logistic(saved, labels, counts / counts.mean())
    if slope > 0 and not labels.all():
        # Toxic texts are rare, so few would reach the threshold by their probability alone.
        cut = _share_above(saved[labels == 0], counts[labels == 0], REJECTED_SHARE)
        offset = math.log(THRESHOLD / (1 - THRESHOLD)) - slope * (cut + 1e-6)
    return model._replace(slope=slope, offset=offset)


def fit_on(sample: DataFrame) -> ToxicityModel:
    """A model from the rows of :func:`labelled_documents`."""
    rows = sample.where("text is not null").select("text", "toxic", "lang", "group_rows").collect()
    taken = Counter((row.toxic, row.lang) for row in rows)
    return fit(
        [(row.text, row.toxic) for row in rows],
        [row.group_rows / taken[row.toxic, row.lang] for row in rows],
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1.

    Null and empty texts save nothing and get the lowest score.  Every row is
    kept; a column already named ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")
    schema = extended(docs, toxicity="double")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            saved = np.array([bytes_saved(text, model) for text in batch["text"].to_pylist()])
            scores = 1 / (1 + np.exp(-np.clip(model.slope * saved + model.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return docs.mapInArrow(scored, schema)


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents that may be learned from: two thirds of those with a label.

    Toxic and ordinary documents are drawn apart, and every language alike, so
    a rare language isn't crowded out however large the table is.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(fold(3) != 1)
    known = labels.join(docs.select("doc_id", "lang"), "doc_id")
    known = known.groupBy("doc_id", "toxic").agg(F.min("lang").alias("lang"))
    toxic = balanced_sample(known.where("toxic = 1"), TOXIC_ROWS, "lang")
    chosen = toxic.union(balanced_sample(known.where("toxic = 0"), ORDINARY_ROWS, "lang"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of every document, and whether its label was held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_on(labelled_documents(spark, folder))
    return with_toxicity(docs, model).select(
        "doc_id",
        (fold(3) == 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
