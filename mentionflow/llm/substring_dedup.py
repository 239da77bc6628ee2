"""Removing passages that an earlier document already has.

A window is a run of ``window`` words.  Its Rabin-Karp hash is counted in Spark, and
every window that also starts in a document with a smaller id is removed; removed
windows that touch or overlap merge into one interval.

Few windows repeat, so most never need to travel.  Every window holds shorter runs,
and the one among them with the lowest hash, its anchor, is the same wherever the
window stands.  Neighbouring windows mostly share it.  Anchors are counted first
(one row for some fifteen words), and only windows whose anchor stands in several
documents are counted themselves; no other window can repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.batches import extended, in_slices
from mentionflow.llm.rolling_hash import run_hashes, word_hashes

WINDOW_WORDS = 50


def _anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a text the place of its anchor, and the hash of each short run."""
    runs = run_hashes(words, short := max(1, 2 * window // 5))
    choices = np.lib.stride_tricks.sliding_window_view(runs, window - short + 1)
    return np.arange(len(choices)) + choices.argmin(axis=1), runs


def _texts(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """The batch, row and word hashes of every text that has a window."""
    for batch in in_slices(batches, "text", 1 << 20):
        hashes, counts = word_hashes(batch["text"])
        ends = np.cumsum(counts)
        for row in np.flatnonzero(counts >= window):
            yield batch, row, hashes[ends[row] - counts[row] : ends[row]]


def _rows(batch: pa.RecordBatch, row: int, names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    ids = pa.repeat(batch["doc_id"][int(row)], len(columns[0]))
    return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=names)


def _anchor_places(docs: DataFrame, window: int) -> DataFrame:
    schema = extended(docs.select("doc_id"), at="integer", anchor="long")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, words in _texts(batches, window):
            places, runs = _anchors(words, window)
            places = np.unique(places)
            yield _rows(batch, row, schema.names, places.astype(np.int32), runs[places].view(np.int64))

    return docs.mapInArrow(placed, schema)


def _suspect_windows(docs: DataFrame, window: int) -> DataFrame:
    """Hashes of the windows whose anchor stands at one of the ``repeat_places``."""
    schema = extended(docs.select("doc_id"), start="integer", window="long")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suspects = (batch.filter(batch["repeat_places"].is_valid()) for batch in batches)
        for batch, row, words in _texts(suspects, window):
            places, _ = _anchors(words, window)
            starts = np.flatnonzero(np.isin(places, batch["repeat_places"][int(row)].values.to_numpy()))
            hashes = run_hashes(words, window)[starts].view(np.int64)
            yield _rows(batch, row, schema.names, starts.astype(np.int32), hashes)

    return docs.mapInArrow(hashed, schema)


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id`` and first word ``start`` of each window that an earlier document has."""
    anchors = _anchor_places(docs.select("doc_id", "text"), window)
    spread = (
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where(F.col("first") < F.col("last"))
        .select("anchor")
    )
    places = F.collect_list("at").alias("repeat_places")
    suspects = anchors.join(spread, "anchor").groupBy("doc_id").agg(places)
    # An outer join with every column, like the one that cuts the texts, so that Spark
    # shuffles the texts once for both.
    windows = _suspect_windows(docs.join(suspects, "doc_id", "left"), window)
    first = (
        windows.groupBy("window")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where(F.col("first") < F.col("last"))
        .select(F.bitwise_not("window").alias("key"), "first")
    )
    # Joined by another form of the hash, both sides are shuffled anew, and Spark can
    # split a window that thousands of documents share.
    return (
        windows.withColumn("key", F.bitwise_not("window"))
        .join(first, "key")
        .where(F.col("first") < F.col("doc_id"))
        .select("doc_id", "start")
    )


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    ``kept_text`` has the words that no repeated window covers, one space apart.
    Null and empty texts have no words, and texts shorter than a window keep all.
    Windows are judged on the texts as given.  Rows that share a doc_id are taken
    for copies of one document; a row without an id keeps its text and removes
    nothing elsewhere.  Columns of ``docs`` with the new names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text", "repeat_places")
    found = F.collect_list("start").alias("repeat_places")
    repeats = repeated_windows(docs, window).groupBy("doc_id").agg(found)
    names, schema = docs.columns, extended(docs, n_words="long", n_removed="long", kept_text="string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            rows = []
            for text, found in zip(batch["text"].to_pylist(), batch["repeat_places"]):
                words = (text or "").encode().split()
                removed = 0
                if found.is_valid:
                    words, removed = _outside(words, found.values.to_numpy(), window)
                rows.append((len(words) + removed, removed, b" ".join(words).decode()))
            totals, removed, texts = zip(*rows)
            columns = [batch[name] for name in names]
            arrays = [pa.array(totals), pa.array(removed), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, *arrays], names=schema.names)

    return docs.join(repeats, "doc_id", "left").select(*names, "repeat_places").mapInArrow(cut, schema)


def _outside(words: list[bytes], starts: np.ndarray, window: int) -> tuple[list[bytes], int]:
    """The words outside the merged windows, and how many lie inside."""
    starts = np.unique(starts)
    breaks = np.flatnonzero(np.diff(starts) > window)
    firsts = starts[np.concatenate([[0], breaks + 1])]
    lasts = starts[np.concatenate([breaks, [len(starts) - 1]])] + window
    kept, at = [], 0
    for first, last in zip(firsts.tolist(), lasts.tolist()):
        kept += words[at:first]
        at = last
    return kept + words[at:], int((lasts - firsts).sum())


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document, and a digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
