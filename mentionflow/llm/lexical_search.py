"""Ranked search for texts by their terms, through a K2-treap.

Documents are indexed in blocks.  A block is a grid with a row for each term and a
column for each document, holding how much the term counts there.  A quadtree over
the grid keeps only cells that aren't empty, each with the largest impact inside it.
A query follows one path of cells for each of its terms, all over the same range of
documents.  The largest impacts, added up, are a bound for every document of
that range, so the search goes on where the bound is highest and leaves out ranges
that can't reach the best documents found so far.

Rows with equal ids or texts are separate documents, each ranked.  Null and empty
texts have no terms and are never found.  A text of any length is indexed whole.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.config import run_dir
from mentionflow.llm.batches import in_slices

#: Text in one block.  More makes searches cheaper and tasks larger.
BLOCK_BYTES = 8 << 20
#: Terms of the queries that are searched for together, and sent to every task.
QUERY_TERMS = 100_000
#: Queries that a task searches for at the same time, which bounds its memory.
SEARCHED_TOGETHER = 50
#: Ranges of documents that a query opens at a time.
OPENED = 64
#: How far a document's length lowers its impacts, in percent.
LENGTH_PERCENT = 90

_FOLDED = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_BITS = np.array([bin(mask).count("1") for mask in range(16)], dtype=np.int32)


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode().translate(_FOLDED).split()


class Index(NamedTuple):
    """The blocks, the number of documents with terms, and how many terms they have."""

    blocks: DataFrame
    n_docs: int
    n_terms: int


class Treap(NamedTuple):
    """Cells level by level: which quadrants are filled, and the largest impact in each.

    ``height`` counts the levels below the one cell at the top.
    """

    height: int
    filled: np.ndarray
    largest: np.ndarray


def _spread(numbers: np.ndarray) -> np.ndarray:
    """The numbers with a zero bit after each of their bits."""
    out = np.zeros_like(numbers)
    for bit in range(int(numbers.max(initial=0)).bit_length()):
        out |= (numbers >> bit & 1) << 2 * bit
    return out


def grow(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> Treap:
    """The treap of a grid from its filled places, at least one."""
    cells = _spread(rows) << 1 | _spread(columns)
    order = np.argsort(cells)
    cells, largest = cells[order], impacts[order]
    levels, masks = [largest], []
    for _ in range(max(int(rows.max()), int(columns.max())).bit_length()):
        above = cells >> 2
        first = np.flatnonzero(np.diff(above, prepend=-1))
        masks.append(np.bitwise_or.reduceat(1 << (cells & 3), first))
        largest = np.maximum.reduceat(largest, first)
        levels.append(largest)
        cells = above[first]
    filled = np.concatenate([*masks[::-1], np.zeros(0, int)])
    return Treap(len(masks), filled.astype(np.uint8), np.concatenate(levels[::-1]).astype(np.int32))


def best_columns(treap: Treap, rows: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Lines of (query, column, score): the ``k`` best columns of each query, if above 0.

    ``rows`` and ``weights`` have a line for each query; -1 stands for no row.  Of
    equal scores the lower column is better.
    """
    children = _BITS[treap.filled]
    below = 1 + np.cumsum(children, dtype=np.int32) - children
    n, width = rows.shape
    query, level, column = np.arange(n), np.zeros(n, int), np.zeros(n, int)
    cell = np.where(rows >= 0, 0, -1).astype(np.int32)
    bound = np.where(rows >= 0, weights, 0).sum(1) * int(treap.largest[0])
    found = np.zeros((0, 3), dtype=np.int64)
    while True:
        ready = level == treap.height
        if ready.any():
            found = np.concatenate([found, np.stack([query, column, bound], 1)[ready]])
            found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
            starts = np.searchsorted(found[:, 0], np.arange(n))
            found = found[np.arange(len(found)) - starts[found[:, 0]] < k]
        # A range must beat the last of the k best: a higher score, or the same further left.
        least, latest = np.zeros(n, np.int64), np.full(n, -1)
        starts, ends = (np.searchsorted(found[:, 0], np.arange(n), side) for side in ("left", "right"))
        full = ends - starts >= k
        least[full], latest[full] = found[ends[full] - 1, 2], found[ends[full] - 1, 1]
        left = column << (treap.height - level)
        open_ = ~ready & ((bound > least[query]) | (bound == least[query]) & (left < latest[query]))
        query, level, column, bound, cell = (x[open_] for x in (query, level, column, bound, cell))
        if not len(query):
            return found
        order = np.lexsort((-level, -bound, query))
        starts = np.searchsorted(query[order], np.arange(n))
        chosen = order[np.arange(len(order)) - starts[query[order]] < OPENED]
        rest = np.ones(len(query), bool)
        rest[chosen] = False
        parts = [(query[rest], level[rest], column[rest], bound[rest], cell[rest])]
        query, level, column, cell = query[chosen], level[chosen], column[chosen], cell[chosen]
        mask, first = treap.filled[cell], below[cell]
        lower = rows[query] >> (treap.height - 1 - level)[:, None] & 1
        for right in (0, 1):
            quadrant = 2 * lower + right
            there = (cell >= 0) & (mask >> quadrant & 1 == 1)
            inner = np.where(there, first + _BITS[mask & ((1 << quadrant) - 1)], -1)
            bound = (weights[query] * np.where(there, treap.largest[inner], 0)).sum(1)
            some = bound > 0
            parts.append(
                (query[some], level[some] + 1, 2 * column[some] + right, bound[some], inner[some].astype(np.int32))
            )
        query, level, column, bound, cell = (np.concatenate(x) for x in zip(*parts))


def build_index(docs: DataFrame) -> Index:
    """Indexes ``text`` by ``doc_id``; the blocks are written to the shared folder."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "search-index")
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([len(terms_of(text.as_py())) for text in batch["text"]], dtype=np.int64)
            yield pa.RecordBatch.from_pydict({"docs": [np.count_nonzero(counts)], "terms": [counts.sum()]})

    counted = docs.select("text").mapInArrow(lengths, "docs long, terms long")
    n_docs, n_terms = (number or 0 for number in counted.agg(F.sum("docs"), F.sum("terms")).first())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", BLOCK_BYTES):
            batch = pa.Table.from_batches([batch]).sort_by("doc_id")  # nulls come last
            numbers: dict[bytes, int] = defaultdict(itertools.count().__next__)
            texts = (terms_of(text.as_py()) for text in batch["text"])
            coded = [np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms)) for terms in texts]
            if not numbers:
                continue
            lengths = np.array([len(codes) for codes in coded])
            places = np.repeat(np.arange(len(coded)), lengths) * len(numbers) + np.concatenate(coded)
            places, times = np.unique(places, return_counts=True)
            columns, codes = np.divmod(places, len(numbers))
            # Frequent terms first: rare ones then share cells that are mostly empty.
            n_with = np.bincount(codes, minlength=len(numbers))
            order = np.argsort(-n_with, kind="stable")
            row_of = np.empty_like(order)
            row_of[order] = np.arange(len(order))
            damping = 100 - LENGTH_PERCENT + np.array([LENGTH_PERCENT * int(n) * n_docs // n_terms for n in lengths])
            impacts = 1_000_000_000 * times // (1000 * times + 8 * damping[columns])
            treap = grow(row_of[codes], columns, impacts)
            names = pa.array(numbers, pa.binary()).take(pa.array(order)).cast(pa.string())
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    "terms": pa.ListArray.from_arrays([0, len(names)], names),
                    "n_with": pa.ListArray.from_arrays([0, len(order)], pa.array(n_with[order])),
                    "height": pa.array([treap.height], pa.int32()),
                    "filled": [treap.filled.tobytes()],
                    "largest": [treap.largest.tobytes()],
                }
            )

    schema = "doc_ids array<long>, terms array<string>, n_with array<long>, height int, filled binary, largest binary"
    # A row group is held in memory as a whole, by who writes it and by who reads it: one block in each.
    written = docs.mapInArrow(blocks, schema).write.option("compression", "zstd")
    written.option("parquet.block.row.count.limit", 1).parquet(folder)
    return Index(spark.read.schema(schema).parquet(folder), n_docs, n_terms)


def _weights(index: Index, terms: list[str]) -> np.ndarray:
    """How much each term counts: more, the fewer documents have it."""
    wanted = index.blocks.sparkSession.createDataFrame([(term,) for term in terms], "term string")
    known = index.blocks.select(F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("n_with").alias("n"))))
    known = known.join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("n").alias("n"))
    n_with = {row.term: row.n for row in known.collect()}
    n = 2 * index.n_docs + 2
    return np.array([math.floor(1000 * math.log(n / (2 * n_with.get(term, 0) + 1))) for term in terms])


def _search_together(index: Index, queries: list[list[str]], k: int) -> DataFrame:
    """``query`` (its place in the list), ``rank``, ``doc_id`` and ``score``."""
    terms = sorted({term for query in queries for term in query})
    number = {term: i for i, term in enumerate(terms)}
    weight_of = _weights(index, terms)
    wanted = np.full((len(queries), max(map(len, queries))), -1)
    for line, query in zip(wanted, queries):
        line[: len(query)] = [number[term] for term in query]
    weights = np.where(wanted >= 0, weight_of[wanted], 0)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = pa.array(terms)
        for batch in batches:
            for i in range(batch.num_rows):
                known, doc_ids = batch["terms"][i].values, batch["doc_ids"][i].values
                filled, largest = (batch[name][i].as_buffer() for name in ("filled", "largest"))
                treap = Treap(batch["height"][i].as_py(), np.frombuffer(filled, np.uint8), np.frombuffer(largest, np.int32))
                # The last place stands for "no term" and is never in the block.
                row_of = pc.fill_null(pc.index_in(searched, known), -1).to_numpy(zero_copy_only=False)
                rows = np.append(row_of.astype(np.int64), -1)[wanted]
                for start in range(0, len(rows), SEARCHED_TOGETHER):
                    some = slice(start, start + SEARCHED_TOGETHER)
                    query, column, score = best_columns(treap, rows[some], weights[some], k).T
                    found = [pa.array(query + start), doc_ids.take(pa.array(column)), pa.array(score)]
                    yield pa.RecordBatch.from_arrays(found, names=["query", "doc_id", "score"])

    found = index.blocks.select("doc_ids", "terms", "height", "filled", "largest")
    found = found.mapInArrow(best, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.select("query", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def search(index: Index, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ``k`` best documents.

    ``items`` has an ``item_id`` and a ``text``; each row is a query of its own.  Equal
    scores are in the order of their ids.  Queries are read in groups of bounded size,
    and each group is looked up in all blocks at once.
    """
    spark, folder = items.sparkSession, run_dir(items.sparkSession, "search-results")
    items = items.select("item_id", "text")
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, rank int, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/0")

    def look_up(number: int, ids: list, queries: list[list[str]]) -> None:
        names = spark.createDataFrame([*enumerate(ids)], f"query long, item_id {kind}")
        found = _search_together(index, queries, k).join(F.broadcast(names), "query")
        found.select("item_id", "rank", "doc_id", "score").write.parquet(f"{folder}/{number}")

    ids, queries, held, number = [], [], 0, 1
    for item in items.toLocalIterator():
        terms = sorted({term.decode() for term in terms_of(item.text)})
        if queries and held + len(terms) > QUERY_TERMS:
            look_up(number, ids, queries)
            ids, queries, held, number = [], [], 0, number + 1
        if terms:
            ids.append(item.item_id)
            queries.append(terms)
            held += len(terms)
    if queries:
        look_up(number, ids, queries)
    return spark.read.schema(schema).parquet(f"{folder}/*")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that are closest to each benchmark item by their terms."""
    index = build_index(spark.read.parquet(f"{folder}/documents.parquet"))
    return search(index, spark.read.parquet(f"{folder}/benchmark.parquet"))
