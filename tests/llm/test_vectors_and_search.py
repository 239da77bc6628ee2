"""Lexical search, whitening and fingerprints against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mentionflow.config import run_dir
from mentionflow.llm import fingerprints, lexical_search, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Made-up texts: null, empty, without terms, repeated, of one word many times, very long.
TEXTS = [None, "", " .,! ", "Alpha beta", "Alpha beta", "beta-GAMMA é", "é É", "alpha " * 300, "x" * 5000]
TEXTS += [" ".join(f"w{i * j % 23}" for j in range(1, 8 + i)) for i in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with ids in no order, a missing id, and columns with names that operators add."""
    rows = [(i * 7 % 101, text, "mine", 7) for i, text in enumerate(TEXTS)] + [(None, "beta delta", "mine", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, terms string, score int").repartition(3)


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def _best(docs, text, k):
    """The ranking by its formula, document by document."""
    counts = [(doc_id, Counter(_terms(body))) for doc_id, body in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    scores = []
    for doc_id, found in counts:
        score = 0
        for term in set(_terms(text)) & set(found):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c in counts) + 1)))
            length = 10 + 90 * found.total() * n // total
            score += weight * (10**9 * found[term] // (1000 * found[term] + 8 * length))
        if score:
            scores.append((-score, doc_id is None, doc_id))
    return [(doc_id, -score) for score, _, doc_id in sorted(scores)[:k]]


def test_search_ranks_as_the_formula(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 5)  # several groups of queries
    monkeypatch.setattr(lexical_search, "OPENED", 2)
    queries = [(1, "ALPHA beta"), (2, None), (3, "w1 w2 w3 w5 w22 nowhere"), (4, "é"), (4, "delta"), (5, "..."), (6, "w0 w0")]
    items = spark.createDataFrame(queries, "item_id int, text string")
    found = lexical_search.search(lexical_search.build_index(docs), items, k=4).collect()
    table = [(row.doc_id, row.text) for row in docs.collect()]
    expected = [(i, n, *hit) for i, text in queries for n, hit in enumerate(_best(table, text, 4), 1)]
    key = lambda row: tuple((value is None, value or 0) for value in row)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_index_blocks_are_read_one_by_one(docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 500)
    blocks = lexical_search.build_index(docs.coalesce(1)).blocks
    files = [pq.ParquetFile(file.removeprefix("file://")).metadata for file in blocks.inputFiles()]
    assert blocks.count() > len(files)
    assert {file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)} == {1}


def test_search_without_documents_or_queries(spark, docs):
    items = spark.createDataFrame([(1, "alpha")], "item_id int, text string")
    assert lexical_search.search(lexical_search.build_index(docs.where("false")), items).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), items.where("false")).count() == 0


@pytest.mark.parametrize("case", ["any", "steep", "few rows", "equal", "rotated", "one column", "constant"])
def test_directions_equal_those_of_a_full_decomposition(case):
    rng = np.random.default_rng(1)
    turned = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    rows = {
        "any": rng.normal(size=(200, 40)),
        "steep": rng.normal(size=(200, 40)) * np.logspace(0, -6, 40),
        "few rows": rng.normal(size=(5, 20)),
        "equal": np.diag([3.0, 3, 2, 2, 1]),
        "rotated": turned @ np.diag([5.0] * 10 + [1.0] * 20) @ turned.T,
        "one column": rng.normal(size=(9, 1)),
        "constant": np.zeros((4, 3)),
    }[case]
    width = rows.shape[1]
    triangle = np.linalg.qr(np.vstack([rows, np.zeros((width, width))]), mode="r")
    values, directions = whitening.principal_directions(triangle, 16)
    expected = np.linalg.svd(rows, compute_uv=False)[:16] ** 2
    expected = expected[expected > 1e-12 * max(expected.sum(), 1e-300)]
    np.testing.assert_allclose(values, expected, rtol=1e-12)
    np.testing.assert_allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(rows.T @ (rows @ directions), directions * values, atol=1e-12 * max(expected, default=1))


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "REDUCED_TOGETHER", 2)  # several rounds of reduction
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in row] for row in rng.normal(size=(60, 5)) * [3, 2, 1, 1, 0.5]]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0], vectors[0], vectors[0]]
    rows = [(i, vector, "mine") for i, vector in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(7)
    model, error = whitening.fit(table, components=3)
    found = {row.vec_id: row for row in whitening.with_whitened(table, model).collect()}
    x = np.unique([[math.floor(64 * v) + 1_000_000 for v in vector] for vector in vectors], axis=0)
    assert (model.n, sorted(found)) == (len(x), [*range(60), 66, 67])
    assert error < 1e-9
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    first = np.array([math.floor(64 * v) + 1_000_000 for v in vectors[0]])
    expected = (first - x.mean(0)) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    for i in (0, 66, 67):
        np.testing.assert_allclose(np.abs(found[i].whitened), np.abs(expected), rtol=1e-6)
        assert found[i].deviation == sum(int(d) ** 2 for d in len(x) * first - x.sum(0))


def test_whitening_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [math.nan])], "vec_id long, embedding array<float>")
    assert whitening.fit(table) == (None, None)
    assert whitening.fit(table.where("false")) == (None, None)


def test_fingerprints_estimate_the_weighted_likeness(docs):
    found = {row.doc_id: row for row in fingerprints.edited_likeness(docs.unionByName(docs)).collect()}
    table = sorted({(row.doc_id, row.text or "") for row in docs.collect()}, key=lambda r: (r[0] is None, -(r[0] or 0)))
    assert len(found) == len(table)
    errors = []
    for (doc_id, text), (_, after) in zip(table, table[1:] + table[:1]):
        row, half = found[doc_id], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for other, estimate in ((edited, row.near_edited), (after, row.near_next)):
            one, two = Counter(text.split()), Counter(other.split())
            errors.append(estimate - ((one & two).total() / (one | two).total() if one | two else 1))
    assert max(map(abs, errors)) < 0.3 and abs(np.mean(errors)) < 0.03
    by_text = {text: found[doc_id].fingerprint for doc_id, text in table}
    assert all(by_text[text] == found[doc_id].fingerprint for doc_id, text in table)
    assert fingerprints.edited_likeness(docs.where("false")).count() == 0


def test_draws_of_common_words_fit_into_16_mb(spark, docs):
    common = fingerprints.common_words(docs, run_dir(spark, "common-words"))
    row = common.first()
    # A row has eight bytes for each column and two more words; an array has a header of 16 bytes.
    held = 8 * (len(row) + 2) + sum(16 + 4 * len(numbers) for numbers in row[1:])
    assert all(len(numbers) == fingerprints.PLACES for numbers in row[1:])
    assert fingerprints.COMMON_WORDS * held < 16 << 20


def test_texts_and_beginnings_are_sent_once(spark, docs):
    folder = run_dir(spark, "texts")
    docs.selectExpr("doc_id AS id", "xxhash64(text) AS mark", "coalesce(text, '') AS text").write.parquet(folder)
    keyed = spark.read.parquet(folder)
    links = fingerprints.followers(keyed.selectExpr("id", "mark", "length(text) AS n_chars"), run_dir(spark, "order"))
    both = fingerprints.edited_texts(keyed, links, 8)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        twice = both.join(both.select("id", "mark", F.length("edited")), ["id", "mark"])
        plan = twice._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # The texts, the order of documents, and the beginnings.
    assert plan.count("- Exchange hashpartitioning") == 3
