"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a few statistics, transformed so that they spread evenly.  Their
means and covariances per class are sums that Spark takes over all labelled rows.
The covariances are shrunk towards the common one and towards their
diagonal, and factored once; a document's score is the difference of the two
classes' log densities.  Statistics and scores are column expressions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.training_rows import fold

THRESHOLD = 0.7
TO_COMMON = 0.1
TO_DIAGONAL = 0.05
N_STATISTICS = 8


class GaussianClass(NamedTuple):
    """Mean, inverse Cholesky factor of the covariance, and the density's constant."""

    mean: np.ndarray
    whitening: np.ndarray
    constant: float


class QualityModel(NamedTuple):
    """The densities of poor and of good texts."""

    poor: GaussianClass
    good: GaussianClass


def statistics(text: Column) -> Column:
    """An array of transformed statistics; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def share(pattern: str) -> Column:
        return F.sqrt(F.regexp_count(text, F.lit(pattern)) / (F.length(text) + 1))

    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.split(text, "\n")
    return F.array(
        F.log1p(F.size(words).cast("double")),
        F.log1p(F.length(text) / (F.size(words) + 1)),
        F.size(F.array_distinct(words)) / (F.size(words) + 1),
        F.sqrt(1 - F.size(F.array_distinct(lines)) / F.size(lines)),
        share(r"[#*$%&|<>]"),
        share(r"\p{Lu}"),
        share("!"),
        share("[0-9]"),
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``statistics`` in place of ``text``."""
    # inline() keeps what follows from computing them again for each use.
    found = F.struct(statistics(F.col("text")).alias("statistics"))
    return docs.select("*", F.inline(F.array(found))).drop("text")


def fit(labelled: DataFrame) -> QualityModel | None:
    """A model from rows of ``statistics`` and ``quality`` (1: good); None unless both occur.

    Repeated rows count repeatedly.
    """
    rows = labelled.where("quality in (0, 1)").select("quality", F.array_append("statistics", 1.0).alias("x"))
    size = N_STATISTICS + 1
    products = [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(i + 1)]
    sums = {row.quality: row.sums for row in rows.groupBy("quality").agg(F.array(*products).alias("sums")).collect()}
    if len(sums) < 2:
        return None
    counts, means, scatters = [], [], []
    for label in (0, 1):
        moments = np.zeros((size, size))
        moments[np.tril_indices(size)] = sums[label]
        count, mean = moments[-1, -1], moments[-1, :-1] / moments[-1, -1]
        second = np.tril(moments[:-1, :-1]) + np.tril(moments[:-1, :-1], -1).T
        counts.append(count)
        means.append(mean)
        scatters.append(second - count * np.outer(mean, mean))
    common = sum(scatters) / sum(counts)
    classes = []
    for count, mean, scatter in zip(counts, means, scatters):
        own = (1 - TO_COMMON) * scatter / count + TO_COMMON * common
        own = (1 - TO_DIAGONAL) * own + TO_DIAGONAL * np.diag(np.diag(common) + 1e-6)
        factor = np.linalg.cholesky(own)
        constant = np.log(count / sum(counts)) - np.log(np.diag(factor)).sum()
        classes.append(GaussianClass(mean, np.linalg.inv(factor), float(constant)))
    return QualityModel(*classes)


def _log_density(x: Column, group: GaussianClass) -> Column:
    """Half the squared Mahalanobis distance, taken from the constant."""
    shift = group.whitening @ group.mean
    distance = F.lit(0.0)
    for i, row in enumerate(group.whitening):
        part = sum((float(row[j]) * x[j] for j in range(i + 1)), F.lit(-float(shift[i])))
        distance += part * part
    return F.lit(group.constant) - distance / 2


def with_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``quality_score``, the probability from 0 to 1 that a text is good.

    Null and empty texts are scored by their statistics, which are all zero.  Without
    a model every score is 0.5.  A column already named ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))
    # inline() keeps filters on the score from computing the statistics again for each use.
    found = F.struct(statistics(F.col("text")).alias("quality_score"))
    placed = docs.select("*", F.inline(F.array(found)))
    x = F.col("quality_score")
    odds = _log_density(x, model.good) - _log_density(x, model.poor)
    return placed.withColumn("quality_score", 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds)))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of every document, and whether its label was held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    # Joined by their few numbers, as whole texts would have to be moved.
    model = fit(with_statistics(docs.where(fold(4) != 2)).join(labels.where(fold(4) != 2), "doc_id"))
    return with_quality(docs, model).select(
        "doc_id",
        (fold(4) == 2).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
