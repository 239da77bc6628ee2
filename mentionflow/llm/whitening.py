"""Whitening: turning embeddings so that their components are uncorrelated and equally spread.

Entries become whole numbers first, so sums over any number of vectors are exact.
Every task reduces its centred vectors to a small triangular matrix by QR, and those
are reduced further until one is left.  It has the singular values of all vectors
together.  The driver brings it to bidiagonal form by reflections, finds the squared
singular values by the differential quotient-difference algorithm with shifts, and
each direction by a twisted factorisation.

Left out are vectors that are null, hold a null or non-finite entry, or are not of the
usual length.  Vectors that occur repeatedly count once for the directions, and
each row gets its own result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from mentionflow.config import run_dir
from mentionflow.llm.batches import extended

COMPONENTS = 16
#: An entry c is taken as floor(STEPS * c) + ORIGIN.
STEPS = 64
ORIGIN = 1_000_000
#: Triangular matrices that one task, or the driver, reduces to one.
REDUCED_TOGETHER = 32
#: Components with less than this share of the variance count as constant.
LEAST_SHARE = 1e-12
EPSILON = np.finfo(float).eps


class Whitening(NamedTuple):
    """What vectors are centred with, and the directions with their variances.

    ``n`` different vectors have the exact ``sums``; ``variance`` is that of all dimensions.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    variance: float


def whole_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the vectors can be used, and their entries as whole numbers."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), width), False).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(column.filter(pa.array(usable))).cast(pa.float64())
    entries = values.to_numpy(zero_copy_only=False).reshape(-1, width)  # nulls become NaN
    finite = np.isfinite(entries).all(1)
    usable[usable] = finite
    scaled = np.clip(np.floor(entries[finite] * STEPS), -(2.0**62), 2.0**62)
    return usable, scaled.astype(np.int64) + ORIGIN


def _bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right-hand rotation of a square matrix, by Householder reflections."""
    a, right = matrix.copy(), np.eye(len(matrix))

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for i in range(len(a)):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i + 2 < len(a):
            v = reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One step of the algorithm; None if the shift exceeds the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, over in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + over)
        ratio = q[i + 1] / new_q[-1] if new_q[-1] else 1.0
        new_e.append(over * ratio)
        d = d * ratio - shift if new_q[-1] else q[i + 1] - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Those of a bidiagonal matrix, the largest first."""
    found, parts = [], [([*diagonal**2], [*upper**2], 0.0)]
    while parts:
        q, e, taken = parts.pop()
        while len(q) > 1:
            small = [i for i, over in enumerate(e) if over <= EPSILON**2 * (q[i] + q[i + 1] + taken)]
            if small:  # the matrix falls apart there
                at = small[-1] + 1
                parts.append((q[:at], e[: at - 1], taken))
                q, e = q[at:], e[at:]
                continue
            # The smaller value of the last two rows lies close above the smallest of all.
            a, b, c = q[-2], e[-1], q[-1]
            half = (a + b + c) / 2
            shift = a * c / (half + math.sqrt(max(half * half - a * c, 0.0))) if half else 0.0
            while (step := _shifted(q, e, shift)) is None:
                shift = shift / 2 if shift > EPSILON * (taken + min(q)) else 0.0
            (q, e), taken = step, taken + shift
        found += [value + taken for value in q]
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The right vector for a squared singular value.

    The matrix less the value is factored from the top and from the bottom.  Where both
    meet with the smallest remainder, the vector starts.
    """
    n, tiny = len(diagonal), EPSILON**2 * max(value, np.finfo(float).tiny**0.5)
    d = diagonal**2
    ratio = upper / diagonal[:-1]
    s, p = np.full(n, -value), np.zeros(n)
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    for i in range(n - 1):
        down[i] = d[i] * ratio[i] / (s[i] + d[i] or tiny)
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    p[-1] = d[-1] - value
    for i in reversed(range(n - 1)):
        p[i + 1] = p[i + 1] or tiny
        part = d[i] / (d[i] * ratio[i] ** 2 + p[i + 1] or tiny)
        up[i] = ratio[i] * part
        p[i] = p[i + 1] * part - value
    start, z = np.argmin(np.abs(s + p + value)), np.zeros(n)
    z[start] = 1
    for i in reversed(range(start)):
        z[i] = -down[i] * z[i + 1]
    for i in range(start, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def principal_directions(triangle: np.ndarray, k: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest squared singular values of a square matrix, and their right vectors as columns.

    Values up to ``least``, and those that only come from rounding, are left out.
    """
    diagonal, upper, right = _bidiagonal(triangle)
    scale = max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0))
    if not scale or not k:
        return np.zeros(0), np.zeros((len(triangle), 0))
    diagonal, upper = diagonal / scale, upper / scale
    values = squared_singular_values(diagonal, upper)
    least = max(least, LEAST_SHARE * values.sum() * scale**2)
    values = values[:k][values[:k] * scale**2 > least]
    diagonal = np.where(np.abs(diagonal) < EPSILON, EPSILON, diagonal)
    chosen = np.zeros((len(diagonal), 0))
    for i, value in enumerate(values):
        z = _twisted(diagonal, upper, value)
        z -= chosen @ (chosen.T @ z)
        if np.linalg.norm(z) < 0.9:
            # A value like an earlier one gives the same vector: go on without those found.
            found = right @ chosen
            more, others = principal_directions(triangle - triangle @ found @ found.T, k - i, least)
            return np.append(values[:i] * scale**2, more), np.column_stack([found, others])
        chosen = np.column_stack([chosen, z / np.linalg.norm(z)])
    return values * scale**2, right @ chosen


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * x - sums) / n


def _entries(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _added_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> list:
    """The sum of ``part`` of all blocks of vectors, an array of ``kind``."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_entries(batch["x"], width)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["part"])

    parted = vectors.mapInArrow(parts, f"part array<{kind}>").select(F.posexplode("part"))
    return [row.total for row in parted.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]


def _one_triangle(vectors: DataFrame, n: int, sums: np.ndarray, folder: str) -> np.ndarray:
    """The triangular factor of all centred vectors."""
    spark, width = vectors.sparkSession, len(sums)

    def reduced(blocks: Iterator[np.ndarray]) -> np.ndarray:
        triangle = np.zeros((width, width))
        for block in blocks:
            triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
        return triangle

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = reduced(_centred(_entries(batch["x"], width), n, sums) for batch in batches)
        yield pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()])], names=["triangle"])

    def further(table: pa.Table) -> pa.Table:
        triangle = reduced(np.frombuffer(row.as_py()).reshape(width, width) for row in table["triangle"])
        return pa.table({"place": table["place"][:1], "triangle": [triangle.tobytes()]})

    placed = vectors.mapInArrow(first, "triangle binary").select(F.spark_partition_id().alias("place"), "triangle")
    turn = 0
    while True:
        placed.write.parquet(path := f"{folder}/triangles-{turn}")
        placed, turn = spark.read.parquet(path), turn + 1
        if placed.count() <= REDUCED_TOGETHER:
            return reduced(np.frombuffer(row.triangle).reshape(width, width) for row in placed.collect())
        grouped = placed.withColumn("place", F.floor(F.col("place") / REDUCED_TOGETHER).cast("int"))
        placed = grouped.groupBy("place").applyInArrow(further, grouped.schema)


def fit(rows: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, float | None]:
    """The whitening of ``embedding`` in ``rows``, and its largest error; None without usable vectors.

    The error is the largest difference between the covariance of the whitened vectors
    and the identity matrix.  Vectors without any spread give no components.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "whitening")
    sizes = rows.select(F.size("embedding").alias("width")).where("width > 0").groupBy("width").count()
    usual = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return None, None
    width = usual.width

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = whole_vectors(batch["embedding"], width)
            yield pa.RecordBatch.from_arrays([_lists(x)], names=["x"])

    rows.select("embedding").mapInArrow(whole, "x array<long>").distinct().write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    n = vectors.count()
    if not n:
        return None, None
    sums = np.array(_added_up(vectors, lambda x: x.sum(0), width, "long"), dtype=np.int64)
    triangle = _one_triangle(vectors, n, sums, folder)
    values, directions = principal_directions(triangle, components)
    model = Whitening(n, sums, directions, values / n, float((triangle**2).sum() / n))

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([whitened(x, model), np.ones(len(x))])
        return (white.T @ white).ravel()

    second = np.array(_added_up(vectors, moments, width, "double")).reshape(len(values) + 1, -1) / n
    covariance = second[:-1, :-1] - np.outer(second[-1, :-1], second[-1, :-1])
    return model, float(np.abs(covariance - np.eye(len(values))).max(initial=0.0))


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def whitened(x: np.ndarray, model: Whitening) -> np.ndarray:
    """Whole vectors in the whitened space, the component of most variance first."""
    return _centred(x, model.n, model.sums) @ model.directions / np.sqrt(model.variances)


def with_whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    """The usable ``rows`` with ``whitened`` and ``deviation``; columns of these names are replaced.

    The deviation is the squared distance from the mean times ``n`` squared, exact, or null
    where it exceeds a long.
    """
    rows = rows.drop("whitened", "deviation")
    schema = extended(rows, whitened=ArrayType(DoubleType()), deviation="long")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = whole_vectors(batch["embedding"], len(model.sums))
            apart = model.n * x - model.sums
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63
            deviation = pa.array((apart**2).sum(1), mask=~fits)
            kept = batch.filter(pa.array(usable))
            columns = [*kept.columns, _lists(whitened(x, model)), deviation]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(placed, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's whitened components, with the variance that they explain."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    model, error = fit(rows)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    shares = F.array(*(F.lit(float(v / model.variance)) for v in model.variances))
    placed = with_whitened(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return placed.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
