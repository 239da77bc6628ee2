"""Helpers for Arrow batches of texts inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 4 << 20


def in_slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``limit`` bytes in each.

    A task then needs memory for one slice (or one very long text), whatever
    the number of rows Spark puts into a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def extended(frame: DataFrame, **types: str | DataType) -> StructType:
    """The schema of ``frame`` with more columns at its end."""
    schema = StructType(list(frame.schema))
    for name, kind in types.items():
        schema.add(name, kind)
    return schema


def packed(values: np.ndarray, counts: np.ndarray, width: int) -> pa.Array:
    """A binary array whose row i holds the bytes of the next ``counts[i]`` values."""
    offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64) * width])
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(counts),
        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))],
    ).cast(pa.binary())
