"""Choosing the labelled documents that a classifier is fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """The part, 0 to ``parts`` - 1, that a document's id puts it into."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def bounded_sample(labelled: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` of ``labelled``, the same ones in every run, in any order.

    They are the first by a hash of their id, so neither the order of the table nor
    its size changes how they are spread over it.  Texts are read for them alone.
    """
    chosen = labelled.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return labelled.join(F.broadcast(chosen), "doc_id", "left_semi")


def balanced_sample(labelled: DataFrame, rows: int, by: str) -> DataFrame:
    """At most ``rows`` of ``labelled``, the same ones in every run, about as many for each value of ``by``.

    Values with fewer rows than that have them all in the sample.  ``group_rows``
    says how many rows of ``labelled`` have the value.
    """
    group = F.struct(by).alias("group")  # equal for nulls too
    sizes = labelled.groupBy(group).agg(F.count("*").alias("group_rows"))
    # From 0 to 1 by the id's hash; times the rows of the group, about the row's place in it.
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / (1 << 32)
    placed = labelled.select("*", group).join(F.broadcast(sizes), "group").drop("group")
    return placed.orderBy(spread * F.col("group_rows"), "doc_id").limit(rows)
