"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.config import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for nodes with edges.

    ``edges`` has two columns of node ids; rows may repeat, and loops or nulls are
    ignored.  Each round ties every node's larger neighbours to its smallest one,
    then the same for its smaller neighbours, until only stars are left; the number
    of rounds grows with the logarithm of the longest path.  Each round's edges are
    written to the shared folder, which keeps plans short and survives lost tasks.
    """
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")
    a, b = (F.col(c) for c in edges.columns)
    now = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(a != b)
    before, turn = None, 0
    while True:
        now.distinct().write.parquet(path := f"{folder}/{turn}")
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if state == before:
            return edges.select("node", F.col("other").alias("component"))
        before, turn = state, turn + 1
        now = _towards_smallest(_towards_smallest(edges, larger=True), larger=False)


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Ties the larger, or the smaller, neighbours of each node to its smallest one."""
    if larger:
        back = edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
        both = edges.unionByName(back)
    else:
        both = edges
    lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
    tied = both.join(lowest, "node")
    if larger:
        tied = tied.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), "lowest")
        return tied.select("node", F.col("lowest").alias("other")).distinct()
    tied = tied.select(F.explode(F.array("node", "other")).alias("node"), F.col("lowest").alias("other"))
    return tied.where(F.col("node") != F.col("other")).distinct()
