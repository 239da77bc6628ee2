"""Near-duplicate documents by SimHash, with pigeonring candidate filtering.

Two fingerprints that differ in few bits are found without comparing all pairs.  The
64 bits form a ring of segments.  If the whole ring has at most ``d`` differences,
then some segment starts a chain in which the first segment, the first two, the
first three and so on never have more than their share of ``d``.  The chain's first
segments have a share below one, so they must be equal: fingerprints are brought
together by those bits, the rest of the chain prunes the pairs, and the full
distance decides.

A group of near copies can put thousands of fingerprints under the same bits.  In
such a crowd no pairs are made.  Each fingerprint meets its neighbours at the values
one bit away from it, as two fingerprints at distance two have such a value in
common, and is linked to the smallest one it meets there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.config import run_dir
from mentionflow.llm.batches import extended, in_slices
from mentionflow.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SEGMENTS = 9
#: Fingerprints under the same bits that are still compared pair by pair.
CROWD = 32


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The bits that are set in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    count = max(1, len(words) - shingle + 1)
    starts = [0, *ends[: count - 1].tolist()]
    stops = (ends[-count:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of each text; zero for one without words."""
    docs = docs.select("doc_id", "text")
    schema = extended(docs.select("doc_id"), fingerprint="long")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            found = [fingerprint(text, shingle) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], names=schema.names)

    return docs.mapInArrow(hashed, schema)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


class Ring:
    """The segments of a fingerprint and the share of differences each chain may have."""

    def __init__(self, distance: int, segments: int = SEGMENTS):
        cuts = [64 * i // segments for i in range(segments + 1)]
        self.masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
        self.shares = [distance * length // segments for length in range(1, segments + 1)]
        self.equal = self.shares.count(0)
        if not self.equal:
            raise ValueError(f"{segments} segments are too few for a distance of {distance}")

    def chain(self, start: int, length: int) -> int:
        """The bits of ``length`` consecutive segments."""
        return sum(self.masks[(start + i) % len(self.masks)] for i in range(length))

    def keys(self, value: Column) -> Column:
        """For each start the bits that a partner must have in common."""
        bits = [value.bitwiseAND(F.lit(_signed(self.chain(i, self.equal)))) for i in range(len(self.masks))]
        return F.array(*(F.struct(F.lit(i).alias("start"), b.alias("bits")) for i, b in enumerate(bits)))

    def within_shares(self, start: Column, differing: Column) -> Column:
        """Whether no chain from ``start`` has more differences than its share."""
        verdict = F.lit(False)
        for i in range(len(self.masks)):
            fits = F.lit(True)
            for length in range(self.equal + 1, len(self.masks) + 1):
                bits = differing.bitwiseAND(F.lit(_signed(self.chain(i, length))))
                fits &= F.bit_count(bits) <= self.shares[length - 1]
            verdict = F.when(start == i, fits).otherwise(verdict)
        return verdict


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of ``first`` ids whose fingerprints are near each other.

    ``prints`` has distinct fingerprints, each with the ``first`` document that has
    it.  The pairs connect all fingerprints that differ in at most ``distance``
    (0 to 2) bits; in crowds they do so through common neighbours.
    """
    if not 0 <= distance <= 2:
        raise ValueError("the distance must be 0, 1 or 2")
    ring = Ring(distance)
    keyed = prints.select("first", "fingerprint", F.inline(ring.keys(F.col("fingerprint"))))
    sizes = keyed.groupBy("start", "bits").agg(F.count("*").alias("size")).where("size > 1")
    path = run_dir(prints.sparkSession, "near-fingerprints")
    keyed.join(sizes, ["start", "bits"]).write.parquet(path)
    met = prints.sparkSession.read.parquet(path)

    few = met.where(F.col("size") <= CROWD).drop("size")
    other = few.select("start", "bits", F.col("first").alias("b"), F.col("fingerprint").alias("near"))
    differing = F.col("fingerprint").bitwiseXOR(F.col("near"))
    pairs = (
        few.withColumnRenamed("first", "a")
        .join(other, ["start", "bits"])
        .where(F.col("a") < F.col("b"))
        .where(ring.within_shares(F.col("start"), differing))
        .where(F.bit_count(differing) <= distance)
        .select("a", "b")
    )
    if distance == 0:
        return pairs
    steps = [0, *(_signed(1 << i) for i in range(64))]
    around = F.array(*(F.lit(step) for step in steps))
    crowd = (
        met.where(F.col("size") > CROWD)
        .select("first", "fingerprint")
        .distinct()
        .select("first", "fingerprint", F.explode(around).alias("step"))
        .select("first", F.col("fingerprint").bitwiseXOR(F.col("step")).alias("middle"), (F.col("step") == 0).alias("own"))
    )
    if distance == 1:  # one of the two is itself the value in the middle
        own = crowd.where("own").select("middle", F.col("first").alias("a"))
        near = crowd.where("not own").select("middle", F.col("first").alias("b"))
        return pairs.union(own.join(near, "middle").select("a", "b"))
    smallest = crowd.groupBy("middle").agg(F.min("first").alias("a"))
    return pairs.union(crowd.join(smallest, "middle").where("a < first").select("a", F.col("first").alias("b")))


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id that links of at most ``distance``
    differing bits lead to.  Texts without words (null, empty) have fingerprint
    zero and are linked like any other.  Rows without a doc_id get the component of
    their fingerprint but link nothing; repeated rows come out repeated.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    found = spark.read.parquet(path)
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    joined = connected_components(links(prints.where(F.col("first").isNotNull()), distance))
    group = F.coalesce("component", "first").alias("component_id")
    grouped = prints.join(joined, prints["first"] == joined["node"], "left").select("fingerprint", group)
    return found.join(grouped, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents with the smallest id of their group of near duplicates.

    Of rows that share such an id all stay; rows without an id stay too.
    """
    groups = near_duplicates(docs, shingle, distance)
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy"))
    return docs.join(others, docs["doc_id"] == others["copy"], "left_anti")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
