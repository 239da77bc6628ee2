"""Token ids in binary shards with constant-time access by document key.

A store is a folder of shards.  ``00000.ids`` holds the raw ids of its documents
in ascending key order, unsigned and little-endian, each document closed by an
end id.  ``00000.index`` maps a key to its place without storing keys: a minimal
perfect hash gives the key's slot, and the slot holds a fingerprint (to refuse
keys that were never stored), the offset and the number of ids.  ``shards``, a
small Parquet table, says which key each shard starts with and how many ids it
holds.

Tasks write a shard under a name of their own and then rename it, so a repeated
or speculative task leaves one whole file.  The folder may be on any file system
that both Spark and pyarrow open (a shared mount, HDFS with libhdfs, S3, GCS).
"""

from __future__ import annotations

import functools
import io
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mentionflow.config import run_dir
from mentionflow.llm.batches import extended, in_slices, packed
from mentionflow.llm.words import WordEncoder, read_tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: Bits of the hash per key and level; more bits mean fewer levels.
BITS_PER_KEY = 2
WORDS_PER_CALL = 10_000
SPACE = "\t-\r \x85\xa0  -     　"
#: A word with the space before it, or white space as the tokenizer groups it.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
#: White space that is not split at single spaces; plain searches find it faster than a pattern.
UNUSUAL_SPACE = ["  ", " \n", "\n ", "\n\n"]
UNUSUAL_SPACE += set(re.findall(f"[{SPACE}]", "".join(map(chr, range(0x3001))))) - {" ", "\n"}
#: How byte-level vocabularies write a space.
SPACE_BYTE = "Ġ"
#: A word with one space, before it: its ids are the same behind any other such word.
SPACED_WORD = re.compile(f" [^{SPACE}][^ ]*")


class SpacedEncoder(WordEncoder):
    """Byte-level BPE of the ``tokenizers`` library, one call for many new words."""

    def __init__(self, spec: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(spec)
        vocabulary = self._tokenizer.get_vocab()
        self._begins_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._begins_word[[i for token, i in vocabulary.items() if token.startswith(SPACE_BYTE)]] = True
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]

    def split(self, text: str) -> list[str]:
        if any(s in text for s in self._special):
            return [text]  # white space beside a special token is grouped differently
        if any(space in text for space in UNUSUAL_SPACE):
            return CHUNK.findall(text)
        if "\0" in text:
            first, *rest = text.split(" ")
            return [first, *(" " + word for word in rest)]
        return text.replace(" ", "\0 ").split("\0")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), WORDS_PER_CALL):  # the library's results are large
            inputs, joined = [], []
            for spaced, run in groupby(words[at : at + WORDS_PER_CALL], self._is_spaced):
                run = ["".join(run)] if spaced else list(run)
                inputs += run
                joined += [spaced] * len(run)
            encodings = self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
            for encoding, spaced in zip(encodings, joined):
                ids = np.array(encoding.ids, np.uint32)
                first = np.flatnonzero(self._begins_word[ids]) if spaced else [0]
                found.append(ids)
                counts.append(np.diff(first, append=len(ids)))
        return np.concatenate(found), np.concatenate(counts)

    @staticmethod
    def _is_spaced(word: str) -> bool:
        return SPACED_WORD.fullmatch(word) is not None


@functools.lru_cache(maxsize=2)
def _encoder(spec: str) -> SpacedEncoder:
    return SpacedEncoder(spec)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Another 64-bit hash of hashed keys for each seed."""
    x = keys ^ np.uint64((seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Slots 0..n-1 for n distinct hashed keys, in about three bits a key.

    Each level has a bit for every place that exactly one remaining key hashes
    to; keys that meet others go on to the next level.  A key's slot is the
    number of set bits before its own.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self._set = np.unpackbits(bits, count=int(sizes.sum())).astype(bool)
        self._before = np.cumsum(self._set) - self._set

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = max(64, BITS_PER_KEY * len(keys))
            at = (_mixed(keys, len(levels) + 1) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        flat = np.concatenate(levels) if levels else np.zeros(0, dtype=bool)
        return cls(np.packbits(flat), np.array([len(x) for x in levels], dtype=np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 for keys that no level holds (others may collide)."""
        found, left, base = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes, 1):
            at = base + (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            here = self._set[at]
            found[left[here]] = self._before[at[here]]
            left, base = left[~here], base + int(size)
        return found


class ShardIndex:
    """Where each key's ids lie in a shard."""

    def __init__(self, **arrays: np.ndarray):
        self._arrays = arrays
        self._hash = PerfectHash(arrays["bits"], arrays["sizes"])

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, width: int) -> ShardIndex:
        """From hashed keys in the order of their ids; equal keys must be adjacent."""
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
        offsets = np.cumsum(counts) - counts
        hashed = PerfectHash.build(keys[first])
        slots = hashed.slots(keys[first])
        arrays = {"bits": hashed.bits, "sizes": hashed.sizes, "width": np.array(width)}
        for name, values in (
            ("fingerprints", _mixed(keys[first], 0).astype(np.uint32)),
            ("offsets", offsets[first]),
            ("counts", np.add.reduceat(counts, first) if len(first) else counts),
        ):
            arrays[name] = np.empty_like(values)
            arrays[name][slots] = values
        return cls(**arrays)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offset and count of each key's ids; a count of -1 for unknown keys."""
        if not len(self._arrays["offsets"]):
            return np.zeros(len(keys), dtype=np.int64), np.full(len(keys), -1)
        slots = self._hash.slots(keys)
        known = (slots >= 0) & (self._arrays["fingerprints"][slots] == _mixed(keys, 0).astype(np.uint32))
        return self._arrays["offsets"][slots], np.where(known, self._arrays["counts"][slots], -1)

    @property
    def width(self) -> int:
        return int(self._arrays["width"])

    def to_bytes(self) -> bytes:
        np.savez(out := io.BytesIO(), **self._arrays)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> ShardIndex:
        return cls(**np.load(io.BytesIO(data)))


def _hashes(batch: pa.RecordBatch) -> np.ndarray:
    return batch["key_hash"].to_numpy().view(np.uint64)


def write_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    key: str = "doc_id",
    column: str = "text",
    end_id: int = END_ID,
    shards: int | None = None,
) -> None:
    """Encode every text and write the store into ``folder`` (new or empty).

    Documents lie in ascending order of ``key``.  Null and empty texts consist of
    the end id.  Rows with an equal key lie together and are read as one document
    with several end ids; rows without a key share the null key.  An empty table
    makes a store without documents.  Ids take two bytes where the vocabulary
    allows it, else four.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1)
    width = 2 if size <= 1 << 16 else 4
    rows = (
        docs.select(F.col(key).alias("key"), F.col(column).alias("text"))
        .repartitionByRange(shards, "key")
        .sortWithinPartitions("key")
        .withColumn("key_hash", F.xxhash64("key"))
    )
    first = rows.select(F.lit(0).alias("shard"), F.col("key").alias("first_key"))
    schema = extended(first, n_ids="long")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer), TaskContext.get()
        shard, own = task.partitionId(), f".{task.taskAttemptId()}"
        files, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/{shard:05d}"
        keys, counts, first_key = [], [], None
        for batch in in_slices(batches, "text"):
            if not keys:
                files.create_dir(root)
                out, first_key = files.open_output_stream(f"{path}.ids{own}"), batch["key"][:1]
            ids, sizes = encoder.encode(batch["text"].to_pylist())
            out.write(np.insert(ids, np.cumsum(sizes), end_id).astype(f"<u{width}").tobytes())
            keys.append(_hashes(batch))
            counts.append(sizes + 1)
        if keys:
            out.close()
            index = ShardIndex.build(np.concatenate(keys), np.concatenate(counts), width)
            with files.open_output_stream(f"{path}.index{own}") as out:
                out.write(index.to_bytes())
            for kind in ("ids", "index"):
                files.move(f"{path}.{kind}{own}", f"{path}.{kind}")
            total = int(sum(x.sum() for x in counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), first_key, pa.array([total])], names=schema.names
            )

    rows.mapInArrow(written, schema).write.parquet(f"{folder}/shards")


def read_store(keys: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """The stored ids of the documents named in ``keys``.

    Returns ``key``, ``start`` (number of ids before the document in the whole
    store), ``n_tokens`` and ``token_ids`` (packed little-endian unsigned 32-bit)
    for every row of ``keys`` that the store holds; other keys give no row.
    """
    spark = keys.sparkSession
    # One small row a shard: the number of shards is chosen, not given by the data.
    shards = spark.read.parquet(f"{folder}/shards").orderBy("shard").collect()
    if not shards:
        return keys.select(
            key, F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("n_tokens"),
            F.lit(b"").alias("token_ids"),
        ).limit(0)
    numbers = [row.shard for row in shards]
    bounds = np.array([row.first_key for row in shards[1:]])
    starts = dict(zip(numbers, np.cumsum([0, *(row.n_ids for row in shards)]).tolist()))
    wanted = keys.select(F.col(key).alias("key"), F.xxhash64(key).alias("key_hash"))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.zeros(batch.num_rows, dtype=np.int64)
            valid = batch["key"].is_valid().to_numpy(zero_copy_only=False)
            if len(bounds):
                values = batch["key"].drop_null().to_numpy(zero_copy_only=False)
                at[valid] = np.searchsorted(bounds, values, side="right")
            yield batch.append_column("shard", pa.array(np.array(numbers)[at], pa.int32()))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        index, ids, opened = None, None, None
        for batch in batches:
            at = 0
            for shard, same in groupby(batch["shard"].to_pylist()):
                part = batch.slice(at, n := len(list(same)))
                at += n
                if shard != opened:
                    opened, path = shard, f"{root}/{shard:05d}"
                    index = ShardIndex.from_bytes(files.open_input_file(f"{path}.index").read())
                    ids = files.open_input_file(f"{path}.ids")
                yield from _read(part, index, ids, starts[shard])

    schema = extended(wanted.select("key"), start="long", n_tokens="long", token_ids="binary")
    return (
        wanted.mapInArrow(routed, extended(wanted, shard="integer"))
        .repartition(len(shards), "shard")
        .sortWithinPartitions("shard", "key")
        .mapInArrow(found, schema)
        .withColumnRenamed("key", key)
    )


def _read(
    wanted: pa.RecordBatch, index: ShardIndex, ids: pa.NativeFile, start: int, rows: int = 500
) -> Iterator[pa.RecordBatch]:
    for at in range(0, wanted.num_rows, rows):
        part = wanted.slice(at, rows)
        offsets, counts = index.places(_hashes(part))
        known = counts >= 0
        offsets, counts, width = offsets[known], counts[known], index.width
        data = b"".join(
            ids.read_at(n, o) for o, n in zip((offsets * width).tolist(), (counts * width).tolist())
        )
        values = np.frombuffer(data, f"<u{width}").astype("<u4")
        yield pa.RecordBatch.from_arrays(
            [
                part["key"].filter(pa.array(known)),
                pa.array(start + offsets),
                pa.array(counts),
                packed(values, counts, 4),
            ],
            names=["key", "start", "n_tokens", "token_ids"],
        )


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ids of all documents, then look every document up by its id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    store = run_dir(spark, "token-store")
    write_store(docs, store, read_tokenizer(TOKENIZER_FILE))
    return read_store(docs.select("doc_id"), store).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
