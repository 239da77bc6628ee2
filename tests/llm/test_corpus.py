"""Corpus operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.testing import assertDataFrameEqual
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mentionflow.config import run_dir
from mentionflow.llm import bpe, decontaminate, quality_rules, simhash, substring_dedup, token_store, words
from mentionflow.llm.components import connected_components
from mentionflow.llm.words import read_tokenizer

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
LINE = "the quick brown fox jumps over the lazy dog and then sleeps"
PASSAGE = " ".join(f"word{i}" for i in range(60))

# Made-up texts: null, empty, blank, repeated, non-ASCII, very long, special tokens.
TEXTS = [
    None, "", " \n\t ", "one", LINE, LINE, LINE.upper(), LINE + " again",
    f"{LINE}\n{LINE}\n{LINE}\n\nend", f"before {PASSAGE} after", f"{PASSAGE} {PASSAGE}", PASSAGE,
    "  two  spaces \x1c control\x1f", "ΑΣ ΑΣ. İstanbul é é ﬁ 　 wide", "<|endoftext|> a  <|endoftext|>  b<|startoftext|>",
    "don't I'LL they're 123 x9y aaaaaaaaa !!!! 😀😀", "z" * 3000, "#*$%&|<> " * 30,
    " ".join(f"w{i * i % 977}" for i in range(20_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts in a table whose other columns have names that operators add."""
    rows = [(i, text, "mine", 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, decoded string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_bpe_equals_the_library(docs, nothing):
    spec = read_tokenizer(bpe.TOKENIZER_FILE)
    library = Tokenizer.from_str(spec)
    found = bpe.decode_ids(bpe.encode_texts(docs, spec), spec)
    for row in found.collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert (row["n_tokens"], row["decoded"]) == (len(ids), library.decode(ids, skip_special_tokens=False))
    assertDataFrameEqual(bpe.encode_and_decode(docs, spec), found)
    assert bpe.encode_texts(nothing, spec).count() == 0


def test_spaced_words_are_encoded_as_the_library_does():
    spec = read_tokenizer(token_store.TOKENIZER_FILE)
    # Made up for the test: white space of all kinds beside letters, digits, marks and special tokens.
    pieces = [*"     \t\n\r\x0b\x1c\x85\xa0\u2003\u3000\0'sl01.,é中Ġ🙂", "<|endoftext|>", "'ll", "word"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(pieces, k=draw.randrange(25))) for _ in range(20_000)] + [None, "", " "]
    ids, counts = token_store.SpacedEncoder(spec).encode(texts)
    expected = Tokenizer.from_str(spec).encode_batch([text or "" for text in texts], add_special_tokens=False)
    assert counts.tolist() == [len(encoding.ids) for encoding in expected]
    assert ids.tolist() == [i for encoding in expected for i in encoding.ids]


def test_token_store_gives_back_every_document(spark, docs, nothing):
    spec, folder = read_tokenizer(token_store.TOKENIZER_FILE), run_dir(spark, "store-test")
    library, start = Tokenizer.from_str(spec), 0
    token_store.write_store(docs, folder, spec, shards=4)
    found = {row["doc_id"]: row for row in token_store.read_store(docs.select("doc_id"), folder).collect()}
    for doc_id, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_store.END_ID]
        row = found[doc_id]
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
    unknown = spark.range(10_000, 20_000).withColumnRenamed("id", "doc_id")
    assert token_store.read_store(unknown, folder).count() <= 1  # 32-bit fingerprints
    empty = run_dir(spark, "store-test")
    token_store.write_store(nothing, empty, spec)
    assert token_store.read_store(docs.select("doc_id"), empty).count() == 0


def test_perfect_hash_fills_every_slot():
    keys = np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64)
    slots = token_store.PerfectHash.build(keys).slots(keys)
    assert sorted(slots.tolist()) == list(range(5000))


def test_benchmark_words(spark, docs, nothing):
    items = [(1, LINE), (2, "one"), (3, " ".join(PASSAGE.split()[20:35])), (4, None), (5, "..."), (6, LINE)]
    table = spark.createDataFrame(items, "item_id int, text string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))

    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i : i + 10]), set()).add(str(item))
    for row in decontaminate.contamination(docs, table).collect():
        found, hit, hit_items = words(TEXTS[row["doc_id"]]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if tuple(found[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    hit_items |= windows[tuple(found[i : i + size])]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(found), len(hit), sorted(hit_items))
    assert decontaminate.contamination(nothing, table).count() == 0
    assert decontaminate.contamination(docs, table.where("false")).where("contaminated").count() == 0


def test_only_rows_with_benchmark_text_go(spark):
    rows = [(None, f"a {PASSAGE}"), (None, "clean"), (None, None), (7, PASSAGE), (7, "clean too"), (8, LINE), (8, LINE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, PASSAGE)], "item_id int, text string")
    left = decontaminate.without_benchmarks(docs, items)
    assertDataFrameEqual(left, docs.where("text is null or text not like '%word1 %'"))


def test_proximity_ignores_word_order(spark):
    docs = spark.createDataFrame([(1, "x gamma alpha y beta z"), (2, "alpha beta")], "doc_id int, text string")
    items = spark.createDataFrame([("i", "alpha beta gamma")], "item_id string, text string")
    phrases = decontaminate.with_rarest_term(docs, decontaminate.phrases_of(items))
    postings = decontaminate.write_postings(docs, phrases, run_dir(spark, "near-test"), reach=4)
    assert [r["doc_id"] for r in decontaminate.proximity_matches(postings, phrases).collect()] == [1]
    assert decontaminate.phrase_matches(postings, phrases).count() == 0


def test_items_in_another_order_are_counted_apart(spark, tmp_path):
    mixed = " ".join(reversed(PASSAGE.split()[:10]))
    docs = spark.createDataFrame([(1, mixed), (2, PASSAGE), (3, LINE), (4, None)], "doc_id int, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items = spark.createDataFrame([(1, PASSAGE), (2, "unrelated words")], "item_id int, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = decontaminate.benchmark_overlap(spark, str(tmp_path)).orderBy("doc_id")
    rows = [(r["n_words"], r["n_hit"], r["n_items"], r["n_near_items"], r["contaminated"]) for r in found.collect()]
    assert rows == [(10, 0, 0, 1, False), (60, 60, 1, 1, True), (12, 0, 0, 0, False), (0, 0, 0, 0, False)]


def test_quality_statistics(docs, nothing):
    for row in quality_rules.judged(docs).collect():
        text = TEXTS[row["doc_id"]] or ""
        words, covered = SPACE.findall(text), set()
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(runs)
        for i, run in enumerate(runs):
            if counts[run] > 1:
                covered.update(range(i, i + 8))
        lines = [line for line in text.split("\n") if SPACE.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        assert tuple(row[name] for name in names) == want
        assert row["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])
    assert quality_rules.judged(nothing).count() == 0


def test_rule_order_doesn_t_change_the_verdict(docs, monkeypatch):
    kept = {r["doc_id"] for r in quality_rules.judged(docs).where("kept").collect()}
    monkeypatch.setattr(quality_rules, "most_profitable_first", lambda sample, rules: sorted(rules))
    assert kept == {r["doc_id"] for r in quality_rules.judged(docs).where("kept").collect()}


def test_repeated_passages(docs, nothing):
    first = {}
    texts = [SPACE.findall(text or "") for text in TEXTS]
    for doc_id, words in enumerate(texts):
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), doc_id)
    removed = 0
    for row in substring_dedup.without_repeats(docs).collect():
        words, cut = texts[row["doc_id"]], set()
        for i in range(len(words) - 49):
            if first[tuple(words[i : i + 50])] < row["doc_id"]:
                cut.update(range(i, i + 50))
        removed += len(cut)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(cut))
        assert row["kept_text"] == " ".join(w for i, w in enumerate(words) if i not in cut)
    assert removed
    assert substring_dedup.without_repeats(nothing).count() == 0


def _components(values: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest id reachable, by comparing all pairs."""
    group = {i: i for i in values}
    for _ in values:
        for i, a in values.items():
            group[i] = min(group[j] for j, b in values.items() if (a ^ b).bit_count() <= distance)
    return group


def test_near_duplicates(docs, nothing):
    values = {}
    for doc_id, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        values[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    want = _components(values, 2)
    rows = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == values
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    assert {r["doc_id"] for r in simhash.one_of_each(docs).collect()} == set(want.values())
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("crowd", [1, 32])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, distance, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    random, values = np.random.default_rng(distance), []
    for centre in random.integers(0, 2**63, 6, dtype=np.int64).tolist():
        for _ in range(20):
            value = centre
            for bit in random.integers(0, 64, random.integers(0, 4)).tolist():
                value ^= 1 << bit
            values.append(value % 2**64)
    prints = dict(enumerate(dict.fromkeys(values)))
    rows = [(i, v - 2**64 if v >> 63 else v) for i, v in prints.items()]
    found = connected_components(simhash.links(spark.createDataFrame(rows, "first long, fingerprint long"), distance))
    got = {i: i for i in prints} | {r["node"]: r["component"] for r in found.collect()}
    assert got == _components(prints, distance)


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (5, 5), (None, 4)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 100 for i in range(101, 161)} | {7: 3}


def test_crc_of_stored_ids(spark, sf_small):
    row = token_store.stored_documents(spark, sf_small).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf_small}/documents.parquet").where(F.col("doc_id") == row["doc_id"]).first()["text"]
    ids = Tokenizer.from_str(read_tokenizer(token_store.TOKENIZER_FILE)).encode(text, add_special_tokens=False).ids
    assert row["ids_crc32"] == zlib.crc32(np.array([*ids, 2], "<u4").tobytes())


def test_texts_with_special_tokens_are_not_remembered_for_ever(monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED_BYTES", 1 << 20)
    encoder = token_store.SpacedEncoder(read_tokenizer(token_store.TOKENIZER_FILE))
    for i in range(60):  # made-up texts that are encoded whole
        encoder.encode([f"<|endoftext|> {i} " + "some words " * 1000])
        assert encoder._held <= 2 << 20 and len(encoder._codes) < 60
