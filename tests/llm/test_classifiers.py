"""Held-out accuracy of the classifiers, and their results for odd rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from mentionflow.llm import language, quality_model, toxicity, url_filter
from mentionflow.llm.training_rows import balanced_sample

# Made-up texts for rows without usable content.
ODD = [(1, None), (2, ""), (3, " \n "), (4, "1234 !!"), (5, "é" * 5000), (5, "é" * 5000)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string")


def _held_out(found, spark, folder, table, label):
    labels = spark.read.parquet(f"{folder}/{table}.parquet").select("doc_id", F.col(label).alias("label"))
    return found.where("held_out").join(labels, "doc_id").where("label is not null")


def test_toxic_texts_score_higher(spark, sf_medium):
    rows = _held_out(toxicity.toxicity_scores(spark, sf_medium), spark, sf_medium, "labels", "toxic")
    means = {r["label"]: r["mean"] for r in rows.groupBy("label").agg(F.avg("score").alias("mean")).collect()}
    assert means[1] > means[0] + 0.3
    clean = rows.where("label = 0")
    assert clean.where("predicted = 1").count() <= 0.03 * clean.count()


def test_toxicity_of_odd_rows(odd):
    model = toxicity.fit([("you idiot and clown " * 3, 1), ("a fine day by the sea", 0)])
    assert all(0 <= r["toxicity"] <= 1 for r in toxicity.with_toxicity(odd, model).collect())
    assert {r["toxicity"] for r in toxicity.with_toxicity(odd, toxicity.fit([])).collect()} == {0.5}
    assert toxicity.with_toxicity(odd.where("false"), model).count() == 0


def test_few_toxic_texts_are_enough():
    # Made-up texts: eight toxic ones share one word, which has eight contexts.
    toxic = [(f"the {w}ing scumbag has {w}ed all day", 1) for w in "walk talk play jump cook paint sail row".split()]
    plain = [(f"the {a}{b} boat has {b}{a} all day", 0) for a in "klmnprst" for b in "aeiou"]
    model = toxicity.fit(toxic + plain)
    assert toxicity.bytes_saved("you scumbag the boat has all day", model) > 0
    assert toxicity.bytes_saved("you also the boat has all day", model) == 0


def test_rare_languages_are_in_the_sample(spark):
    langs = F.when(F.col("id") < 5, "rare").when(F.col("id") < 10, None).otherwise("common")
    table = spark.range(5000).select(F.col("id").alias("doc_id"), langs.alias("lang"))
    rows = balanced_sample(table, 100, "lang").collect()
    assert Counter(r["lang"] for r in rows) == {"rare": 5, None: 5, "common": 90}
    assert {(r["lang"], r["group_rows"]) for r in rows} == {("rare", 5), (None, 5), ("common", 4990)}


def test_languages_are_told_apart(spark, sf_medium):
    rows = _held_out(language.languages(spark, sf_medium), spark, sf_medium, "documents", "lang")
    assert rows.where("lang_pred = label").count() >= 0.97 * rows.count()


def test_language_of_odd_rows(odd):
    model = language.fit([("the cat and the dog", "en"), ("die katze und der hund", "de"), (None, "fr")])
    found = language.with_language(odd, model).collect()
    assert [r["lang_pred"] for r in sorted(found, key=lambda r: r["doc_id"])][:4] == ["und"] * 4
    assert language.with_language(odd, language.fit([])).where("lang_pred != 'und'").count() == 0


def test_unknown_words_are_scored_by_letter_groups():
    texts = [("walking talking singing " * 3, "en"), ("laufen reden singen " * 3, "de")]
    model = language.fit(texts)
    assert language.Identifier(model).predict("jumping")[0] == "en"
    assert language.Identifier(model).predict("springen")[0] == "de"


def test_remembered_words_change_no_score_and_are_rarely_copied(monkeypatch):
    model = language.fit([("walking talking singing " * 3, "en"), ("laufen reden singen " * 3, "de")])
    # Made-up texts, each with words that no other has, and some without any.
    texts = [f"{a}{b}ing {b}{a}en singing" for a in "abcdefghijklmnop" for b in "qrstuvwxyz"] + [None, "", "12", "ing"]
    alone = [language.Identifier(model).predict(text) for text in texts]
    identifier, tables = language.Identifier(model), []
    for text, found in zip(texts, alone):
        assert identifier.predict(text) == found
        if not tables or tables[-1] is not identifier._table:
            tables.append(identifier._table)
    assert len(tables) <= 12
    monkeypatch.setattr(language, "REMEMBERED_WORDS", 10)
    assert list(map(language.Identifier(model).predict, texts)) == alone


def test_good_texts_are_told_from_poor_ones(spark, sf_medium):
    rows = _held_out(quality_model.quality_scores(spark, sf_medium), spark, sf_medium, "labels", "quality")
    assert rows.where("predicted = label").count() >= 0.93 * rows.count()


def test_quality_of_odd_rows(spark, odd, sf_small):
    docs = quality_model.with_statistics(spark.read.parquet(f"{sf_small}/documents.parquet"))
    model = quality_model.fit(docs.join(spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id"))
    assert all(0 <= r["quality_score"] <= 1 for r in quality_model.with_quality(odd, model).collect())
    assert quality_model.fit(quality_model.with_statistics(odd).withColumn("quality", F.lit(1))) is None
    assert quality_model.with_quality(odd.where("false"), model).count() == 0


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        (None, "", "", None, "allow"),
        ("no scheme.org/", "", "", None, "allow"),
        ("HTTPS://Blog.Example.ORG/es/1?x=/a", "blog.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/17#top", "example.org", "/en/17", "example.org/en/1", "block"),
        ("http://casino.org/", "casino.org", "/", "org/", "allow"),
        ("http://notexample.net?u=http://x.org/", "notexample.net", "", None, "allow"),
        ("http://my-casino.net/", "my-casino.net", "/", None, "block"),
        ("http://casinos.net/betty", "casinos.net", "/betty", None, "allow"),
        ("http://free.net/free/free", "free.net", "/free/free", None, "allow"),
        ("http://free-pills.net/", "free-pills.net", "/", None, "block"),
    ],
)
def test_urls(spark, url, host, path, rule, verdict):
    row = url_filter.judge_urls(spark.createDataFrame([(1, url)], "page_id int, url string")).first()
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict)
