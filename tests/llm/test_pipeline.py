"""The chained corpus stages on a small corpus with texts that each of them must act on."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from mentionflow.config import run_dir

PASSAGE = " ".join(f"passage{i}" for i in range(70))


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").first().text
    # Made-up documents: no text, copies, a passage that two share, benchmark text, clean ones.
    texts = {
        9001: None, 9002: "a clean text about gardens and their many flowers in spring",
        9003: "a clean text about gardens and their many flowers in spring", 9004: f"first words {PASSAGE} then the end",
        9005: f"other beginning of a text {PASSAGE} with another end", 9006: f"see this: {item}",
        9007: "one more clean text on rivers, boats and long summer evenings",
    }
    made = spark.createDataFrame([*texts.items()], "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("made"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    )
    folder = run_dir(spark, "pipeline-test")
    docs.unionByName(made.select(docs.columns)).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).where("doc_id > 9000").collect()}
    assert {9002, 9004, 9005, 9007} <= found.keys() and not {9003, 9006} & found.keys()
    assert found[9004].text == texts[9004] and found[9005].text == "other beginning of a text with another end"
    assert found[9007].n_tokens > 5 and len(found[9007].token_ids) == 4 * found[9007].n_tokens


def test_no_documents(spark, sf_small):
    folder = run_dir(spark, "pipeline-test")
    spark.read.parquet(f"{sf_small}/documents.parquet").where("false").write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
