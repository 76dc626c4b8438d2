"""The corpus pipeline on documents that each stage must treat. All texts and credentials are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(13)
    prose = {"en": "the and of that house with river morning light".split(), "de": "der die und nicht haus fluss morgen".split()}
    text = lambda lang, n=80: " ".join(rng.choice(prose[lang]) + rng.choice(["", "s", "en", "er"]) for _ in range(n))
    rows = [(i, text("en" if i % 2 else "de"), "en" if i % 2 else "de", "s", 0, "mine") for i in range(60)]
    item = text("en", 20)
    rows += [(100, rows[1][1], "en", "s", 0, "copy"), (101, rows[1][1] + " end", "en", "s", 0, "near copy"), (2, rows[2][1], "de", "s", 0, "mine"),
             (102, text("en") + " " + item + " " + text("en"), "en", "s", 0, "leak"), (103, "12 345", "en", "s", 0, "numbers"),
             (104, None, None, None, None, None), (105, text("en") + " password: hunter2222 " + text("en"), "en", "s", 0, "secret"),
             (None, text("en"), "en", "s", 0, "no id")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        before, after = ([r.doc_id for r in d.select("doc_id").collect()] for d in (docs, kept))
        gone.append(sorted(set(before) - set(after), key=str))
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    assert gone == [[103, 104], [100, 101], [102], []]
    assert docs.count() == 62
    secret = docs.where("doc_id = 105").first()
    assert "[secret]" in secret.text and "hunter2222" not in secret.text and secret.n_chars == len(secret.text)


def test_run_packs_what_is_left(spark, folder):
    sequences = corpus_pipeline.run(spark, folder).collect()
    ids = {p.id for r in sequences for p in r.pieces}
    assert ids == {*range(60), 105, None}
    assert not any("hunter2222" in r.text for r in sequences)


def test_documents_of_unknown_languages_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert docs.count() - kept.count() == 2 and kept.where("text is null or doc_id = 103").count() == 0


def test_no_documents_give_no_sequences(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
