"""Toxic documents and sentences, on made-up texts and on held-out labels."""

import os
import random

from pyspark.sql import functions as F

from tillroll.llm.toxicity import score_toxicity, toxicity_report, train


def test_finds_the_sentence(spark):
    rng = random.Random(7)
    plain = ["".join(rng.choices("aeioknrt", k=5)) for _ in range(200)]
    sentence = lambda *more: " ".join([*rng.choices(plain, k=8), *more]).capitalize()
    rows = []
    for i in range(400):
        own = [sentence() for _ in range(10)]
        if i % 4 == 0:
            own[rng.randrange(10)] = sentence("zork", "blah")
        rows.append((i, ". ".join(own) + ".", i % 4 == 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    model = train(docs.where("doc_id < 300"), F.col("toxic"))
    got = {r.doc_id: r for r in score_toxicity(docs.withColumn("score", F.lit(1)), model).collect()}
    for i, text, toxic in rows[300:]:
        assert (got[i].score >= 0.5) == toxic
        assert got[i].sentences == [s.strip() for s in text.split(".") if "zork" in s]
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "…?! "), (None, "x zork blah")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.score >= 0.5, r.sentences) for r in score_toxicity(odd, model).collect()) == [
        ("1", False, []), ("1", False, []), ("2", False, []), ("None", True, ["x zork blah"])
    ]
    assert score_toxicity(docs.limit(0), train(docs.limit(0), F.col("toxic"))).collect() == []


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held = toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    caught = held[held["toxic"] == 1]["predicted"].mean()
    wrong = held[held["toxic"] == 0]["predicted"].mean()
    assert caught > 0.8 and wrong < 0.015, (caught, wrong)
