"""Language models: probabilities add up, and held-out texts are told apart."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm.language_id import fit_language, identify_languages, language_report, letter_table, letters, log_probabilities, runs, train


def test_letters_and_probabilities():
    text = letters(pa.array(["Ab,  c1d", None, "", "É!", "🎉 7"]), letter_table())
    assert text.count.tolist() == [4, 0, 0, 1, 0]
    assert "".join(map(chr, text.codes)).split() == ["ab", "c", "dé"]
    text = letters(pa.array(["banana bandana", "cabana"]), letter_table())
    run, times = np.unique(runs(text), return_counts=True)
    model = fit_language(run, times.astype(float))
    alphabet = [*map(ord, " abcdn")]
    for context in ("  b", "ana", "xyz"):
        a, b, c = map(ord, context)
        packed = np.array([(a << 48) | (b << 32) | (c << 16) | x for x in alphabet], dtype=np.uint64)
        total = np.exp(log_probabilities(model, packed)).sum()
        assert 0.8 < total <= 1.0001


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = language_report(spark, folder).where("held_out").join(docs, "doc_id").toPandas()
    assert len(held) > 200 and (held["lang_pred"] == held["lang"]).mean() > 0.97
    assert held["score"].between(0, 1).all()


def test_odd_rows(spark, corpus):
    rng = random.Random(1)
    some = {"aa": "lorem ipsum dolor sit amet".split(), "bb": "привет мир как дела".split()}
    labelled = spark.createDataFrame([(k, " ".join(rng.choices(w, k=60))) for k, w in some.items() for _ in range(60)], "lang string, text string")
    model = train(labelled)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 🎉"), (4, "дела"), (4, "дела"), (None, "dolor"), (5, "漢字漢字漢字 " * 60)], "doc_id long, text string")
    got = sorted((tuple(r) for r in identify_languages(odd.withColumn("label", F.lit(1)), model).select("doc_id", "lang_pred", "accepted").collect()), key=repr)
    assert [x[:2] for x in got][:6] == [(1, "und"), (2, "und"), (3, "und"), (4, "bb"), (4, "bb"), (5, got[5][1])]
    assert not got[5][2] and got[6][:2] == (None, "aa")
    assert identify_languages(odd.limit(0), model).collect() == []
    assert {r.lang_pred for r in identify_languages(odd, train(labelled.limit(0))).collect()} == {"und"}
