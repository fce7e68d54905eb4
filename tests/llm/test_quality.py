"""Quality scores on held-out labels and odd rows."""

import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.quality import FACTS, HASHED, PAIRS, Linear, page_view, quality_report, score_quality, surest_keys, text_view, train


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held = quality_report(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    kept = held[held["quality"] == 1]["predicted"].mean()
    caught = 1 - held[held["quality"] == 0]["predicted"].mean()
    assert kept > 0.97 and caught > 0.9, (kept, caught)


def test_odd_rows(spark, corpus):
    models = train(corpus, F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 3 == 1))
    got = score_quality(corpus.withColumn("id", F.lit(1)).drop("lang"), models).collect()
    assert len(got) == corpus.count() and all(0 <= r.score <= 1 for r in got)
    nothing = train(corpus.limit(0), F.lit(True))
    assert score_quality(corpus.limit(0), nothing).collect() == []


def test_surest_of_all_unlabelled_documents(spark):
    """Two long texts among 20,000 are the only sure ones, and both are found."""
    rows = spark.range(20_000).select(
        F.col("id").alias("key"),
        F.when(F.col("id").isin(7, 19_000), F.repeat(F.lit("word "), 2000)).otherwise("short").alias("text"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("lang"),
    )
    by_size = np.zeros(FACTS + HASHED)
    by_size[0] = 20.0  # weight of the logarithm of the size
    models = [Linear(np.zeros(PAIRS), 0.0, np.zeros(PAIRS)), Linear(by_size, -10.0, np.zeros(FACTS + HASHED))]
    find = lambda taken: [keys.tolist() for keys, _ in surest_keys(rows, models, np.array(taken, dtype=np.int64), 0, 5)]
    assert [sorted(x) for x in find([])] == [[], [7, 19_000]]
    assert find([7]) == [[], [19_000]]


def test_views_against_plain_counts():
    texts = ["", "a", "b", "", "Ab ab\nab  AB 12,5; é é\té\n", " \t\r\n", "x", ""]
    raw = [t.encode() for t in texts]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    pairs, facts = text_view(data, offsets), page_view(data, offsets, [None] * len(raw), [None] * len(raw))[:, :FACTS]
    for i, text in enumerate(raw):
        places = Counter((a * 31 + b * 57) % PAIRS for a, b in zip(text, text[1:]))
        assert pairs[i] == pytest.approx([(places[k] / max(places.total(), 1)) ** 0.5 for k in range(PAIRS)])
        size, words = max(len(text), 1), text.split()
        count, share = max(len(words), 1), lambda inside: sum(map(inside, text)) / size
        upper, digit = share(lambda b: 65 <= b <= 90), share(lambda b: 48 <= b <= 57)
        letter, space = share(lambda b: b >= 128 or chr(b).isalpha()), share(lambda b: b in b" \t\n\r\v\f")
        expected = [np.log(size) / 10, np.log(count) / 10, size / count / 20, 20 * share(lambda b: b == 10), 2 * upper, letter, 5 * digit]
        expected += [5 * ((len(text) > 0) - letter - digit - space), (len(words) - len(set(words))) / count, float(not text)]
        assert facts[i] == pytest.approx(expected, abs=1e-6)


def test_text_view_moves_little_memory():
    """Its time goes by the bytes that it moves for each byte of text."""
    data, offsets = np.tile(np.arange(97, 122, dtype=np.uint8), 40_000), np.arange(0, 1_000_001, 10_000)
    tracemalloc.start()
    text_view(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 28 * len(data)
