"""Contamination against a plain search for every benchmark window."""

import re

import pytest

from tillroll.llm import decontamination
from tillroll.llm.decontamination import find_contamination, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items):
    words, hit, named = split(text), set(), set()
    for item, passage in items:
        p = split(passage)
        for w in [p[i : i + 13] for i in range(max(1, len(p) - 12))] if p else []:
            for i in range(len(words) - len(w) + 1):
                if words[i : i + len(w)] == w:
                    hit.update(range(i, i + len(w)))
                    named.add(str(item))
    return len(words), sorted(hit), sorted(named)


@pytest.fixture(scope="module")
def items(corpus):
    texts = [r.text for r in corpus.orderBy("doc_id").collect()]
    cut = lambda i, a, n: " ".join((texts[i] or "").split()[a : a + n])
    return [(10, cut(5, 3, 30)), (9, cut(7, 0, 13).upper()), (9, "one"), (8, "Not, anywhere else"), (7, ""), (6, None), (5, "same " * 20), (4, cut(20, 2, 12)), (3, cut(5, 10, 14))]


@pytest.mark.parametrize("block_bytes", [4_000_000, 60])
def test_matches_plain_search(spark, corpus, items, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = corpus.where("n_chars < 30000")
    got = {r.doc_id: (r.n_words, r.hit, r.items, r.bad) for r in find_contamination(docs, benchmark).withColumn("bad", is_contaminated()).collect()}
    for r in docs.collect():
        n, hit, named = plain(r.text, items)
        assert got[r.doc_id] == (n, hit, named, len(hit) > 0 and 20 * len(hit) >= n)
    assert sum(x[3] for x in got.values()) > 5


def test_empty_tables(spark, corpus):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(corpus.limit(0), none).collect() == []
    assert all(r.hit == [] for r in find_contamination(corpus, none).collect())
