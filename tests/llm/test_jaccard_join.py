"""Groups of similar documents against comparing every pair."""

import random

import numpy as np
import pytest

from tillroll.llm.jaccard_join import _shared_signatures, bands, differences, similar_documents
from tillroll.llm.components import connected_components


def plain_sets(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return frozenset(tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))) if w else frozenset()


def plain(rows):
    sets = [(i, plain_sets(t)) for i, t in rows]
    group = list(range(len(sets)))
    for x in range(len(sets)):
        for y in range(x):
            a, b = sets[x][1], sets[y][1]
            if a and b and 100 * min(len(a), len(b)) >= 85 * max(len(a), len(b)) and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[x], group[y]
                group = [new if g == old else g for g in group]
    return sorted((i, len(s), min(j for (j, _), h in zip(sets, group, strict=True) if h == g)) for (i, s), g in zip(sets, group, strict=True))


def edited(rng, text, share):
    w = text.split()
    for _ in range(int(len(w) * share) or 1):
        w[rng.randrange(len(w))] = rng.choice(["new", "other", "third"]) + str(rng.randrange(1000))
    return " ".join(w)


def test_matches_comparing_every_pair(spark, corpus):
    rng = random.Random(3)
    rows = [(r.doc_id, r.text) for r in corpus.collect()]
    texts = [t for _, t in rows if t and 5 < len(t.split()) < 400][:25]
    for t in texts:
        rows += [(1000 + len(rows), edited(rng, t, share)) for share in (0.01, 0.02, 0.03, 0.04, 0.05)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = sorted(tuple(r) for r in similar_documents(docs).collect())
    expected = plain(rows)
    assert got == expected
    assert len({c for _, _, c in expected}) < len(expected) - 40


def test_two_similar_sizes_share_a_band():
    table = bands(3000)
    for a in range(1, 2500):
        b = a * 100 // 85
        assert any(x.smallest <= a and b <= x.largest for x in table)
    for x in table:
        free = x.parts - 2 * x.spare
        assert free * (x.cells - x.chosen + 1) > differences(2 * x.largest, 85)


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (3, "A b c d e"), (3, None), (3, "a b c d e"), (4, " ")], "doc_id long, text string")
    got = sorted((tuple(r) for r in similar_documents(docs).collect()), key=repr)
    assert got == sorted([(None, 2, 3), (3, 2, 3), (3, 0, 3), (3, 2, 3), (4, 0, 4)], key=repr)
    assert similar_documents(docs.limit(0)).collect() == []


def test_components_of_a_chain(spark):
    order = np.random.default_rng(2).permutation(200).tolist()
    edges = spark.createDataFrame([*zip(order[:150], order[1:150]), (order[160], order[170])], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert {got[x] for x in order[:150]} == {min(order[:150])}
    assert got[order[170]] == min(order[160], order[170])


def test_parts_of_the_signatures_make_up_the_whole(spark, corpus):
    found = [{tuple(r) for r in _shared_signatures(corpus, 4, 85, *part).collect()} for part in ((), (0, 2), (1, 2))]
    assert found[1] and found[2] and not found[1] & found[2]
    assert found[1] | found[2] == found[0]
