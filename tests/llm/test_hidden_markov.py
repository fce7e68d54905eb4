"""The hidden Markov model against summing over all state paths, and its scores against plain counting."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hidden_markov
from tillroll.llm.hidden_markov import Parameters, expected_counts, forward, score_texts


def test_recursions_match_all_paths():
    rng = np.random.default_rng(3)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = Parameters(norm(rng.random(3), 0), norm(rng.random((3, 3)), 1), norm(rng.random((4, 3)), 0))
    sequences = [[0, 1, 3, 2, 2], [1], [3, 3, 0], [2, 0]]
    classes, offsets = np.concatenate(sequences), np.append(0, np.cumsum([*map(len, sequences)]))
    total, start, move, emit = [], np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for s in sequences:
        paths = {}
        for p in product(range(3), repeat=len(s)):
            paths[p] = model.start[p[0]] * np.prod([model.move[a, b] for a, b in zip(p, p[1:])]) * np.prod([model.emit[c, k] for c, k in zip(s, p)])
        whole = sum(paths.values())
        total.append(math.log(whole))
        for p, x in paths.items():
            start[p[0]] += x / whole
            for a, b in zip(p, p[1:]):
                move[a, b] += x / whole
            for c, k in zip(s, p):
                emit[c, k] += x / whole
    assert np.allclose(forward(classes, offsets, model), total)
    got = expected_counts(classes, offsets, model)
    assert np.allclose(got.start, start) and np.allclose(got.move, move) and np.allclose(got.emit, emit)


def test_every_iteration_trains_on_all_texts(corpus, monkeypatch):
    monkeypatch.setattr(hidden_markov, "CLASSES", 40)
    docs = corpus.select(F.xxhash64("doc_id").alias("row_key"), "text")
    known = hidden_markov.vocabulary(hidden_markov.count_words(docs))
    sequences = []
    for r in docs.collect():
        classes = known.find(hidden_markov._tokens(pa.array([r.text], pa.string())).values)[1]
        sequences += [classes[k : k + hidden_markov.STRETCH] for k in range(0, len(classes), hidden_markov.STRETCH)]
    classes, offsets = np.concatenate(sequences), np.append(0, np.cumsum([*map(len, sequences)]))
    weight = np.bincount(classes, minlength=40)
    expected = hidden_markov.first_parameters(weight)
    for _ in range(3):
        expected = hidden_markov.next_parameters(expected_counts(classes, offsets, expected), weight)
    for got, want in zip(hidden_markov.baum_welch(docs, known, 3), expected, strict=True):
        assert np.allclose(got, want, rtol=1e-6, atol=1e-12)


def plain_scores(texts, count, known_words, model):
    """Scores by the trained parameters, with classes found by sorting the words and each word's share of its class."""
    level = lambda w: math.floor(32 * math.log2(count[w]))
    reaches = lambda w, limit: sum(level(x) >= level(w) for x in count) <= limit
    own = sorted((w for w in count if reaches(w, 40 - hidden_markov.SHARED_CLASSES)), key=lambda w: (-count[w], word_hash(w)))
    cls = {w: min(int(math.log2(count[w]) // 2) + 1, hidden_markov.SHARED_CLASSES - 1) if reaches(w, known_words) else 0 for w in count}
    cls |= {w: hidden_markov.SHARED_CLASSES + k for k, w in enumerate(own)}
    whole = Counter()
    for w, c in cls.items():
        whole[c] += count[w] + (0 if c >= hidden_markov.SHARED_CLASSES else 1)
    whole[0] += 1
    out = {}
    for doc, words in texts.items():
        state, total = model.start, 0.0
        for k, w in enumerate(words):
            c = cls.get(w, 0)
            state = (state @ model.move if k else state) * model.emit[c]
            share = 1 if c >= hidden_markov.SHARED_CLASSES else (count[w] + 1) / whole[c]
            total += math.log10(state.sum()) + math.log10(share)
            state = state / state.sum()
        out[doc] = total
    return out


def word_hash(word):
    """The hash by which words are told apart; None is the end of a text."""
    return np.int64(np.uint64(hidden_markov._tokens(pa.array([(word or b"").decode()])).values[0 if word else -1]).view(np.int64))


@pytest.mark.parametrize("known_words", [1 << 20, 50])
def test_scores(corpus, monkeypatch, known_words):
    monkeypatch.setattr(hidden_markov, "KNOWN_WORDS", known_words)
    monkeypatch.setattr(hidden_markov, "CLASSES", 40)
    tokens = lambda t: [*"".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").encode().split(), None]
    rows = corpus.collect()
    count = Counter(w for r in rows if r.doc_id % 3 for w in tokens(r.text))
    size, kinds = sum(count.values()), len(count)
    trained = []
    learn = hidden_markov.baum_welch
    monkeypatch.setattr(hidden_markov, "baum_welch", lambda *a: trained.append(learn(*a)) or trained[0])
    got = {r.doc_id: r for r in score_texts(corpus, F.col("doc_id") % 3 != 0).collect()}
    final = plain_scores({r.doc_id: tokens(r.text) for r in rows}, count, known_words, trained[0])
    for r in rows:
        own = tokens(r.text)
        x = got[r.doc_id]
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(own), sum(count[w] > 0 for w in own), size)
        assert x.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (size + kinds + 1)) for w in own))
        assert x.score == pytest.approx(final[r.doc_id], rel=1e-9)


def test_odd_rows(corpus, monkeypatch):
    monkeypatch.setattr(hidden_markov, "CLASSES", 40)
    docs = corpus.select(F.when(F.col("doc_id") % 5 != 0, F.col("doc_id")).alias("doc_id"), "text", F.lit(1).alias("score"), F.lit("x").alias("row_key"), F.lit(None).alias("word"))
    found = score_texts(docs.union(docs), F.lit(True)).select("doc_id", "n_tokens", F.round("score", 6)).collect()
    assert len(found) == 2 * docs.count()
    assert all(n % 2 == 0 for n in Counter(found).values())


def test_empty_table(corpus):
    assert score_texts(corpus.limit(0), F.lit(True)).collect() == []
    assert score_texts(corpus.where("doc_id < 3"), F.lit(False)).count() == 3
