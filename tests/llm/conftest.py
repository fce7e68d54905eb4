"""Small corpora for the text operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents with copies, edited copies, shared passages, odd white space, nulls, empty and very long texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéüñ", k=rng.randint(1, 7))) for _ in range(900)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage = " ".join(words(60))
    texts = [" ".join(words(rng.randint(1, 300))) for _ in range(60)]
    texts += texts[:8] + texts[:2] * 5
    for t in texts[10:25]:
        w = t.split()
        w[rng.randrange(len(w))] = "Edited"
        texts.append(" ".join(w))
    for t in texts[30:40]:
        texts.append(t[: len(t) // 2] + "\n\t " + passage + "  " + t[len(t) // 2 :])
    texts += [None, "", "  \n", "one", "ONE", "same " * 5000, "same " * 100, "x" * 3000, "y", "\u0085   a b", " ".join(words(40_000))]
    return spark.createDataFrame(
        [(i, t, "xx", None if i % 7 else "s", len(t or "")) for i, t in enumerate(texts)], DOCS_SCHEMA
    ).repartition(5)
