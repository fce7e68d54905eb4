"""Repeated strings and passages against plain counting of every window."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import passage_dedup, suffix_dedup
from tillroll.llm.passage_dedup import _sorted_counts, drop_repeated_passages
from tillroll.llm.repeated_spans import Windowing, repeated_spans, with_row_key, with_spans
from tillroll.llm.suffix_dedup import common_prefixes, drop_repeated_strings, suffix_array


def plain(rows, width, split, join):
    units = [split(t or "") for t in rows]
    seen = Counter(tuple(u[i : i + width]) if isinstance(u, list) else u[i : i + width] for u in units for i in range(len(u) - width + 1))
    out = []
    for u in units:
        gone = np.zeros(len(u), dtype=bool)
        for i in range(len(u) - width + 1):
            if seen[tuple(u[i : i + width]) if isinstance(u, list) else u[i : i + width]] > 1:
                gone[i : i + width] = True
        spans = int(np.sum(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
        out.append((len(u), int(gone.sum()), spans, join([x for x, g in zip(u, gone, strict=True) if not g])))
    return out


def check_passages(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected = plain([t for _, t in rows], 35, lambda t: t.encode().split(), lambda w: b" ".join(w).decode())
    got = sorted((tuple(r) for r in drop_repeated_passages(docs).collect()), key=repr)
    assert got == sorted(((i, n, g, k) for (i, _), (n, g, _, k) in zip(rows, expected, strict=True)), key=repr)
    assert any(r[2] for r in got)


def check_strings(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected = plain([t for _, t in rows], 200, str.encode, bytes)
    got = sorted(((*r[:4], hashlib.sha256(r.kept).hexdigest()) for r in drop_repeated_strings(docs).collect()), key=repr)
    assert got == sorted(((i, n, g, s, hashlib.sha256(k).hexdigest()) for (i, _), (n, g, s, k) in zip(rows, expected, strict=True)), key=repr)
    assert any(r[2] for r in got)


def test_passages(corpus):
    check_passages(corpus)


def test_strings(corpus):
    check_strings(corpus)


def test_groups_larger_than_a_part(corpus, monkeypatch):
    """One group of texts spread over many parts gives the same result."""
    monkeypatch.setattr(passage_dedup, "PART_BYTES", 700)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 700)
    check_passages(corpus)
    check_strings(corpus)


def test_repeated_rows_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, 1), (1, text, 2), (None, "a b", 3), (2, None, 4)], "doc_id long, text string, row_key long")
    got = sorted((tuple(r) for r in drop_repeated_passages(docs).collect()), key=repr)
    assert got == [(1, 50, 50, ""), (1, 50, 50, ""), (2, 0, 0, ""), (None, 2, 0, "a b")]


@pytest.mark.parametrize("operator", [drop_repeated_passages, drop_repeated_strings])
def test_empty_table(corpus, operator):
    assert operator(corpus.limit(0)).collect() == []


def test_suffix_array_and_prefixes():
    rng = np.random.default_rng(1)
    for text in (rng.integers(97, 99, 3000), np.tile([97, 98, 97], 500), np.full(400, 97), np.array([97])):
        text = text.astype(np.uint8)
        raw = text.tobytes()
        order = suffix_array(text, len(text))
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = common_prefixes(text, order, 50)
        for k in range(1, len(raw)):
            a, b = raw[order[k - 1] :], raw[order[k] :]
            same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared[k] == min(same, 50)


def test_work_grows_with_equal_rows_not_with_their_square(spark):
    words = " ".join(f"w{i}" for i in range(400))  # made up
    attached = []
    for n in (10, 40):
        rows = spark.createDataFrame([(1, words)] * n, "doc_id long, text string")
        keyed = with_row_key(rows, "doc_id", "text")
        spans = repeated_spans(keyed.select("row_key", "text"), Windowing(True, 35, 8), _sorted_counts, 100_000)
        attached.append(with_spans(keyed, spans).agg(F.sum(F.size("first"))).first()[0])
        assert {r.n_removed for r in drop_repeated_passages(rows).collect()} == {400}
    assert attached[1] == 4 * attached[0]
