"""Packing: every token in exactly one place, and sequences nearly as few as can be."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.packing import TOKENIZER_FILE, WordTokenizer, pack_documents, plan_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.mark.parametrize("capacity", [4096, 100])
def test_pieces_hold_all_tokens(spark, corpus, capacity):
    extra = spark.createDataFrame(
        [(5000, "It's DON'T stop… <|endoftext|> 12,3 é İstanbul ΣΑΣ ́x\x00y"), (5001, "a"), (5001, "a"), (5002, "End<|endoftext|>of <|ENDOFTEXT|> <|endofText|>"), (5003, "<|endoftext|>"), (None, "no id")],
        "doc_id long, text string",
    )
    docs = corpus.select("doc_id", "text").union(extra).withColumns({"length": F.lit("clash"), "piece": F.lit(1), "ids": F.lit(None)})
    tokenizer = Tokenizer.from_file(PATH)
    expected = []
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start : start + capacity]
            expected.append((r.doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    got = pack_documents(docs, PATH, capacity=capacity).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(expected, key=repr)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= -(-sum(r.length for r in got) // capacity) * 1.02 + 1


def test_signs_after_words_are_encoded_once():
    names = [f"{a}{b}" for a in ("river", "stone", "café") for b in ("", "s", "bed", "side")]
    signs = [",", ".", ";", "!?", "'s", "-", "9"]
    text = " ".join(n + s for n in names for s in signs)
    mine, whole = WordTokenizer(PATH), Tokenizer.from_file(PATH)
    assert mine.encode(pa.array([text]))[0].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 1]
    assert len(mine.slot) == len(names) + len(signs)


def test_words_and_signs_in_any_order():
    rng = random.Random(2)
    parts = ["a", "s", "re", "B", "é", "É", "e\u0301", "×", "÷", "ß", "İ", "Σ", "ž", "漢", "€", "\u0338", "1", "²", "'", "’", ".", "=", "<", "|", "-", " ", "\n", "\u00a0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    ids, offsets = WordTokenizer(PATH).encode(pa.array(texts))
    whole = Tokenizer.from_file(PATH)
    for text, a, b in zip(texts, offsets.tolist(), offsets[1:].tolist()):
        assert ids[a:b].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 1], text


def test_plan_fills_sequences():
    rng = random.Random(1)
    for capacity in (10, 57, 4096):
        counts = {}
        for _ in range(3000):
            n = min(capacity, int(rng.lognormvariate(0, 1) * capacity / 8) + 1)
            counts[n] = counts.get(n, 0) + 1
        plan = plan_sequences(counts, capacity)
        for length, n in counts.items():
            mine = [p for p in plan if p[0] == length]
            assert mine[0][1] == 0 and mine[-1][2] == n
            assert all(a[2] == b[1] for a, b in zip(mine, mine[1:]))
        most = max(s + (b - a) // n for _, a, b, n, s, _ in plan)
        assert most <= -(-sum(k * v for k, v in counts.items()) // capacity) + 2


def test_empty_table(corpus):
    assert pack_documents(corpus.limit(0), PATH).collect() == []
