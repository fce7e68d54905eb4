"""Score texts with a hidden Markov language model trained on the corpus.

States emit word classes: each frequent word is a class of its own, and rarer words share
one with those of about the same count, inside which they are told apart by their counts.  Every Baum-Welch
iteration runs over all training texts: each task adds up the expected counts of its
texts, Spark sums them, and the sums give the next parameters.  Texts are then
scored with the exact forward recursion.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_units import LOWER, NOT_SPACE, Units, distinct, owners, signed, slices, text_bytes, words
from tillroll.storage import Workspace

STATES = 8
CLASSES = 1 << 15
#: The first classes are shared: class 0 by the rarest words, each other one by words with up to four times the count of the one before.
SHARED_CLASSES = 16
#: Most frequent words whose class every task knows; all others are of class 0.
KNOWN_WORDS = 1 << 20
ITERATIONS = 6
#: Texts are cut into stretches of so many words for training, not for scoring.
STRETCH = 256
END = np.uint64(0x5E47E4CE0F7E4D05)


def _tokens(column: pa.Array) -> Units:
    """The words of each text in lower case and its end."""
    data, offsets = text_bytes(column)
    units = words(LOWER[data], offsets, NOT_SPACE)
    values = np.insert(units.values, units.offsets[1:], END)
    return Units(values, units.offsets + np.arange(len(units.offsets)), units.begin, units.end)


class Vocabulary(NamedTuple):
    """The classes of the most frequent words, sorted by hash, and what each class holds in the training texts."""

    word: np.ndarray
    cls: np.ndarray
    tokens: np.ndarray
    types: np.ndarray

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 for words without a class of their own) and class of each word."""
        different, index = distinct(values)
        if not len(self.word):
            return np.full(len(values), -1), np.zeros(len(values), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.word, different), len(self.word) - 1)
        cls = np.where(self.word[at] == different, self.cls[at], 0)
        return np.where(cls < SHARED_CLASSES, -1, self.tokens[cls])[index], cls[index]

    def within_class(self) -> np.ndarray:
        """What the logarithm (base 10) of a word's count plus one lacks to that of its share of its class; one unseen word is of class 0."""
        whole = np.maximum(self.tokens + self.types, 1.0)
        whole[0] = self.tokens[0] + self.types[0] + 1
        return np.where(np.arange(len(whole)) < SHARED_CLASSES, -np.log10(whole), 0.0)


class Parameters(NamedTuple):
    start: np.ndarray
    move: np.ndarray  # (from, to)
    emit: np.ndarray  # (class, state)


def forward(classes: np.ndarray, offsets: np.ndarray, model: Parameters) -> np.ndarray:
    """Log-likelihood of each sequence by the scaled forward recursion, all sequences side by side."""
    order, active = _side_by_side(offsets)
    begin = offsets[:-1][order]
    likelihood = np.zeros(len(order))
    state = np.tile(model.start, (len(order), 1))
    for t, n in enumerate(active.tolist()):
        state = (state[:n] @ model.move if t else state[:n]) * model.emit[classes[begin[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        likelihood[:n] += np.log(scale)
    out = np.empty(len(order))
    out[order] = likelihood
    return out


def _side_by_side(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequences from longest to shortest, and how many of them have each place."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    return order, np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")


def expected_counts(classes: np.ndarray, offsets: np.ndarray, model: Parameters) -> Parameters:
    """Expected starts, moves and emissions by the forward and backward recursions."""
    order, active = _side_by_side(offsets)
    ends = np.cumsum(active)
    # First places of all sequences, then second places and so on, so that each step reads and writes one block.
    step = np.repeat(np.arange(len(active)), active)
    classes = classes[offsets[:-1][order][np.arange(len(step)) - (ends - active)[step]] + step]
    blocks = [slice(b - n, b) for b, n in zip(ends.tolist(), active.tolist(), strict=True)]
    emitted = model.emit[classes]
    chance = np.empty_like(emitted)
    ones = np.ones(len(model.start))
    state = np.tile(model.start, (len(order), 1))
    for t, block in enumerate(blocks):
        n = block.stop - block.start
        state = (state[:n] @ model.move if t else state[:n]) * emitted[block]
        scale = 1 / (state @ ones)[:, None]
        state *= scale
        emitted[block] *= scale
        chance[block] = state
    move = np.zeros_like(model.move)
    back = np.ones((len(order), len(model.start)))
    for block, following in zip(blocks[-2::-1], blocks[:0:-1], strict=True):
        n = following.stop - following.start
        after = emitted[following] * back[:n]
        chance[following] *= back[:n]
        move += chance[block][:n].T @ after
        back[:n] = after @ model.move.T
    if blocks:
        chance[blocks[0]] *= back[: active[0]]
    start = chance[: active[0] if blocks else 0].sum(axis=0)
    emit = np.stack([np.bincount(classes, weights=x, minlength=len(model.emit)) for x in chance.T], axis=1)
    return Parameters(start, move * model.move, emit)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` for every different token of ``docs`` (text)."""

    def count(batches):
        for batch in batches:
            for rows in slices(batch, "text"):
                values, index = distinct(_tokens(rows.column("text")).values)
                yield pa.RecordBatch.from_arrays([pa.array(signed(values)), pa.array(np.bincount(index))], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Classes for the words counted in ``counts`` (word, n).

    How many words have about which count tells from which count on words are known and have classes of their own.
    """
    level = F.floor(32 * F.log2("n")).cast("int")
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("tokens")).toPandas().sort_values("level", ascending=False)
    from_top = levels["words"].cumsum()
    least = lambda limit: int(levels["level"][from_top <= limit].min()) if (from_top <= limit).any() else 1 << 20
    top = counts.where(level >= least(KNOWN_WORDS)).select("word", "n", (level >= least(CLASSES - SHARED_CLASSES)).cast("int").alias("own")).toArrow()
    word, count, own = (np.asarray(top.column(c).combine_chunks()) for c in ("word", "n", "own"))
    order = np.lexsort((word, -count))
    word, count, own = word[order], count[order], own[order] == 1
    cls = np.minimum(np.log2(np.maximum(count, 1)) // 2 + 1, SHARED_CLASSES - 1).astype(np.int64)
    cls[own] = SHARED_CLASSES + np.arange(own.sum())
    tokens = np.bincount(cls, weights=count, minlength=CLASSES).astype(np.int64)
    types = np.bincount(cls, minlength=CLASSES)
    tokens[0], types[0] = levels["tokens"].sum() - count.sum(), levels["words"].sum() - len(count)
    word = word.view(np.uint64)
    order = np.argsort(word)
    return Vocabulary(word[order], cls[order], tokens, types)


def word_classes(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """``classes`` (32-bit integers) of the tokens of each stretch of the texts in ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def classify(batches):
        for batch in batches:
            for rows in slices(batch, "text"):
                tokens = _tokens(rows.column("text"))
                place = np.arange(len(tokens.values)) - tokens.offsets[:-1][owners(tokens.offsets)]
                cuts = np.append(np.flatnonzero(place % STRETCH == 0), len(tokens.values)).astype(np.int32)
                classes = shared.value.find(tokens.values)[1].astype(np.int32)
                stretches = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(4 * cuts), pa.py_buffer(classes)])
                yield pa.RecordBatch.from_arrays([stretches], names=["classes"])

    return docs.select("text").mapInArrow(classify, "classes binary")


def first_parameters(weight: np.ndarray) -> Parameters:
    """Where training begins: states that differ at random and mostly stay; ``weight`` counts each class."""
    emit = (weight[:, None] + 1) * np.random.default_rng(1).uniform(0.5, 1.5, (len(weight), STATES))
    move = np.full((STATES, STATES), 0.02 / STATES) + 0.98 * np.eye(STATES)
    return Parameters(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0))


def next_parameters(total: Parameters, weight: np.ndarray) -> Parameters:
    """Shares of the expected counts, with a little added so that nothing is impossible."""
    start, move, emit = total.start + 1, total.move + 0.1, total.emit + 50 * ((weight + 1) / (weight + 1).sum())[:, None]
    return Parameters(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def baum_welch(docs: DataFrame, known: Vocabulary, iterations: int = ITERATIONS) -> Parameters:
    """Train on ``docs`` (text); each iteration adds up the expected counts of all of them."""
    spark = docs.sparkSession
    work = Workspace(spark, "word-classes")
    stretches = work.stored(word_classes(docs, known), "classes")
    weight = known.tokens.astype(np.float64)
    model = first_parameters(weight)
    columns = [f"s{k}" for k in range(STATES)]
    for _ in range(iterations):
        sent = spark.sparkContext.broadcast(model)

        def expect(batches, sent=sent):
            sums = None
            for batch in batches:
                for rows in slices(batch, "classes"):
                    data, offsets = text_bytes(rows.column("classes"))
                    found = expected_counts(data.view(np.int32), offsets // 4, sent.value)
                    sums = found if sums is None else Parameters(*(a + b for a, b in zip(sums, found, strict=True)))
            if sums is not None:
                whole = np.concatenate([sums.start[None], sums.move, sums.emit])
                rows = np.flatnonzero(whole.sum(axis=1) > 0)
                yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(np.ascontiguousarray(whole[rows, k])) for k in range(STATES))], names=["row", *columns])

        counted = stretches.mapInArrow(expect, "row long, " + ", ".join(f"{c} double" for c in columns))
        found = counted.groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
        whole = np.zeros((1 + STATES + len(weight), STATES))
        whole[found["row"].to_numpy(dtype=np.int64)] = found[columns].to_numpy()
        model = next_parameters(Parameters(whole[0], whole[1 : 1 + STATES], whole[1 + STATES :]), weight)
    work.delete()
    return model


def score_texts(docs: DataFrame, in_training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log-probabilities (base 10) of all texts under a model of those rows where ``in_training`` holds.

    Returns ``id_column``, ``in_training``, ``n_tokens``, ``n_known`` (tokens that
    training texts have), ``train_tokens``, ``base_score`` (by each token's count plus one) and
    ``score`` (by the hidden Markov model).  A text's tokens are its words (anything but space and 0x09 to 0x0D, A-Z
    in lower case) and one end, so null and empty texts have the end alone.  Rows that repeat another's
    id and text are scored alike, each in a row of its own.  Other columns are not used.
    """
    rows = docs.select(
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("row_key"),
        F.col(id_column).alias("id"),
        F.coalesce(in_training, F.lit(False)).alias("in_training"),
        F.col(text_column).cast("string").alias("text"),
    )
    training = rows.where("in_training")
    work = Workspace(docs.sparkSession, "language-model")
    counts = work.stored(count_words(training), "words")
    known = vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast((known, baum_welch(training, known)))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["row_key", "id", "in_training", "n_tokens", "n_known", "base", "score", "rare", "times"]

    def score(batches):
        known, model = shared.value
        within_class = known.within_class()
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = _tokens(part.column("text"))
                count, cls = known.find(tokens.values)
                owner, n = owners(tokens.offsets), part.num_rows
                found = count >= 0
                logs = np.log10(np.maximum(count, 0) + 1.0)
                add = lambda x, n=n, owner=owner: np.bincount(owner, weights=x, minlength=n)
                likelihood = forward(cls, tokens.offsets, model) / np.log(10)
                within = add(within_class[cls])
                rare, times, cut = _other_words(tokens.values[~found], owner[~found], n)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in names[:3]),
                        pa.array(np.diff(tokens.offsets)),
                        pa.array(add(found).astype(np.int64)),
                        pa.array(add(logs)),
                        pa.array(likelihood + within),
                        pa.ListArray.from_arrays(cut, pa.array(signed(rare))),
                        pa.ListArray.from_arrays(cut, pa.array(times)),
                    ],
                    names=names,
                )

    scored = work.stored(
        rows.mapInArrow(
            score,
            f"row_key long, id {kind}, in_training boolean, n_tokens long, n_known long, base double, score double, rare array<long>, times array<long>",
        ),
        "scores",
    )
    asked = scored.dropDuplicates(["row_key"]).select("row_key", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row_key", F.col("x.rare").alias("word"), "x.times")
    more = (
        asked.join(counts, "word")
        .groupBy("row_key")
        .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more"))
    )
    more_logs = F.coalesce("more", F.lit(0.0))
    tokens, types = int(known.tokens.sum()), int(known.types.sum())
    scores = scored.join(more, "row_key", "left").select(
        F.col("id").alias(id_column),
        "in_training",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more_logs - F.col("n_tokens") * F.log10(F.lit(float(tokens + types + 1)))).alias("base_score"),
        (F.col("score") + more_logs).alias("score"),
    )
    return work.result(scores)


def _other_words(values: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different words of each text with how often they stand there, and where each text's begin."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    head = np.flatnonzero(new)
    times = np.diff(np.append(head, len(values)))
    return values[head], times, np.searchsorted(owner[head], np.arange(count + 1)).astype(np.int32)


def language_model_report(spark, folder: str) -> DataFrame:
    """Score every stored document, training on six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
