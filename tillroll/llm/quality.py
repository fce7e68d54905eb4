"""Score document quality by co-training two classifiers.

One classifier reads the text (frequencies of byte pairs), the other only facts about
the page: source, language, length, and how its lines, words and characters are
made up.  In each round, each labels the unlabelled documents that it is surest of,
and the other learns from them.  The final score joins both, each calibrated on
labelled documents that neither has learned from.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_units import NOT_SPACE, mix, owners, slices, text_bytes, words

#: Labelled documents learned from; a random sample where there are more.
TRAINING_TEXTS = 4000
ROUNDS = 5
#: Unlabelled documents that each classifier labels in a round: the surest of all, if their chance is at least so high.
LABELLED_AT_ONCE = 400
CONFIDENCE = 0.9
PAIRS = 1024
HASHED = 64
FACTS = 10
STEPS = 200

#: The place in the text view of each pair of bytes, the first one times 256 plus the second.
PAIR_PLACE = (np.arange(256)[:, None] * 31 + np.arange(256) * 57).ravel() % PAIRS
#: What each byte is for the page view.
LINE_END, SPACE, UPPER, LETTER, DIGIT, SIGN, KINDS = range(7)
BYTE_KIND = np.where(NOT_SPACE, SIGN, SPACE)
BYTE_KIND[ord("\n")] = LINE_END
BYTE_KIND[ord("A") : ord("Z") + 1] = UPPER
BYTE_KIND[ord("a") : ord("z") + 1] = BYTE_KIND[128:] = LETTER
BYTE_KIND[ord("0") : ord("9") + 1] = DIGIT


def text_view(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs in each text."""
    n = len(offsets) - 1
    place = PAIR_PLACE[data[:-1].astype(np.uint16) << 8 | data[1:]]
    place += owners(offsets)[:-1] * PAIRS
    across = offsets[1:-1] - 1
    place[across[(across >= 0) & (across < len(place))]] = n * PAIRS  # no pair crosses texts
    counts = np.bincount(place, minlength=n * PAIRS + 1)[:-1].reshape(n, PAIRS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def page_view(data: np.ndarray, offsets: np.ndarray, sources: list, languages: list) -> np.ndarray:
    """Facts about each page that say nothing of its wording; a missing source or language is a value of its own."""
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    units = words(data, offsets, NOT_SPACE)
    count = np.maximum(np.diff(units.offsets), 1)
    word_owner = owners(units.offsets)
    keys = units.values + mix(word_owner.astype(np.uint64))
    order = np.argsort(keys)
    repeats = order[1:][np.diff(keys[order]) == 0]
    repeated = np.bincount(word_owner[repeats], minlength=n) / count
    kinds = np.bincount(owners(offsets) * KINDS + BYTE_KIND[data], minlength=n * KINDS).reshape(n, KINDS)
    share = lambda *some: kinds[:, some].sum(axis=1) / size
    facts = [np.log(size) / 10, np.log(count) / 10, size / count / 20, 20 * share(LINE_END), 2 * share(UPPER), share(UPPER, LETTER)]
    facts += [5 * share(DIGIT), 5 * share(SIGN), repeated, np.diff(offsets) == 0]
    hashed = np.zeros((n, HASHED))
    for k, values in enumerate((sources, languages)):
        slot = [(sum(map(ord, v)) * 7 + len(v)) % (HASHED // 2) if v is not None else 0 for v in values]
        hashed[np.arange(n), np.array(slot, dtype=np.int64) + k * HASHED // 2] = 0.3
    return np.concatenate([np.stack(facts, axis=1), hashed], axis=1).astype(np.float32)


class Linear(NamedTuple):
    weights: np.ndarray
    bias: float
    mean: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def logits(self, view: np.ndarray) -> np.ndarray:
        return self.scale * ((view - self.mean) @ self.weights + self.bias) + self.shift


def fit_linear(view: np.ndarray, good: np.ndarray) -> Linear:
    """Logistic regression in which both classes weigh the same."""
    mean = view.mean(axis=0) if len(view) else np.zeros(view.shape[1])
    x, share = view - mean, np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))
    values, momentum, power = (np.zeros(view.shape[1] + 1) for _ in range(3))
    for step in range(1, STEPS + 1):
        off = (1 / (1 + np.exp(-np.clip(x @ values[:-1] + values[-1], -30, 30))) - good) * share
        slope = np.append(off @ x + 1e-4 * values[:-1], off.sum())
        momentum, power = 0.9 * momentum + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        values = values - 0.2 * momentum / (1 - 0.9**step) / (np.sqrt(power / (1 - 0.99**step)) + 1e-4)
    return Linear(values[:-1], float(values[-1]), mean)


def calibrated(model: Linear, view: np.ndarray, good: np.ndarray) -> Linear:
    """Scale and shift the logits so that they are chances on documents held back."""
    if not len(good) or good.all() or not good.any():
        return model
    line = fit_linear(model.logits(view)[:, None] / 10, good)
    return model._replace(scale=float(line.weights[0]) / 10, shift=float(line.bias - line.mean[0] * line.weights[0]))


def co_train(views: list[np.ndarray], good: np.ndarray, surest: Callable, rounds: int = ROUNDS) -> list[Linear]:
    """Both classifiers after ``rounds`` exchanges of the surest pseudo-labels.

    ``surest(models, bad, fine)`` gives, for each classifier, both views and the labels of
    the unlabelled documents that it is surest of, at most ``bad`` and ``fine`` of each class.
    """
    held = np.arange(len(good)) % 5 == 0
    learned = [(v[~held], good[~held]) for v in views]
    fit = lambda: [calibrated(fit_linear(*x), v[held], good[held]) for x, v in zip(learned, views, strict=True)]
    models = fit()
    if not len(good) or good.all() or not good.any():
        return models
    # In the proportion that the labels have.
    bad = min(max(1, int(LABELLED_AT_ONCE * (1 - good.mean()))), LABELLED_AT_ONCE - 1)
    for _ in range(rounds):
        for k, (found, labels) in enumerate(surest(models, bad, LABELLED_AT_ONCE - bad)):
            other = 1 - k
            learned[other] = tuple(np.concatenate(x) for x in zip(learned[other], (found[other], labels), strict=True))
        models = fit()
    return models


def _views(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    column = rows.column("text")
    data, offsets = text_bytes(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    return [text_view(data, offsets), page_view(data, offsets, rows.column("source").to_pylist(), rows.column("lang").to_pylist())]


def _collected_views(rows: DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Both views, the labels and the keys of a few rows; the views are made where the texts are."""

    def view(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                both = [pa.array([x.tobytes() for x in v], pa.binary()) for v in _views(part)]
                yield pa.RecordBatch.from_arrays([*both, part.column("good"), part.column("key")], names=["text", "page", "good", "key"])

    found = rows.mapInArrow(view, "text binary, page binary, good boolean, key long").toArrow()
    matrix = lambda c, width: np.frombuffer(b"".join(found.column(c).to_pylist()), np.float32).reshape(-1, width)
    views = [matrix("text", PAIRS), matrix("page", FACTS + HASHED)]
    return views, np.array(found.column("good").to_pylist(), dtype=bool), np.array(found.column("key").to_pylist(), dtype=np.int64)


def _ends(keys: np.ndarray, logits: np.ndarray, bad: int, fine: int) -> tuple[np.ndarray, np.ndarray]:
    """The different keys with the lowest and highest logits, as far as these are sure, from lowest to highest."""
    keys, first = np.unique(keys, return_index=True)
    order = np.argsort(logits[first], kind="stable")
    keys, logits = keys[order], logits[first][order]
    sure, rank = np.log(CONFIDENCE / (1 - CONFIDENCE)), np.arange(len(keys))
    keep = ((logits <= -sure) & (rank < bad)) | ((logits >= sure) & (rank >= len(keys) - fine))
    return keys[keep], logits[keep]


def surest_keys(pool: DataFrame, models: list[Linear], taken: np.ndarray, bad: int, fine: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each classifier, keys and logits of the rows of the whole ``pool`` that it is surest of, without those ``taken``."""
    shared = pool.sparkSession.sparkContext.broadcast((models, taken))

    def pick(batches):
        models, taken = shared.value
        best = [(np.empty(0, np.int64), np.empty(0)) for _ in models]
        for batch in batches:
            for part in slices(batch, "text"):
                for a in range(0, part.num_rows, 4096):
                    some = part.slice(a, 4096)
                    keys = np.asarray(some.column("key"))
                    new = ~np.isin(keys, taken)
                    for k, (model, view) in enumerate(zip(models, _views(some), strict=True)):
                        both = zip(best[k], (keys[new], model.logits(view)[new]), strict=True)
                        best[k] = _ends(*map(np.concatenate, both), bad, fine)
        for k, (keys, logits) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), k)), pa.array(keys), pa.array(logits)], names=["model", "key", "logit"])

    found = pool.mapInArrow(pick, "model long, key long, logit double").toPandas()
    return [_ends(x["key"].to_numpy(), x["logit"].to_numpy(), bad, fine) for x in (found[found["model"] == k] for k in range(len(models)))]


def _read(docs: DataFrame, text_column: str) -> list[Column]:
    given = [F.col(c) if c in docs.columns else F.lit(None) for c in ("source", "lang")]
    return [F.col(text_column).cast("string").alias("text"), given[0].cast("string").alias("source"), given[1].cast("string").alias("lang")]


def train(docs: DataFrame, good: Column, text_column: str = "text") -> list[Linear]:
    """Learn from the rows for which ``good`` is true or false, or a sample of them, and from all for which it is null, the unlabelled ones."""
    rows = docs.select(*_read(docs, text_column), good.cast("boolean").alias("good"))
    rows = rows.withColumn("key", F.xxhash64("text", "source", "lang"))  # equal documents count once
    labelled, pool = rows.where("good is not null"), rows.where("good is null")
    views, labels, taken = _collected_views(labelled.sample(min(1.0, TRAINING_TEXTS / max(labelled.count(), 1)), seed=1))

    def surest(models: list[Linear], bad: int, fine: int) -> list[tuple[list[np.ndarray], np.ndarray]]:
        nonlocal taken
        found = surest_keys(pool, models, taken, bad, fine)
        wanted = np.unique(np.concatenate([keys for keys, _ in found]))
        taken = np.concatenate([taken, wanted])
        chosen = docs.sparkSession.createDataFrame([(k,) for k in wanted.tolist()], "key long")
        both, _, keys = _collected_views(pool.join(F.broadcast(chosen), "key").dropDuplicates(["key"]))
        order = np.argsort(keys)
        at = [order[np.searchsorted(keys[order], mine)] for mine, _ in found]
        return [([v[i] for v in both], logits > 0) for i, (_, logits) in zip(at, found, strict=True)]

    return co_train(views, labels, surest)


def score_quality(docs: DataFrame, models: list[Linear], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``text_score``, ``page_score`` and ``score`` (0 to 1, higher is better) for each row.

    The columns ``source`` and ``lang`` are used if they are there.  Null texts count as
    empty.  Repeated rows are each scored; other columns are not used.
    """
    rows = docs.select(F.col(id_column).alias("id"), *_read(docs, text_column))
    kind = rows.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches):
        chance = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
        for batch in batches:
            for part in slices(batch, "text"):
                for a in range(0, part.num_rows, 4096):
                    some = part.slice(a, 4096)
                    text, page = (m.logits(v) for m, v in zip(shared.value, _views(some), strict=True))
                    values = [pa.array(chance(x).astype(np.float64)) for x in (text, page, text + page)]
                    yield pa.RecordBatch.from_arrays([some.column("id"), *values], names=[id_column, "text_score", "page_score", "score"])

    return rows.mapInArrow(score, f"`{id_column}` {kind}, text_score double, page_score double, score double")


def with_labels(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``docs`` with the column ``good`` of ``marks`` (doc_id, good), null for those without a label.

    Of many labels a sample is taken, which is small at any size of the corpus; so it is broadcast and the texts are not shuffled.
    """
    labelled = marks.sample(min(1.0, TRAINING_TEXTS / max(marks.count(), 1)), seed=1)
    return docs.join(F.broadcast(labelled.select("doc_id", "good")), "doc_id", "left")


def quality_report(spark, folder: str) -> DataFrame:
    """Quality of every stored document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    learned = with_labels(docs, labels.where(~held_out & F.col("good").isNotNull()))
    return score_quality(docs, train(learned, F.col("good"))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_score", "page_score"
    )
