"""Find toxic documents and the sentences that make them so, by multiple-instance learning.

Labels say only whether a document is toxic.  Each sentence gets a chance of being
toxic from the words in it, and a document is toxic if any sentence is (noisy-or).
Training on the documents' labels so finds the sentences' weights.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_units import ALPHANUMERIC, LOWER, mix, owners, prefix_sums, slices, span_hash, text_bytes, words

#: Labelled documents learned from; a random sample where there are more.
TRAINING_TEXTS = 8000
FEATURE_BITS = 18
STEM_BYTES = 5
STEPS = 300
#: A feature is used if it stands in so many toxic documents, and there so many times as often as in others.
LEAST_TEXTS = 3
LEAST_RATIO = 8
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".!?\n")] = True
_EDGE = 30.0


class Sentences(NamedTuple):
    """Features of every word, twice over (word and stem), by sentence and document."""

    features: np.ndarray  # (words, 2)
    first: np.ndarray  # first word of each sentence
    document: np.ndarray  # of each sentence
    begin: np.ndarray  # bytes of each sentence in its document
    end: np.ndarray


def sentences(column: pa.Array) -> Sentences:
    data, offsets = text_bytes(column)
    low = LOWER[data]
    units = words(low, offsets, ALPHANUMERIC)
    sums = prefix_sums(low.astype(np.uint64) + np.uint64(1))
    stem = span_hash(sums, units.begin, np.minimum(units.begin + STEM_BYTES, units.end)) ^ np.uint64(1)
    features = np.stack([mix(x) >> np.uint64(64 - FEATURE_BITS) for x in (units.values, stem)], axis=1).astype(np.int32)
    document = owners(units.offsets)
    number = np.cumsum(_ENDS[data])[units.begin] if len(data) else units.begin
    new = np.ones(len(document), dtype=bool)
    new[1:] = (document[1:] != document[:-1]) | (number[1:] != number[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(document)) - 1 if len(first) else first
    owner = document[first]
    return Sentences(features, first, owner, units.begin[first] - offsets[owner], units.end[last] - offsets[owner])


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def sentence_scores(self, text: Sentences) -> np.ndarray:
        if not len(text.first):
            return np.empty(0)
        return np.add.reduceat(self.weights[text.features].sum(axis=1), text.first) + self.bias


def document_chances(scores: np.ndarray, document: np.ndarray, count: int) -> np.ndarray:
    """Chance that any sentence of each document is toxic."""
    return -np.expm1(-np.bincount(document, weights=np.logaddexp(0, scores), minlength=count))


def _by_sentence(text: Sentences) -> tuple[np.ndarray, np.ndarray]:
    """The sentence and the number of every feature."""
    lengths = np.diff(np.append(text.first, len(text.features)))
    return np.repeat(np.arange(len(text.first)), 2 * lengths), text.features.ravel()


def _telling(parts: list[tuple[Sentences, np.ndarray]]) -> np.ndarray:
    """Which features stand in several toxic documents and far more often there than elsewhere."""
    size = 1 << FEATURE_BITS
    good, bad = texts = np.zeros((2, size))
    total = np.zeros(2)
    for text, toxic in parts:
        sentence, features = _by_sentence(text)
        each, label = np.divmod(np.unique(text.document[sentence].astype(np.int64) * size + features), size)
        for kind in (0, 1):
            texts[kind] += np.bincount(label[toxic[each] == kind], minlength=size)
            total[kind] += (toxic == kind).sum()
    often = (bad + 0.5) / max(total[1], 1) > LEAST_RATIO * (good + 0.5) / max(total[0], 1)
    return often & (bad >= LEAST_TEXTS)


def fit(parts: list[tuple[Sentences, np.ndarray]]) -> ToxicityModel:
    """Weights of the telling features that make the documents' labels likely, by Adam steps over all documents.

    Each part holds the sentences of some documents and whether each of these is toxic.
    """
    telling = _telling(parts)
    nothing = np.empty(0, dtype=np.int64)
    found, documents, labels = [(nothing, nothing)], [nothing], [nothing.astype(bool)]
    sentences_before = documents_before = 0
    for text, marks in parts:
        sentence, features = _by_sentence(text)
        keep = telling[features]
        found.append((sentence[keep] + sentences_before, features[keep]))
        documents.append(text.document + documents_before)
        labels.append(marks)
        sentences_before += len(text.first)
        documents_before += len(marks)
    sentence, features = map(np.concatenate, zip(*found, strict=True))
    document, toxic = np.concatenate(documents), np.concatenate(labels)
    used, features = np.unique(features, return_inverse=True)
    share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    values = np.append(np.zeros(len(used)), -6.0)  # the last is the bias
    momentum, power = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        scores = np.clip(np.bincount(sentence, weights=values[features], minlength=len(document)) + values[-1], -_EDGE, _EDGE)
        chance = np.clip(document_chances(scores, document, len(toxic)), 1e-9, 1)
        by_sentence = (np.where(toxic, -(1 - chance) / chance, 1.0) * share)[document] / (1 + np.exp(-scores))
        by_feature = np.bincount(features, weights=by_sentence[sentence], minlength=len(used)) + 3e-5 * values[:-1]
        slope = np.append(by_feature, by_sentence.sum())
        momentum = 0.9 * momentum + 0.1 * slope
        power = 0.99 * power + 0.01 * slope**2
        values = values - 0.3 * (momentum / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 3e-3)
    weights = np.zeros(1 << FEATURE_BITS)
    weights[used] = values[:-1]
    return ToxicityModel(weights, float(values[-1]))


def train(docs: DataFrame, toxic: Column, text_column: str = "text", texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from ``texts`` documents at most, a random sample of those with a text and a label."""
    rows = docs.select(F.col(text_column).cast("string").alias("text"), toxic.cast("boolean").alias("toxic")).dropna()
    count = rows.count()
    sample = rows.sample(min(1.0, texts / count), seed=1).toArrow() if count else rows.limit(0).toArrow()
    parts = [part for batch in sample.to_batches() for part in slices(batch, "text")]
    return fit([(sentences(part.column("text")), np.array(part.column("toxic").to_pylist(), dtype=bool)) for part in parts])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``score`` and ``sentences`` for each row.

    ``score`` is the document's chance of being toxic, ``sentences`` holds the sentences that
    are more likely toxic than not.  Null texts and texts without words have score 0
    and no sentences.  Repeated rows are each scored; other columns are not used.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model._replace(weights=model.weights.astype(np.float32)))

    def score(batches):
        known = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                text = sentences(part.column("text"))
                scores = known.sentence_scores(text)
                found: list[list[str]] = [[] for _ in range(part.num_rows)]
                for s in np.flatnonzero(scores >= 0).tolist():
                    whole = part.column("text")[int(text.document[s])].as_py().encode()
                    found[text.document[s]].append(whole[text.begin[s] : text.end[s]].decode())
                chances = document_chances(scores, text.document, part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(chances), pa.array(found, pa.list_(pa.string()))], names=[id_column, "score", "sentences"]
                )

    return rows.mapInArrow(score, f"`{id_column}` {kind}, score double, sentences array<string>")


def toxicity_report(spark, folder: str) -> DataFrame:
    """Toxicity of every stored document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    usable = labels.where(~held_out & F.col("toxic").isNotNull())
    # A sample of TRAINING_TEXTS labels is small at any size of the corpus, so the texts need not be shuffled.
    sample = usable.sample(min(1.0, TRAINING_TEXTS / max(usable.count(), 1)), seed=1)
    model = train(docs.join(F.broadcast(sample), "doc_id"), F.col("toxic") == 1)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences"
    )
