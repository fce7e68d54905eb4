"""Tell the language of texts by interpolated Kneser-Ney character models.

Each language has counts of runs of one to four letters, held as sorted arrays of
packed runs, which are looked up by binary search.  A text gets the language with the
lowest cross-entropy for each letter.  Texts that fit even that language much worse
than its own held-back texts do are rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_units import distinct, slices, text_bytes

UNKNOWN = "und"
ORDER = 4
#: Labelled texts learned from for each language; a random sample where there are more.
TRAINING_TEXTS = 1500
#: One sampled text in so many is held back to measure how well a language's own texts fit.
CALIBRATION = 5
_BITS = 16
_DISCOUNT = 0.75
_STEADY = 400


class Letters(NamedTuple):
    """The letters of several texts in lower case; anything between two words is one space."""

    codes: np.ndarray
    offsets: np.ndarray
    count: np.ndarray  # letters in each text


def letter_table() -> np.ndarray:
    """16-bit code of each character: its lower case, or 32 if it is no letter."""
    table = np.full(0x110000, 32, dtype=np.uint16)
    for c in filter(lambda c: chr(c).isalpha(), range(0x110000)):
        low = ord(chr(c).lower()[0])
        table[c] = low if low < 1 << _BITS else 0x8000 | low & 0x7FFF
    return table


def letters(column: pa.Array, table: np.ndarray) -> Letters:
    data, offsets = text_bytes(column)
    starts = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    codes = table[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    offsets = starts[offsets]
    keep = codes != 32
    found = np.append(0, np.cumsum(keep))
    count = found[offsets[1:]] - found[offsets[:-1]]
    keep[:-1] |= codes[1:] != 32  # of several spaces the last stays
    return Letters(codes[keep], np.append(0, np.cumsum(keep))[offsets], count)


def runs(text: Letters) -> np.ndarray:
    """The run of ``ORDER`` letters that ends at each letter, packed; spaces stand before a text."""
    codes = text.codes.astype(np.uint64)
    packed = codes.copy()
    place = np.arange(len(codes)) - np.repeat(text.offsets[:-1], np.diff(text.offsets))
    for k in range(1, ORDER):
        before = np.full(len(codes), 32, dtype=np.uint64)
        before[k:] = codes[: len(codes) - k]
        before[place < k] = 32
        packed |= before << np.uint64(_BITS * k)
    return packed


class Counts(NamedTuple):
    """One order of one language's model."""

    run: np.ndarray  # sorted
    times: np.ndarray
    context: np.ndarray  # sorted
    total: np.ndarray
    kinds: np.ndarray


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def fit_language(run: np.ndarray, times: np.ndarray) -> list[Counts]:
    """Counts for all orders from the counts of the longest runs; shorter ones count the letters before them."""
    out = []
    for order in range(ORDER, 0, -1):
        context, group = np.unique(run >> np.uint64(_BITS), return_inverse=True)
        out.append(Counts(run, times, context, np.bincount(group, weights=times), np.bincount(group)))
        if order > 1:
            run, times = np.unique(run & np.uint64((1 << _BITS * (order - 1)) - 1), return_counts=True)
    return out[::-1]


def log_probabilities(model: list[Counts], run: np.ndarray) -> np.ndarray:
    """Natural logarithm of the last letter's probability after the others of each run."""
    chance = np.full(len(run), 1.0 / (len(model[0].run) + 1))
    for order, counts in enumerate(model, 1):
        part = run & np.uint64((1 << _BITS * order) - 1)
        before = part >> np.uint64(_BITS)
        total = _look_up(counts.context, counts.total, before)
        kinds = _look_up(counts.context, counts.kinds, before)
        times = _look_up(counts.run, counts.times, part)
        seen = (np.maximum(times - _DISCOUNT, 0) + _DISCOUNT * kinds * chance) / np.maximum(total, 1)
        chance = np.where(total > 0, seen, chance)
    return np.log(chance)


class LanguageModel(NamedTuple):
    languages: list[str]
    counts: list[list[Counts]]
    usual: np.ndarray  # cross-entropy of each language's own texts
    spread: np.ndarray  # its deviation, for a text of one letter
    limit: float  # deviations beyond which a text is rejected

    def cross_entropy(self, text: Letters) -> np.ndarray:
        """Mean negative log-probability of each text's letters under each language."""
        different, index = distinct(runs(text))
        ends, full = text.offsets, np.flatnonzero(np.diff(text.offsets) > 0)
        out = np.zeros((len(ends) - 1, len(self.languages)))
        for k, model in enumerate(self.counts):
            if len(full):
                out[full, k] = np.add.reduceat(-log_probabilities(model, different)[index], ends[:-1][full]) / np.diff(ends)[full]
        return out

    def deviation(self, entropy: np.ndarray, best: np.ndarray, count: np.ndarray) -> np.ndarray:
        return (entropy - self.usual[best]) / self.spread[best] * np.sqrt(np.minimum(count, _STEADY))


def train(docs: DataFrame, label_column: str = "lang", text_column: str = "text", texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn every language that labels a text, from ``texts`` of its texts at most (a random sample)."""
    rows = docs.select(F.col(label_column).cast("string").alias("label"), F.col(text_column).cast("string").alias("text")).dropna()
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    sample = rows.sampleBy("label", {k: min(1.0, texts / n) for k, n in sizes.items()}, seed=1).withColumn(
        "held", F.rand(2) < 1 / CALIBRATION
    )

    def count(batches):
        table = letter_table()
        for batch in batches:
            for rows in slices(batch, "text"):
                names = rows.column("label").to_pylist()
                text = letters(rows.column("text"), table)
                packed, owner = runs(text), np.repeat(np.arange(rows.num_rows), np.diff(text.offsets))
                for name in set(names):
                    mine = np.array([n == name for n in names])[owner]
                    run, times = np.unique(packed[mine], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(run), pa.string()), pa.array(run.view(np.int64)), pa.array(times)], names=["label", "run", "n"]
                    )

    counted = sample.where("not held").select("label", "text").mapInArrow(count, "label string, run long, n long")
    found = counted.groupBy("label", "run").agg(F.sum("n").alias("n")).toPandas()
    languages, counts = [], []
    for name, part in found.groupby("label"):
        run = part["run"].to_numpy().view(np.uint64)
        order = np.argsort(run)
        languages.append(str(name))
        counts.append(fit_language(run[order], part["n"].to_numpy(dtype=np.float64)[order]))
    n = len(languages)
    model = LanguageModel(languages, counts, np.zeros(n), np.ones(n), np.inf)
    return _calibrated(model, sample.where("held"))


def _calibrated(model: LanguageModel, held: DataFrame) -> LanguageModel:
    if not model.languages:
        return model
    own = _scored(held, model, ["label"]).where("label = best").select("label", "entropy", "count").toPandas()
    usual, spread, most = model.usual.copy(), model.spread.copy(), 1.0
    for k, name in enumerate(model.languages):
        mine = own[own["label"] == name]
        if len(mine) > 1:
            usual[k] = np.median(mine["entropy"])
            apart = (mine["entropy"] - usual[k]) * np.sqrt(np.minimum(mine["count"], _STEADY))
            spread[k] = max(float(np.sqrt(np.mean(apart**2))), 1e-6)
            most = max(most, float(apart.max()) / spread[k])
        else:
            usual[k] = np.inf  # too little is known to reject a text
    return model._replace(usual=usual, spread=spread, limit=1.5 * most)


def _scored(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)

    def score(batches):
        known, table = shared.value, letter_table()
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for rows in slices(batch, "text"):
                text = letters(rows.column("text"), table)
                entropy = known.cross_entropy(text) if known.languages else np.zeros((rows.num_rows, 1))
                best = entropy.argmin(axis=1)
                least = entropy[np.arange(len(best)), best]
                sure = 1 / np.exp((least[:, None] - entropy) * np.minimum(text.count, 50)[:, None]).sum(axis=1)
                fits = np.ones(len(best), dtype=bool)
                if known.languages:
                    fits = known.deviation(least, best, text.count) <= known.limit
                none = (text.count == 0) | (not known.languages)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows.column(c) for c in keep),
                        pa.array(names[np.where(none, len(names) - 1, best)], pa.string()),
                        pa.array(np.where(none, 0.0, sure)),
                        pa.array(least),
                        pa.array(text.count),
                        pa.array(fits & ~none),
                    ],
                    names=[*keep, "best", "score", "entropy", "count", "accepted"],
                )

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(score, f"{kinds}, best string, score double, entropy double, count long, accepted boolean")


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", with_text: bool = False
) -> DataFrame:
    """``id_column``, ``lang_pred``, ``score`` (0 to 1), ``accepted`` for each row, and its ``text`` if asked for.

    Only the text is looked at.  ``lang_pred`` is a learned language, or ``und`` with score 0
    for texts that are null or have no letter (and for all texts if nothing could be learned).
    ``accepted`` is false for these and for texts that fit no learned language.
    Repeated rows are each judged; other columns are not used.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = ["text"] if with_text else []
    return _scored(rows, model, ["id", *texts]).select(F.col("id").alias(id_column), F.col("best").alias("lang_pred"), "score", "accepted", *texts)


def language_report(spark, folder: str) -> DataFrame:
    """Language of every stored document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
