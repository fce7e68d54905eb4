"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is contained in a document where one of its windows of
consecutive words occurs.  Every window is a set of placed shingles (short word
runs).  A document that contains the window has all its shingles, so it is enough
to join on one: shingles are ordered by rarity and each window is listed under its
rarest.  A meeting fixes where the window would begin; it is dropped if the
document has too few words before or after, and else compared word by word.

The benchmark is a stated query set.  It is taken in blocks of bounded size, and
each block goes to all tasks, whatever the size of the benchmark or the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_units import ALPHANUMERIC, LOWER, Units, owners, rolling_hash, slices, text_bytes, words

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
BLOCK_BYTES = 4_000_000
_FILTER_BITS = 22


class Block(NamedTuple):
    """Windows of some benchmark items, listed by their rarest shingle."""

    items: list[str]
    values: np.ndarray  # word hashes of each different window, 0 after its end
    length: np.ndarray
    owners: list[np.ndarray]  # items that have the window
    listed: dict[int, tuple]  # by shingle length: sorted hashes, window of each, place in the window, filter


def _normal_words(column: pa.Array) -> Units:
    data, offsets = text_bytes(column)
    return words(LOWER[data], offsets, ALPHANUMERIC)


def index_items(items: list[str], texts: list[str], width: int, shingle: int) -> Block:
    units = _normal_words(pa.array(texts, pa.string()))
    windows: dict[tuple, set[int]] = {}
    for item, (a, b) in enumerate(zip(units.offsets, units.offsets[1:], strict=False)):
        for i in range(a, max(b - width, a) + 1 if b > a else a):
            windows.setdefault(tuple(units.values[i : min(i + width, b)].tolist()), set()).add(item)
    values = np.zeros((len(windows), width), dtype=np.uint64)
    length = np.zeros(len(windows), dtype=np.int64)
    for w, window in enumerate(windows):
        values[w, : len(window)] = window
        length[w] = len(window)
    shingles = [rolling_hash(values[w, :n], min(n, shingle)) for w, n in enumerate(length)]
    different, times = np.unique(np.concatenate([*shingles, np.empty(0, np.uint64)]), return_counts=True)
    place = np.array([int(np.argmin(times[np.searchsorted(different, s)])) for s in shingles], dtype=np.int64)
    key = np.array([s[p] for s, p in zip(shingles, place, strict=True)], dtype=np.uint64)
    listed = {}
    for n in np.unique(np.minimum(length, shingle)).tolist():
        mine = np.flatnonzero(np.minimum(length, shingle) == n)
        mine = mine[np.argsort(key[mine])]
        maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        maybe[key[mine] >> np.uint64(64 - _FILTER_BITS)] = True
        listed[n] = (key[mine], mine, place[mine], maybe)
    return Block(items, values, length, [np.array(sorted(x)) for x in windows.values()], listed)


def find_windows(units: Units, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of every occurrence of the block's windows."""
    owner = owners(units.offsets)
    found = []
    for n, (keys, windows, places, maybe) in block.listed.items():
        shingles = rolling_hash(units.values, n)
        at = np.flatnonzero(maybe[shingles >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(keys, shingles[at]), np.searchsorted(keys, shingles[at], "right")
        many = high - low
        entry = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
        at = np.repeat(at, many)
        start, window = at - places[entry], windows[entry]
        doc = owner[at]
        fits = (start >= units.offsets[doc]) & (start + block.length[window] <= units.offsets[doc + 1])
        start, window = start[fits], window[fits]
        for k in range(block.values.shape[1]):
            longer = block.length[window] > k
            same = ~longer | (units.values[np.minimum(start + k, len(units.values) - 1)] == block.values[window, k])
            start, window = start[same], window[same]
        found.append((start, window))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([s for s, _ in found]), np.concatenate([w for _, w in found])


def _blocks(benchmark: DataFrame, item_column: str, text_column: str, limit: int) -> Iterator[tuple[list[str], list[str]]]:
    usable = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).cast("string").alias("text")).dropna()
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // limit))
    for k in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        yield [r.item for r in rows], [r.text for r in rows]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """The words of each document that stand in a benchmark window, and the items they come from.

    Returns ``row_key`` (see below), ``id_column``, ``n_words``, ``hit`` (places of
    the words that are hit) and ``items`` (item ids as sorted strings).  Words are runs
    of letters and digits, A-Z in lower case; all characters beyond ASCII count as letters.
    An item with fewer words than a window is one window; items without words, text or id
    take no part.  Null and empty texts have no words and no hits.  Rows that repeat
    another row's id and text are one document.  ``row_key`` is the hash of id and text.
    """
    keyed = docs.select(
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("row_key"),
        F.col(id_column).alias("id"),
        F.col(text_column).cast("string").alias("text"),
    )
    kind = keyed.schema["id"].dataType.simpleString()
    parts = []
    for items, texts in _blocks(benchmark, item_column, item_text_column, BLOCK_BYTES):
        index = docs.sparkSession.sparkContext.broadcast(index_items(items, texts, window_words, min(SHINGLE_WORDS, window_words)))

        def match(batches, index=index):
            block = index.value
            for batch in batches:
                for rows in slices(batch, "text"):
                    units = _normal_words(rows.column("text"))
                    start, window = find_windows(units, block)
                    doc = owners(units.offsets)[start]
                    hit: list[set[int]] = [set() for _ in range(rows.num_rows)]
                    named: list[set[str]] = [set() for _ in range(rows.num_rows)]
                    for s, w, d in zip(start.tolist(), window.tolist(), doc.tolist(), strict=True):
                        first = s - int(units.offsets[d])
                        hit[d].update(range(first, first + int(block.length[w])))
                        named[d].update(block.items[i] for i in block.owners[w])
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column("row_key"),
                            rows.column("id"),
                            pa.array(np.diff(units.offsets)),
                            pa.array([sorted(x) for x in hit], pa.list_(pa.int32())),
                            pa.array([sorted(x) for x in named], pa.list_(pa.string())),
                        ],
                        names=["row_key", "id", "n_words", "hit", "items"],
                    )

        parts.append(keyed.mapInArrow(match, f"row_key long, id {kind}, n_words long, hit array<int>, items array<string>"))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    merged = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return union.groupBy("row_key").agg(
        F.first("id").alias(id_column), F.first("n_words").alias("n_words"), merged("hit"), merged("items")
    )


def is_contaminated() -> Column:
    """A document is contaminated when at least one word in twenty stands in a benchmark window."""
    return (F.size("hit") > 0) & (20 * F.size("hit") >= F.col("n_words"))


def contamination_report(spark, folder: str) -> DataFrame:
    """How much of each stored document stands in the stored benchmark."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
