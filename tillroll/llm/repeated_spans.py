"""Find every window of units (words or bytes) that occurs more than once.

Consecutive windows that share a minimiser (the smallest hash among their short
runs of units) form one piece.  Equal windows have equal minimisers, so only
pieces with the same minimiser need to meet:

1. Each document's pieces travel as small rows: minimiser, hash, place.
   Minimisers that occur once are dropped there and then.
2. Copies of one piece are counted by partial sums.  Every window of a copied
   piece is repeated, so only one copy's text is read further.
3. The remaining different pieces of one minimiser travel as packed text to the
   minimiser's partition, where a counting function compares their windows.

No step gathers a group as one row, and the counting step works through a
partition in parts of bounded size, carrying over only the hashes of windows
whose minimiser continues.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_units import (
    NOT_SPACE,
    Units,
    mix,
    owners,
    prefix_sums,
    rolling_hash,
    signed,
    single_bytes,
    slices,
    sliding_min,
    span_hash,
    text_bytes,
    words,
)
from tillroll.storage import Workspace

PIECES = "row_key long, minimiser long, content long, first int, windows int, at int, size int, again boolean"
#: A longer piece is cut there, so that one text of a single repeated word still travels in parts.
PIECE_WINDOWS = 1 << 16
SPANS = "row_key long, first int, windows int"


class Windowing(NamedTuple):
    """What a window is: ``width`` words or bytes, and the length of the runs that minimisers are taken from."""

    by_word: bool
    width: int
    run: int

    def units(self, data: np.ndarray, offsets: np.ndarray) -> Units:
        return words(data, offsets, NOT_SPACE) if self.by_word else single_bytes(data, offsets)


def with_row_key(docs: DataFrame, id_column: str, text_column: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """One key for each distinct (id, text), which also tells apart rows whose id is null or repeated; ``carried`` columns as one struct."""
    return docs.select(
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("row_key"),
        F.col(id_column).alias("id"),
        F.col(text_column).cast("string").alias("text"),
        *([F.struct(*carried).alias("carried")] if carried else []),
    )


def _pieces(rows: pa.RecordBatch, how: Windowing) -> pa.RecordBatch:
    data, offsets = text_bytes(rows.column("text"))
    units = how.units(data, offsets)
    runs, span = rolling_hash(units.values, how.run), how.width - how.run + 1
    smallest = sliding_min(runs, span)
    owner = owners(units.offsets)
    start = np.flatnonzero(units.offsets[1:][owner[: len(smallest)]] - np.arange(len(smallest)) >= how.width)
    value = smallest[start]
    new = (start - units.offsets[:-1][owner[start]]) % PIECE_WINDOWS == 0
    new[1:] |= (value[1:] != value[:-1]) | (np.diff(start) != 1)
    head = np.flatnonzero(new)
    first, count = start[head], np.diff(np.append(head, len(start)))
    last = first + count + how.width - 1
    content = span_hash(prefix_sums(units.values), first, last) ^ mix(count.astype(np.uint64))
    doc = owner[first]
    at = units.begin[first]
    edge = np.zeros(span - 1, dtype=np.uint64)
    chosen = np.flatnonzero(runs == ~sliding_min(~np.concatenate([edge, smallest, edge]), span)) if len(smallest) else start[:0]
    in_document = lambda hashes, document: hashes ^ mix(document.astype(np.uint64))
    different, times = np.unique(in_document(runs[chosen], owner[chosen]), return_counts=True)
    keys = np.asarray(rows.column("row_key"))
    columns = [
        keys[doc],
        signed(value[head]),
        signed(content),
        (first - units.offsets[doc]).astype(np.int32),
        count.astype(np.int32),
        (at - offsets[doc]).astype(np.int32),
        (units.end[last - 1] - at).astype(np.int32),
        np.isin(in_document(value[head], doc), different[times > 1]),  # the document may repeat itself within the piece
    ]
    names = ["row_key", "minimiser", "content", "first", "windows", "at", "size", "again"]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


class Windows(NamedTuple):
    """The windows of one part of a partition."""

    print: np.ndarray  # uint64 hash of each window
    repeated: np.ndarray  # whether it occurs elsewhere in the part
    piece: np.ndarray  # index of its piece
    place: np.ndarray  # position in its document


def part_windows(rows: pa.RecordBatch, how: Windowing, find: Callable) -> Windows:
    data, offsets = text_bytes(rows.column("piece"))
    units = how.units(data, offsets)
    lengths = np.diff(units.offsets)
    piece = np.repeat(np.arange(rows.num_rows), lengths)
    inside = np.arange(len(piece)) - units.offsets[:-1][piece]
    start = np.flatnonzero(inside <= (lengths - how.width)[piece])
    prints = rolling_hash(units.values, how.width)[start]
    repeated = find(data, units, start, prints, how.width)
    return Windows(prints, repeated, piece[start], np.asarray(rows.column("first"))[piece[start]] + inside[start])


class _Carry:
    """Distinct windows seen so far of the one minimiser that goes on in the next part, sorted by hash."""

    def __init__(self) -> None:
        self.minimiser = None
        self.clear()

    def clear(self) -> None:
        self.prints = np.empty(0, np.uint64)
        self.row = self.place = np.empty(0, np.int64)
        self.known = np.empty(0, bool)

    def merge(self, minimiser: int, prints: np.ndarray, row: np.ndarray, place: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marks, by binary search, windows that occurred in earlier parts; returns earlier ones not known to repeat till now."""
        if self.minimiser != minimiser:
            self.minimiser = minimiser
            self.clear()
        at = np.searchsorted(self.prints, prints)
        held = np.zeros(len(prints), dtype=bool)
        inside = at < len(self.prints)
        held[inside] = self.prints[at[inside]] == prints[inside]
        repeated |= held
        found = np.unique(at[held])
        late = found[~self.known[found]]
        out = self.row[late], self.place[late]
        self.known[late] = True
        new, index = np.unique(prints[~held], return_index=True)
        to = np.searchsorted(self.prints, new)
        for name, values in (("prints", new), ("row", row[~held][index]), ("place", place[~held][index]), ("known", repeated[~held][index])):
            setattr(self, name, np.insert(getattr(self, name), to, values))
        return out


def _runs(row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Windows as runs of consecutive places in a document."""
    order = np.lexsort((place, row))
    row, place = row[order], place[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (np.diff(place) > 1)
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(row)) - 1 if len(row) else head
    counts = place[tail] - place[head] + 1
    return pa.RecordBatch.from_arrays(
        [pa.array(row[head].astype(np.int64)), pa.array(place[head].astype(np.int32)), pa.array(counts.astype(np.int32))],
        names=["row_key", "first", "windows"],
    )


def _count_parts(batches: Iterator[pa.RecordBatch], how: Windowing, find: Callable, limit: int) -> Iterator[pa.RecordBatch]:
    carry = _Carry()
    waiting: list[pa.RecordBatch] = []
    size = 0

    def flush() -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        seen = part_windows(rows, how, find)
        keys, minimisers = np.asarray(rows.column("row_key")), np.asarray(rows.column("minimiser"))
        row, repeated = keys[seen.piece], seen.repeated.copy()
        late = []
        for edge in dict.fromkeys((minimisers[0], minimisers[-1])):
            if edge == carry.minimiser or edge == minimisers[-1]:
                mine = np.flatnonzero(minimisers[seen.piece] == edge)
                marks = repeated[mine]
                late.append(carry.merge(edge, seen.print[mine], row[mine], seen.place[mine], marks))
                repeated[mine] = marks
        return _runs(
            np.concatenate([row[repeated], *(x for x, _ in late)]),
            np.concatenate([seen.place[repeated], *(x for _, x in late)]),
        )

    for batch in batches:
        for rows in slices(batch, "piece", limit):
            waiting.append(rows)
            size += rows.column("piece").nbytes
            if size >= limit:
                yield flush()
                waiting, size = [], 0
    if waiting:
        yield flush()


def repeated_spans(docs: DataFrame, how: Windowing, find: Callable, part_bytes: int) -> DataFrame:
    """Runs of repeated windows: row_key, first window, number of windows.

    ``docs`` has row_key and text (see :func:`with_row_key`).  ``find(data, units,
    start, prints, width)`` tells which of the windows that begin at the units
    ``start`` occur twice among them.  Runs may touch or overlap.
    """

    def cut(batches):
        for batch in batches:
            for rows in slices(batch, "text", 300_000):  # arrays of this size stay in the processor's cache
                yield _pieces(rows, how)

    pieces = docs.select("row_key", "text").mapInArrow(cut, PIECES)
    work = Workspace(docs.sparkSession, "repeated-spans")
    shared = work.stored(
        pieces.groupBy("minimiser")
        .agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"), F.max("again").alias("again"))
        .where("n > 1 or again")
        .select("minimiser", F.expr("low <> high or again").alias("mixed")),
        "minimisers",
    )
    met = work.stored(pieces.drop("again").join(shared, "minimiser"), "pieces")
    place = F.xxhash64("row_key", "first")
    copies = met.groupBy("minimiser", "content").agg(F.count("*").alias("copies"), F.min(place).alias("chosen"))
    met = met.join(copies, ["minimiser", "content"])
    copied = met.where("copies > 1").select("row_key", "first", "windows")
    texts = (
        met.where(F.col("mixed") & (F.col("chosen") == place))
        .select("row_key", "minimiser", "first", "at", "size")
        .dropDuplicates(["row_key", "first"])  # equal rows have one key
        .join(docs.select("row_key", F.col("text").cast("binary").alias("bytes")).where("text is not null"), "row_key")
        .select("row_key", "minimiser", "first", F.expr("substring(bytes, at + 1, size)").alias("piece"))
    )

    def count(batches):
        yield from _count_parts(batches, how, find, part_bytes)

    compared = texts.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(count, SPANS)
    return work.result(copied.unionByName(compared))


def covered(first: list[int], windows: list[int], width: int, end: int) -> list[tuple[int, int]]:
    """The parts of 0..end that the runs of windows cover, in order and apart from each other."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((f, min(end, f + n + width - 1)) for f, n in zip(first, windows, strict=True)):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the runs of each row's repeated windows as two arrays (null for none)."""
    gathered = spans.groupBy("row_key").agg(F.collect_set(F.struct("first", "windows")).alias("runs"))
    return docs.join(gathered, "row_key", "left").select(
        *docs.columns, F.col("runs.first").alias("first"), F.col("runs.windows").alias("windows")
    )
