"""Link documents whose sets of word shingles are similar, by PartEnum signatures.

If two sets have a Jaccard similarity of 0.85 and lie in one size band, they differ
in at most k elements, k following from the band.  The domain of all shingles is
cut into parts, so that at least one part has at most t of the differences.  Each
part is cut further into t + s cells, of which at least s have none.  A set's
signatures are its contents of every choice of s cells: similar sets share one.

Equal sets count as one from the start.  Sets that share a signature are first
compared with one of them, the most copied.  What this links is one component; only
sets in different components are then compared with each other, after a bound
from a short parity code has ruled out most of them.  Every link is checked on the
full sets.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.text_units import LOWER, NOT_SPACE, mix, owners, prefix_sums, signed, slices, span_hash, text_bytes, words
from tillroll.storage import Workspace

SHINGLE_WORDS = 4
PERCENT = 85
#: A band's largest size over its smallest is about (1 / 0.85) ** 2, so that a set stands in two bands on average.
BAND_POWER = 2
PARITY_WORDS = 16
#: Rows that share a label are dealt over so many tasks.
DEALS = 16
#: Signatures are made and compared in so many parts, one after another, as all at once take several times the disk of the texts.
PARTS = 2
_ROWS = 4096
_HASH_BITS = 52


class Band(NamedTuple):
    number: int
    smallest: int
    largest: int
    parts: int
    cells: int
    chosen: int
    spare: int  # parts that a set may leave out: those with fewest elements, which tell least


def differences(total: int, percent: int) -> int:
    """How many elements two similar sets of ``total`` elements together can differ in."""
    return total * (100 - percent) // (100 + percent)


def band_of(number: int, smallest: int, percent: int) -> Band:
    largest = smallest
    for _ in range(BAND_POWER):
        largest = largest * 100 // percent
    k = differences(2 * largest, percent)
    if k <= 5:
        return Band(number, smallest, largest, 1, k + 3, 3, 0)
    if k < 40:
        return Band(number, smallest, largest, (k + 2) // 2, 4, 3, 0)
    spare = (k + 1) * 3 // 20
    return Band(number, smallest, largest, k + 1 + 2 * spare, 1, 1, spare)


def bands(up_to: int, percent: int = PERCENT) -> list[Band]:
    """Bands such that two sets of similar size, up to ``up_to``, always stand in one together."""
    out = [band_of(0, 1, percent)]
    while out[-1].largest < up_to * 100 // percent:
        size = out[-1].smallest + 1
        while size * 100 // percent <= out[-1].largest:
            size += 1
        out.append(band_of(len(out), size, percent))
    return out


class Sets(NamedTuple):
    elements: np.ndarray  # hashes of the different shingles of each document, sorted
    offsets: np.ndarray
    print: np.ndarray  # hash of each whole set


def shingle_sets(column: pa.Array, width: int) -> Sets:
    """The set of each text: its runs of ``width`` words, or all its words if there are fewer."""
    data, offsets = text_bytes(column)
    units = words(LOWER[data], offsets, NOT_SPACE)
    ends = units.offsets[1:][owners(units.offsets)]
    start = np.arange(len(units.values))
    short = np.diff(units.offsets)[owners(units.offsets)] < width
    start = start[(start + width <= ends) | (short & (start == units.offsets[:-1][owners(units.offsets)]))]
    hashes = span_hash(prefix_sums(units.values), start, np.minimum(start + width, ends[start]))
    doc = owners(units.offsets)[start].astype(np.uint64)
    packed = np.sort((doc << np.uint64(_HASH_BITS)) | (hashes >> np.uint64(64 - _HASH_BITS)))
    packed = packed[np.append(True, packed[1:] != packed[:-1])] if len(packed) else packed
    limits = np.append(np.searchsorted(packed, np.arange(len(column), dtype=np.uint64) << np.uint64(_HASH_BITS)), len(packed))
    elements = packed & np.uint64((1 << _HASH_BITS) - 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(elements), dtype=np.uint64)])
    return Sets(elements, limits, mix(sums[limits[1:]] - sums[limits[:-1]] + np.diff(limits).astype(np.uint64)))


def _slices(batches):
    for batch in batches:
        for rows in slices(batch, "text"):
            for a in range(0, rows.num_rows, _ROWS):
                yield rows.slice(a, _ROWS)


def parity(sets: Sets) -> np.ndarray:
    """A code of 1024 bits for each set; two codes differ in at most as many bits as the sets in elements."""
    bits = PARITY_WORDS * 64
    n = len(sets.print)
    cell = owners(sets.offsets) * bits + (sets.elements % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(cell, minlength=n * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(n, bits), axis=1).view(np.int64)


def signatures(sets: Sets, band: Band) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the sets whose size lies in ``band``, and the set that each belongs to."""
    size = np.diff(sets.offsets)
    mine = np.flatnonzero((size >= band.smallest) & (size <= band.largest))
    if not len(mine):
        return np.empty(0, np.uint64), mine
    index = np.full(len(size), -1)
    index[mine] = np.arange(len(mine))
    owner = index[owners(sets.offsets)]
    elements, owner = sets.elements[owner >= 0], owner[owner >= 0]
    spread = mix(elements + np.uint64(band.number << _HASH_BITS))
    total = band.parts * band.cells
    cell = owner * total + ((spread >> np.uint64(32)) * np.uint64(total) >> np.uint64(32)).astype(np.int64)
    content = mix(spread)
    half = lambda x: np.bincount(cell, weights=x.astype(np.float64), minlength=len(mine) * total).astype(np.uint64)
    sums = (half(content >> np.uint64(32)) << np.uint64(32)) + half(content & np.uint64(0xFFFFFFFF))
    shape = (len(mine), band.parts, band.cells)
    sums = sums.reshape(shape)
    choices = list(combinations(range(band.cells), band.chosen))
    values = np.stack([sums[:, :, c].sum(axis=2, dtype=np.uint64) for c in map(list, choices)], axis=2)
    salt = mix(np.arange(band.parts * len(choices), dtype=np.uint64) + np.uint64((band.number + 1) << 40))
    values = mix(values + salt.reshape(1, band.parts, len(choices))).reshape(len(mine), -1)
    if band.spare:
        count = np.bincount(cell, minlength=len(mine) * total).reshape(len(mine), band.parts)
        keep = np.argsort(count, axis=1)[:, band.spare :]
        values = np.take_along_axis(values, keep, axis=1)
    return values.ravel(), np.repeat(mine, values.shape[1])


def _members(docs: DataFrame, width: int) -> DataFrame:
    """Each document with its set's size and print."""

    def build(batches):
        for rows in _slices(batches):
            sets = shingle_sets(rows.column("text"), width)
            code = pa.FixedSizeListArray.from_arrays(pa.array(parity(sets).ravel()), PARITY_WORDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("row_key"), rows.column("id"), pa.array(np.diff(sets.offsets)), pa.array(signed(sets.print)), code],
                names=["row_key", "id", "n_shingles", "print", "parity"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(build, f"row_key long, id {kind}, n_shingles long, print long, parity array<long>")


def _shared_signatures(docs: DataFrame, width: int, percent: int, part: int = 0, parts: int = 1) -> DataFrame:
    """signature, print: all signatures of one of ``parts`` equal parts that different sets share."""

    def sign(batches):
        done: set[int] = set()  # sets that this task has already signed
        table = bands(1000, percent)
        for rows in _slices(batches):
            sets = shingle_sets(rows.column("text"), width)
            new = np.array([not (p in done or done.add(p)) for p in sets.print.tolist()], dtype=bool)
            size = np.diff(sets.offsets)
            most = int(size.max(initial=0))
            if most > table[-1].smallest:
                table = bands(2 * most, percent)
            for band in table:
                if band.smallest > most:
                    break
                values, owner = signatures(sets, band)
                keep = new[owner] & ((values >> np.uint64(32)) % np.uint64(parts) == np.uint64(part))
                if keep.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signed(values[keep])), pa.array(signed(sets.print[owner[keep]]))], names=["signature", "print"]
                    )

    def meet(batches):
        held = np.empty((0, 2), dtype=np.int64)  # the last row, whose next one is not yet known
        known = False
        for batch in batches:
            rows = np.concatenate([held, np.stack([np.asarray(batch.column(0)), np.asarray(batch.column(1))], axis=1)])
            rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))]
            same = rows[1:, 0] == rows[:-1, 0]
            shared = np.append(same, False) | np.append(known, same)
            held, known = rows[-1:], bool(shared[-1])
            out = rows[:-1][shared[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], names=["signature", "print"])
        if known:
            yield pa.RecordBatch.from_arrays([pa.array(held[:, 0]), pa.array(held[:, 1])], names=["signature", "print"])

    signed_sets = docs.select("text").mapInArrow(sign, "signature long, print long")
    ordered = signed_sets.repartition("signature").sortWithinPartitions("signature", "print")
    return ordered.mapInArrow(meet, "signature long, print long")


def _may_link(percent: int) -> Column:
    """Whether sizes and parity codes leave a link between sets a and b possible."""
    apart = F.expr("aggregate(zip_with(parity_a, parity_b, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)")
    most = F.expr(f"(size_a + size_b) * {100 - percent} div {100 + percent}")
    return (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")) & (apart <= most)


def _side(sets: DataFrame, name: str) -> DataFrame:
    return sets.select(F.col("print").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("parity").alias(f"parity_{name}"))


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("print")).distinct()
    texts = (
        wanted.join(sets.select("print", "row_key"), "print")
        .join(docs.select("row_key", "text"), "row_key")
        .dropDuplicates(["print"])
        .select("print", "text")
    )
    both = pairs.join(texts.toDF("a", "text"), "a").withColumnRenamed("text", "text_a").join(texts.toDF("b", "text_b"), "b")

    def compare(batches):
        for batch in batches:
            for rows in slices(batch, "text_a", 500_000):
                left, right = (shingle_sets(rows.column(c), width) for c in ("text_a", "text_b"))
                keep = []
                for i in range(rows.num_rows):
                    x = left.elements[left.offsets[i] : left.offsets[i + 1]]
                    y = right.elements[right.offsets[i] : right.offsets[i + 1]]
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _labelled(rows: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """``rows`` with the labels of their ``key``, or null; the rows of one key are dealt over several tasks."""
    dealt = rows.withColumn("deal", F.pmod("row_key", F.lit(DEALS)).cast("int"))
    return dealt.join(labels.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1)))), [key, "deal"], "left").drop("deal")


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Groups of documents that links connect: ``id_column``, ``n_shingles``, ``component_id``.

    A link joins two documents whose shingles in common are at least ``percent``
    of the shingles of both; ``component_id`` is the smallest id reachable by links.
    Shingles are runs of ``shingle_words`` words (anything but space and 0x09 to 0x0D,
    A-Z in lower case); fewer words count as one shingle.  Texts that are null or have
    no words are linked with nothing.  There is one row for each input row; rows that
    repeat an id count as documents of their own, and a missing id is passed over when
    the smallest is looked for.  Other columns are not used.
    """
    docs = docs.select(
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("row_key"),
        F.col(id_column).alias("id"),
        F.col(text_column).cast("string").alias("text"),
    )
    work = Workspace(docs.sparkSession, "similar-documents")
    members = work.stored(_members(docs, shingle_words), "members")
    shared = [work.stored(_shared_signatures(docs, shingle_words, percent, part, PARTS), "signatures") for part in range(PARTS)]
    sets = work.stored(
        members.where("n_shingles > 0")
        .groupBy("print")
        .agg(
            F.min("row_key").alias("row_key"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("parity").alias("parity"),
        )
        .join(reduce(DataFrame.union, shared).select("print").distinct(), "print"),
        "sets",
    )

    def possible(pairs: DataFrame) -> DataFrame:
        return pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").where(_may_link(percent)).select("a", "b")

    def stars(part: DataFrame) -> DataFrame:
        first = part.join(sets.select("print", "copies"), "print").groupBy("signature").agg(F.max_by("print", "copies").alias("b"))
        return possible(part.join(first, "signature").where("print <> b").select(F.col("print").alias("a"), "b").distinct())

    def across(part: DataFrame) -> DataFrame:
        placed = part.join(components, "print", "left").withColumn("component", F.coalesce("component", "print"))
        apart = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        open_sets = placed.join(apart.select("signature"), "signature").join(sets.select("print", "n_shingles", "parity"), "print")
        side = lambda n: open_sets.select(
            "signature", F.col("print").alias(n), F.col("component").alias(f"in_{n}"), F.col("n_shingles").alias(f"size_{n}"), F.col("parity").alias(f"parity_{n}")
        )
        return side("a").join(side("b"), "signature").where(F.expr("a < b and in_a <> in_b") & _may_link(percent)).select("a", "b").distinct()

    def linked_by(pairs_of) -> DataFrame:
        pairs = reduce(DataFrame.union, [work.stored(pairs_of(part), "pairs") for part in shared]).distinct()
        return work.stored(_links(pairs, sets, docs, shingle_words, percent), "links")

    links = linked_by(stars)
    components = connected_components(links).withColumnRenamed("node", "print")
    links = links.union(linked_by(across))

    linked = members.select("row_key", "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("print")).alias("print"))
    grouped = _labelled(linked, connected_components(links).withColumnRenamed("node", "print"), "print").withColumn("group", F.coalesce("component", "print"))
    least = grouped.where("group is not null").groupBy("group").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    return work.result(
        _labelled(grouped, least.drop("n"), "group").select(
            F.col("id").alias(id_column), "n_shingles", F.coalesce("least", "id").alias("component_id")
        )
    )


def similar_documents_report(spark, folder: str) -> DataFrame:
    """Groups of similar stored documents."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
