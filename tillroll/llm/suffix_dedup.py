"""Remove byte strings that occur more than once in a corpus, by suffix arrays.

Texts that share a passage are brought together in shards of bounded size (see
``repeated_spans``).  Each shard gets a suffix array by Larsson-Sadakane
refinement and common prefixes by Kasai's method; neighbours that share a whole
window are repeats.  Where one group of texts fills several shards, the sorted
windows of the shards are merged by binary search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.repeated_spans import Windowing, covered, repeated_spans, with_row_key, with_spans
from tillroll.llm.text_units import owners

WINDOW_BYTES = 200
RUN_BYTES = 64
#: Three numbers below 2**21 fit into one sortable 64-bit key; a shard stays below that.
INDEX_BITS = 21
SHARD_BYTES = 300_000
LANES = 4096


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (uint8), sorted by their first ``depth`` bytes at least.

    Groups of suffixes that are equal in their first h bytes are refined by the
    group of the suffix h bytes further on, which doubles h; groups of one are left alone.
    """
    n, bits = len(text), np.uint64(INDEX_BITS)
    mask = np.uint64((1 << INDEX_BITS) - 1)
    index = np.arange(n, dtype=np.uint64)
    padded = np.zeros(n + 5, dtype=np.uint64)
    padded[:n] = text
    head = np.zeros(n, dtype=np.uint64)
    for k in range(5):
        head = (head << np.uint64(8)) | padded[k : n + k]
    packed = np.sort((head << bits) | index)
    order = (packed & mask).astype(np.int64)
    group = packed >> bits
    rank = np.zeros(n + 1, dtype=np.uint64)  # group of each suffix: one more than the place of its first member
    where, depth_now = np.arange(n), 5
    while len(where):
        new = np.ones(len(where), dtype=bool)
        new[1:] = group[1:] != group[:-1]
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(where)))
        rank[order[where]] = np.repeat(where[first] + 1, size).astype(np.uint64)
        where = where[np.repeat(size > 1, size)]
        if depth_now >= depth or not len(where):
            break
        suffix = order[where]
        further = rank[np.minimum(suffix + depth_now, n)]
        packed = np.sort((rank[suffix] << (bits + bits)) | (further << bits) | suffix.astype(np.uint64))
        order[where] = (packed & mask).astype(np.int64)
        group = packed >> bits
        depth_now *= 2
    return order


def _equal_bytes(difference: np.ndarray) -> np.ndarray:
    """How many low bytes of each 64-bit value are zero."""
    count = np.zeros(len(difference), dtype=np.int64)
    rest = difference.copy()
    for width in (32, 16, 8):
        zero = (rest & np.uint64((1 << width) - 1)) == 0
        count += zero * (width // 8)
        rest = np.where(zero, rest >> np.uint64(width), rest)
    return count + (rest == 0)


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, at most ``limit``.

    Kasai's method goes through the suffixes by place: the next one shares at least
    one byte less than the last.  Many stretches of the text are done side by side.
    """
    n = len(text)
    padded = np.zeros(n + limit + 16, dtype=np.uint8)
    padded[:n] = text
    eight = np.ndarray((n + limit + 8,), np.dtype("<u8"), padded.data, strides=(1,))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.arange(n)
    steps = -(-n // LANES)
    lanes = np.arange(0, n, steps)
    shared = np.zeros(len(lanes), dtype=np.int64)
    out = np.zeros(n, dtype=np.int64)
    for step in range(steps):
        at = lanes + step
        if at[-1] >= n:
            lanes, shared, at = lanes[:-1], shared[:-1], at[:-1]
        place = rank[at]
        before = order[place - 1]
        active = np.flatnonzero((place > 0) & (shared < limit))
        while len(active):
            a, b, have = at[active], before[active], shared[active]
            more = _equal_bytes(eight[a + have] ^ eight[b + have])
            shared[active] = np.minimum(have + more, limit)
            active = active[(more == 8) & (have + 8 < limit)]
        shared[place == 0] = 0
        out[place] = np.minimum(shared, n - np.maximum(at, before))
        shared = np.maximum(shared - 1, 0)
    return out


def _suffix_repeats(data, units, start, prints, width) -> np.ndarray:
    """Whether each window is the beginning of two suffixes or more of the shard."""
    piece = owners(units.offsets)
    text = np.full(len(data) + len(units.offsets), 0xFF, dtype=np.uint8)  # a byte that no UTF-8 text has, after each piece
    text[np.arange(len(data)) + piece] = data
    order = suffix_array(text, width)
    same = np.flatnonzero(common_prefixes(text, order, width) >= width)
    repeated = np.zeros(len(text), dtype=bool)
    repeated[order[same]] = True
    repeated[order[same - 1]] = True
    return repeated[start + piece[start]]


def drop_repeated_strings(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_bytes: int = WINDOW_BYTES
) -> DataFrame:
    """Every document's text, as UTF-8 bytes, without the bytes of any string of ``window_bytes`` that also starts elsewhere.

    Returns ``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed
    parts) and ``kept`` (binary: a cut may fall inside a character), one row for each
    input row.  Every occurrence goes, the first one included; overlapping ones
    count, and strings are judged on the input.  Null texts count as empty; texts
    shorter than a window lose nothing.  Rows that repeat another row's id and text
    count as further occurrences.  Other columns are not used.
    """
    keyed = with_row_key(docs, id_column, text_column)
    how = Windowing(by_word=False, width=window_bytes, run=min(RUN_BYTES, window_bytes))
    spans = repeated_spans(keyed, how, _suffix_repeats, SHARD_BYTES)

    def keep(batches):
        for batch in batches:
            sizes, removed, parts, kept = [], [], [], []
            for text, first, windows in zip(*(batch.column(c).to_pylist() for c in ("text", "first", "windows")), strict=True):
                data = (text or "").encode()
                gone = covered(first or [], windows or [], window_bytes, len(data))
                stay = zip([0, *(b for _, b in gone)], [*(a for a, _ in gone), len(data)], strict=True)
                sizes.append(len(data))
                removed.append(sum(b - a for a, b in gone))
                parts.append(len(gone))
                kept.append(b"".join(data[a:b] for a, b in stay))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, parts)), pa.array(kept, pa.binary())],
                names=[id_column, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = keyed.schema["id"].dataType.simpleString()
    return with_spans(keyed, spans).select("id", "text", "first", "windows").mapInArrow(
        keep, f"`{id_column}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_strings_report(spark, folder: str) -> DataFrame:
    """Bytes removed from each stored document, with a digest of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
