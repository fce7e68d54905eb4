"""Words, bytes and their hashes over Arrow batches of texts, in numpy.

Texts are handled as UTF-8 bytes.  A batch is cut into slices of a few
megabytes, so memory in a task does not depend on the batch or document count.
Hashes have 64 bits: two different values agree with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Bytes of words that white space separates: all but space and 0x09 to 0x0D.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
#: Bytes of words made of letters and digits: 0-9, a-z and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = ALPHANUMERIC[ord("a") : ord("z") + 1] = ALPHANUMERIC[128:] = True


class Units(NamedTuple):
    """The units (words or bytes) of several documents, one after another."""

    values: np.ndarray  # uint64 hash of each unit
    offsets: np.ndarray  # first unit of each document, and the end
    begin: np.ndarray  # byte at which each unit begins in the slice
    end: np.ndarray  # byte after each unit


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``limit`` bytes of text; a longer text stays whole."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the offset of each row; null counts as empty."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.binary())
    column = column.fill_null(b"").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


class _Powers:
    """Powers of the hash base and of its inverse, made once needed; a copy sent to another process starts without them."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def __reduce__(self) -> tuple:
        return type(self), ()

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1000)
            self.up, self.down = (self._made(base, size) for base in (_BASE, _INVERSE))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _made(base: np.uint64, size: int) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)


_POWERS = _Powers()


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which :func:`span_hash` hashes any span."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _POWERS.first(len(values))[0], out=out[1:])
    return out


def span_hash(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values in each span [begin, end); equal spans have equal hashes wherever they lie."""
    return mix((sums[end] - sums[begin]) * _POWERS.first(len(sums))[1][begin])


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of ``width`` consecutive values from each position that has so many."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    sums = prefix_sums(values)
    return mix((sums[width:] - sums[:n]) * _POWERS.first(len(sums))[1][:n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of ``width`` consecutive values from each position that has so many."""
    if len(values) < width:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, cuts: np.ndarray | None = None) -> Units:
    """The runs of ``word_bytes`` in each document, cut also before the bytes at ``cuts``; no word crosses documents."""
    inside = word_bytes[data]
    before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = offsets[1:] > offsets[:-1]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    if cuts is not None:
        before[cuts], after[cuts - 1] = False, False
    begin, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    values = span_hash(prefix_sums(_BYTE_VALUES[data]), begin, end)
    return Units(values, np.searchsorted(begin, offsets), begin, end)


def single_bytes(data: np.ndarray, offsets: np.ndarray) -> Units:
    """Every byte as a unit of its own."""
    at = np.arange(len(data))
    return Units(_BYTE_VALUES[data], offsets, at, at + 1)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Document index of each unit."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values in any order, and for each value its index among them.

    A table keeps one place for each slot; only values that lose their slot to another are sorted.
    """
    slot = (mix(values) >> np.uint64(42)).astype(np.int32)
    place = np.arange(len(values), dtype=np.int32)
    table = np.empty(1 << 22, dtype=np.int32)
    table[slot] = place
    head = table[slot]
    heads = np.flatnonzero(head == place)
    label = np.empty(len(values), dtype=np.int32)
    label[heads] = np.arange(len(heads), dtype=np.int32)
    index = label[head]
    lost = np.flatnonzero(values[head] != values)
    rest, rest_index = np.unique(values[lost], return_inverse=True)
    index[lost] = len(heads) + rest_index
    return np.concatenate([values[heads], rest]), index
