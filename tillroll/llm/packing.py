"""Pack tokenized documents into training sequences by minimum bin slack.

Only how many pieces have each length matters for a plan, and there are at most
as many lengths as tokens in a sequence.  So the plan is made from that short
histogram: for the longest piece left, subset sums over the lengths left (held as
the bits of one integer) find the fullest sequence possible, which is used as often as
the pieces last.  Spark then gives every piece its place in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text_units import LOWER, NOT_SPACE, distinct, slices, text_bytes, words
from tillroll.storage import stored

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a task keeps; beyond that it starts afresh.
CACHED_WORDS = 500_000
LEARNED_AT_ONCE = 20_000
TABLE_BITS = 21

#: Pairs of bytes that end in a letter of the Latin alphabet, with or without an accent; İ is not one, as its lower case ends in a mark.
LETTER_ENDS = np.zeros(1 << 16, dtype=bool)
LETTER_ENDS.reshape(256, 256)[:, ord("a") : ord("z") + 1] = True
LETTER_ENDS[[int.from_bytes(chr(c).encode(), "big") for c in range(0xC0, 0x250) if chr(c).lower().isalpha()]] = True


class WordTokenizer:
    """Encodes each different word once, and signs after a word apart from it where the tokenizer does so.

    Right for tokenizers that never join text across white space and ignore case,
    so that a text's ids are those of its words one after another.  Only special tokens
    have a case, so texts that hold one are encoded as a whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # words come in lower case, where a special token may just seem to stand
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.apart = np.array([33 <= b < 127 and not chr(b).isalpha() and self._stands_apart(chr(b)) for b in range(256)])
        self.clear()

    def _stands_apart(self, sign: str) -> bool:
        """Whether a piece always begins at ``sign`` after a letter, whatever follows."""
        split = self.tokenizer.pre_tokenizer
        texts = [letter + sign + rest for letter in "aé" for rest in ("", "a", "é", "1", ".", "'", sign)]
        return split is not None and all(1 in (a for _, (a, _) in split.pre_tokenize_str(t)) for t in texts)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Where such a sign follows a letter of the Latin alphabet, with or without an accent."""
        at = np.flatnonzero(self.apart[data])
        at = at[at > 1]
        return at[LETTER_ENDS[data[at - 2].astype(np.int64) << 8 | data[at - 1]]]

    def clear(self) -> None:
        self.slot: dict[int, int] = {}
        #: The word found first at each place that a hash can have, so that most words are looked up all at once.
        self.table = np.zeros(1 << TABLE_BITS, dtype=np.int32)
        self.hashes = np.zeros(1, dtype=np.uint64)
        self.ids = np.array([END_ID], dtype=np.uint32)
        self.start, self.length = np.zeros(1, dtype=np.int64), np.ones(1, dtype=np.int64)

    def _learn(self, hashes: np.ndarray, texts: list[bytes]) -> None:
        joined = [t.decode() for t in texts]
        encoded = self.tokenizer.encode("\n".join(joined), add_special_tokens=False)
        ends = np.cumsum([len(t) + 1 for t in joined])
        owner = np.searchsorted(ends, np.array([a for a, _ in encoded.offsets], dtype=np.int64), "right")
        length = np.bincount(owner, minlength=len(texts))
        slots = np.arange(len(self.start), len(self.start) + len(texts))
        self.slot.update(zip(hashes.tolist(), slots.tolist(), strict=True))
        place = hashes >> np.uint64(64 - TABLE_BITS)
        free = self.table[place] == 0
        self.table[place[free]] = slots[free]
        self.hashes = np.concatenate([self.hashes, hashes])
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, np.array(encoded.ids, dtype=np.uint32)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and the offset of each text."""
        special = np.zeros(len(column), dtype=bool)
        for token in self.special:
            special |= np.asarray(pc.match_substring(column, token).fill_null(False))
        ids, offsets = self._encode_words(pc.if_else(pa.array(~special), column, "") if special.any() else column)
        if special.any():
            parts = np.split(ids, offsets[1:-1])
            self.tokenizer.encode_special_tokens = False
            for i in np.flatnonzero(special).tolist():
                parts[i] = np.array([*self.tokenizer.encode(column[i].as_py(), add_special_tokens=False).ids, END_ID], dtype=np.uint32)
            self.tokenizer.encode_special_tokens = True
            ids, offsets = np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
        return ids, offsets

    def _encode_words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(column)
        data = LOWER[data]
        units = words(data, offsets, NOT_SPACE, self._cuts(data))
        if len(self.slot) > CACHED_WORDS:
            self.clear()
        slots = self.table[units.values >> np.uint64(64 - TABLE_BITS)].astype(np.int64)
        missed = np.flatnonzero((slots == 0) | (self.hashes[slots] != units.values))
        different, inverse = distinct(units.values[missed])
        index = np.empty(len(different), dtype=np.int64)
        index[inverse] = missed
        keys = different.tolist()
        new = np.array([i for i, k in enumerate(keys) if k not in self.slot], dtype=np.int64)
        raw = data.tobytes()
        for k in range(0, len(new), LEARNED_AT_ONCE):
            some = new[k : k + LEARNED_AT_ONCE]
            at = index[some]
            self._learn(different[some], [raw[a:b] for a, b in zip(units.begin[at].tolist(), units.end[at].tolist(), strict=True)])
        slots[missed] = np.fromiter(map(self.slot.__getitem__, keys), np.int64, len(keys))[inverse]
        slots = np.insert(slots, units.offsets[1:], 0)
        sizes = self.length[slots]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.start[slots] - ends + sizes, sizes) + np.arange(sizes.sum())]
        return ids, np.append(0, ends[units.offsets[1:] + np.arange(len(column))])


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first piece, last piece + 1, pieces a sequence, first sequence, offset) for stretches of the pieces of each length."""
    left = dict(counts)
    used = dict.fromkeys(counts, 0)
    plan, sequence = [], 0
    while left:
        longest = max(left)
        room = capacity - longest
        steps, sums = [], 1
        within = (1 << (room + 1)) - 1
        for length in sorted(left, reverse=True):
            copies = min(left[length] - (length == longest), room // length) if length <= room else 0
            if not copies or sums >> room & 1:
                continue
            steps.append((length, copies, sums))
            block = 1
            while copies:
                take = min(block, copies)
                sums |= (sums << (take * length)) & within
                copies -= take
                block *= 2
        target = sums.bit_length() - 1
        content = {longest: 1}
        for length, copies, before in reversed(steps):
            taken = next(k for k in range(copies + 1) if k * length <= target and before >> (target - k * length) & 1)
            target -= taken * length
            if taken:
                content[length] = content.get(length, 0) + taken
        times = min(left[length] // n for length, n in content.items())
        offset = 0
        for length, n in content.items():
            plan.append((length, used[length], used[length] + n * times, n, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return sorted(plan)


def token_pieces(docs: DataFrame, id_column: str, text_column: str, tokenizer_path: str, capacity: int) -> DataFrame:
    """Each document's tokens in pieces that fit a sequence, numbered by length within each task."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    names = ["piece", "start", "length", "ids_crc32", "task", "number"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, offsets = tokenizer.encode(rows.column("text"))
                out = []
                for doc, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist(), strict=False)):
                    for piece, start in enumerate(range(a, b, capacity)):
                        part = ids[start : min(start + capacity, b)]
                        out.append((doc, piece, start - a, len(part), zlib.crc32(part.astype("<u4").tobytes()), task, seen[len(part)]))
                        seen[len(part)] += 1
                columns = np.array(out, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])],
                    names=["id", *names],
                )

    return docs.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long, task long, number long")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Places of all documents' tokens in sequences of at most ``capacity`` tokens.

    A document is its text's ids followed by the end id, so a null or empty text is the end
    id alone.  Only documents longer than a sequence are cut.  Returns ``id_column``,
    ``piece``, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``sequence_id``
    and ``offset`` (place in the sequence, without gaps).  Every input row is a document, also
    if it repeats another.  ``tokenizer_path`` names a ``tokenizers`` file that executors can read.
    Other columns are not used.
    """
    pieces = stored(token_pieces(docs, id_column, text_column, tokenizer_path, capacity), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(np.array(plan_sequences(counts, capacity), dtype=np.int64).reshape(-1, 6))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).withColumn("rank", F.col("before") + F.col("number"))
    columns = ["id", "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, each, sequence, offset = plan.value.T
        span = int(plan.value[:, 2].max(initial=0)) + 1
        for batch in batches:
            mine, rank = np.asarray(batch.column("length")), np.asarray(batch.column("rank"))
            row = np.searchsorted(length * span + first, mine * span + rank, "right") - 1
            turn, slot = np.divmod(rank - first[row], each[row])
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, columns), pa.array(sequence[row] + turn), pa.array(offset[row] + slot * mine)],
                names=[id_column, *columns[1:], "sequence_id", "offset"],
            )

    kind = pieces.schema["id"].dataType.simpleString()
    schema = f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.select(*columns, "rank").mapInArrow(place, schema)


def packing_report(spark, folder: str) -> DataFrame:
    """Training sequences of all stored documents, with the tokenizer in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
