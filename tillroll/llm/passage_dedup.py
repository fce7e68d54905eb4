"""Remove passages of words that occur more than once in a corpus.

Windows of consecutive words travel as packed strings: neighbouring windows with
the same minimiser form one string, which goes to the minimiser's partition.
There the windows are sorted by hash and counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.repeated_spans import Windowing, covered, repeated_spans, with_row_key, with_spans

WINDOW_WORDS = 35
RUN_WORDS = 8
PART_BYTES = 4_000_000


def _sorted_counts(data, units, start, prints, width) -> np.ndarray:
    """Whether each window occurs twice or more, from its neighbours in sorted order."""
    order = np.argsort(prints)
    ordered = prints[order]
    same = ordered[1:] == ordered[:-1]
    repeated = np.zeros(len(prints), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated


def drop_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = WINDOW_WORDS, carried: tuple[str, ...] = (), as_stored: bool = False
) -> DataFrame:
    """Every document's text without the words of any window that also starts elsewhere.

    Returns ``id_column``, ``n_words``, ``n_removed`` and ``kept`` (the words that
    stay, joined by single spaces), one row for each input row.  Words are runs of
    anything but space and the control characters 0x09 to 0x0D.  Every occurrence
    goes, the first one included, and windows are judged on the input.  Texts that
    are null, empty or shorter than a window lose nothing; a null text has no
    words.  Rows that repeat another row's id and text count as further
    occurrences.  The columns ``carried`` are returned as they are; others are not used.
    With ``as_stored``, texts that lose nothing keep their white space, and null stays null.
    """
    keyed = with_row_key(docs, id_column, text_column, carried)
    how = Windowing(by_word=True, width=window_words, run=min(RUN_WORDS, window_words))
    spans = repeated_spans(keyed.select("row_key", "text"), how, _sorted_counts, PART_BYTES)

    passed = ["id", "carried"] if carried else ["id"]

    def keep(batches):
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, first, windows in zip(*(batch.column(c).to_pylist() for c in ("text", "first", "windows")), strict=True):
                words = (text or "").encode().split()
                counts.append(len(words))
                gone = 0
                for a, b in reversed(covered(first or [], windows or [], window_words, len(words))):
                    gone += b - a
                    del words[a:b]
                removed.append(gone)
                kept.append(text if as_stored and not gone else b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, passed), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=[*passed, "n_words", "n_removed", "kept"],
            )

    kinds = ", ".join(f"{c} {keyed.schema[c].dataType.simpleString()}" for c in passed)
    cut = with_spans(keyed, spans).select(*passed, "text", "first", "windows").mapInArrow(
        keep, f"{kinds}, n_words long, n_removed long, kept string"
    )
    return cut.select(F.col("id").alias(id_column), "n_words", "n_removed", "kept", *([F.col("carried.*")] if carried else []))


def repeated_passages_report(spark, folder: str) -> DataFrame:
    """Words removed from each stored document, with a digest of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
