"""Hashing helpers that tasks take along."""

import pyarrow as pa
from pyspark import cloudpickle

from tillroll.llm.text_units import NOT_SPACE, text_bytes, words


def hashes(texts):
    return words(*text_bytes(pa.array(texts)), NOT_SPACE).values.tolist()


def test_functions_stay_small_and_agree_after_hashing_in_the_sending_process():
    here = hashes(["one two", None, "two"])
    sent = cloudpickle.dumps(words)
    assert len(sent) < 100_000
    there = cloudpickle.loads(sent)(*text_bytes(pa.array(["one two", None, "two"])), NOT_SPACE).values.tolist()
    assert there == here
    assert here[1] == here[2] != here[0]
