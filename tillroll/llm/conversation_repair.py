"""Repair the turn order of conversations with the cheapest edits.

A repaired conversation may begin with a system turn and then alternates between user and assistant.
Blank and repeated turns must go.  A depth-first branch-and-bound search finds the edits: it follows the
most promising edit first, and leaves whatever cannot beat the best repair known so far, or comes
to a point that was already reached by a better way.

Long conversations are cut into pieces of bounded length.  Each piece is searched for every state in which
the turns before may leave it, on all executors side by side, and the pieces' answers are then put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_units import slices
from tillroll.storage import Workspace

SPACE = " \t\n\x0b\x0c\r"
PIECE_BITS = 9  # turns of a piece: at most 2 ** PIECE_BITS

CHANGE_ROLE, DELETE, INSERT, LEAVE_TRUNCATED = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired turns so far end with
LEGAL = ("su", "ua", "au")


def _due(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _edits(turn: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: letter, cost and next state.

    ``turn`` is the role's initial (x for other roles), in upper case if the text is truncated, or - if the turn must go.
    """
    edits = [("D", DELETE, state)]
    if turn != "-":
        extra = LEAVE_TRUNCATED if turn.isupper() else 0
        stays = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
        if stays == _due(state) or (stays == SYSTEM and state == START):
            edits.append(("K", extra, stays))
        edits.append(("R", CHANGE_ROLE + extra, _due(state)))
    return edits


def _least_costs(turns: str, goal: int) -> list[list[float]]:
    """For each place and state, what the turns from there on cost at least to end in ``goal``."""
    costs = [[0 if state == goal else float("inf") for state in range(4)]]
    for turn in reversed(turns):
        after = costs[-1]
        here = [min(cost + after[to] for _, cost, to in _edits(turn, state)) for state in range(4)]
        for _ in range(2):  # insertions lead from one state to another, at most around once
            here = [min(cost, INSERT + here[_due(state)]) for state, cost in enumerate(here)]
        costs.append(here)
    return costs[::-1]


def cheapest_edits(turns: str, start: int, goal: int) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from state ``start`` to ``goal``; of equal ones the first by ASCII.

    Turns may be inserted before each turn, not after the last.  None if ``goal`` can't be reached.
    """
    bound = _least_costs(turns, goal)
    if bound[0][start] == float("inf"):
        return None
    incumbent: tuple[float, str] = (float("inf"), "")
    reached: dict[tuple[int, int], tuple[float, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        place, state, cost, audit = stack.pop()
        if (cost + bound[place][state], audit) >= (incumbent[0], incumbent[1][: len(audit)]):
            continue
        if (place, state) in reached and reached[place, state] <= (cost, audit):
            continue
        reached[place, state] = cost, audit
        if place == len(turns):
            if state == goal:
                incumbent = cost, audit
            continue
        branches = [(cost + more + bound[place + 1][to], letter, place + 1, to, cost + more) for letter, more, to in _edits(turns[place], state)]
        branches.append((cost + INSERT + bound[place][_due(state)], "I", place, _due(state), cost + INSERT))
        for total, letter, at, to, spent in sorted(branches, reverse=True):
            if total <= incumbent[0]:
                stack.append((at, to, spent, audit + letter))
    return int(incumbent[0]), incumbent[1]


def _ways(turns: str) -> list[dict]:
    """The cheapest edits of a piece for every state before and after it."""
    found = [(start, goal, cheapest_edits(turns, start, goal)) for start in range(4) for goal in range(4)]
    return [{"start": s, "goal": g, "cost": way[0], "audit": way[1]} for s, g, way in found if way]


class _Repair:
    """Puts the pieces of one conversation together, then repairs its turns one by one."""

    def __init__(self, summary: dict | None) -> None:
        self.summary = summary or {}
        self.illegal, self.last = 0, ""
        self.settled: list[str] = []
        self.best = {START: (0, "")}
        self.letters: Iterator[str] | None = None
        self.state, self.hash, self.lines = START, hashlib.sha256(), 0

    def add_piece(self, roles: str, ways: list[dict]) -> None:
        joined = self.last + roles
        self.illegal += sum(joined[i : i + 2] not in LEGAL for i in range(len(joined) - 1))
        self.last = joined[-1]
        following: dict[int, tuple[int, str]] = {}
        for way in ways:
            if way["start"] in self.best:
                cost, audit = self.best[way["start"]]
                new = cost + way["cost"], audit + way["audit"]
                following[way["goal"]] = min(following.get(way["goal"], new), new)
        same = commonprefix([audit for _, audit in following.values()])  # these edits are certain
        self.settled.append(same)
        self.best = {state: (cost, audit[len(same) :]) for state, (cost, audit) in following.items()}

    def close(self) -> None:
        """Choose the edits; an unanswered turn gets an answer."""
        missing = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
        self.cost, rest = min((cost + INSERT * len(missing[s]), audit + missing[s]) for s, (cost, audit) in self.best.items())
        self.audit = "".join([*self.settled, rest])
        self.letters = iter(self.audit)

    def _write(self, role: str, text: str, state: int) -> None:
        self.hash.update(("\n" if self.lines else "").encode() + role.encode() + b":" + text.encode())
        self.lines, self.state = self.lines + 1, state

    def _write_new(self, text: str) -> None:
        due = _due(self.state)
        self._write("user" if due == USER else "assistant", text, due)

    def add_turn(self, role: str, text: str) -> None:
        if self.letters is None:
            self.close()
        while (letter := next(self.letters)) == "I":
            self._write_new("")
        if letter == "K":
            self._write(role, text, {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]])
        elif letter == "R":
            self._write_new(text)

    def result(self) -> dict:
        if self.letters is None:
            self.close()
        for _ in self.letters:
            self._write_new("")
        counts = {name: self.summary.get(name) or 0 for name in ("gaps", "blank", "duplicate", "truncated")}
        return counts | {"illegal": self.illegal, "cost": self.cost, "audit": self.audit, "repaired_sha256": self.hash.hexdigest()}


OUTPUT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _faults(turns: DataFrame, work: Workspace) -> DataFrame:
    """Every turn without its text: its ``place`` in the order of all, ``role`` initial and ``fault``."""
    order = [F.col("id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    ending = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    placed = work.stored(
        turns.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            "id",
            "turn",
            F.monotonically_increasing_id().alias("place"),
            F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x").alias("role"),
            F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("content"),
            F.when(ending == "", "blank").when(~ending.isin(".", "!", "?"), "truncated").alias("fault"),
        ),
        "places",
    )
    first = placed.groupBy("id", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    repeated = F.when((F.col("fault") == "blank") | F.col("first"), F.col("fault")).otherwise("duplicate")
    return placed.join(first, "place", "left").select("id", "turn", "place", "role", repeated.alias("fault"))


def _solved_pieces(faults: DataFrame) -> DataFrame:
    """``id``, ``piece``, ``roles`` and ``ways`` (see :func:`_ways`) of every stretch of turns."""
    marked = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("role")).otherwise(F.col("role"))
    pieces = (
        faults.groupBy("id", F.shiftright("place", PIECE_BITS).alias("piece"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "role", marked.alias("mark")))).alias("turns"))
        .select("id", "piece", F.array_join("turns.role", "").alias("roles"), F.array_join("turns.mark", "").alias("marks"))
    )
    kind = faults.schema["id"].dataType.simpleString()
    ways = pa.list_(pa.struct([("start", pa.int32()), ("goal", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))

    def solve(batches):
        known = lru_cache(maxsize=1 << 12)(_ways)  # most short conversations have the same few faults
        for batch in batches:
            found = pa.array([known(marks) for marks in batch.column("marks").to_pylist()], ways)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "piece", "roles")), found], names=["id", "piece", "roles", "ways"])

    return pieces.mapInArrow(solve, f"id {kind}, piece long, roles string, ways array<struct<start:int,goal:int,cost:long,audit:string>>")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (``id_column``, turn, role, text).

    Turns are taken by ``turn`` (nulls first), then role and text; null roles and texts count as empty.
    A turn's first fault counts: ``blank`` (nothing but white space), ``duplicate`` (role and text
    stood in an earlier turn), ``truncated`` (does not end in . ! or ?).  ``gaps`` are numbers missing between the
    lowest and highest turn, ``illegal`` neighbours whose roles can't follow each other.  ``audit`` has one
    letter for each edit in order: K keeps a turn, R gives it the role that is due (cost 3), D deletes it (4), I inserts
    an empty turn (3).  Truncated turns that stay cost 3 more.  Of equally cheap repairs the first by ASCII is taken.
    ``repaired_sha256`` is over the repaired ``role:text`` lines.

    ``conversations`` may name more conversations (``id_column``) that get a row even if they have no
    turns: zeros, an empty audit and the hash of nothing.  A null id is a conversation of its own.

    One task hashes a conversation's text, since its hash depends on all of it in order; it holds
    one letter for each turn, never the texts.
    """
    rows = turns.select(
        F.col(id_column).alias("id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    work = Workspace(turns.sparkSession, "conversations")
    faults = work.stored(_faults(rows, work), "faults")
    counted = {f: F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")}
    by_turn = faults.groupBy("id", "turn").agg(*counted.values())
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    summary = by_turn.groupBy("id").agg(gaps, *(F.sum(f).alias(f) for f in counted)).select("id", F.struct("gaps", *counted).alias("summary"))
    stream = summary.withColumn("kind", F.lit(1))
    if conversations is not None:
        named = conversations.select(F.col(id_column).cast(rows.schema["id"].dataType).alias("id")).distinct()
        stream = stream.unionByName(named.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    stream = stream.unionByName(_solved_pieces(faults).withColumn("kind", F.lit(2)), allowMissingColumns=True)
    stream = stream.unionByName(rows.withColumn("kind", F.lit(3)), allowMissingColumns=True)
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", *(f.split()[0] for f in OUTPUT.split(", "))]

    def repair(batches):
        now, open_one = None, None
        for batch in batches:
            done = []
            for part in slices(batch, "text"):
                for r in part.to_pylist():
                    if open_one is None or r["id"] != now:
                        if open_one is not None:
                            done.append({"id": now} | open_one.result())
                        now, open_one = r["id"], _Repair(r["summary"])
                    if r["kind"] == 1:
                        open_one.summary = r["summary"]
                    elif r["kind"] == 2:
                        open_one.add_piece(r["roles"], r["ways"])
                    elif r["kind"] == 3:
                        open_one.add_turn(r["role"], r["text"])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=_output_schema(batch.schema.field("id").type))
        if open_one is not None:
            yield pa.RecordBatch.from_pylist([{"id": now} | open_one.result()], schema=_output_schema(batch.schema.field("id").type))

    def _output_schema(id_type):
        texts = {"audit", "repaired_sha256"}
        return pa.schema([("id", id_type), *((n, pa.string() if n in texts else pa.int64()) for n in names[1:])])

    order = [F.col("id"), F.col("kind"), F.col("piece"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    repaired = stream.repartition("id").sortWithinPartitions(*order).mapInArrow(repair, f"id {kind}, {OUTPUT}")
    return work.result(repaired.withColumnRenamed("id", id_column))
