"""Conversation repair, compared with trying out all edits; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from tillroll.llm import conversation_repair
from tillroll.llm.conversation_repair import ASSISTANT, START, SYSTEM, USER, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, id string, summary int"


def plain_repair(turns):
    """All counts and the best of all edits of (turn, role, text), by going through the turns once for each way so far."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    numbers = {t[0] for t in turns if t[0] is not None}
    counts = {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": 0, "duplicate": 0, "truncated": 0}
    roles = [t[1][:1] for t in turns]
    counts["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
    ways, seen = {"": (0, "", [])}, set()

    def keep_best(found):
        best = {}
        for role_line, way in found:  # only the first and the last role and their number modulo 2 matter for what may follow
            short = role_line if len(role_line) < 3 else role_line[0] + role_line[-1] + "."
            if short not in best or way[:2] < best[short][1][:2]:
                best[short] = role_line, way
        return dict(best.values())

    def with_inserts(ways):
        found = list(ways.items())
        for line, (cost, audit, out) in ways.items():
            for n in range(1, 4):
                for new in product("ua", repeat=n):
                    more = [("user:" if r == "u" else "assistant:") for r in new]
                    found.append((line + "".join(new), (cost + 3 * n, audit + "I" * n, out + more)))
        return keep_best([f for f in found if re.fullmatch("s?(ua)*u?", f[0])])

    for _, role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        found = []
        for line, (cost, audit, out) in with_inserts(ways).items():
            found.append((line, (cost + 4, audit + "D", out)))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                found.append((line + (role[:1] or "?"), (cost + extra, audit + "K", [*out, f"{role}:{text}"])))
                found += [(line + r[0], (cost + extra + 3, audit + "R", [*out, f"{r}:{text}"])) for r in ("user", "assistant")]
        ways = keep_best([f for f in found if re.fullmatch("s?(ua)*u?", f[0])])
    cost, audit, out = min(w for line, w in with_inserts(ways).items() if re.fullmatch("(s?(ua)+)?", line))
    return counts | {"cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(out).encode()).hexdigest()}


def made_up_turns(rng, conversations, longest):
    texts = ["Yes.", "No!", "Why?", "so", "", " \n", "Right. \t", "é", "?"]
    rows = []
    for conv in range(conversations):
        for turn in range(rng.randint(1, longest)):
            if rng.random() < 0.8:
                role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", "usher", None]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
                text = rng.choice(texts) if rng.random() < 0.5 else f"Turn {rng.random()}."
                rows += [(conv, None if rng.random() < 0.03 else turn, role, text if rng.random() < 0.97 else None, "x", 1)] * rng.choice([1, 1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("piece_bits", [9, 2])
def test_repair_matches_trying_out_all_edits(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", piece_bits)
    rows = made_up_turns(random.Random(piece_bits), 120, 14) + [(None, 0, "user", "Hello?", "y", 2)]
    by_conversation = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by_conversation[conv].append((turn, role or "", text or ""))
    found = {r.conv_id: r.asDict() for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()}
    assert set(found) == set(by_conversation)
    for conv, turns in by_conversation.items():
        want = plain_repair(turns)
        assert {k: found[conv][k] for k in want} == want, (conv, turns)


def test_long_conversation_in_many_pieces(spark):
    rows = [(7, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", "", 0) for t in range(3000) if t % 100 != 50]
    out = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)).first()
    assert (out.gaps, out.cost, out.illegal) == (30, 90, 30)
    assert len(out.audit) == 3000 and out.audit.count("I") == 30


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).count() == 0
    named = spark.createDataFrame([(5,), (5,), (None,)], "conv_id long")
    found = repair_conversations(none, named).collect()
    assert len(found) == 2
    assert all((r.gaps, r.cost, r.audit, r.repaired_sha256) == (0, 0, "", hashlib.sha256(b"").hexdigest()) for r in found)


def test_search_ends_soon_on_hard_conversations():
    rng = random.Random(2)
    for marks in ("UUUUAAAA", "sssu", "uuuaaasx-UAX", "X-"):
        turns = "".join(rng.choice(marks) for _ in range(512))
        costs = [cheapest_edits(turns, START, goal) for goal in (SYSTEM, USER, ASSISTANT)]
        assert costs[1] and costs[2]
