"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from ledgerline.llm import turn_repair
from ledgerline.llm.turn_repair import repair_conversations, summarise_repairs

SPACES = " \t\n\x0b\f\r"


def faults(rows):
    seen = set()
    for role, text in rows:
        bare = text.strip(SPACES)
        yield "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))


def plain_repair(rows):
    """Cheapest edits, then ASCII-least, by trying all in order of cost and letters."""
    found = list(faults(rows))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) + 1:
            return cost, audit, "\n".join(lines)
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for new in follow.replace("s", ""):
            name = {"u": "user:", "a": "assistant:"}[new]
            heapq.heappush(queue, (cost + 5, audit + "I", at, new, (*lines, name)))
            if at < len(rows) and found[at] not in ("blank", "duplicate") and rows[at][0][:1] != new:
                heapq.heappush(queue, (cost + 1 + 5 * (found[at] == "truncated"), audit + "R", at + 1, new, (*lines, name + rows[at][1])))
        if at == len(rows):
            if last in ("", "a"):
                heapq.heappush(queue, (cost, audit, at + 1, last, lines))
            continue
        role, text = rows[at]
        heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, lines))
        if role[:1] and role[:1] in follow and found[at] not in ("blank", "duplicate"):
            heapq.heappush(queue, (cost + 5 * (found[at] == "truncated"), audit + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))


def plain_row(conversation):
    rows = sorted(conversation, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = {t for t, _, _ in rows if t is not None}
    said = [r[1:] for r in rows]
    found = list(faults(said))
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:])]
    cost, audit, text = plain_repair(said)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())


def make(pick, n):
    texts = ["Yes.", "No", "What?", " ", "", "Fine!\n", "Go on", "Über."]
    return [(pick.choice([None, *range(2 * n)]), pick.choice(["user", "assistant", "user", "assistant", "system", " "]),
             pick.choice(texts) if pick.random() < 0.3 else f"Words {pick.random()}{pick.choice('..!?x')}") for _ in range(n)]


@pytest.mark.parametrize("part_rows", [turn_repair.PART_ROWS, 20])
def test_repairs_match_plain_search(spark, monkeypatch, part_rows):
    monkeypatch.setattr(turn_repair, "PART_ROWS", part_rows)
    pick = random.Random(11)
    talks = {i: make(pick, pick.choice([1, 2, 3, 5, 8])) for i in range(150)}
    talks |= {None: make(pick, 4), 1000: make(pick, 700), 1001: [(3, "user", "Again.")] * 40 + [(4, "user", "Again.")] * 3, 1002: [(None, "user", " ")]}
    talks[1003] = [(0, "user", "Long. " * 50_000), (1, "assistant", "Short.")]
    rows = [(key, *row, "old") for key, talk in talks.items() for row in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edit string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in summarise_repairs(repair_conversations(table)).collect()}
    assert got == {key: plain_row(talk) for key, talk in talks.items()}


def test_edits_give_the_repaired_turns(spark):
    rows = [("x", 1, "system", "Be kind."), ("x", 2, "assistant", "Hi."), ("x", 3, "assistant", "Hi."), ("x", 4, "user", None), ("y", 1, None, "Who?")]
    edits = repair_conversations(spark.createDataFrame(rows, "name string, at int, who string, said string"), "name", "at", "who", "said")
    got = sorted((tuple(r) for r in edits.select("name", "part", "place", "edit", "who", "said").collect()), key=lambda r: r[:3])
    assert [(r[0], *r[3:]) for r in got] == [
        ("x", "R", "user", "Be kind."), ("x", "K", "assistant", "Hi."), ("x", "D", None, None), ("x", "D", None, None), ("y", "D", None, None)]


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert summarise_repairs(repair_conversations(none)).count() == 0
