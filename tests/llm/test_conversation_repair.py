"""Conversation repair against a search over all edits, on turns made up for the test."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from lakeshore.llm.conversation_repair import apply_repairs, conversation_hashes, plan_repairs

SCHEMA = "conv_id long, turn long, role string, text string, audit string, present int"
BLANK = " \t\n\x0b\x0c\r"


def faults(rows):
    """Each turn's first fault, in order; rows are (turn, role, text)."""
    seen, found = set(), []
    for _, role, text in rows:
        end = text.strip(BLANK)[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else
                     "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Least (cost, audit) by trying edits in order of cost and letters, and the repaired turns."""
    found = faults(rows)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, out = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, [f"{r}:{t}" for r, t in out]
        follow = {"": "u", "s": "u", "a": "u", "u": "a"}[last]
        name = {"u": "user", "a": "assistant"}[follow]
        heapq.heappush(queue, (cost + 5, audit + "I", i, follow, (*out, (name, ""))))
        if i == len(rows):
            continue
        _, role, text = rows[i]
        heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last, out))
        if found[i] in ("blank", "duplicate"):
            continue
        cost += 5 * (found[i] == "truncated")
        if role[:1] == follow or (role[:1] == "s" and not last):
            heapq.heappush(queue, (cost, audit + "K", i + 1, role[0], (*out, (role, text))))
        heapq.heappush(queue, (cost + 1, audit + "R", i + 1, follow, (*out, (name, text))))


def expected(rows):
    rows = sorted(((t, *(" " if x is None else x for x in r)) for t, *r in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    found, turns = faults(rows), [t for t, _, _ in rows if t is not None]
    cost, audit, out = cheapest(rows)
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def repaired(turns, conversations=None):
    plans = plan_repairs(turns, conversations).cache()
    hashes = {r.conv_id: r.sha256 for r in conversation_hashes(apply_repairs(turns, plans)).collect()}
    return {r.conv_id: (*r[1:], hashes.get(r.conv_id, hashlib.sha256().hexdigest())) for r in plans.collect()}


def test_repairs_equal_a_search_over_all_edits(spark):
    r = random.Random(3)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why? ", "cut off", "", " \n", None, "é. ", "Well.\t"]
    chats = {c: [(r.choice([None, *range(9)]), r.choice(roles), r.choice(texts) if r.random() < .5 else f"{i} said.")
                 for i in range(r.choice([1, 2, 3, 5, 8, 13]))] for c in range(300)}
    chats[None] = [(0, "user", "Hello."), (2, "assistant", "Hello there.")]
    chats[1000] = [(i, ("user", "assistant")[i % 2], f"Turn {i}{'.' if i % 7 else ''}") for i in range(1500)]
    rows = [(c, *t, "x", 7) for c, turns in chats.items() for t in turns]
    r.shuffle(rows)
    got = repaired(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got == {c: expected(turns) for c, turns in chats.items()}


@pytest.mark.parametrize("rows, audit, cost", [
    ([(0, "user", "A."), (1, "assistant", "B.")], "KK", 0),
    ([(0, "assistant", "A.")], "D", 2),
    ([(0, "user", "A."), (1, "user", "B.")], "KR", 1),
    ([(0, "system", "A."), (1, "user", "B."), (2, "assistant", "")], "RRD", 4),
])
def test_cheapest_audits(spark, rows, audit, cost):
    plan = plan_repairs(spark.createDataFrame([(1, *r) for r in rows], "conv_id long, turn long, role string, text string"))
    assert [(r.audit, r.cost) for r in plan.collect()] == [(audit, cost)]


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert plan_repairs(none).count() == 0 and apply_repairs(none, plan_repairs(none)).count() == 0
    got = repaired(none, spark.range(2).select(F.col("id").alias("conv_id")))
    assert got == {c: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) for c in (0, 1)}
