"""Repair of conversations whose turns are broken, at the least cost.

A good conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. The edits, with their letters and costs:

    K  keep a turn                                                 0
    R  change its role to user or assistant                        1
    D  delete it                                                   2
    I  insert an empty turn of the user or assistant, anywhere     5

Blank and repeated turns must go. A truncated turn that stays costs 5 more. The
letters of all edits in order are the conversation's audit. Of the cheapest
audits the first in ASCII order counts.

``plan_repairs`` solves many conversations at once. A node is a place between
two turns with the last role so far. Going backwards, each node learns its cost
to the end. Then nodes are ranked by the first letter of their cheapest audit,
by the first two, four, eight and so on: a rank and the rank found as many steps
further on make the next one, and pointers double alike. Equal ranks mean equal
audits, so that each different audit is spelled out once.

Tasks hold about 30 bytes a turn for the longest conversation, never its texts:
``apply_repairs`` streams those. One conversation stays in one task, since its
audit is one value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
LETTERS = np.frombuffer(b" DIKR", np.uint8)  # 0 is the end of an audit
SPACE = " \t\n\x0b\x0c\r"

# The last role so far: none, system, user, assistant. The role that edits may add next.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = np.array([USER, USER, ASSISTANT, USER])
NEVER = 1 << 40
TURNS_AT_ONCE = 20_000

PLAN = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string")


def cheapest_audits(role: np.ndarray, gone: np.ndarray, cut: np.ndarray, sizes: np.ndarray
                    ) -> tuple[np.ndarray, list[str]]:
    """Cost and audit of conversations whose turns follow one another.

    ``role`` numbers each turn's role (0: any other), ``gone`` marks turns that
    must go, ``cut`` truncated ones, and ``sizes`` counts each conversation's turns.
    """
    # Conversation c has sizes[c] + 1 places; turn t lies between place[t] and the next.
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    total = starts[-1]
    last = starts[1:] - 1
    place = np.delete(np.arange(total), last)
    left = np.repeat(last, sizes + 1) - np.arange(total)
    turn = np.full(total, -1)
    turn[place] = np.arange(len(place))

    keep = np.full((total, 4), NEVER)      # cost of K or R, from each last role
    stays = np.where(gone, NEVER, np.where(cut, TRUNCATED, 0))
    keep[place] = (stays + np.where(role == USER, 0, REROLE))[:, None]
    keep[place, USER] = stays + np.where(role == ASSISTANT, 0, REROLE)
    system = np.zeros(total, bool)         # an opening system turn can only be kept
    system[place] = (role == SYSTEM) & ~gone

    cost = np.full((total, 4), NEVER)
    cost[last] = [0, 2 * INSERT, INSERT, 0]
    order = np.argsort(left, kind="stable")
    edges = np.searchsorted(left[order], np.arange(1, left.max(initial=0) + 2))
    for a, b in zip(edges[:-1], edges[1:]):
        at = order[a:b]
        after = cost[at + 1]
        best = np.minimum(after + DELETE, keep[at] + after[:, NEXT])
        held = np.where(system[at], stays[turn[at]] + after[:, SYSTEM], NEVER)
        best[:, NONE] = np.minimum(best[:, NONE], held)
        closed = np.minimum(best, best[:, NEXT] + INSERT)
        closed[:, :USER] = np.minimum(closed[:, :USER], closed[:, [USER]] + INSERT)
        cost[at] = closed

    # The first letter of each node's cheapest audit and the node it leads to.
    node = np.arange(total * 4).reshape(total, 4)
    letter = np.zeros((total, 4), np.int64)
    to = node.copy()
    after = np.vstack((cost[1:], np.full((1, 4), NEVER)))
    inner = np.ones((total, 1), bool)
    inner[last] = False
    same = keep == np.where(turn >= 0, stays[turn] if len(stays) else 0, 0)[:, None]

    def arcs(code: int, optimal: np.ndarray, target: np.ndarray) -> None:
        chosen = optimal & (letter == 0)
        letter[chosen] = code
        to[chosen] = np.broadcast_to(target, to.shape)[chosen]

    ends = ~inner & (cost == 0)
    arcs(1, inner & (cost == after + DELETE), node + 4)
    arcs(2, ~ends & (cost == cost[:, NEXT] + INSERT), node[:, [0]] + NEXT)
    kept = inner & (cost == keep + after[:, NEXT])
    opening = np.zeros((total, 4), bool)
    opening[place, NONE] = system[place] & (cost[place, NONE] == stays + cost[place + 1, SYSTEM])
    arcs(3, opening, node[:, [0]] + 4 + SYSTEM)
    arcs(3, kept & same, node[:, [0]] + 4 + NEXT)
    arcs(4, kept & ~same, node[:, [0]] + 4 + NEXT)

    letter, to = letter.ravel(), to.ravel()
    rank, jump = letter, to
    while letter[jump].any():
        _, rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)
        jump = jump[jump]
    first = starts[:-1] * 4
    _, one, which = np.unique(rank[first], return_index=True, return_inverse=True)

    # Each different audit: the nodes up to 2 ** k letters on, and as many again.
    audit, at, step, jump, reach = np.arange(len(one)), first[one], np.zeros(len(one), np.int64), to, 1
    while True:
        more = letter[jump[at]] > 0
        if not more.any():
            break
        audit, step = np.concatenate((audit, audit[more])), np.concatenate((step, step[more] + reach))
        at, jump, reach = np.concatenate((at, jump[at][more])), jump[jump], reach * 2
    written = letter[at] > 0
    audit, step, at = audit[written], step[written], at[written]
    text = LETTERS[letter[at[np.lexsort((step, audit))]]].tobytes().decode()
    stops = np.concatenate(([0], np.cumsum(np.bincount(audit, minlength=len(one)))))
    spelled = [text[a:b] for a, b in zip(stops[:-1], stops[1:])]
    return cost[starts[:-1], NONE], [spelled[i] for i in which]


def _plan(turns: pa.Table) -> pa.RecordBatch:
    """Faults and audits of whole conversations; rows without a place only name one."""
    ids = turns["conv_id"].combine_chunks()
    numbered = ids.dictionary_encode("encode").indices.to_numpy()
    new = np.ones(len(numbered), bool)
    new[1:] = numbered[1:] != numbered[:-1]
    owner = np.cumsum(new) - 1
    n = owner[-1] + 1

    real = turns["present"].to_numpy()
    owner = owner[real]
    role, blank, cut, a, b = (turns[c].to_numpy()[real] for c in ("role", "blank", "cut", "hash_a", "hash_b"))

    def count(flags: np.ndarray, of: np.ndarray = owner) -> np.ndarray:
        return np.bincount(of[flags], minlength=n)

    by_text = np.lexsort((np.arange(len(owner)), b, a, owner))
    again = np.zeros(len(owner), bool)
    again[by_text[1:]] = np.logical_and.reduce([x[by_text[1:]] == x[by_text[:-1]] for x in (owner, a, b)])
    repeated = again & ~blank
    truncated = cut & ~blank & ~again

    follows = owner[1:] == owner[:-1]
    pair = role[:-1] * 4 + role[1:]
    legal = np.isin(pair, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])

    turn = turns["turn"].filter(turns["present"])
    known = turn.is_valid().to_numpy()
    number, of = turn.drop_null().to_numpy(), owner[known]
    first = np.ones(len(of), bool)
    first[1:] = of[1:] != of[:-1]
    final = np.roll(first, -1)
    distinct = first.copy()
    distinct[1:] |= number[1:] != number[:-1]
    gaps = np.zeros(n, np.int64)
    gaps[of[first]] = number[final] - number[first] + 1
    gaps -= count(distinct, of)

    cost, audits = cheapest_audits(role, blank | again, truncated, np.bincount(owner, minlength=n))
    return pa.RecordBatch.from_arrays(
        [ids.filter(pa.array(new)), *(pa.array(x, pa.int64()) for x in (
            gaps, count(blank), count(repeated), count(truncated), count(~legal & follows, owner[1:]), cost)),
         pa.array(audits, pa.string())],
        names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows as tables that end where a conversation ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(map(len, held)) < TURNS_AT_ONCE:
            continue
        ids = batch.column(0)
        last, start = ids[-1].as_py(), len(batch)
        while start and ids[start - 1].as_py() == last:
            start -= 1
        if start:
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, start)])
            held = [batch.slice(start)]
    if held:
        yield pa.Table.from_batches(held)


def _read(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that mend it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    follow each other by number, null first, then by role and text. A null role or
    text reads as one space. Columns, after conv_id: gaps (numbers missing between
    the first and last turn), blank, duplicate and truncated (turns by their first
    fault), illegal (neighbours whose roles may not follow each other), cost, audit.

    ``conversations`` names conversations, in column conv_id, that have a row even
    if no turn of theirs is left: zeros and an empty audit. Turns without a conv_id
    make up one conversation.
    """
    end = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    known = F.substring("role", 1, 1)
    rows = _read(turns).select(
        "conv_id", "turn", "role", "text", F.lit(True).alias("present"),
        F.when(known == "s", SYSTEM).when(known == "u", USER).when(known == "a", ASSISTANT).otherwise(0).alias("code"),
        (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("cut"),
        F.xxhash64("role", "text").alias("hash_a"), F.xxhash64("text", F.lit(1), "role").alias("hash_b"))
    if conversations is not None:
        named = conversations.select("conv_id").distinct().select(
            "conv_id", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text")),
            F.lit(False).alias("present"), F.lit(0).alias("code"), *(F.lit(False).alias(c) for c in ("blank", "cut")),
            *(F.lit(0).cast("long").alias(c) for c in ("hash_a", "hash_b")))
        rows = rows.union(named)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return (ordered.select("conv_id", "turn", F.col("code").alias("role"), "present", "blank", "cut", "hash_a", "hash_b")
            .mapInArrow(lambda batches: map(_plan, _whole_conversations(batches)),
                        PLAN.format(id=turns.schema["conv_id"].dataType.simpleString())))


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, turn, role, text), numbered from 0.

    ``plans`` comes from ``plan_repairs`` over the same turns. The rows of a
    conversation lie together and in order within one partition.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    none = F.lit(None).cast("string")
    rows = plans.select("conv_id", "audit", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                        none.alias("role"), none.alias("text")).union(
        _read(turns).select("conv_id", none.alias("audit"), "turn", "role", "text"))
    names = {USER: "user", ASSISTANT: "assistant"}

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, last, n = "", 0, NONE, 0
        for batch in batches:
            out = []

            def add(conv_id, role: str, text: str) -> None:
                nonlocal n
                out.append((conv_id, n, role, text))
                n += 1

            for conv_id, plan, _, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if plan is not None:
                    audit, at, last, n = plan, 0, NONE, 0
                else:
                    letter, at = audit[at], at + 1
                    if letter == "K":
                        last = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                        add(conv_id, role, text)
                    elif letter == "R":
                        last = int(NEXT[last])
                        add(conv_id, names[last], text)
                while audit[at:at + 1] == "I":
                    at, last = at + 1, int(NEXT[last])
                    add(conv_id, names[last], "")
            columns = list(zip(*out)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field(0).type), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())],
                names=["conv_id", "turn", "role", "text"])

    # A null audit marks a turn; its plan comes first.
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
            .mapInArrow(edit, f"conv_id {kind}, turn long, role string, text string"))


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, joined by line breaks.

    Takes the result of ``apply_repairs`` as it is, since it relies on its order.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if turn == 0:
                    if current:
                        done.append((current[0], current[1].hexdigest()))
                    current = (conv_id, hashlib.sha256())
                current[1].update(f"{chr(10) if turn else ''}{role}:{text}".encode())
            yield from emit(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if current:
            yield from emit([(current[0], current[1].hexdigest())], kind)

    def emit(rows: list[tuple], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        if rows:
            ids, hashes = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes)], names=["conv_id", "sha256"])

    return repaired.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
