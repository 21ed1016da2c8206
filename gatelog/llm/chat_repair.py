"""Repair the structure of conversations at the least cost.

A repaired conversation may open with a system turn and then alternates
between user and assistant, ending with the assistant; it may also be empty.
Turns are kept, given the other role, or deleted, and empty ones can be
inserted. The edits of a conversation are a path through a lattice: one layer
of nodes per turn, one node per state of the alternation, whole-number costs.

The cheapest path is found by the auction algorithm. Every node has a price,
at first no more than the way to the goal can cost. A path grows from the
start: if the node at its end is priced below its cheapest way on, its price
is raised to that and the path gives the node up, otherwise it goes on to the
node that is cheapest to reach. When it arrives, arcs whose cost equals the
fall in price (the tight ones) form exactly the cheapest paths, and the one
whose edits come first in the alphabet is read off.

Long conversations are cut into stretches of ``STRETCH`` turns, solved from
the last one backwards: the prices at the start of one are the cost of leaving
the one before. So time grows with the number of turns.

What decides about a turn fits one byte. A task therefore holds one byte per
turn of one conversation, never its texts; those are streamed through
once the edits are known.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelog.llm.workers import map_arrow

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
STRETCH = 16
#: Turns before any, after a system turn, after a user turn, after an assistant turn.
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
#: What a turn's byte says besides its role: nothing wrong, cut off, must go.
FINE, CUT, BAD = range(3)
#: Neighbours that a conversation may have.
FOLLOWS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
NEVER = 1 << 60
WHITE = r"\x20\x09-\x0D"
SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string")

Arc = tuple[int, int, str]  # node that it leads to, cost, edit


def _arcs(turns: bytes, node: int, last: bool) -> list[Arc]:
    """The edits possible at a node, which is four times the turns behind it plus its state.

    Behind all turns only inserts are left, and only if no stretch follows.
    """
    layer, state = divmod(node, 4)
    turn_to = ASSISTANT if state == USER else USER
    insert = (4 * layer + turn_to, INSERT, "I")
    if layer == len(turns):
        return [insert] if last else []
    role, fault = divmod(turns[layer], 3)
    found = [insert, (node + 4, DELETE, "D")]
    if fault != BAD:
        extra = TRUNCATED if fault == CUT else 0
        found.append((4 * layer + 4 + turn_to, REROLE + extra, "R"))
        if role == turn_to or (role == SYSTEM and state == START):
            found.append((4 * layer + 4 + role, extra, "K"))
    return found


@lru_cache(maxsize=1 << 14)
def _auction(turns: bytes, ahead: tuple[int, ...], last: bool, starts: tuple[int, ...]) -> list[int]:
    """Prices of all nodes, converged for the paths from the states in ``starts``.

    ``ahead`` is what it costs to reach the goal from each state behind the turns.
    """
    end = 4 * len(turns)
    price = [0] * (end + 4)
    ways = [_arcs(turns, node, last) for node in range(end + 4)]
    for start in starts:
        path = [start]
        while True:
            node = path[-1]
            # Behind the turns, the goal itself is one arc away.
            best, to = (ahead[node - end] if node >= end else NEVER), None
            for other, cost, _ in ways[node]:
                if cost + price[other] < best:
                    best, to = cost + price[other], other
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            elif to is None:
                break
            else:
                path.append(to)
    return price


def _trace(turns: bytes, ahead: tuple[int, ...], last: bool, state: int) -> tuple[str, int]:
    """First of the cheapest edits in the alphabet, and the state that they end in."""
    price = _auction(turns, ahead, last, (state,))
    end = 4 * len(turns)
    goals = {end + q for q in STATES if ahead[q] == price[end + q] < NEVER}
    # Tight arcs that lead to the goal. An insert leads to a node of the same
    # layer, so each layer is gone through twice.
    tight: dict[int, list[tuple[str, int]]] = {}
    for layer in range(end, -1, -4):
        for node in (*range(layer, layer + 4), *range(layer, layer + 4)):
            ways = [(edit, to) for to, cost, edit in _arcs(turns, node, last)
                    if price[node] == cost + price[to] and (to in goals or to in tight)]
            if ways:
                tight[node] = ways
    edits, node = [], state
    while node not in goals:
        edit, node = min(tight[node])
        edits.append(edit)
    return "".join(edits), node - end


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and initials of the edits (keep, rerole, delete, insert) that repair a conversation.

    Each byte of ``turns`` is three times its role's state plus its fault. Of
    equally cheap repairs, the one whose initials come first is returned.
    """
    cuts = range(0, max(len(turns), 1), STRETCH)
    ahead, costs = (0, NEVER, NEVER, 0), array("q")
    for i in reversed(cuts):
        costs.extend(reversed(ahead))
        part = turns[i:i + STRETCH]
        least = min(ahead)  # small numbers keep equal stretches equal
        rest = tuple(a - least if a < NEVER else NEVER for a in ahead)
        ahead = tuple(p + least for p in _auction(part, rest, i == cuts[-1], STATES)[:4])
    cost, state, found = ahead[START], START, []
    costs.reverse()
    for n, i in enumerate(cuts):
        ahead = costs[4 * n:4 * n + 4]
        least = min(ahead)
        rest = tuple(a - least if a < NEVER else NEVER for a in ahead)
        edits, state = _trace(turns[i:i + STRETCH], rest, i == cuts[-1], state)
        found.append(edits)
    return cost, "".join(found)


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with a digest of their text, by which equal places in a conversation are ordered."""
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
                        ).withColumn("key", F.md5("text"))


ORDER = ["conv_id", "turn", "role", "key"]


def judge_chats(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation
    is read by turn, null first, and equal turns by role and text. Each turn's
    first fault counts: ``blank`` (no text but white space), ``duplicate`` (the same role
    and text came earlier) or ``truncated`` (the last character is no ``.``,
    ``!`` or ``?``). Blank and duplicate turns must be deleted.

    Returns one row per conversation: ``conv_id``, ``gaps`` (numbers missing
    between the lowest and highest turn), the number of each fault,
    ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and
    ``audit``: one initial per edit, in order. Null roles and texts count as empty,
    and turns without a ``conv_id`` are one conversation. Other columns are not
    read, and an empty table gives no rows.
    """
    rows = _prepared(turns)
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "key").orderBy("turn")) > 1
    role = F.substring("role", 1, 1)
    state = F.when(role == "s", SYSTEM).when(role == "u", USER).when(role == "a", ASSISTANT).otherwise(START)
    narrow = rows.select(*ORDER, state.alias("state"), (~F.col("text").rlike(f"[^{WHITE}]")).alias("blank"),
                         (~F.col("text").rlike(f"[.!?][{WHITE}]*\\z")).alias("cut"))
    judged = narrow.withColumn("again", again).select(
        *ORDER, "state", F.when(F.col("blank"), 1).when(F.col("again"), 2).when(F.col("cut"), 3).otherwise(0)
        .alias("fault"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        current, codes = None, bytearray()

        def close() -> None:
            cost, audit = cheapest_edits(bytes(codes))
            gaps = numbers[-1] - numbers[0] + 1 - numbers[1] if numbers else 0
            found.append((current[0], gaps, *faults[1:], illegal, cost, audit))

        def batch() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], schema)
            found.clear()
            return out

        for part in batches:
            for conv, turn, state, fault in zip(*[part[i].to_pylist() for i in range(4)]):
                if current != (conv,):
                    if current:
                        close()
                    current, codes, faults, illegal, numbers, before = (conv,), bytearray(), [0] * 4, 0, [], None
                codes.append(3 * state + (0, BAD, BAD, CUT)[fault])
                faults[fault] += 1
                illegal += before is not None and (before, state) not in FOLLOWS
                before = state
                if turn is not None:  # lowest, how many different ones, highest
                    numbers = [numbers[0], numbers[1] + (turn != numbers[2]), turn] if numbers else [turn, 1, turn]
            if len(found) >= 10_000:
                yield batch()
        if current:
            close()
        if found:
            yield batch()

    names = [column.split()[0] for column in SCHEMA.split(", ")]
    schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64()) for n in names])
    # Of equal turns the first is no duplicate.
    dealt = (judged.repartition("conv_id").sortWithinPartitions(*ORDER, F.col("fault") == 2)
             .select("conv_id", "turn", "state", "fault"))
    return map_arrow(dealt, work, SCHEMA)


def repaired_turns(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns that are left after the edits of :func:`judge_chats`.

    Returns ``conv_id``, ``place`` (from 0), ``role`` and ``text``. Inserted
    turns have an empty text. The rows of a conversation lie together and in
    order. A conversation without turns left has no rows.
    """
    plan = judged.select("conv_id", "audit")
    rows = _prepared(turns).unionByName(plan, allowMissingColumns=True)
    # A conversation's edits come before its turns.
    dealt = (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:])
             .select("conv_id", "audit", "role", "text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, place, state = None, "", 0, 0, START
        out: list[tuple] = []

        def put(role: str, text: str) -> None:
            nonlocal place, state
            out.append((conv, place, role, text))
            place += 1
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]

        def insert() -> None:
            nonlocal at
            while at < len(audit) and audit[at] == "I":
                put("assistant" if state == USER else "user", "")
                at += 1

        for part in batches:
            for row in zip(*[column.to_pylist() for column in part.columns]):
                if row[1] is not None:
                    conv, audit, at, place, state = *row[:2], 0, 0, START
                else:
                    edit = audit[at]
                    at += 1
                    if edit == "K":
                        put(row[2], row[3])
                    elif edit == "R":
                        put("assistant" if state == USER else "user", row[3])
                insert()
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                    names=["conv_id", "place", "role", "text"])
                out.clear()

    return map_arrow(dealt, work, "conv_id long, place long, role string, text string")


def chat_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by newlines.

    ``repaired`` comes straight from :func:`repaired_turns`, whose rows are
    already together and in order.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None

        def row() -> tuple:
            return current[0], total.hexdigest()

        for part in batches:
            done = []
            for conv, role, text in zip(*[part[i].to_pylist() for i in range(3)]):
                if current == (conv,):
                    total.update(b"\n")
                else:
                    if current:
                        done.append(row())
                    current, total = (conv,), hashlib.sha256()
                total.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], schema=schema)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row()], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("digest", pa.string())])
    return map_arrow(repaired.select("conv_id", "role", "text"), work, "conv_id long, digest string")
