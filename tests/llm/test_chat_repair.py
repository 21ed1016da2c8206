"""Cheapest repairs against Dijkstra's algorithm, and faults of made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from gatelog.llm import chat_repair as cr


def plain_repair(turns: bytes) -> tuple[int, str]:
    """First of the cheapest edits by Dijkstra's algorithm on (cost, edits so far)."""
    queue, done = [(0, "", 0, cr.START)], set()
    while True:
        cost, edits, at, state = heapq.heappop(queue)
        if at == len(turns) and state in (cr.START, cr.ASSISTANT):
            return cost, edits
        if (at, state) in done:
            continue
        done.add((at, state))
        turn_to = cr.ASSISTANT if state == cr.USER else cr.USER
        heapq.heappush(queue, (cost + 5, edits + "I", at, turn_to))
        if at < len(turns):
            role, fault = divmod(turns[at], 3)
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, state))
            if fault != cr.BAD:
                extra = 5 * (fault == cr.CUT)
                heapq.heappush(queue, (cost + 1 + extra, edits + "R", at + 1, turn_to))
                if role == turn_to or (role == cr.SYSTEM and state == cr.START):
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, role))


@pytest.mark.parametrize("stretch", [1, 5, cr.STRETCH])
def test_edits_against_dijkstra(monkeypatch, stretch):
    monkeypatch.setattr(cr, "STRETCH", stretch)
    rng = random.Random(stretch)
    for length in [0, 1, 2, 3, 4, 6, 9, 16, 17, 40] * 40:
        turns = bytes(3 * rng.choice([0, 1, 2, 2, 3, 3]) + rng.choice([0, 0, 0, 1, 2]) for _ in range(length))
        assert cr.cheapest_edits(turns) == plain_repair(turns)


# Conversations made up for this test, with the faults they are meant to show.
CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi!"), (0, "user", "Hi!"), (3, "assistant", " \t"), (4, "assistant", "Hello.")],
    3: [(None, "user", "Well?"), (5, "user", "Cut off"), (9, "assistant", "Yes. \n")],
    4: [(0, None, "Who?"), (1, "tool", None)],
    None: [(0, "user", "No id."), (1, "assistant", "None!")],
    5: [(i, ("user", "assistant")[i % 2], f"Turn {i}." + "x" * 5000 + ".") for i in range(301)],
}


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(conv, *turn, "k", 1, "a") for conv, chat in CHATS.items() for turn in chat]
    schema = "conv_id long, turn long, role string, text string, key string, state int, audit string"
    return spark.createDataFrame(rows, schema).repartition(4).cache()


def test_faults_and_edits_of_conversations(turns):
    found = {r.conv_id: tuple(r)[1:] for r in cr.judge_chats(turns).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 0, 2, 4, "KDDK"),
        3: (3, 0, 0, 1, 1, 2, "KDK"),
        4: (0, 1, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        5: (0, 0, 0, 0, 0, *plain_repair(bytes(3 * (2 + i % 2) for i in range(301)))),
    }


def test_repaired_turns_and_their_digests(turns):
    repaired = cr.repaired_turns(turns, cr.judge_chats(turns))
    chats: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        assert r.place == len(chats.setdefault(r.conv_id, []))
        chats[r.conv_id].append((r.role, r.text))
    assert chats[2] == [("user", "Hi!"), ("assistant", "Hello.")]
    assert chats[3] == [("user", "Well?"), ("assistant", "Yes. \n")]
    assert len(chats[5]) == 300 and 4 not in chats
    for chat in chats.values():
        roles = [role for role, _ in chat if role != "system"]
        assert roles == ["user", "assistant"] * (len(roles) // 2)
    expected = {conv: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in chat).encode()).hexdigest()
                for conv, chat in chats.items()}
    assert {r.conv_id: r.digest for r in cr.chat_digests(repaired).collect()} == expected


def test_inserted_and_reroled_turns(spark):
    # Made up: a question that must not be lost stands between two answers.
    rows = [(1, i, role, f"{i}.") for i, role in enumerate(["user", "user", "assistant", "assistant"])]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    judged = cr.judge_chats(table).first()
    assert (judged.cost, judged.audit) == plain_repair(bytes([6, 6, 9, 9])) == (2, "KRRK")
    roles = [r.role for r in cr.repaired_turns(table, cr.judge_chats(table)).orderBy("place").collect()]
    assert roles == ["user", "assistant", "user", "assistant"]
    assert cr.judge_chats(table.limit(0)).count() == 0
    assert cr.repaired_turns(table.limit(0), cr.judge_chats(table.limit(0))).count() == 0
