"""Near-duplicate vectors against brute force, and collapsing of chat snapshots."""

from __future__ import annotations

import numpy as np
import pytest

from gatelog.llm import chats, lattice, linking


@pytest.mark.parametrize("block", [lattice.BLOCK_ROWS, 7])
def test_links_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 32))
    x = np.concatenate([centres, centres[:30] + 0.2 * rng.normal(size=(30, 32)),
                        centres[0] + 0.15 * rng.normal(size=(40, 32)), 3 * centres[:5]])
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, x[0][:8].tolist()]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(None, x[0].tolist(), 0)]
    found = {r.vec_id: r for r in lattice.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, hub int")).collect()}
    assert len(found) == len(rows)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = near.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(x))])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert all(found[i].component_id <= i and found[i].kept == (found[i].component_id == i) for i in range(len(x)))
    assert all(found[i].component_id == i - 130 for i in range(131, 135))
    assert all((found[1000 + i].n_links, found[1000 + i].kept) == (0, True) for i in range(len(odd)))


@pytest.mark.parametrize("rows", [100, 20_000, 2_000_000])
@pytest.mark.parametrize("cosine", [0.9, 0.97])
def test_recall_at_the_threshold(rows, cosine):
    rng = np.random.default_rng(4)
    a = rng.normal(size=(2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = rng.normal(size=a.shape)
    b -= (a * b).sum(1, keepdims=True) * a
    b = cosine * a + np.sqrt(1 - cosine ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    keys = [lattice.cell_keys(v, lattice.layout(rows, cosine)) for v in (a, b)]
    assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in zip(*keys)]) >= 0.93


def test_unrelated_vectors_meet_in_proportion_to_the_rows():
    met = []  # five times the rows, twice over
    for rows in (4_000, 100_000):
        x = np.random.default_rng(5).normal(size=(rows, 64))
        keys = lattice.cell_keys(x / np.linalg.norm(x, axis=1, keepdims=True), lattice.layout(rows, 0.9))
        _, n = np.unique(keys, return_counts=True)
        met.append((n * (n - 1) // 2).sum())
    assert 0 < met[1] <= 6 ** 2 * met[0]


def test_frequent_keys_change_no_group(spark, monkeypatch):
    rows = [(i, [i % 40, 1000 + i // 2, *([7777] if i % 3 else [])]) for i in range(600)]
    keyed = spark.createDataFrame(rows, "id long, keys array<long>").repartition(5)
    found = []
    for least in (10, 128, 10_000):
        monkeypatch.setattr(linking, "FREQUENT", least)
        frequent = linking.frequent_hubs(keyed)
        found.append((frequent.count(), sorted(map(tuple, linking.shared_groups(keyed, frequent).collect()))))
    assert [n for n, _ in found] == [41, 1, 0]
    assert found[0][1] == found[1][1] == found[2][1]


def test_only_the_longest_snapshots_are_rendered(spark):
    # Chats made up for this test.
    talk = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None), (None, "bye")]
    rows = [(c, t, *talk[t], "x") for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)]
    rows += [(5, 0, "user", "hi", "x"), (5, 1, "assistant", "other", "x"), (5, 1, "assistant", "other", "y"),
             (6, None, "user", "late", "x"), (6, 0, "user", "first", "x"), (None, 0, "user", "alone", "x")]
    schema = "conv_id long, turn long, role string, text string, turns string"
    table = spark.createDataFrame(rows, schema)
    found = {r.conv_id: r for r in chats.format_chats(table).collect()}
    assert {k: (r.n_turns, r.n_copies) for k, r in found.items()} == {
        2: (4, 2), 5: (2, 1), 6: (2, 1), None: (1, 1)}
    assert found[2].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n"
                             "<|im_start|>user\n<|im_end|>\n<|im_start|>\nbye<|im_end|>\n")
    assert found[6].text.index("first") < found[6].text.index("late")
    assert chats.format_chats(table.limit(0)).count() == 0


def test_snapshots_equal_brute_force(spark):
    # Chats made up for this test: many begin alike, some go on from another one.
    rng = np.random.default_rng(8)
    talks = {c: [("user" if t % 2 == 0 else "assistant", "ab"[rng.integers(2)]) for t in range(rng.integers(1, 7))]
             for c in range(150)}
    rows = [(c, t, role, text) for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    last = {}
    for c, talk in talks.items():
        longer = any(len(o) > len(talk) and o[:len(talk)] == talk for o in talks.values())
        if not longer:
            last.setdefault(tuple(talk), []).append(c)
    found = {r.conv_id: (r.n_turns, r.n_copies) for r in chats.format_chats(table).collect()}
    assert found == {min(ids): (len(talk), len(ids)) for talk, ids in last.items()}
