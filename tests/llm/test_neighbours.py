"""Nearest neighbours against brute force, with clusters, copies and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from gatelog.llm import neighbours

K = 5


def brute_force(ids: np.ndarray, x: np.ndarray, query: int) -> list[tuple[int, float]]:
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    scores = unit @ unit[query]
    order = [i for i in np.lexsort((ids, -scores.round(12))) if ids[i] != ids[query]]
    return [(int(ids[i]), float(scores[i])) for i in order[:K]]


@pytest.mark.parametrize("leaf,block,sample", [(512, 4096, 1 << 22), (32, 20, 1 << 22), (32, 50, 24_000)])
def test_recall_and_scores(spark, monkeypatch, leaf, block, sample):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", leaf)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    monkeypatch.setattr(neighbours, "SAMPLE_VALUES", sample)
    rng = np.random.default_rng(3)
    # A third of the vectors are near copies of one; the others lie around a hundred centres.
    centres = rng.normal(size=(100, 24))
    x = np.concatenate([centres[rng.integers(0, 100, 1000)] + 0.4 * rng.normal(size=(1000, 24)),
                        centres[0] + 0.01 * rng.normal(size=(500, 24))]) * rng.uniform(0.1, 9, (1500, 1))
    ids = rng.permutation(1500)
    table = spark.createDataFrame([(int(i), v.tolist(), 1) for i, v in zip(ids, x)],
                                  "vec_id long, embedding array<double>, leaf int").repartition(7)
    found: dict = {}
    for r in neighbours.nearest(table, table.where("vec_id % 10 = 0"), K).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 10))
    hits = 0
    for at in np.flatnonzero(ids % 10 == 0):
        got, true = found[ids[at]], dict(brute_force(ids, x, at))
        assert len(got) == K and [s for _, s in got] == sorted((s for _, s in got), reverse=True)
        hits += len(true.keys() & dict(got).keys())
        assert all(abs(s - true[v]) < 1e-12 for v, s in got if v in true)
    assert hits >= 0.9 * K * len(found)


def test_ties_few_candidates_and_vectors_that_take_no_part(spark):
    same = [1.0, 2.0]
    rows = [(4, same), (3, [2.0, 4.0]), (2, same), (1, [-1.0, 0.5]), (7, [3.0, 0.0, 0.0]), (8, [1e300, 1e300, 0.0]),
            (10, None), (11, []), (12, [0.0, 0.0]), (13, [1.0, None]), (14, [1.0, float("nan")]),
            (15, [float("inf"), 1.0]), (None, same)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table, K).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [
        (1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (2, 1), (3, 2), (3, 4), (3, 1), (4, 2), (4, 3), (4, 1), (7, 8), (8, 7)]
    assert abs(found[-1].score - 0.5 ** 0.5) < 1e-12
    assert neighbours.nearest(table.limit(0), table, K).count() == 0
    assert neighbours.nearest(table, table.limit(0), K).count() == 0
