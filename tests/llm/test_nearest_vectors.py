"""Nearest vectors against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from aerolap.llm import nearest_vectors


def best_of(vectors, ids, query, own, k):
    scores = (vectors * query).sum(axis=1)
    order = np.lexsort((ids, -scores))
    return [(int(ids[i]), float(scores[i])) for i in order if ids[i] != own][:k]


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "GROUP_ROWS", 300)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 40))
    vectors = (centres[rng.integers(0, 12, 4000)] + rng.normal(size=(4000, 40))) * rng.uniform(0.5, 2, (4000, 1))
    vectors[1000:2500] = vectors[7] * 3  # one very common vector
    ids = np.arange(4000)
    odd = [(None, [1.0] * 40), (5001, None), (5002, [0.0] * 40), (5003, [float("nan")] * 40),
           (5004, [float("inf")] + [1.0] * 39), (5005, [None] + [1.0] * 39)]
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    queries = table.where("vec_id % 50 = 0 or vec_id > 5000")
    found = defaultdict(list)
    for r in nearest_vectors.search(queries.unionByName(queries), table).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert found.keys() == {i for i in range(4000) if i % 50 == 0}
    hits = 0
    for q, got in found.items():
        want = best_of(vectors, ids, vectors[q], q, 20)
        assert len(got) == 20 and got == sorted(got, key=lambda x: (-x[1], x[0]))
        assert all(abs(vectors[i] @ vectors[q] - s) < 1e-9 for i, s in got)
        hits += len({i for i, _ in got} & {i for i, _ in want})
    assert hits >= 0.9 * 20 * len(found)
    # The copies' nearest neighbours are the copies with the smallest ids.
    assert [i for i, _ in found[1000]] == [i for i in range(1001, 1021)]


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (3, [2.0, 1.0])], "vec_id long, embedding array<float>")
    got = nearest_vectors.search(table.where("vec_id = 0"), table).collect()
    assert [tuple(r) for r in sorted(got, key=lambda r: r["rank"])] == [(0, 1, 1, 4.0), (0, 2, 3, 4.0)]
    assert nearest_vectors.search(table, table.limit(0)).count() == 0
    assert nearest_vectors.search(table.limit(0), table).count() == 0
