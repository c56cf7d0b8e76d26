"""Centroid clustering against plain loops over exact integers; all vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from fiscalflow.llm import centroids


def test_search_is_exact_at_ties():
    draw = np.random.default_rng(1)
    for count, rows, size, reach in ((8, 2000, 2, 3), (40, 2000, 4, 20), (1, 5, 3, 4), (6, 500, 64, 1024)):
        points, vectors = (draw.integers(-reach, reach, (n, size)) for n in (count, rows))
        points[-1] = points[0]
        apart = ((vectors[:, None] - points) ** 2).sum(2)
        best, distance = centroids.Centroids(points).nearest(vectors)
        assert (best == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def plain_clusters(rows: list[tuple], count: int, size: int) -> list[tuple]:
    kept = [
        (key, [math.floor(1024 * x) for x in vector])
        for key, vector in rows
        if vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector)
    ]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    points = [v for _, v in sorted(kept, key=lambda row: (row[0] is None, digest(f"3:{row[0]}"), row[1]))[:count]]
    nearest = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, p, strict=True)), n) for n, p in enumerate(points))
    for _ in range(10):
        members = [[v for _, v in kept if nearest(v)[1] == n] for n in range(len(points))]
        points = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else p for m, p in zip(members, points, strict=True)]
    found = [(key, *reversed(nearest(v))) for key, v in kept]
    inertia = [sum(d for _, c, d in found if c == n) for n in range(len(points))]
    return [(k, c, d, inertia[c], sum(inertia), digest(",".join(map(str, points[c])))) for k, c, d in found]


def test_clusters_match_plain_loops(spark):
    draw = random.Random(4)
    rows = [(n, [draw.gauss(n % 3, 0.4) for _ in range(5)]) for n in range(300)]
    rows += [rows[7], rows[7], (None, [0.5] * 5), (900, None), (901, [1.0] * 4), (902, [None] * 5)]
    rows += [(903, [math.nan] * 5), (904, [math.inf] * 5), (905, [])]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<float>, cluster int, key string")
    rows = [(row.vec_id, row.embedding) for row in table.collect()]
    cluster = lambda table: sorted(map(str, map(tuple, centroids.cluster_vectors(table, size=5).collect())))
    assert cluster(table) == sorted(map(str, plain_clusters(rows, 8, 5)))
    few = table.where("vec_id < 3")
    assert cluster(few) == sorted(map(str, plain_clusters(rows[:3], 8, 5)))
    assert cluster(table.limit(0)) == []
