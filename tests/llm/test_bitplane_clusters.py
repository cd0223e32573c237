"""Clusters from bit planes against a direct computation with whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from collocate.llm.bitplane_clusters import (
    centroid_digest, cluster_vectors, dot_products, from_planes, to_planes)


def direct_clusters(rows, clusters, rounds):
    """The same clustering over ``(id, components)`` in plain Python."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = {i: nearest(v) for i, v in kept}
    return found, centroids


def test_planes_keep_every_number():
    values = np.array([[-5, 3, 0, 1 << 20] * 16, [-(1 << 27), (1 << 27) - 1, -1, 7] * 16])
    assert (from_planes(to_planes(values)) == values).all()
    assert (dot_products(to_planes(values), to_planes(values[::-1])) == values @ values[::-1].T).all()


def test_matches_direct_clusters(spark):
    rng = random.Random(4)
    f32 = lambda x: float(np.float32(x))
    rows = [(i, [f32(rng.gauss(i % 5, 0.5)) for _ in range(64)]) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(80)]  # copies of one vector
    rows += [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [1.0] * 63), (904, [math.nan] + [1.0] * 63),
             (905, [math.inf] * 64), (906, [0.0] * 64), (907, [-9000.5] * 64)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cluster string")
    got = cluster_vectors(table.repartition(7)).withColumn("digest", centroid_digest()).collect()
    found, centroids = direct_clusters(rows, 8, 10)
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == found and len(got) == len(found)
    spread = [sum(d for d, c in found.values() if c == j) for j in range(8)]
    for r in got:
        assert r.centroid == centroids[r.cluster]
        assert (r.cluster_inertia, r.inertia) == (spread[r.cluster], sum(spread))
        assert r.digest == hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (2, [0.25] * 64)], "vec_id long, embedding array<float>")
    assert sorted((r.vec_id, r.distance) for r in cluster_vectors(table).collect()) == [(1, 0), (2, 0)]
    none = cluster_vectors(table.where(F.lit(False)))
    assert none.count() == 0 and none.columns == cluster_vectors(table).columns


def test_huge_components_count_as_the_limit(spark):
    table = spark.createDataFrame([(1, [3e38] * 64), (2, [-3e38] * 64)], "vec_id long, embedding array<float>")
    got = cluster_vectors(table, clusters=1).collect()
    assert len(got) == 2 and all(r.distance > 0 for r in got)
