"""k-means against a direct computation in Python integers."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from slotscore.llm.vector_clusters import LARGEST, cluster_vectors, with_inertia

SCHEMA = "vec_id long, vector array<float>, cluster string"


def by_hand(rows, clusters, rounds, dimensions):
    """(vec_id, cluster, distance) of every usable row, and the centroids."""
    usable = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    first = sorted(usable, key=lambda r: hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest())
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in usable]
        for n in range(len(centroids)):
            own = [v for (_, v), at in zip(usable, found, strict=True) if at == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted(((i, nearest(v)[1], nearest(v)[0]) for i, v in usable), key=str), centroids


def check(spark, rows, clusters=8, rounds=10, dimensions=64):
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    table = spark.createDataFrame([(i, v, "other") for i, v in rows], SCHEMA).repartition(3)
    found, centroids = cluster_vectors(table, clusters, rounds, dimensions)
    want, want_centroids = by_hand(rows, clusters, rounds, dimensions)
    assert sorted((tuple(r) for r in found.collect()), key=str) == want
    assert centroids == want_centroids
    return found, centroids


def test_random_groups(spark):
    numbers = np.random.default_rng(1)
    centres = numbers.normal(size=(12, 64))
    rows = [(i, (centres[i % 12] + numbers.normal(scale=0.3, size=64)).tolist()) for i in range(400)]
    found, centroids = check(spark, rows)
    facts = with_inertia(found, centroids).collect()
    assert len(facts) == 400
    total = sum(r["distance"] for r in facts)
    for r in facts:
        assert r["inertia"] == total
        assert r["cluster_inertia"] == sum(x["distance"] for x in facts if x["cluster"] == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_ties_copies_and_unusable_vectors(spark):
    grid = [[float(x), float(y), 0.0] for x in (-1, 0, 1) for y in (-1, 0, 1)]
    rows = [(i, grid[i % 9]) for i in range(60)]
    rows += [(None, [0.0, 0.0, 0.0]), (100, None), (101, []), (102, [1.0, 2.0]), (103, [1.0, None, 0.0])]
    rows += [(104, [float("nan"), 0.0, 0.0]), (105, [float("inf"), 0.0, 0.0]), (106, [1.0, 2.0, 3.0, 4.0])]
    check(spark, rows, clusters=4, rounds=5, dimensions=3)


def test_few_or_no_vectors(spark):
    check(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])], clusters=8, rounds=3, dimensions=2)
    found, centroids = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert centroids == [] and with_inertia(found, centroids).count() == 0


def test_too_large_components_are_an_error(spark):
    with pytest.raises(Exception, match="exceeds"):
        cluster_vectors(spark.createDataFrame([(1, [float(LARGEST)], "")], SCHEMA), dimensions=1)


def test_sample_embeddings(spark):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/embeddings.parquet")
    check(spark, [(r["vec_id"], r["embedding"]) for r in table.collect()])
