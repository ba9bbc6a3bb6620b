"""Clusters on vectors made up for the test, against plain loops."""

import hashlib
import math
import random

from cohortkit.llm.centroids import cluster_vectors, embedding_clusters


def plain(rows, clusters, rounds, seed, scale):
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:clusters]]

    def near():
        return {i: min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in whole.items()}

    for _ in range(rounds):
        at = near()
        for k in range(len(centroids)):
            if own := [whole[i] for i in whole if at[i][1] == k]:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return near(), centroids


def test_clusters_equal_plain_loops(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 4, 0.7) for _ in range(3)]) for i in range(150)]
    rows += [(200 + i, [0.5, 0.25, -0.001]) for i in range(20)]  # ties, and copies that may start as centroids of their own
    odd = [(300, None), (301, []), (302, [1.0, None, 1.0]), (303, [math.nan] * 3), (304, [math.inf] * 3), (305, [1.0] * 4), (306, [1e30] * 3)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string")
    found, centroids = cluster_vectors(vectors, clusters=9, rounds=3, seed=7, size=3, scale=16)
    want, want_centroids = plain(rows, 9, 3, 7, 16)
    assert centroids == want_centroids
    assert {r.vec_id: (r.distance, r.cluster) for r in found.collect()} == want


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(None, [1.0, 2.0]), (2, [5.0, 2.0]), (2, [5.0, 2.0])], "vec_id long, embedding array<float>")
    found, centroids = cluster_vectors(two, size=2)
    assert len(centroids) == 3 and [r.distance for r in found.collect()] == [0, 0, 0]
    found, centroids = cluster_vectors(two.where("vec_id = 9"), size=2)
    assert found.collect() == [] and centroids == []


def test_digests_and_sums(spark, tmp_path):
    rows = [(i, [float(i % 3)] * 64) for i in range(90)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = embedding_clusters(spark, str(tmp_path)).collect()
    want, centroids = plain(rows, 40, 5, 2, 256)
    inertia = sum(d for d, _ in want.values())
    assert len(got) == 90
    for r in got:
        assert (r.distance, r.cluster) == want[r.vec_id] and r.inertia == inertia
        assert r.cluster_inertia == sum(d for d, k in want.values() if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
