"""Clusters equal a plain computation that compares every vector with every centroid."""

import hashlib
import math
import random

from tidepool.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plain(rows, count, rounds, components):
    """Vectors, centroids and assignments in Python's own integers."""
    fits = lambda v: v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if fits(v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    means = [v for _, v in order[:count]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, m)), n) for n, m in enumerate(means))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            means[n] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), means


def check(spark, rows, count, components, rounds=3):
    found, means = centroids.cluster(spark.createDataFrame(rows, SCHEMA), count, rounds, components=components)
    expected, expected_means = plain(rows, count, rounds, components)
    assert sorted(map(tuple, found.collect())) == expected
    assert means.tolist() == expected_means
    return found, means


def test_clusters_equal_comparing_all(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    # Halves are exact in 32 bits, so both sides round alike; small ones make many ties.
    rows = [(i, [round(2 * (x + rng.gauss(0, 0.4))) / 2 for x in rng.choice(centres)], "x") for i in range(400)]
    found, means = check(spark, rows, 12, 8)
    out = centroids.with_inertia(found, means).collect()
    assert sum(r.distance for r in out) == out[0].inertia
    one = [r for r in out if r.cluster == out[0].cluster]
    assert sum(r.distance for r in one) == one[0].cluster_inertia
    text = ",".join(str(x) for x in means[one[0].cluster])
    assert one[0].centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_vectors_are_left_out_and_copies_count(spark):
    odd = [None, [], [1.0], [1.0, None], [1.0, float("nan")], [float("inf"), 0.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, None) for i, v in enumerate(odd)] + [(20, [1.0, 2.0], None)] * 5 + [(21, [-0.001, 3e5], "y"), (22, [0.0, -3e5], "y")]
    check(spark, rows, 4, 2)


def test_equal_vectors_fall_to_the_smallest_cluster(spark):
    found, _ = check(spark, [(i, [0.5, 0.25], None) for i in range(30)], 6, 2)
    assert {r.cluster for r in found.collect()} == {0}


def test_no_vectors(spark):
    found, means = centroids.cluster(spark.createDataFrame([], SCHEMA), components=2)
    assert centroids.with_inertia(found, means).collect() == []
    beyond = spark.createDataFrame([(1, [1e30, 0.0], None)], SCHEMA)
    assert centroids.cluster(beyond, components=2)[0].collect() == []
