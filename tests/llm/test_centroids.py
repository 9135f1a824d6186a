"""Centroid clustering against a plain version that compares every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from marquee.llm import centroids


def plain(rows, clusters, rounds, size, scale=256, seed="2"):
    """``{id: (cluster, distance)}`` and the final centroids, in Python integers."""
    kept = {i: [math.floor(scale * x) for x in v] for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    centres = [kept[i] for i in first]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        placed = {i: near(v)[1] for i, v in kept.items()}
        for n in range(len(centres)):
            mine = [kept[i] for i, c in placed.items() if c == n]
            if mine:
                centres[n] = [sum(x) // len(mine) for x in zip(*mine)]
    return {i: near(v)[::-1] for i, v in kept.items()}, centres


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=4).round(1).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 420)]  # one vector in many rows
    rows += [(500, None), (501, [1.0, 2.0]), (502, [1.0, None, 0.0, 0.0]), (503, [math.inf, 0.0, 0.0, 0.0]), (504, [math.nan] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    expected, centres = plain(rows, 23, 3, 4)
    got = centroids.cluster_vectors(df, clusters=23, rounds=3, size=4).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == expected
    assert all(r.centroid == centres[r.cluster] for r in got)
    assert {r.inertia for r in got} == {sum(d for _, d in expected.values())}
    for r in got:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_tree_finds_the_nearest_and_the_smaller_number_among_equals(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread, spread + 1, (200, 3))  # few values make many ties and repeats
    vectors = rng.integers(-spread, spread + 1, (500, 3))
    number, distance = centroids.VantagePointTree(centres).nearest(vectors)
    away = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    assert (number == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_tree_leaves_out_most_of_well_separated_centroids(monkeypatch):
    centres = np.arange(4096)[:, None] * 1000
    compared = []
    real = centroids.squared
    monkeypatch.setattr(centroids, "squared", lambda a, b: compared.append(a.shape[0] * b.shape[0]) or real(a, b))
    tree = centroids.VantagePointTree(centres)
    compared.clear()
    tree.nearest(centres[::64] + 3)
    assert sum(compared) < 64 * 4096 / 20


def test_columns_stay_and_small_tables_work(spark):
    df = spark.createDataFrame([(None, [0.5], "a"), (1, [0.25], None), (1, [0.25], None)], "vec_id long, v array<double>, Cluster string")
    out = centroids.cluster_vectors(df, size=1, vector="v")
    assert out.columns == ["vec_id", "v", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert out.count() == 3 and {r.distance for r in out.collect()} == {0}
    assert centroids.cluster_vectors(df.limit(0), size=1, vector="v").count() == 0
    with pytest.raises(Exception, match="too large"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<double>"), size=1).count()
