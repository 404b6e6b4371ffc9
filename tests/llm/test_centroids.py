"""Clusters against plain comparison of all vectors with all centroids."""

import hashlib

import numpy as np

from tidyrates.llm import centroids


def plain(rows, clusters, rounds, size, scale):
    kept = [(i, np.floor(np.array(v, float) * scale).astype(np.int64)) for i, v in rows if v and len(v) == size and None not in v and np.isfinite(v).all()]
    start = sorted(kept, key=lambda x: (hashlib.sha256(f"1:{x[0]}".encode()).hexdigest(), x[1].tolist()))[:clusters]
    centres, points = np.array([v for _, v in start]), np.array([v for _, v in kept])
    for step in range(rounds + 1):
        distance = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if step < rounds:
            centres = np.array([points[nearest == j].sum(axis=0) // (nearest == j).sum() if (nearest == j).any() else c for j, c in enumerate(centres)])
    return sorted((i, int(c), int(d)) for (i, _), c, d in zip(kept, nearest, distance.min(axis=1))), centres.tolist()


def test_clusters_match_plain_comparison(spark):
    draw = np.random.default_rng(1)
    for size, clusters in ((8, 5), (7, 3), (2, 40)):
        points = np.concatenate([draw.standard_normal((150, size)), draw.standard_normal((150, size)) * 0.1 + 3, np.ones((9, size)), [[1e4] * size]])
        rows = [(i % 300, p.tolist()) for i, p in enumerate(points.astype(np.float32))]
        rows += [(900, None), (901, [1.0]), (902, [float("nan")] * size), (903, [None] * size), (904, [float("inf")] * size), (905, [])]
        table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, code string, cluster int").repartition(3)
        found, centres = centroids.cluster_vectors(spark, table, clusters, 3, size, 64)
        assert (sorted(map(tuple, found.collect())), centres) == plain(rows, clusters, 3, size, 64)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [3e38, -3e38])], "vec_id long, embedding array<float>")
    found, centres = centroids.cluster_vectors(spark, table, 16, 3, 2)
    assert {r.vec_id: r.distance for r in found.collect()} == {1: 0, 2: 0, 3: 0} and len(centres) == 3
    found, centres = centroids.cluster_vectors(spark, table.limit(0), 16, 3, 2)
    assert found.count() == 0 and centres == []


def test_codes_rule_out_most_centroids_of_separate_clusters():
    draw = np.random.default_rng(2)
    centres = draw.integers(-100, 100, (16, 64))
    points = centres[draw.integers(0, 16, 2000)] + draw.integers(-5, 6, (2000, 64))
    cells = centroids._Cells(points.mean(), points.std())
    places, errors = cells.code(points)
    possible = centroids.Assigner(centres, cells).overlapping(places[:, 0::2] * centroids.CELLS + places[:, 1::2], errors)
    assert possible.sum(axis=1).mean() < 1.5
