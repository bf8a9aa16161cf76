"""Clustering: features against SQL, laws of the grouping, exact silhouette."""

from __future__ import annotations

import numpy as np

from compare import assert_same_rows
from tillsight import jobs
from tillsight.plans import clustering


def test_cluster_features_match_expected_sql(spark, sf001):
    assert_same_rows(jobs.cluster_features(spark, sf001), clustering.CLUSTER_FEATURES_SQL, sf001)


def _brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_clusters_laws_and_silhouette(spark, sf001):
    points = jobs.cluster_features(spark, sf001)
    assigned, centers, inertia = clustering.fit_clusters(points, k=4, starts=2)
    rows = assigned.collect()
    x = np.array([[r[c] for c in clustering.Z_COLUMNS] for r in rows])
    labels = np.array([r.cluster for r in rows])
    assert sorted(set(labels)) == [0, 1, 2, 3]
    means = np.array([x[labels == c].mean(axis=0) for c in range(4)])
    dist = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(x)), labels]
    assert np.all(own <= dist.min(axis=1) + 1e-9)
    assert abs(inertia - own.sum()) < 1e-6 * max(1.0, inertia)
    for block_rows in (10_000, 97):
        got = clustering.silhouette(assigned, block_rows=block_rows)
        assert abs(got - _brute_silhouette(x, labels)) < 1e-9


def test_several_clusterings_share_their_distances(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(70, 3)), 1)
    a, b, one = rng.integers(0, 3, 70), np.r_[5, rng.integers(0, 5, 69)], np.zeros(70, int)
    rows = [(i, *map(float, x[i]), int(a[i]), int(b[i]), 0) for i in range(70)]
    points = spark.createDataFrame(rows, "customer_id long, z_recency double, z_log_frequency double, "
                                         "z_log_monetary double, a int, b int, one int")
    for block_rows in (None, 20):
        got = clustering.silhouettes(points, ["a", "b", "one"], block_rows)
        assert np.allclose(got, [_brute_silhouette(x, a), _brute_silhouette(x, b), 0.0], atol=1e-9)
    assert np.isnan(clustering.silhouettes(points.limit(0), ["a"])).all()
