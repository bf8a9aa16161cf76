"""k-means clustering of customers on scaled recency, frequency and spend.

Features: recency, ln(1 + frequency) and ln(1 + max(monetary, 0)), each as a
z-score with the population deviation (a zero deviation only centres). The
grouping is MLlib's k-means, best of several seeded starts by within-cluster
sum of squares, then polished with Lloyd steps until every customer sits with
the nearest member mean; cluster ids are numbered by centroid order so they
do not depend on the start.

Only k centroids (model parameters) ever reach the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.config import DEFAULTS
from tillsight.operators.ranking import materialize
from tillsight.functions.columns import rounded_mean
from tillsight.plans.rfm import RFM_COLUMNS, RFM_CTES_SQL

Z_COLUMNS = ("z_recency", "z_log_frequency", "z_log_monetary")

#: Customers are compared in this many blocks, unless those get too small or too large,
#: and within two blocks in tiles that fit a processor's cache.
BLOCKS = 8
LEAST_BLOCK_ROWS = 10_000
MOST_BLOCK_ROWS = 200_000
TILE_ROWS = 512
ROWS_PER_PARTITION = 50_000


def cluster_features(metrics: DataFrame) -> DataFrame:
    """customer_id and the three z-scored clustering features."""
    raw = metrics.select(
        "customer_id",
        F.col("recency").cast("double").alias("f0"),
        F.log1p(F.col("frequency").cast("double")).alias("f1"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("f2"),
    )
    stats = raw.agg(*[F.avg(f"f{i}").alias(f"m{i}") for i in range(3)],
                    *[F.stddev_pop(f"f{i}").alias(f"s{i}") for i in range(3)])
    # One statistics row, broadcast to every partition.
    joined = raw.crossJoin(F.broadcast(stats))
    cols = ["customer_id"]
    for i, name in enumerate(Z_COLUMNS):
        scale = F.when(F.col(f"s{i}") > 0, F.col(f"s{i}")).otherwise(F.lit(1.0))
        cols.append(((F.col(f"f{i}") - F.col(f"m{i}")) / scale).alias(name))
    return joined.select(*cols)


def _sq_dist(center) -> Column:
    return sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(Z_COLUMNS, center))


def _nearest(centers: list) -> Column:
    """Index of the nearest centre (first on ties), as a built-in expression."""
    dists = [_sq_dist(c) for c in centers]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def _regroup(points: DataFrame, centers: list, before: list | None) -> tuple[list, int]:
    """Group every customer with the nearest centre. Returns the groups' means and
    how many customers were nearest to another of the centres used before."""
    moved = F.lit(True) if before is None else _nearest(before) != _nearest(centers)
    rows = points.groupBy(_nearest(centers).alias("cluster")).agg(
        F.count_if(moved).alias("moved"), *[F.avg(c).alias(c) for c in Z_COLUMNS]).collect()
    means = {r["cluster"]: [r[c] for c in Z_COLUMNS] for r in rows}
    for empty in set(range(len(centers))) - set(means):
        # A centre that lost its customers restarts at the customer farthest from any.
        away = reduce(F.least, map(_sq_dist, centers)) if len(centers) > 1 else _sq_dist(centers[0])
        far = points.select(*Z_COLUMNS, away.alias("away")).orderBy(
            F.desc("away"), *Z_COLUMNS).first()
        means[empty] = [far[c] for c in Z_COLUMNS] if far and far["away"] > 0 else centers[empty]
    return [means[i] for i in range(len(centers))], sum(r["moved"] for r in rows)


def _polish(points: DataFrame, centers: list) -> tuple[DataFrame, list]:
    """Regroup, one pass a step, until no customer moves.

    Each step lowers the sum of squared distances, of which there are finitely
    many, so this ends."""
    before, moved = None, 1
    while moved:
        means, moved = _regroup(points, centers, before)
        if moved:
            before, centers = centers, means
    return points.withColumn("cluster", _nearest(centers)), centers


def fit_clusters(points: DataFrame, k: int = DEFAULTS.n_clusters,
                 starts: int = DEFAULTS.cluster_starts, seed: int = DEFAULTS.seed):
    """Best of ``starts`` seeded k-means runs; returns (assignment, centers, inertia).

    Cluster ids are renumbered so that centres are in ascending
    lexicographic order of their coordinates.
    """
    # Partitions sized to the data: each of many passes waits for all of its tasks.
    vec = VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="features").transform(
        points.coalesce(1 + points.count() // ROWS_PER_PARTITION))

    def run(i: int) -> tuple[float, list]:
        model = KMeans(k=k, seed=seed + i, maxIter=300, tol=1e-6,
                       featuresCol="features").fit(vec)
        return model.summary.trainingCost, [list(map(float, c)) for c in model.clusterCenters()]

    # A run is a long row of short jobs, so the runs go side by side.
    with ThreadPoolExecutor(starts) as pool:
        _, best = min(pool.map(run, range(starts)), key=lambda found: found[0])
    assigned, centers = _polish(points, best)
    order = sorted(range(len(centers)), key=lambda i: tuple(centers[i]))
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    assigned = materialize(assigned.withColumn("cluster", relabel[F.col("cluster")].cast("int")))
    centers = [centers[i] for i in order]
    inertia = assigned.agg(F.sum(sum(
        (F.col(c) - F.element_at(F.array(*[F.lit(float(ctr[j])) for ctr in centers]),
                                 F.col("cluster") + 1)) ** 2
        for j, c in enumerate(Z_COLUMNS))).alias("i")).first()["i"] or 0.0
    return assigned, centers, float(inertia)


def cluster_customers(rfm: DataFrame, k: int = DEFAULTS.n_clusters,
                      starts: int = DEFAULTS.cluster_starts,
                      seed: int = DEFAULTS.seed) -> DataFrame:
    """The RFM table with a cluster id per customer."""
    points = materialize(cluster_features(rfm))
    assigned, _, _ = fit_clusters(points, k, starts, seed)
    return materialize(rfm.join(assigned.select("customer_id", "cluster"), "customer_id")
                       .select(*RFM_COLUMNS, "cluster"))


def cluster_profile(clustered: DataFrame) -> DataFrame:
    return (clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        rounded_mean("recency", 1).alias("avg_recency"),
        rounded_mean("frequency", 1).alias("avg_frequency"),
        rounded_mean("monetary", 1).alias("avg_monetary"),
    ).orderBy("cluster"))


def cluster_segment_crosstab(clustered: DataFrame) -> DataFrame:
    """Counts for every present cluster and present segment, zeros included."""
    counts = clustered.groupBy("cluster", "segment").agg(F.count(F.lit(1)).alias("customers"))
    clusters = clustered.select("cluster").distinct()
    segments = clustered.select("segment").distinct()
    # Both sides are tiny dimension lists (k clusters, at most the named segments).
    grid = clusters.crossJoin(F.broadcast(segments))
    return (grid.join(counts, ["cluster", "segment"], "left")
            .select("cluster", "segment", F.coalesce(F.col("customers"), F.lit(0))
                    .cast("long").alias("customers"))
            .orderBy("cluster", "segment"))


def _cells(points: pd.DataFrame, labels: list[str], first: list[int]):
    """Points sorted so that those with equal labels are neighbours, and for each such
    cell where it begins and ends and which clusters it belongs to."""
    points = points.sort_values(labels, ignore_index=True)
    of = points[labels].to_numpy()
    starts = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]).any(axis=1)]) if len(of) else []
    cells = [(lo + at, min(lo + at + TILE_ROWS, hi), of[lo] + first)
             for lo, hi in zip(starts, [*starts[1:], len(of)]) for at in range(0, hi - lo, TILE_ROWS)]
    return points, points[list(Z_COLUMNS)].to_numpy(dtype=float), cells


def _distance_sums(labels: list[str], first: list[int], clusters: int):
    """For two blocks of customers: each one's summed distance to every cluster's
    members in the other block. All clusterings share the distances."""

    def sums(pdf: pd.DataFrame) -> pd.DataFrame:
        inside = pdf["low"].iat[0] == pdf["high"].iat[0]
        left, x, left_cells = _cells(pdf[pdf["block"] == pdf["low"]], labels, first)
        right, y, right_cells = (left, x, left_cells) if inside else _cells(
            pdf[pdf["block"] == pdf["high"]], labels, first)
        to_right, to_left = np.zeros((clusters, len(x))), np.zeros((clusters, len(y)))
        for a, b, own in left_cells:
            for c, d, other in right_cells:
                far = np.zeros((b - a, d - c))
                for axis in range(len(Z_COLUMNS)):
                    step = np.subtract.outer(x[a:b, axis], y[c:d, axis])
                    far += np.multiply(step, step, out=step)
                np.sqrt(far, out=far)
                to_right[other, a:b] += far.sum(axis=1)
                if not inside:
                    to_left[own, c:d] += far.sum(axis=0)
        found = [(left, to_right)] if inside else [(left, to_right), (right, to_left)]
        return pd.concat([pd.concat([side[["customer_id", *labels]], pd.DataFrame(
            total.T, columns=[f"to_{i}" for i in range(clusters)])], axis=1) for side, total in found])

    return sums


def silhouettes(assigned: DataFrame, labels: list[str], block_rows: int | None = None) -> list[float]:
    """Exact mean silhouette, with Euclidean (not squared) distances, of several
    clusterings of the same customers, one for each column of labels.

    Every customer's distance to every other is needed, so the work is quadratic. It
    is done once for all clusterings and once for each two customers: customers are
    hashed into blocks, each two blocks meet in one task, and Spark adds up the sums.
    No pair of customers ever becomes a row.
    """
    sizes = [{r[0]: r[1] for r in assigned.groupBy(label).count().collect()} for label in labels]
    n = sum(sizes[0].values())
    if n == 0:
        return [float("nan")] * len(labels)
    blocks = math.ceil(n / block_rows) if block_rows else max(
        math.ceil(n / MOST_BLOCK_ROWS), min(BLOCKS, math.ceil(n / LEAST_BLOCK_ROWS)))
    first = [0]
    for size in sizes:
        first.append(first[-1] + max(size) + 1)
    mine, other = F.col("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = assigned.select("customer_id", *labels, *Z_COLUMNS, F.pmod(
        F.xxhash64("customer_id"), F.lit(blocks)).cast("int").alias("block")).select("*", other.alias("other")).select(
        "*", F.least(mine, "other").alias("low"), F.greatest(mine, "other").alias("high")).drop("other")
    sums = [f"to_{i}" for i in range(first[-1])]
    schema = ", ".join(["customer_id long", *[f"{x} int" for x in labels], *[f"{x} double" for x in sums]])
    # Two blocks are few bytes but much work, so tasks are not sized by bytes.
    per = met.repartition(2 * blocks * (blocks + 1), "low", "high").groupBy("low", "high").applyInPandas(
        _distance_sums(labels, first[:-1], first[-1]), schema).groupBy("customer_id", *labels).agg(
        *[F.sum(x).alias(x) for x in sums])
    scores = []
    for label, size, start in zip(labels, sizes, first):
        own = [F.when(F.col(label) == c, F.col(f"to_{start + c}") / (n - 1)) for c, n in size.items() if n > 1]
        others = [F.when(F.col(label) != c, F.col(f"to_{start + c}") / n) for c, n in size.items()]
        if not own or len(size) == 1:
            scores.append(F.lit(0.0))
            continue
        a, b = F.coalesce(*own), F.least(*others)
        scores.append(F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0)))
    return [float(x) for x in per.agg(*[F.avg(x) for x in scores]).first()]


def silhouette(assigned: DataFrame, block_rows: int | None = None) -> float:
    """Exact mean silhouette of one clustering (see ``silhouettes``)."""
    return silhouettes(assigned, ["cluster"], block_rows)[0]


def choose_k(metrics: DataFrame, ks=range(2, 9), starts: int = DEFAULTS.cluster_starts,
             seed: int = DEFAULTS.seed) -> DataFrame:
    """Inertia and silhouette of the best clustering for each k."""
    grouped = points = materialize(cluster_features(metrics))
    inertias = {}
    for k in ks:
        assigned, _, inertias[int(k)] = fit_clusters(points, k, starts, seed)
        grouped = grouped.join(assigned.select("customer_id", F.col("cluster").alias(f"of_{k}")), "customer_id")
    scores = silhouettes(materialize(grouped), [f"of_{k}" for k in inertias])
    return metrics.sparkSession.createDataFrame(
        [(k, inertia, score) for (k, inertia), score in zip(inertias.items(), scores)],
        "k int, inertia double, silhouette double")


def compare_cluster_counts(metrics: DataFrame, ks=range(2, 9), starts: int = DEFAULTS.cluster_starts,
                           seed: int = DEFAULTS.seed) -> DataFrame:
    """Inertia and silhouette on squared distances of the best clustering for each k.

    Mean squared distances to a cluster follow from its sums, so the work grows
    with the number of customers, not with its square as in ``choose_k``."""
    points = materialize(cluster_features(metrics))
    rows = []
    for k in ks:
        assigned, _, inertia = fit_clusters(points, k, starts, seed)
        grouped = VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="features").transform(assigned)
        found = grouped.select("cluster").distinct().count()
        score = ClusteringEvaluator(predictionCol="cluster").evaluate(grouped) if found > 1 else 0.0
        rows.append((int(k), inertia, score))
    return metrics.sparkSession.createDataFrame(rows, "k int, inertia double, silhouette double")


# The expected result as SQL (DuckDB dialect) over ``invoice_lines``, used by tests.

CLUSTER_FEATURES_SQL = f"""
WITH {RFM_CTES_SQL},
raw AS (SELECT customer_id, CAST(recency AS DOUBLE) AS f0, ln(1 + frequency) AS f1,
               ln(1 + greatest(CAST(monetary AS DOUBLE), 0)) AS f2 FROM rfm),
st AS (SELECT avg(f0) m0, avg(f1) m1, avg(f2) m2, stddev_pop(f0) s0, stddev_pop(f1) s1,
              stddev_pop(f2) s2 FROM raw)
SELECT customer_id,
       (f0 - m0) / CASE WHEN s0 > 0 THEN s0 ELSE 1 END AS z_recency,
       (f1 - m1) / CASE WHEN s1 > 0 THEN s1 ELSE 1 END AS z_log_frequency,
       (f2 - m2) / CASE WHEN s2 > 0 THEN s2 ELSE 1 END AS z_log_monetary
FROM raw, st
"""
