"""Exact, repeatable stratified train/test split.

Sizes are exact: the test part has ceil(f n) rows, each class gets
floor(f n_c) and the remaining places go to the classes with the largest
fractional remainders (ties to the larger class). Members are drawn by a
seeded hash of the key, so the same rows are chosen on every run and every
partitioning. Ranking within a class uses the distributed global rank, so a
class holding most rows is not ranked in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import global_row_number


def class_quotas(sizes: dict[int, int], fraction: float) -> dict[int, int]:
    """Test rows per class, by largest remainder (ties to the larger class)."""
    f = Fraction(fraction).limit_denominator(10**6)
    n = sum(sizes.values())
    total = math.ceil(f * n)
    exact = {c: f * s for c, s in sizes.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(sizes, key=lambda c: (-(exact[c] - quotas[c]), -sizes[c], c))
    for c in order[:max(left, 0)]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, key: str, fraction: float, seed: int
                     ) -> DataFrame:
    """Add split = 'test' or 'train'. Only the class sizes reach the driver."""
    sizes = {int(r[label]): int(r["n"])
             for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(sizes, fraction)
    draw = F.xxhash64(F.lit(seed), F.col(key))
    numbered = global_row_number(df.withColumn("__draw", draw), [label, "__draw", key], "__rn")
    firsts = numbered.groupBy(label).agg(F.min("__rn").alias("__first"))
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == c, F.lit(q)).otherwise(quota)
    return (numbered.join(F.broadcast(firsts), label)
            .withColumn("split", F.when(F.col("__rn") - F.col("__first") < quota, "test")
                        .otherwise("train"))
            .drop("__rn", "__first", "__draw"))
