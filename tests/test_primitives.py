"""The distributed rank and percentile operators against plain single-task computations,
on data where one value holds a third of all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillsight.operators.percentiles import describe_columns, exact_percentiles
from tillsight.operators.ranking import global_row_number, rank_with_ties
from tillsight.operators.split import class_quotas, stratified_split


def _skewed(spark, n=30000):
    # Invented values: a third of the rows share the value 0.
    return spark.range(n).select(
        F.col("id").alias("key"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") * 7 % 1001).alias("v"))


def test_global_row_number_matches_window_and_spreads_ties(spark):
    df = _skewed(spark)
    got = global_row_number(df, ["v", "key"], "rn", num_partitions=8)
    ref = df.withColumn("ref", F.row_number().over(Window.orderBy("v", "key")))
    joined = got.join(ref, ["key", "v"])
    assert joined.filter(F.col("rn") != F.col("ref")).count() == 0
    assert got.count() == 30000
    sizes = [r[1] for r in df.repartitionByRange(8, "v", "key").groupBy(
        F.spark_partition_id()).count().collect()]
    assert max(sizes) < 0.2 * 30000


def test_rank_with_ties_is_one_plus_smaller(spark):
    df = _skewed(spark, 3000)
    got = rank_with_ties(df, "v", ["key"], "r")
    ref = df.withColumn("ref", F.rank().over(Window.orderBy("v")))
    assert got.join(ref, ["key", "v"]).filter(F.col("r") != F.col("ref")).count() == 0


def test_exact_percentiles_match_numpy(spark):
    df = _skewed(spark, 5001)
    values = np.array([r.v for r in df.collect()], dtype=float)
    ps = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    row = exact_percentiles(df, "v", ["key"], ps).first()
    assert row["count"] == 5001
    for i, p in enumerate(ps):
        assert abs(row[f"p{i}"] - np.quantile(values, p)) < 1e-9


def test_describe_handles_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(1, None, 5.0), (2, None, 5.0), (3, None, 5.0)],
                               "key long, empty double, constant double")
    rows = {r.column: r for r in describe_columns(df, ["empty", "constant"], ["key"],
                                                  [0.5]).collect()}
    assert rows["empty"]["count"] == 0 and rows["empty"]["p0"] is None
    assert rows["constant"]["std"] == 0.0 and rows["constant"]["p0"] == 5.0


def test_class_quotas():
    assert class_quotas({0: 440, 1: 1009}, 0.2) == {0: 88, 1: 202}
    assert sum(class_quotas({0: 3, 1: 8}, 0.2).values()) == 3
    assert class_quotas({0: 15}, 0.2) == {0: 3}


def test_stratified_split_is_exact_and_repeatable(spark):
    df = spark.range(1449).select(F.col("id").alias("customer_id"),
                                  (F.col("id") % 10 < 7).cast("int").alias("is_churned"))
    a = stratified_split(df, "is_churned", "customer_id", 0.2, 42)
    b = stratified_split(df.repartition(5), "is_churned", "customer_id", 0.2, 42)
    test_a = {r.customer_id for r in a.filter("split = 'test'").collect()}
    test_b = {r.customer_id for r in b.filter("split = 'test'").collect()}
    assert test_a == test_b
    assert len(test_a) == 290


def _qcut_bucket(r: int, n: int, k: int) -> int:
    """Equal-count bins with interpolated, right-closed edges over ranks 1..n."""
    from fractions import Fraction

    if n == 1:
        return 1
    for j in range(1, k + 1):
        if r <= 1 + Fraction(j * (n - 1), k):
            return j
    return k


def test_quantile_bucket_matches_interpolated_edges(spark):
    from tillsight.functions.columns import quantile_bucket

    sizes = [1, 2, 3, 4, 5, 6, 7, 10, 11, 16, 31, 100, 1450, 1451, 5780]
    pairs = [(n, r) for n in sizes for r in range(1, n + 1)]
    df = spark.createDataFrame(pairs, "n long, r long")
    for k in (3, 5):
        got = df.select("n", "r", quantile_bucket("r", "n", k).alias("b")).collect()
        for row in got:
            assert row.b == _qcut_bucket(row.r, row.n, k), (row, k)
