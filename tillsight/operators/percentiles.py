"""Exact, linearly interpolated percentiles and describe-style summaries.

Spark's ``percentile`` keeps every value of a group in one buffer, and
``percentile_approx`` is not exact. Here values are numbered by the
distributed global rank (see ``ranking``), the two neighbours of each
requested position are picked out by a filter, and interpolation happens on
those few rows. Many columns are summarised in one pass by ranking the
long-form (column, value) table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import global_row_number


def grouped_percentiles(long_df: DataFrame, group: str, value: str, tiebreak: list[str],
                        ps: list[float], with_moments: bool = True) -> DataFrame:
    """Per group: count, mean, std (sample), min, max and p0..pk at ``ps``.

    Percentile p sits at 0-based position p x (count - 1) of the sorted
    non-null values, interpolated linearly. The number of groups must be
    small (it is a list of column names or measures), since the per-group
    table is broadcast.
    """
    vals = long_df.filter(F.col(value).isNotNull()).withColumn(
        "__v", F.col(value).cast("double"))
    numbered = global_row_number(vals, [group, value, *tiebreak], "__rn")
    basics = numbered.groupBy(group).agg(
        F.count(F.lit(1)).alias("count"),
        F.min("__rn").alias("__first"),
        F.mean("__v").alias("mean"),
        F.stddev_samp("__v").alias("std"),
        F.min("__v").alias("min"),
        F.max("__v").alias("max"),
    )
    n1 = F.col("count") - 1
    pos = [F.lit(p) * n1 for p in ps]
    idx = F.col("__rn") - F.col("__first")
    wanted = None
    for i, p in enumerate(pos):
        cond = (idx == F.floor(p)) | (idx == F.ceil(p))
        wanted = cond if wanted is None else (wanted | cond)
    picked = (numbered.join(F.broadcast(basics), group)
              .filter(wanted)
              .groupBy(group)
              .agg(*[agg for i, p in enumerate(pos) for agg in (
                  F.max(F.when(idx == F.floor(p), F.col("__v"))).alias(f"__lo{i}"),
                  F.max(F.when(idx == F.ceil(p), F.col("__v"))).alias(f"__hi{i}"))]))
    out = basics.join(picked, group, "left")
    cols = [F.col(group), F.col("count")]
    if with_moments:
        cols += [F.col("mean"), F.col("std"), F.col("min")]
    for i, p in enumerate(pos):
        frac = p - F.floor(p)
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        cols.append((lo + (hi - lo) * frac).alias(f"p{i}"))
    if with_moments:
        cols.append(F.col("max"))
    return out.select(*cols)


def exact_percentiles(df: DataFrame, value: str, tiebreak: list[str], ps: list[float],
                      with_moments: bool = False) -> DataFrame:
    """One row: count and p0..pk of a single column (null when no values)."""
    long_df = df.select(F.lit("all").alias("__g"), value, *tiebreak)
    res = grouped_percentiles(long_df, "__g", value, tiebreak, ps, with_moments)
    # Keep one row even when there are no values.
    one = df.sparkSession.range(1).select(F.lit("all").alias("__g"))
    res = one.join(res, "__g", "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
    return res.drop("__g")


def describe_columns(df: DataFrame, columns: list[str], key: list[str], ps: list[float],
                     label: str = "column") -> DataFrame:
    """Describe several numeric columns in one ranking pass.

    Output: label, count, mean, std, min, p0..pk, max; one row per column in
    the given order, including columns with no non-null values.
    """
    long_df = df.select(*key, F.explode(F.array(*[
        F.struct(F.lit(c).alias(label), F.col(c).cast("double").alias("__value"))
        for c in columns])).alias("__kv")).select(*key, f"__kv.{label}", "__kv.__value")
    res = grouped_percentiles(long_df, label, "__value", key, ps, with_moments=True)
    names = df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(columns)], f"{label} string, __order int")
    res = (names.join(res, label, "left")
           .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long")))
    return res.orderBy("__order").drop("__order")
