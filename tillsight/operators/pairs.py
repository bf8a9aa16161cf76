"""How many groups hold both of two items, for baskets, customers and the like."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import materialize

#: Items are paired slice by slice, so that a very large group is shared out and a task
#: meets the same few pairs again and again, which it adds up before they are shuffled.
ITEMS_PER_SLICE = 1_024
PAIRS_PER_TASK = 20_000_000


def _count_pairs(per_slice: int):
    """How many rows hold an item of slice i on the left and one of slice j on the right."""

    def count(met: pd.DataFrame) -> pd.DataFrame:
        i, j = int(met["i"].iat[0]), int(met["j"].iat[0])
        counts = np.zeros((per_slice, per_slice), dtype=np.int64)
        for left, right in zip(met["left"], met["right"]):  # no item comes twice in a list
            counts[(left - i * per_slice)[:, None], right - j * per_slice] += 1
        a, b = np.nonzero(np.triu(counts, 1) if i == j else counts)
        return pd.DataFrame({"a": a + i * per_slice, "b": b + j * per_slice, "together": counts[a, b]})

    return count


def pair_counts(rows: DataFrame, group: str, item: str, per_slice: int = ITEMS_PER_SLICE) -> DataFrame:
    """(a, b, together) for each two items, a < b, that share a group.

    rows hold each group and item once; items are integers, best without large gaps.
    One row gathers the items of a group, at most one number for each item there is.
    Each two slices of the items then meet in tasks of their own. Null groups and items
    are left out.
    """
    listed = materialize(rows.where(F.col(group).isNotNull() & F.col(item).isNotNull()).groupBy(
        group, F.floor(F.col(item) / per_slice).alias("slice")).agg(F.collect_list(item).alias("items")).groupBy(
        group).agg(F.collect_list(F.struct("slice", "items")).alias("slices"),
                   F.sum(F.size("items").cast("long")).alias("size")))
    pairs, slices = listed.agg(F.sum(F.col("size") * F.col("size") / 2), F.max(F.array_max(
        F.transform("slices", lambda s: s["slice"])))).first()
    tasks = 1 + int((pairs or 0) // PAIRS_PER_TASK)
    meetings = ((slices or 0) + 1) * ((slices or 0) + 2) // 2
    met = listed.select(group, F.explode("slices").alias("left"), "slices").select(
        group, "left", F.explode("slices").alias("right")).where("left.slice <= right.slice").select(
        F.col("left.slice").alias("i"), F.col("right.slice").alias("j"),
        F.pmod(F.xxhash64(group), F.lit(-(-tasks // meetings))).alias("share"),
        F.col("left.items").alias("left"), F.col("right.items").alias("right"))
    # The number of tasks follows the pairs to come, not the few bytes of the slices.
    return met.repartition(tasks, "i", "j", "share").groupBy("i", "j", "share").applyInPandas(
        _count_pairs(per_slice), "a int, b int, together long").groupBy("a", "b").agg(
        F.sum("together").alias("together"))
