"""Running totals of each key's events without one task for each key.

``Window.partitionBy(key)`` puts all events of a key into one task. Here
events are range-partitioned by key and time, so a key with a large share of
them spreads over many tasks; each task sums its own part, and what the key
had in earlier parts is added from a table with one row for each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.ranking import materialize, partitions_for

#: How a measure is taken over rows, and how two parts of it are put together.
SUM = (F.sum, lambda a, b: a + b)
FIRST = (F.min, F.least)
LAST = (F.max, F.greatest)


def running_totals(events: DataFrame, key: str, at: str,
                   measures: dict[str, tuple], num_partitions: int | None = None) -> DataFrame:
    """Replace each measure by its total over the key's events up to and
    including the row's own moment."""
    parted = events.repartitionByRange(
        num_partitions or partitions_for(events.count()), key, at).withColumn(
        "__part", F.spark_partition_id())
    parted = materialize(parted)
    so_far = Window.partitionBy("__part", key).orderBy(at)  # rows of one moment count together
    inside = parted.select("__part", *[
        measures[c][0](c).over(so_far).alias(c) if c in measures else F.col(c)
        for c in events.columns])

    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parted.groupBy("__part", key).agg(*[fn(c).alias(c) for c, (fn, _) in measures.items()])
    # Only the first key of a part can have begun in an earlier one.
    carried = parts.select("__part", key, F.count(F.lit(1)).over(earlier).alias("__parts"), *[
        fn(c).over(earlier).alias(f"__{c}") for c, (fn, _) in measures.items()]).where(
        "__parts > 0").drop("__parts")

    def total(name: str) -> Column:
        before = F.col(f"__{name}")
        return F.when(before.isNull(), F.col(name)).otherwise(
            measures[name][1](F.col(name), before)).alias(name)

    return inside.join(F.broadcast(carried), ["__part", key], "left").select(*[
        total(c) if c in measures else F.col(c) for c in events.columns])
