"""Global ranks without a single-partition window.

``Window.orderBy(...)`` with no partitioning moves every row into one task.
Here rows are range-partitioned on the full ordering key, sorted inside each
partition and numbered locally; the per-partition row counts (one small row
per partition) give each partition's offset. Including a unique tie-breaker in
the key lets the range partitioner split heavy ties, so a value shared by a
third of all rows still spreads over many tasks.

The numbered table is checkpointed before the counts are taken, so a retry
after a lost executor sees the same partition boundaries and numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import checkpoint_dir

_PID = "__part"
_LOCAL = "__local"
_OFFSET = "__offset"


ROWS_PER_RANK_PARTITION = 1_000_000


def partitions_for(rows: int, per_partition: int = ROWS_PER_RANK_PARTITION) -> int:
    """Partitions sized to the data: about a million rows each, unless told otherwise."""
    return max(1, -(-rows // per_partition))


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return partitions_for(df.count())


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: cuts lineage and pins nondeterministic steps."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_row_number(df: DataFrame, order_by: list[str | Column], name: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n in ascending order of ``order_by``.

    ``order_by`` must be a total order (end it with a unique key) for the
    numbering to be repeatable.
    """
    n_parts = _partitions(df, num_partitions)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    numbered = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id()
                    - F.shiftleft(F.col(_PID).cast("long"), 33))
    )
    numbered = materialize(numbered)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = (
        numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__rows"))
        .withColumn(_OFFSET, F.coalesce(F.sum("__rows").over(
            Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select(_PID, _OFFSET)
    )
    return (
        numbered.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL) + 1)
        .drop(_PID, _LOCAL, _OFFSET)
    )


def rank_with_ties(df: DataFrame, value: str, tiebreak: list[str], name: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + number of rows with a strictly smaller ``value``.

    Equal values share a rank. Built on the tie-broken row number: the rank of
    a value is the smallest row number that carries it. The per-value table
    is joined back; adaptive execution broadcasts it when it is small.
    """
    numbered = global_row_number(df, [value, *tiebreak], "__rn", num_partitions)
    firsts = numbered.groupBy(value).agg(F.min("__rn").alias(name))
    return numbered.join(firsts, value).drop("__rn")
