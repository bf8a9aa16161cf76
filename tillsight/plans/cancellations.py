"""Cancelled units traced back to the sales they reverse.

A cancellation names no sale. Its units are taken from the customer's latest sale
of the same product that still has units left, then from the one before, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ("customer_id", "stock_code")
TRACED = ("customer_id long, stock_code string, cancel_invoice string, sale_invoice string, "
          "units long, days long")
DAY = 86_400_000_000  # microseconds


def _take_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the sorted events of each customer and product as they stream by.
    Only the sales of the present pair that have units left are held."""
    pair, unsold = None, []
    for batch in batches:
        found = []
        for customer, code, at, cancelled, invoice, units in zip(
                *(column.to_pylist() for column in batch.columns)):
            if (customer, code) != pair:
                pair, unsold = (customer, code), []
            if not cancelled:
                unsold.append([invoice, at, units])
                continue
            while units and unsold:
                sale, sold_at, left = unsold[-1]
                taken = min(units, left)
                found.append((customer, code, invoice, sale, taken, (at - sold_at) // DAY))
                units -= taken
                if taken == left:
                    unsold.pop()
                else:
                    unsold[-1][2] = left - taken
            if units:
                found.append((customer, code, invoice, None, units, None))
        columns = list(zip(*found)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, (
                pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
            names=["customer_id", "stock_code", "cancel_invoice", "sale_invoice", "units", "days"])


def trace_cancellations(clean: DataFrame) -> DataFrame:
    """One row for each cancellation and sale it takes units from: units, and whole
    days between the two. Units without a sale have a null sale_invoice and days.

    Lines without a product code, sales of no or negative units and cancellations
    of positive ones are left out. Lines are first added up by invoice, and pairs
    of customer and product without a cancellation are dropped before the sort.
    """
    counted = F.when(F.col("is_cancellation"), F.col("quantity") < 0).otherwise(F.col("quantity") > 0)
    events = clean.where(F.col("stock_code").isNotNull() & counted).groupBy(
        *PAIR, "is_cancellation", "invoice").agg(
        F.min("invoice_ts").alias("at"), F.sum(F.abs("quantity")).alias("units"))
    cancelled = clean.where(F.col("is_cancellation") & (F.col("quantity") < 0)).select(*PAIR).distinct()
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    ordered = events.join(cancelled, list(PAIR), "left_semi").select(
        *PAIR, F.timestamp_diff("MICROSECOND", epoch, F.col("at")).alias("at"),
        "is_cancellation", "invoice", "units").repartition(*PAIR).sortWithinPartitions(
        *PAIR, "at", "is_cancellation", "invoice")  # a sale comes before a cancellation of the same time
    return ordered.mapInArrow(_take_back, TRACED)
