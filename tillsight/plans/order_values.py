"""Typical order values for any run of months, from one small summary a month.

A month's orders are sorted by value and cut into at most ``BLOCKS`` blocks of
equal size; the summary keeps each block's largest value and size. Summaries of
several months are merged by adding up block sizes in order of value. A block
hides the place of fewer than 1 / BLOCKS of its month's orders, so a percentile
read from merged summaries is off by at most 2 / BLOCKS of the period's orders,
and months of up to BLOCKS orders are exact. The same orders always give the same
summary, so new months leave answers about earlier ones as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import month_end
from tillsight.operators.ranking import global_row_number, materialize

BLOCKS = 500
PERCENTILES = (0.5, 0.75, 0.9)


def monthly_summaries(lines: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """month_end, orders and points (value, orders) of each month with orders.

    An order is one invoice that is no cancellation, in the month of its first line.
    """
    orders = materialize(lines.where(~F.col("is_cancellation")).groupBy("invoice").agg(
        F.sum("line_total").cast("decimal(38,3)").alias("value"),
        month_end(F.min("invoice_ts")).alias("month_end")))
    ranked = global_row_number(orders, ["month_end", "value", "invoice"], "place")
    months = ranked.groupBy("month_end").agg(F.count(F.lit(1)).alias("orders"),
                                             (F.min("place") - 1).alias("before"))
    size = F.ceil(F.col("orders") / F.lit(blocks))
    placed = ranked.join(F.broadcast(months), "month_end").withColumn(
        "place", F.col("place") - F.col("before"))
    ends = placed.where((F.col("place") % size == 0) | (F.col("place") == F.col("orders")))
    in_block = F.when(F.col("place") % size == 0, size).otherwise(F.col("place") % size)
    return ends.groupBy("month_end", "orders").agg(F.sort_array(F.collect_list(
        F.struct("value", in_block.cast("long").alias("orders")))).alias("points"))


def order_value_percentiles(summaries: DataFrame,
                            percentiles: tuple[float, ...] = PERCENTILES) -> DataFrame:
    """first_month, last_month, p, orders and value for every run of months that
    begins and ends with a month in summaries.

    Reads summaries only. Its work is bounded by the calendar, not by the orders.
    """
    months = summaries.agg(F.collect_set("month_end").alias("months"))
    points = summaries.select("month_end", F.explode("points").alias("point")).crossJoin(
        F.broadcast(months))
    merged = points.select(
        F.explode(F.filter("months", lambda m: m <= F.col("month_end"))).alias("first_month"),
        "month_end", "months", "point").select(
        "first_month", F.explode(F.filter("months", lambda m: m >= F.col("month_end")))
        .alias("last_month"), "point").groupBy(
        "first_month", "last_month", F.col("point.value").alias("value")).agg(
        F.sum("point.orders").alias("orders"))
    period = Window.partitionBy("first_month", "last_month")
    placed = merged.select(
        "first_month", "last_month", "value", F.sum("orders").over(period).alias("orders"),
        F.sum("orders").over(period.orderBy("value")).alias("up_to"))
    wanted = placed.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in percentiles])))
    return wanted.where(F.col("up_to") >= F.col("p") * F.col("orders")).groupBy(
        "first_month", "last_month", "p", "orders").agg(F.min("value").alias("value"))
